"""Shards of bounded size by extendible hashing.

The directory maps prefixes of a row's hash to shards.  It starts with one shard
for everything; a shard over its byte limit is split on the next bit of the hash,
and all others stay as they are.  Growing data therefore moves only the rows of
shards that overflow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.session import new_work_dir

BITS = 62                 # of the hash that can be split on
_AT_ONCE = 4              # bits counted in one pass over the open shards


def build_directory(cells: DataFrame, limit: int) -> list[tuple[int, int, int]]:
    """Shards as ``(prefix, depth, bytes)``, by the hashes they cover.

    ``cells`` has ``hash`` (``BITS`` bits) and ``bytes``.  The list has a few entries
    for each ``limit`` bytes of data, which is all that the driver holds.
    """
    whole = cells.agg(F.sum("bytes")).first()[0] or 0
    shards, opened, depth = [], {0: whole}, 0
    while opened:
        shards += [(p, depth, size) for p, size in opened.items() if size <= limit or depth == BITS]
        opened = {p: size for p, size in opened.items() if size > limit} if depth < BITS else {}
        if not opened:
            break
        step = min(_AT_ONCE, BITS - depth)
        own = F.broadcast(cells.sparkSession.createDataFrame([(p,) for p in opened], "prefix long"))
        below = cells.withColumn("prefix", F.shiftright("hash", BITS - depth) if depth else F.lit(0).cast("long")).join(own, "prefix", "left_semi") \
            .groupBy(F.shiftright("hash", BITS - depth - step).alias("part")).agg(F.sum("bytes").alias("bytes"))
        counted = {row["part"]: row["bytes"] for row in below.collect()}
        for bit in range(1, step + 1):
            sizes: dict[int, int] = {}
            for part, size in counted.items():
                sizes[part >> (step - bit)] = sizes.get(part >> (step - bit), 0) + size
            halves = {half: sizes.get(half, 0) for p in opened for half in (2 * p, 2 * p + 1)}
            if bit < step:
                shards += [(p, depth + bit, size) for p, size in halves.items() if size <= limit]
                halves = {p: size for p, size in halves.items() if size > limit}
            opened = halves
        depth += step
    return sorted(shards, key=lambda s: s[0] << (BITS - s[1]))


def assign_shards(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0), ``shard_prefix`` (its bits as text) and ``shard_bytes``.

    Rows are placed by a hash of id and text and weigh their text's bytes in UTF-8;
    null texts weigh nothing.  Columns that have these names already are replaced.  Only a single row, or repeats of one row, can exceed
    ``limit``: they stay together in a shard of their own.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    hashed: Column = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - BITS)
    folder = new_work_dir(docs.sparkSession, "shards")
    docs.select(hashed.alias("hash"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")).write.parquet(folder)
    shards = build_directory(docs.sparkSession.read.schema("hash long, bytes long").parquet(folder), limit)
    directory = docs.sparkSession.sparkContext.broadcast((
        np.array([p << (BITS - depth) for p, depth, _ in shards], dtype=np.int64),
        np.array([f"{p:0{depth}b}" if depth else "" for p, depth, _ in shards], dtype=object),
        np.array([size for *_, size in shards], dtype=np.int64)))

    @F.pandas_udf("shard int, shard_prefix string, shard_bytes long")
    def place(hashes: pd.Series) -> pd.DataFrame:
        begins, names, sizes = directory.value
        shard = np.searchsorted(begins, hashes.to_numpy(dtype=np.int64), side="right") - 1
        return pd.DataFrame({"shard": shard, "shard_prefix": names[shard], "shard_bytes": sizes[shard]})

    kept = [c for c in docs.columns if c.lower() not in ("shard", "shard_prefix", "shard_bytes")]
    return docs.withColumn("_shard", place(hashed)).select(*kept, "_shard.*")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write one folder of Parquet files for each shard."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(folder)
