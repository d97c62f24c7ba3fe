"""Shards: whole, within their limit and split no further than needed."""

import pytest

from txnsentry.llm.hash_shards import assign_shards, write_shards
from txnsentry.session import new_work_dir


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "é" * (i % 50), "x") for i in range(3000)] + [(None, None, None), (1, "", "x"), (9999, "z" * 5000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, bytes string")


def test_shards_hold_all_rows_within_the_limit(docs):
    placed = assign_shards(docs, limit=4000).toPandas()
    assert len(placed) == docs.count()
    sizes = placed["text"].map(lambda t: len((t or "").encode())).groupby(placed["shard"]).sum()
    told = placed.groupby("shard")["shard_bytes"].first()
    assert (sizes == told).all()
    assert (sizes > 4000).sum() == 1 and sizes.max() < 5000 + 4000
    prefixes = placed.groupby("shard")["shard_prefix"].first()
    assert prefixes.is_unique and prefixes.is_monotonic_increasing
    # No two halves of a shard would have fitted together.
    by_prefix = dict(zip(prefixes, sizes))
    for prefix, size in by_prefix.items():
        other = prefix[:-1] + str(1 - int(prefix[-1]))
        assert other not in by_prefix or size + by_prefix[other] > 4000


def test_one_shard_where_all_fits_and_none_for_no_rows(docs):
    assert {tuple(r) for r in assign_shards(docs, limit=1 << 30).select("shard", "shard_prefix").collect()} == {(0, "")}
    assert assign_shards(docs.limit(0), limit=10).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, limit=0)


def test_written_shards_read_back(spark, docs):
    folder = new_work_dir(spark, "test-shards")
    placed = assign_shards(docs, limit=20_000)
    write_shards(placed, folder)
    assert spark.read.parquet(folder).groupBy("shard").count().orderBy("shard").collect() == placed.groupBy("shard").count().orderBy("shard").collect()


def test_shards_of_an_earlier_run_are_replaced(docs):
    again = assign_shards(assign_shards(docs, limit=4000).withColumnRenamed("shard", "Shard"), limit=1 << 30)
    assert again.columns == [*docs.columns, "shard", "shard_prefix", "shard_bytes"]
    assert again.select("shard").distinct().count() == 1
