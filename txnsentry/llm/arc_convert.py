r"""Converter from legacy ARC archives to WARC archives.

An ARC file starts with a ``filedesc`` record that says which version it has
and names the fields of every later header line; each record is such a line, a
payload of the declared length and a line break.  Version 1 lines hold URL, IP,
date, type and length; version 2 adds result code, checksum, location, offset
and file name.

The converter gives each record what WARC asks for and ARC lacks: an
identifier, an ISO timestamp, a type and a payload digest.  Payloads seen before
become ``revisit`` records that point to the first.  Archives are written by
Spark's text sink with CRLF CRLF between records, which is the WARC layout, so
any Hadoop file system takes them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators.skew import hot_from_counts, salted_join

LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 << 20        # record bytes after which a written archive ends; readers hold whole archives
_BATCH_BYTES = 8 << 20          # payload bytes handed from Python to Spark at once
_GAP = "\r\n\r\n"

ARC_FIELDS = "path string, offset long, url string, ip string, archived_at string, content_type string, head binary, payload binary"
WARC_FIELDS = "path string, offset long, fields map<string,string>, head binary, payload binary"


def _unpacked(content: bytes) -> bytes:
    """The content of a plain archive, or of one made of gzip members."""
    out = []
    while content.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(wbits=31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out) if out else content


def _http_split(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line that ends it, and body; a block without HTTP is all body."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end > 3 else (b"", block)


def parse_arc(path: str, content: bytes) -> Iterator[tuple]:
    """Records of one ARC file as ``ARC_FIELDS``; raises ``ValueError`` where a header or length is broken."""
    content = _unpacked(content)
    at, names = 0, None
    while at < len(content):
        if content[at:at + 1] == b"\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r").split(" ")
        if names is None and not line[0].startswith("filedesc:"):
            raise ValueError(f"{path}: no filedesc record at the start")
        start, size = end + 1, line[-1]
        if end < 0 or not size.isdecimal() or start + int(size) > len(content) or names and len(line) != len(names):
            raise ValueError(f"{path}: broken record header at byte {at}")
        block = content[start:start + int(size)]
        if names is None:
            # The block's second line names the fields, as its version has them.
            names = block.decode("utf-8", "replace").splitlines()[1].split(" ")
        else:
            fields = dict(zip(names, line))
            yield (path, at, fields["URL"], fields["IP-address"], fields["Archive-date"], fields["Content-type"],
                   *_http_split(block))
        at = start + int(size)


def parse_warc(path: str, content: bytes) -> Iterator[tuple]:
    """Records of one WARC file as ``WARC_FIELDS``, with field names in lower case."""
    content, at = _unpacked(content), 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"{path}: no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = end + 4, int(fields["content-length"])
        if start + size > len(content):
            raise ValueError(f"{path}: record cut short at byte {at}")
        yield (path, at, fields, *_http_split(content[start:start + size]))
        at = start + size + 4


def _read(files: DataFrame, parse, schema: str) -> DataFrame:
    names = re.findall(r"(\w+) [\w<,>]+(?:, |$)", schema)

    def records(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in parse(path, content or b""):
                    rows.append(row)
                    held += len(row[-1]) + len(row[-2])
                    if held >= _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)

    return files.select("path", "content").mapInPandas(records, schema)


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files given as ``path`` and ``content``, as Spark's ``binaryFile`` source reads them.

    Null and empty contents hold no records.
    """
    return _read(files, parse_arc, ARC_FIELDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in a folder, whatever their names end in."""
    return _read(spark.read.format("binaryFile").load(path), parse_warc, WARC_FIELDS)


def _record_id(*about: Column) -> Column:
    """A name-based identifier: the same capture gets the same one in every run."""
    digest = F.sha2(F.concat_ws(" ", *about), 256)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws(
        "-", *(F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def find_revisits(records: DataFrame, order: Column, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Records whose payload of ``least_bytes`` or more came before, with the first record holding it.

    Returns ``record_id``, ``first_id`` and ``first_url``.  The first is that with
    the smallest ``order``, then the smallest identifier.  A payload that very many
    records share is spread over several tasks.
    """
    seen = records.where(F.octet_length("payload") >= least_bytes).select(
        "record_id", F.sha2("payload", 256).alias("digest"), F.struct(order.alias("order"), "record_id", "url").alias("seen"))
    firsts = seen.groupBy("digest").agg(F.min("seen").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    joined = salted_join(seen, firsts, ["digest"], ["record_id"], hot=hot_from_counts(firsts, ["digest"], "copies"))
    return joined.where(F.col("record_id") != F.col("first.record_id")).select(
        "record_id", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url"))


def to_warc(arc: DataFrame, order: Column | None = None) -> DataFrame:
    """WARC records, one string column ``record`` each, from the records of ``read_arc``.

    HTTP captures become ``response``, all others ``resource``, and repeated payloads
    ``revisit`` (see ``find_revisits``; the order is by archive date unless given).
    A revisit keeps its HTTP header, digest and length but not its payload.
    Dates that are no 14 digits are taken as 1970.
    """
    arc = arc.withColumn("record_id", _record_id(F.col("path"), F.col("offset").cast("string"), F.col("url"), F.col("archived_at")))
    revisits = find_revisits(arc, F.col("archived_at") if order is None else order)
    known = F.col("first_id").isNotNull()
    date = F.coalesce(F.try_to_timestamp(F.col("archived_at"), F.lit("yyyyMMddHHmmss")), F.lit("1970-01-01").cast("timestamp"))
    block = F.when(known, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.octet_length("head") > 0
    fields = {
        "WARC-Type": F.when(known, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "Content-Type": F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2("payload", 256)),
        "X-Payload-Length": F.octet_length("payload").cast("string"),
        "WARC-Refers-To": F.col("first_id"),
        "WARC-Refers-To-Target-URI": F.col("first_url"),
        "WARC-Profile": F.when(known, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.0"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    record = F.concat(F.encode(header, "UTF-8"), F.encode(F.lit(_GAP), "UTF-8"), block).cast("string")
    return arc.join(revisits, "record_id", "left").select(record.alias("record"))


def write_warc(records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write WARC records as gzip archives into a new folder.

    An archive ends with the record that reaches ``archive_bytes``, before
    compression.  The n-th archives of all tasks share a subfolder.
    """
    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64)
            begins = held + np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(begins // archive_bytes)], names=["record", "archive"])
            held += int(sizes.sum())

    records.select("record").mapInArrow(numbered, "record string, archive long").write.partitionBy("archive").option("lineSep", _GAP).option("compression", "gzip").text(path)
