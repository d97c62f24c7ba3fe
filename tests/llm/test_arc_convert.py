"""Archives: written within their size, and converted without loss."""

import gzip
import hashlib

from pyspark.sql import functions as F

from txnsentry.llm.arc_convert import read_arc, read_warc, to_warc, write_warc


def test_archives_end_at_their_size(spark, tmp_path):
    # Invented records of 1,000 bytes and more, one of them larger than an archive, with bytes that are no UTF-8.
    head = "WARC/1.0\r\nNumber: {}\r\nContent-Length: {}\r\n\r\n"
    sizes = [1000] * 9 + [9000] + [1000] * 10
    rows = [(bytearray(head.format(i, size).encode() + b"\xff" * size),) for i, size in enumerate(sizes)]
    records = spark.createDataFrame(rows, "record binary").coalesce(1).select(F.col("record").cast("string"))
    write_warc(records, f"{tmp_path}/warc", archive_bytes=4000)
    found = read_warc(spark, f"{tmp_path}/warc").select(
        "path", F.col("fields")["number"].cast("int").alias("number"), F.octet_length("payload").alias("bytes")).collect()
    assert sorted((row.number, row.bytes) for row in found) == list(enumerate(sizes))
    archives = {path: [row.bytes for row in found if row.path == path] for path in {row.path for row in found}}
    assert len(archives) >= 5 and all(sum(held) - max(held) < 4000 for held in archives.values())
    write_warc(records.limit(0), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0


def test_records_of_both_versions_are_converted_whole(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    # Invented payloads: one that comes three times, a short one that comes twice, and odd bytes.
    bodies = [b"x" * 100, b"short", b"x" * 100, b"short", b"", b"\xff\r\n\r\nWARC/1.0\n" * 30, b"x" * 100]

    def archive(version, names, line, records):
        about = f"{version} 0 Test\n{names}".encode()
        out = line("filedesc://t.arc", 20200101000000, len(about)) + about + b"\n"
        return out + b"".join(line(f"http://t/{i}", 20200102000000 + i, len(http + bodies[i])) + http + bodies[i] + b"\n" for i in records)

    one = archive(1, "URL IP-address Archive-date Content-type Archive-length",
                  lambda url, date, size: f"{url} 192.0.2.1 {date} text/html {size}\n".encode(), [3, 4, 5, 6])
    two = archive(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
                  lambda url, date, size: f"{url} 192.0.2.1 {date} text/html 200 - - 0 t.arc {size}\n".encode(), [0, 1, 2])
    files = spark.createDataFrame([("one", bytearray(one)), ("two", bytearray(gzip.compress(two))), ("none", None)], "path string, content binary")
    write_warc(to_warc(read_arc(files)), f"{tmp_path}/converted")
    found = {row.fields["warc-target-uri"]: row for row in read_warc(spark, f"{tmp_path}/converted").collect()}
    assert len(found) == len(bodies)
    for i, body in enumerate(bodies):
        row = found[f"http://t/{i}"]
        again = i in (2, 6)
        assert row.fields["warc-type"] == ("revisit" if again else "response")
        assert row.fields.get("warc-refers-to-target-uri") == ("http://t/0" if again else None)
        assert bytes(row.payload) == (b"" if again else body) and bytes(row.head) == http
        assert row.fields["warc-payload-digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
        assert row.fields["warc-date"] == f"2020-01-02T00:00:0{i}Z"
