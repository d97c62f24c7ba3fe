"""Stopped loads, changed feeds, bare quotes, exact multipliers and reports in their query's order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnsentry.functions.csv import split_csv_line
from txnsentry.functions.exact import multiplier_ratio, outside_band
from txnsentry.plans.load import load_transaction_table, resume_transaction_load
from txnsentry.session import new_work_dir
from txnsentry.sinks.report import sql_report_lines

LANDED = dt.datetime(2026, 4, 2)


def feed(spark, files):
    """Line tables made up for the test: a header and one transaction per number."""
    rows = [(name, at + 1, line, LANDED) for name, numbers in files.items() for at, line in enumerate(
        ["header", *[f'{n},04012026 10:00:00,5.00-,04022026,M1,5" PIPE CO TXUS,5,{n}' for n in numbers]])]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp_ntz")


def test_a_stopped_load_is_completed(spark):
    folder = new_work_dir(spark, "test-load")
    lines = feed(spark, {"a": [1, 2]})
    spark.range(3).write.parquet(f"{folder}/rejects")          # left by a load that stopped before its table
    result = load_transaction_table(lines, f"{folder}/table", f"{folder}/rejects")
    assert not result.skipped and spark.read.parquet(f"{folder}/table").count() == 2
    assert spark.read.parquet(f"{folder}/rejects").count() == 0
    assert load_transaction_table(lines, f"{folder}/table", f"{folder}/rejects").skipped


def test_a_resumed_load_follows_a_changed_feed(spark):
    base = new_work_dir(spark, "test-resume")
    resume_transaction_load(feed(spark, {"a": [1], "b": [2]}), base)
    found = resume_transaction_load(feed(spark, {"b": [2], "c": [3]}), base)
    assert sorted(r["tran_number"] for r in found.collect()) == [1, 2, 3]


@pytest.mark.parametrize("line,fields", [
    ('a,5" PIPE,b', ["a", '5" PIPE', "b"]), ('"a, b",c', ["a, b", "c"]), (',"x ""y"", z" ,', ["", 'x "y", z', ""]),
    ('"' * 9001 + ",b", None)])
def test_quotes(spark, line, fields):
    found = spark.createDataFrame([(line,)], "line string").select(split_csv_line(F.col("line"))).first()[0]
    assert fields is None and found or found == fields


def test_multipliers_are_exact_and_large_groups_fit(spark):
    assert multiplier_ratio(2.00001) == (200001, 100000)
    with pytest.raises(ValueError):
        multiplier_ratio(1.0123456789012)
    n = 5 * 10**10
    stats = [F.lit(str(v)).cast("decimal(38,0)") for v in (10**9, n, n * 100, n * 10_100)]
    assert spark.range(1).select(outside_band(*stats)).first()[0]


def test_reports_keep_the_order_and_names_of_the_query(spark):
    lines = sql_report_lines(spark.sql("SELECT id, id * 1.5, id FROM range(12) ORDER BY id DESC"), width=4)
    found = [r["line"].split() for r in lines.orderBy("line_no").collect()]
    assert found[0][0] == "id" and [f[0] for f in found[1:]] == [str(i) for i in range(11, -1, -1)]
