"""The alert log against whole screenings of single nights, and merchants against plain counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from txnsentry import jobs
from txnsentry.functions.exact import WIDE, band_limits, outside_band
from txnsentry.operators import validate as V
from txnsentry.operators.alerts import rule_alert_keys
from txnsentry.plans import load as L
from txnsentry.plans.nightly import alert_intervals, state_stages, write_alert_log
from txnsentry.schemas import TRANSACTION_KEY
from txnsentry.session import new_work_dir
from txnsentry.sources import tables as TB
from tests.feed_model import classify_transactions
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def log(spark, tables):
    return jobs.nightly_alert_log(spark, tables).collect()


def test_log_equals_a_whole_screening_of_each_night(spark, tables, log):
    txn_lines, acct_lines = TB.txn_lines(spark, tables), TB.acct_lines(spark, tables)
    nights = sorted({r[0] for r in txn_lines.select("landed_at").union(acct_lines.select("landed_at")).select(F.to_date("landed_at")).collect()})
    assert {r["raised"] for r in log} <= set(nights) and {r["cleared"] for r in log} <= {None, *nights}
    assert any(r["cleared"] for r in log)
    for night in (nights[0], nights[len(nights) // 3], nights[len(nights) // 2], nights[-1]):
        by_then = F.to_date("landed_at") <= F.lit(night)
        store, accounts = TB.txn_store(spark, tables), TB.acct_store(spark, tables)
        txn = store.unionByName(L.append_transactions(txn_lines.where(by_then), store))
        expected = rows_of(rule_alert_keys(txn, L.upsert_accounts(acct_lines.where(by_then), accounts)))
        standing = sorted(((r["rule"], r["AccountNumber"], r["TransactionNumber"]) for r in log
                           if r["raised"] <= night and (r["cleared"] is None or r["cleared"] > night)), key=repr)
        assert standing == expected


def test_runs_of_an_alert_do_not_touch(log):
    runs = defaultdict(list)
    for r in log:
        runs[r["rule"], r["AccountNumber"], r["TransactionNumber"]].append((r["raised"], r["cleared"]))
    for spans in runs.values():
        spans.sort()
        assert all(end is not None and end < start for (_, end), (start, _) in zip(spans, spans[1:]))


def test_busy_accounts_are_split_with_equal_results(spark, tables):
    first = F.lit("2026-03-29").cast("date")
    txn = TB.txn_store(spark, tables).withColumn("night", first)
    states = state_stages(TB.acct_lines(spark, tables), TB.acct_store(spark, tables), first)
    assert rows_of(alert_intervals(txn, states, target_rows=50)) == rows_of(alert_intervals(txn, states))


def test_stages_are_gone_through_once(spark, tables):
    """No filter on the alerts repeats the judging of all stages below it."""
    txn = TB.txn_store(spark, tables).withColumn("night", F.lit("2026-03-29").cast("date"))
    states = state_stages(TB.acct_lines(spark, tables), TB.acct_store(spark, tables), F.lit("2026-03-29").cast("date"))
    plan = alert_intervals(txn, states)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line.split("(")[0] and "until" in line]


@pytest.mark.parametrize("k", [0.5, 1.5, 2.0])
def test_band_limits_agree_with_the_exact_test(spark, k):
    baselines = [[5], [5, 5, 5], [1, 2], [-300, 0, 7], [999999999, 999999998], [10, 20, 30, 40, 1000], [1, 1, 1, 1, 1, 1, 1, 2]]
    stats = spark.createDataFrame([(i, len(b), sum(b), sum(x * x for x in b)) for i, b in enumerate(baselines)], "i int, n long, s long, q long") \
        .select("i", "n", *[F.col(c).cast(WIDE).alias(c) for c in "sq"])
    low, high = band_limits(F.col("n"), F.col("s"), F.col("q"), k)
    limits = stats.select("*", low.alias("low"), high.alias("high"))
    near = limits.select("*", F.explode(F.array(*[F.col(c) + d for c in ("low", "high") for d in (-2, -1, 0, 1, 2)])).alias("x"))
    wrong = near.where(outside_band(F.col("x").cast(WIDE), F.col("n"), F.col("s"), F.col("q"), k) != ((F.col("x") < F.col("low")) | (F.col("x") > F.col("high"))))
    assert wrong.collect() == []


def test_log_without_deliveries_is_empty(spark, tables):
    out = new_work_dir(spark, "no-nights")
    nothing = TB.txn_lines(spark, tables).limit(0)
    write_alert_log(spark, nothing, nothing, TB.txn_store(spark, tables), TB.acct_store(spark, tables), out)
    assert spark.read.parquet(f"{out}/alert_log").count() == 0


def test_full_names_against_plain_counts(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        spelled = defaultdict(list)
        for line in classify_transactions(tables):
            if line["reason"] is None and line["fields"][4]:
                spelled[line["fields"][4]].append(tuple(w for w in re.split("[ \t]+", line["fields"][5]) if w))
        expected = []
        for merchant, lists in spelled.items():
            begins = Counter(words[:n] for words in lists for n in range(1, len(words) + 1))
            name = max((b for b, n in begins.items() if 10 * n >= 9 * len(lists)), key=len, default=None)
            expected.append((merchant, len(lists), len(set(lists)), " ".join(name) if name else None))
        assert rows_of(jobs.merchant_full_names(spark, tables)) == sorted(expected, key=repr)


def test_keys_delivered_very_often_are_split_with_equal_results(spark, tables):
    lines = TB.txn_lines(spark, tables)
    copies = lines.where("line_no = 2").limit(1).crossJoin(spark.range(500)).select(
        F.lit("again").alias("file_name"), (F.col("id") + 2).cast("int").alias("line_no"), "line", "landed_at")
    lines = lines.unionByName(copies)
    columns = ["file_name", "line_no", "reject_reason", *TRANSACTION_KEY]
    split = V.classify_transaction_lines(lines, target_rows=20)
    assert rows_of(split.select(*columns)) == rows_of(V.classify_transaction_lines(lines).select(*columns))
    assert split.where("file_name = 'again' and reject_reason = 'duplicate_key'").count() >= 499


def test_added_rows_and_rejects_are_counted_beside_them(spark, tables):
    out = new_work_dir(spark, "counts")
    store = TB.txn_store(spark, tables)
    result = L.add_rows_beside(V.classify_transaction_lines(TB.txn_lines(spark, tables)), store, TRANSACTION_KEY, [],
                               f"{out}/added", f"{out}/rejects", f"{out}/counts")
    counts = {r["outcome"]: r["lines"] for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts.pop("added") == result.rows_added == spark.read.parquet(f"{out}/added").count() > 0
    assert counts == {r["reject_reason"]: r["lines"] for r in V.reject_counts(spark.read.parquet(f"{out}/rejects")).collect()}
    both = spark.read.parquet(TB.table_path(tables, "txn_store"), f"{out}/added")
    assert both.count() == store.count() + result.rows_added == both.select(*TRANSACTION_KEY).distinct().count()
    assert L.append_transactions(TB.txn_lines(spark, tables), both).count() == 0
    rejects = L.quarantine_transaction_lines(TB.txn_lines(spark, tables), f"{out}/again")
    assert {r["outcome"]: r["lines"] for r in spark.read.parquet(f"{out}/again_counts").collect()} == rejects == counts
