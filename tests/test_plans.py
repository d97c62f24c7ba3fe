"""Physical plans stay JVM-side, avoid Cartesian products and push work to the scan."""

from __future__ import annotations

import pytest

from txnsentry import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


STORE_QUERIES = ["amount_outliers", "location_mismatches", "account_debit_baseline", "sigma_sweep",
                 "running_net_flow", "prior_baseline_outliers", "impossible_travel", "velocity_bursts",
                 "amount_percentile_rank", "median_debit_by_account", "alert_summary_by_account",
                 "weekly_alert_counts", "merchant_catalog", "dormant_accounts", "heavy_hitter_merchants"]
LINE_QUERIES = ["parse_transaction_lines", "transaction_rejects", "duplicate_transaction_keys",
                "load_quality_by_file", "resent_files", "conflicting_redeliveries"]


@pytest.mark.parametrize("name", STORE_QUERIES + LINE_QUERIES)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                      "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan, f"{name}: {forbidden}"


def test_debit_filter_reaches_the_scan(spark, sf001):
    df = jobs.account_debit_baseline(spark, sf001)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in line]
    assert any("EqualTo(transaction_type,debit)" in line for line in scan)


def test_scans_read_only_needed_columns(spark, sf001):
    df = jobs.location_mismatches(spark, sf001)
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    txn_scan = next(line for line in scans if "txn_store" in line)
    assert "transaction_amount" not in txn_scan and "merchant_name" not in txn_scan


@pytest.mark.parametrize("name", ["running_net_flow", "prior_baseline_outliers", "impossible_travel",
                                  "velocity_bursts", "location_mismatches_asof", "amount_percentile_rank"])
def test_row_level_windows_are_split_below_the_account(spark, sf001, name):
    """Row-level windows partition by account and a time bucket, never by account alone."""
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        partition = line.rsplit("[", 2)[-2]
        over_buckets = "_b_" in line or "_edge" in line
        # Either the window is split by time bucket, or it runs over the small
        # per-(account, bucket) aggregate rather than over transactions.
        assert "_bucket" in partition or over_buckets, line
