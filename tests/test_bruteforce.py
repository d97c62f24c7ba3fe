"""Queries without reference SQL, checked against plain-Python versions or stated bounds."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txnsentry import jobs
from txnsentry.operators import rules as R
from txnsentry.sources import tables as TB
from tests import feed_model as M
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def store(sf001):
    return pq.read_table(f"{sf001}/txn_store.parquet").to_pylist()


def _cents(v):
    return int(Decimal(v) * 100)


def test_iterative_trimmed_outliers(spark, sf001, store):
    remaining: dict = {}
    for r in store:
        if r["transaction_type"] == "debit":
            remaining.setdefault(r["account_number"], []).append(r)
    expected = []
    for acct, debits in remaining.items():
        rnd = 0
        while True:
            rnd += 1
            n = len(debits)
            s = sum(_cents(d["transaction_amount"]) for d in debits)
            q = sum(_cents(d["transaction_amount"]) ** 2 for d in debits)
            out = [d for d in debits if (n * _cents(d["transaction_amount"]) - s) ** 2 > 4 * (n * q - s * s)]
            if not out:
                break
            expected += [(acct, d["tran_number"], d["transaction_amount"], rnd) for d in out]
            debits = [d for d in debits if d not in out]
    got = rows_of(jobs.iterative_trimmed_outliers(spark, sf001))
    assert got == sorted(expected, key=repr)
    first = {(a, t) for a, t, _, r in expected if r == 1}
    rule = R.flag_amount_outliers(TB.txn_store(spark, sf001), extra=["transaction_type"]) \
        .where(F.col("transaction_type") == "debit")
    assert first == {(r["account_number"], r["tran_number"]) for r in rule.collect()}


def test_shared_merchant_components(spark, sf001, store):
    users: dict = {}
    for r in store:
        if r["merchant_number"] is not None:
            users.setdefault(r["merchant_number"], set()).add(r["account_number"])
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for accts in users.values():
        if 2 <= len(accts) <= 5:
            accts = sorted(accts)
            linked.update(accts)
            for a in accts[1:]:
                parent[find(a)] = find(accts[0])
    comps: dict = {}
    for a in linked:
        comps.setdefault(find(a), []).append(a)
    expected = [(a, min(members), len(members)) for members in comps.values() for a in members]
    assert rows_of(jobs.shared_merchant_components(spark, sf001)) == sorted(expected, key=repr)


def test_approx_distinct_merchants_within_bounds(spark, sf001, store):
    exact: dict = {}
    for r in store:
        exact.setdefault(r["account_number"], set())
        if r["merchant_number"] is not None:
            exact[r["account_number"]].add(r["merchant_number"])
    got = {r["account_number"]: r["merchants"] for r in jobs.approx_distinct_merchants(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[a] - len(m)) / max(len(m), 1) for a, m in exact.items()]
    assert all(got[a] == 0 for a, m in exact.items() if not m)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_category_quantiles_within_bounds(spark, sf001, store):
    by_cat: dict = {}
    for r in store:
        if r["transaction_type"] == "debit" and r["merchant_category"] is not None:
            by_cat.setdefault(r["merchant_category"], []).append(r["transaction_amount"])
    for row in jobs.approx_category_quantiles(spark, sf001).collect():
        values = by_cat[row["merchant_category"]]
        c = len(values)
        assert row["debits"] == c
        for q, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * c
            assert sum(x <= v for x in values) >= (q - 0.01) * c


def test_location_mismatches_asof(spark, sf001):
    txn = M.classify_transactions(sf001)
    accts = M.classify_accounts(sf001)
    store = pq.read_table(f"{sf001}/acct_store.parquet").to_pylist()
    history: dict = {}
    for s in store:
        history[s["account_number"]] = [(None, s["state"], dict(s))]
    cols = ["name", "street_address", "unit", "city", "state", "zip", "dob", "ssn", "email_address",
            "mobile_number"]
    for r in accts:
        if not r["valid"]:
            continue
        row = r["row"]
        h = history.setdefault(row["account_number"], [])
        if not h or any(h[-1][2][c] != row[c] for c in cols):
            h.append((r["landed_at"], row["state"], row))
    expected = []
    for r in txn:
        if r["reason"] is not None:
            continue
        row = r["row"]
        versions = history.get(row["account_number"], [])
        for i, (start, state, _) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            if (start is None or start <= r["landed_at"]) and (end is None or end > r["landed_at"]):
                if state is not None and state.casefold() != row["merchant_state"].casefold():
                    expected.append((row["account_number"], row["tran_number"], i + 1, state,
                                     row["merchant_state"]))
    assert rows_of(jobs.location_mismatches_asof(spark, sf001)) == sorted(expected, key=repr)


def test_rescreen_matches_full_recomputation(spark, sf001):
    from txnsentry.plans.load import append_transactions
    txn, acct = TB.txn_store(spark, sf001), TB.acct_store(spark, sf001)
    appended = append_transactions(TB.txn_lines(spark, sf001), txn)
    combined = txn.unionByName(appended)
    touched = appended.select("account_number").distinct()
    full_after = R.amount_outliers(combined, acct)
    expected = full_after.join(touched.withColumnRenamed("account_number", "AccountNumber"),
                               "AccountNumber", "left_semi")
    assert rows_of(jobs.rescreen_touched_accounts(spark, sf001)) == rows_of(
        expected.select(*full_after.columns))
    before = {(r[0], r[1]) for r in R.amount_outliers(txn, acct).select("AccountNumber", "TransactionNumber").collect()}
    after = {(r[0], r[1]) for r in full_after.select("AccountNumber", "TransactionNumber").collect()}
    changes = sorted([(a, t, "new") for a, t in after - before] + [(a, t, "cleared") for a, t in before - after])
    assert rows_of(jobs.alert_changes_after_append(spark, sf001)) == sorted(changes, key=repr)


def test_screening_run_matches_rules_on_loaded_tables(spark, sf001):
    from txnsentry.operators import validate as V
    got = rows_of(jobs.screening_run(spark, sf001))
    txn = V.load_transactions(TB.txn_lines(spark, sf001))
    acct = V.load_accounts(TB.acct_lines(spark, sf001))
    amount = R.amount_outliers(txn, acct).select(F.lit("amount"), "AccountNumber", "TransactionNumber", "Name")
    location = R.location_mismatches(txn, acct).select(F.lit("location"), "AccountNumber", "TransactionNumber", "Name")
    assert got == rows_of(amount.union(location))


def test_report_lines_follow_alerts(spark, sf001):
    lines = [r["line"] for r in jobs.amount_report_lines(spark, sf001).orderBy("line_no").collect()]
    alerts = sorted(jobs.amount_outliers(spark, sf001).collect(), key=lambda r: (r[1], r[2]))
    assert len(lines) == len(alerts) + 1
    for line, a in zip(lines[1:], alerts):
        cells = [str(v) for v in a]
        assert line == "".join(c.ljust(30) + " " for c in cells)


def test_sigma_sweep_never_rises(spark, sf001):
    rows = sorted(jobs.sigma_sweep(spark, sf001).collect())
    assert [r["k"] for r in rows] == [1.5, 2.0, 2.5, 3.0]
    assert all(a["flagged"] >= b["flagged"] and a["accounts"] >= b["accounts"] for a, b in zip(rows, rows[1:]))
    assert rows[1]["flagged"] == R.flag_amount_outliers(TB.txn_store(spark, sf001)).count()
