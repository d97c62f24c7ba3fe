"""Groups of account holders and suspected takeovers, on accounts made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from txnsentry import jobs
from txnsentry.operators.iterative import holder_identity_groups
from txnsentry.plans.history import takeover_suspects
from txnsentry.schemas import ACCOUNT_SCHEMA, TRANSACTION_SCHEMA
from txnsentry.sources import tables as TB
from tests.helpers import rows_of


def account(number, ssn=None, email=None, mobile=None):
    return ("A Holder", "", "", "", "TX", "", "", ssn, email, mobile, number)


@pytest.mark.parametrize("target_rows", [2, 10**6])
def test_shared_details_link_holders(spark, target_rows):
    rows = [account(9, "123-45-6789", "a@x.org"), account(2, "123456789", "B@x.org "), account(5, "-", " b@X.org", "555 1"), account(7, "", "", "(555)1"),
            account(1, "---", "  ", None), account(3, None, "c@x.org", "123456789"), account(4, "77", "d@x.org"), account(6, "7-7", "e@x.org")]
    found = holder_identity_groups(spark.createDataFrame(rows, ACCOUNT_SCHEMA), target_rows).collect()
    assert {r["account_number"]: tuple(r)[1:] for r in found} == {
        2: (2, 4, ["email_address", "ssn"]), 5: (2, 4, ["email_address", "mobile_number"]), 7: (2, 4, ["mobile_number"]), 9: (2, 4, ["ssn"]),
        4: (4, 2, ["ssn"]), 6: (4, 2, ["ssn"])}


def test_alerts_up_to_thirty_days_after_a_change(spark):
    start = dt.datetime(2026, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    usual = [(a, start, Decimal(10 + i % 2), "debit", None, "1", "X", "TX", 1, i) for a in (1, 2, 3) for i in range(200)]
    odd = [(a, when, Decimal(9000 + i), "debit", None, "1", "X", "TX", 1, 500 + i) for i, (a, when) in enumerate(
        [(1, day(9)), (1, day(10)), (1, day(40)), (1, day(40) + dt.timedelta(seconds=1)), (1, None), (2, day(10)), (3, day(21))])]
    versions = [(1, 1, None), (1, 2, day(10)), (2, 1, day(9)), (3, 1, None), (3, 2, day(5)), (3, 3, day(20)), (3, 4, day(20))]
    history = spark.createDataFrame(versions, "account_number long, version int, valid_from timestamp_ntz")
    accounts = spark.createDataFrame([account(a) for a in (1, 2, 3)], ACCOUNT_SCHEMA)
    found = takeover_suspects(spark.createDataFrame(usual + odd, TRANSACTION_SCHEMA), accounts, history)
    assert sorted((r["account_number"], r["tran_number"], r["version"], r["changed_at"]) for r in found.collect()) == [
        (1, 501, 2, day(10)), (1, 502, 2, day(10)), (3, 506, 4, day(20))]


def test_takeovers_equal_pairs_of_alerts_and_changes(spark, data_root):
    """The same from alerts of the grown tables and versions, compared pair by pair."""
    from txnsentry.operators.rules import amount_outliers
    from txnsentry.plans import load as L
    tables = f"{data_root}/sf0.01"
    txn, acct = TB.txn_store(spark, tables), TB.acct_store(spark, tables)
    grown = txn.unionByName(L.append_transactions(TB.txn_lines(spark, tables), txn))
    alerts = amount_outliers(grown, L.upsert_accounts(TB.acct_lines(spark, tables), acct), extra=["transaction_datetime"]).collect()
    changes = [r for r in jobs.account_history(spark, tables).collect() if r["version"] > 1]
    expected = []
    for a in alerts:
        when = a["transaction_datetime"]
        near = [(c["valid_from"], c["version"]) for c in changes if when and c["account_number"] == a["AccountNumber"]
                and dt.timedelta(0) <= when - c["valid_from"] <= dt.timedelta(days=30)]
        if near:
            expected.append((a["AccountNumber"], a["TransactionNumber"], max(near)[1], max(near)[0]))
    found = jobs.takeover_suspects(spark, tables).collect()
    assert sorted((r["account_number"], r["tran_number"], r["version"], r["changed_at"]) for r in found) == sorted(expected)
