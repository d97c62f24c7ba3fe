"""Edge cases of loading, both rules and the reports, on small invented inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from txnsentry.operators import rules as R
from txnsentry.operators import validate as V
from txnsentry.schemas import ACCOUNT_SCHEMA, TRANSACTION_SCHEMA
from txnsentry.session import new_work_dir
from txnsentry.sinks import report as P
from txnsentry.sources.lines import read_line_files

HEADER = "acct_no,txn_datetime,amount,post_date,merchant_no,merchant_desc,mcc,txn_no"
# Invented transaction lines exercising every loader rule, in delivery order.
TXN_LINES = [
    "101,03052021 14:07:09,12.50-,3062021,000123,CORNER CAFE AUSTIN TXUS,5812,1",
    "101,03062021 9:05:00,40.00+,03082021,A7X,PAYAPP*REFUND AUSTIN TX,6536,2",
    "101,12302020 23:59:59, 7.25 ,12312020,88,JO'S DELI NEWARK NJUS,5814,3",
    "101,03072021 10:00:00,-3.00,3082021,88,KIOSK AUSTIN tx,5814,4",
    "101,03072021 11:00:00,9.00-,3082021,88,BOOKS\t\tAustin TXUS,5942,15",
    "101,03082021 08:00:00,99.00-,3092021,88,SECOND COPY TXUS,5814,1",
    "101,03082021,5.00-,3092021,88,SHOP TXUS,5814,6",
    "101,02302021 08:00:00,5.00-,3092021,88,SHOP TXUS,5814,7",
    "101,03082021 08:00:00,,3092021,88,SHOP TXUS,5814,8",
    "101,03082021 08:00:00,5.00-,,88,SHOP TXUS,5814,9",
    "101,03082021 08:00:00,5.00-,3092021,88,US,5814,10",
    "101,03082021 08:00:00,5.00-,3092021,88,SHOP TXUS,,11",
    "101,03082021 08:00:00,5.00-",
    "101,03092021 08:00:00,6.00-,3102021,88,SHOP TXUS,5814,6",
]
EXPECTED_REASONS = {7: "duplicate_key", 8: "bad_datetime", 9: "bad_datetime", 10: "bad_amount",
                    11: "bad_post_date", 12: "bad_descriptor", 13: "bad_integer", 14: "field_count"}


@pytest.fixture(params=["\n", "\r\n"], ids=["LF", "CRLF"])
def txn_file_lines(spark, request):
    folder = new_work_dir(spark, "raw-csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "day1.csv"), "w", newline="") as fh:
        fh.write(request.param.join([HEADER, *TXN_LINES]) + request.param)
    return read_line_files(spark, folder)


def test_raw_file_becomes_numbered_lines(txn_file_lines):
    got = sorted((r["line_no"], r["line"].rstrip("\r")) for r in txn_file_lines.collect())
    assert got == list(enumerate([HEADER, *TXN_LINES], start=1))


def test_loader_rules(txn_file_lines):
    classified = {r["line_no"]: r for r in V.classify_transaction_lines(txn_file_lines).collect()}
    assert {n: r["reject_reason"] for n, r in classified.items() if r["reject_reason"]} == EXPECTED_REASONS
    ok = {n: r for n, r in classified.items() if r["reject_reason"] is None}
    assert sorted(ok) == [2, 3, 4, 5, 6, 15]
    assert ok[2]["transaction_amount"] == Decimal("12.50") and ok[2]["transaction_type"] == "debit"
    assert ok[2]["post_date"] == dt.date(2021, 3, 6) and ok[2]["merchant_number"] == "000123"
    assert (ok[2]["merchant_name"], ok[2]["merchant_state"]) == ("CORNER", "TX")
    assert ok[3]["transaction_type"] == "deposit" and ok[3]["transaction_amount"] == Decimal("40.00")
    assert ok[3]["transaction_datetime"] == dt.datetime(2021, 3, 6, 9, 5, 0)
    assert (ok[4]["transaction_amount"], ok[4]["merchant_name"], ok[4]["merchant_state"]) == (Decimal("7.25"), "JO'S", "NJ")
    assert ok[5]["transaction_amount"] == Decimal("-3.00") and ok[5]["merchant_state"] == "tx"
    assert ok[6]["merchant_name"] == "BOOKS\t\tAustin" and ok[6]["tran_number"] == 15
    assert ok[15]["tran_number"] == 6


def test_quoted_fields_and_padding(spark):
    lines = spark.createDataFrame([
        ("f", 1, "h", dt.datetime(2021, 1, 1)),
        ("f", 2, ' 7 , 03052021 14:07:09 ,"1,50-",3062021,"A ""Q"" B","CAFE, THE  TXUS",5812, 9 \r',
         dt.datetime(2021, 1, 1)),
        ("f", 3, "", dt.datetime(2021, 1, 1)),
    ], "file_name string, line_no int, line string, landed_at timestamp_ntz")
    from txnsentry.sources.lines import parse_transaction_lines
    rows = {r["line_no"]: r for r in parse_transaction_lines(lines).collect()}
    assert [rows[2][f"f{i}"] for i in range(1, 9)] == [
        "7", "03052021 14:07:09", "1,50-", "3062021", 'A "Q" B', "CAFE, THE  TXUS", "5812", "9"]
    assert rows[3]["n_fields"] == 1 and rows[3]["f1"] == "" and rows[3]["f2"] is None
    reasons = {r["line_no"]: r["reject_reason"] for r in V.classify_transaction_lines(lines).collect()}
    assert reasons == {2: "bad_amount", 3: "field_count"}


def _txn(rows):
    out = []
    for i, (acct, amount, kind, state) in enumerate(rows, start=1):
        out.append((acct, dt.datetime(2021, 1, 1, 0, 0, i), Decimal(amount), kind, dt.date(2021, 1, 2),
                    "M1", f"SHOP{i}", state, 5411, i))
    return out


def test_amount_rule_cases(spark):
    rows = []
    rows += [(1, "10", "debit", "TX")] * 5 + [(1, "100", "debit", "TX")]
    rows += [(2, "100", "debit", "TX")] * 5 + [(2, "10", "debit", "TX")]
    rows += [(3, "10", "debit", "TX")] * 4 + [(3, "100", "debit", "TX")]
    rows += [(4, "0.10", "debit", "TX")] * 3
    rows += [(5, "50", "debit", "TX"), (5, "5", "deposit", "TX"), (5, "50", "deposit", "TX")]
    rows += [(6, "10", "deposit", "TX"), (6, "9000", "deposit", "TX")]
    rows += [(7, "10", "debit", "TX"), (7, "20", "debit", "TX"), (7, "4.99", "deposit", "TX"),
             (7, "5", "deposit", "TX"), (7, "25", "deposit", "TX"), (7, "25.01", "deposit", "TX")]
    txn = spark.createDataFrame(_txn(rows), TRANSACTION_SCHEMA)
    accounts = spark.createDataFrame(
        [(f"N{a}", "", "", "", "TX", "", "", "", "", "", a) for a in range(1, 8)], ACCOUNT_SCHEMA)
    got = sorted((r["AccountNumber"], str(r["TransactionAmount"])) for r in R.amount_outliers(txn, accounts).collect())
    assert got == [(1, "100.00"), (2, "10.00"), (5, "5.00"), (7, "25.01"), (7, "4.99")]


def test_location_rule_cases(spark):
    rows = [(1, "1", "debit", "TX"), (1, "1", "debit", "NJ"), (1, "1", "deposit", "NJ"), (1, "1", "debit", "tx"),
            (2, "1", "debit", "TX"), (3, "1", "debit", "TX"), (4, "1", "debit", "TX"), (1, "1", "debit", "X ")]
    txn = spark.createDataFrame(_txn(rows), TRANSACTION_SCHEMA)
    accounts = spark.createDataFrame([
        ("A", "", "", "", "TX", "", "", "", "", "", 1),
        ("B", "", "", "", "", "", "", "", "", "", 2),
        ("C", "", "", "", None, "", "", "", "", "", 3),
    ], ACCOUNT_SCHEMA)
    got = sorted((r["AccountNumber"], r["TransactionNumber"]) for r in R.location_mismatches(txn, accounts).collect())
    assert got == [(1, 2), (1, 3), (1, 8), (2, 5)]


def test_report_lines(spark):
    alerts = spark.createDataFrame([
        ("Jo Doe", 7, 2, "SHOP", Decimal("10000.00")),
        ("A" * 40, 3, 1, "SHOP", Decimal("-5.00")),
    ], "Name string, AccountNumber bigint, TransactionNumber int, Merchant string, TransactionAmount decimal(10,2)")
    lines = [r["line"] for r in P.amount_report_lines(alerts).orderBy("line_no").collect()]
    assert lines[0].split() == ["Name", "Account", "Number", "Transaction", "Number", "Merchant",
                                "Transaction", "Amount"]
    assert len(lines[0]) == 155 and len(lines[2]) == 155
    assert lines[1].startswith("A" * 40 + " 3 ") and "-5.00" in lines[1]
    assert lines[2].rstrip().endswith("10000.00")
    empty = P.amount_report_lines(alerts.limit(0)).collect()
    assert [r["line_no"] for r in empty] == [1]


def test_line_numbers_survive_split_reads(spark):
    """A file read in many parallel splits keeps exact line numbers (lines are made up)."""
    folder = new_work_dir(spark, "split-csv")
    os.makedirs(folder)
    body = [f"{i % 97},03052021 14:07:09,{i}.00-,3062021,88,SHOP {i} TXUS,5812,{i}" for i in range(20000)]
    with open(os.path.join(folder, "big.csv"), "w", newline="") as fh:
        fh.write("\r\n".join([HEADER, *body]) + "\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        lines = read_line_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(n, text + "\r") for n, text in enumerate([HEADER, *body], start=1)]
