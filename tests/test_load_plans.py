"""Writing loads: skip existing targets, idempotent appends, restartable file-by-file load."""

from __future__ import annotations


import pytest

from txnsentry.operators import validate as V
from txnsentry.plans import load as L
from txnsentry.schemas import TRANSACTION_COLUMNS, TRANSACTION_KEY
from txnsentry.session import new_work_dir
from txnsentry.sources import tables as TB
from tests.helpers import rows_of


def test_load_skips_existing_table(spark, sf001):
    lines = TB.txn_lines(spark, sf001)
    out = new_work_dir(spark, "load-twice")
    first = L.load_transaction_table(lines, f"{out}/t", f"{out}/q")
    assert not first.skipped and sum(first.rejects_by_reason.values()) > 0
    before = rows_of(spark.read.parquet(f"{out}/t"))
    second = L.load_transaction_table(lines, f"{out}/t", f"{out}/q2")
    assert second.skipped
    assert rows_of(spark.read.parquet(f"{out}/t")) == before


def test_append_twice_adds_nothing(spark, sf001):
    out = new_work_dir(spark, "append")
    TB.txn_store(spark, sf001).write.parquet(f"{out}/store")
    new = L.append_transactions(TB.txn_lines(spark, sf001), spark.read.parquet(f"{out}/store"))
    new.write.parquet(f"{out}/new")
    added = L.append_rows(spark, spark.read.parquet(f"{out}/new"), f"{out}/store")
    assert added == spark.read.parquet(f"{out}/new").count() > 0
    again = L.append_transactions(TB.txn_lines(spark, sf001), spark.read.parquet(f"{out}/store"))
    assert again.count() == 0
    store = spark.read.parquet(f"{out}/store")
    assert store.count() == store.select(*TRANSACTION_KEY).distinct().count()


def test_resume_after_stops_equals_full_load(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines = TB.txn_lines(spark, tables)
    base = new_work_dir(spark, "resume")
    L.resume_transaction_load(lines, base, stop_after=3)
    L.resume_transaction_load(lines, base, stop_after=4)
    final = L.resume_transaction_load(lines, base)
    assert rows_of(final.select(*TRANSACTION_COLUMNS)) == rows_of(V.load_transactions(lines))
    assert rows_of(L.resumed_quarantine(spark, base)) == rows_of(V.transaction_rejects(lines))
    # A further run finds every file finished and changes nothing.
    assert rows_of(L.resume_transaction_load(lines, base)) == rows_of(final)


def test_upsert_twice_is_stable(spark, sf001):
    lines = TB.acct_lines(spark, sf001)
    once = L.upsert_accounts(lines, TB.acct_store(spark, sf001))
    twice = L.upsert_accounts(lines, once)
    assert rows_of(once) == rows_of(twice)
    assert once.count() == once.select("account_number").distinct().count()
