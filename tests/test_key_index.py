"""The index of accepted keys against a plain-Python model of the feed rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txnsentry import jobs
from txnsentry.operators import validate as V
from txnsentry.plans import key_index as K
from txnsentry.plans import load as L
from txnsentry.session import new_work_dir
from txnsentry.sources import tables as TB
from tests import feed_model as M
from tests.helpers import assert_same_rows, rows_of


def by_rule(tables):
    store = pq.read_table(f"{tables}/txn_store.parquet", columns=["account_number", "tran_number"]).to_pylist()
    lines = {(r["account_number"], r["tran_number"]): [] for r in store}
    stored = set(lines)
    for r in M.classify_transactions(tables):
        if r["valid"]:
            lines.setdefault((r["row"]["account_number"], r["row"]["tran_number"]), []).append(r)
    rows = []
    for key, found in lines.items():
        first = [None] * 3 if key in stored else [found[0][c] for c in ("file_name", "line_no", "landed_at")]
        refused = found if key in stored else found[1:]
        rows.append((*key, "store" if key in stored else "file", *first, len(refused), max((r["landed_at"] for r in refused), default=None)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_index_matches_the_rules(spark, data_root, name):
    tables = f"{data_root}/{name}"
    assert_same_rows(rows_of(jobs.accepted_key_index(spark, tables)), by_rule(tables))


def test_stops_and_other_steps_change_nothing(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines, base = TB.txn_lines(spark, tables), new_work_dir(spark, "test-index")
    K.index_deliveries(lines, base, stop_after=3)
    lines.limit(5).write.parquet(f"{base}/steps/stopped/keys")     # a step that never finished
    K.index_store(TB.txn_store(spark, tables), base)
    K.index_deliveries(lines, base, files_per_step=5)
    K.index_deliveries(lines, base)
    K.index_store(TB.txn_store(spark, tables), base)
    assert_same_rows(rows_of(K.accepted_keys(spark, base)), by_rule(tables))


def test_a_load_by_the_index_adds_what_the_store_lacks(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines, store, base = TB.txn_lines(spark, tables), TB.txn_store(spark, tables), new_work_dir(spark, "test-index-load")
    names = sorted((r["landed_at"], r["file_name"]) for r in lines.select("landed_at", "file_name").distinct().collect())
    half = F.col("file_name").isin([n for _, n in names[:len(names) // 2]])
    K.index_store(store, base)
    added = []
    for delivery in (lines.where(half), lines.where(~half)):
        K.index_deliveries(delivery, base)
        for _ in range(2):                                          # repeating a load gives the same rows
            rows = rows_of(V.accepted_transactions(K.refuse_indexed(V.classify_transaction_lines(delivery), base)))
        added += rows
    assert_same_rows(sorted(added, key=repr), rows_of(L.append_transactions(lines, store)))


def test_all_steps_are_read_in_one_scan(spark, tmp_path):
    """However many steps the index has, and with some of its buckets or all."""
    for step in range(3):
        entries = spark.range(step, step + 2).selectExpr(
            "id as account_number", "1 as tran_number", f"named_struct('landed_at', timestamp_ntz '2026-01-0{step + 1}', 'file_name', 'f{step}', 'line_no', 2) as first",
            f"timestamp_ntz '2026-01-0{step + 1}' as last", "1L as lines")
        K._write_entries(entries, f"{tmp_path}/steps/{step}/keys")
        K.storage.touch(spark, f"{tmp_path}/_progress/{step}.done")
    index = K.accepted_keys(spark, str(tmp_path))
    assert index._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert sorted((r["account_number"], r["file_name"], r["refused"]) for r in index.collect()) == [
        (0, "f0", 0), (1, "f0", 1), (2, "f1", 1), (3, "f2", 0)]
    bucket = spark.sql("select 2L as account_number, 1 as tran_number").select(K._bucket()).first()[0]
    assert (2, 2) in [(r["account_number"], r["lines"]) for r in K._entries(spark, str(tmp_path), [bucket]).collect()]
