"""Line-based queries against the plain-Python model of the feed rules."""

from __future__ import annotations


import pyarrow.parquet as pq
import pytest

from txnsentry import jobs
from txnsentry.schemas import ACCOUNT_COLUMNS, TRANSACTION_COLUMNS
from tests import feed_model as M
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def txn_model(tables):
    return M.classify_transactions(tables)


@pytest.fixture(scope="module")
def acct_model(tables):
    return M.classify_accounts(tables)


def _norm(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_parse_transaction_lines(spark, tables, txn_model):
    expected = [(r["file_name"], r["line_no"], len(r["fields"]),
                 *[r["fields"][i] if i < len(r["fields"]) else None for i in range(8)]) for r in txn_model]
    assert_same_rows(rows_of(jobs.parse_transaction_lines(spark, tables)), _norm(expected))


def test_transaction_rejects(spark, tables, txn_model):
    expected = [(r["file_name"], r["line_no"], r["line"], r["reason"]) for r in txn_model if r["reason"]]
    assert_same_rows(rows_of(jobs.transaction_rejects(spark, tables)), _norm(expected))


def test_load_transactions(spark, tables, txn_model):
    expected = [tuple(r["row"][c] for c in TRANSACTION_COLUMNS) for r in txn_model if r["reason"] is None]
    got = jobs.load_transactions(spark, tables)
    assert got.columns == TRANSACTION_COLUMNS
    assert_same_rows(rows_of(got), _norm(expected))


def test_parse_and_load_accounts(spark, tables, acct_model):
    expected = [(r["file_name"], r["line_no"], len(r["fields"]),
                 *[r["fields"][i] if i < len(r["fields"]) else None for i in range(12)]) for r in acct_model]
    assert_same_rows(rows_of(jobs.parse_account_lines(spark, tables)), _norm(expected))
    rejects = [(r["file_name"], r["line_no"], r["line"], r["reason"]) for r in acct_model if r["reason"]]
    assert_same_rows(rows_of(jobs.account_rejects(spark, tables)), _norm(rejects))
    loaded = [tuple(r["row"][c] for c in ACCOUNT_COLUMNS) for r in acct_model if r["reason"] is None]
    assert_same_rows(rows_of(jobs.load_accounts(spark, tables)), _norm(loaded))


def test_duplicate_transaction_keys(spark, tables, txn_model):
    groups: dict = {}
    for r in txn_model:
        if r["valid"]:
            k = (r["row"]["account_number"], r["row"]["tran_number"])
            groups.setdefault(k, []).append(r)
    expected = [(k[0], k[1], len(g), len({tuple(x["fields"]) for x in g}), g[0]["file_name"], g[-1]["file_name"])
                for k, g in groups.items() if len(g) >= 2]
    assert_same_rows(rows_of(jobs.duplicate_transaction_keys(spark, tables)), _norm(expected))


def test_load_quality_by_file(spark, tables, txn_model):
    counts: dict = {}
    for r in M.read_lines(tables, "txn_lines"):
        if r["line_no"] == 1:
            counts[(r["file_name"], "header")] = counts.get((r["file_name"], "header"), 0) + 1
    for r in txn_model:
        k = (r["file_name"], r["reason"] or "accepted")
        counts[k] = counts.get(k, 0) + 1
    expected = [(f, o, n) for (f, o), n in counts.items()]
    assert_same_rows(rows_of(jobs.load_quality_by_file(spark, tables)), _norm(expected))


def test_late_arriving_transactions(spark, tables, txn_model):
    expected = []
    for r in txn_model:
        if r["reason"] is None:
            lag = (r["landed_at"] - r["row"]["transaction_datetime"]).total_seconds()
            if lag > 72 * 3600:
                expected.append((r["row"]["account_number"], r["row"]["tran_number"],
                                 r["row"]["transaction_datetime"], r["landed_at"], int(lag // 86400)))
    assert_same_rows(rows_of(jobs.late_arriving_transactions(spark, tables)), _norm(expected))


def test_append_and_conflicts(spark, tables, txn_model):
    store = pq.read_table(f"{tables}/txn_store.parquet").to_pylist()
    stored = {(s["account_number"], s["tran_number"]): s for s in store}
    loaded = [r["row"] for r in txn_model if r["reason"] is None]
    new = [tuple(r[c] for c in TRANSACTION_COLUMNS) for r in loaded
           if (r["account_number"], r["tran_number"]) not in stored]
    assert_same_rows(rows_of(jobs.append_transactions(spark, tables).select(*TRANSACTION_COLUMNS)), _norm(new))
    conflicts = []
    for r in loaded:
        s = stored.get((r["account_number"], r["tran_number"]))
        if s is not None:
            diff = sorted(c for c in TRANSACTION_COLUMNS if c not in ("account_number", "tran_number")
                          and r[c] != s[c])
            if diff:
                conflicts.append((r["account_number"], r["tran_number"], s["transaction_amount"],
                                  r["transaction_amount"], tuple(diff)))
    assert_same_rows(rows_of(jobs.conflicting_redeliveries(spark, tables)), _norm(conflicts))


def test_upsert_and_history(spark, tables, acct_model):
    store = pq.read_table(f"{tables}/acct_store.parquet").to_pylist()
    valid = [r for r in acct_model if r["valid"]]
    merged = {s["account_number"]: tuple(s[c] for c in ACCOUNT_COLUMNS) for s in store}
    for r in valid:
        merged[r["row"]["account_number"]] = tuple(r["row"][c] for c in ACCOUNT_COLUMNS)
    assert_same_rows(rows_of(jobs.upsert_accounts(spark, tables)), _norm(merged.values()))

    cols = [c for c in ACCOUNT_COLUMNS if c != "account_number"]
    versions: dict = {}
    for s in store:
        versions.setdefault(s["account_number"], []).append((None, tuple(s[c] for c in cols)))
    for r in valid:
        vals = tuple(r["row"][c] for c in cols)
        hist = versions.setdefault(r["row"]["account_number"], [])
        if not hist or hist[-1][1] != vals:
            hist.append((r["landed_at"], vals))
    expected = []
    shown = [cols.index(c) for c in ["name", "street_address", "city", "state", "zip"]]
    for acct, hist in versions.items():
        for i, (start, vals) in enumerate(hist):
            end = hist[i + 1][0] if i + 1 < len(hist) else None
            expected.append((acct, i + 1, start, end, i + 1 == len(hist), *[vals[j] for j in shown]))
    assert_same_rows(rows_of(jobs.account_history(spark, tables)), _norm(expected))


def test_resent_files(spark, tables):
    lines = M.read_lines(tables, "txn_lines")
    files: dict = {}
    for r in sorted(lines, key=lambda r: r["line_no"]):
        f = files.setdefault(r["file_name"], {"landed": r["landed_at"], "body": []})
        if r["line_no"] > 1:
            f["body"].append(r["line"][:-1] if r["line"].endswith("\r") else r["line"])
    order = sorted(files, key=lambda n: (files[n]["landed"], n))
    first_by_content: dict = {}
    expected = []
    for n in order:
        body = tuple(files[n]["body"])
        if not body:
            continue
        if body in first_by_content:
            expected.append((n, first_by_content[body], len(body)))
        else:
            first_by_content[body] = n
    assert_same_rows(rows_of(jobs.resent_files(spark, tables)), _norm(expected))
