"""A plain-Python model of the feed rules, used as the brute-force reference.

It reads the line tables with pyarrow and applies the rules line by line with
the standard ``csv`` module, ``re``, ``datetime`` and ``Decimal``: slow, but
independent of the Spark implementation.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def read_lines(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def split(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    fields = next(csv.reader([line]))
    return [f.strip(" ") for f in fields]


def as_int(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text) is None:
        return None
    v = int(text)
    return v if INT_MIN <= v <= INT_MAX else None


def as_datetime(text: str):
    m = re.fullmatch(r"([0-9]{2})([0-9]{2})([0-9]{4}).([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text, re.S)
    if not m:
        return None
    mo, d, y, h, mi, s = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def as_amount(text: str):
    body = text[:-1] if text.endswith(("+", "-")) else text
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", body) is None:
        return None
    v = Decimal(body).quantize(Decimal("0.01"))
    return v if abs(v) < Decimal(10) ** 8 else None


def as_post_date(text: str):
    full = "0" + text if len(text) == 7 else text
    if re.fullmatch(r"[0-9]{8}", full) is None:
        return None
    try:
        return dt.date(int(full[4:]), int(full[:2]), int(full[2:4]))
    except ValueError:
        return None


def txn_check(f: list[str]):
    if len(f) != 8:
        return "field_count"
    if any(len(x) > 255 for x in f):
        return "too_long"
    if as_int(f[0]) is None or as_int(f[6]) is None or as_int(f[7]) is None:
        return "bad_integer"
    if as_datetime(f[1]) is None:
        return "bad_datetime"
    if as_amount(f[2]) is None:
        return "bad_amount"
    if as_post_date(f[3]) is None:
        return "bad_post_date"
    d = f[5]
    if len(d) < 2 or (len(d) < 4 and d.endswith("US")):
        return "bad_descriptor"
    return None


def txn_row(f: list[str]) -> dict:
    d = f[5]
    return {
        "account_number": as_int(f[0]), "transaction_datetime": as_datetime(f[1]),
        "transaction_amount": as_amount(f[2]),
        "transaction_type": "deposit" if f[2].endswith("+") else "debit",
        "post_date": as_post_date(f[3]), "merchant_number": f[4],
        "merchant_name": d.split(" ", 1)[0],
        "merchant_state": d[-4:-2] if d.endswith("US") else d[-2:],
        "merchant_category": as_int(f[6]), "tran_number": as_int(f[7]),
    }


def acct_check(f: list[str]):
    if len(f) != 12:
        return "field_count"
    if any(len(x) > 255 for x in f):
        return "too_long"
    if as_int(f[11]) is None:
        return "bad_integer"
    return None


def acct_row(f: list[str]) -> dict:
    return {"name": f"{f[1]} {f[0]}", "street_address": f[2], "unit": f[3], "city": f[4], "state": f[5],
            "zip": f[6], "dob": f[7], "ssn": f[8], "email_address": f[9], "mobile_number": f[10],
            "account_number": as_int(f[11])}


def classify(lines: list[dict], check, to_row, key) -> list[dict]:
    """Every non-header line in delivery order with fields, reason and typed row."""
    body = sorted((r for r in lines if r["line_no"] != 1),
                  key=lambda r: (r["landed_at"], r["file_name"], r["line_no"]))
    seen = set()
    out = []
    for r in body:
        f = split(r["line"])
        reason = check(f)
        row = to_row(f) if reason is None else None
        if reason is None:
            k = key(row)
            if k in seen:
                reason = "duplicate_key"
            else:
                seen.add(k)
        out.append({**r, "fields": f, "reason": reason, "row": row, "valid": row is not None})
    return out


def classify_transactions(tables_dir: str) -> list[dict]:
    return classify(read_lines(tables_dir, "txn_lines"), txn_check, txn_row,
                    lambda r: (r["account_number"], r["tran_number"]))


def classify_accounts(tables_dir: str) -> list[dict]:
    return classify(read_lines(tables_dir, "acct_lines"), acct_check, acct_row,
                    lambda r: r["account_number"])
