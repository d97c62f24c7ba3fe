"""Schemas of the raw and typed tables.

Nothing is inferred: raw feeds are read as text with an explicit schema and
typed columns are produced by explicit casts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One row per delivered line of a raw CSV file.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("landed_at", T.TimestampNTZType(), False),
])

# Positional field names of the transaction CSV (8 fields).
TXN_FIELDS = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8"]

# Positional field names of the account CSV (12 fields), in file order.
ACCT_FIELDS = [
    "last_name", "first_name", "street_address", "unit", "city", "state",
    "zip", "dob", "ssn", "email_address", "mobile_number", "account_number",
]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("account_number", T.LongType(), False),
    T.StructField("transaction_datetime", T.TimestampNTZType(), True),
    T.StructField("transaction_amount", T.DecimalType(10, 2), False),
    T.StructField("transaction_type", T.StringType(), True),
    T.StructField("post_date", T.DateType(), True),
    T.StructField("merchant_number", T.StringType(), True),
    T.StructField("merchant_name", T.StringType(), True),
    T.StructField("merchant_state", T.StringType(), False),
    T.StructField("merchant_category", T.IntegerType(), True),
    T.StructField("tran_number", T.IntegerType(), False),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
TRANSACTION_KEY = ["account_number", "tran_number"]

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("street_address", T.StringType(), True),
    T.StructField("unit", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("zip", T.StringType(), True),
    T.StructField("dob", T.StringType(), True),
    T.StructField("ssn", T.StringType(), True),
    T.StructField("email_address", T.StringType(), True),
    T.StructField("mobile_number", T.StringType(), True),
    T.StructField("account_number", T.LongType(), False),
])
ACCOUNT_COLUMNS = [f.name for f in ACCOUNT_SCHEMA.fields]
ACCOUNT_KEY = ["account_number"]

# Quarantine of rejected lines.
REJECT_COLUMNS = ["file_name", "line_no", "line", "reject_reason"]

# Delivered transaction lines after their checks: typed columns, and the first check that failed.
CHECKED_SCHEMA = T.StructType([
    *LINE_SCHEMA.fields,
    T.StructField("_check", T.StringType(), True),
    *[T.StructField(f.name, f.dataType, True) for f in TRANSACTION_SCHEMA.fields],
])

# Order in which delivered lines count as "earlier" for first-wins rules.
DELIVERY_ORDER = ["landed_at", "file_name", "line_no"]
