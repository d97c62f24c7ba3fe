"""Splitting one CSV line held in a string column into trimmed fields.

The split is standard CSV: fields are separated by commas, a field may be
wrapped in double quotes (then it may hold commas) and a doubled quote inside
quotes stands for one quote.  A quote inside a field that does not start with one
is text.  After splitting, spaces around every field are
removed; tabs and inner spaces stay.  Everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it, which is quoted when its first character but spaces is a quote.
_NEXT_FIELD = ',( *+"[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files with CRLF endings)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _clean_field(raw: Column) -> Column:
    padded = F.trim(raw)
    quoted = (F.length(padded) >= 2) & padded.startswith('"') & padded.endswith('"')
    inner = F.regexp_replace(padded.substr(F.lit(2), F.length(padded) - 2), '""', '"')
    return F.when(quoted, F.trim(inner)).otherwise(padded)


def split_csv_line(line: Column) -> Column:
    """``array<string>`` of the trimmed fields of one line (a blank line has one '' field).

    Lines without a quote (nearly all) are split by one pattern that also eats
    the spaces around each comma; only quoted lines pay for the quote-aware
    split and a per-field unquoting step.
    """
    body = strip_one_cr(line)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_NEXT_FIELD), F.lit(1)), _clean_field)
    plain = F.split(F.trim(body), " *, *", -1)
    return F.when(F.instr(body, '"') > 0, quoted).otherwise(plain)


def field(fields: Column, position: int) -> Column:
    """1-based field, null when the line is shorter."""
    return F.get(fields, position - 1)
