"""Validation and conversion of the positional text fields of a transaction.

Each ``parse_*`` function returns the typed value or null when the text is not
valid; each ``*_ok`` predicate says whether the text is valid.  Rows are never
silently altered: an invalid field makes the whole line a reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest text any column may hold.
MAX_TEXT = 255

_INT_TEXT = r"^[+-]?[0-9]+\z"
# Patterns end in \z (not $, which also matches before a final line break).
# MMddyyyy, any one character, then H:mm:ss or HH:mm:ss.
_DATETIME_TEXT = r"^[0-9]{8}(?s:.)[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
# A decimal with at most two fraction digits and an optional sign.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
_DATE_TEXT = r"^[0-9]{8}\z"


def int_ok(text: Column) -> Column:
    """Optional sign and digits, within the 32-bit integer range."""
    return F.coalesce(text.rlike(_INT_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def parse_txn_datetime(text: Column) -> Column:
    """``MMddyyyy<sep>H:mm:ss`` to a zone-less timestamp; null when not a real time."""
    iso = F.concat(
        text.substr(5, 4), F.lit("-"), text.substr(1, 2), F.lit("-"), text.substr(3, 2),
        F.lit(" "), F.lpad(text.substr(F.lit(10), F.length(text) - 9), 8, "0"))
    return F.when(text.rlike(_DATETIME_TEXT), iso.try_cast("timestamp_ntz"))


def amount_body(text: Column) -> Column:
    """The amount text without its one final ``+`` or ``-`` type marker."""
    marked = text.endswith("+") | text.endswith("-")
    return F.when(marked, text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def parse_amount(text: Column) -> Column:
    """Amount as ``DECIMAL(10,2)``: the marker never negates, a leading minus does."""
    body = amount_body(text)
    return F.when(body.rlike(_DECIMAL_TEXT), body.try_cast("decimal(10,2)"))


def transaction_type(text: Column) -> Column:
    """'deposit' for a trailing ``+``, otherwise 'debit'."""
    return F.when(text.endswith("+"), F.lit("deposit")).otherwise(F.lit("debit"))


def parse_post_date(text: Column) -> Column:
    """``MMddyyyy`` (or ``Mddyyyy``, zero-prefixed) to a date; null when not a real date."""
    full = F.when(F.length(text) == 7, F.concat(F.lit("0"), text)).otherwise(text)
    iso = F.concat(full.substr(5, 4), F.lit("-"), full.substr(1, 2), F.lit("-"), full.substr(3, 2))
    return F.when(full.rlike(_DATE_TEXT), iso.try_cast("date"))


def descriptor_ok(text: Column) -> Column:
    """Long enough to hold a state: 2+ characters, or 4+ when it ends in ``US``."""
    size = F.length(text)
    return ~((size < 2) | ((size < 4) & text.endswith("US")))


def merchant_state(text: Column) -> Column:
    """Last two characters, or the two before a final ``US``; case and spaces kept."""
    return F.when(text.endswith("US"), F.substring(text, -4, 2)).otherwise(F.substring(text, -2, 2))


def merchant_name(text: Column) -> Column:
    """Descriptor up to its first space character (tabs do not split)."""
    return F.substring_index(text, " ", 1)
