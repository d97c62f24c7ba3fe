"""Text comparison and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-blind comparison; spaces and other characters still count.
CI_AI = "UNICODE_CI_AI"


def differs_ci_ai(a: Column, b: Column) -> Column:
    """``a != b`` ignoring case and accents; null when either side is null."""
    return F.collate(a, CI_AI) != F.collate(b, CI_AI)


def normalized_state(state: Column) -> Column:
    """State code with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(state))


def is_state_code(state: Column) -> Column:
    """Exactly two characters A to Z."""
    return F.coalesce(state.rlike("^[A-Z]{2}\\z"), F.lit(False))


def normalized_outcome(outcome: Column) -> Column:
    """Fraud report outcome, trimmed of spaces and lower-cased."""
    return F.lower(F.trim(outcome))
