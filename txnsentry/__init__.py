"""Bank transaction screening on Apache Spark.

Raw transaction and account CSV feeds are parsed, validated and de-duplicated
into typed tables; two screening rules (amount outliers against each
account's debit baseline, and merchant-state mismatches against the home
state) run on those tables as ordinary DataFrame plans; results go to
fixed-width text reports or any Spark sink.
"""

__all__ = ["functions", "jobs", "operators", "plans", "schemas", "session", "sinks", "sources", "streaming"]
