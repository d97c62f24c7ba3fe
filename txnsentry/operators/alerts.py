"""Reports that combine the alerts of both rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.text import normalized_outcome, normalized_state
from txnsentry.operators.rules import AMOUNT_OUTLIERS_SQL, LOCATION_MISMATCHES_SQL, amount_outliers, location_mismatches
from txnsentry.operators.summaries import confirmed_keys

KEY = ["AccountNumber", "TransactionNumber"]


def rule_alert_keys(txn: DataFrame, accounts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``rule`` ('amount' or 'location'), ``AccountNumber``, ``TransactionNumber`` (+ extra)."""
    extra = extra or []
    amount = amount_outliers(txn, accounts, extra=extra).select(F.lit("amount").alias("rule"), *KEY, *extra)
    location = location_mismatches(txn, accounts, extra=extra).select(F.lit("location").alias("rule"), *KEY, *extra)
    return amount.unionByName(location)


def alerts_in_both_rules(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    amount = amount_outliers(txn, accounts)
    location = location_mismatches(txn, accounts).select(*KEY, "ExpectedState", "ActualState")
    return amount.join(location, KEY, "inner").select(
        "Name", *KEY, "Merchant", "TransactionAmount", "ExpectedState", "ActualState")


def alert_summary_by_account(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with alerts: alerts per rule, transactions in both, all its transactions."""
    per_txn = rule_alert_keys(txn, accounts).groupBy(*KEY).agg(
        F.bool_or(F.col("rule") == "amount").alias("a"),
        F.bool_or(F.col("rule") == "location").alias("l"))
    per_account = per_txn.groupBy(F.col("AccountNumber").alias("account_number")).agg(
        F.count_if("a").alias("amount_alerts"), F.count_if("l").alias("location_alerts"),
        F.count_if(F.col("a") & F.col("l")).alias("both"))
    totals = txn.groupBy("account_number").agg(F.count(F.lit(1)).alias("transactions"))
    names = accounts.select("account_number", F.col("name").alias("Name"))
    return (per_account.join(names, "account_number", "left").join(totals, "account_number", "left")
            .select("account_number", "Name", "amount_alerts", "location_alerts", "both",
                    F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions")))


def alert_dispositions(txn: DataFrame, accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """Every alert with its number of fraud reports, and the latest one with its outcome."""
    latest = F.max(F.struct("opened_at", "case_id", normalized_outcome(F.col("outcome")).alias("status")))
    reported = cases.where("tran_number is not null").groupBy(
        F.col("account_number").alias("AccountNumber"), F.col("tran_number").alias("TransactionNumber")).agg(
        F.count(F.lit(1)).alias("cases"), latest.alias("latest"))
    alerts = amount_outliers(txn, accounts).select(F.lit("amount").alias("rule"), *KEY, "Name").unionByName(
        location_mismatches(txn, accounts).select(F.lit("location").alias("rule"), *KEY, "Name"))
    return alerts.join(reported, KEY, "left").select(
        "rule", *KEY, "Name", F.coalesce("cases", F.lit(0)).alias("cases"), F.col("latest.case_id").alias("latest_case"), "latest.status")


def top_merchants_by_alerts(txn: DataFrame, accounts: DataFrame, top: int = 20) -> DataFrame:
    counts = amount_outliers(txn, accounts).groupBy("Merchant").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("AccountNumber").alias("accounts"))
    best = counts.orderBy(F.desc("alerts"), F.asc("Merchant")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("alerts"), F.asc("Merchant")))
    return best.select(rank.cast("int").alias("rank"), "Merchant", "alerts", "accounts")


def alert_case_precision(txn: DataFrame, accounts: DataFrame, cases: DataFrame) -> DataFrame:
    """Precision and recall of each rule against confirmed fraud reports."""
    confirmed = confirmed_keys(cases)
    positives = confirmed.join(txn.select("account_number", "tran_number"),
                               ["account_number", "tran_number"], "left_semi")
    n_pos = positives.agg(F.count(F.lit(1))).scalar()
    hits = confirmed.select(F.col("account_number").alias("AccountNumber"),
                            F.col("tran_number").alias("TransactionNumber"), F.lit(True).alias("hit"))
    alerts = rule_alert_keys(txn, accounts).join(hits, KEY, "left")
    per_rule = alerts.groupBy("rule").agg(F.count(F.lit(1)).alias("alerts"),
                                          F.count_if(F.col("hit")).alias("hits"))
    rules = txn.sparkSession.createDataFrame([("amount",), ("location",)], "rule string")
    out = rules.join(per_rule, "rule", "left").select(
        "rule", F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"))
    return out.select("rule", "alerts", "hits",
                      F.when(F.col("alerts") > 0, F.col("hits") / F.col("alerts")).cast("double").alias("precision"),
                      F.when(n_pos > 0, F.col("hits") / n_pos).cast("double").alias("recall"))


def weekly_alert_counts(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Alerts per rule and week (Monday start) with the week's transaction volume."""
    week = F.to_date(F.date_trunc("week", F.col("transaction_datetime")))
    alerts = rule_alert_keys(txn, accounts, ["transaction_datetime"]) \
        .where(F.col("transaction_datetime").isNotNull())
    per_week = alerts.groupBy("rule", week.alias("week")).agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("AccountNumber").alias("accounts"))
    volume = txn.where(F.col("transaction_datetime").isNotNull()) \
        .groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("transactions"))
    return per_week.join(volume, "week", "left").select(
        "rule", "week", "alerts", "accounts",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"))


# --- Reference SQL (DuckDB dialect) ------------------------------------------

_RULES_CTE = """
b AS (SELECT account_number, count(*)::HUGEINT AS n, sum(CAST(transaction_amount * 100 AS HUGEINT)) AS s,
             sum(CAST(transaction_amount * 100 AS HUGEINT) * CAST(transaction_amount * 100 AS HUGEINT)) AS q
      FROM txn_store WHERE transaction_type = 'debit' GROUP BY account_number),
amt AS (SELECT a.name AS Name, t.account_number AS AccountNumber, t.tran_number AS TransactionNumber,
               t.merchant_name AS Merchant, t.transaction_amount AS TransactionAmount, t.transaction_datetime
        FROM txn_store t JOIN b USING (account_number) JOIN acct_store a USING (account_number)
        WHERE (b.n * CAST(t.transaction_amount * 100 AS HUGEINT) - b.s)
              * (b.n * CAST(t.transaction_amount * 100 AS HUGEINT) - b.s) > 4 * (b.n * b.q - b.s * b.s)),
loc AS (SELECT a.name AS Name, t.account_number AS AccountNumber, t.tran_number AS TransactionNumber,
               a.state AS ExpectedState, t.merchant_state AS ActualState, t.transaction_datetime
        FROM txn_store t JOIN acct_store a USING (account_number)
        WHERE lower(strip_accents(t.merchant_state)) <> lower(strip_accents(a.state)))
"""

ALERTS_IN_BOTH_RULES_SQL = f"""
WITH {_RULES_CTE}
SELECT amt.Name, amt.AccountNumber, amt.TransactionNumber, amt.Merchant, amt.TransactionAmount,
       loc.ExpectedState, loc.ActualState
FROM amt JOIN loc USING (AccountNumber, TransactionNumber)
"""

ALERT_SUMMARY_BY_ACCOUNT_SQL = f"""
WITH {_RULES_CTE},
k AS (SELECT AccountNumber, TransactionNumber, bool_or(r = 'a') AS a, bool_or(r = 'l') AS l
      FROM (SELECT AccountNumber, TransactionNumber, 'a' AS r FROM amt
            UNION ALL SELECT AccountNumber, TransactionNumber, 'l' FROM loc) GROUP BY 1, 2),
p AS (SELECT AccountNumber AS account_number, count(*) FILTER (WHERE a) AS amount_alerts,
             count(*) FILTER (WHERE l) AS location_alerts, count(*) FILTER (WHERE a AND l) AS both
      FROM k GROUP BY 1)
SELECT p.account_number, s.name AS Name, p.amount_alerts, p.location_alerts, p.both,
       (SELECT count(*) FROM txn_store t WHERE t.account_number = p.account_number) AS transactions
FROM p LEFT JOIN acct_store s USING (account_number)
"""

TOP_MERCHANTS_BY_ALERTS_SQL = f"""
WITH {_RULES_CTE},
g AS (SELECT Merchant, count(*) AS alerts, count(DISTINCT AccountNumber) AS accounts FROM amt GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY alerts DESC, Merchant COLLATE "C") AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, Merchant, alerts, accounts FROM r WHERE rank <= 20
"""

ALERT_CASE_PRECISION_SQL = f"""
WITH {_RULES_CTE},
c AS (SELECT DISTINCT account_number, tran_number FROM fraud_cases
      WHERE lower(trim(outcome, ' ')) = 'confirmed' AND tran_number IS NOT NULL),
pos AS (SELECT count(*) AS n FROM c WHERE EXISTS
        (SELECT 1 FROM txn_store t WHERE t.account_number = c.account_number AND t.tran_number = c.tran_number)),
al AS (SELECT 'amount' AS rule, AccountNumber, TransactionNumber FROM amt
       UNION ALL SELECT 'location', AccountNumber, TransactionNumber FROM loc),
r AS (SELECT rule, count(*) AS alerts, count(c.account_number) AS hits
      FROM al LEFT JOIN c ON c.account_number = al.AccountNumber AND c.tran_number = al.TransactionNumber
      GROUP BY 1),
rules AS (SELECT * FROM (VALUES ('amount'), ('location')) v(rule))
SELECT rules.rule, coalesce(r.alerts, 0) AS alerts, coalesce(r.hits, 0) AS hits,
       CASE WHEN coalesce(r.alerts, 0) > 0 THEN r.hits / r.alerts END AS precision,
       CASE WHEN pos.n > 0 THEN coalesce(r.hits, 0) / pos.n END AS recall
FROM rules LEFT JOIN r USING (rule), pos
"""

WEEKLY_ALERT_COUNTS_SQL = f"""
WITH {_RULES_CTE},
al AS (SELECT 'amount' AS rule, AccountNumber, transaction_datetime FROM amt
       UNION ALL SELECT 'location', AccountNumber, transaction_datetime FROM loc),
w AS (SELECT rule, CAST(date_trunc('week', transaction_datetime) AS DATE) AS week, count(*) AS alerts,
             count(DISTINCT AccountNumber) AS accounts
      FROM al WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2),
v AS (SELECT CAST(date_trunc('week', transaction_datetime) AS DATE) AS week, count(*) AS transactions
      FROM txn_store WHERE transaction_datetime IS NOT NULL GROUP BY 1)
SELECT w.rule, w.week, w.alerts, w.accounts, coalesce(v.transactions, 0) AS transactions
FROM w LEFT JOIN v USING (week)
"""


def home_state_alert_rates(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per home state, in capitals: accounts, transactions and each rule's alerts and alert rate.

    A state whose location-alert rate stands far above the others usually
    means travel or border shopping rather than fraud, a hint to tune the rule.
    """
    alerts = rule_alert_keys(txn, accounts).groupBy(F.col("AccountNumber").alias("account_number")).agg(
        F.count_if(F.col("rule") == "amount").alias("a"), F.count_if(F.col("rule") == "location").alias("l"))
    per_account = txn.groupBy("account_number").agg(F.count(F.lit(1)).alias("t"))
    joined = (accounts.select("account_number", "state")
              .join(per_account, "account_number", "inner")
              .join(alerts, "account_number", "left"))
    out = joined.groupBy(normalized_state(F.col("state")).alias("home_state")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("t").alias("transactions"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("amount_alerts"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("location_alerts"))
    return out.select("*", (F.col("amount_alerts") / F.col("transactions")).alias("amount_rate"),
                      (F.col("location_alerts") / F.col("transactions")).alias("location_rate"))


HOME_STATE_ALERT_RATES_SQL = f"""
WITH {_RULES_CTE},
al AS (SELECT AccountNumber AS account_number, count(*) FILTER (WHERE r = 'a') AS a,
              count(*) FILTER (WHERE r = 'l') AS l
       FROM (SELECT AccountNumber, 'a' AS r FROM amt UNION ALL SELECT AccountNumber, 'l' FROM loc) GROUP BY 1),
t AS (SELECT account_number, count(*) AS t FROM txn_store GROUP BY 1)
SELECT upper(trim(s.state, ' ')) AS home_state, count(*) AS accounts, sum(t.t) AS transactions,
       coalesce(sum(al.a), 0) AS amount_alerts, coalesce(sum(al.l), 0) AS location_alerts,
       coalesce(sum(al.a), 0) / sum(t.t) AS amount_rate, coalesce(sum(al.l), 0) / sum(t.t) AS location_rate
FROM acct_store s JOIN t USING (account_number) LEFT JOIN al USING (account_number)
GROUP BY 1
"""

ALERT_DISPOSITIONS_SQL = f"""
WITH alerts AS (
  SELECT 'amount' AS rule, AccountNumber, TransactionNumber, Name FROM ({AMOUNT_OUTLIERS_SQL})
  UNION ALL
  SELECT 'location', AccountNumber, TransactionNumber, Name FROM ({LOCATION_MISMATCHES_SQL})),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY account_number, tran_number) AS cases,
         row_number() OVER (PARTITION BY account_number, tran_number ORDER BY opened_at DESC, case_id DESC) AS place
  FROM fraud_cases WHERE tran_number IS NOT NULL)
SELECT a.rule, a.AccountNumber, a.TransactionNumber, a.Name, coalesce(r.cases, 0) AS cases, r.case_id AS latest_case,
       lower(trim(r.outcome, ' ')) AS status
FROM alerts a LEFT JOIN ranked r
  ON r.account_number = a.AccountNumber AND r.tran_number = a.TransactionNumber AND r.place = 1
"""
