"""Aggregate reports over the stored tables.

Every report here is one or two hash aggregates with partial aggregation
before the shuffle, so a busy account or merchant never concentrates raw rows
in one task.  Scalars that a report needs (a table-wide total or maximum) are
scalar subqueries, evaluated once by Spark, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.functions.exact import cents
from txnsentry.functions.text import is_state_code, normalized_outcome, normalized_state
from txnsentry.operators.baseline import is_debit, is_deposit
from txnsentry.operators.skew import DEFAULT_TARGET_ROWS, hot_from_counts, salted_join


def _sum20(col):
    """Exact sum as ``DECIMAL(20,2)``, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")


def debit_totals(txn: DataFrame) -> DataFrame:
    """``account_number``, ``debit_sum`` for accounts with debits."""
    return txn.where(is_debit()).groupBy("account_number") \
        .agg(F.sum("transaction_amount").cast("decimal(20,2)").alias("debit_sum"))


def top_accounts_by_spend(txn: DataFrame, accounts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts by total debits (ties by account number), with holder names.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``top`` rows and only those are merged.
    """
    best = debit_totals(txn).orderBy(F.desc("debit_sum"), F.asc("account_number")).limit(top)
    named = best.join(accounts.select("account_number", F.col("name").alias("Name")),
                      "account_number", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("debit_sum"), F.asc("account_number")))
    return named.select(rank.cast("int").alias("rank"), "account_number", "Name", "debit_sum")


def deposit_summary(txn: DataFrame) -> DataFrame:
    return txn.where(is_deposit()).groupBy("account_number").agg(
        F.count(F.lit(1)).alias("deposits"),
        F.sum("transaction_amount").cast("decimal(20,2)").alias("deposit_sum"),
        F.min("transaction_datetime").alias("first_deposit"),
        F.max("transaction_datetime").alias("last_deposit"))


def daily_account_spend(txn: DataFrame) -> DataFrame:
    return (txn.where(is_debit() & F.col("transaction_datetime").isNotNull())
            .groupBy("account_number", F.to_date("transaction_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("debit_count"),
                 F.sum("transaction_amount").cast("decimal(20,2)").alias("debit_sum")))


def monthly_category_spend(txn: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("transaction_datetime"), "month").alias("month")
    return (txn.where(F.col("transaction_datetime").isNotNull())
            .groupBy(month, "merchant_category")
            .agg(F.count(F.lit(1)).alias("txns"),
                 _sum20(F.when(is_debit(), F.col("transaction_amount"))).alias("debit_sum"),
                 _sum20(F.when(is_deposit(), F.col("transaction_amount"))).alias("deposit_sum")))


def state_spend_summary(txn: DataFrame) -> DataFrame:
    return (txn.groupBy(normalized_state(F.col("merchant_state")).alias("state"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.countDistinct("account_number").alias("accounts"),
                 _sum20(F.when(is_debit(), F.col("transaction_amount"))).alias("debit_sum")))


def posting_lag_distribution(txn: DataFrame) -> DataFrame:
    rows = txn.where(F.col("transaction_datetime").isNotNull() & F.col("post_date").isNotNull())
    lags = rows.groupBy(
        F.datediff(F.col("post_date"), F.to_date("transaction_datetime")).cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("txns"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return lags.select("lag_days", "txns", (F.col("txns") / total).cast("double").alias("share"))


def merchant_catalog(txn: DataFrame) -> DataFrame:
    """Merchant dimension: usual name and category (ties to the smallest), reach."""
    return (txn.where(F.col("merchant_number").isNotNull())
            .groupBy("merchant_number")
            .agg(F.mode("merchant_name", True).alias("merchant_name"),
                 F.mode("merchant_category", True).alias("merchant_category"),
                 F.count(F.lit(1)).alias("txns"),
                 F.countDistinct("account_number").alias("accounts"),
                 F.countDistinct(normalized_state(F.col("merchant_state"))).alias("states")))


def account_merchant_first_seen(txn: DataFrame) -> DataFrame:
    first = F.min(F.struct("transaction_datetime", "tran_number"))
    return (txn.where(F.col("transaction_datetime").isNotNull() & F.col("merchant_number").isNotNull())
            .groupBy("account_number", "merchant_number")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("txns"))
            .select("account_number", "merchant_number",
                    F.col("_first.transaction_datetime").alias("first_seen"),
                    F.col("_first.tran_number").alias("first_tran_number"), "txns"))


def dormant_accounts(txn: DataFrame, accounts: DataFrame, days: int = 90) -> DataFrame:
    """Accounts without a transaction in the ``days`` ending at the latest transaction."""
    as_of = txn.agg(F.max("transaction_datetime")).scalar()
    activity = txn.groupBy("account_number").agg(
        F.max("transaction_datetime").alias("last_txn"), F.count(F.lit(1)).alias("txns"))
    cutoff = as_of - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return (accounts.select("account_number").join(activity, "account_number", "left")
            .where(F.col("last_txn").isNull() | (F.col("last_txn") < cutoff))
            .select("account_number", "last_txn",
                    F.coalesce(F.col("txns"), F.lit(0)).cast("long").alias("txns")))


def orphan_transactions(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with transactions but no account row: counts and exact sum."""
    per_account = txn.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(is_debit()).alias("debit_count"),
        F.sum("transaction_amount").cast("decimal(20,2)").alias("amount_sum"))
    return per_account.join(accounts.select("account_number"), "account_number", "left_anti")


def accounts_without_debits(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    per_account = txn.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("txn_count"), F.count_if(is_debit()).alias("debits"))
    return (accounts.select("account_number").join(per_account, "account_number", "left")
            .where(F.coalesce(F.col("debits"), F.lit(0)) == 0)
            .select("account_number", F.coalesce(F.col("txn_count"), F.lit(0)).cast("long").alias("txn_count")))


def account_state_issues(accounts: DataFrame) -> DataFrame:
    state = F.col("state")
    issue = (F.when(state.isNull(), "null").when(state == "", "empty")
             .when(state.rlike("^[A-Za-z]{2}\\z") & state.rlike("[a-z]"), "lower_case")
             .otherwise("other"))
    return accounts.where(~is_state_code(state)).select("account_number", "state", issue.alias("issue"))


def odd_merchant_states(txn: DataFrame) -> DataFrame:
    return (txn.where(~is_state_code(F.col("merchant_state")))
            .groupBy("merchant_state")
            .agg(F.count(F.lit(1)).alias("txns"), F.countDistinct("account_number").alias("accounts")))


def duplicate_charges(txn: DataFrame) -> DataFrame:
    """Identical purchases (same time, amount, merchant, type) under several numbers."""
    keys = ["account_number", "transaction_datetime", "transaction_amount", "merchant_number",
            "transaction_type"]
    return (txn.where(F.col("transaction_datetime").isNotNull() & F.col("merchant_number").isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("tran_number")).alias("tran_numbers"))
            .where(F.col("copies") >= 2))


def fraud_case_status(cases: DataFrame) -> DataFrame:
    """One current status per reported transaction: latest by opened_at, then case_id."""
    outcome = normalized_outcome(F.col("outcome"))
    return (cases.where(F.col("tran_number").isNotNull())
            .groupBy("account_number", "tran_number")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.max_by(outcome, F.struct("opened_at", "case_id")).alias("latest_outcome"),
                 F.bool_or(outcome == "confirmed").alias("ever_confirmed"),
                 F.min("opened_at").alias("first_opened")))


def confirmed_keys(cases: DataFrame) -> DataFrame:
    """Distinct (account_number, tran_number) with a confirmed fraud report."""
    return (cases.where(normalized_outcome(F.col("outcome")) == "confirmed")
            .where(F.col("tran_number").isNotNull())
            .select("account_number", "tran_number").distinct())


def merchant_mismatch_rate(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    from txnsentry.functions.text import differs_ci_ai
    homes = accounts.where(F.col("state").isNotNull()).select("account_number", "state")
    joined = txn.where(F.col("merchant_number").isNotNull()) \
        .select("account_number", "merchant_number", "merchant_state").join(homes, "account_number")
    return (joined.groupBy("merchant_number")
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count_if(differs_ci_ai(F.col("merchant_state"), F.col("state"))).alias("mismatches"))
            .select("merchant_number", "txns", "mismatches",
                    (F.col("mismatches") / F.col("txns")).cast("double").alias("rate")))


def amount_zscores(txn: DataFrame) -> DataFrame:
    """Distance of every transaction from its account's debit mean, in population deviations.

    ``z = (n x - S) / sqrt(n Q - S^2)`` from exact cents terms; null when the
    deviation is 0.
    """
    from txnsentry.functions.exact import WIDE
    from txnsentry.operators.baseline import debit_stats
    from txnsentry.operators.skew import salted_join
    stats = debit_stats(txn)
    joined = salted_join(txn.select("account_number", "tran_number", "transaction_amount"), stats,
                         ["account_number"], ["tran_number"])
    n = F.col("n").cast(WIDE)
    spread = (n * cents(F.col("transaction_amount")) - F.col("S")).cast(WIDE)
    var_n2 = (n * F.col("Q") - F.col("S") * F.col("S")).cast(WIDE)
    z = F.when(var_n2 > 0, spread.cast("double") / F.sqrt(var_n2.cast("double")))
    return joined.select("account_number", "tran_number", "transaction_amount", z.alias("z"))


def median_debit_by_account(txn: DataFrame) -> DataFrame:
    """Exact median (mean of the two middle values for an even count), max and min.

    ``median`` keeps a value->count map per group with partial aggregation, so
    memory follows distinct amounts, not rows.  It runs on whole cents, where
    the half-cent of an even count is exact in a double.
    """
    c = cents(F.col("transaction_amount")).cast("long")
    return (txn.where(is_debit()).groupBy("account_number")
            .agg(F.count(F.lit(1)).alias("debit_count"),
                 F.median(c).alias("_median_cents"),
                 F.max("transaction_amount").alias("max_debit"),
                 F.min("transaction_amount").alias("min_debit"))
            .select("account_number", "debit_count",
                    (F.col("_median_cents").cast("decimal(14,1)") / F.lit(100)).cast("decimal(11,3)").alias("median"),
                    "max_debit", "min_debit"))


def amount_percentile_rank(txn: DataFrame, bucket_cents: int = 1000, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Percentile rank of each debit among its account's debits.

    Ranks come from counts per (account, amount): the number of smaller debits
    is a running sum over the account's distinct amounts, split into amount
    ranges of ``bucket_cents`` so even a very busy account is spread over many
    tasks.  An amount that an account repeats very often is split as well.
    """
    from txnsentry.operators.ordered import prefix_sums
    key = ["account_number", "transaction_amount"]
    debits = txn.where(is_debit()).select("account_number", "tran_number", "transaction_amount")
    per_amount = debits.groupBy(*key).agg(F.count(F.lit(1)).alias("c")) \
        .withColumn("_bucket", F.floor(cents(F.col("transaction_amount")) / bucket_cents))
    totals = per_amount.groupBy("account_number").agg(F.sum("c").alias("n"))
    ranks = prefix_sums(per_amount, {"smaller": F.col("c")}, inclusive=False, order=["transaction_amount"]) \
        .join(totals, "account_number").select(*key, "smaller", "n")
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("smaller").cast("double") / (F.col("n") - 1))
    hot = hot_from_counts(per_amount, key, "c", target_rows)
    return salted_join(debits, ranks, key, ["tran_number"], hot=hot) \
        .select("account_number", "tran_number", "transaction_amount", pct.alias("pct"))


def peer_category_outliers(txn: DataFrame, k: float = 3.0) -> DataFrame:
    """Debits strictly more than ``k`` deviations above their category's mean (all accounts)."""
    from txnsentry.functions.exact import above_band
    from txnsentry.operators.baseline import debit_stats
    debits = txn.where(is_debit() & F.col("merchant_category").isNotNull())
    stats = debit_stats(debits, ["merchant_category"])
    scored = debits.select("account_number", "tran_number", "merchant_category", "transaction_amount") \
        .join(stats, "merchant_category")
    flag = above_band(cents(F.col("transaction_amount")), F.col("n"), F.col("S"), F.col("Q"), k)
    return scored.where(flag).select("account_number", "tran_number", "merchant_category",
                                     "transaction_amount")


def category_outliers(txn: DataFrame, k: float = 2.0) -> DataFrame:
    """Amount rule per (account, merchant category)."""
    from txnsentry.operators.rules import flag_amount_outliers
    rows = txn.where(F.col("merchant_category").isNotNull())
    flagged = flag_amount_outliers(rows, k, keys=["account_number", "merchant_category"])
    return flagged.select("account_number", "tran_number", "merchant_category", "transaction_amount")


def heavy_hitter_merchants(txn: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchant numbers carrying at least ``share`` of all transactions.

    One aggregation pass with map-side combining gives exact per-merchant
    counts (a zero-error estimate); the table total is summed from those
    counts in a scalar subquery, so the table is aggregated once.
    """
    counts = txn.where(F.col("merchant_number").isNotNull()) \
        .groupBy("merchant_number").agg(F.count(F.lit(1)).alias("txns"))
    total = counts.agg(F.sum("txns")).scalar()
    return counts.where(F.col("txns") >= total * F.lit(share))


def approx_distinct_merchants(txn: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct merchant numbers per account from mergeable HLL sketches (Apache DataSketches).

    A sketch holds small sets as a list of hashed coupons (exact in practice)
    and switches to 2^``lg_config_k`` registers for large ones (about 1.6%
    relative error at 12).  Sketches combine map-side, and merging the same
    rows again leaves an estimate unchanged.
    """
    sketch = F.hll_sketch_agg(F.col("merchant_number"), lg_config_k)
    return txn.groupBy("account_number").agg(sketch.alias("_sketch")).select(
        "account_number", F.hll_sketch_estimate("_sketch").cast("long").alias("merchants"))


def approx_category_quantiles(txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per category; results are observed amounts."""
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    return (txn.where(is_debit() & F.col("merchant_category").isNotNull())
            .groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("debits"), q.alias("_q"))
            .select("merchant_category", "debits",
                    F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(10,2)").alias("p99")))


# --- Reference SQL (DuckDB dialect) for the reports above --------------------

TOP_ACCOUNTS_BY_SPEND_SQL = """
WITH d AS (SELECT account_number, CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS debit_sum
           FROM txn_store WHERE transaction_type = 'debit' GROUP BY account_number),
r AS (SELECT *, row_number() OVER (ORDER BY debit_sum DESC, account_number) AS rank FROM d)
SELECT CAST(r.rank AS INTEGER) AS rank, r.account_number, a.name AS Name, r.debit_sum
FROM r LEFT JOIN acct_store a ON a.account_number = r.account_number WHERE r.rank <= 100
"""

DEPOSIT_SUMMARY_SQL = """
SELECT account_number, count(*) AS deposits, CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS deposit_sum,
       min(transaction_datetime) AS first_deposit, max(transaction_datetime) AS last_deposit
FROM txn_store WHERE transaction_type = 'deposit' GROUP BY account_number
"""

DAILY_ACCOUNT_SPEND_SQL = """
SELECT account_number, CAST(transaction_datetime AS DATE) AS day, count(*) AS debit_count,
       CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS debit_sum
FROM txn_store WHERE transaction_type = 'debit' AND transaction_datetime IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_CATEGORY_SPEND_SQL = """
SELECT CAST(date_trunc('month', transaction_datetime) AS DATE) AS month, merchant_category,
       count(*) AS txns,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_type = 'debit'), 0) AS DECIMAL(20,2)) AS debit_sum,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS DECIMAL(20,2)) AS deposit_sum
FROM txn_store WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2
"""

STATE_SPEND_SUMMARY_SQL = """
SELECT upper(trim(merchant_state, ' ')) AS state, count(*) AS txns, count(DISTINCT account_number) AS accounts,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_type = 'debit'), 0) AS DECIMAL(20,2)) AS debit_sum
FROM txn_store GROUP BY 1
"""

POSTING_LAG_DISTRIBUTION_SQL = """
WITH r AS (SELECT CAST(post_date - CAST(transaction_datetime AS DATE) AS INTEGER) AS lag_days
           FROM txn_store WHERE transaction_datetime IS NOT NULL AND post_date IS NOT NULL)
SELECT lag_days, count(*) AS txns, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY 1
"""

MERCHANT_CATALOG_SQL = """
WITH t AS (SELECT * FROM txn_store WHERE merchant_number IS NOT NULL),
n AS (SELECT merchant_number, merchant_name,
             row_number() OVER (PARTITION BY merchant_number ORDER BY count(*) DESC, merchant_name) AS r
      FROM t WHERE merchant_name IS NOT NULL GROUP BY 1, 2),
c AS (SELECT merchant_number, merchant_category,
             row_number() OVER (PARTITION BY merchant_number ORDER BY count(*) DESC, merchant_category) AS r
      FROM t WHERE merchant_category IS NOT NULL GROUP BY 1, 2),
g AS (SELECT merchant_number, count(*) AS txns, count(DISTINCT account_number) AS accounts,
             count(DISTINCT upper(trim(merchant_state, ' '))) AS states FROM t GROUP BY 1)
SELECT g.merchant_number, n.merchant_name, c.merchant_category, g.txns, g.accounts, g.states
FROM g LEFT JOIN n ON n.merchant_number = g.merchant_number AND n.r = 1
LEFT JOIN c ON c.merchant_number = g.merchant_number AND c.r = 1
"""

ACCOUNT_MERCHANT_FIRST_SEEN_SQL = """
SELECT account_number, merchant_number, min(transaction_datetime) AS first_seen,
       arg_min(tran_number, (transaction_datetime, tran_number)) AS first_tran_number, count(*) AS txns
FROM txn_store WHERE transaction_datetime IS NOT NULL AND merchant_number IS NOT NULL GROUP BY 1, 2
"""

DORMANT_ACCOUNTS_SQL = """
WITH a AS (SELECT account_number, max(transaction_datetime) AS last_txn, count(*) AS txns
           FROM txn_store GROUP BY 1),
m AS (SELECT max(transaction_datetime) AS as_of FROM txn_store)
SELECT s.account_number, a.last_txn, coalesce(a.txns, 0) AS txns
FROM acct_store s LEFT JOIN a ON a.account_number = s.account_number, m
WHERE a.last_txn IS NULL OR a.last_txn < m.as_of - INTERVAL 2160 HOURS
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT account_number, count(*) AS txn_count, count(*) FILTER (WHERE transaction_type = 'debit') AS debit_count,
       CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS amount_sum
FROM txn_store WHERE account_number NOT IN (SELECT account_number FROM acct_store) GROUP BY 1
"""

ACCOUNTS_WITHOUT_DEBITS_SQL = """
SELECT s.account_number, (SELECT count(*) FROM txn_store t WHERE t.account_number = s.account_number) AS txn_count
FROM acct_store s
WHERE NOT EXISTS (SELECT 1 FROM txn_store t WHERE t.account_number = s.account_number AND t.transaction_type = 'debit')
"""

ACCOUNT_STATE_ISSUES_SQL = """
SELECT account_number, state,
       CASE WHEN state IS NULL THEN 'null' WHEN state = '' THEN 'empty'
            WHEN regexp_full_match(state, '[A-Za-z]{2}') AND regexp_matches(state, '[a-z]') THEN 'lower_case'
            ELSE 'other' END AS issue
FROM acct_store WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}')
"""

ODD_MERCHANT_STATES_SQL = """
SELECT merchant_state, count(*) AS txns, count(DISTINCT account_number) AS accounts
FROM txn_store WHERE NOT regexp_full_match(merchant_state, '[A-Z]{2}') GROUP BY 1
"""

DUPLICATE_CHARGES_SQL = """
SELECT account_number, transaction_datetime, transaction_amount, merchant_number, transaction_type,
       count(*) AS copies, list_sort(list(tran_number)) AS tran_numbers
FROM txn_store WHERE transaction_datetime IS NOT NULL AND merchant_number IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
"""

FRAUD_CASE_STATUS_SQL = """
WITH c AS (SELECT *, lower(trim(outcome, ' ')) AS o,
                  row_number() OVER (PARTITION BY account_number, tran_number ORDER BY opened_at DESC, case_id DESC) AS r
           FROM fraud_cases WHERE tran_number IS NOT NULL)
SELECT account_number, tran_number, count(*) AS cases, max(o) FILTER (WHERE r = 1) AS latest_outcome,
       bool_or(o = 'confirmed') AS ever_confirmed, min(opened_at) AS first_opened
FROM c GROUP BY 1, 2
"""

MERCHANT_MISMATCH_RATE_SQL = """
WITH j AS (SELECT t.merchant_number,
                  lower(strip_accents(t.merchant_state)) <> lower(strip_accents(a.state)) AS mism
           FROM txn_store t JOIN acct_store a ON a.account_number = t.account_number
           WHERE t.merchant_number IS NOT NULL AND a.state IS NOT NULL)
SELECT merchant_number, count(*) AS txns, count(*) FILTER (WHERE mism) AS mismatches,
       CAST(count(*) FILTER (WHERE mism) AS DOUBLE) / count(*) AS rate
FROM j GROUP BY 1
"""

_BASELINE_CTE = """
b AS (SELECT account_number, count(*)::HUGEINT AS n,
             sum(CAST(transaction_amount * 100 AS HUGEINT)) AS s,
             sum(CAST(transaction_amount * 100 AS HUGEINT) * CAST(transaction_amount * 100 AS HUGEINT)) AS q
      FROM txn_store WHERE transaction_type = 'debit' GROUP BY account_number)
"""

AMOUNT_ZSCORES_SQL = f"""
WITH {_BASELINE_CTE}
SELECT t.account_number, t.tran_number, t.transaction_amount,
       CASE WHEN b.n * b.q - b.s * b.s > 0
            THEN CAST(b.n * CAST(t.transaction_amount * 100 AS HUGEINT) - b.s AS DOUBLE)
                 / sqrt(CAST(b.n * b.q - b.s * b.s AS DOUBLE)) END AS z
FROM txn_store t JOIN b USING (account_number)
"""

MEDIAN_DEBIT_BY_ACCOUNT_SQL = """
SELECT account_number, count(*) AS debit_count,
       CAST(quantile_cont(CAST(transaction_amount AS DECIMAL(18,3)), 0.5) AS DECIMAL(11,3)) AS median,
       max(transaction_amount) AS max_debit, min(transaction_amount) AS min_debit
FROM txn_store WHERE transaction_type = 'debit' GROUP BY 1
"""

AMOUNT_PERCENTILE_RANK_SQL = """
SELECT account_number, tran_number, transaction_amount,
       percent_rank() OVER (PARTITION BY account_number ORDER BY transaction_amount) AS pct
FROM txn_store WHERE transaction_type = 'debit'
"""

PEER_CATEGORY_OUTLIERS_SQL = """
WITH d AS (SELECT * FROM txn_store WHERE transaction_type = 'debit' AND merchant_category IS NOT NULL),
c AS (SELECT merchant_category, count(*)::HUGEINT AS n, sum(CAST(transaction_amount * 100 AS HUGEINT)) AS s,
             sum(CAST(transaction_amount * 100 AS HUGEINT) * CAST(transaction_amount * 100 AS HUGEINT)) AS q
      FROM d GROUP BY 1)
SELECT d.account_number, d.tran_number, d.merchant_category, d.transaction_amount
FROM d JOIN c USING (merchant_category)
WHERE c.n * CAST(d.transaction_amount * 100 AS HUGEINT) - c.s > 0
  AND (c.n * CAST(d.transaction_amount * 100 AS HUGEINT) - c.s) * (c.n * CAST(d.transaction_amount * 100 AS HUGEINT) - c.s)
      > 9 * (c.n * c.q - c.s * c.s)
"""

CATEGORY_OUTLIERS_SQL = """
WITH t AS (SELECT * FROM txn_store WHERE merchant_category IS NOT NULL),
c AS (SELECT account_number, merchant_category, count(*)::HUGEINT AS n,
             sum(CAST(transaction_amount * 100 AS HUGEINT)) AS s,
             sum(CAST(transaction_amount * 100 AS HUGEINT) * CAST(transaction_amount * 100 AS HUGEINT)) AS q
      FROM t WHERE transaction_type = 'debit' GROUP BY 1, 2)
SELECT t.account_number, t.tran_number, t.merchant_category, t.transaction_amount
FROM t JOIN c USING (account_number, merchant_category)
WHERE (c.n * CAST(t.transaction_amount * 100 AS HUGEINT) - c.s) * (c.n * CAST(t.transaction_amount * 100 AS HUGEINT) - c.s)
      > 4 * (c.n * c.q - c.s * c.s)
"""

HEAVY_HITTER_MERCHANTS_SQL = """
WITH t AS (SELECT merchant_number FROM txn_store WHERE merchant_number IS NOT NULL)
SELECT merchant_number, count(*) AS txns FROM t GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM t)
"""


def merchant_state_history(txn: DataFrame) -> DataFrame:
    """First and last sighting of each merchant number in each (normalised) state.

    A merchant number seen in several states, especially recently, is a lead
    for skimming or counterfeit merchant accounts.  ``states_seen`` repeats
    the merchant's number of distinct states on each of its rows.
    """
    rows = txn.where(F.col("merchant_number").isNotNull() & F.col("transaction_datetime").isNotNull())
    per_state = rows.groupBy("merchant_number", normalized_state(F.col("merchant_state")).alias("state")).agg(
        F.min("transaction_datetime").alias("first_seen"), F.max("transaction_datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("txns"), F.countDistinct("account_number").alias("accounts"))
    states = per_state.groupBy("merchant_number").agg(F.count(F.lit(1)).alias("states_seen"))
    return per_state.join(states, "merchant_number")


MERCHANT_STATE_HISTORY_SQL = """
WITH p AS (SELECT merchant_number, upper(trim(merchant_state, ' ')) AS state,
                  min(transaction_datetime) AS first_seen, max(transaction_datetime) AS last_seen,
                  count(*) AS txns, count(DISTINCT account_number) AS accounts
           FROM txn_store WHERE merchant_number IS NOT NULL AND transaction_datetime IS NOT NULL GROUP BY 1, 2)
SELECT p.merchant_number, p.state, p.first_seen, p.last_seen, p.txns, p.accounts,
       count(*) OVER (PARTITION BY p.merchant_number) AS states_seen
FROM p
"""
