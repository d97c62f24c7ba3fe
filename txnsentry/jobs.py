"""Ready-to-run jobs over a tables folder.

Each function takes a session and the folder holding the stored tables
(``txn_lines``, ``acct_lines``, ``txn_store``, ``acct_store``,
``fraud_cases``) and returns the job's result as a DataFrame.  Jobs that
write tables put them in a fresh folder under the cluster's checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import alerts as A
from txnsentry.operators import baseline as B
from txnsentry.operators import iterative as I
from txnsentry.operators import merchants as M
from txnsentry.operators import ordered as O
from txnsentry.operators import rules as R
from txnsentry.operators import summaries as S
from txnsentry.operators import validate as V
from txnsentry.plans import history as H
from txnsentry.plans import key_index as K
from txnsentry.plans import load as L
from txnsentry.plans.nightly import write_alert_log
from txnsentry.plans.screening import screening_run as _screening_run
from txnsentry.schemas import ACCOUNT_KEY, TRANSACTION_KEY
from txnsentry.sinks import report as P
from txnsentry.sources import lines as LN
from txnsentry.sources import tables as TB
from txnsentry.session import new_work_dir


def _store(spark, d):
    return TB.txn_store(spark, d), TB.acct_store(spark, d)


def _txn_lines(spark, d):
    return TB.txn_lines(spark, d)


def _acct_lines(spark, d):
    return TB.acct_lines(spark, d)


# --- the two rules -----------------------------------------------------------

def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount rule: transactions more than two population deviations from their account's debit mean."""
    txn, acct = _store(spark, tables_dir)
    return R.amount_outliers(txn, acct)


def location_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rule: transactions whose merchant state differs from the holder's home state."""
    txn, acct = _store(spark, tables_dir)
    return R.location_mismatches(txn, acct)


def location_mismatch_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rule reported with the merchant's state and the amount."""
    txn, acct = _store(spark, tables_dir)
    return R.location_mismatch_amounts(txn, acct)


def account_debit_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account debit count, exact sum, mean and population deviation (the amount rule's baseline)."""
    return B.account_debit_baseline(TB.txn_store(spark, tables_dir))


def sigma_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount-rule flag counts at multipliers 1.5, 2, 2.5 and 3, to help choose the threshold."""
    return R.sigma_sweep(TB.txn_store(spark, tables_dir))


# --- raw feeds ---------------------------------------------------------------

def parse_transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional text fields of every non-header transaction line."""
    return LN.parse_transaction_lines(_txn_lines(spark, tables_dir))


def parse_account_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve positional text fields of every non-header account line."""
    return LN.parse_account_lines(_acct_lines(spark, tables_dir))


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine (with counts per reason) and return it."""
    out = new_work_dir(spark, "transaction-rejects")
    L.quarantine_transaction_lines(_txn_lines(spark, tables_dir), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def account_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the account quarantine and return it: rejected lines with the first reason that applies."""
    out = new_work_dir(spark, "account-rejects")
    V.account_rejects(_acct_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table and quarantine, then return the typed table."""
    out = new_work_dir(spark, "load-transactions")
    result = L.load_transactions_from(spark, TB.table_path(tables_dir, "txn_lines"), f"{out}/transactions",
                                      f"{out}/transactions_rejects")
    return spark.read.parquet(result.table)


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed account table (first delivered valid line per account) and its quarantine."""
    out = new_work_dir(spark, "load-accounts")
    result = L.load_accounts_from(spark, TB.table_path(tables_dir, "acct_lines"), f"{out}/accounts",
                                  f"{out}/accounts_rejects")
    return spark.read.parquet(result.table)


def append_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the delivery's new rows beside the store, with rejects and counts, and return them."""
    out = new_work_dir(spark, "append-transactions")
    L.add_rows_beside(V.classify_transaction_lines(_txn_lines(spark, tables_dir)), TB.txn_store(spark, tables_dir), TRANSACTION_KEY, [],
                      f"{out}/appended", f"{out}/quarantine", f"{out}/counts")
    return spark.read.parquet(f"{out}/appended")


def append_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write newly delivered accounts beside the account table, with rejects and counts, and return them."""
    out = new_work_dir(spark, "append-accounts")
    L.add_rows_beside(V.classify_account_lines(_acct_lines(spark, tables_dir)), TB.acct_store(spark, tables_dir), ACCOUNT_KEY, [],
                      f"{out}/appended", f"{out}/quarantine", f"{out}/counts")
    return spark.read.parquet(f"{out}/appended")


def upsert_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the account table with the latest delivery of each account merged in."""
    out = new_work_dir(spark, "upsert-accounts")
    L.upsert_accounts(_acct_lines(spark, tables_dir), TB.acct_store(spark, tables_dir)).write.parquet(f"{out}/acct_store")
    return spark.read.parquet(f"{out}/acct_store")


def resume_transaction_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the transaction files step by step with durable progress, restartable without loss or double rows."""
    out = new_work_dir(spark, "resume-load")
    return L.resume_transaction_load(TB.txn_lines(spark, tables_dir), out)


def accepted_key_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index every accepted transaction key with the line it came from and its refused deliveries."""
    out = new_work_dir(spark, "key-index")
    K.index_store(TB.txn_store(spark, tables_dir), out)
    K.index_deliveries(_txn_lines(spark, tables_dir), out)
    return K.accepted_keys(spark, out)


def duplicate_transaction_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered on two or more valid lines, and whether the copies agree."""
    from txnsentry.operators.feeds import duplicate_transaction_keys as run
    return run(_txn_lines(spark, tables_dir))


def conflicting_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered transactions whose key is already stored with other values."""
    from txnsentry.operators.feeds import conflicting_redeliveries as run
    return run(_txn_lines(spark, tables_dir), TB.txn_store(spark, tables_dir))


def load_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header, accepted and rejected-by-reason line counts."""
    from txnsentry.operators.feeds import load_quality_by_file as run
    return run(_txn_lines(spark, tables_dir))


def late_arriving_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions that landed more than three days after they happened."""
    from txnsentry.operators.feeds import late_arriving_transactions as run
    return run(_txn_lines(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction files delivered again under another name."""
    from txnsentry.operators.feeds import resent_files as run
    return run(_txn_lines(spark, tables_dir))


# --- account versions --------------------------------------------------------

def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every version of each account's details over time."""
    out = new_work_dir(spark, "account-history")
    H.account_history(TB.acct_store(spark, tables_dir), _acct_lines(spark, tables_dir)) \
        .write.parquet(f"{out}/account_history")
    return spark.read.parquet(f"{out}/account_history")


def location_mismatches_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location rule against the home state valid when each transaction landed."""
    history = H.account_history(TB.acct_store(spark, tables_dir), _acct_lines(spark, tables_dir))
    return H.location_mismatches_asof(_txn_lines(spark, tables_dir), history)


# --- reports over the stored tables ------------------------------------------

def top_accounts_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred accounts with the largest total debits."""
    return S.top_accounts_by_spend(*_store(spark, tables_dir))


def deposit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits per account: count, exact sum, first and last time."""
    return S.deposit_summary(TB.txn_store(spark, tables_dir))


def daily_account_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily debit count and exact total per account."""
    return S.daily_account_spend(TB.txn_store(spark, tables_dir))


def monthly_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per merchant category, debits and deposits apart."""
    return S.monthly_category_spend(TB.txn_store(spark, tables_dir))


def state_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending by merchant state, states normalised for case and padding."""
    return S.state_spend_summary(TB.txn_store(spark, tables_dir))


def posting_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days between transaction and posting."""
    return S.posting_lag_distribution(TB.txn_store(spark, tables_dir))


def merchant_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant dimension: usual name and category, volume and reach per merchant number."""
    return S.merchant_catalog(TB.txn_store(spark, tables_dir))


def account_merchant_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each account first used each merchant."""
    return S.account_merchant_first_seen(TB.txn_store(spark, tables_dir))


def dormant_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts without a transaction in the 90 days before the latest one."""
    return S.dormant_accounts(*_store(spark, tables_dir))


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions whose account has no account row (both rules drop them)."""
    return S.orphan_transactions(*_store(spark, tables_dir))


def accounts_without_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts the amount rule can never score because they have no debits."""
    return S.accounts_without_debits(*_store(spark, tables_dir))


def account_state_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose home state is missing, empty or not two upper-case letters."""
    return S.account_state_issues(TB.acct_store(spark, tables_dir))


def odd_merchant_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant states that are not two upper-case letters."""
    return S.odd_merchant_states(TB.txn_store(spark, tables_dir))


def duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical purchases recorded under several transaction numbers."""
    return S.duplicate_charges(TB.txn_store(spark, tables_dir))


def fraud_case_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current status per reported transaction."""
    return S.fraud_case_status(TB.fraud_cases(spark, tables_dir))


def merchant_mismatch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant number, the share of transactions outside the holder's home state."""
    return S.merchant_mismatch_rate(*_store(spark, tables_dir))


def amount_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction's distance from its account's debit mean in population deviations."""
    return S.amount_zscores(TB.txn_store(spark, tables_dir))


def median_debit_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, largest and smallest debit per account."""
    return S.median_debit_by_account(TB.txn_store(spark, tables_dir))


def amount_percentile_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank of each debit among its account's debits."""
    return S.amount_percentile_rank(TB.txn_store(spark, tables_dir))


def peer_category_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits more than three deviations above their merchant category's mean."""
    return S.peer_category_outliers(TB.txn_store(spark, tables_dir))


def category_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount rule per account and merchant category."""
    return S.category_outliers(TB.txn_store(spark, tables_dir))


def heavy_hitter_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant numbers carrying at least one percent of all transactions."""
    return S.heavy_hitter_merchants(TB.txn_store(spark, tables_dir))


def approx_distinct_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct merchants each account uses."""
    return S.approx_distinct_merchants(TB.txn_store(spark, tables_dir))


def approx_category_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile debit per merchant category."""
    return S.approx_category_quantiles(TB.txn_store(spark, tables_dir))


def running_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance of deposits minus debits per account, in time order."""
    return O.running_net_flow(TB.txn_store(spark, tables_dir))


def prior_baseline_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount rule scored only against the account's earlier debits."""
    return O.prior_baseline_outliers(TB.txn_store(spark, tables_dir))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive transactions of an account in different states under two hours apart."""
    return O.impossible_travel(TB.txn_store(spark, tables_dir))


def velocity_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions completing five or more on one account within an hour."""
    return O.velocity_bursts(TB.txn_store(spark, tables_dir))


def iterative_trimmed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust amount rule: remove outlying debits round by round until stable."""
    return I.iterative_trimmed_outliers(TB.txn_store(spark, tables_dir))


def shared_merchant_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked through small shared merchants, grouped into components."""
    return I.shared_merchant_components(TB.txn_store(spark, tables_dir))


# --- both rules together -----------------------------------------------------

def alerts_in_both_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions flagged by both rules."""
    return A.alerts_in_both_rules(*_store(spark, tables_dir))


def alert_summary_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's alerts under both rules, for triage by account."""
    return A.alert_summary_by_account(*_store(spark, tables_dir))


def top_merchants_by_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant names carrying the most amount alerts, top twenty."""
    return A.top_merchants_by_alerts(*_store(spark, tables_dir))


def alert_case_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each rule against confirmed fraud reports."""
    txn, acct = _store(spark, tables_dir)
    return A.alert_case_precision(txn, acct, TB.fraud_cases(spark, tables_dir))


def weekly_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly alerts per rule with the week's transaction volume."""
    return A.weekly_alert_counts(*_store(spark, tables_dir))


def rescreen_touched_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the delivery beside the store and replace the touched accounts' alerts in a table of alerts.

    Returns the new alerts of the touched accounts.
    """
    from txnsentry.plans.rescreen import rescreen_after_delivery
    txn, acct = _store(spark, tables_dir)
    out = new_work_dir(spark, "rescreen")
    R.amount_outliers(txn, acct).write.parquet(f"{out}/alerts")
    rescreen_after_delivery(spark, _txn_lines(spark, tables_dir), TB.table_path(tables_dir, "txn_store"), acct,
                            f"{out}/alerts", f"{out}/work")
    touched = spark.read.parquet(f"{out}/work/appended").select(
        F.col("account_number").alias("AccountNumber")).distinct()
    alerts = spark.read.parquet(f"{out}/alerts")
    return alerts.join(touched, "AccountNumber", "left_semi").select(*R.AMOUNT_COLUMNS)


def nightly_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each alert was raised and cleared, had the tables been screened after every day's deliveries."""
    out = new_work_dir(spark, "nightly-alerts")
    write_alert_log(spark, _txn_lines(spark, tables_dir), _acct_lines(spark, tables_dir), *_store(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/alert_log")


def alert_changes_after_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount alerts a delivery creates or clears."""
    from txnsentry.operators.incremental import alert_changes_after_append as run
    txn, acct = _store(spark, tables_dir)
    return run(_txn_lines(spark, tables_dir), txn, acct)


# --- reports and the whole run -----------------------------------------------

def amount_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the amount report as fixed-width text and return its lines."""
    out = new_work_dir(spark, "amount-report")
    lines = P.amount_report_lines(R.amount_outliers(*_store(spark, tables_dir)))
    P.write_report(lines, f"{out}/amount_report")
    return lines


def location_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the location report as fixed-width text and return its lines."""
    out = new_work_dir(spark, "location-report")
    lines = P.location_report_lines(R.location_mismatches(*_store(spark, tables_dir)))
    P.write_report(lines, f"{out}/location_report")
    return lines


# Default question of the ad-hoc report job: alert-relevant volume per home state.
ADHOC_DEFAULT_SQL = """
SELECT a.state AS home_state, count(*) AS transactions,
       count(DISTINCT t.account_number) AS accounts,
       CAST(sum(t.transaction_amount) AS DECIMAL(20,2)) AS amount
FROM txn_store t JOIN acct_store a ON a.account_number = t.account_number
GROUP BY a.state
"""


def adhoc_sql_report(spark: SparkSession, tables_dir: str, sql: str = ADHOC_DEFAULT_SQL) -> DataFrame:
    """Run SQL over the stored tables (registered as temporary views) and render the report."""
    for name in ["txn_store", "acct_store", "fraud_cases", "txn_lines", "acct_lines"]:
        TB.read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    out = new_work_dir(spark, "sql-report")
    lines = P.sql_report_lines(spark.sql(sql))
    P.write_report(lines, f"{out}/report")
    return lines


def screening_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run: load both feeds, screen, write both reports; returns one row per rule and alert."""
    out = new_work_dir(spark, "screening")
    result = _screening_run(spark, TB.table_path(tables_dir, "txn_lines"),
                            TB.table_path(tables_dir, "acct_lines"), out)
    return result.alerts


# --- learned scoring ---------------------------------------------------------

def fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on stored transactions, save the model, score the delivered rows and write the scores."""
    from txnsentry.operators import models
    txn, acct = _store(spark, tables_dir)
    out = new_work_dir(spark, "fraud-model")
    model = models.train_fraud_model(txn, acct, TB.fraud_cases(spark, tables_dir))
    model.write().save(f"{out}/model")
    delivered = V.load_transactions(_txn_lines(spark, tables_dir))
    models.score_transactions(model, delivered, txn, acct).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def account_spend_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means segments of accounts by spending size, mix and timing."""
    from txnsentry.operators import models
    return models.account_spend_clusters(*_store(spark, tables_dir))


def alert_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert of both rules with the number of its fraud reports and the outcome of the latest."""
    return A.alert_dispositions(*_store(spark, tables_dir), TB.fraud_cases(spark, tables_dir))


def merchant_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's full name, recovered from its raw descriptors."""
    return M.merchant_full_names(_txn_lines(spark, tables_dir))


def merchant_compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where fraud victims had paid before their fraud began."""
    return M.merchant_compromise_points(TB.txn_store(spark, tables_dir), TB.fraud_cases(spark, tables_dir))


def home_state_alert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per home state, both rules' alert counts and rates."""
    return A.home_state_alert_rates(*_store(spark, tables_dir))


def merchant_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting of each merchant number per state."""
    return S.merchant_state_history(TB.txn_store(spark, tables_dir))


def spending_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sprees: runs of transactions of one account in quick succession."""
    return O.spending_sessions(TB.txn_store(spark, tables_dir))


def account_amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each account's debit amounts moved from its recent past, month by month."""
    return O.account_amount_drift(TB.txn_store(spark, tables_dir))


def holder_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts whose holders share a number or an address."""
    return I.holder_identity_groups(TB.acct_store(spark, tables_dir))


def takeover_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount alerts soon after a change of the holder's details, deliveries included."""
    txn, acct = _store(spark, tables_dir)
    out = new_work_dir(spark, "takeovers")
    L.append_transactions(_txn_lines(spark, tables_dir), txn).write.parquet(f"{out}/added")
    L.upsert_accounts(_acct_lines(spark, tables_dir), acct).write.parquet(f"{out}/accounts")
    both = txn.unionByName(spark.read.parquet(f"{out}/added"))
    return H.takeover_suspects(both, spark.read.parquet(f"{out}/accounts"), H.account_history(acct, _acct_lines(spark, tables_dir)))
