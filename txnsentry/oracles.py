"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant lives beside its query's code; this module only gathers them by
query name so tests can compare a query with its statement.
"""

from txnsentry.operators import alerts, summaries
from txnsentry.operators.baseline import ACCOUNT_DEBIT_BASELINE_SQL
from txnsentry.operators.merchants import MERCHANT_COMPROMISE_POINTS_SQL
from txnsentry.operators.rules import (AMOUNT_OUTLIERS_SQL, LOCATION_MISMATCH_AMOUNTS_SQL,
                                       LOCATION_MISMATCHES_SQL, SIGMA_SWEEP_SQL)

ORACLE_SQL = {
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "location_mismatches": LOCATION_MISMATCHES_SQL,
    "location_mismatch_amounts": LOCATION_MISMATCH_AMOUNTS_SQL,
    "account_debit_baseline": ACCOUNT_DEBIT_BASELINE_SQL,
    "sigma_sweep": SIGMA_SWEEP_SQL,
    "top_accounts_by_spend": summaries.TOP_ACCOUNTS_BY_SPEND_SQL,
    "deposit_summary": summaries.DEPOSIT_SUMMARY_SQL,
    "daily_account_spend": summaries.DAILY_ACCOUNT_SPEND_SQL,
    "monthly_category_spend": summaries.MONTHLY_CATEGORY_SPEND_SQL,
    "state_spend_summary": summaries.STATE_SPEND_SUMMARY_SQL,
    "posting_lag_distribution": summaries.POSTING_LAG_DISTRIBUTION_SQL,
    "merchant_catalog": summaries.MERCHANT_CATALOG_SQL,
    "account_merchant_first_seen": summaries.ACCOUNT_MERCHANT_FIRST_SEEN_SQL,
    "dormant_accounts": summaries.DORMANT_ACCOUNTS_SQL,
    "orphan_transactions": summaries.ORPHAN_TRANSACTIONS_SQL,
    "accounts_without_debits": summaries.ACCOUNTS_WITHOUT_DEBITS_SQL,
    "account_state_issues": summaries.ACCOUNT_STATE_ISSUES_SQL,
    "odd_merchant_states": summaries.ODD_MERCHANT_STATES_SQL,
    "duplicate_charges": summaries.DUPLICATE_CHARGES_SQL,
    "fraud_case_status": summaries.FRAUD_CASE_STATUS_SQL,
    "merchant_mismatch_rate": summaries.MERCHANT_MISMATCH_RATE_SQL,
    "amount_zscores": summaries.AMOUNT_ZSCORES_SQL,
    "median_debit_by_account": summaries.MEDIAN_DEBIT_BY_ACCOUNT_SQL,
    "amount_percentile_rank": summaries.AMOUNT_PERCENTILE_RANK_SQL,
    "peer_category_outliers": summaries.PEER_CATEGORY_OUTLIERS_SQL,
    "category_outliers": summaries.CATEGORY_OUTLIERS_SQL,
    "heavy_hitter_merchants": summaries.HEAVY_HITTER_MERCHANTS_SQL,
    "alerts_in_both_rules": alerts.ALERTS_IN_BOTH_RULES_SQL,
    "alert_summary_by_account": alerts.ALERT_SUMMARY_BY_ACCOUNT_SQL,
    "top_merchants_by_alerts": alerts.TOP_MERCHANTS_BY_ALERTS_SQL,
    "alert_case_precision": alerts.ALERT_CASE_PRECISION_SQL,
    "weekly_alert_counts": alerts.WEEKLY_ALERT_COUNTS_SQL,
    "alert_dispositions": alerts.ALERT_DISPOSITIONS_SQL,
    "merchant_compromise_points": MERCHANT_COMPROMISE_POINTS_SQL,
    "home_state_alert_rates": alerts.HOME_STATE_ALERT_RATES_SQL,
    "merchant_state_history": summaries.MERCHANT_STATE_HISTORY_SQL,
}
