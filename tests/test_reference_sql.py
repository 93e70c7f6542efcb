"""Each job against the reference SQL that states what it returns, on clean and on odd tables."""

import pytest

from compare import assert_same_rows, duckdb_views, spark_rows, sql_rows
from tablewise.plans import churn, ingest, loan_stats, loans, portfolio, profiles

CASES = [
    (loans.loan_exposure_by_grade, loans.EXPOSURE_BY_GRADE_SQL, False),
    (ingest.clean_loans_to_table, loans.CLEANED_LOANS_TABLE_SQL, False),
    (ingest.export_clean_loans_json, loans.CLEANED_LOANS_TABLE_SQL, False),
    (ingest.validate_loan_rows, ingest.QUARANTINE_SQL, False),
    (ingest.load_landing_files_once, ingest.LOAD_ONCE_SQL, False),
    (ingest.upsert_latest_loans, ingest.LATEST_LOANS_SQL, False),
    (ingest.dedupe_loan_rows, ingest.DEDUPE_SQL, False),
    (ingest.list_landing_files, ingest.LIST_LANDING_FILES_SQL, False),
    (ingest.duplicate_landing_files, ingest.DUPLICATE_LANDING_FILES_SQL, False),
    (ingest.landing_lag_by_file, ingest.LANDING_LAG_SQL, False),
    (loans.bad_loan_counts, loans.BAD_LOAN_COUNTS_SQL, False),
    (loans.bad_loans_list, loans.BAD_LOANS_LIST_SQL, False),
    (loans.dti_outliers, loans.DTI_OUTLIERS_SQL, False),
    (loans.loans_in_bad_statuses, loans.LOANS_IN_BAD_STATUSES_SQL, False),
    (loans.loans_missing_dti, loans.LOANS_MISSING_DTI_SQL, False),
    (loans.loans_for_home_ownership, loans.RENT_LOANS_SQL, False),
    (loans.home_ownership_values, loans.HOME_OWNERSHIP_VALUES_SQL, False),
    (loans.purpose_counts_sorted, loans.PURPOSE_COUNTS_SQL, True),
    (loans.loan_status_counts, loans.STATUS_COUNTS_SQL, True),
    (loans.grade_purpose_counts, loans.GRADE_PURPOSE_COUNTS_SQL, False),
    (loans.grade_status_counts, loans.GRADE_STATUS_COUNTS_SQL, False),
    (churn.crosstab_senior_internet, churn.CROSSTAB_SENIOR_INTERNET_SQL, False),
    (loans.income_reports_by_state, loans.INCOME_REPORTS_BY_STATE_SQL, False),
    (loans.bad_loans_by_state, loans.BAD_LOANS_BY_STATE_SQL, False),
    (loans.loan_amount_by_state, loans.AMOUNT_BY_STATE_SQL, False),
    (loans.loan_amount_by_grade, loans.AMOUNT_BY_GRADE_SQL, False),
    (loans.loan_amount_by_grade_label, loans.AMOUNT_BY_GRADE_LABEL_SQL, False),
    (loans.bad_loan_rate_by_grade, loans.BAD_RATE_BY_GRADE_SQL, False),
    (loans.row_count_loans, loans.ROW_COUNT_SQL, False),
    (loans.preview_loans, loans.PREVIEW_SQL, True),
    (loans.emp_length_values, loans.EMP_LENGTH_VALUES_SQL, True),
    (loans.emp_length_stripped, loans.EMP_LENGTH_STRIPPED_SQL, False),
    (loans.revol_util_histogram, loans.REVOL_UTIL_HISTOGRAM_SQL, False),
    (loans.revol_util_mean, loans.REVOL_UTIL_MEAN_SQL, False),
    (loans.int_rate_parsed, loans.INT_RATE_PARSED_SQL, False),
    (loans.int_rate_by_label, loans.INT_RATE_BY_LABEL_SQL, False),
    (loan_stats.describe_loans, loan_stats.DESCRIBE_LOANS_SQL, False),
    (loan_stats.income_amount_covariance, loan_stats.INCOME_AMOUNT_COVARIANCE_SQL, False),
    (loan_stats.income_amount_correlation, loan_stats.INCOME_AMOUNT_CORRELATION_SQL, False),
    (loan_stats.installment_amount_correlation, loan_stats.INSTALLMENT_AMOUNT_CORRELATION_SQL, False),
    (loan_stats.crosstab_status_grade, loan_stats.CROSSTAB_STATUS_GRADE_SQL, False),
    (loan_stats.crosstab_label_grade, loan_stats.CROSSTAB_LABEL_GRADE_SQL, False),
    (loan_stats.frequent_purpose_grade, loan_stats.FREQUENT_PURPOSE_GRADE_SQL, False),
    (loan_stats.loan_amount_quantiles_exact, loan_stats.AMOUNT_QUANTILES_EXACT_SQL, False),
    (loan_stats.missing_counts_loans, loan_stats.MISSING_COUNTS_LOANS_SQL, False),
    (loan_stats.query_loans_view, loan_stats.QUERY_LOANS_VIEW_SQL, False),
    (loan_stats.installment_amount_grid, loan_stats.INSTALLMENT_AMOUNT_GRID_SQL, False),
    (loan_stats.loan_amount_histogram, loan_stats.AMOUNT_HISTOGRAM_SQL, False),
    (loan_stats.int_rate_box_by_label, loan_stats.INT_RATE_BOX_SQL, False),
    (loan_stats.installment_box_by_label, loan_stats.INSTALLMENT_BOX_SQL, False),
    (loan_stats.amount_box_by_ownership_label, loan_stats.AMOUNT_BOX_SQL, False),
    (churn.churn_total_charges_parse, churn.TOTAL_CHARGES_SQL, False),
    (churn.churn_label_counts, churn.CHURN_LABEL_COUNTS_SQL, False),
    (churn.churn_by_tenure, churn.CHURN_BY_TENURE_REFERENCE_SQL, True),
    (churn.missing_counts_churn, churn.MISSING_COUNTS_CHURN_SQL, False),
    (churn.describe_churn_charges, churn.DESCRIBE_CHURN_CHARGES_SQL, False),
    (churn.churn_target_breakdown, churn.TARGET_BREAKDOWN_SQL, False),
    (churn.churn_rate_by_feature, churn.CHURN_RATE_SQL, False),
    (churn.frequent_churn_services, churn.FREQUENT_SERVICES_SQL, False),
    (churn.tenure_charges_grid, churn.TENURE_CHARGES_GRID_SQL, False),
    (churn.churn_split_counts, churn.SPLIT_COUNTS_SQL, False),
    (churn.churn_train_test_split, churn.TRAIN_TEST_SPLIT_SQL, False),
    (profiles.profile_overview, profiles.PROFILE_OVERVIEW_SQL, False),
    (profiles.profile_columns, profiles.PROFILE_COLUMNS_SQL, False),
    (profiles.profile_numeric, profiles.PROFILE_NUMERIC_SQL, False),
    (profiles.profile_histograms, profiles.PROFILE_HISTOGRAMS_SQL, False),
    (profiles.profile_correlations, profiles.PROFILE_CORRELATIONS_SQL, False),
    (profiles.profile_drift_by_month, profiles.PROFILE_DRIFT_SQL, False),
    (ingest.reconcile_landing_files, ingest.RECONCILED_FILES_SQL, False),
    (churn.churn_drivers, churn.CHURN_DRIVERS_SQL, False),
    (churn.churn_survival_by_contract, churn.CHURN_SURVIVAL_SQL, False),
    (portfolio.loan_history, portfolio.LOAN_HISTORY_SQL, False),
    (portfolio.loan_status_moves, portfolio.STATUS_MOVES_SQL, False),
    (portfolio.exposure_by_month_end, portfolio.EXPOSURE_BY_MONTH_END_SQL, False),
    (portfolio.vintage_bad_rates, portfolio.VINTAGE_BAD_RATES_SQL, False),
    (portfolio.refresh_loan_portfolio, portfolio.PORTFOLIO_SQL, False),
]

# The reference crosstab SQL lists fixed value columns; the odd tables also have NULL values,
# for which the job adds a "null" column.
FIXED_GRADE_COLUMNS = {
    loan_stats.crosstab_status_grade, loan_stats.crosstab_label_grade, churn.crosstab_senior_internet
}


@pytest.fixture(scope="module")
def views(sf001, odd):
    return {"sf0.01": (sf001, duckdb_views(sf001)), "odd": (odd, duckdb_views(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, views, data, job, sql, ordered):
    folder, con = views[data]
    if data == "odd" and job in FIXED_GRADE_COLUMNS:
        pytest.skip("reference SQL has fixed grade columns")
    assert_same_rows(spark_rows(job(spark, folder)), sql_rows(con, sql), ordered=ordered)
