"""Every report with an SQL statement of its result returns the same rows as DuckDB running it."""

import os

import pytest

from table_frames import assert_frames_match, duck
from ledgerlens.plans import etl, forecast, ledger_reports as lr, monitoring, scoring_reports as sr, tables

CASES = [
    (lr.cash_flow_totals, lr.CASH_FLOW_TOTALS_SQL, None),
    (lr.cash_flow_totals_by_region, lr.CASH_FLOW_TOTALS_BY_REGION_SQL, ["region"]),
    (lr.daily_kpis, lr.DAILY_KPIS_SQL, ["date"]),
    (lr.daily_kpis_by_region, lr.DAILY_KPIS_BY_REGION_SQL, ["region", "date"]),
    (lr.account_daily_kpis, lr.ACCOUNT_DAILY_KPIS_SQL, ["account_id", "date"]),
    (lr.daily_type_pivot, lr.DAILY_TYPE_PIVOT_SQL, ["date"]),
    (lr.daily_net_cash_flow, lr.DAILY_NET_CASH_FLOW_SQL, ["date"]),
    (lr.daily_net_cash_flow_by_region, lr.DAILY_NET_CASH_FLOW_BY_REGION_SQL, ["region", "date"]),
    (lr.kpi_report, lr.KPI_REPORT_SQL, ["date"]),
    (lr.formatted_kpi_summary, lr.FORMATTED_KPI_SUMMARY_SQL, None),
    (lr.account_summary, lr.ACCOUNT_SUMMARY_SQL, ["account_id"]),
    (lr.account_daily_counts, lr.ACCOUNT_DAILY_COUNTS_SQL, ["transaction_id"]),
    (lr.account_txn_count, lr.ACCOUNT_TXN_COUNT_SQL, ["transaction_id"]),
    (lr.amount_ratio, lr.AMOUNT_RATIO_SQL, ["transaction_id"]),
    (lr.merchant_freq, lr.MERCHANT_FREQ_SQL, ["transaction_id"]),
    (lr.category_freq, lr.CATEGORY_FREQ_SQL, ["transaction_id"]),
    (lr.time_features, lr.TIME_FEATURES_SQL, ["transaction_id"]),
    (lr.rolling_mean, lr.ROLLING_MEAN_SQL, ["transaction_id"]),
    (lr.rolling_std, lr.ROLLING_STD_SQL, ["transaction_id"]),
    (lr.rolling_zscore, lr.ROLLING_ZSCORE_SQL, ["transaction_id"]),
    (lr.rolling_zscore_time_order, lr.ROLLING_ZSCORE_TIME_ORDER_SQL, ["transaction_id"]),
    (lr.anomaly_features, lr.ANOMALY_FEATURES_SQL, ["transaction_id"]),
    (lr.table_scan, lr.TABLE_SCAN_SQL, ["transaction_id"]),
    (lr.monthly_kpis_by_region, lr.MONTHLY_KPIS_BY_REGION_SQL, ["region", "month"]),
    (lr.merchant_risk_profile, lr.MERCHANT_RISK_PROFILE_SQL, ["merchant"]),
    (sr.confusion_matrix, sr.CONFUSION_MATRIX_SQL, None),
    (sr.precision_recall_f1, sr.PRECISION_RECALL_F1_SQL, None),
    (sr.flag_anomalies, sr.FLAG_ANOMALIES_SQL, ["transaction_id"]),
    (sr.threshold_sweep, sr.THRESHOLD_SWEEP_SQL, ["step"]),
    (sr.best_f1_threshold, sr.BEST_F1_THRESHOLD_SQL, None),
    (sr.pr_curve, sr.PR_CURVE_SQL, ["threshold"]),
    (sr.average_precision, sr.AVERAGE_PRECISION_SQL, None),
    (sr.roc_auc, sr.ROC_AUC_SQL, None),
    (sr.precision_target_threshold, sr.PRECISION_TARGET_THRESHOLD_SQL, None),
    (sr.final_threshold, sr.FINAL_THRESHOLD_SQL, None),
    (sr.threshold_report, sr.THRESHOLD_REPORT_SQL, None),
    (forecast.time_split, forecast.TIME_SPLIT_SQL, ["date"]),
    (forecast.baseline_forecast, forecast.BASELINE_FORECAST_SQL, ["date"]),
    (forecast.mape, forecast.MAPE_SQL, None),
    (etl.coerce_timestamp_report, etl.COERCE_TIMESTAMP_SQL, ["row_seq"]),
    (etl.coerce_amount_report, etl.COERCE_AMOUNT_SQL, ["row_seq"]),
    (etl.coerce_label_report, etl.COERCE_LABEL_SQL, ["row_seq"]),
    (etl.valid_raw_rows, etl.DROP_INVALID_ROWS_SQL, ["row_seq"]),
    (etl.repeated_ids, etl.CHECK_PRIMARY_KEY_SQL, ["transaction_id"]),
    (etl.first_valid_copies, etl.DEDUP_KEEP_FIRST_SQL, ["transaction_id"]),
    (etl.clean_raw, etl.CLEAN_TRANSACTIONS_SQL, ["transaction_id"]),
    (etl.replace_stored_table, etl.OVERWRITE_TABLE_SQL, ["transaction_id"]),
    (etl.rejected_raw_rows, etl.ETL_REJECTED_ROWS_SQL, ["row_seq"]),
    (etl.load_counts_per_file, etl.ETL_ROW_COUNTS_SQL, ["source_file"]),
    (etl.header_report, etl.NORMALIZE_COLUMNS_SQL, ["file_name", "position"]),
    (etl.scan_extracts, etl.CSV_SCAN_SQL, ["file_name", "line_no"]),
    (etl.load_extract_table, etl.RUN_ETL_SQL, ["transaction_id"]),
    (etl.required_columns_report, etl.REQUIRE_COLUMNS_SQL, ["file_name"]),
    (etl.transaction_versions, etl.TRANSACTION_VERSIONS_SQL, ["transaction_id", "version"]),
    (lr.kpi_cube, lr.KPI_CUBE_SQL, ["grouped_by", "month", "region", "category", "channel"]),
    (etl.timestamp_layouts_report, etl.TIMESTAMP_LAYOUTS_SQL, ["row_seq"]),
    (monitoring.kpi_anomalies, monitoring.KPI_ANOMALIES_SQL, ["region", "date", "kpi"]),
    (monitoring.kpi_anomaly_drivers, monitoring.KPI_ANOMALY_DRIVERS_SQL, ["region", "date", "kpi", "dimension", "member"]),
    (monitoring.kpi_restatements, monitoring.KPI_RESTATEMENTS_SQL, ["date", "extract_date"]),
    (monitoring.merchants_before_fraud, monitoring.MERCHANTS_BEFORE_FRAUD_SQL, ["merchant"]),
    (monitoring.input_drift, monitoring.INPUT_DRIFT_SQL, ["month", "field"]),
    (tables.profile, tables.PROFILE_TABLES_SQL, ["table_name", "position"]),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, root, scale, query, sql, key):
    folder = os.path.join(root, scale)
    actual = query(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_frames_match(actual, expected, key)
