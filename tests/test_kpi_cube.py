"""The KPI cube on a few hand-made rows."""

from datetime import datetime

from ledgerlens.operators.kpis import kpi_cube


def test_accounts_count_once_in_every_subtotal_without_repeating_rows(spark):
    rows = [("a", datetime(2024, 1, 5), "credit", 1.0, 0, "East", "Food", "POS"), ("a", datetime(2024, 2, 5), "debit", 2.0, 1, "East", None, "POS"),
            ("b", datetime(2024, 1, 9), "credit", 4.0, 0, "East", "Food", "Online")]
    df = spark.createDataFrame(rows, "account_id string, transaction_date timestamp_ntz, transaction_type string, amount double, "
                                     "is_anomaly int, region string, category string, channel string")
    cube = kpi_cube(df)
    found = {(r["grouped_by"], r["month"] and r["month"].month, r["region"], r["category"], r["channel"]): r["n_accounts"] for r in cube.collect()}
    assert found["", None, None, None, None] == 2
    assert found["month", 1, None, None, None] == 2 and found["month", 2, None, None, None] == 1
    assert found["channel", None, None, None, "POS"] == 1
    assert found["category", None, None, None, None] == 1
    # Counting distinct accounts would repeat each account's rows for all sixteen subsets.
    assert "distinct account_id" not in cube._jdf.queryExecution().optimizedPlan().toString().lower()
