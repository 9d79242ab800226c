"""Planted outliers: how many, how large, and the same ones however rows are partitioned."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators.injection import inject_anomalies


def test_planted_outliers_have_the_stated_rate_factors_and_signs(spark):
    amount = F.when(F.col("id") % 2 == 0, 1.5).otherwise(-2.0)
    df = spark.range(20_000).select(F.concat(F.lit("TXN"), "id").alias("transaction_id"), amount.alias("amount"))
    joined = inject_anomalies(df).join(df.withColumnRenamed("amount", "before"), "transaction_id").collect()
    planted = [r for r in joined if r["is_anomaly"] == 1]
    # 400 expected; the deviation of such a draw is 20.
    assert len(joined) == 20_000 and 300 < len(planted) < 500
    factors = Counter(r["factor"] for r in planted)
    assert set(factors) == {5, 6, 7, 8, 9, 10} and min(factors.values()) > 30
    assert all(r["amount"] == abs(r["before"]) * (r["factor"] or 1) for r in joined)
    assert all(r["factor"] is None for r in joined if r["is_anomaly"] == 0)
    again = inject_anomalies(df.repartition(7)).where("is_anomaly = 1").collect()
    assert {(r["transaction_id"], r["factor"]) for r in again} == {(r["transaction_id"], r["factor"]) for r in planted}
    other = inject_anomalies(df, seed=1).where("is_anomaly = 1").collect()
    assert {r["transaction_id"] for r in other} != {r["transaction_id"] for r in planted}
