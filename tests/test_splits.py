import os

from pyspark.sql import functions as F
from ratecraft.plans.profile_queries import sample_rows


def test_sample_rows_exact_size_and_repeatable(spark):
    df = spark.createDataFrame([(f"k{i}", i) for i in range(997)], "vin_date string, v int")
    a = {r["vin_date"] for r in sample_rows(df, "vin_date", seed=3, n=50).collect()}
    b = {r["vin_date"] for r in sample_rows(df.repartition(7), "vin_date", seed=3, n=50).collect()}
    assert len(a) == 50 and a == b
    assert sample_rows(df, "vin_date", seed=3, fraction=0.1).count() == 100
    assert sample_rows(df, "vin_date", seed=3, n=5000).count() == 997
    assert {r["vin_date"] for r in sample_rows(df, "vin_date", seed=4, n=50).collect()} != a
