"""Folds found by comparing hashes equal those found by ranking every group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratecraft.operators import folds as fo


@pytest.mark.parametrize("n, k, unsigned_from", [(5000, 10, 1_000_000), (5000, 7, 100), (23, 10, 1_000_000), (4, 10, 1_000_000)])
def test_folds_equal_ranks_without_shuffling_groups(spark, monkeypatch, n, k, unsigned_from):
    monkeypatch.setattr(fo, "UNSIGNED_FROM", unsigned_from)
    groups = spark.range(n).select((F.col("id") * 37 + 5).alias("g"))
    h = F.xxhash64(F.lit("3"), F.lit(":"), F.col("g").cast("string"))
    first = [h < 0] if n > unsigned_from else []  # as unsigned numbers, negative hashes come last
    place = F.row_number().over(Window.orderBy(*first, h, "g")) - 1
    fold = F.least(F.floor(place / (n // k)) + 1, F.lit(k)) if n >= k else F.lit(k)
    found = fo.assign_folds(groups, "g", 3, k)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in groups.select("g", fold).collect()}
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()
