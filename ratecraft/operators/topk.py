"""Bounded top-k per group that never sorts a whole group in one task.

Rows are first spread over hash buckets inside each group; each (group,
bucket) keeps its k best rows, so the final per-group pass sees at most
k x buckets rows. A hot group is therefore cut into many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def _top(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int,
                    tie_key: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (add a unique key to ``order`` for ties)."""
    group = [group] if isinstance(group, str) else list(group)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    partial = _top(df.withColumn("_b", spread), group + ["_b"], order, k).drop("_b")
    return _top(partial, group, order, k)


def smallest_per_group(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """The ``k`` smallest distinct values of ``value`` per ``group``."""
    d = df.select(group, value).distinct()
    return top_k_per_group(d, group, [F.col(value).asc()], k)
