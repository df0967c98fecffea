"""Global running sums and positions without a single-task window.

A window ordered over a whole table puts every row in one task. Instead the
rows are cut into key ranges by boundaries taken from a bounded sample, each
range is summed (one small row per range), the ranges' exclusive offsets are
computed on that small table, and a window *partitioned by range* finishes the
job. Range assignment is a pure function of the row's keys, so a lost task
recomputes the same answer. The number of ranges grows with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per key range that one task sorts for its window.
TARGET_ROWS_PER_RANGE = 2_000_000
# Below this many rows one range is cheaper than sampling boundaries.
MIN_ROWS_TO_SPLIT = 200_000
MAX_RANGES = 4096
SAMPLES_PER_RANGE = 64


def _literal(value, dtype) -> Column:
    return F.lit(value).cast(dtype)


def _range_expr(keys: list[str], dtypes: dict, bounds: list[tuple]) -> Column:
    """Index of the key range a row falls in, by binary search over sorted boundaries."""
    row = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])

    def bound(b):
        return F.struct(*[_literal(v, dtypes[k]).alias(f"k{i}") for i, (k, v) in enumerate(zip(keys, b))])

    def search(lo: int, hi: int) -> Column:
        # ranges lo..hi; boundary j separates range j and j+1
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(row > bound(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(bounds))


def with_key_ranges(df: DataFrame, keys: list[str], out: str = "_range", rows: int | None = None) -> DataFrame:
    """Add a key-range index ``out`` such that ranges follow the global (keys) order."""
    n = df.count() if rows is None else rows
    n_ranges = 1
    if n >= MIN_ROWS_TO_SPLIT:
        # Several ranges per core, so that ranges hashed onto the same shuffle partition
        # still leave every core busy; more ranges as the table grows.
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_ranges = min(MAX_RANGES, max(4 * cores, math.ceil(n / TARGET_ROWS_PER_RANGE)))
    if n_ranges == 1:
        return df.withColumn(out, F.lit(0))
    want = n_ranges * SAMPLES_PER_RANGE
    frac = min(1.0, want / max(n, 1))
    sample = df.select(*keys).where(F.col(keys[0]).isNotNull()).sample(False, frac, seed=17)
    picked = sample.orderBy(*keys).collect()
    if not picked:
        return df.withColumn(out, F.lit(0))
    step = len(picked) / n_ranges
    bounds = []
    for j in range(1, n_ranges):
        b = tuple(picked[min(len(picked) - 1, int(j * step))])
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    dtypes = {f.name: f.dataType for f in df.schema.fields if f.name in keys}
    return df.withColumn(out, _range_expr(keys, dtypes, bounds) if bounds else F.lit(0))


def running_sum(df: DataFrame, keys: list[str], value: Column | str | None, out: str, total_out: str | None = None) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` in ``keys`` order (ROWS frame).

    ``value`` None counts rows, so ``out - 1`` is the 0-based position. Ties in
    ``keys`` must be broken by the caller (include a unique key). NULL keys
    sort first, as in ``orderBy``. ``total_out`` adds the grand total.
    """
    v = F.lit(1).cast("long") if value is None else (F.col(value) if isinstance(value, str) else value)
    staged = df.withColumn("_val", v)
    staged = with_key_ranges(staged, keys)
    per_range = staged.groupBy("_range").agg(F.sum("_val").alias("_range_total"))
    # Exclusive offsets over the small per-range table (one row per range).
    w_all = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_total").over(w_all), F.lit(0)).alias("_offset"),
        F.sum("_range_total").over(Window.partitionBy(F.lit(1))).alias("_grand"),
    )
    w = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    res = staged.join(F.broadcast(offsets), "_range").withColumn(out, F.col("_offset") + F.sum("_val").over(w))
    if total_out:
        res = res.withColumn(total_out, F.col("_grand"))
    return res.drop("_val", "_range", "_offset", "_range_total", "_grand")


def running_sums(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Add, for every column of ``values``, its inclusive running sum in ``keys`` order under the given name.

    ``df`` should be a written table: it is read several times. Keys must be unique.
    """
    staged = with_key_ranges(df, keys)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = staged.groupBy("_range").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_sum_{v}") for v in values])
    within = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return staged.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(f"_sum_{v}") + F.sum(v).over(within)).alias(name) for v, name in values.items()])
