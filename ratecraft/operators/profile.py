"""Column profiles: quality, statistics, classes, top values and histograms.

Wide tables are profiled in long form: each row is turned into (column,
value) pairs so that distinct counts and top values are ordinary grouped
aggregations spread over the cluster, instead of one aggregate with dozens of
distinct-count expressions that multiplies every row. Exact quantiles use the
distributed running count of :mod:`ratecraft.operators.ordering`; nothing
gathers a column into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators.ordering import running_sum
from ratecraft.operators.topk import top_k_per_group
from ratecraft.sources.tables import is_numeric, materialize


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _missing(name: str, dt: T.DataType) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(dt) else c.isNull()


def _plain(name: str, dt: T.DataType) -> Column:
    """Value with NaN read as NULL and -0.0 as 0.0, so that equal numbers give equal text."""
    c = F.col(name)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c + F.lit(0.0)) if _is_float(dt) else c


def _as_text(name: str, dt: T.DataType) -> Column:
    """Value as text with NaN read as NULL, so distinct text values are distinct values."""
    return _plain(name, dt).cast("string")


def long_values(df: DataFrame, cols: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """(by..., column, value) with the value as text; one output row per input cell."""
    by = by or []
    fields = [f for f in df.schema.fields if (cols is None or f.name in cols) and f.name not in by]
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), _as_text(f.name, f.dataType).alias("value")) for f in fields
    ])).alias("cell")
    return df.select(*by, cells).select(*by, "cell.column", "cell.value")


def tally(df: DataFrame, cols: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """(by..., column, value, n) of every distinct value as text, NULL and NaN being one value.

    Numbers are grouped as numbers and only turned into text once they are distinct. ``df`` is read once per kind of
    column (whole numbers, fractions, others).
    """
    by = by or []
    fields = [f for f in df.schema.fields if (cols is None or f.name in cols) and f.name not in by]
    whole = [f for f in fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    fractions = [f for f in fields if _is_float(f.dataType)]
    others = [f.name for f in fields if f not in whole and f not in fractions]
    parts = []
    for kind, some in (("long", whole), ("double", fractions)):
        if some:
            values = F.array(*[_plain(f.name, f.dataType).cast(kind) for f in some]).alias("_values")
            cells = df.select(*by, values).select(*by, F.posexplode("_values").alias("_at", "value"))
            counted = cells.groupBy(*by, "_at", "value").agg(F.count(F.lit(1)).alias("n"))
            parts.append(counted.select(*by, F.lit([f.name for f in some])[F.col("_at")].alias("column"),
                                        F.col("value").cast("string").alias("value"), "n"))
    if others or not parts:
        parts.append(long_values(df, others, by).groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("n")))
    return reduce(DataFrame.unionByName, parts)


def quality_report(df: DataFrame, by: str | list[str] | None = None, approx: bool = False) -> DataFrame:
    """Per column: type, rows, NULL/NaN count and share, zeros for numerics, distinct values.

    Distinct values count NULL (and NaN) as one value. ``approx`` uses
    HyperLogLog++ sketches (1% relative standard deviation) instead of the
    long-form exact count, for very wide or very large tables.
    """
    by = [by] if isinstance(by, str) else list(by or [])
    fields = [f for f in df.schema.fields if f.name not in by]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(f.name, f.dataType)).alias(f"n{i}"))
        if is_numeric(f.dataType):
            aggs.append(F.count_if(F.col(f.name) == F.lit(0)).alias(f"z{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        zero = F.col(f"z{i}") if is_numeric(f.dataType) else F.lit(None).cast("long")
        parts = [
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col("__rows").alias("total_rows"),
            F.col(f"n{i}").alias("nan_count"),
            F.round(F.lit(100.0) * F.col(f"n{i}") / F.col("__rows"), 4).alias("nan_pct"),
            zero.alias("zero_count"),
            F.round(F.lit(100.0) * zero / F.col("__rows"), 4).alias("zero_pct"),
        ]
        rows.append(F.struct(*parts))
    report = wide.select(*by, F.explode(F.array(*rows)).alias("r")).select(*by, "r.*")
    if approx:
        # One HyperLogLog++ sketch per column in long form: only sketches are shuffled.
        lv = long_values(df, [f.name for f in fields], by)
        sk = lv.groupBy(*by, "column").agg(
            F.approx_count_distinct("value", 0.01).alias("_d"), F.max(F.col("value").isNull().cast("int")).alias("_has_null"))
        sk = sk.select(*by, "column", (F.col("_d") + F.col("_has_null")).alias("unique_values"))
        return report.join(sk, by + ["column"], "left")
    # Exact distinct values in long form: (by, column, value) rows, then a count per column.
    distinct = tally(df, [f.name for f in fields], by).groupBy(*by, "column").agg(F.count(F.lit(1)).alias("unique_values"))
    return report.join(distinct, by + ["column"], "left")


def value_tallies(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, value, n) of every distinct value, as a written table, so that several profiles share one count."""
    return materialize(tally(df, cols), df.sparkSession, "column_values")


def distinct_profile(df: DataFrame, cols: list[str] | None = None, tallies: DataFrame | None = None) -> DataFrame:
    """(column, non_null, n_distinct) over non-null non-NaN values; ``tallies`` of these columns save a pass."""
    if tallies is None:
        tallies = tally(df, cols)
    per_value = tallies.where(F.col("value").isNotNull())
    return per_value.groupBy("column").agg(F.sum("n").cast("long").alias("non_null"), F.count(F.lit(1)).alias("n_distinct"))


def classify_columns(df: DataFrame, max_unique_count: int = 20, max_unique_ratio: float = 0.05,
                     tallies: DataFrame | None = None) -> DataFrame:
    """Categorical: string, boolean or date columns, or few distinct values; else continuous."""
    spark = df.sparkSession
    prof = distinct_profile(df, tallies=tallies)
    kinds = spark.createDataFrame(
        [(f.name, isinstance(f.dataType, (T.StringType, T.BooleanType, T.DateType)), i) for i, f in enumerate(df.schema.fields)],
        "column string, by_type boolean, ord int",
    )
    j = kinds.join(prof, "column", "left").select(
        "column", "ord", "by_type",
        F.coalesce(F.col("non_null"), F.lit(0)).alias("non_null"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).alias("n_distinct"),
    )
    few = (F.col("non_null") > 0) & (
        (F.col("n_distinct") <= F.lit(max_unique_count))
        | (F.col("n_distinct") / F.col("non_null") <= F.lit(max_unique_ratio))
    )
    return j.select("column", "non_null", "n_distinct", (F.col("by_type") | few).alias("categorical"), "ord")


def value_counts(df: DataFrame, cols: list[str], top: int = 30, tallies: DataFrame | None = None) -> DataFrame:
    """Top ``top`` non-null values by frequency per column (ties by value), with distinct and missing counts.

    ``tallies`` as by :func:`value_tallies` may hold further columns.
    """
    tallies = value_tallies(df, cols) if tallies is None else tallies
    counts = tallies.where(F.col("column").isin(cols)).withColumnRenamed("n", "count")
    nonnull = counts.where(F.col("value").isNotNull())
    stats = counts.groupBy("column").agg(
        F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("long").alias("missing"),
    )
    order = [F.col("count").desc(), F.col("value").asc()]
    best = top_k_per_group(nonnull, "column", order, top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(*order)))
    return ranked.join(stats, "column").select("column", "rank", "value", "count", "n_distinct", "missing")


def histogram(df: DataFrame, cols: list[str], bins: int = 50, log: bool = True) -> DataFrame:
    """Equal-width histograms (last bin closed); variant 'log' over log10(x + 1) for x > -1."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    pieces = []
    for c in cols:
        x = F.col(c).cast("double")
        if _is_float(fields[c]):
            x = F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(x)
        pieces.append(F.struct(F.lit(c).alias("column"), F.lit("plain").alias("variant"), x.alias("x")))
        if log:
            lx = F.when(x > F.lit(-1.0), F.log10(x + F.lit(1.0)))
            pieces.append(F.struct(F.lit(c).alias("column"), F.lit("log").alias("variant"), lx.alias("x")))
    lv = df.select(F.explode(F.array(*pieces)).alias("p")).select("p.*").where(F.col("x").isNotNull())
    rng = lv.groupBy("column", "variant").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("x") - F.col("lo")) / w).cast("int")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1)))
    j = lv.join(F.broadcast(rng), ["column", "variant"]).withColumn("bin", b)
    counted = j.groupBy("column", "variant", "bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    lower = F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    return counted.select("column", "variant", "bin", lower.alias("lower"), "count")


def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Rows are counted per (group, value) first, so a value that most rows share
    is one row of what follows: a distributed running sum of the counts gives
    the ranks each value takes, and only the values at the two ranks around
    each requested one are kept.
    """
    v = long_df.select(group, value).where(F.col(value).isNotNull())
    tallied = materialize(v.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")), long_df.sparkSession, "value_tallies")
    counts = tallied.groupBy(group).agg(F.sum("_c").alias("_n"))
    ranked = running_sum(tallied, [group, value], "_c", "_end")
    # Rows of all earlier groups; there is one row per group here.
    w = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    targets = []
    for p in probs:
        h = F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")
        targets.append(F.struct(F.lit(float(p)).alias("p"), F.floor(h).cast("long").alias("lo"), h.alias("h")))
    need = starts.select(group, "_start", F.explode(F.array(*targets)).alias("t")).select(group, "_start", "t.p", "t.lo", "t.h")
    after = F.col("_end") - F.col("_start")  # the value takes the ranks from after - _c to after - 1
    at_lo = (F.col("lo") >= after - F.col("_c")) & (F.col("lo") < after)
    at_next = (F.col("lo") + F.lit(1) >= after - F.col("_c")) & (F.col("lo") + F.lit(1) < after)
    pick = ranked.join(F.broadcast(need), group).where(at_lo | at_next)
    out = pick.groupBy(group, "p").agg(
        F.max(F.when(at_lo, F.col(value))).alias("a"),
        F.max(F.when(at_next, F.col(value))).alias("b"),
        F.first("lo").alias("lo"), F.first("h").alias("h"),
    )
    frac = F.col("h") - F.col("lo").cast("double")
    q = F.when(F.col("b").isNull() | (frac == F.lit(0.0)), F.col("a")).otherwise(F.col("a") + frac * (F.col("b") - F.col("a")))
    return out.select(group, "p", q.alias("q"))


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, missing, mean, sample std, min, exact p25/p50/p75 and max of numeric columns."""
    fields = [f for f in df.schema.fields if is_numeric(f.dataType) and (cols is None or f.name in cols)]
    pieces = []
    for f in fields:
        x = F.col(f.name).cast("double")
        if _is_float(f.dataType):
            x = F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(x)
        pieces.append(F.struct(F.lit(f.name).alias("column"), x.alias("x")))
    lv = df.select(F.explode(F.array(*pieces)).alias("p")).select("p.*")
    stats = lv.groupBy("column").agg(
        F.count("x").alias("count"),
        F.count_if(F.col("x").isNull()).alias("missing"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    q = exact_quantiles(lv, "column", "x", [0.25, 0.5, 0.75])
    wide = q.groupBy("column").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.select("column", F.col("`0.25`").alias("p25"), F.col("`0.5`").alias("p50"), F.col("`0.75`").alias("p75"))
    return stats.join(wide, "column", "left").select(
        "column", "count", "missing", "mean", "std", "min", "p25", "p50", "p75", "max")
