"""Row filters with reports: zero exposure, incomplete rows, sentinel values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_zero_exposure(df: DataFrame, exposure_cols: list[str]) -> tuple[DataFrame, dict]:
    """Drop rows where any listed exposure equals 0 (NULL is not 0); report the count and percent."""
    hit = reduce(lambda a, b: a | b, [F.col(c).eqNullSafe(F.lit(0.0)) for c in exposure_cols])
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("dropped")).first()
    rows, dropped = counts["rows"], counts["dropped"]
    report = {"rows": rows, "dropped": dropped, "dropped_pct": 100.0 * dropped / rows if rows else 0.0}
    return df.where(~hit), report


def complete_flag(df: DataFrame, cols: list[str] | None = None):
    """True when no listed column is NULL and no floating column is NaN."""
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    missing = [
        (F.col(f.name).isNull() | F.isnan(F.col(f.name))) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name).isNull()
        for f in fields
    ]
    return ~reduce(lambda a, b: a | b, missing)


def project_rename(df: DataFrame, required: list[str], renames: dict[str, str]) -> DataFrame:
    """Check the required columns, keep them in order and rename (e.g. odometer to ODOMETER)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in required])


def filter_folds(df: DataFrame, folds: list[int], fold_col: str = "fold") -> DataFrame:
    """Keep the listed folds; fail when the column is absent or no row matches."""
    if fold_col not in df.columns:
        raise ValueError(f"fold column {fold_col} is absent")
    out = df.where(F.col(fold_col).isin(*folds))
    if out.isEmpty():
        raise ValueError(f"no rows in folds {folds}")
    return out


def downcast(df: DataFrame) -> DataFrame:
    """64-bit numbers to 32 bits (double -> float, bigint -> int), driven by the schema.

    With ANSI mode on, a long that does not fit an int fails the job instead of wrapping.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.col(f.name).cast("float").alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            cols.append(F.col(f.name).cast("int").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Listed text columns to doubles; text that is not a number (e.g. 'N/A', '') becomes NULL."""
    wanted = set(cols)
    return df.select(*[
        F.expr(f"try_cast(trim(`{f.name}`) AS DOUBLE)").alias(f.name) if f.name in wanted else F.col(f.name)
        for f in df.schema.fields
    ])
