"""Scalar column expressions shared by the operators.

Each helper returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model year minus vehicle year gives the age; the valuation year is fixed.
VALUATION_YEAR = 2026

# The fifty US state codes accepted as a listing's title state.
US_STATES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD "
    "MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC "
    "SD TN TX UT VT VA WA WV WI WY"
).split()


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round binary doubles half-to-even the way NumPy does: rint(x * 10^d) / 10^d."""
    x = col_or(c)
    if digits == 0:
        return F.rint(x)
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, digits: int) -> Column:
    return F.round(col_or(c), digits)


def nan_to_null(c: str | Column) -> Column:
    x = col_or(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clip that keeps NULL as NULL (``least``/``greatest`` would skip it)."""
    x = col_or(c)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def vehicle_age(year: str | Column, valuation_year: int = VALUATION_YEAR) -> Column:
    """Age in years as a double; may be negative; NULL year gives NULL."""
    return (F.lit(float(valuation_year)) - col_or(year).cast("double")).alias("CALC_VEH_AGE")


def segment_key(segment: str | Column) -> Column:
    """Model key of a body-style segment: ' '->'_', '_('->'_', drop ')', append '_GLM'."""
    s = col_or(segment)
    s = F.replace(s, F.lit(" "), F.lit("_"))
    s = F.replace(s, F.lit("_("), F.lit("_"))
    s = F.replace(s, F.lit(")"), F.lit(""))
    return F.concat(s, F.lit("_GLM"))


def record_key(vin: str | Column, term_start: str | Column) -> Column:
    """``VIN_yyyyMMdd`` record key."""
    return F.concat(col_or(vin), F.lit("_"), F.date_format(col_or(term_start), "yyyyMMdd"))


def vin_of_key(key: str | Column) -> Column:
    return F.substring_index(col_or(key), "_", 1)


def normalize_label(c: str | Column) -> Column:
    """Spaces and hyphens become underscores (make names)."""
    return F.translate(col_or(c), " -", "__")


def clean_state(c: str | Column) -> Column:
    """Trimmed, upper-cased state code; empty becomes NULL."""
    s = F.upper(F.trim(col_or(c)))
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def latest_title_state(cols: list[str]) -> Column:
    """First non-missing title state in the given (latest first) order.

    '.' and NULL are missing; the first '|'-separated token is kept, trimmed.
    """
    cleaned = [F.nullif(F.col(c), F.lit(".")) for c in cols]
    first = F.coalesce(*cleaned)
    return F.trim(F.substring_index(first, "|", 1))


def odometer_band(c: str | Column, cap: float = 200000.0, step: float = 5000.0) -> Column:
    """Cap at ``cap`` and round up to a multiple of ``step``; NULL stays NULL."""
    x = clip(c, None, cap)
    return F.ceil(x / F.lit(step)).cast("double") * F.lit(step)


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no infinities)."""
    d = col_or(den)
    return F.when(d == F.lit(0), F.lit(None).cast("double")).otherwise(F.try_divide(col_or(num), d))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den when den > 0, else 0 (ratio-of-sums pure premium)."""
    d = col_or(den)
    return F.when(d > F.lit(0), col_or(num) / d).otherwise(F.lit(0.0))


def seeded_hash(seed: str | Column, key: str | Column) -> Column:
    """Deterministic uniform 64-bit hash of (seed, key), independent of layout."""
    return F.xxhash64(col_or(seed).cast("string"), F.lit(":"), col_or(key).cast("string"))


def unit_draw(seed: int, key: str | Column) -> Column:
    """Uniform draw in 0.01..1.00 fixed by seed and key alone."""
    h = F.xxhash64(F.lit(str(seed)), F.lit(":"), col_or(key).cast("string"))
    return (F.pmod(h, F.lit(100)) + F.lit(1)).cast("double") / F.lit(100.0)
