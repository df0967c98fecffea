"""Feature encodings fitted on training rows and applied anywhere.

Fitting is a set of Spark aggregations over the training rows (level
detection, per-column vocabularies); the result is a small, serialisable
:class:`EncodingSpec`. Columns that are numbered value by value may have any
number of values, so their vocabulary is a written table that rows are joined
to. Applying a spec emits the encoded features in long form, (key, feature,
value), so width never turns into thousands of physical columns.

The four encodings:

* ordinal (type 1): numerics as they are, strings one-hot;
* binary (type 2): like ordinal, but 0-5 level columns collapse to {0,1,2} -> 0, {3,4,5} -> 1;
* actuarial (type 3): a per-feature strategy from a strategy table;
* custom (type 4): 0-5 levels remapped 2 -> 4, then {0,1,4} -> 0, {3,5} -> 1.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators.ordering import running_sum
from ratecraft.operators.profile import distinct_profile
from ratecraft.operators.topk import top_k_per_group
from ratecraft.sources.tables import is_numeric, materialize, new_output_dir

MAX_ONE_HOT_LEVELS = 100
MAX_LEVEL_VALUES = 7
NULL_LEVEL = "nan"
# Name prefixes that suggest a feature leaks the target, in matching order.
LEAKAGE_PREFIXES = ("claim", "ee_", "incurred", "incloss", "pp_", "loss", "paid", "reserve", "premium")
ENCODED_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.StringType)


@dataclass
class ColumnRule:
    """How one source column becomes features."""

    column: str
    kind: str  # passthrough | one_hot | bin_012_345 | bin_2to4_014_35 | bin_345 | bin_45 | map2to4 | label
    levels: list = field(default_factory=list)  # one-hot levels (text)
    numeric_levels: bool = False  # one-hot over numbers formatted as doubles


@dataclass
class EncodingSpec:
    name: str
    key: str
    rules: list[ColumnRule]
    vocabulary: str | None = None  # written table (column, value, number) behind the label rules

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "EncodingSpec":
        d = json.loads(text)
        return cls(d["name"], d["key"], [ColumnRule(**r) for r in d["rules"]], d.get("vocabulary"))

    def feature_names(self) -> list[str]:
        names = []
        for r in self.rules:
            if r.kind.startswith("one_hot"):
                names += [f"{r.column}__{v}" for v in r.levels]
            else:
                names.append(r.column)
        return sorted(names)


def candidate_features(df: DataFrame, exclusions: list[str], key: str) -> list[T.StructField]:
    ex = set(exclusions) | {key}
    return [f for f in df.schema.fields if f.name not in ex and isinstance(f.dataType, ENCODED_TYPES)]


def level_profile(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """{column: {n_distinct, min, max, is_0_5}} over non-null non-NaN values (one row per column fetched)."""
    if not cols:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    mm = []
    for c in cols:
        x = F.col(c).cast("double")
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            x = F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(x)
        mm += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    ranges = df.agg(*mm).first()
    counts = {r["column"]: r["n_distinct"] for r in distinct_profile(df, cols).collect()}
    out = {}
    for c in cols:
        lo, hi, n = ranges[f"lo_{c}"], ranges[f"hi_{c}"], counts.get(c, 0)
        out[c] = {"n_distinct": n, "min": lo, "max": hi,
                  "is_0_5": lo is not None and n <= MAX_LEVEL_VALUES and lo >= 0 and hi <= 5}
    return out


def _long_levels(train: DataFrame, cols: list[str], numeric_cols: set[str], remap: set[str]) -> DataFrame:
    """Distinct (column, value-as-text) pairs of the training rows, in long form."""
    types = {f.name: f.dataType for f in train.schema.fields}
    pieces = []
    for c in cols:
        x = F.col(c)
        if c in numeric_cols:
            x = x.cast("double")
            if isinstance(types[c], (T.DoubleType, T.FloatType)):
                x = F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(x)
            if c in remap:
                x = F.when(F.rint(x) == F.lit(2.0), F.lit(4.0)).otherwise(x)
        pieces.append(F.struct(F.lit(c).alias("column"), x.cast("string").alias("value")))
    return train.select(F.explode(F.array(*pieces)).alias("p")).select("p.*").distinct()


def _one_hot_levels(train: DataFrame, cols: list[str], numeric_cols: set[str], remap: set[str]) -> dict[str, list]:
    """{column: sorted one-hot levels} of the columns with at most MAX_ONE_HOT_LEVELS distinct training values.

    Distinct values are counted per column first; the levels themselves are
    fetched through a bounded top-k per column, so no column's values are ever
    gathered into one task.
    """
    if not cols:
        return {}
    lv = _long_levels(train, cols, numeric_cols, remap).persist(StorageLevel.MEMORY_AND_DISK)
    stats = {r["column"]: (r["n"], r["has_null"]) for r in lv.groupBy("column").agg(
        F.count("value").alias("n"), F.max(F.col("value").isNull()).alias("has_null")).collect()}
    narrow = [c for c, (n, _) in stats.items() if n <= MAX_ONE_HOT_LEVELS]
    values = lv.where(F.col("value").isNotNull() & F.col("column").isin(narrow))
    found: dict[str, list] = {c: [] for c in narrow}
    for r in top_k_per_group(values, "column", [F.col("value").asc()], MAX_ONE_HOT_LEVELS).collect():
        found[r["column"]].append(r["value"])
    lv.unpersist()
    return {c: _with_null_level(found[c], stats[c][1]) for c in narrow} | {c: [] for c in cols if c not in stats}


def write_vocabulary(train: DataFrame, cols: list[str]) -> str | None:
    """Write (column, value, number): each training value's place, from 0, among the sorted values of its column."""
    if not cols:
        return None
    spark = train.sparkSession
    values = materialize(_long_levels(train, cols, set(), set()).where("value IS NOT NULL"), spark, "level_values")
    placed = materialize(running_sum(values, ["column", "value"], None, "place"), spark, "level_places")
    first = placed.groupBy("column").agg(F.min("place").alias("first"))  # one row per column
    numbers = placed.join(F.broadcast(first), "column").select("column", "value", (F.col("place") - F.col("first")).alias("number"))
    path = new_output_dir(spark, "vocabulary")
    numbers.write.parquet(path)
    return path


def with_level_numbers(df: DataFrame, spec: EncodingSpec) -> DataFrame:
    """``df`` with the vocabulary number of every label-encoded column (NULL for NULL and unseen values).

    Outer joins keep every row and let Spark split a value that fills much of the table.
    """
    labels = [r.column for r in spec.rules if r.kind == "label" and r.column in df.columns]
    for c in labels:
        known = df.sparkSession.read.parquet(spec.vocabulary).where(F.col("column") == F.lit(c)).select(
            F.col("value").alias("_level"), F.col("number").alias(_number_name(c)))
        df = df.join(known, F.col(c) == F.col("_level"), "left").drop("_level")
    return df


def _number_name(column: str) -> str:
    return f"_number_of_{column}"


def _with_null_level(values: list[str], has_null: bool) -> list[str]:
    """Sorted one-hot levels; NULL shares its level with the text it is written as."""
    return sorted({*values, *([NULL_LEVEL] if has_null else [])})


def fit(train: DataFrame, name: str, key: str, exclusions: list[str], strategies: dict[str, str] | None = None,
        allow: dict[str, bool] | None = None) -> EncodingSpec:
    """Fit encoding ``name`` (ordinal, binary, actuarial, custom) on the training rows."""
    fields = candidate_features(train, exclusions, key)
    numeric = [f.name for f in fields if is_numeric(f.dataType)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    rules: list[ColumnRule] = []
    if name in ("ordinal", "binary", "custom"):
        levels = level_profile(train, numeric) if name != "ordinal" else {}
        one_hot = _one_hot_levels(train, strings, set(), set())
        for c in [f.name for f in fields]:
            if c in numeric:
                if levels.get(c, {}).get("is_0_5"):
                    rules.append(ColumnRule(c, "bin_012_345" if name == "binary" else "bin_2to4_014_35"))
                else:
                    rules.append(ColumnRule(c, "passthrough"))
            elif c in one_hot:
                rules.append(ColumnRule(c, "one_hot", one_hot[c]))
        return EncodingSpec(name, key, rules)
    if name != "actuarial":
        raise ValueError(f"unknown encoding {name}")
    strategies = strategies or {}
    allow = allow or {}
    present = {f.name: f for f in fields}
    chosen = [c for c in strategies if c in present and allow.get(c, True)]
    ohe = [c for c in chosen if strategies[c] in ("ohe", "group_ohe", "ohe_map2to4")]
    label = [c for c in chosen if strategies[c] in ("ordered", "not_specified") and c in strings]
    num_set = set(numeric)
    remap = {c for c in ohe if strategies[c] == "ohe_map2to4" and c in num_set}
    one_hot = _one_hot_levels(train, ohe, num_set, remap)
    for c in chosen:
        code = strategies[c]
        if code in ("ordered", "not_specified"):
            rules.append(ColumnRule(c, "passthrough" if c in num_set else "label"))
        elif code == "binary_low_hi":
            rules.append(ColumnRule(c, "bin_345"))
        elif code == "binary_lo_high":
            rules.append(ColumnRule(c, "bin_45"))
        elif code == "h_map2to4":
            rules.append(ColumnRule(c, "map2to4"))
        elif c in one_hot:
            kind = "one_hot_map2to4" if code == "ohe_map2to4" else "one_hot"
            rules.append(ColumnRule(c, kind, one_hot[c], numeric_levels=c in num_set))
        # 'drop', unknown codes and one-hot columns with too many levels: the column is omitted
    return EncodingSpec(name, key, rules, write_vocabulary(train, label))


def _num(df_types: dict, c: str) -> Column:
    x = F.col(c).cast("double")
    if isinstance(df_types.get(c), (T.DoubleType, T.FloatType)):
        x = F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(x)
    return x


def _level_text(rule: ColumnRule, types: dict) -> Column:
    """Value of a one-hot column as its levels are written."""
    if not rule.numeric_levels and rule.kind != "one_hot_map2to4":
        return F.col(rule.column).cast("string")
    x = _num(types, rule.column)
    if rule.kind == "one_hot_map2to4":
        x = F.when(F.rint(x) == F.lit(2.0), F.lit(4.0)).otherwise(x)
    return x.cast("string")


def _rule_features(rule: ColumnRule, types: dict) -> list[tuple[str, Column]]:
    c = rule.column
    feats = []

    def feat(name: str, value: Column) -> tuple[str, Column]:
        return name, value.cast("double")

    if rule.kind == "passthrough":
        feats.append(feat(c, _num(types, c)))
    elif rule.kind in ("bin_012_345", "bin_2to4_014_35", "bin_345", "bin_45", "map2to4"):
        x = F.rint(_num(types, c))
        if rule.kind == "bin_012_345":
            v = F.when(x.isin(3.0, 4.0, 5.0), F.lit(1.0)).otherwise(F.lit(0.0))
        elif rule.kind == "bin_2to4_014_35":
            m = F.when(x == F.lit(2.0), F.lit(4.0)).otherwise(x)
            v = F.when(m.isin(3.0, 5.0), F.lit(1.0)).otherwise(F.lit(0.0))
        elif rule.kind == "bin_345":
            v = F.when(x.isin(3.0, 4.0, 5.0), F.lit(1.0)).otherwise(F.lit(0.0))
        elif rule.kind == "bin_45":
            v = F.when(x.isin(4.0, 5.0), F.lit(1.0)).otherwise(F.lit(0.0))
        else:
            raw = _num(types, c)
            v = F.when(x == F.lit(2.0), F.lit(4.0)).otherwise(raw)
        feats.append(feat(c, F.when(x.isNull(), F.lit(None)).otherwise(v)))
    elif rule.kind in ("one_hot", "one_hot_map2to4"):
        text = _level_text(rule, types)
        for lvl in rule.levels:
            hit = F.coalesce(text, F.lit(NULL_LEVEL)) == F.lit(lvl)  # NULL and the text 'nan' are one level
            feats.append(feat(f"{c}__{lvl}", F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))))
    elif rule.kind == "label":
        v = F.coalesce(F.col(_number_name(c)), F.lit(-1.0))
        feats.append(feat(c, v))
    else:
        raise ValueError(f"unknown rule {rule.kind}")
    return feats


def _long_features(df: DataFrame, spec: EncodingSpec) -> tuple[list[str], list[Column]]:
    """Feature names, and arrays that joined together hold their values in the same order.

    A one-hot column looks its value up once and takes a slice of a constant array that holds a single 1.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names, arrays, single = [], [], []
    for rule in (r for r in spec.rules if r.column in types):
        if rule.kind.startswith("one_hot"):
            if rule.levels:
                n = len(rule.levels)
                place = F.array_position(F.lit(rule.levels), F.coalesce(_level_text(rule, types), F.lit(NULL_LEVEL)))
                window = F.lit([0.0] * (n - 1) + [1.0] + [0.0] * n)
                arrays.append(F.slice(window, F.lit(n + 1) - place.cast("int"), F.lit(n)))
                names += [f"{rule.column}__{v}" for v in rule.levels]
        else:
            single += _rule_features(rule, types)
    if single:
        arrays.append(F.array(*[v for _, v in single]))
        names += [n for n, _ in single]
    return names, arrays


def apply_long(df: DataFrame, spec: EncodingSpec, key: str | None = None) -> DataFrame:
    """(key, feature, value) for every row and every feature of the spec."""
    key = key or spec.key
    names, arrays = _long_features(df, spec)
    if not names:
        return df.sparkSession.createDataFrame([], f"{key} string, feature string, value double")
    cells = with_level_numbers(df, spec).select(key, F.posexplode(F.concat(*arrays)).alias("_at", "value"))
    return cells.select(key, F.lit(names)[F.col("_at")].alias("feature"), "value")


def feature_values(df: DataFrame, spec: EncodingSpec) -> list[Column]:
    """One value expression per feature, in the spec's sorted feature order (a single narrow projection).

    Select them from ``with_level_numbers(df, spec)``. Features whose source column is absent read 0; NULL values stay NULL.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    made = {n: v for r in spec.rules if r.column in types for n, v in _rule_features(r, types)}
    return [made.get(n, F.lit(0.0)) for n in spec.feature_names()]


def align_long(df: DataFrame, spec: EncodingSpec, key: str | None = None) -> DataFrame:
    """Apply a frozen spec to scoring rows in model feature order.

    Every row gets every feature: features the rows do not produce are 0, then
    remaining NULLs become -1. ``position`` is the 1-based place in the sorted
    feature list.
    """
    key = key or spec.key
    order = spec.feature_names()
    names, arrays = _long_features(df, spec)
    missing = sorted(set(order) - set(names))
    if missing:
        names, arrays = names + missing, [*arrays, F.lit([0.0] * len(missing))]
    place = {n: i + 1 for i, n in enumerate(order)}
    cells = with_level_numbers(df, spec).select(key, F.posexplode(F.concat(*arrays)).alias("_at", "value"))
    return cells.select(key, F.lit(names)[F.col("_at")].alias("feature"), F.lit([place[n] for n in names])[F.col("_at")].alias("position"),
                        F.coalesce(F.col("value"), F.lit(-1.0)).alias("value"))


def leakage_names(cols: list[str]) -> list[tuple[str, str]]:
    """(column, first matching leakage prefix) for names that look like targets."""
    out = []
    for c in cols:
        low = c.lower()
        for p in LEAKAGE_PREFIXES:
            if low.startswith(p):
                out.append((c, p))
                break
    return out
