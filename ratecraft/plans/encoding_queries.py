"""Feature catalogue, leakage scan and the four encodings of the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.operators import encode as en
from ratecraft.sources.tables import is_numeric, read_table

KEY = "vin_date"


def exclusions(spark: SparkSession, data_dir: str) -> list[str]:
    """Column names never used as features (a short configuration table)."""
    return sorted({r[0] for r in read_table(spark, data_dir, "column_exclusions").select("column_name").distinct().collect()})


def feature_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Numeric and text columns of the master that may be features."""
    excluded = set(exclusions(spark, data_dir))
    return [f.name for f in read_table(spark, data_dir, "policy_vehicles").schema.fields
            if f.name not in excluded and (is_numeric(f.dataType) or isinstance(f.dataType, T.StringType))]


def strategies(spark: SparkSession, data_dir: str) -> tuple[dict[str, str], dict[str, bool]]:
    rows = read_table(spark, data_dir, "feature_strategies").collect()
    return ({r["feature"]: r["type_3_strategy_code"] for r in rows}, {r["feature"]: bool(r["in_allowlist"]) for r in rows})


def detect_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric master columns that look like small 0-5 ordinal levels."""
    m = read_table(spark, data_dir, "policy_vehicles")
    cols = [f.name for f in m.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]
    prof = en.level_profile(m, cols)
    rows = [(c, p["n_distinct"], p["min"], p["max"], p["is_0_5"]) for c, p in prof.items()]
    return spark.createDataFrame(rows, "column_name string, n_distinct bigint, min_val double, max_val double, is_0_5 boolean")


def cardinality_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratecraft.operators.profile import distinct_profile

    m = read_table(spark, data_dir, "policy_vehicles")
    ex = set(exclusions(spark, data_dir))
    cols = [f.name for f in m.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]
    prof = distinct_profile(m, cols)
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(prof.withColumnRenamed("column", "column_name"), "column_name", "left")
    n = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long")
    return j.select("column_name", n.alias("n_distinct"), (n > F.lit(en.MAX_ONE_HOT_LEVELS)).alias("skip_one_hot"))


def leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-only scan of candidate feature names that suggest target leakage."""
    m = read_table(spark, data_dir, "policy_vehicles")
    ex = set(exclusions(spark, data_dir))
    cands = [f.name for f in m.schema.fields
             if (is_numeric(f.dataType) or isinstance(f.dataType, T.StringType)) and f.name not in ex]
    return spark.createDataFrame(en.leakage_names(cands), "column_name string, pattern string")


def level_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate feature with its profile, strategy and the rule each encoding applies."""
    m = read_table(spark, data_dir, "policy_vehicles")
    strat, _ = strategies(spark, data_dir)
    types = {f.name: f.dataType for f in m.schema.fields}
    names = sorted(set(strat) | {c for c in types if c.startswith("vc_") and (c.endswith("_raw") or c.endswith("_cal"))})
    present = [c for c in names if c in types]
    numeric = [c for c in present if isinstance(types[c], (T.IntegerType, T.LongType, T.DoubleType))]
    prof = en.level_profile(m, numeric)
    from ratecraft.operators.profile import distinct_profile

    other = [c for c in present if c not in numeric]
    nd = {r["column"]: r["n_distinct"] for r in distinct_profile(m, other).collect()} if other else {}
    rows = []
    for c in names:
        if c not in types:
            rows.append((c, False, None, None, None, None, None, None, None, None, None))
            continue
        num = c in prof
        p = prof.get(c, {})
        is05 = bool(p.get("is_0_5")) if num else False
        base = "passthrough" if num else "one_hot"
        rows.append((c, True, types[c].simpleString(), p.get("n_distinct") if num else nd.get(c, 0),
                     p.get("min") if num else None, p.get("max") if num else None, is05 if num else False,
                     strat.get(c), base, "012_345" if is05 else base, "2to4_014_35" if is05 else base))
    schema = ("feature string, present boolean, dtype string, n_distinct bigint, min_val double, max_val double, "
              "is_0_5 boolean, strategy string, rule_ordinal string, rule_binary string, rule_custom string")
    return spark.createDataFrame(rows, schema)


def fit_encoding(spark: SparkSession, data_dir: str, train: DataFrame, name: str) -> en.EncodingSpec:
    if name == "actuarial":
        strat, allow = strategies(spark, data_dir)
        return en.fit(train, name, KEY, exclusions(spark, data_dir), strat, allow)
    return en.fit(train, name, KEY, exclusions(spark, data_dir))


def encode_rows(spark: SparkSession, data_dir: str, train: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Fit encoding ``name`` on ``train`` and apply it to ``rows`` in long form."""
    return en.apply_long(rows, fit_encoding(spark, data_dir, train, name))


def align_rows(spark: SparkSession, data_dir: str, train: DataFrame, rows: DataFrame, name: str = "ordinal") -> DataFrame:
    """Apply the encoding fitted on ``train`` to scoring ``rows`` in model feature order."""
    return en.align_long(rows, fit_encoding(spark, data_dir, train, name))
