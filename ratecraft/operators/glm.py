"""Per-segment depreciation GLMs: the model table and vectorised scoring.

A model is one row per segment: intercept, link, rebase factor, the three
numeric coefficients and two ``map<string,double>`` coefficient maps for the
state and make indicators. Scoring joins each record to its model (broadcast,
the model table is bounded by the number of segments and checked) and
evaluates one Column expression; no dummy columns are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.tables import nans_to_nulls

INDICATOR_SUFFIX = "[T.True]"
NUMERIC_TERMS = {"ODOMETER": "b_odometer", "geo_pop_density_ntile": "b_density", "CALC_VEH_AGE": "b_age"}
KNOWN_LINKS = ("log", "identity", "inverse")
# Upper bound on the number of models shipped to every task in a broadcast.
MAX_BROADCAST_MODELS = 100_000


def model_terms(models: DataFrame, terms: DataFrame) -> DataFrame:
    """Validated long model table: one row per (model_key, term).

    Fails when a model has an unknown link or a term names no model. Models
    without terms give no rows, but their links are checked as well.
    """
    validate_links(models)
    models = nans_to_nulls(models)
    link_used = F.coalesce(F.col("link"), F.lit("log"))
    m = models.select(
        "model_key",
        "intercept",
        link_used.alias("link_used"),
        F.coalesce(F.col("rebase_factor"), F.lit(1.0)).alias("rebase_used"),
    )
    t = terms.select("model_key", "term", "estimate").dropDuplicates(["model_key", "term"])
    has_suffix = F.endswith(F.col("term"), F.lit(INDICATOR_SUFFIX))
    variable = F.when(
        has_suffix, F.expr(f"substring(term, 1, length(term) - {len(INDICATOR_SUFFIX)})")
    ).otherwise(F.col("term"))
    out = t.join(m, "model_key", "left").select(
        "model_key",
        "term",
        variable.alias("variable"),
        has_suffix.alias("is_indicator"),
        "estimate",
        "intercept",
        "link_used",
        "rebase_used",
    )
    # The checks run inside the projection, so a bad table fails the job on the executors.
    return out.withColumn(
        "link_used",
        F.when(F.col("link_used").isNull(),
               F.raise_error(F.concat(F.lit("glm term without a model: "), F.col("model_key"))))
        .when(~F.col("link_used").isin(*KNOWN_LINKS),
              F.raise_error(F.concat(F.lit("unknown GLM link: "), F.col("link_used"))))
        .otherwise(F.col("link_used")),
    )


def validate_links(models: DataFrame) -> None:
    bad = (
        models.select(F.coalesce(F.col("link"), F.lit("log")).alias("l"))
        .where(~F.col("l").isin(*KNOWN_LINKS))
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"unknown GLM link: {bad[0]['l']}")


def scoring_table(models: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per model_key with everything needed to score it."""
    validate_links(models)
    models = nans_to_nulls(models)
    t = terms.select("model_key", "term", "estimate").dropDuplicates(["model_key", "term"])
    is_ind = F.endswith(F.col("term"), F.lit(INDICATOR_SUFFIX))
    stem = F.expr(f"substring(term, 1, length(term) - {len(INDICATOR_SUFFIX)})")
    state_val = F.when(is_ind & F.startswith(stem, F.lit("STATE_")), F.expr(
        f"substring(term, 7, length(term) - {len(INDICATOR_SUFFIX)} - 6)"))
    make_val = F.when(is_ind & F.startswith(stem, F.lit("MAKE_")), F.expr(
        f"substring(term, 6, length(term) - {len(INDICATOR_SUFFIX)} - 5)"))
    aggs = [F.max(F.when(F.col("term") == F.lit(k), F.col("estimate"))).alias(v) for k, v in NUMERIC_TERMS.items()]
    aggs += [
        F.map_from_entries(
            F.collect_list(F.when(state_val.isNotNull(), F.struct(state_val.alias("k"), F.col("estimate").alias("v"))))
        ).alias("state_coefs"),
        F.map_from_entries(
            F.collect_list(F.when(make_val.isNotNull(), F.struct(make_val.alias("k"), F.col("estimate").alias("v"))))
        ).alias("make_coefs"),
    ]
    coefs = t.groupBy("model_key").agg(*aggs)
    m = models.select(
        "model_key",
        "intercept",
        F.coalesce(F.col("link"), F.lit("log")).alias("link_used"),
        F.coalesce(F.col("rebase_factor"), F.lit(1.0)).alias("rebase_used"),
    )
    return m.join(coefs, "model_key", "left")


def _term(coef: str, value: Column) -> Column:
    # A model without the term adds 0; with the term, a NULL input makes eta NULL.
    return F.when(F.col(coef).isNull(), F.lit(0.0)).otherwise(F.col(coef) * value)


def linear_predictor(odometer: Column, density: Column, age: Column, state: Column, make: Column) -> Column:
    ind = F.coalesce(F.try_element_at(F.col("state_coefs"), state), F.lit(0.0)) + F.coalesce(
        F.try_element_at(F.col("make_coefs"), make), F.lit(0.0)
    )
    return (
        F.col("intercept")
        + _term("b_odometer", odometer.cast("double"))
        + _term("b_density", density.cast("double"))
        + _term("b_age", age.cast("double"))
        + ind
    )


def inverse_link(eta: Column) -> Column:
    link = F.col("link_used")
    mean = (
        F.when(link == F.lit("log"), F.exp(eta))
        .when(link == F.lit("identity"), eta)
        .when(link == F.lit("inverse"), F.try_divide(F.lit(1.0), eta))
    )
    return F.col("rebase_used") * mean


def attach_models(df: DataFrame, table: DataFrame, key: str = "model_key") -> DataFrame:
    """Left join records to their model row; the model table is broadcast after a size check."""
    right = table.withColumnRenamed("model_key", "_model_key")
    if table.count() <= MAX_BROADCAST_MODELS:
        right = F.broadcast(right)
    return df.join(right, F.col(key) == F.col("_model_key"), "left").drop("_model_key")


def score(
    df: DataFrame,
    table: DataFrame,
    odometer: str,
    density: str,
    age: str,
    state: str,
    make: str,
    out: str = "Dep_factor",
    key: str = "model_key",
) -> DataFrame:
    """Add ``out`` = rebase x inverse-link(eta) of each row's own model.

    Rows without a model (NULL key or unknown key) get NULL.
    """
    joined = attach_models(df, table, key)
    eta = linear_predictor(F.col(odometer), F.col(density), F.col(age), F.col(state), F.col(make))
    helper = ["intercept", "link_used", "rebase_used", *NUMERIC_TERMS.values(), "state_coefs", "make_coefs"]
    return joined.withColumn(out, inverse_link(eta)).drop(*helper)
