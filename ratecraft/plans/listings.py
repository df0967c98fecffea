"""Market listings: preparation for depreciation fitting, the GLM fit, and model evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import (
    US_STATES,
    clip,
    latest_title_state,
    normalize_label,
    odometer_band,
    segment_key,
)
from ratecraft.operators import evaluate as ev
from ratecraft.operators import glm
from ratecraft.operators.clean import complete_flag
from ratecraft.operators.impute import SEGMENT, density_percentile, zip_table
from ratecraft.sources.tables import materialize, nans_to_nulls, new_output_dir, read_table

TITLE_STATES_LATEST_FIRST = [
    "FIFTHPLUS_TITLE_REG_STATE", "FOURTH_TITLE_REG_STATE", "THIRD_TITLE_REG_STATE",
    "SECOND_TITLE_REG_STATE", "FIRST_TITLE_REG_STATE",
]
DENSITY_CENSUS_YEAR = 2023
PREP_COLUMNS = ["listing_id", SEGMENT, "dep_factor", "ODOMETER_BAND", "CALC_VEH_AGE", "STATE", "MAKE_NORM",
                "geo_pop_density_ntile", "REC_CNT"]


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return nans_to_nulls(read_table(spark, data_dir, "listings"))


def prepare_listings(listings: DataFrame, zip_density: DataFrame, census_year: int = DENSITY_CENSUS_YEAR) -> DataFrame:
    """Target, bands, latest title state, normalised make and density percentile per listing."""
    ok_price = F.col("MSRP").isNotNull() & (F.col("MSRP") != F.lit(0.0)) & F.col("LIST_PRICE").isNotNull()
    x = listings.where(ok_price).select(
        "listing_id", SEGMENT, "REC_CNT",
        clip(F.col("LIST_PRICE") / F.col("MSRP"), 0.0001, 2.0).alias("dep_factor"),
        odometer_band("ODOMETER").alias("ODOMETER_BAND"),
        (F.lit(2026) - F.col("YEAR")).cast("int").alias("CALC_VEH_AGE"),
        latest_title_state(TITLE_STATES_LATEST_FIRST).alias("STATE"),
        normalize_label("MAKE").alias("MAKE_NORM"),
        F.when(F.col("SELLER_POSTAL_CODE") == F.lit("."), F.lit(None))
        .otherwise(F.expr("try_cast(substring(SELLER_POSTAL_CODE, 1, 5) AS BIGINT)")).alias("zip"),
    )
    x = x.where(F.col("STATE").isin(*US_STATES))
    pct = density_percentile(zip_table(zip_density, census_year), x).select(
        F.col("zip").alias("_pz"), F.col("geo_pop_density_ntile").alias("_pct"))
    x = x.join(pct, F.col("zip") == F.col("_pz"), "left")
    return x.withColumn("geo_pop_density_ntile", F.coalesce(F.col("_pct"), F.lit(50.0))).select(*PREP_COLUMNS)


def listing_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_listings(read_listings(spark, data_dir), read_table(spark, data_dir, "zip_density"))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with every field present (no NULL, no NaN; '.' counts as present)."""
    raw = read_table(spark, data_dir, "listings")
    return raw.select("listing_id", complete_flag(raw).alias("complete"))


def row_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 40/30/30 train/validation/test split of the listings; see :func:`split_by_draw`."""
    return split_by_draw(read_table(spark, data_dir, "listings").select("listing_id"), "listing_id", seed)


def split_by_draw(rows: DataFrame, key: str, seed: int,
                  splits: tuple = (("train", 40), ("validation", 70), ("test", 100))) -> DataFrame:
    """Give each key a draw from 1 to 100 and the first split whose upper bound holds it.

    The draw is a hash of seed and key alone, so a row keeps its split whatever
    happens to the others, and the split needs no shuffle.
    """
    draw = F.pmod(F.xxhash64(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")), F.lit(100)) + F.lit(1)
    names = [F.when(draw <= F.lit(upper), F.lit(name)) for name, upper in splits]
    return rows.select(key, F.coalesce(*names).alias("split"))


def scored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared listings scored by their segment's depreciation model; rows without a prediction dropped."""
    prep = listing_prep(spark, data_dir).withColumn("model_key", segment_key(SEGMENT))
    table = glm.scoring_table(read_table(spark, data_dir, "glm_models"), read_table(spark, data_dir, "glm_terms"))
    s = glm.score(prep, table, "ODOMETER_BAND", "geo_pop_density_ntile", "CALC_VEH_AGE", "STATE", "MAKE_NORM", out="pred")
    return s.where(F.col("pred").isNotNull()).select(
        "listing_id", SEGMENT, "CALC_VEH_AGE", "ODOMETER_BAND", "STATE",
        F.col("dep_factor").alias("act"), "pred", F.col("REC_CNT").cast("double").alias("weight"))


def lift_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return ev.lift_table(scored_listings(spark, data_dir), bins=bins, key="listing_id")


def model_power(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    s = scored_listings(spark, data_dir)
    return ev.model_power(ev.lift_table(s, bins=bins, key="listing_id"), ev.overall_actual(s))


def fit_quality(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    s = scored_listings(spark, data_dir)
    return ev.fit_quality(ev.lift_table(s, bins=bins, key="listing_id"), ev.overall_actual(s))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_listings(spark, data_dir)
    return ev.regression_metrics(s, by=SEGMENT).withColumnRenamed(SEGMENT, "segment")


def residuals_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_listings(spark, data_dir)
    return ev.residuals_by_feature(s, ["CALC_VEH_AGE", "ODOMETER_BAND", "STATE"])


@dataclass
class GlmFitRun:
    models_path: str
    terms_path: str


def run_glm_fit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> GlmFitRun:
    """Fit one weighted Gamma log-link GLM per segment and write model and term tables."""
    from ratecraft.operators.glm_fit import fit_segments

    out_dir = out_dir or new_output_dir(spark, "glm_fit")
    prep = listing_prep(spark, data_dir)
    models, terms = fit_segments(prep, SEGMENT)
    models_path, terms_path = f"{out_dir}/glm_models", f"{out_dir}/glm_terms"
    models.write.mode("overwrite").parquet(models_path)
    terms.write.mode("overwrite").parquet(terms_path)
    return GlmFitRun(models_path, terms_path)


def glm_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_glm_fit_job(spark, data_dir)
    m = spark.read.parquet(run.models_path).select("model_key", "rebase_factor", "n_obs", "deviance")
    t = spark.read.parquet(run.terms_path)
    return t.join(m, "model_key").select("model_key", "term", "estimate", "rebase_factor", "n_obs", "deviance")


SMALLEST_FACTOR = 0.0001  # a model may give less, for which the deviance has no use


@dataclass
class RefitRun:
    report_path: str
    terms_path: str  # shipped and refitted estimate per term


def run_glm_refit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> RefitRun:
    """Refit every segment's model on today's listings and compare deviance and factors with the shipped one."""
    from ratecraft.operators.glm_fit import fit_segments

    out_dir = out_dir or new_output_dir(spark, "glm_refit")
    rows = materialize(listing_prep(spark, data_dir).dropna(subset=["ODOMETER_BAND", "CALC_VEH_AGE"]).withColumn(
        "model_key", segment_key(SEGMENT)), spark, "listing_rows")
    shipped, shipped_terms = read_table(spark, data_dir, "glm_models"), read_table(spark, data_dir, "glm_terms")
    models, terms = fit_segments(rows, SEGMENT)
    inputs = ("ODOMETER_BAND", "geo_pop_density_ntile", "CALC_VEH_AGE", "STATE", "MAKE_NORM")
    scored = glm.score(glm.score(rows, glm.scoring_table(shipped, shipped_terms), *inputs, out="raw"), glm.scoring_table(models, terms), *inputs, out="refit")
    scored = scored.withColumn("shipped", F.when(F.col("raw") < SMALLEST_FACTOR, F.lit(SMALLEST_FACTOR)).otherwise(F.col("raw")))
    w, y = F.col("REC_CNT").cast("double"), F.col("dep_factor")

    def mean(value):
        return F.try_divide(F.sum(w * value), F.sum(w))

    report = scored.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.count("raw") > 0, F.count_if(F.col("raw") < SMALLEST_FACTOR)).alias("floored"),
        (2 * F.sum(w * ((y - F.col("shipped")) / F.col("shipped") - F.log(y / F.col("shipped"))))).alias("deviance_shipped"),
        mean(y).alias("mean_actual"), mean(F.col("shipped")).alias("mean_shipped"), mean(F.col("refit")).alias("mean_refit"),
        mean(F.abs(F.col("refit") - F.col("shipped"))).alias("mean_abs_diff"))
    report.join(models.select("model_key", F.col("deviance").alias("deviance_refit")), "model_key", "left").select(
        "model_key", "rows", "floored", "deviance_shipped", "deviance_refit", "mean_actual", "mean_shipped", "mean_refit",
        "mean_abs_diff").write.parquet(f"{out_dir}/report")
    old = shipped_terms.unionByName(shipped.select("model_key", F.lit("Intercept").alias("term"), F.col("intercept").alias("estimate")))
    old.groupBy("model_key", "term").agg(F.first("estimate").alias("shipped")).join(
        terms.withColumnRenamed("estimate", "refit"), ["model_key", "term"], "full").write.parquet(f"{out_dir}/terms")
    return RefitRun(f"{out_dir}/report", f"{out_dir}/terms")


def glm_refit_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: fit of the shipped and of a newly fitted depreciation model on the market listings."""
    return spark.read.parquet(run_glm_refit(spark, data_dir).report_path)


def fresh_defaults(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean odometer per vehicle age, and most frequent title state per segment, both weighted by REC_CNT.

    In the layouts of the shipped lookups, plus the number of listings behind each value. Equal weights go to the
    alphabetically first state.
    """
    w = F.col("REC_CNT")
    age = clip(F.lit(2026) - F.col("YEAR"), 0, 25).cast("int").alias("CALC_VEH_AGE")
    odometer = listings.where("YEAR IS NOT NULL AND ODOMETER != 0").groupBy(age).agg(
        F.try_divide(F.sum(w * F.col("ODOMETER")), F.sum(w)).alias("ODOMETER_mean"), F.count(F.lit(1)).alias("n_listings"))
    states = listings.withColumn("state", latest_title_state(TITLE_STATES_LATEST_FIRST)).where(F.col("state").isin(*US_STATES))
    weights = states.groupBy(F.col(SEGMENT).alias("BSST"), "state").agg(F.sum(w).alias("w"), F.count(F.lit(1)).alias("n"))
    state = weights.groupBy("BSST").agg(
        F.min(F.struct(-F.col("w"), "state")).getField("state").alias("STATE_mode"), F.sum("n").alias("n_listings"))
    return odometer, state


def run_defaults_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write the refreshed odometer_defaults and state_defaults tables; return their folder."""
    out_dir = out_dir or new_output_dir(spark, "defaults")
    for name, table in zip(("odometer_defaults", "state_defaults"), fresh_defaults(read_listings(spark, data_dir)), strict=True):
        table.write.parquet(f"{out_dir}/{name}_counts")
        spark.read.parquet(f"{out_dir}/{name}_counts").drop("n_listings").write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir


def defaults_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookups that fill missing odometers and states, rebuilt from the listings, beside the shipped values."""
    out_dir, parts = run_defaults_refresh(spark, data_dir), []
    for lookup, key, value in (("odometer", "CALC_VEH_AGE", "ODOMETER_mean"), ("state", "BSST", "STATE_mode")):
        old = read_table(spark, data_dir, f"{lookup}_defaults").select(F.col(key).cast("string").alias("key"), F.col(value).alias("old"))
        new = spark.read.parquet(f"{out_dir}/{lookup}_defaults_counts").select(F.col(key).cast("string").alias("key"), F.col(value).alias("new"), "n_listings")
        both = new.join(old, "key", "full")
        kinds = {"odometer": "double", "state": "string"}
        parts.append(both.select(
            F.lit(lookup).alias("lookup"), "key", F.coalesce("n_listings", F.lit(0)).alias("n_listings"),
            *[(F.col(side) if k == lookup else F.lit(None).cast(t)).alias(f"{k}_{side}") for k, t in kinds.items() for side in ("new", "old")]))
    return parts[0].unionByName(parts[1])


def glm_model_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated long model table; written to the work folder and read back."""
    out = glm.model_terms(read_table(spark, data_dir, "glm_models"), read_table(spark, data_dir, "glm_terms"))
    path = new_output_dir(spark, "glm_model_table")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
