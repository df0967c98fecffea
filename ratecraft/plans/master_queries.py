"""Audits and rating reports on the master table itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.columns import ratio_or_null, record_key, vin_of_key
from ratecraft.sources.tables import ANALYSIS_COVERAGES, COVERAGES, current_master, new_output_dir, read_table

NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMERIC_TEXTS = {"driver_age": "driver_age_raw", "prior_carrier_years": "prior_carrier_years_raw"}


def number_in(text: str) -> Column:
    """The number that a text holds, NULL for anything else.

    A number is an optional sign, digits 0-9 with at most one decimal point and an optional exponent; white space around
    it is ignored. Words such as 'nan' or 'inf', thousands separators and trailing letters are no numbers.
    """
    return F.when(F.col(text).rlike(NUMBER), F.regexp_replace(text, r"\s", "").try_cast("double"))


def run_numeric_texts(spark: SparkSession, data_dir: str, texts: dict[str, str] = NUMERIC_TEXTS, out_dir: str | None = None) -> tuple[str, str]:
    """Write the numeric columns, and per column the texts that could not be read with their counts; return both paths."""
    out_dir = out_dir or new_output_dir(spark, "numeric_texts")
    master = current_master(spark, data_dir)
    master.select("vin_date", *[number_in(text).alias(name) for name, text in texts.items()]).write.parquet(f"{out_dir}/values")
    rejected = [F.when(F.col(text).isNotNull() & number_in(text).isNull(), F.struct(F.lit(text).alias("column"), F.col(text).alias("text")))
                for text in texts.values()]
    master.select(F.explode(F.array_compact(F.array(*rejected))).alias("r")).groupBy("r.column", "r.text").agg(
        F.count(F.lit(1)).alias("rows")).write.parquet(f"{out_dir}/rejected")
    return f"{out_dir}/values", f"{out_dir}/rejected"


def numeric_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating features that are held as text, as numbers."""
    return spark.read.parquet(run_numeric_texts(spark, data_dir)[0])


KEY_PROBLEMS = ("vin", "date", "policies")


def key_problems(rows: DataFrame) -> DataFrame:
    """(vin_date, problem, n_rows, n_policies) for record keys that contradict their rows.

    'vin': the part before the first '_' is not the row's vin. 'date': what follows is not the term start as yyyyMMdd.
    'policies': several policies hold the key, so that the current master keeps only one of their records.
    """
    rest = F.expr("substring(vin_date, locate('_', vin_date) + 1)")
    wrong_date = (F.locate("_", F.col("vin_date")) == 0) | ~F.concat(F.col("vin"), F.lit("_"), rest).eqNullSafe(record_key("vin", "eff_date"))
    per_policy = rows.groupBy("vin_date", "policyid").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(~vin_of_key("vin_date").eqNullSafe(F.col("vin"))).alias("vin"), F.bool_or(wrong_date).alias("date"))
    per_key = per_policy.groupBy("vin_date").agg(
        F.sum("n").alias("n_rows"), F.count("policyid").alias("n_policies"), F.bool_or("vin").alias("vin"), F.bool_or("date").alias("date"))
    found = F.array_compact(F.array(*[F.when(c, F.lit(p)) for p, c in zip(KEY_PROBLEMS, (F.col("vin"), F.col("date"), F.col("n_policies") > 1), strict=True)]))
    return per_key.select("vin_date", F.explode(found).alias("problem"), "n_rows", "n_policies")


def run_key_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[str, str]:
    """Write the keys with problems, and the number of keys per problem, zeros included; return both paths."""
    out_dir = out_dir or new_output_dir(spark, "key_audit")
    key_problems(read_table(spark, data_dir, "policy_vehicles").select("vin_date", "vin", "eff_date", "policyid")).write.parquet(f"{out_dir}/keys")
    every = spark.createDataFrame([(p,) for p in KEY_PROBLEMS], "problem string")
    every.join(spark.read.parquet(f"{out_dir}/keys"), "problem", "left").groupBy("problem").agg(
        F.count("vin_date").alias("keys")).write.parquet(f"{out_dir}/counts")
    return f"{out_dir}/keys", f"{out_dir}/counts"


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys that contradict their vehicle or term start, or belong to several policies."""
    return spark.read.parquet(run_key_audit(spark, data_dir)[0])


def level_relativities(rows: DataFrame, features: list[str], coverages=ANALYSIS_COVERAGES) -> DataFrame:
    """Exposure, loss, pure premium and its ratio to the whole table's, per feature level and coverage.

    Values are levels as they are stored; NULL is a level of its own.
    """
    def sums(df: DataFrame) -> list[Column]:
        return [F.sum(c).alias(f"{m}_{k}") for k in coverages for m, c in zip(("ee", "inc"), COVERAGES[k], strict=True)]

    whole = rows.agg(*sums(rows)).first()
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])).alias("cell")
    # One shuffled row per level, not per row and coverage.
    levels = rows.select(cells, *[c for k in coverages for c in COVERAGES[k]]).groupBy("cell.feature", "cell.level").agg(
        F.count(F.lit(1)).alias("records"), *sums(rows))
    out = []
    for k in coverages:
        pp = F.when(F.col(f"ee_{k}") > 0, F.col(f"inc_{k}") / F.col(f"ee_{k}"))
        overall = whole[f"inc_{k}"] / whole[f"ee_{k}"] if whole[f"ee_{k}"] else None
        out.append(F.struct(F.lit(k).alias("coverage"), F.col("records"), F.col(f"ee_{k}").alias("ee"), F.col(f"inc_{k}").alias("incurred"),
                            pp.alias("pp"), (pp / overall if overall else F.lit(None).cast("double")).alias("relativity")))
    return levels.select("feature", "level", F.explode(F.array(*out)).alias("r")).select("feature", "level", "r.*")


def one_way_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way analysis of every listed rating feature that holds whole numbers or text."""
    master = current_master(spark, data_dir)
    listed = {r[0] for r in read_table(spark, data_dir, "feature_strategies").select("feature").collect()}
    features = [f.name for f in master.schema.fields if f.name in listed and isinstance(f.dataType, (T.IntegerType, T.LongType, T.StringType))]
    return level_relativities(master, features)


def utc_year(column: str) -> Column:
    """Year of a timestamp in UTC, whatever the session's time zone."""
    return F.year(F.to_utc_timestamp(column, F.current_timezone()))


def development(rows: DataFrame, coverages=ANALYSIS_COVERAGES) -> DataFrame:
    """What was known of each term year's exposure and loss at the end of every calendar year.

    A version of a record counts from the year it arrived until the year before the next one did, so no snapshot of the
    table is made. Years in which nothing was known yet are listed with zeros.
    """
    arrived = utc_year("loaded_at")
    last_of_year = Window.partitionBy("vin_date", "arrived").orderBy(F.desc("loaded_at"))
    by_key = Window.partitionBy("vin_date").orderBy("arrived")
    versions = rows.select("vin_date", F.year("eff_date").alias("term_year"), arrived.alias("arrived"), "loaded_at", *[c for k in coverages for c in COVERAGES[k]])
    end = versions.agg(F.max("arrived")).first()[0]
    versions = versions.withColumn("_n", F.row_number().over(last_of_year)).where("_n = 1").withColumn("next", F.lead("arrived").over(by_key))
    until = F.coalesce(F.col("next") - 1, F.lit(end))
    since = F.greatest("arrived", "term_year")
    known = versions.where(since <= until).withColumn("known_year", F.explode(F.sequence(since, until)))
    sums = known.groupBy("term_year", "known_year").agg(F.count(F.lit(1)).alias("records"), *[
        F.sum(c).alias(f"{m}_{k}") for k in coverages for m, c in zip(("ee", "inc"), COVERAGES[k], strict=True)])
    years = rows.select(F.year("eff_date").alias("term_year")).distinct().where(F.col("term_year") <= F.lit(end)).withColumn(
        "known_year", F.explode(F.sequence("term_year", F.lit(end))))
    wide = years.join(sums, ["term_year", "known_year"], "left")
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("coverage"), F.coalesce(f"ee_{k}", F.lit(0.0)).alias("ee"), F.coalesce(f"inc_{k}", F.lit(0.0)).alias("incurred"))
                                for k in coverages])).alias("c")
    long = wide.select("term_year", "known_year", F.coalesce("records", F.lit(0)).alias("records"), cells)
    before = F.lag("c.incurred").over(Window.partitionBy("term_year", "c.coverage").orderBy("known_year"))  # a few years per window
    return long.select("term_year", "c.coverage", "known_year", "records", "c.ee", "c.incurred",
                       F.when(F.col("c.ee") > 0, F.col("c.incurred") / F.col("c.ee")).alias("pp"), ratio_or_null("c.incurred", before).alias("growth"))


def loss_development_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each term year's exposure and loss as late and corrected records arrived; written and read back."""
    path = new_output_dir(spark, "loss_development")
    development(read_table(spark, data_dir, "policy_vehicles")).write.parquet(path)
    return spark.read.parquet(path)
