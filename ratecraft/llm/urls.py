"""URL filtering: site rules first, then a logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

from importlib.resources import files

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.tables import read_table

# Site rules as host and path, with the verdict for URLs on that host or its subdomains.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

LABELLED_URLS = "labelled_urls.csv"  # made-up examples beside this module, used where no own table is given

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAMS = (3, 4)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path begins the URL's path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(address: Column) -> Column:
    """Character n-grams of an address, digits as 0; an address shorter than n characters is one n-gram."""
    text = F.concat(F.lit("^"), F.regexp_replace(address, "[0-9]+", "0"), F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    return F.flatten(F.array(*[of_length(n) for n in NGRAMS]))


def fit_url_model(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Train on (url, label), label 1 for unwanted."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.select(F.col("label").cast("double").alias("label"), _grams(F.concat(host, path)).alias("grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="hashed", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="hashed", regParam=0.01, maxIter=50)]).fit(rows)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, label) of the examples that come with the library, label 1 for unwanted."""
    lines = files("ratecraft.llm").joinpath(LABELLED_URLS).read_text().splitlines()[1:]
    return spark.createDataFrame([(u, int(label)) for u, _, label in (x.rpartition(",") for x in lines)], "url string, label int").coalesce(1)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (the one that decided, or null) and verdict (``allow`` or ``block``).

    Without a rule the model decides. An empty address has no n-gram of a known kind and gets what the model says of it.
    """
    added = ["host", "path", "rule", "verdict"]
    row = F.struct(*[F.col(c) for c in pages.columns if c not in added])
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(row.alias("row"), host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), list(rules))).withColumn("grams", _grams(F.concat("host", "path")))
    said = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]).cast("map<string, string>")
    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(rows).select("row.*", "host", "path", "rule", F.coalesce(said[F.col("rule")], judged).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Whether to keep the URL of every page; ``labelled`` (url, label) teaches the model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, fit_url_model(labelled_urls(spark) if labelled is None else labelled), RULES).select("page_id", "host", "path", "rule", "verdict")
