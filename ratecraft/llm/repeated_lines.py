"""Removal of passages that repeat across documents, found as equal windows of three consecutive lines.

Every window is hashed, equal windows are found over the whole table, and the lines that later occurrences cover are
merged and removed. The first occurrence of a repeated window stays whole, also where windows overlap, so no passage
is lost everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.tables import read_table

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus n_lines and n_removed.

    A text with fewer lines than a window is one window. Windows of blank lines alone don't count. The first
    occurrence is that with the smallest (id, position). A text of which nothing is left becomes empty; a null text
    stays null. Rows equal in id and text count as one document and keep the same lines. Other columns are passed on,
    but for n_lines and n_removed, which are replaced.
    """
    lines = F.split("text", "\n", -1)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    base = rows.where("text IS NOT NULL").select("id", "text_key", lines.alias("lines"))
    last = F.greatest(F.size("lines") - window, F.lit(0))

    def hashed(i):
        own = F.slice("lines", i + 1, window)
        # The constant comes first: a hash is carried from value to value, so one that only ends otherwise is no second key.
        return F.struct(i.alias("at"), F.xxhash64(own).alias("k1"), F.xxhash64(F.lit(1), own).alias("k2"),
                        F.exists(own, lambda x: F.length(F.trim(x)) > 0).alias("filled"))

    windows = base.select("id", "text_key", F.inline(F.transform(F.sequence(F.lit(0), last), hashed))).where("filled").drop("filled")
    place = F.struct("id", "text_key", "at")
    repeated = windows.groupBy("k1", "k2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    seen = windows.join(repeated.drop("last"), ["k1", "k2"]).select("id", "text_key", "at", (place == F.col("first")).alias("keep"))
    found = seen.groupBy(F.col("id").alias("own"), F.col("text_key").alias("own_key")).agg(
        F.collect_set(F.when(~F.col("keep"), F.col("at"))).alias("later"),
        F.collect_set(F.when(F.col("keep"), F.col("at"))).alias("firsts")).where(F.size("later") > 0)

    def covered(starts: str):
        return F.flatten(F.transform(starts, lambda i: F.sequence(i, i + window - 1)))

    rows = rows.join(found, F.col("id").eqNullSafe(F.col("own")) & (F.col("text_key") == F.col("own_key")), "left")
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    cut = F.col("later").isNotNull()
    rows = rows.withColumn("kept", F.when(cut, F.array_except(every, F.array_except(covered("later"), covered("firsts")))))
    text = F.when(cut, F.array_join(F.transform("kept", lambda i: F.get(lines, i)), "\n")).otherwise(F.col("text"))
    n = F.when(F.col("text").isNotNull(), F.size(lines)).otherwise(0)
    return rows.select(
        *[(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        n.alias("n_lines"), F.when(cut, n - F.size("kept")).otherwise(0).alias("n_removed"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table without the later copies of repeated passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
