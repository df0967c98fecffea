"""From raw documents to packed training sequences: four stages, each written as Parquet and read by the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.languages import UNKNOWN, fit_filters, identify
from ratecraft.llm.packing import pack_documents
from ratecraft.llm.repeated_lines import remove_repeated_lines
from ratecraft.llm.text_links import link_documents
from ratecraft.sources.tables import materialize, read_table

LEAST_KNOWN = 0.2  # share of a text's n-grams that its language must contain; ordinary prose has over 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages; fill in missing labels."""
    found = identify(docs, fit_filters(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("known") >= LEAST_KNOWN))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of passages; a document that was nothing else goes."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 OR length(text) > 0")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    gone = materialize(link_documents(docs).where("NOT kept").select("doc_id"), spark, "near_copies")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the placed pieces of the documents that were kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "_"))
    return docs
