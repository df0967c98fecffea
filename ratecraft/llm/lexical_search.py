"""Ranked search of texts by words: Block-Max MaxScore over document shards, whose best lists are merged.

Two passes. The first counts, per document, the query terms it holds and its terms in all; corpus statistics are sums
over that table. In the second, every task cuts its documents into shards and inverts each: a posting list per term, in
blocks of ``BLOCK`` postings with the largest count and shortest document of each. These bound what a block, and a
whole list, can add to a score. With the k-th best score so far, a query's lists fall in two parts: documents found only
in lists whose bounds together stay below that score can't enter the result, so candidates come from the other
(essential) lists alone. The remaining lists are looked up for candidates only, from the largest bound down, and a
candidate that its block's bound rules out is dropped before the block is opened. Nothing depends on how often a term
occurs: a shard holds a bounded number of documents, and a task gives k documents per query at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.arrays import pieces, text_bytes
from ratecraft.sources.tables import materialize, read_table

BLOCK = 64  # postings
SHARD_DOCS = 16_384
QUERIES = 5_000  # queries that one pass over the documents answers; more are taken in several passes

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = np.array([b | 0x20 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(offsets of each text's terms, the terms of all texts); a null text has none."""
    raw, offsets = text_bytes(pc.fill_null(texts, ""))
    clean = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM_BYTES[raw])])
    lists = pc.ascii_split_whitespace(clean)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    ends = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    return ends[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))], flat.filter(real)


def _count_terms(vocabulary: pa.Array):
    """Per document: id, number of terms, and the query terms it holds with their counts (packed integers)."""
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                bounds, terms = split_terms(part.column("text"))
                code = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
                at = np.flatnonzero(code >= 0)
                doc = np.searchsorted(bounds, at, side="right") - 1
                pair, times = np.unique(doc * len(vocabulary) + code[at], return_counts=True)
                cuts = np.searchsorted(pair, np.arange(part.num_rows + 1) * len(vocabulary)) * 4
                term, times = (pair % len(vocabulary)).astype(np.int32).tobytes(), times.astype(np.int32).tobytes()
                spans = list(zip(cuts.tolist(), cuts[1:].tolist(), strict=False))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(np.diff(bounds), pa.int64()),
                    "terms": pa.array([term[a:b] for a, b in spans], pa.binary()),
                    "times": pa.array([times[a:b] for a, b in spans], pa.binary())})
    return run


def _document_counts(size: int):
    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        found = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(found, pa.int64()), "df": pa.array(total[found])})
    return run


class Shard:
    """The posting lists of some documents."""

    def __init__(self, ids: np.ndarray, norm: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, vocabulary: int):
        order = np.argsort(terms, kind="stable")  # by term, then document
        self.ids, self.norm = ids, norm
        self.doc, self.times = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order], times[order]
        self.start = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        position = np.arange(len(order)) - self.start[terms[order]]
        first = np.flatnonzero(position % BLOCK == 0)
        self.block = np.searchsorted(first, self.start)
        self.last = self.doc[np.append(first[1:], len(order)) - 1]
        self.block_bound = _share(np.maximum.reduceat(self.times, first), np.minimum.reduceat(norm[self.doc], first))
        self.bound = np.zeros(vocabulary, np.int64)
        held = np.flatnonzero(np.diff(self.start))
        self.bound[held] = np.maximum.reduceat(self.block_bound, self.block[held])

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of all documents that score ``least`` or more."""
        order = np.argsort(weights * self.bound[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        together = np.append(0, np.cumsum(weights * self.bound[terms]))  # what the first lists add at most
        essential = int(np.searchsorted(together, least)) - 1  # the lists before this one can't reach the least score
        score = np.zeros(len(self.ids), np.int64)
        for t, w in zip(terms[essential:].tolist(), weights[essential:].tolist(), strict=True):
            own = slice(self.start[t], self.start[t + 1])
            score[self.doc[own]] += w * _share(self.times[own], self.norm[self.doc[own]])
        docs = np.flatnonzero(score)
        for i in reversed(range(essential)):
            t, w = int(terms[i]), int(weights[i])
            docs = docs[score[docs] + together[i + 1] >= least]
            if self.start[t] == self.start[t + 1] or not len(docs):
                continue
            last = self.last[self.block[t] : self.block[t + 1]]
            block = np.searchsorted(last, docs)
            inside = block < len(last)
            add = np.where(inside, w * self.block_bound[self.block[t] + np.minimum(block, len(last) - 1)], 0)
            alive = score[docs] + add + together[i] >= least
            docs, asked = docs[alive], docs[alive & inside]
            own = self.doc[self.start[t] : self.start[t + 1]]
            at = np.searchsorted(own, asked)
            hit = own[at] == asked
            asked, at = asked[hit], at[hit] + self.start[t]
            score[asked] += w * _share(self.times[at], self.norm[asked])
        docs = docs[score[docs] >= least]
        return self.ids[docs], score[docs]


def _share(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight: rises with its occurrences, falls with the document's length."""
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 20 * norm)


def _search(queries: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, n_docs: int, n_terms: int, k: int, shard_docs: int):
    def shards(batches):
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, shard_docs):
                held.append(batch.slice(start, shard_docs))
                rows += held[-1].num_rows
                if rows >= shard_docs:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for part in shards(batches):
            packed = part["terms"].to_pylist()
            norm = 50 + 50 * part["n"].to_numpy() * n_docs // n_terms
            shard = Shard(part["doc_id"].to_numpy(), norm, np.array([len(x) // 4 for x in packed]),
                          np.frombuffer(b"".join(packed), np.int32), np.frombuffer(b"".join(part["times"].to_pylist()), np.int32), vocabulary)
            for i, (terms, weights) in enumerate(queries):
                ids, scores = best[i]
                more, theirs = shard.best(terms, weights, max(1, int(scores[-1])) if len(ids) == k else 1)
                if len(more):
                    ids, scores = np.append(ids, more), np.append(scores, theirs)
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]
        for i, (ids, scores) in enumerate(best):
            yield pa.record_batch({"query": pa.array(np.full(len(ids), i, np.int64)), "doc_id": pa.array(ids), "score": pa.array(scores)})
    return run


def search_texts(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 query_id: str = "item_id", query_text: str = "text", k: int = 50, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """(query id, rank, doc_id, score): the ``k`` best documents of every query, equal scores by ascending id.

    A document's score sums, over the query's terms that it holds, a weight that falls with the number of documents
    holding the term, times a share that rises with its occurrences and falls with the document's length. Documents
    that share no term with a query aren't ranked; null and empty texts have no terms. Rows of ``queries`` with the
    same id are one query; a null id is an id of its own. Documents without an id are left out; repeated ones are
    ranked one by one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).alias("text")).distinct()
    passes = asked.count() // QUERIES + 1
    parts = [_search_part(spark, docs, asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == p), k, shard_docs) for p in range(passes)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.withColumnRenamed("item", query_id)


def _search_part(spark: SparkSession, docs: DataFrame, asked: DataFrame, k: int, shard_docs: int) -> DataFrame:
    rows = asked.toArrow()
    bounds, terms = split_terms(rows["text"].combine_chunks())
    vocabulary = terms.unique()
    code = pc.index_in(terms, value_set=vocabulary).to_numpy(zero_copy_only=False)
    own: dict = {}
    for item, a, b in zip(rows["item"].to_pylist(), bounds, bounds[1:], strict=False):
        own.setdefault(item, []).append(code[a:b])
    items = list(own)
    names = spark.createDataFrame(list(enumerate(items)), f"query bigint, item {asked.schema['item'].dataType.simpleString()}")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    shape = "query bigint, doc_id bigint, score bigint"
    found = spark.createDataFrame([], shape)
    if len(vocabulary):
        counted = materialize(docs.mapInArrow(_count_terms(vocabulary), "doc_id bigint, n bigint, terms binary, times binary"), spark, "query_terms")
        n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(vocabulary), np.int64)
        for r in counted.select("terms").mapInArrow(_document_counts(len(vocabulary)), "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect():
            df[r[0]] = r[1]  # one row per query term
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        wanted = [np.unique(np.concatenate(codes)) for codes in own.values()]
        found = counted.where("length(terms) > 0").mapInArrow(
            _search([(t, weight[t]) for t in wanted], len(vocabulary), n_docs, n_terms, k, shard_docs), shape)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(F.broadcast(names), "query").select(
        "item", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, of the whole documents table."""
    return search_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
