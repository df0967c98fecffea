"""Packing tokenised documents into sequences of fixed capacity: exact complements first, best fit for the rest.

How many pieces there are of each length is all that packing needs, a table of at most ``capacity`` numbers however
large the corpus is. For the longest length left, the gap it leaves is looked up among single lengths and sums of
two and three lengths that are still available; a combination that fills the gap exactly is used as often as its
lengths last. Where none exists, the longest length that fits goes in and the search goes on with the smaller gap.
The resulting patterns are dealt back to the pieces by their rank within their length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.arrays import pieces
from ratecraft.llm.byte_bpe import SPLIT_PATTERN, token_bytes
from ratecraft.sources.tables import materialize, read_table

SHARES = 128  # each length is ranked in so many parts, so that one common length is spread out


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``; few and long ones first."""
    if left[gap]:
        return [gap]
    pair = _pair(left, gap)
    if pair:
        return pair
    for longest in np.flatnonzero(left[:gap])[::-1]:
        if 3 * longest < gap:
            break
        left[longest] -= 1
        pair = _pair(left, gap - longest)
        left[longest] += 1
        if pair:
            return [int(longest), *pair]
    return None


def _pair(left: np.ndarray, total: int) -> list[int] | None:
    short = np.arange(1, total // 2 + 1)
    ok = (left[short] > 0) & (left[total - short] > (short * 2 == total))
    return [int(total - short[ok.argmax()]), int(short[ok.argmax()])] if ok.any() else None


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """[(lengths of a sequence, number of such sequences)] that uses up counts[length] pieces of every length."""
    left, out = counts.astype(np.int64), []
    for length in range(capacity, 0, -1):
        while left[length]:
            start = left.copy()
            fill, gap = [length], capacity - length
            left[length] -= 1
            while gap:
                exact = exact_fill(left, gap)
                fits = np.flatnonzero(left[: gap + 1])
                if not exact and not len(fits):
                    break
                added = exact or [int(fits[-1])]
                for x in added:
                    left[x] -= 1
                fill, gap = fill + added, gap - sum(added)
            used = Counter(fill)
            times = int(min(start[x] // n for x, n in used.items()))
            left = start
            for x, n in used.items():
                left[x] -= n * times
            out.append((fill, times))
    return out


def slot_table(patterns: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each slot of each pattern: its length, the first rank it takes, its first sequence and its place there."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in patterns:
        place = 0
        for x in lengths:
            rows.append((x, taken[x], sequence, place))
            taken[x] += times
            place += x
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "place"), table.T, strict=True))


def pack(items: DataFrame, capacity: int, order: list[str], length_col: str = "length") -> DataFrame:
    """``items`` with sequence_id and offset; lengths must lie in 1..capacity.

    Every item goes into one sequence, sequences are filled from 0 without gaps. ``order`` names columns that tell
    items apart; rows equal in them may swap places.
    """
    spark = items.sparkSession
    share = F.pmod(F.xxhash64(*order), F.lit(SHARES)).cast("int")
    items = items.withColumn("share", share)
    # At most capacity * SHARES rows, whatever the number of items.
    counts = items.groupBy(F.col(length_col).alias("len"), "share").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if len(counts) and not counts["len"].between(1, capacity).all():
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = counts.sort_values(["len", "share"])
    totals = np.bincount(counts["len"], weights=counts["n"], minlength=capacity + 1).astype(np.int64)
    slots = slot_table(plan_patterns(totals, capacity))
    shared = spark.sparkContext.broadcast((
        (counts["len"] * SHARES + counts["share"]).to_numpy(np.int64),
        (counts.groupby("len")["n"].cumsum() - counts["n"]).to_numpy(np.int64), slots))
    ranked = items.withColumn("rank", F.row_number().over(
        Window.partitionBy(length_col, "share").orderBy(*order)).cast("long") - 1)
    kept = [c for c in items.columns if c != "share"]
    schema = items.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(batches):
        keys, before, slots = shared.value
        firsts = (slots["length"] << 44) + slots["rank"]
        for batch in batches:
            length = batch.column(length_col).to_numpy().astype(np.int64)
            key = length * SHARES + batch.column("share").to_numpy()
            rank = batch.column("rank").to_numpy() + before[np.searchsorted(keys, key)]
            slot = np.searchsorted(firsts, (length << 44) + rank, side="right") - 1
            sequence = slots["sequence"][slot] + rank - slots["rank"][slot]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(sequence), pa.array(slots["place"][slot])],
                                             names=[*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)


def ranked_encoding(spec: str):
    """A byte-level tokenizer whose ids follow the order of its merges, for tiktoken: same ids, in a third of the time."""
    import tiktoken

    added = {t["id"] for t in json.loads(spec).get("added_tokens", [])}
    ranks = {token: i for i, token in enumerate(token_bytes(spec)) if i not in added}
    return tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, spec: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and an end id, cut where longer than ``capacity``.

    All pieces but the first are full. A null text is empty and leaves the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches):
        encoding = ranked_encoding(shared.value)
        for batch in batches:
            for part in pieces(batch, "text"):
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    own = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    rows += [(doc, i, s, e - s, zlib.crc32(own[s:e])) for i, (s, e) in enumerate(zip(cuts, cuts[1:], strict=False))]
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their place in as few sequences of ``capacity`` tokens as possible."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    cut = materialize(token_pieces(docs, spec, capacity), docs.sparkSession, "token_pieces")
    return pack(cut, capacity, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole documents table packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
