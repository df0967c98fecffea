"""Stretches of words that repeat with a fixed period, such as looping model output or copied table rows.

A run is a stretch whose words equal those ``period`` places earlier, for several periods, and which no neighbouring
word extends. Periods are searched in classes that grow by half. A run of a class overlaps itself, shifted by its
period, in ``k`` words at least; so every k-gram of a document is indexed, and neighbouring occurrences of the same
k-gram give a period (their distance) and a place to start. As k is at least twice the period, the neighbouring
occurrence always shows the smallest period. Occurrences under a stretch already followed at that distance are skipped.
Only k-grams that repeat are looked at again for longer periods.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.arrays import GOLDEN, mix, pieces, split_words

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _grams(levels: list[np.ndarray], at: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the k-grams at the given words; levels[i] holds those of 2**i words and is filled up as needed."""
    top = k.bit_length() - 1
    while len(levels) <= top:
        half = 1 << (len(levels) - 1)
        levels.append(mix(levels[-1][:-half] * GOLDEN + levels[-1][half:]))
    return mix(levels[top][at] * GOLDEN + levels[top][at + k - (1 << top)])


def _follow(words: np.ndarray, at: int, period: int) -> int:
    """First word from ``at`` on that differs from the one a period later (or has none)."""
    step = 64
    while True:
        later = words[at + period : at + period + step]
        differ = np.flatnonzero(words[at : at + len(later)] != later)
        if len(differ):
            return at + int(differ[0])
        at += len(later)
        if len(later) < step:
            return at
        step *= 2


def find_runs(words: np.ndarray, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of word codes, by start, then period.

    A run has ``min_words`` words and ``min_periods`` (3 or more) periods at least.
    """
    runs, low, levels = [], 1, [mix(words)]
    spots = np.arange(len(words))
    while max(min_words, min_periods * low) <= len(words) and len(spots):
        high = (min_periods - 1) * low // 2
        k = max((min_periods - 1) * low, min_words - high)  # the least overlap of a run with itself in this class
        spots = spots[spots <= len(words) - k]
        keys = _grams(levels, spots, k) if len(spots) else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        spots, same = spots[order], keys[order][1:] == keys[order][:-1]
        at, lag = spots[:-1][same], np.diff(spots)[same]
        own = (lag >= low) & (lag <= high)
        at, lag = at[own], lag[own]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        fresh = np.append(True, (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1))[: len(at)]
        covered: dict[int, int] = {}  # by distance: the word up to which it has been followed
        for start, period in zip(at[fresh].tolist(), lag[fresh].tolist(), strict=True):
            if start < covered.get(period, 0):
                continue
            covered[period] = end = _follow(words, start, period)
            if end - start + period >= max(min_words, min_periods * period):
                runs.append((start, end - start + period, period))
        again = np.zeros(len(spots), bool)
        again[1:] |= same
        again[:-1] |= same
        spots, low = np.sort(spots[again]), high + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def mark_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
              min_periods: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, n_words, runs (start, length and period in words) and the collapsed text.

    Words are what stands between ASCII white space. The collapsed text keeps one period of every run and joins the
    words by one space. Null and empty texts have no words, no runs and an empty collapsed text. Rows are judged one
    by one, so repeated rows give equal results; other columns are not passed on.
    """
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                bounds, codes, distinct = split_words(part.column("text"), lower=False)
                keep, found = np.ones(len(codes), bool), []
                for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
                    found.append(find_runs(codes[a:b], min_words, min_periods))
                    for start, length, period in found[-1]:
                        keep[a + start + period : a + start + length] = False
                left = np.append(0, np.cumsum(keep))[bounds]
                words = pa.ListArray.from_arrays(pa.array(left, pa.int32()), distinct.cast(pa.string()).take(pa.array(codes[keep])))
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in found]
                yield pa.record_batch({
                    "id": part.column("id"), "n_words": pa.array(np.diff(bounds), pa.int64()),
                    "runs": pa.array(runs, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))),
                    "collapsed": pc.binary_join(words, " ")})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_words bigint, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of runs, its longest run (ties: smallest start, then period) and digests of runs and kept words."""
    found = mark_runs(docs, id_col, text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
