"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds the Bloom filters of up to 64 languages: bit l of every slot belongs to language l, so a
single lookup tells all languages that contain an n-gram. More languages take further tables. A text's hits per language, corrected for the filters' false
positives, decide. Filters are built from n-gram counts over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.arrays import mix, pieces
from ratecraft.sources.tables import read_table

GRAM = 3
GRAM_BITS = 22  # n-grams are told apart by so many bits of their hash
SLOT_BITS, HASHES = 20, 3
MASK_BITS = 64
LEAST_RATE = 1e-5  # an n-gram belongs to a language from this share of its n-grams on, so to 100,000 at most
LEAST_PART = 0.2  # ... and from this part of its highest share in any language on, which keeps quotations out
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0][points]


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, hash) of every n-gram of lower-case letters; other characters between letters are one gap."""
    points = [np.frombuffer(("\n" + t.lower() + "\n").encode("utf-32-le", "replace"), np.uint32) for t in texts]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(p) for p in points])
    flat = np.concatenate([np.zeros(0, np.uint32), *points])
    letter = _is_letter(flat)
    flat = np.where(letter, flat, 0)
    kept = letter | np.append(True, letter[:-1] | (owner[1:] != owner[:-1]))[: len(letter)]
    flat, owner = flat[kept].astype(np.uint64), owner[kept]
    n = max(0, len(flat) - GRAM + 1)
    value = np.zeros(n, np.uint64)
    for i in range(GRAM):
        value = (value << np.uint64(21)) | flat[i : i + n]
    inside = (owner[:n] == owner[GRAM - 1 :][:n]) & (value != 0)
    hashed = mix(value[inside]) >> np.uint64(64 - GRAM_BITS)
    return owner[:n][inside], hashed.astype(np.uint32)


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: list[np.ndarray]  # a table per MASK_BITS languages: 2**SLOT_BITS slots, bit l for the table's language l
    default: str  # the most frequent language, for texts without a known n-gram

    @staticmethod
    def slots(grams: np.ndarray) -> list[np.ndarray]:
        return [(mix(grams.astype(np.uint64) + np.uint64((i + 1) << 32)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                for i in range(HASHES)]

    def false_rates(self) -> np.ndarray:
        """Chance per language that an n-gram it lacks is found in its filter."""
        return np.array([bits.mean() for masks in self.masks for bits in self._bits(masks)])[: len(self.languages)] ** HASHES

    @staticmethod
    def _bits(found: np.ndarray) -> Iterator[np.ndarray]:
        """0 or 1 per mask, for each bit in turn."""
        kind = found.dtype.type
        return ((found >> kind(i)) & kind(1) for i in range(kind(0).nbytes * 8))

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(n-grams per text, share of them that each language contains, corrected for false positives)."""
        owner, grams = letter_grams(texts)
        total = np.bincount(owner, minlength=len(texts))
        hits = []
        for masks in self.masks:
            if len(grams) > 1 << GRAM_BITS:  # cheaper to look every n-gram up once
                found = self._lookup(masks, np.arange(1 << GRAM_BITS))[grams]
            else:
                found = self._lookup(masks, grams)
            here = islice(self._bits(found), len(self.languages) - len(hits))
            hits += [np.bincount(owner, weights=bits, minlength=len(texts)) for bits in here]
        rates = self.false_rates()
        share = (np.array(hits).reshape(len(self.languages), len(texts)).T / np.maximum(total, 1)[:, None] - rates) / (1 - rates)
        return total, np.clip(share, 0, 1)

    def _lookup(self, masks: np.ndarray, grams: np.ndarray) -> np.ndarray:
        a, *rest = self.slots(grams)
        found = masks[a]
        for s in rest:
            found = found & masks[s]
        return found


def fit_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Filters of all languages in ``lang_col``; rows without a text or language are passed over."""
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in pieces(batch, "text", 4 << 20):
                langs = np.array(part.column("lang").to_pylist(), object)
                owner, grams = letter_grams(part.column("text").to_pylist())
                for lang in set(langs):
                    own = np.bincount(grams[(langs == lang)[owner]], minlength=1 << GRAM_BITS)
                    counts[lang] = counts.get(lang, 0) + own
        for lang, own in counts.items():
            grams = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                   "gram": pa.array(grams), "n": pa.array(own[grams])})

    counts = labelled.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    rates = counts.withColumn("rate", rate).withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
    members = rates.where((F.col("rate") >= LEAST_RATE) & (F.col("rate") >= LEAST_PART * F.col("most"))).select(
        "lang", "gram", "n").toPandas()
    sizes = members.groupby("lang")["n"].sum().sort_index()
    languages = sizes.index.tolist()
    masks = []
    for start in range(0, len(languages), MASK_BITS):
        own = languages[start : start + MASK_BITS]
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if t(0).nbytes * 8 >= len(own))
        masks.append(np.zeros(1 << SLOT_BITS, kind))
        for i, lang in enumerate(own):
            for s in LanguageFilters.slots(members.loc[members["lang"] == lang, "gram"].to_numpy()):
                masks[-1][s] |= kind(1 << i)
    return LanguageFilters(languages, masks, sizes.idxmax() if languages else UNKNOWN)


def identify(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (its part of all languages' shares) and known (share of its n-grams it contains).

    A text that is null or has no letter gets ``und`` and zeros; a tie goes to the language first in the alphabet.
    """
    added = {"lang_pred": "string", "score": "double", "known": "double"}
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    schema = docs.select("*", *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).schema

    def run(batches):
        filters = shared.value
        for batch in batches:
            for part in pieces(batch, text_col, 4 << 20):
                total, share = filters.shares([t or "" for t in part.column(text_col).to_pylist()])
                if filters.languages:
                    best = share.argmax(axis=1)
                    known = share[np.arange(len(best)), best]
                    score = known / np.maximum(share.sum(axis=1), 1e-300)
                    names = np.array([*filters.languages, filters.default, UNKNOWN], object)
                    lang = names[np.where(total == 0, -1, np.where(known > 0, best, -2))]
                else:
                    known = score = np.zeros(len(total))
                    lang = np.full(len(total), UNKNOWN, object)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(known)],
                                                 names=[*part.schema.names, *added])

    return docs.mapInArrow(run, schema)


def held_out(id_col: str, parts: int) -> Column:
    """True for the fixed part of documents, by a checksum of the id, that no model is trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; two thirds of them with a label train the filters."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 3))
    filters = fit_filters(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), filters).select("doc_id", "held_out", "lang_pred", "score", "known")
