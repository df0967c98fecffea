"""Document fingerprints that tell how much two versions share: invertible Bloom lookup sketches of paragraphs.

A sketch adds every paragraph's digest to one cell of each of three rows. Subtracting two sketches cancels what the
versions share; peeling cells that hold a single digest then recovers the paragraphs in which they differ. So a sketch
need only be as large as the difference: comparisons start with the few cells of a fingerprint, however long the text,
and if peeling gets stuck, both sketches are rebuilt with rows four times as long.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.tables import read_table

ROWS = 3
LEAST_WIDTH = 4  # cells per row of a fingerprint; enough for about eight differing paragraphs
MASK = (1 << 64) - 1
RANGE_DOCS, MOST_RANGES = 1000, 20_000  # documents per stretch of ids; stretches whose first ids the driver holds


def _check(digest: int) -> int:
    return (((digest ^ (digest >> 29)) * 0x9E3779B97F4A7C15) & MASK) >> 32


class Sketch:
    """Cells [count, digests, checks] in ROWS rows of ``width`` (a power of two)."""

    def __init__(self, width: int):
        self.width = width
        self.cells = [[0, 0, 0] for _ in range(ROWS * width)]

    def _of(self, digest: int) -> list[list[int]]:
        return [self.cells[r * self.width + ((digest >> (21 * r)) & (self.width - 1))] for r in range(ROWS)]

    def add(self, digest: int, times: int = 1) -> None:
        check = _check(digest)
        for cell in self._of(digest):
            cell[0] += times
            cell[1] ^= digest
            cell[2] ^= check

    def minus(self, other: Sketch) -> Sketch:
        """Cell by cell; the longer rows are folded onto the shorter ones first."""
        out = Sketch(min(self.width, other.width))
        for sketch, sign in ((self, 1), (other, -1)):
            for i, (count, digests, checks) in enumerate(sketch.cells):
                cell = out.cells[i // sketch.width * out.width + i % sketch.width % out.width]
                cell[0] += sign * count
                cell[1] ^= digests
                cell[2] ^= checks
        return out

    def peel(self) -> tuple[list[int], list[int]] | None:
        """(digests only here, digests only in what was subtracted), or None if it gets stuck. Empties the cells."""
        found: tuple[list[int], list[int]] = ([], [])
        work = list(self.cells)
        while work:
            count, digest, check = work.pop()
            if count in (1, -1) and _check(digest) == check:
                found[count < 0].append(digest)
                self.add(digest, -count)
                work += self._of(digest)
        return None if any(c != [0, 0, 0] for c in self.cells) else found


def paragraph_digests(text: str) -> list[int]:
    """A digest per paragraph (line); the second, third ... copy of a paragraph has its own."""
    seen: Counter = Counter()
    out = []
    for line in text.split("\n"):
        out.append(xxhash.xxh3_64_intdigest(line.encode(), seen[line]))
        seen[line] += 1
    return out


class Version:
    """A text at hand, with the sketches of its paragraphs made so far."""

    def __init__(self, text: str):
        self.text, self.digests = text, paragraph_digests(text)
        self.sketches: dict[int, Sketch] = {}

    def sketch(self, width: int) -> Sketch:
        if width not in self.sketches:
            self.sketches[width] = Sketch(width)
            for d in self.digests:
                self.sketches[width].add(d)
        return self.sketches[width]

    def fingerprint(self, width: int = LEAST_WIDTH) -> str:
        """Whole-text digest, number of paragraphs and sketch, as base64. Equal texts have equal fingerprints."""
        head = struct.pack("<QI", xxhash.xxh3_64_intdigest(self.text.encode()), len(self.digests))
        return base64.b64encode(head + b"".join(struct.pack("<iQI", *c) for c in self.sketch(width).cells)).decode()

    def likeness(self, other: Version) -> float:
        """Share of paragraphs in common: 1 for equal versions, 0 for those without a common paragraph."""
        if self.text == other.text:
            return 1.0
        width = LEAST_WIDTH
        while (found := self.sketch(width).minus(other.sketch(width)).peel()) is None:
            width *= 4
        return _common(len(self.digests) + len(other.digests), found)


def _common(paragraphs: int, found: tuple[list[int], list[int]]) -> float:
    return 1.0 - sum(map(len, found)) / paragraphs


def _read(text: str) -> tuple[int, int, Sketch]:
    raw = base64.b64decode(text)
    whole, n = struct.unpack_from("<QI", raw)
    cells = [list(c) for c in struct.iter_unpack("<iQI", raw[12:])]
    out = Sketch(0)
    out.width, out.cells = len(cells) // ROWS, cells
    return whole, n, out


def difference(a: str, b: str) -> tuple[list[int], list[int]] | None:
    """Digests of the paragraphs that only the first and only the second version has, from fingerprints alone.

    None if the versions differ in more than these fingerprints can tell: make wider ones.
    """
    return _read(a)[2].minus(_read(b)[2]).peel()


def likeness(a: str, b: str) -> float | None:
    """``Version.likeness`` from fingerprints alone; None as in ``difference``."""
    if a == b:
        return 1.0
    found = difference(a, b)
    return None if found is None else _common(_read(a)[1] + _read(b)[1], found)


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (stretch, borrowed, place, doc_id, text) sorted so that a document's successor follows it in its task.

    Ids are cut into stretches; the first document of each is lent to the stretch before it, and the first of all
    to the last one.
    """
    lowest = -(1 << 63)
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("place"),
                       F.coalesce("text", F.lit("")).alias("text"))
    n = min(MOST_RANGES, docs.count() // RANGE_DOCS + 1)
    cuts = docs.approxQuantile("place", [i / n for i in range(1, n)], 1 / (4 * n)) if n > 1 else []
    cuts = np.unique(np.array(cuts, np.float64).astype(np.int64))

    def first_places(batches):
        least: dict[int, int] = {}
        for batch in batches:
            place = batch.column("place").to_numpy()
            order = np.argsort(place, kind="stable")
            stretch, at = np.unique(np.searchsorted(cuts, place[order], side="right"), return_index=True)
            for s, p in zip(stretch.tolist(), place[order][at].tolist(), strict=True):
                least[s] = min(p, least.get(s, p))
        yield pa.record_batch({"stretch": pa.array(list(least), pa.int32()), "first": pa.array(list(least.values()), pa.int64())})

    firsts = docs.select("place").mapInArrow(first_places, "stretch int, first bigint").groupBy("stretch").agg(
        F.min("first").alias("first")).orderBy("stretch").collect()
    lent = {r["first"]: firsts[i - 1]["stretch"] for i, r in enumerate(firsts)}  # the first of all goes to the last

    def deal(batches):
        for batch in batches:
            place = batch.column("place").to_numpy()
            own = np.searchsorted(cuts, place, side="right").astype(np.int32)
            heads = np.flatnonzero(np.isin(place, np.fromiter(lent, np.int64, len(lent))))
            for rows, stretch, borrowed in ((np.arange(len(place)), own, 0),
                                            (heads, np.array([lent[p] for p in place[heads].tolist()], np.int32), 1)):
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stretch), pa.array(np.full(len(rows), borrowed, np.int32)), *part.columns],
                    names=["stretch", "borrowed", *batch.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(deal, f"stretch int, borrowed int, doc_id {kind}, place bigint, text string").repartition(
        "stretch").sortWithinPartitions("stretch", "borrowed", "place", "text")


def edited_text(text: str, following: str) -> str:
    """The text with its last half (rounded down) replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, and their likeness (see ``edited_text``).

    The following document is the one with the next larger id, after the last one the first. Of rows that share an
    id the smallest text is taken; rows without an id come first. A null text is empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        waiting, key = [], None
        for batch in batches:
            out = []
            for stretch, borrowed, doc, place, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = Version(text)
                if waiting and (stretch, borrowed, place) != key:
                    for d, v in waiting:
                        edited = Version(edited_text(v.text, text))
                        out.append((d, len(v.text), hashlib.sha256(edited.text.encode()).hexdigest(), v.fingerprint(),
                                    edited.fingerprint(), v.likeness(edited), v.likeness(own)))
                    waiting = []
                key = (stretch, borrowed, place)
                if not borrowed:
                    waiting.append((doc, own))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                                                 names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    types[0] = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return with_next(docs).mapInArrow(
        run, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and version likeness of the whole documents table."""
    return compare_versions(read_table(spark, data_dir, "documents").select("doc_id", "text"))
