"""Near-duplicate documents: a multi-index Hamming join on minhash signatures, confirmed on whole shingle sets.

A document's signature holds 65 minhash symbols of 16 bits. Two documents whose sets are 80 % alike differ in 13
symbols on average and in more than 25 with a chance of about 1 in 10,000. The signature is cut into 13 chunks of 5
symbols; by the pigeonhole principle a pair within 25 differing symbols has a chunk with one at most. Enumerating
that error (every chunk with one symbol left out is a key) finds all pairs within the distance by equal keys.

Groups of copies are linked without listing their pairs. Documents with equal sets are one node. Within a key every
node is compared with the smallest one; only keys whose nodes then still lie in different components are compared in
full, in tiles of bounded size, and only across components. Every link is confirmed on the two whole sets.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.arrays import hash_strings, key_runs, mix, pieces, random_words, split_words, whole_groups
from ratecraft.llm.tiles import deal_tiles
from ratecraft.operators.components import star_forest
from ratecraft.sources.tables import materialize, read_table

CHUNKS, CHUNK = 13, 5
SYMBOLS = CHUNKS * CHUNK
ASKED_BITS = 1 << 26  # 8 MB
BLOCK_DOCS = 2000  # documents whose sets one confirming step holds at a time


def allowed_errors(min_percent: int) -> int:
    """Errors to enumerate per chunk so that linked pairs stay within the signature distance (3.7 deviations)."""
    p = 1 - min_percent / 100
    need = SYMBOLS * p + 3.7 * (SYMBOLS * p * (1 - p)) ** 0.5
    errors = next((e for e in range(CHUNK - 1) if (e + 1) * CHUNKS - 1 >= need), None)
    if errors is None:
        raise ValueError(f"a similarity of {min_percent} % is too low for signatures of {SYMBOLS} symbols")
    return errors


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word shingles; a shorter text is one shingle, an empty one none."""
    offsets, codes, distinct = split_words(texts)
    hashed = hash_strings(distinct)[codes]
    factors = random_words(words, seed=3) | np.uint64(1)
    out = []
    for a, b in zip(offsets, offsets[1:], strict=False):
        own = hashed[a:b]
        n = len(own) - words + 1
        if len(own) and n < 1:
            out.append(mix(np.array([(own * factors[: len(own)]).sum() + np.uint64(len(own))])))
        elif len(own):
            out.append(np.unique(mix(sum(own[i : i + n] * factors[i] for i in range(words)))))
        else:
            out.append(own)
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minhash symbols of a set."""
    masks, factors = random_words(SYMBOLS, seed=1), random_words(SYMBOLS, seed=2) | np.uint64(1)
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        values = (shingles[start : start + 1024, None] ^ masks) * factors
        least = np.minimum(least, values.min(axis=0))
    return mix(least).astype(np.uint16)


def _sketch(words: int):
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                k1 = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                k2 = np.array([np.bitwise_xor.reduce(mix(s + np.uint64(1))) for s in sets], np.uint64).view(np.int64)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "k1": pa.array(k1), "k2": pa.array(k2),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())})
    return run


def _keys(kept: list[tuple[int, ...]]):
    """Rows (slot, key, rep): a key for every chunk and every choice of the symbols that must agree."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                symbols = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16)
                symbols = symbols.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
                for slot, (chunk, own) in enumerate((c, k) for c in range(CHUNKS) for k in kept):
                    key = np.full(len(symbols), slot + 1, np.uint64)
                    for i in own:
                        key = mix(key ^ (symbols[:, chunk, i] + random_words(1)[0]))
                    yield pa.record_batch({"slot": pa.array(np.full(len(key), slot, np.int32)),
                                           "key": pa.array(key.view(np.int64)), "rep": part.column("rep")})
    return run


def _symbols(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _block_of(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)


def _asks(rows: np.ndarray, partners: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Pairs as rows (block, doc, partners in that block), the partners packed into one value."""
    block = _block_of(partners, blocks)
    order = np.lexsort((block, rows))
    rows, partners, block = rows[order], partners[order], block[order]
    cuts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (block[1:] != block[:-1]))) if len(rows) else []
    packed = [p.tobytes() for p in np.split(partners, cuts[1:])] if len(rows) else []
    return pa.record_batch({"block": pa.array(block[cuts] if len(rows) else [], pa.int32()),
                            "doc": pa.array(rows[cuts] if len(rows) else [], pa.int64()),
                            "partners": pa.array(packed, pa.binary())})


def _sizes_allow(a: np.ndarray, b: np.ndarray, min_percent: int) -> np.ndarray:
    """Whether sets of these sizes can be alike enough at all: the smaller one may lie in the other."""
    return np.minimum(a, b) * 100 >= min_percent * np.maximum(a, b)


def _near_leader(limit: int, blocks: int, min_percent: int):
    def run(batches):
        for batch in batches:
            near = (_symbols(batch.column("sa")) != _symbols(batch.column("sb"))).sum(axis=1) <= limit
            near &= _sizes_allow(batch.column("na").to_numpy(), batch.column("nb").to_numpy(), min_percent)
            yield _asks(batch.column("rep").to_numpy()[near], batch.column("leader").to_numpy()[near], blocks)
    return run


def _across(limit: int, blocks: int, min_percent: int, kept: list[tuple[int, ...]]):
    """Pairs of one tile within the distance whose components differ, each only at the first key they share."""
    slots = {k: i for i, k in enumerate(kept)}

    def first_slot(differ: np.ndarray) -> np.ndarray:
        out = np.full(len(differ), -1)
        for chunk in reversed(range(CHUNKS)):
            for own, i in sorted(slots.items(), key=lambda x: -x[1]):
                out[~differ[:, chunk, list(own)].any(axis=1)] = chunk * len(kept) + i
        return out

    def run(batches):
        for (slot, _, ti, tj), group in whole_groups(batches, "slot", "key", "ti", "tj"):
            ids, comp, chunk, size = (group[c].to_numpy() for c in ("rep", "comp", "chunk", "n"))
            symbols = _symbols(group["signature"])
            values, counts = np.unique(comp, return_counts=True)
            lone = comp != values[counts.argmax()]  # a pair across components has one of these
            rows = np.flatnonzero(lone)
            for start in range(0, len(rows), 128):
                own = rows[start : start + 128]
                ok = (comp[own][:, None] != comp) & (~lone | (ids[own][:, None] < ids))
                ok &= _sizes_allow(size[own][:, None], size, min_percent)
                if ti != tj:
                    ok &= chunk[own][:, None] != chunk
                a, b = np.nonzero(ok)
                a = own[a]
                for s in range(0, len(a), 200_000):
                    x, y = a[s : s + 200_000], b[s : s + 200_000]
                    differ = symbols[x] != symbols[y]
                    near = differ.sum(axis=1) <= limit
                    x, y, differ = x[near], y[near], differ[near].reshape(-1, CHUNKS, CHUNK)
                    first = first_slot(differ) == slot
                    if first.any():
                        yield _asks(ids[x[first]], ids[y[first]], blocks)
    return run


def _bit_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, bit within the word) that stands for each document in a bitmap of ASKED_BITS bits."""
    place = mix(ids.view(np.uint64)) % np.uint64(ASKED_BITS)
    return (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)


def _bits_of_asks(batches):
    for batch in batches:
        packed = np.frombuffer(b"".join(batch.column("partners").to_pylist()), np.int64)
        word, bit = _bit_of(np.unique(np.append(batch.column("doc").to_numpy(), packed)))
        yield pa.record_batch({"word": pa.array(word), "bits": pa.array((np.uint64(1) << bit).view(np.int64))})


def _asked_bitmap(asks: DataFrame) -> np.ndarray:
    """Bitmap of the documents asked about: of a fixed size, so that it can go to every task whatever their number."""
    rows = asks.mapInArrow(_bits_of_asks, "word bigint, bits bigint").groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    bitmap = np.zeros(ASKED_BITS // 64, np.uint64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _confirm(min_percent: int):
    """Check asked pairs on whole sets, a block of documents at a time; give the links that join something new."""
    def run(batches):
        held, block = [], None
        for (own, kind), rows in key_runs(batches, "block", "kind"):
            if own != block:
                held, block, index = [], own, None
            if kind == 0:
                held.append(rows)
                continue
            if index is None:
                docs = pa.Table.from_batches(held) if held else rows.slice(0, 0)
                sets = [np.frombuffer(s, np.uint64) for s in docs["shingles"].to_pylist()]
                ids = docs["doc"].to_numpy()
                order = np.argsort(ids, kind="stable")
                ids, sets = ids[order], [sets[i] for i in order]
                sizes = np.array([len(s) for s in sets], np.int64)
                index, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(index, kind="stable")
                index, owner, root = index[order], owner[order], np.arange(len(sets))
            hi, lo = [], []
            for doc, shingles, partners in zip(*(rows.column(c).to_pylist() for c in ("doc", "shingles", "partners")),
                                               strict=True):
                shingles = np.frombuffer(shingles, np.uint64)
                a, b = np.searchsorted(index, shingles), np.searchsorted(index, shingles, side="right")
                n = b - a
                at = np.arange(n.sum()) + np.repeat(a - np.cumsum(n) + n, n)
                common = np.bincount(owner[at], minlength=len(ids))
                asked = np.searchsorted(ids, np.frombuffer(b"".join(partners), np.int64))
                both = common[asked]
                linked = asked[both * 100 >= min_percent * (len(shingles) + sizes[asked] - both)]
                new = np.unique(root[linked])
                if len(new):
                    root[np.isin(root, new)] = new[0]
                    hi += np.maximum(ids[new], doc).tolist()
                    lo += np.minimum(ids[new], doc).tolist()
            yield pa.record_batch({"hi": pa.array(hi, pa.int64()), "lo": pa.array(lo, pa.int64())})
    return run


def _links(docs: DataFrame, asks: DataFrame, words: int, min_percent: int, blocks: int) -> DataFrame:
    """Confirmed links (hi, lo) among asked pairs.

    Texts are read again, never shuffled: a bitmap tells which documents are asked about. A few others may share their
    bits; their sets are made in vain and change nothing.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(_asked_bitmap(asks))

    def shingle(batches):
        for batch in batches:
            word, bit = _bit_of(batch.column("doc_id").to_numpy())
            asked = batch.filter(pa.array((shared.value[word] >> bit & np.uint64(1)).astype(bool)))
            for part in pieces(asked, "text"):
                sets = shingle_sets(part.column("text"), words)
                ids = part.column("doc_id").to_numpy()
                yield pa.record_batch({"block": pa.array(_block_of(ids, blocks)), "doc": part.column("doc_id"),
                                       "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    sets = materialize(docs.where("doc_id IS NOT NULL").mapInArrow(shingle, "block int, doc bigint, shingles binary"),
                       spark, "shingle_sets")
    # As few blocks as memory allows: a document's set is sent to every block that holds a partner.
    block = (F.col("block") % F.lit(max(1, sets.count() // BLOCK_DOCS))).alias("block")
    asked = asks.groupBy("doc", block).agg(F.collect_list("partners").alias("partners"))
    asked = asked.join(sets.select("doc", "shingles"), "doc").select("block", F.lit(1).alias("kind"), "doc", "shingles", "partners")
    held = sets.select(block, F.lit(0).alias("kind"), "doc", "shingles", F.lit(None).cast("array<binary>").alias("partners"))
    dealt = held.unionByName(asked).repartition("block").sortWithinPartitions("block", "kind")
    return materialize(dealt.mapInArrow(_confirm(min_percent), "hi bigint, lo bigint").where("hi != lo"),
                       spark, "text_links")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   min_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    Documents are linked when 100 * common shingles >= ``min_percent`` * all their shingles. component_id is the
    smallest id reachable by links, kept marks that document. Texts without words (or null) link with nothing.
    Rows that share an id count as one document; a row without an id gets no component and is kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    errors = allowed_errors(min_percent)
    limit, kept = (errors + 1) * CHUNKS - 1, list(combinations(range(CHUNK), CHUNK - errors))
    rows = materialize(docs.mapInArrow(
        _sketch(words), "doc_id bigint, k1 bigint, k2 bigint, n_shingles bigint, signature binary"), spark, "sketches")
    classes = materialize(
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("k1", "k2").agg(
            F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n")),
        spark, "text_classes")
    blocks = max(1, classes.count() // BLOCK_DOCS)
    keyed = classes.select("rep", "signature").mapInArrow(_keys(kept), "slot int, key bigint, rep bigint")
    shared = keyed.groupBy("slot", "key").agg(F.min("rep").alias("leader"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(keyed.join(shared, ["slot", "key"]), spark, "key_members")

    signed = classes.select("rep", "signature", "n")
    # A document has few keys (one per slot); its signature is joined once to all of them.
    pairs = members.where("rep != leader").groupBy("rep").agg(F.collect_set("leader").alias("leaders"))
    pairs = pairs.join(signed.withColumnsRenamed({"signature": "sa", "n": "na"}), "rep").withColumn(
        "leader", F.explode("leaders")).join(signed.withColumnsRenamed({"rep": "leader", "signature": "sb", "n": "nb"}), "leader")
    ask = "block int, doc bigint, partners binary"
    asks = materialize(pairs.select("rep", "leader", "sa", "sb", "na", "nb").mapInArrow(
        _near_leader(limit, blocks, min_percent), ask),
                       spark, "leader_pairs")
    links = _links(docs, asks, words, min_percent, blocks)
    forest = star_forest(links)

    placed = members.join(forest, F.col("rep") == F.col("hi"), "left").select(
        "slot", "key", "size", "rep", F.coalesce("lo", "rep").alias("comp"))
    mixed = placed.groupBy("slot", "key").agg(F.min("comp").alias("a"), F.max("comp").alias("b")).where("a < b")
    rest = placed.join(mixed, ["slot", "key"], "left_semi").groupBy("rep", "comp").agg(
        F.collect_list(F.struct("slot", "key", "size")).alias("keys"))
    rest = rest.join(signed, "rep").select("rep", "comp", "signature", "n", F.inline("keys"))
    tiles = deal_tiles(rest, ["slot", "key"], F.col("rep"), "size", 2048)
    asks = materialize(tiles.mapInArrow(_across(limit, blocks, min_percent, kept), ask), spark, "cross_pairs")
    more = _links(docs, asks, words, min_percent, blocks)
    if not more.isEmpty():
        forest = star_forest(forest.unionByName(more))

    answer = classes.select("k1", "k2", "rep").join(forest, F.col("rep") == F.col("hi"), "left").select(
        "k1", "k2", F.coalesce("lo", "rep").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", "k1", "k2").join(answer, ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole documents table, on two-word shingles at 80 % similarity."""
    return link_documents(read_table(spark, data_dir, "documents"), words=2)
