"""A hashed maximum-entropy language model that scores whole texts.

The softmax is factored by classes: P(word | history) = P(class | last three classes) * P(word | class, last two words).
Classes are groups of word endings that follow similar words. Both factors are maximum-entropy models whose weights are
trained by updates that tasks add up over the counts of all histories in the corpus.

* Features of a class are class n-grams and skip-grams of the history, hashed into a fixed table of weights.
* Features of a word within its class are n-grams and skip-grams of the words before it. A weight is found by hashing
  both the feature and the word; the most frequent words share theirs with no other word. The softmax runs over all words
  of the class, each with its count as prior, and needs one term for the words that share weights.

Word counts grow with the corpus and stay in a table. Only the most frequent words (a fixed number) are sent to the
tasks that score; the others are looked up by a join, which no frequent word can make uneven.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.arrays import hash_strings, mix, pieces, split_words, text_bytes
from ratecraft.llm.languages import held_out
from ratecraft.sources.tables import materialize, read_table

CLASSES = 24  # the last one holds the end of a text alone
START = CLASSES  # stands before a text
BUCKETS, NEIGHBOURS = 1024, 64  # hashed word endings; hashed endings of the word before
WEIGHTS = 1 << 14
ROUNDS = 20
FREQUENT = 1 << 16
# Words as history: 0 stands before a text, then the most frequent words, then all others by their hash.
CODES, OWN_CODES = 128, 96
# Words as outcome: the most frequent ones of each class, then its others by their hash.
SLOTS, OWN_SLOTS = 64, 32
WORD_HISTORIES = CLASSES * CODES**2
WORD_WEIGHTS = 1 << 14
WORD_ROUNDS = 12
UNSURE = 2.0  # added to observed and expected counts, so that rare features move little
END = np.uint64(0)  # the hash of the end of a text


@dataclass
class Tokens:
    """Tokens of several texts: words, then one end each."""

    offsets: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray  # by code
    buckets: np.ndarray  # by code

    @property
    def place(self) -> np.ndarray:
        return np.arange(len(self.codes)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))


def tokenise(texts: pa.Array) -> Tokens:
    offsets, codes, words = split_words(texts)
    raw, bounds = text_bytes(words)
    ending = np.zeros(len(words), np.uint64)
    for back in range(1, 4):
        at = bounds[1:] - back
        ending |= np.where(at >= bounds[:-1], raw[np.maximum(at, 0)] if len(raw) else 0, 0).astype(np.uint64) << np.uint64(8 * back)
    buckets = (mix(ending) % np.uint64(BUCKETS - 1)).astype(np.int64)
    return Tokens(offsets + np.arange(len(offsets)), np.insert(codes.astype(np.int64), offsets[1:], len(words)),
                  np.append(hash_strings(words), END), np.append(buckets, BUCKETS - 1))


@dataclass
class FrequentWords:
    """The most frequent words, sorted by key (their hash as a signed number)."""

    keys: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    slots: np.ndarray

    @classmethod
    def number(cls, keys: np.ndarray, counts: np.ndarray, word_classes: np.ndarray) -> "FrequentWords":
        """From words in descending order of their counts."""
        hashes = keys.view(np.uint64)
        codes, slots = _hashed_code(hashes), _hashed_slot(hashes)
        codes[:OWN_CODES] = np.arange(1, OWN_CODES + 1)[: len(codes)]
        for c in range(CLASSES):
            first = np.flatnonzero(word_classes == c)[:OWN_SLOTS]
            slots[first] = np.arange(len(first))
        order = np.argsort(keys)
        return cls(keys[order], counts[order], codes[order], slots[order])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(count, 0 for other words; code; slot) of every hash."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), _hashed_code(hashes), _hashed_slot(hashes)
        at = np.minimum(np.searchsorted(self.keys, hashes.view(np.int64)), len(self.keys) - 1)
        here = self.keys[at] == hashes.view(np.int64)
        return (np.where(here, self.counts[at], 0), np.where(here, self.codes[at], _hashed_code(hashes)),
                np.where(here, self.slots[at], _hashed_slot(hashes)))


def _hashed_code(hashes: np.ndarray) -> np.ndarray:
    return (1 + OWN_CODES + (hashes >> np.uint64(32)) % np.uint64(CODES - 1 - OWN_CODES)).astype(np.int64)


def _hashed_slot(hashes: np.ndarray) -> np.ndarray:
    return (OWN_SLOTS + hashes % np.uint64(SLOTS - OWN_SLOTS)).astype(np.int64)


def _before(values: np.ndarray, place: np.ndarray, back: int, outside: int) -> np.ndarray:
    """The value ``back`` tokens earlier in the same text."""
    return np.where(place >= back, np.roll(values, back), outside)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(inverse, weights=np.concatenate(counts)).astype(np.int64)


def _count_words(batches):
    """Rows (kind, key, bucket, n): words (0) by hash; endings by the ending before them (1)."""
    pairs = np.zeros(BUCKETS * NEIGHBOURS, np.int64)
    keys, counts, endings = [np.zeros(0, np.uint64)], [np.zeros(0)], {}

    def words():
        key, n = _merged(keys, counts)
        return pa.record_batch({"kind": pa.array(np.zeros(len(key), np.int32)), "key": pa.array(key.view(np.int64)),
                                "bucket": pa.array(np.array([endings[k] for k in key.tolist()], np.int32)), "n": pa.array(n)})

    for batch in batches:
        for part in pieces(batch, "text"):
            tokens = tokenise(part.column("text"))
            bucket = tokens.buckets[tokens.codes]
            previous = _before(bucket, tokens.place, 1, 0) % NEIGHBOURS
            pairs += np.bincount(bucket * NEIGHBOURS + previous, minlength=len(pairs))
            keys.append(tokens.hashes)
            counts.append(np.bincount(tokens.codes, minlength=len(tokens.hashes)))
            endings.update(zip(tokens.hashes.tolist(), tokens.buckets.tolist(), strict=True))
            if len(endings) > 1_000_000:
                yield words()
                keys, counts, endings = [np.zeros(0, np.uint64)], [np.zeros(0)], {}
    yield words()
    seen = np.flatnonzero(pairs)
    yield pa.record_batch({"kind": pa.array(np.ones(len(seen), np.int32)), "key": pa.array(seen),
                           "bucket": pa.array((seen // NEIGHBOURS).astype(np.int32)), "n": pa.array(pairs[seen])})


def group_endings(pairs: np.ndarray, rounds: int = 25) -> np.ndarray:
    """A class for every bucket of word endings, by k-means on the words before them."""
    weight = pairs.sum(axis=1)
    points = np.sqrt(pairs / np.maximum(weight, 1)[:, None])
    groups = CLASSES - 1
    centres = [points[weight[:-1].argmax()]]
    for _ in range(groups - 1):
        far = np.min([((points - c) ** 2).sum(axis=1) for c in centres], axis=0) * np.sqrt(weight)
        centres.append(points[far[:-1].argmax()])
    centres = np.array(centres)
    for _ in range(rounds):
        near = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for g in range(groups):
            if weight[near == g].sum():
                centres[g] = np.average(points[near == g], axis=0, weights=weight[near == g])
    near[-1] = groups
    return near


def history_features(histories: np.ndarray) -> np.ndarray:
    """Weight rows of the features of each history: one, two and three classes back, with and without skips."""
    side = CLASSES + 1
    c1, c2, c3 = histories % side, histories // side % side, histories // side**2
    none = np.full(len(histories), side)
    kinds = [(none, none, none), (c1, none, none), (none, c2, none), (none, none, c3),
             (c1, c2, none), (c1, none, c3), (none, c2, c3), (c1, c2, c3)]
    return np.stack([(mix((a * 64 + b) * 64 + c) % np.uint64(WEIGHTS)).astype(np.int64) for a, b, c in kinds], axis=1)


def class_probabilities(weights: np.ndarray, histories: np.ndarray) -> np.ndarray:
    logits = weights[history_features(histories)].sum(axis=1)
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def word_features(histories: np.ndarray) -> np.ndarray:
    """Weight rows of a class's words after each history: one and two words back, and both."""
    c2, c1, group = histories % CODES, histories // CODES % CODES, histories // CODES**2
    none = np.full(len(histories), CODES)
    return np.stack([(mix((group * 256 + a) * 256 + b) % np.uint64(WORD_WEIGHTS)).astype(np.int32)
                     for a, b in ((c1, none), (none, c2), (c1, c2))], axis=1)


def word_masses(weights: np.ndarray, histories: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Unscaled probability of each slot's words after each history; ``prior`` holds that of every class without one."""
    return prior[histories // CODES**2] * np.exp(weights[word_features(histories)].sum(axis=1))


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(rows, kind="stable")
    own, start = np.unique(rows[order], return_index=True)
    total[own] += np.add.reduceat(values[order], start)


def _added_up(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], shape: tuple[int, int]) -> np.ndarray:
    """Sum of the arrays to which tasks ``add`` their batches."""
    def sums(batches):
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                add(total, batch)
        yield pa.record_batch({"sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    total = np.zeros(shape)
    for row in rows.mapInArrow(sums, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"], np.float32).reshape(shape)
    return total


def train_weights(counts: DataFrame, rounds: int = ROUNDS, tasks: int = 2) -> np.ndarray:
    """Maximum-entropy weights of classes from counts (history, class, n).

    Tasks add up the observed counts per weight over their histories, then in every round the expected ones; each
    weight moves by the log of their ratio, shared among the features of a history.
    """
    spark = counts.sparkSession
    counts = counts.repartition(tasks, "history").sortWithinPartitions("history")
    counts = materialize(counts, spark, "histories")
    weights = np.zeros((WEIGHTS, CLASSES), np.float32)
    features = history_features(np.zeros(1, np.int64)).shape[1]
    observed = None
    for step in range(rounds + 1):
        shared = spark.sparkContext.broadcast(weights if step else None)

        def add(total, batch, shared=shared):
            own, at = np.unique(batch.column("history").to_numpy(), return_inverse=True)
            n = np.zeros((len(own), CLASSES))
            np.add.at(n, (at, batch.column("class").to_numpy()), batch.column("n").to_numpy())
            if shared.value is not None:
                n = class_probabilities(shared.value, own) * n.sum(axis=1, keepdims=True)
            for rows in history_features(own).T:
                np.add.at(total, rows, n)

        total = _added_up(counts, add, weights.shape)
        if observed is None:
            observed = total
        else:
            weights = (weights + np.log((observed + 0.5) / (total + 0.5)) / features).astype(np.float32)
        shared.unpersist()
    return weights


def train_word_weights(cells: DataFrame, histories: DataFrame, prior: np.ndarray, rounds: int = WORD_ROUNDS, tasks: int = 4) -> np.ndarray:
    """Maximum-entropy weights of words within their class, by the updates of :func:`train_weights`.

    ``cells`` holds (key, n), how often each weight applied; ``histories`` (key, n), how often each history occurred.
    Both have a bounded number of rows, whatever the size of the corpus.
    """
    spark = cells.sparkSession

    def count(total, batch):
        total.reshape(-1)[batch.column("key").to_numpy()] += batch.column("n").to_numpy()

    weights = np.zeros((WORD_WEIGHTS, SLOTS), np.float32)
    observed = _added_up(cells.coalesce(tasks), count, weights.shape)
    histories = materialize(histories.repartition(tasks, "key"), spark, "word_histories")
    features = word_features(np.zeros(1, np.int64)).shape[1]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(weights)

        def expect(total, batch, shared=shared):
            own = batch.column("key").to_numpy()
            mass = word_masses(shared.value, own, prior)
            mass *= (batch.column("n").to_numpy() / mass.sum(axis=1))[:, None]
            for rows in word_features(own).T:
                _add_rows(total, rows, mass)

        expected = _added_up(histories, expect, weights.shape)
        weights = (weights + np.log((observed + UNSURE) / (expected + UNSURE)) / features).astype(np.float32)
        shared.unpersist()
    return weights


def score_texts(docs: DataFrame, train: str = "train", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The rows whose ``train`` column is true teach the model. Tokens are words (A-Z in lower case) and one end per
    text; a null text is empty. n_known counts tokens seen in training. base_score is the log10 probability by word
    counts alone, score that of the model; both leave a little room for unknown words.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(train).alias("train"))
    teaching = docs.where("train").select("text")
    counts = materialize(teaching.mapInArrow(_count_words, "kind int, key bigint, bucket int, n bigint").groupBy(
        "kind", "key", "bucket").agg(F.sum("n").alias("n")), spark, "word_counts")
    words = counts.where("kind = 0")

    pairs = np.zeros(BUCKETS * NEIGHBOURS)
    found = counts.where("kind = 1").select("key", "n").toPandas()  # BUCKETS * NEIGHBOURS rows at most
    pairs[found["key"]] = found["n"]
    classes = group_endings(pairs.reshape(BUCKETS, NEIGHBOURS))
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT).select("key", "n", "bucket").toPandas().sort_values(["n", "key"], ascending=[False, True])
    top_classes = classes[top["bucket"]]
    frequent = FrequentWords.number(top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64), top_classes)
    slot = F.col("key").bitwiseAND(F.lit(SLOTS - OWN_SLOTS - 1)) + OWN_SLOTS  # as _hashed_slot
    sizes = words.groupBy("bucket", slot.alias("slot")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    n, v = np.zeros((2, CLASSES, SLOTS))
    np.add.at(n, (classes[sizes["bucket"]], sizes["slot"]), sizes["n"])
    np.add.at(v, (classes[sizes["bucket"]], sizes["slot"]), sizes["v"])
    total, room = int(n.sum()), np.log10(n.sum() + 0.5 * (v.sum() + 1))
    # The most frequent words leave the slot of their hash for their own.
    hashes = top["key"].to_numpy(np.int64).view(np.uint64)
    for where, sign in ((_hashed_slot(hashes), -1), (frequent.find(hashes)[2], 1)):
        np.add.at(n, (top_classes, where), sign * top["n"].to_numpy(np.int64))
        np.add.at(v, (top_classes, where), sign)
    prior = n + 0.5 * v
    prior[:, OWN_SLOTS:] += 0.5 / (SLOTS - OWN_SLOTS)  # for an unknown word

    def histories(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        own, place = classes[tokens.buckets][tokens.codes], tokens.place
        c1, c2, c3 = (_before(own, place, back, START) for back in (1, 2, 3))
        return own, (c3 * (CLASSES + 1) + c2) * (CLASSES + 1) + c1

    def word_histories(own: np.ndarray, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (own * CODES + _before(codes, place, 1, 0)) * CODES + _before(codes, place, 2, 0)

    def count_histories(batches):
        """Rows (kind, key, n): classes after their history (0), weights of words (1), histories of words (2)."""
        seen = [np.zeros(size, np.int64) for size in ((CLASSES + 1) ** 3 * CLASSES, WORD_WEIGHTS * SLOTS, WORD_HISTORIES)]
        features = word_features(np.arange(WORD_HISTORIES))
        for batch in batches:
            for part in pieces(batch, "text"):
                tokens = tokenise(part.column("text"))
                own, history = histories(tokens)
                _, codes, slots = (x[tokens.codes] for x in frequent.find(tokens.hashes))
                words_before = word_histories(own, codes, tokens.place)
                seen[0] += np.bincount(history * CLASSES + own, minlength=len(seen[0]))
                for rows in features.T:
                    seen[1] += np.bincount(rows[words_before].astype(np.int64) * SLOTS + slots, minlength=len(seen[1]))
                seen[2] += np.bincount(words_before, minlength=len(seen[2]))
        for kind, n in enumerate(seen):
            at = np.flatnonzero(n)
            yield pa.record_batch({"kind": pa.array(np.full(len(at), kind, np.int32)), "key": pa.array(at), "n": pa.array(n[at])})

    seen = materialize(teaching.mapInArrow(count_histories, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(
        F.sum("n").alias("n")), spark, "history_counts")
    weights = train_weights(seen.where("kind = 0").select(
        F.floor(F.col("key") / CLASSES).alias("history"), (F.col("key") % CLASSES).alias("class"), "n"))
    table = np.log10(class_probabilities(weights, np.arange((CLASSES + 1) ** 3)))
    word_weights = train_word_weights(*(seen.where(F.col("kind") == k).select("key", "n") for k in (1, 2)), prior)
    masses = np.concatenate([np.log10(word_masses(word_weights, part, prior).sum(axis=1))
                             for part in np.array_split(np.arange(WORD_HISTORIES), CLASSES * 4)])
    shared = spark.sparkContext.broadcast((table.astype(np.float32), (word_weights / np.log(10)).astype(np.float32),
                                           masses.astype(np.float32), frequent))

    def score(batches):
        """A row per text with what its task can tell (key null), and one per word to look up."""
        table, word_weights, masses, frequent = shared.value
        features = word_features(np.arange(WORD_HISTORIES))
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in pieces(batch, "text"):
                tokens = tokenise(part.column("text"))
                own, history = histories(tokens)
                starts = tokens.offsets[:-1]
                hashes = tokens.hashes.view(np.int64)
                count, codes, slots = frequent.find(tokens.hashes)
                here = (count > 0)[tokens.codes]
                words_before, slots = word_histories(own, codes[tokens.codes], tokens.place), slots[tokens.codes]
                model = table[history, own].astype(np.float64) - masses[words_before]
                for weight_rows in features.T:
                    model += word_weights[weight_rows[words_before], slots]
                rows = row + np.arange(len(starts))
                yield pa.record_batch({
                    "row": pa.array(rows), "key": pa.nulls(len(rows), pa.int64()), "n": pa.array(np.diff(tokens.offsets)),
                    "doc_id": part.column("doc_id"), "known": pa.array(np.add.reduceat(here.astype(np.int64), starts)),
                    "log": pa.array(np.add.reduceat(np.where(count > 0, np.log10(count + 0.5), 0)[tokens.codes], starts)),
                    "model": pa.array(np.add.reduceat(model, starts))})
                owner = np.repeat(np.arange(len(starts)), np.diff(tokens.offsets))[~here]
                pair, times = np.unique(owner * len(hashes) + tokens.codes[~here], return_counts=True)
                yield pa.record_batch({
                    "row": pa.array(rows[pair // len(hashes)]), "key": pa.array(hashes[pair % len(hashes)]), "n": pa.array(times),
                    "doc_id": pa.nulls(len(pair), part.schema.field("doc_id").type), "known": pa.nulls(len(pair), pa.int64()),
                    "log": pa.nulls(len(pair), pa.float64()), "model": pa.nulls(len(pair), pa.float64())})
                row += len(starts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = materialize(docs.select("doc_id", "text").mapInArrow(
        score, f"row bigint, key bigint, n bigint, doc_id {kind}, known bigint, log double, model double"), spark, "text_parts")
    rare = parts.where("key IS NOT NULL").select("row", "key", F.col("n").cast("int").alias("times"))
    rare = rare.join(words.select("key", "n"), "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_log"))
    rows = parts.where("key IS NULL").drop("key").join(rare, "row", "left")
    log = F.col("log") + F.coalesce("more_log", F.lit(0.0))
    return rows.select(
        "doc_id", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (log - F.col("n") * F.lit(float(room))).alias("base_score"),
        (log + F.col("model")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model taught by four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out("doc_id", 5)).alias("train"))
    scores = score_texts(docs)
    return scores.select("doc_id", held_out("doc_id", 5).alias("held_out"), *scores.columns[1:])
