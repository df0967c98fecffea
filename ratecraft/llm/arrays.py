"""Array helpers for code that runs inside Spark tasks on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int = 0) -> np.ndarray:
    """n reproducible 64-bit numbers; a longer call extends a shorter one."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * GOLDEN)


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a piece holds about ``most_bytes`` of a text column (one row at least)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets) of an Arrow string array."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = words.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_strings(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every non-empty string: random multipliers by byte position, then scrambled."""
    raw, offsets = text_bytes(words)
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    position = np.arange(len(raw)) - np.repeat(offsets[:-1], lengths)
    factors = random_words(int(lengths.max()), seed=7) | np.uint64(1)
    total = np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * factors[position], offsets[:-1])
    return mix(total + lengths.astype(np.uint64) * GOLDEN)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of texts, split at ASCII white space; A-Z become lower case unless ``lower`` is off.

    Returns (offsets of each text's words, code of each word, distinct words); a null text has no words.
    """
    # Lower-cased before the cast: Arrow gives wrong characters for a slice that was cast first.
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace((pc.ascii_lower(texts) if lower else texts).cast(pa.large_string()))
    flat = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(real).dictionary_encode()
    owner = owner[real.to_numpy(zero_copy_only=False)]
    offsets = np.searchsorted(owner, np.arange(len(lists) + 1))
    return offsets, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def key_runs(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """(key, rows) for every run of equal keys in sorted batches; a run that spans batches comes in several parts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        changed = np.zeros(batch.num_rows - 1, bool)
        for k in keys:
            changed |= k[1:] != k[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield tuple(k[start].item() for k in keys), batch.slice(start, end - start)


def whole_groups(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, pa.Table]]:
    """(key, all rows of the key) for sorted batches; for groups of bounded size."""
    key, held = None, []
    for k, rows in key_runs(batches, *names):
        if held and k != key:
            yield key, pa.Table.from_batches(held).combine_chunks()
            held = []
        key = k
        held.append(rows)
    if held:
        yield key, pa.Table.from_batches(held).combine_chunks()


def merge_roots(root: np.ndarray, row: int, linked: np.ndarray) -> None:
    """Join ``row`` and the ``linked`` nodes into one component; root[i] is the smallest node of i's component."""
    seen = root[linked]
    if (seen != root[row]).any():
        joined = np.unique(np.append(seen, root[row]))
        root[np.isin(root, joined)] = joined[0]
