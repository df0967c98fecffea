"""Byte-level BPE encoding and decoding of text columns with the tokenizers library over Arrow batches.

Byte-level vocabularies write every byte as one printable character. Encoding uses the library for each distinct
stretch between spaces once and puts texts together from those; decoding turns characters back into bytes and joins
all of a text's bytes before anything reads them as characters, since one character may be split between tokens.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.arrays import pieces, text_bytes
from ratecraft.sources.tables import read_table

# The usual byte-level split: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
KNOWN = 200_000  # stretches whose ids a task remembers


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: printable Latin-1 for itself, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> str:
    """The JSON of a tokenizer equal to a file of ranked byte strings: two neighbours merge if their union is ranked."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    shown = byte_characters()
    name = {t: "".join(shown[b] for b in t) for t in ranks}
    merges = [(name[t[:i]], name[t[i:]]) for t in sorted(ranks, key=ranks.get) for i in range(1, len(t))
              if t[:i] in ranks and t[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class TextEncoder:
    """Encodes Arrow string arrays; keeps the ids of stretches it has met."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.newline = self._whole("\n")

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches; those without inner white space go through the library many at a time."""
        if len(self.known) > KNOWN:
            self.known.clear()
        plain = {}
        for s in stretches:
            if s not in self.known:
                for line in s.split("\n"):
                    plain[line] = None
        plain = [s for s in plain if s not in self.known and s.strip(" ") and not SPACE.search(s.removeprefix(" "))]
        for start in range(0, len(plain) if len(self.newline) == 1 else 0, 20_000):
            group = plain[start : start + 20_000]
            ids = self._whole("\n".join(group))
            ends = np.append(np.flatnonzero(ids == self.newline), len(ids)) * 4
            raw, ends = ids.tobytes(), ends.tolist()
            self.known.update(zip(group, (raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends, strict=False)), strict=True))
        for s in stretches:
            if s not in self.known:
                lines = s.split("\n")
                if len(lines) > 1 and all(x in self.known and not SPACE.match(x) for x in lines[1:]) and lines[0] in self.known:
                    parts = [self.known[lines[0]]]
                    for x in lines[1:]:
                        parts += [self.newline.tobytes(), self.known[x]]
                    self.known[s] = b"".join(parts)
                else:
                    self.known[s] = self._whole(s).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids of all texts); a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lists = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        first = np.cumsum(counts) - counts
        coded = lists.flatten().dictionary_encode()
        codes, inner = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()
        odd = np.array([not s or SPACE.match(s[0]) is not None or SPACE.match(s[-1]) is not None for s in inner], bool)
        heads, codes[first] = codes[first], len(inner) + np.arange(len(texts))
        whole = np.add.reduceat(np.append(odd, np.zeros(len(texts), bool))[codes], first) > 0 if len(texts) else []
        whole |= odd[heads]  # white space next to a space: such texts are encoded in one go
        used = np.zeros(len(inner), bool)
        used[codes[codes < len(inner)]] = True
        after = [" " + s if u and not o else None for s, u, o in zip(inner, used.tolist(), odd.tolist(), strict=True)]
        starts = [None if w else inner[h] for w, h in zip(whole.tolist(), heads.tolist(), strict=True)]
        self._learn([s for s in after + starts if s is not None])
        table = [b"" if s is None else self.known[s] for s in after + starts]
        for i in np.flatnonzero(whole):
            table[len(inner) + i] = self._whole(texts[i].as_py()).tobytes()
        codes = codes[~np.repeat(whole, counts) | (codes >= len(inner))]
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        flat, at = np.frombuffer(b"".join(table), np.uint32), np.cumsum(sizes) - sizes
        n = sizes[codes]
        end = np.cumsum(n)
        ids = flat[np.arange(n.sum()) + np.repeat(at[codes] - end + n, n)]
        closing = np.flatnonzero(np.append(codes[1:] >= len(inner), True))
        return np.append(0, end[closing]), ids


@lru_cache(1)
def encoder_for(spec: str) -> TextEncoder:
    """The encoder of this Python worker; the tasks it runs one after another share what it has learnt."""
    return TextEncoder(spec)


def token_bytes(spec: str) -> list[bytes]:
    """The bytes of every id."""
    parsed = json.loads(spec)
    back = {c: b for b, c in byte_characters().items()}
    vocab = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    added = {t["id"] for t in parsed.get("added_tokens", [])}
    table = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        table[i] = token.encode() if i in added else bytes(back[c] for c in token)
    return table


def character_starts(texts: pa.Array, bounds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For the tokens of all texts, the character of its text in which each begins.

    ``sizes`` holds the bytes of each token. Together the tokens are exactly the bytes of the texts, so one pass over
    those counts characters; a token that begins within a character has that character.
    """
    raw, _ = text_bytes(pc.fill_null(texts, ""))
    leads = np.append((raw & 0xC0) != 0x80, True)
    before = np.append(0, np.cumsum(leads, dtype=np.int32))
    at = np.cumsum(sizes) - sizes
    first = before[np.append(at, len(raw))[bounds[:-1]]]  # of each text; one without tokens has no bytes either
    return before[at] - ~leads[at] - np.repeat(first, np.diff(bounds))


def encode_texts(docs: DataFrame, spec: str, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """``docs`` without the text column, with ``ids`` array<int> (empty for a null or empty text).

    With ``offsets``, ``starts`` array<int> gives the character of the text in which each token begins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    kept = [c for c in docs.columns if c not in (text_col, "ids", "starts")]
    schema = docs.select(*kept, F.array(F.lit(0)).alias("ids"), *[F.array(F.lit(0)).alias("starts")] * offsets).schema

    def run(batches):
        encoder, sizes = encoder_for(shared.value), None
        for batch in batches:
            for part in pieces(batch, text_col, 4 << 20):
                bounds, ids = encoder.encode(part.column(text_col))
                ends = pa.array(bounds, pa.int32())
                out = [part.column(c) for c in kept] + [pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))]
                if offsets:
                    sizes = np.array([len(t) for t in token_bytes(shared.value)], np.int32) if sizes is None else sizes
                    starts = character_starts(part.column(text_col), bounds, sizes[ids])
                    out.append(pa.ListArray.from_arrays(ends, pa.array(starts.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(out, names=kept + ["ids"] + ["starts"] * offsets)

    return docs.select(*kept, text_col).mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, spec: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``tokens`` with the ids replaced by ``out_col``, the bytes they stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(spec)
    kept = [c for c in tokens.columns if c not in (ids_col, out_col)]
    schema = tokens.select(*kept, F.lit(b"").alias(out_col)).schema

    def run(batches):
        table = token_bytes(shared.value)
        for batch in batches:
            lists = batch.column(ids_col)
            data = [b"".join([table[i] for i in lists[k].values.to_numpy().tolist()]) if lists[k].is_valid else None
                    for k in range(len(lists))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(data, pa.binary())],
                                             names=[*kept, out_col])

    return tokens.select(*kept, ids_col).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and of the decoded bytes, and a hash of the tokens' places, of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spec = tokenizer_from_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokens = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), spec, offsets=True)
    digests = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                            F.xxhash64("starts").alias("starts_hash"), "ids")
    return decode_ids(digests, spec).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "starts_hash")
