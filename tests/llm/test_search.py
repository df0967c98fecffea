import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ratecraft.llm import lexical_search, vector_search
from ratecraft.llm.arrays import pieces

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranking(docs, queries, k):
    """Every document scored for every query."""
    counts = {d: Counter(terms(t)) for d, t in docs}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = {}
    for q, text in queries:
        scores = []
        for d, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                    for t in set(terms(text)) if c[t])
            if s > 0:
                scores.append((-s, d))
        out[q] = [(d, -s) for s, d in sorted(scores)[:k]]
    return out


def test_terms_of_a_batch_cut_into_pieces():
    texts = ["It's Ünï-code, OK?", None, "", "a1\x7fB2", "\x00", "Ñandú ЖЖ"] * 2
    batch = pa.record_batch({"text": pa.array(texts)})
    found = []
    for part in pieces(batch, "text", most_bytes=12):
        bounds, flat = lexical_search.split_terms(part.column("text"))
        found += [flat.slice(a, b - a).to_pylist() for a, b in zip(bounds, bounds[1:], strict=False)]
    assert found == [terms(t) for t in texts]


@pytest.mark.parametrize("shard", [50, 16_384])
def test_ranking_equals_brute_force(spark, shard):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    often = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rnd.choices(words, often, k=rnd.randint(1, 60)))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(30)] + [(800, None), (801, ""), (802, "?!"), (803, "W1, w1;W1")]
    queries = [(i, " ".join(rnd.choices(words, often, k=rnd.randint(1, 25)))) for i in range(25)] + [(30, docs[5][1]), (31, "nothing like it"), (32, None)]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS score", "'x' AS n").coalesce(2)
    asked = spark.createDataFrame(queries + queries[:1], "item_id int, text string")
    got = {q: [] for q, _ in queries}
    for r in lexical_search.search_texts(rows, asked, k=20, shard_docs=shard).orderBy("item_id", "rank").collect():
        got[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(got[r["item_id"]])
    assert got == ranking(docs, queries, 20)
    assert lexical_search.search_texts(rows.limit(0), asked).count() == 0 == lexical_search.search_texts(rows, asked.limit(0)).count()


@pytest.mark.parametrize("scale", [64, 2000])
def test_highest_products_equal_brute_force(spark, scale):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(9, 12))
    x = [(centres[i % 9] + rng.normal(scale=0.4, size=12)).tolist() for i in range(600)]
    x[100:180] = [x[40]] * 80  # one very common vector
    odd = [None, [0.1, None], [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12, [1.0, -2.0], []]
    rows = spark.createDataFrame(list(enumerate(x + odd)), "vec_id bigint, embedding array<double>").selectExpr("*", "'a' AS score", "3 AS kind")
    got = {}
    for r in vector_search.highest_products(rows, "vec_id % 5 = 0", k=7, scale=scale, tile=97, block=16).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    usable = {i: v for i, v in enumerate(x)} | {604: [0.0] * 12, 605: [1.0, -2.0] + [0.0] * 10, 606: [0.0] * 12}
    ids = np.array(sorted(usable))
    grid = np.floor(np.array([usable[i] for i in ids]) * scale).astype(np.int64)
    want = {}
    for q in np.flatnonzero(ids % 5 == 0):
        scores = grid @ grid[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:7]
        want[int(ids[q])] = [(int(ids[j]), int(scores[j])) for j in order]
    assert got == want
    assert vector_search.highest_products(rows.limit(0), "true").count() == 0
    assert vector_search.highest_products(rows.limit(3), "true").count() == 6  # fewer than k others
