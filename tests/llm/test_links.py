import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ratecraft.llm.arrays import merge_roots, pieces, split_words
from ratecraft.llm.text_links import link_documents
from ratecraft.llm.vector_links import link_vectors


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    x = [(centres[i % 12] + rng.normal(scale=0.3, size=16)).tolist() for i in range(400)]
    x[10], x[20] = x[11], x[21]  # equal vectors
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    df = spark.createDataFrame(list(enumerate(x + odd)), "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r for r in link_vectors(df, tile=64).collect()}
    u = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    for i in range(len(x)):
        if near[i].any():
            merge_roots(root, i, np.flatnonzero(near[i]))
    assert near.sum() > 1000
    assert [got[i]["n_links"] for i in range(len(x))] == near.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == root.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(x), len(x) + len(odd)))


def test_document_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(25):
        words = [f"w{n}" for n in rng.integers(0, 500, 120)]
        for edits in (0, 0, 2, 5, 12, 30):
            own = list(words)
            for at in rng.integers(0, len(own), edits):
                own[at] = f"new{rng.integers(0, 10**6)}"
            texts.append(" ".join(own))
    texts += ["", None, "one", "One", "two words", "a b c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in link_documents(df, words=2).collect()}
    split = [(t or "").lower().split() for t in texts]
    sets = [set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set() for w in split]
    root = np.arange(len(texts))
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= 80 * len(a | b)]
        if linked:
            merge_roots(root, i, np.array(linked))
    assert [got[i]["component_id"] for i in range(len(texts))] == root.tolist()
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_words_of_a_batch_cut_into_pieces():
    texts = ["The first Text", None, "", "Zweiter  TEXT, länger", "x", "É É last\tone"] * 3
    batch = pa.record_batch({"text": pa.array(texts)})
    found = []
    for part in pieces(batch, "text", most_bytes=16):
        offsets, codes, words = split_words(part.column("text"))
        words = words.to_pylist()
        found += [[words[c] for c in codes[a:b]] for a, b in zip(offsets, offsets[1:], strict=False)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert found == [(t or "").translate(lower).split() for t in texts]


def test_a_cell_of_fifty_thousand_vectors_is_sent_once(spark):
    from ratecraft.llm.tiles import deal_tiles
    from ratecraft.llm.vector_links import TILE

    members = spark.range(50_000).selectExpr("id", "0 AS cell", "50000L AS size")
    assert deal_tiles(members, ["cell"], F.col("id"), "size", TILE).count() == 50_000
