import base64
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import byte_bpe, fingerprints, language_model, languages, packing, page_text, repeated_lines, text_links, urls


def test_encoding_equals_the_rank_file(tokenizer_dir):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    spec, rnd = byte_bpe.tokenizer_from_ranks(path), random.Random(1)
    parts = ["a", "b", " ", "\n", "\t", "é", "'s", "12", "!", "\x1c", "\x85", "\xa0", "​", "　", "\U0001F600", "the", "ing", "<|endoftext|>"]
    texts = [None, "", " ", "  a", "end.\nStart", *["".join(rnd.choices(parts, k=rnd.randint(1, 14))) for _ in range(2000)]]
    bounds, ids = byte_bpe.TextEncoder(spec).encode(pa.array(texts))
    table = byte_bpe.token_bytes(spec)
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        assert ids[a:b].tolist() == known.encode_ordinary(text or "")
        assert b"".join(table[i] for i in ids[a:b]) == (text or "").encode()


def test_token_starts_are_character_positions(spark, tokenizer_dir):
    spec = byte_bpe.tokenizer_from_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    df = spark.createDataFrame([(1, "né \U0001F600 ok"), (2, None), (3, ""), (4, "ok né")], "doc_id int, text string").coalesce(1)
    rows = {r["doc_id"]: r for r in byte_bpe.encode_texts(df, spec, offsets=True).collect()}
    starts = rows[1]["starts"]
    assert starts[0] == 0 and starts == sorted(starts) and starts[-1] == 4
    assert rows[2]["ids"] == [] == rows[2]["starts"] == rows[3]["starts"] and rows[4]["starts"][0] == 0 and rows[4]["starts"][-1] in (3, 4)


@pytest.mark.parametrize("sizes", [[], [2048], [1] * 5000, [1000, 1048, 700, 700, 648, 3, 2000]])
def test_patterns_use_up_all_lengths(sizes):
    counts = np.bincount(sizes, minlength=2049) if sizes else np.zeros(2049, np.int64)
    used = np.zeros(2049, np.int64)
    for lengths, times in packing.plan_patterns(counts, 2048):
        assert sum(lengths) <= 2048
        np.add.at(used, lengths, times)
    assert (used == counts).all()


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark, odd_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        got = packing.token_pieces(odd_docs.where("doc_id IS NOT NULL").distinct(), f.read(), 64).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    for r in got:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0], "<u4")
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    assert {r["doc_id"] for r in got} == set(texts)


def test_packing_is_gapless_and_tight(spark, odd_docs, tokenizer_dir):
    rows = packing.pack_documents(odd_docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), capacity=64).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 1
    empty = rows[rows["doc_id"] == 4].iloc[0]
    assert empty["length"] == 1 and empty["ids_crc32"] == zlib.crc32(bytes(4))


def test_fingerprints_recover_the_changed_paragraphs():
    old = "\n".join(f"paragraph {i}" for i in range(400))
    new = old.replace("paragraph 7\n", "changed\n") + "\nadded"
    x, y = fingerprints.Version(old), fingerprints.Version(new)
    a, b = x.fingerprint(), y.fingerprint()
    assert len(a) == len(b) == len(fingerprints.Version("").fingerprint()) < 300  # whatever the length of the text
    gone, come = fingerprints.difference(a, b)
    assert set(gone) == set(fingerprints.paragraph_digests("paragraph 7"))
    assert set(come) == set(fingerprints.paragraph_digests("changed\nadded"))
    assert fingerprints.likeness(a, a) == 1 and fingerprints.likeness(a, b) == x.likeness(y) > 0.99
    other = fingerprints.Version("\n".join(f"else {i}" for i in range(3000)))
    assert fingerprints.likeness(a, other.fingerprint()) is None  # too different for small fingerprints
    assert x.likeness(other) == 0 == fingerprints.likeness(x.fingerprint(4096), other.fingerprint(4096))


def test_likeness_equals_brute_force(spark):
    rnd = random.Random(6)
    texts = ["\n".join(rnd.choices("abcdefgh", k=rnd.randint(0, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in fingerprints.compare_versions(docs).collect()}

    def shared(a, b):
        a, b = Counter(a.split("\n")), Counter(b.split("\n"))
        return 2 * (a & b).total() / (a.total() + b.total())

    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        assert abs(got[i]["near_next"] - shared(text, following)) < 1e-9
        assert abs(got[i]["near_edited"] - shared(text, fingerprints.edited_text(text, following))) < 1e-9


def test_repeated_passage_stays_only_where_it_came_first(spark, odd_docs):
    got = {r["doc_id"]: r["text"] for r in repeated_lines.remove_repeated_lines(odd_docs).collect()}
    assert got[10] == "a\nb\nc\nd" and got[11] == "q\nz"
    assert got[2] == "" and got[4] is None and got[6] == " \n\t "


def test_repeated_passages_equal_brute_force(spark):
    rnd = random.Random(8)
    texts = ["\n".join(rnd.choices("abcdef ", k=rnd.randint(1, 9))) for _ in range(150)]
    first, want = {}, []
    split = [t.split("\n") for t in texts]
    windows = [[tuple(x[i : i + 3]) for i in range(max(1, len(x) - 2))] for x in split]
    times = Counter(w for own in windows for w in own)
    for i, own in enumerate(windows):
        for at, w in enumerate(own):
            first.setdefault(w, (i, at))
    for i, (lines, own) in enumerate(zip(split, windows, strict=True)):
        later = {at + k for at, w in enumerate(own) if first[w] != (i, at) and "".join(w).strip() for k in range(min(3, len(lines)))}
        kept = {at + k for at, w in enumerate(own) if first[w] == (i, at) and times[w] > 1 and "".join(w).strip() for k in range(3)}
        want.append("\n".join(x for k, x in enumerate(lines) if k not in later - kept))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr(
        "*", "7 AS later", "8 AS _text_key", "9 AS lines", "10 AS n_lines")
    got = repeated_lines.remove_repeated_lines(df).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == want and any(r["n_removed"] for r in got)
    assert {(r["later"], r["_text_key"], r["lines"]) for r in got} == {(7, 8, 9)}


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and with that this have from", "fr": "le la des avec pour dans cette nous", "de": "der und nicht eine auch wird sich mit"}
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(list(words) * 40)]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = languages.identify(df.where("doc_id >= 60"), languages.fit_filters(df.where("doc_id < 60")))
    assert found.where("lang = lang_pred AND score BETWEEN 0 AND 1").count() == 60


def test_more_languages_than_bits_in_a_mask(spark):
    """Made-up languages with 26 * 3 pairs of letters for their words."""
    rows = [(f"{a}{b}", f"{a}{b}{a} {b}{a}{b} {a}{a}{b} " * 5) for a in "abcdefghijklmnopqrstuvwxyz" for b in "äöü"]
    df = spark.createDataFrame(rows, "lang string, text string")
    filters = languages.fit_filters(df)
    assert len(filters.languages) == 78 and len(filters.masks) == 2
    assert languages.identify(df, filters).where("lang = lang_pred").count() == 78


def test_urls_follow_the_longest_rule_then_the_model(spark):
    rows = [(1, "http://a.Example.org/en/12?x"), (2, "http://example.org/fr/"), (3, None), (4, "no address"), (5, "https://x.com/de/1"),
            (6, "http://casino-win.example.net/en/5"), (7, "http://museum.example.net/en/5"), (8, "http://notexample.org/es/1")]
    pages = spark.createDataFrame(rows, "page_id int, url string").withColumn("host", F.lit("clash"))
    model = urls.fit_url_model(urls.labelled_urls(spark))
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, model, urls.RULES).collect()}
    assert got[1] == ("a.example.org", "example.org/en/1", "block") and got[2][1:] == ("org/", "allow")
    assert got[3][:2] == ("", None) == got[4][:2] and got[5][1:] == ("com/de/", "block")
    assert got[6][1:] == (None, "block") and got[7][1:] == (None, "allow") and got[8][1] == "org/"


def test_unwanted_sites_that_no_example_names(spark):
    """Made-up site names; none of them is in the table that teaches the model."""
    unwanted = ["casino-win", "free-bets", "cheap-pills", "adult-x", "ads-track", "spam-farm"]
    usual = ["harbour-news", "thewinter", "maple-street", "reading-room", "toring", "anthel"]
    examples = urls.labelled_urls(spark)
    assert not [r for r in examples.collect() if any(n in r["url"] for n in unwanted + usual)]
    pages = spark.createDataFrame([(n, f"http://{sub}{n}.example.net/{path}") for n in unwanted + usual for sub in ("", "www.", "blog.") for path in ("en/12", "fr/3.html")],
                                  "name string, url string")
    got = urls.judge_urls(pages, urls.fit_url_model(examples), {}).toPandas()
    right = (got["verdict"] == "block") == got["name"].isin(unwanted)
    assert right.mean() >= 0.9


def test_page_text_leaves_boilerplate_out(spark):
    html = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp;  B</h1>"
            "<p><b>First{n}.<br>line<p>Second <a href='x'>link</a> here</p><div class='comments'>me too</div></article>"
            "<div>Same on all pages</div><footer>&copy;</footer>")
    plain = "<body><div><a href=/>Menu</a></div><div><p>Body {n}</p><p>more {n}</p></div><div><p>We use crumbs</p></div></body>"
    rows = [(i, f"http://a.test/{i}", html.replace("{n}", str(i))) for i in range(3)]
    rows += [(10 + i, f"http://b.test/{i}", plain.replace("{n}", str(i))) for i in range(4)] + [(20, None, None), (21, "x", "<p")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[1] == "A & B\nFirst1. line\nSecond link here"
    assert "Menu" not in got[12] and got[12].startswith("Body 2\nmore 2")
    assert got[20] == "" and got[21] == ""


def test_model_beats_word_counts_on_held_out_texts(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(w for _ in range(20) for w in rnd.choice([("red", "apples"), ("blue", "skies"), ("tall", "trees")])), i % 4 != 0)
            for i in range(120)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id int, text string, train boolean")).where("doc_id % 4 = 0")
    assert scored.where("score > base_score AND n_tokens = 41 AND n_known = 41").count() == 30


def test_model_knows_which_word_of_a_class_follows_another(spark):
    # Made-up texts. All animals end alike, so they are one class, and each is as frequent as the others.
    rnd = random.Random(5)
    pairs = [("one", "redcat"), ("two", "bigcat"), ("six", "tomcat")]
    rows = [(i, " ".join(w for _ in range(20) for w in rnd.choice(pairs)), True) for i in range(120)]
    fitting, swapped = " ".join(f"{a} {b}" for a, b in pairs * 7), " ".join(f"{a} {pairs[i % 3 - 1][1]}" for i, (a, _) in enumerate(pairs * 7))
    rows += [(1000, fitting, False), (1001, swapped, False)]
    got = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id int, text string, train boolean")).collect()}
    assert abs(got[1000]["base_score"] - got[1001]["base_score"]) < 1e-6
    assert got[1000]["score"] > got[1001]["score"] + 21


def test_word_probabilities_of_a_class_add_up_to_one():
    rnd = np.random.default_rng(1)
    keys, counts = rnd.integers(-(2**63), 2**63, 500), np.sort(rnd.integers(1, 1000, 500))[::-1]
    words = language_model.FrequentWords.number(keys, counts, np.zeros(500, np.int64))
    found, _, slots = words.find(keys.view(np.uint64))
    assert (found == counts).all() and (slots[:language_model.OWN_SLOTS] == np.arange(language_model.OWN_SLOTS)).all()
    prior = np.zeros((language_model.CLASSES, language_model.SLOTS))
    np.add.at(prior[0], slots, counts + 0.5)
    weights = rnd.normal(size=(language_model.WORD_WEIGHTS, language_model.SLOTS))
    history = np.array([5 * language_model.CODES + 7])
    single = (counts + 0.5) * np.exp(weights[language_model.word_features(history)[0]].sum(axis=0)[slots])
    assert np.isclose(single.sum(), language_model.word_masses(weights, history, prior).sum())


def test_odd_and_empty_tables(spark, odd_docs, tokenizer_dir):
    spec_file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert text_links.link_documents(docs).count() == n
        assert fingerprints.compare_versions(docs).count() == n
        assert repeated_lines.remove_repeated_lines(docs).count() == n
        assert languages.identify(docs, languages.fit_filters(docs)).count() == n
        assert language_model.score_texts(docs.withColumn("train", F.lit(True))).count() == n
        assert packing.pack_documents(docs, spec_file).select("doc_id").count() >= n
