import hashlib
import random

import numpy as np

from ratecraft.llm.arrays import split_words
from ratecraft.llm.periodic_runs import find_runs, mark_runs, run_report


def all_runs(words, least=6, periods=4):
    """Every maximal stretch, tried for every period; one whose smallest period is shorter doesn't count."""
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end - i + q >= max(least, periods * q):
                own = words[i : end + q]
                if not any(own[p:] == own[:-p] for p in range(1, q)):
                    found.append((i, end - i + q, q))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rnd, some = random.Random(6), 0
    for _ in range(1500):
        words = []
        while len(words) < rnd.randint(0, 90):
            unit = rnd.choices(range(rnd.randint(1, 4)), k=rnd.randint(1, 9))
            words += (unit * 12)[: rnd.randint(1, 60)]
        want = all_runs(words)
        some += len(want)
        assert find_runs(np.array(words, np.int64)) == want
    assert some > 1000


def test_a_long_run_is_found_in_a_very_long_text():
    words = np.append(np.arange(50_000), np.tile(np.arange(7_000), 5))
    assert find_runs(words) == [(50_000, 35_000, 7_000)]


def test_marked_texts(spark):
    rows = [(1, "go to to to to to to end"), (2, None), (3, " \n"), (4, "a b\tc A B C"), (5, "x" * 20_000 + " y" * 9), (1, "go to to to to to to end"), (None, "é é é é é é")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS runs", "2 AS id", "3 AS collapsed")
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in mark_runs(docs).collect()]
    assert got[0] == got[5] == (1, 8, [(1, 6, 1)], "go to end")
    assert got[1][1:] == got[2][1:] == (0, [], "") and got[3][2:] == ([], "a b c A B C")
    assert got[4][2:] == ([(1, 9, 1)], "x" * 20_000 + " y") and got[6] == (None, 6, [(0, 6, 1)], "é")
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert (report[1]["start"], report[1]["length"], report[1]["period"], report[1]["exponent_milli"]) == (1, 6, 1, 6000)
    assert report[1]["runs_sha256"] == hashlib.sha256(b"1,6,1\n").hexdigest()
    assert report[2]["start"] is None and report[2]["runs_sha256"] == report[2]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert mark_runs(docs.limit(0)).count() == 0


def test_words_keep_their_case():
    import pyarrow as pa

    offsets, codes, words = split_words(pa.array(["A a", "B"]), lower=False)
    assert [words[c].as_py() for c in codes] == ["A", "a", "B"]
