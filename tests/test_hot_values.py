import numpy as np

from ratecraft.operators import folds as fo
from ratecraft.operators import profile
from ratecraft.operators.encode import apply_long, fit
from ratecraft.operators.ordering import running_sum


def test_exact_quantiles_with_one_common_value(spark, monkeypatch):
    ranked = []

    def counted(df, *args):
        ranked.append(df.count())
        return running_sum(df, *args)

    monkeypatch.setattr(profile, "running_sum", counted)
    rng = np.random.default_rng(1)
    values = {"a": [0.0] * 990 + rng.normal(size=11).tolist(), "b": rng.integers(0, 4, 50).astype(float).tolist(), "c": [2.5]}
    rows = [(g, x) for g, xs in values.items() for x in xs] + [("a", None), ("d", None)]
    probs = [0.0, 0.001, 0.25, 0.5, 0.995, 0.9999, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in profile.exact_quantiles(
        spark.createDataFrame(rows, "g string, x double"), "g", "x", probs).collect()}
    want = {(g, p): float(np.quantile(xs, p)) for g, xs in values.items() for p in probs}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert ranked == [12 + 4 + 1]  # the common value is ranked as one row


def test_seed_batches_score_like_a_single_batch(spark):
    rows = [(i, *[float((i * k) % 7 + 1) for k in range(1, 11)]) for i in range(40)]
    names = [f"{m}_{c}" for c in fo.ANALYSIS_COVERAGES for m in ("ee", "inc")]
    totals = spark.createDataFrame([r[: 1 + len(names)] for r in rows], ["g", *names])
    overall = {c: (1.0, 0.2) for c in fo.ANALYSIS_COVERAGES}
    whole, parts = (sorted(map(tuple, fo.seed_search(totals, "g", overall, [1, 2, 3, 4, 5], k=4, batch=b).collect())) for b in (5, 2))
    assert len(whole) == 5 and np.allclose(whole, parts)


def test_null_and_its_text_share_a_level(spark):
    df = spark.createDataFrame([("a", "nan"), ("b", None), ("c", "x")], "vin_date string, s string")
    spec = fit(df, "ordinal", "vin_date", [])
    assert spec.feature_names() == ["s__nan", "s__x"]
    got = {(r["vin_date"], r["feature"]): r["value"] for r in apply_long(df, spec).collect()}
    assert [got[k, "s__nan"] for k in "abc"] == [1.0, 1.0, 0.0]
