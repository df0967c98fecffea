import random

from pyspark.sql import functions as F

from ratecraft.operators import folds as fo
from ratecraft.operators.components import superpolicies
from ratecraft.operators.encode import EncodingSpec, apply_long, fit
from ratecraft.operators.impute import density_percentile
from ratecraft.operators.ordering import running_sum


def test_density_percentile_hand_case(spark):
    zips = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)], "zip bigint, geo_pop_density double")
    recs = spark.createDataFrame([(1,), (3,), (3,)] + [(4,)] * 5 + [(None,)], "zip bigint")
    got = {r["zip"]: r["geo_pop_density_ntile"] for r in density_percentile(zips, recs).collect()}
    assert got == {1: 12.0, 2: 12.0, 3: 38.0, 4: 100.0}


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, v in edges:
        a, b = find(("p", p)), find(("v", v))
        if a != b:
            parent[a] = b
    return find


def test_superpolicies_equal_union_find_on_long_chain(spark):
    # A chain of 40 policies linked by shared vehicles, a star, singletons, a repeated row and NULL keys.
    rows = []
    for i in range(40):
        rows.append((f"c{i}", 1000 + i, f"V{i}"))
        rows.append((f"d{i}", 1000 + i + 1, f"V{i}"))
    rows += [(f"s{i}", 5000, f"S{i}") for i in range(30)] + [("s_extra", 5001, "S3"), ("s_extra", 5001, "S3")]
    rows += [("lone", 7000, "L1"), ("nullvin", 7001, None), ("nullpol", None, "L1")]
    df = spark.createDataFrame(rows, "vin_date string, policyid bigint, vin string")
    got = {r[0]: r[1] for r in superpolicies(df).collect()}
    find = _union_find([(p, v) for _, p, v in rows if p is not None and v is not None])
    comp_min = {}
    for _, p, v in rows:
        if p is not None:
            r = find(("p", p))
            comp_min[r] = min(comp_min.get(r, p), p)
    for key, p, v in rows:
        if p is not None:
            assert got[key] == comp_min[find(("p", p))]
    assert got["d39"] == 1000 and got["s_extra"] == 5000 and got["nullvin"] == 7001


def test_assign_folds_sizes(spark):
    g = spark.createDataFrame([(i,) for i in range(23)], "g bigint")
    sizes = sorted(r["count"] for r in fo.assign_folds(g, "g", seed=7, k=5).groupBy("fold").count().collect())
    assert sizes == [4, 4, 4, 4, 7]
    small = spark.createDataFrame([(i,) for i in range(3)], "g bigint")
    assert {r["fold"] for r in fo.assign_folds(small, "g", seed=7, k=5).collect()} == {5}
    again = {r["g"]: r["fold"] for r in fo.assign_folds(g.repartition(3), "g", seed=7, k=5).collect()}
    first = {r["g"]: r["fold"] for r in fo.assign_folds(g, "g", seed=7, k=5).collect()}
    assert again == first


def test_fold_objective_hand_case(spark):
    recs = spark.createDataFrame([(1, 1.0, 10.0), (2, 3.0, 10.0)], "fold int, ee_bi_imps double, incurred_raw_bi_imps double")
    overall = {"bi": (5.0, 1.0)}
    sums = recs.groupBy("fold").agg(F.sum("ee_bi_imps").alias("ee_bi"), F.sum("incurred_raw_bi_imps").alias("inc_bi"))
    got = {r["fold"]: r["objective"] for r in fo.fold_objectives(None, sums, "fold", overall, 2, coverages=("bi",)).collect()}
    assert abs(got[1] - 5.0) < 1e-9 and abs(got[2] - 5.0 / 3.0) < 1e-9


def test_running_sum_matches_python(spark):
    random.seed(3)
    rows = [(i, float(random.randint(0, 5)), float(random.random())) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, p double, w double")
    got = {r["k"]: r["c"] for r in running_sum(df, ["p", "k"], "w", "c").collect()}
    acc, want = 0.0, {}
    for k, p, w in sorted(rows, key=lambda r: (r[1], r[0])):
        acc += w
        want[k] = acc
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_custom_encoding_maps_levels(spark):
    # Nine made-up rows: two 0-5 level columns, one ordinary number, a null level.
    rows = [(f"k{i}", i % 6, [0, 1, 2, 3, 4, 5, None, 2, 3][i], 10.0 * (i + 1)) for i in range(9)]
    df = spark.createDataFrame(rows, "vin_date string, a int, b int, other double")
    spec = fit(df, "custom", "vin_date", [])
    out = {(r["vin_date"], r["feature"]): r["value"] for r in apply_long(df, spec).collect()}
    assert [out[(f"k{i}", "a")] for i in range(6)] == [0.0, 0.0, 0.0, 1.0, 0.0, 1.0]
    assert out[("k6", "b")] is None
    assert out[("k3", "other")] == 40.0
    assert EncodingSpec.from_json(spec.to_json()).feature_names() == spec.feature_names()


def test_align_fills_absent_features_and_nulls(spark):
    from ratecraft.operators.encode import align_long

    # Made-up training rows: one number and one category with a null level.
    train = spark.createDataFrame([("a", 1.0, "x"), ("b", None, None), ("c", 3.0, "y")], "vin_date string, n double, s string")
    spec = fit(train, "ordinal", "vin_date", [])
    assert spec.feature_names() == ["n", "s__nan", "s__x", "s__y"]
    # Scoring rows lack column s entirely and hold a NULL number and an unseen row.
    score = spark.createDataFrame([("d", None), ("e", 5.0)], "vin_date string, n double")
    got = {(r.vin_date, r.feature): (r.position, r.value) for r in align_long(score, spec).collect()}
    assert got[("d", "n")] == (1, -1.0)
    assert got[("e", "n")] == (1, 5.0)
    assert got[("d", "s__x")] == (3, 0.0) and got[("e", "s__nan")] == (2, 0.0)
    assert len(got) == 8


def test_running_sum_across_many_key_ranges(spark, monkeypatch):
    import ratecraft.operators.ordering as ordering

    monkeypatch.setattr(ordering, "MIN_ROWS_TO_SPLIT", 10)
    monkeypatch.setattr(ordering, "TARGET_ROWS_PER_RANGE", 50)
    random.seed(5)
    # Ties on the first key, NULL first keys and a string second key.
    rows = [(random.choice([None, 1.0, 2.0, 2.0, 3.5]), f"k{i:04d}", float(random.randint(1, 9))) for i in range(700)]
    df = spark.createDataFrame(rows, "p double, k string, w double")
    ranged = ordering.with_key_ranges(df, ["p", "k"])
    assert ranged.select("_range").distinct().count() > 4
    got = {r["k"]: r["c"] for r in running_sum(df, ["p", "k"], "w", "c").collect()}
    acc, want = 0.0, {}
    for p, k, w in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0.0, r[1])):
        acc += w
        want[k] = acc
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_split_by_draw_shares_and_layout_independence(spark):
    from ratecraft.plans.listings import split_by_draw

    df = spark.createDataFrame([(i,) for i in range(1, 1001)], "listing_id bigint")
    first = {r["listing_id"]: r["split"] for r in split_by_draw(df, "listing_id", 7).collect()}
    again = {r["listing_id"]: r["split"] for r in split_by_draw(df.repartition(5), "listing_id", 7).collect()}
    assert first == again
    # Shares may differ from 40/30/30 by the spread of independent draws.
    for name, share in (("train", 0.4), ("validation", 0.3), ("test", 0.3)):
        assert abs(sum(v == name for v in first.values()) / 1000 - share) <= 2.5 / 1000**0.5
    fewer = split_by_draw(df.where("listing_id % 5 > 0"), "listing_id", 7).collect()
    assert len(fewer) == 800 and all(first[r["listing_id"]] == r["split"] for r in fewer)
    other = {r["listing_id"]: r["split"] for r in split_by_draw(df, "listing_id", 8).collect()}
    assert other != first


def test_unknown_link_fails_even_without_terms(spark):
    import pytest

    from ratecraft.operators.glm import model_terms

    models = spark.createDataFrame([("a", "probit", 1.0, 0.5)], "model_key string, link string, rebase_factor double, intercept double")
    terms = spark.createDataFrame([], "model_key string, term string, estimate double")
    with pytest.raises(ValueError, match="probit"):
        model_terms(models, terms)


def test_absent_feature_has_nothing_but_its_name_in_the_catalogue(spark, data_root):
    from ratecraft.plans.encoding_queries import level_catalog

    absent = [r for r in level_catalog(spark, f"{data_root}/sf0.001").collect() if not r["present"]]
    assert absent
    assert all(v is None for r in absent for k, v in r.asDict().items() if k not in ("feature", "present"))
