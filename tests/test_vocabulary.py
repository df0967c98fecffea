from ratecraft.operators.encode import EncodingSpec, apply_long, feature_values, fit, with_level_numbers


def test_a_column_of_any_width_is_numbered_by_its_sorted_values(spark):
    # Made-up rows: 120,000 distinct codes and one code that a third of all rows share.
    n = 120_000
    rows = spark.range(n * 3 // 2).selectExpr(
        "concat('k', id) AS vin_date", f"CASE WHEN id < {n} THEN lpad(id, 7, '0') ELSE '0000005' END AS code", "'x' AS other")
    spec = fit(rows, "actuarial", "vin_date", [], {"code": "not_specified", "other": "ordered", "absent": "ohe"})
    spec = EncodingSpec.from_json(spec.to_json())
    assert len(spec.to_json()) < 1000  # the values are not part of the rules
    got = apply_long(rows.where("vin_date != 'k0'"), spec).where("feature = 'code'")
    wrong = got.join(rows, "vin_date").where("value IS NULL OR value != CAST(code AS double)")
    assert got.count() == n * 3 // 2 - 1 and wrong.count() == 0


def test_null_and_unseen_values_have_no_number(spark):
    train = spark.createDataFrame([("a", "b", "q"), ("b", None, "p"), ("c", "a", None)], "vin_date string, s string, t string")
    spec = fit(train, "actuarial", "vin_date", [], {"s": "ordered", "t": "ordered"})
    rows = spark.createDataFrame([("d", "b", "p"), ("e", None, "zz"), ("f", "a", "q")], train.schema)
    got = with_level_numbers(rows, spec).select("vin_date", *feature_values(with_level_numbers(rows, spec), spec)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {"d": (1.0, 0.0), "e": (-1.0, -1.0), "f": (0.0, 1.0)}


def test_wide_one_hot_columns_are_left_out(spark):
    train = spark.range(101).selectExpr("concat('k', id) AS vin_date", "concat('v', id) AS wide", "concat('v', id % 100) AS narrow")
    for name, strategies in (("ordinal", None), ("actuarial", {"wide": "ohe", "narrow": "group_ohe"})):
        names = fit(train, name, "vin_date", [], strategies).feature_names()
        assert len(names) == 100 and all(x.startswith("narrow__") for x in names)


def test_no_training_rows(spark):
    empty = spark.createDataFrame([], "vin_date string, s string, t string")
    spec = fit(empty, "actuarial", "vin_date", [], {"s": "ordered", "t": "ohe"})
    rows = spark.createDataFrame([("a", "x", "y")], empty.schema)
    assert [tuple(r) for r in apply_long(rows, spec).collect()] == [("a", "s", -1.0)]
