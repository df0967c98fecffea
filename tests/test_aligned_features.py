import io
from contextlib import redirect_stdout

from ratecraft.operators import encode as en


def test_every_row_gets_every_feature_without_a_lookup_per_cell(spark):
    train = spark.createDataFrame([("a", "CA", 1.0, 5.0), ("b", "NY", 2.0, 6.0), ("c", None, 3.0, 7.0)],
                                  "key string, state string, size double, gone double")
    spec = en.fit(train, "ordinal", "key", [])
    rows = spark.createDataFrame([("x", "NY", 9.0), ("y", "TX", None), ("z", None, 4.0)], "key string, state string, size double")
    aligned = en.align_long(rows, spec)
    names = ["gone", "size", "state__CA", "state__NY", "state__nan"]
    got = {(r["key"], r["position"]): (r["feature"], r["value"]) for r in aligned.collect()}
    values = {"x": [0.0, 9.0, 0.0, 1.0, 0.0], "y": [0.0, -1.0, 0.0, 0.0, 0.0], "z": [0.0, 4.0, 0.0, 0.0, 1.0]}
    assert got == {(k, i + 1): (n, v[i]) for k, v in values.items() for i, n in enumerate(names)}
    with redirect_stdout(io.StringIO()) as plan:
        aligned.explain()
    assert "map(" not in plan.getvalue() and "keys:" not in plan.getvalue()  # a map is searched from its start for each cell
