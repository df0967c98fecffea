from ratecraft.operators import profile as pr


def made_up_rows(spark):
    rows = [("a", 1, 1.5, "x", 7), ("a", 1, float("nan"), None, 7), ("b", 2, None, "x", None), ("b", None, -0.0, "1", 2**60 + 1), ("b", 2, 0.0, "1", 2**60)]
    return spark.createDataFrame(rows, "part string, i int, d double, s string, l bigint")


def test_numbers_are_counted_before_they_become_text(spark):
    found = pr.tally(made_up_rows(spark), ["i", "d", "s", "l"])
    assert {(r["column"], r["value"]): r["n"] for r in found.collect()} == {
        ("i", "1"): 2, ("i", "2"): 2, ("i", None): 1, ("d", "1.5"): 1, ("d", None): 2, ("d", "0.0"): 2,
        ("s", "x"): 2, ("s", "1"): 2, ("s", None): 1, ("l", "7"): 2, ("l", None): 1, ("l", str(2**60)): 1, ("l", str(2**60 + 1)): 1}
    assert found.count() == 13


def test_column_classes_read_only_text_columns_as_text(spark, monkeypatch):
    read, long_values = [], pr.long_values
    monkeypatch.setattr(pr, "long_values", lambda *args: read.append(args[1]) or long_values(*args))
    found = {r["column"]: (r["non_null"], r["n_distinct"]) for r in pr.classify_columns(made_up_rows(spark)).collect()}
    assert found == {"part": (5, 2), "i": (4, 2), "d": (3, 2), "s": (4, 2), "l": (4, 3)} and read == [["part", "s"]]


def test_quality_by_part_reads_only_text_columns_as_text(spark, monkeypatch):
    read, long_values = [], pr.long_values
    monkeypatch.setattr(pr, "long_values", lambda *args: read.append(args[1]) or long_values(*args))
    found = {(r["part"], r["column"]): r["unique_values"] for r in pr.quality_report(made_up_rows(spark), by="part").collect()}
    assert found == {("a", "i"): 1, ("a", "d"): 2, ("a", "s"): 2, ("a", "l"): 1, ("b", "i"): 2, ("b", "d"): 2, ("b", "s"): 2, ("b", "l"): 3}
    assert read == [["s"]]
