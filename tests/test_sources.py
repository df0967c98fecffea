import json
import tempfile

import pyarrow as pa
import pyarrow.feather as feather
import pytest
from pyspark.sql import functions as F

from ratecraft.operators.clean import coerce_numeric, downcast, filter_folds, project_rename
from ratecraft.sources.files import (
    Delivery,
    import_deliveries,
    manifest_columns,
    read_arrow_files,
    read_csv_table,
    read_glm_json,
    write_csv_report,
)


def test_csv_manifest_and_report_round_trip(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{work}/manifest.csv", "w") as fh:
        fh.write("# feature manifest made up for the test\ncolumn_name,READ_READY\nvc_doors_raw,YES\nzip,no\ncredit_tier, yes \n")
    assert manifest_columns(spark, f"{work}/manifest.csv") == ["vc_doors_raw", "credit_tier"]
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    write_csv_report(df, f"{work}/report")
    back = read_csv_table(spark, f"{work}/report", "k int, v string")
    assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)


def test_glm_json_models(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up segment model in the exported JSON layout.
    doc = {"model_name": "Test Car", "family": "Gamma", "link": "log", "formula": "y ~ ODOMETER",
           "export_date": "2026-01-01", "rebase_factor": 1.01, "intercept": 0.1,
           "coefficients": {"ODOMETER": -1e-6, "STATE_CA[T.True]": 0.02}, "deviance": 1.0, "aic": 2.0, "n_obs": 10}
    with open(f"{work}/Test_Car_GLM.json", "w") as fh:
        json.dump(doc, fh, indent=2)
    models, terms = read_glm_json(spark, f"{work}/*.json")
    assert [r.model_key for r in models.collect()] == ["Test_Car_GLM"]
    assert {(r.term, r.estimate) for r in terms.collect()} == {("ODOMETER", -1e-6), ("STATE_CA[T.True]", 0.02)}


def test_one_arrow_file_is_read_by_several_tasks(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pa.table({"vin": [f"V{i}" for i in range(1000)], "odo": [None, *map(float, range(999))], "extra": range(1000)})
    feather.write_feather(table, f"{work}/one file.feather", chunksize=100)
    df = read_arrow_files(spark, f"{work}/*.feather", "odo double, vin string")
    assert df.columns == ["odo", "vin"] and df.rdd.getNumPartitions() == 10
    assert sorted(r["vin"] for r in df.collect()) == sorted(table["vin"].to_pylist()) and df.where("odo IS NULL").count() == 1


def test_deliveries_in_mixed_formats(spark):
    """Made-up rows whose text would break a careless CSV reader."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [None, "", " blank ", 'say "hi"', "a,b", "back\\slash\\", "two\nlines", "crlf\r\nhere", "Zoë ☃", "NaN", "#1"]
    rows = spark.createDataFrame([(i, t, float("nan") if i == 2 else 0.1 + i) for i, t in enumerate(texts)], "id bigint, t string, x double")
    rows.write.parquet(f"{work}/p/nested/deep")
    rows.select("x", "t", "id").write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{work}/c")
    feather.write_feather(rows.toArrow(), f"{work}/f.feather")
    spark.createDataFrame([("junk",)], "value string").write.text(f"{work}/b")
    sent = [Delivery("p", "parquet", f"{work}/p"), Delivery("c", "csv", f"{work}/c"), Delivery("f", "feather", f"{work}/f.feather"),
            Delivery("b", "parquet", f"{work}/b"), Delivery("gone", "csv", f"{work}/gone")]
    schema = spark.createDataFrame([], "id bigint, t string, x double, later date").schema
    run = import_deliveries(spark, sent, schema, ["id", "t"])
    got = spark.read.parquet(run.path)
    for name in "pcf":
        own = {r["id"]: (r["t"], r["x"], r["later"]) for r in got.where(F.col("source") == name).collect()}
        assert own == {i: (t, None if i == 2 else 0.1 + i, None) for i, t in enumerate(texts)}
    report = {r["delivery"]: r for r in spark.read.parquet(run.report_path).collect()}
    assert {n: r["rows"] for n, r in report.items()} == {"p": 11, "c": 11, "f": 11, "b": None, "gone": None} and report["gone"]["skipped"]
    with pytest.raises(ValueError, match="delivery p"):
        import_deliveries(spark, sent, schema, ["later"])


def test_cleaning_helpers(spark):
    # Made-up rows with numbers held as text, including junk spellings.
    df = spark.createDataFrame([(1, " 41", 2.5, 7), (2, "N/A", None, 8), (3, "", 1.0, 9)], "fold int, age string, x double, n bigint")
    assert [r.age for r in coerce_numeric(df, ["age"]).orderBy("fold").collect()] == [41.0, None, None]
    assert dict(downcast(df).dtypes) == {"fold": "int", "age": "string", "x": "float", "n": "int"}
    assert project_rename(df, ["x", "fold"], {"x": "ODOMETER"}).columns == ["ODOMETER", "fold"]
    assert filter_folds(df, [1, 3]).count() == 2
    with pytest.raises(ValueError):
        filter_folds(df, [5])
    with pytest.raises(ValueError):
        project_rename(df, ["missing"], {})
