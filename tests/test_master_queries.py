import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import master_queries as mq
from ratecraft.plans import master_sql
from tests.reference import assert_same

CASES = [
    (mq.numeric_text_features, master_sql.NUMERIC_TEXT_FEATURES),
    (mq.record_key_audit, master_sql.RECORD_KEY_AUDIT),
    (mq.one_way_relativities, master_sql.ONE_WAY_RELATIVITIES),
    (mq.loss_development_job, master_sql.LOSS_DEVELOPMENT),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_equals_reference_sql(spark, data_root, query, sql, tables):
    assert_same(query(spark, f"{data_root}/{tables}"), sql, f"{data_root}/{tables}")


def test_only_plain_numbers_are_read(spark):
    texts = {" 41": 41.0, "29.0": 29.0, "+.5": 0.5, "-7.": -7.0, "1e3": 1000.0, "2E-1 \t": 0.2, "": None, " ": None, "N/A": None, "unknown": None,
             "nan": None, "inf": None, "41d": None, "1,000": None, "1 000": None, "1.2.3": None, ".": None, "e5": None, "٤١": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", mq.number_in("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_unreadable_texts_are_counted(spark, data_root):
    _, rejected = mq.run_numeric_texts(spark, f"{data_root}/sf0.001")
    found = {(r["column"], r["text"]): r["rows"] for r in spark.read.parquet(rejected).collect()}
    assert ("prior_carrier_years_raw", "unknown") in found and min(found.values()) > 0


def test_key_problems_and_their_counts(spark, data_root):
    """Made-up keys: one right, one per kind of contradiction."""
    day = dt.date(2020, 1, 2)
    rows = [("A_20200102", "A", day, 1), ("A_20200102", "A", day, 1), ("B_20200102", "X", day, 1), ("C_20200103", "C", day, 1), ("D", "D", day, 1),
            ("E_20200102", "E", day, 1), ("E_20200102", "E", day, 2), ("F_20200102_", "F", day, 1)]
    got = {tuple(r) for r in mq.key_problems(spark.createDataFrame(rows, "vin_date string, vin string, eff_date date, policyid bigint")).collect()}
    assert got == {("B_20200102", "vin", 1, 1), ("C_20200103", "date", 1, 1), ("D", "date", 1, 1), ("E_20200102", "policies", 2, 2), ("F_20200102_", "date", 1, 1)}
    _, counts = mq.run_key_audit(spark, f"{data_root}/sf0.001")
    assert {r["problem"] for r in spark.read.parquet(counts).collect()} == set(mq.KEY_PROBLEMS)


def test_relativities_of_a_feature_share_their_totals(spark, data_root):
    rows = mq.one_way_relativities(spark, f"{data_root}/sf0.001").groupBy("feature", "coverage").agg(F.sum("records").alias("n"), F.round(F.sum("ee"), 6).alias("ee"))
    assert rows.groupBy("coverage").agg(F.count_distinct("n", "ee").alias("d")).where("d != 1").count() == 0
