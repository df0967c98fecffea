from pyspark.sql import functions as F

from ratecraft.functions.columns import latest_title_state, odometer_band, round_half_even, segment_key


def test_segment_key_rule(spark):
    df = spark.createDataFrame([("Basic Economy (Car)",), (None,), ("Full Size (Pickup)",)], "s string")
    got = [r[0] for r in df.select(segment_key("s")).collect()]
    assert got == ["Basic_Economy_Car_GLM", None, "Full_Size_Pickup_GLM"]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    vals = [i / 1000 for i in range(0, 1001)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


def test_odometer_band_and_title_state(spark):
    # Made-up listing fields for the test, including missing markers.
    df = spark.createDataFrame(
        [(4999.0, ".", "ca | nv", "TX"), (200001.0, None, None, "NY"), (None, " WA|OR", ".", None)],
        "odo double, fifth string, fourth string, first string")
    rows = df.select(odometer_band("odo").alias("b"), latest_title_state(["fifth", "fourth", "first"]).alias("s")).collect()
    assert [r["b"] for r in rows] == [5000.0, 200000.0, None]
    assert [r["s"] for r in rows] == ["ca", "NY", "WA"]
