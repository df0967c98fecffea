"""Boosted Tweedie trees on small tables whose answer is known."""

import numpy as np
import pytest

FEATURES = ["noise", "signal", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    """Losses are ten times higher where the second feature is above 0.7."""
    rng = np.random.default_rng(5)
    x = rng.random((3000, 2))
    y = np.where(rng.random(3000) < 0.5, 0.0, np.where(x[:, 1] > 0.7, 1000.0, 100.0))
    data = [(f"k{i}", [float(a), float(b), 1.0], float(t), 1.0, i % 5) for i, ((a, b), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "key string, v array<double>, y double, w double, fold int").persist()


def test_zero_exposure_report(spark, data_root, tmp_path):
    from ratecraft.plans.profile_queries import drop_zero_exposure
    from ratecraft.sources.tables import current_master

    d = f"{data_root}/sf0.001"
    kept = drop_zero_exposure(spark, d, report_dir=f"{tmp_path}/report").count()
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report["rows"] == current_master(spark, d).count() == kept + report["dropped"]
