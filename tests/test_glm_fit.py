import numpy as np
import pytest
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from ratecraft.operators.glm_fit import fit_segments
from ratecraft.plans import listings
from ratecraft.plans.listings_sql import DEFAULTS_REFRESH
from tests.reference import assert_same


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up listings of two segments whose depreciation follows a known model, one of them with a null make."""
    rng = np.random.default_rng(3)
    out = []
    for i in range(1200):
        seg, odo, age = ["Compact (SUV)", "Pickup"][i % 2], float(5000 * rng.integers(0, 41)), int(rng.integers(0, 20))
        state, make = ["TX", "CA", "NY"][rng.integers(0, 3)], [None, "A_B", "C"][rng.integers(0, 3)]
        mean = np.exp(-0.1 - odo * 2e-6 - 0.05 * age + 0.2 * (state == "CA") - 0.1 * (make == "C"))
        out.append((seg, float(mean * rng.gamma(20, 1 / 20)), odo, float(rng.integers(0, 101)), age, state, make, int(rng.integers(1, 5))))
    return spark.createDataFrame(out, "seg string, dep_factor double, ODOMETER_BAND double, geo_pop_density_ntile double, "
                                      "CALC_VEH_AGE int, STATE string, MAKE_NORM string, REC_CNT int")


def test_all_segments_at_once_equal_single_fits(rows):
    models, terms = fit_segments(rows, "seg")
    got = {r["model_key"]: r for r in models.collect()}
    assert set(got) == {"Compact_SUV_GLM", "Pickup_GLM"}
    for segment, key in (("Compact (SUV)", "Compact_SUV_GLM"), ("Pickup", "Pickup_GLM")):
        own = rows.where(F.col("seg") == segment).fillna("none")
        x = RFormula(formula="dep_factor ~ ODOMETER_BAND + geo_pop_density_ntile + CALC_VEH_AGE + STATE + MAKE_NORM").fit(own).transform(own)
        one = GeneralizedLinearRegression(family="gamma", link="log", weightCol="REC_CNT", labelCol="dep_factor", tol=1e-10, maxIter=100).fit(x)
        # A null make has no indicator, so the base make shares its level; the single fit has one term more.
        assert one.summary.deviance <= got[key]["deviance"] * (1 + 1e-9) and got[key]["n_obs"] == 600
        full = rows.where((F.col("seg") == segment) & F.col("MAKE_NORM").isNotNull())
        ours, _ = fit_segments(full, "seg")
        x = RFormula(formula="dep_factor ~ ODOMETER_BAND + geo_pop_density_ntile + CALC_VEH_AGE + STATE + MAKE_NORM").fit(full).transform(full)
        one = GeneralizedLinearRegression(family="gamma", link="log", weightCol="REC_CNT", labelCol="dep_factor", tol=1e-10, maxIter=100).fit(x)
        model = ours.first()
        assert model["deviance"] == pytest.approx(one.summary.deviance, rel=1e-6)
        assert model["aic"] == pytest.approx(one.summary.aic, rel=1e-4)
    assert terms.where("term = 'Intercept'").count() == 2


def test_refit_is_no_worse_than_the_shipped_models(spark, data_root):
    run = listings.run_glm_refit(spark, f"{data_root}/sf0.01")
    rows = spark.read.parquet(run.report_path).collect()
    assert len(rows) > 5
    for r in rows:
        assert r["mean_refit"] == pytest.approx(r["mean_actual"], rel=1e-9)
        assert r["deviance_shipped"] is None or r["deviance_refit"] <= r["deviance_shipped"] * (1 + 1e-9)
    assert {"model_key", "term", "shipped", "refit"} == set(spark.read.parquet(run.terms_path).columns)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_refreshed_defaults_equal_reference_sql(spark, data_root, tables):
    assert_same(listings.defaults_refresh_job(spark, f"{data_root}/{tables}"), DEFAULTS_REFRESH, f"{data_root}/{tables}")


def test_refreshed_lookups_have_the_shipped_layout(spark, data_root):
    out = listings.run_defaults_refresh(spark, f"{data_root}/sf0.001")
    for name in ("odometer_defaults", "state_defaults"):
        assert spark.read.parquet(f"{out}/{name}.parquet").columns == spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").columns
