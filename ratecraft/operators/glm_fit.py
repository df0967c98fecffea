"""Fitting the per-segment depreciation GLMs, all segments at once.

Each segment gets a weighted Gamma GLM with log link. Listings with equal regressors are added up first. Every step of
the fit is one job: tasks add up each segment's part of the score equations, the parts of a segment are summed on the
cluster, and a few numbers per segment reach the driver, which solves for the next coefficients. With a Gamma family and
log link the information matrix does not depend on the coefficients, so it is summed only once.

Indicator levels are the observed states and makes of the segment, with the most frequent one as the base.
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import segment_key
from ratecraft.sources.tables import materialize

# (column, term, unit): numeric regressors are fitted in these units, which keeps the equations well scaled.
NUMERIC = [("ODOMETER_BAND", "ODOMETER", 100_000.0), ("geo_pop_density_ntile", "geo_pop_density_ntile", 100.0), ("CALC_VEH_AGE", "CALC_VEH_AGE", 10.0)]
INDICATORS = [("STATE", "STATE"), ("MAKE_NORM", "MAKE")]
MAX_TERMS = 2_000  # of one model: the information matrix has the square of that
MAX_STEPS = 60
TOLERANCE = 1e-10  # relative change of the deviance that ends the fit


@dataclass
class SegmentFit:
    """One segment's model on its way: ``best`` are the coefficients with the lowest deviance so far."""

    names: list[str]
    levels: list[dict[str, int]]  # per indicator: value to coefficient
    best: np.ndarray
    trial: np.ndarray
    information: np.ndarray | None = None
    deviance: float = math.inf
    sums: np.ndarray | None = None
    done: bool = False
    constant: dict = field(default_factory=dict)


def regressor_cells(rows: DataFrame, segment: str, target: str, weight: str) -> DataFrame:
    """Complete rows added up by segment and regressors: their number and sums of w, w * y and w * ln y."""
    w, y = F.col(weight).cast("double"), F.col(target)
    used = rows.dropna(subset=[segment, target, weight, *[c for c, _, _ in NUMERIC]])
    cells = used.groupBy(F.col(segment).alias("segment"), *[F.col(c).cast("double").alias(c) for c, _, _ in NUMERIC], *[c for c, _ in INDICATORS])
    return cells.agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("w"), F.sum(w * y).alias("wy"), F.sum(w * F.log(y)).alias("wlny"))


def _start(cells: DataFrame) -> dict[str, SegmentFit]:
    """Terms and first coefficients per segment; the levels of a model are bounded and fetched."""
    fits = {}
    for r in cells.groupBy("segment").agg(F.sum("n"), F.sum("w"), F.sum("wy"), F.sum("wlny")).collect():
        names = ["Intercept", *[t for _, t, _ in NUMERIC]]
        fits[r[0]] = SegmentFit(names, [], np.zeros(0), np.zeros(0), constant={"n": r[1], "w": r[2], "wy": r[3], "wlny": r[4]})
    for column, prefix in INDICATORS:
        counts: dict[str, list] = {}
        sizes = cells.where(F.col(column).isNotNull()).groupBy("segment", column).agg(F.sum("n").alias("n"))
        widest = sizes.groupBy("segment").count().agg(F.max("count")).first()[0] or 0
        if widest > MAX_TERMS:
            raise ValueError(f"{column} has {widest} values in one segment, too many for indicators")
        for r in sizes.collect():
            counts.setdefault(r["segment"], []).append((-r["n"], r[column]))
        for segment, fit in fits.items():
            levels = sorted(v for _, v in sorted(counts.get(segment, []))[1:])
            fit.levels.append({v: len(fit.names) + i for i, v in enumerate(levels)})
            fit.names += [f"{prefix}_{v}[T.True]" for v in levels]
    for fit in fits.values():
        fit.best, c = np.zeros(len(fit.names)), fit.constant
        fit.best[0] = math.log(c["wy"] / c["w"]) if c["w"] else 0.0
        fit.trial = fit.best
        fit.done = not c["w"]
    return fits


def _equations(fits: dict[str, SegmentFit], with_information: bool):
    """Per task and segment: sums of w * mu, w * y / mu and w * ln mu, the score, and the information matrix if asked."""
    plan = {s: (f.trial, f.levels) for s, f in fits.items() if not f.done}

    def run(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pandas()
            for segment, own in rows.groupby("segment", sort=True):
                if segment not in plan:
                    continue
                beta, levels = plan[segment]
                x = np.zeros((len(own), len(beta)))
                x[:, 0] = 1.0
                for i, (column, _, unit) in enumerate(NUMERIC):
                    x[:, i + 1] = own[column].to_numpy() / unit
                for (column, _), codes in zip(INDICATORS, levels, strict=True):
                    at = own[column].map(codes).fillna(-1).to_numpy(np.int64)
                    hit = np.flatnonzero(at >= 0)
                    x[hit, at[hit]] = 1.0
                w, wy, eta = own["w"].to_numpy(), own["wy"].to_numpy(), np.clip(x @ beta, -500, 500)
                ratio = wy * np.exp(-eta)
                sums = [np.array([(w * np.exp(eta)).sum(), ratio.sum(), (w * eta).sum()]), x.T @ (ratio - w)]
                if with_information:
                    sums.append(((x * w[:, None]).T @ x).ravel())
                total[segment] = total.get(segment, 0.0) + np.concatenate(sums)
        yield pa.record_batch({"segment": pa.array(list(total), pa.string()), "sums": pa.array([v.tobytes() for v in total.values()], pa.binary())})
    return run


def _add_up(batches):
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for segment, sums in zip(*(batch.column(c).to_pylist() for c in ("segment", "sums")), strict=True):
            total[segment] = total.get(segment, 0.0) + np.frombuffer(sums)
    yield pa.record_batch({"segment": pa.array(list(total), pa.string()), "sums": pa.array([v.tobytes() for v in total.values()], pa.binary())})


def _step(fit: SegmentFit, sums: np.ndarray) -> None:
    """Take the trial coefficients if they lower the deviance, else go half the way back; then try the next ones."""
    p, c = len(fit.trial), fit.constant
    if len(sums) > 3 + p:
        fit.information = sums[3 + p :].reshape(p, p)
    deviance = 2 * (sums[1] - c["w"] - c["wlny"] + sums[2])
    if not deviance <= fit.deviance:
        fit.trial = (fit.trial + fit.best) / 2
        fit.done = bool(np.abs(fit.trial - fit.best).max() < 1e-12)
        return
    fit.done = fit.deviance - deviance <= TOLERANCE * (abs(deviance) + TOLERANCE)
    fit.best, fit.deviance, fit.sums = fit.trial, deviance, sums[:3]
    if not fit.done:
        fit.trial = fit.best + np.linalg.lstsq(fit.information, sums[3 : 3 + p], rcond=1e-12)[0]


def fit_all(rows: DataFrame, segment: str, target: str = "dep_factor", weight: str = "REC_CNT") -> dict[str, SegmentFit]:
    """The maximum-likelihood fit of every segment."""
    cells = materialize(regressor_cells(rows, segment, target, weight), rows.sparkSession, "regressor_cells")
    fits, shape = _start(cells), "segment string, sums binary"
    for step in range(MAX_STEPS):
        if all(f.done for f in fits.values()):
            return fits
        parts = cells.mapInArrow(_equations(fits, step == 0), shape).withColumn("part", F.spark_partition_id())
        for r in parts.repartition("segment").sortWithinPartitions("segment", "part").select("segment", "sums").mapInArrow(_add_up, shape).collect():
            _step(fits[r["segment"]], np.frombuffer(r["sums"]))
    raise RuntimeError(f"GLM fit did not converge in {MAX_STEPS} steps")


def _aic(fit: SegmentFit) -> float | None:
    """Twice the number of parameters less twice the log likelihood, with the dispersion set to deviance / weight."""
    c = fit.constant
    if fit.sums is None or fit.deviance <= 0:
        return None
    shape = c["w"] / fit.deviance
    likelihood = ((shape - 1) * c["wlny"] - shape * fit.sums[1] - shape * (fit.sums[2] - math.log(shape) * c["w"]) - math.lgamma(shape) * c["w"])
    return float(-2 * likelihood + 2 + 2 * len(fit.names))


def fit_segments(prepared: DataFrame, segment_col: str) -> tuple[DataFrame, DataFrame]:
    """(model table, term table) in the layout of the shipped GLM tables, one model per segment."""
    spark = prepared.sparkSession
    model_rows, term_rows = [], []
    today, units = datetime.date.today().isoformat(), np.array([1.0, *[u for _, _, u in NUMERIC]])
    fits = fit_all(prepared, segment_col)
    keys = spark.createDataFrame([(s,) for s in fits], "segment string").select("segment", segment_key("segment").alias("key")).collect()
    for segment, key in sorted(tuple(r) for r in keys):
        fit = fits[segment]
        estimates = fit.best.copy()
        estimates[: len(units)] /= units
        rebase = float(fit.constant["wy"] / fit.sums[0]) if fit.sums is not None and fit.sums[0] else 1.0
        formula = "dep_factor ~ " + " + ".join(n.replace("[T.True]", "") for n in fit.names[1:])
        deviance = float(fit.deviance) if fit.sums is not None else None
        model_rows.append((key, key[: -len("_GLM")].replace("_", " "), "Gamma", "log", formula, today, rebase, float(estimates[0]),
                           deviance, _aic(fit), fit.constant["n"]))
        term_rows += [(key, n, float(e)) for n, e in zip(fit.names, estimates, strict=True)]
    models = spark.createDataFrame(
        model_rows,
        "model_key string, model_name string, family string, link string, formula string, export_date string, "
        "rebase_factor double, intercept double, deviance double, aic double, n_obs bigint",
    )
    return models, spark.createDataFrame(term_rows, "model_key string, term string, estimate double")
