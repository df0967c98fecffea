import random

import numpy as np
import pandas as pd
import pytest

from ratecraft.operators.components import component_labels
from ratecraft.plans.superpolicy import policies_of, run_refresh_job

ROWS = "vin_date string, policyid bigint, vin string"


@pytest.mark.parametrize("seed", [1, 2])
def test_refreshed_superpolicies_equal_a_full_run(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"v{v}_{t}", p, f"v{v}") for t, (v, p) in enumerate((rnd.randrange(80), rnd.randrange(90)) for _ in range(130))]
    rows += rows[:5]
    seen, arrived = spark.createDataFrame(rows[:85], ROWS), spark.createDataFrame(rows[85:], ROWS)
    known = policies_of(seen)
    splits = known.selectExpr("superpolicy_id", "if(superpolicy_id % 2 = 0, 'a', 'b') AS split").distinct()
    run = run_refresh_job(known, seen, arrived, splits)
    before = {r["policyid"]: r["superpolicy_id"] for r in known.collect()}
    after = {r["policyid"]: r["superpolicy_id"] for r in component_labels(seen.unionByName(arrived)).collect()}
    keys = {k: after[p] for k, p, _ in rows}
    assert {r["vin_date"]: r["superpolicy_id"] for r in spark.read.parquet(run.links_path).collect()} == keys
    report = {r["old_superpolicy_id"]: r for r in spark.read.parquet(run.report_path).collect()}
    assert set(report) == set(before.values()) and any(r["split_conflict"] for r in report.values())
    for old, r in report.items():
        together = {o for o in report if after[o] == after[old]}
        assert (r["superpolicy_id"], r["n_merged"]) == (after[old], len(together))
        assert r["split_conflict"] == (len({o % 2 for o in together}) > 1)
        assert r["records"] == len({k for k, p, _ in rows[:85] if before[p] == old})
    mixed = {r["superpolicy_id"] for r in report.values() if r["split_conflict"]}
    assert run.conflicts == {"superpolicies": len(mixed), "records": sum(s in mixed for s in keys.values())}
