"""Plan shape: no products or nested loops, no Python in the plan, pruned scans."""

from pathlib import Path

import pytest

from anchorage.operators.blocks import summarize
from anchorage.plans.icu import blocks as B
from anchorage.plans.icu import jobs
from anchorage.plans.icu.data import IcuData
from anchorage.plans.icu.features import feature_blocks

JOBS = ["vital_sign_window_means", "sbt_history_features", "overlap_exposure_flags", "sofa_at_extubation",
        "nearest_height", "extubation_outcome_labels", "antibiotic_exposure_features", "lab_source_preference"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_product_nested_loop_or_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir):
    plan = _plan(jobs.chemistry_window_means(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "lab_results" in line and "FileScan" in line]
    assert scan, plan
    assert "panel" in scan[0] and "IsNotNull(charttime)" in scan[0]
    assert "wbc" not in scan[0] and "alt" not in scan[0]


def test_a_large_event_table_is_not_shuffled_to_meet_the_cohort(spark, data_dir):
    size = Path(f"{data_dir}/sf0.01/vital_signs.parquet").stat().st_size
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size // 4))
    try:
        summary = jobs.vital_sign_window_means(spark, f"{data_dir}/sf0.01")
        summary.collect()
        plan = _plan(summary).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = [line for line in plan.splitlines() if "charttime" in line and "Join" in line]
    assert joined and all("BroadcastHashJoin" in line for line in joined)


def test_feature_blocks_scan_each_event_source_once(spark, data_dir):
    data = IcuData(spark, f"{data_dir}/sf0.001")
    summary = summarize(data.anchors, feature_blocks(), B.block_sources(data.read), B.KEY, B.T)
    plan = _plan(summary)
    for table in ("vital_signs.parquet", "lab_results.parquet", "blood_gas.parquet", "ventilator_charting.parquet"):
        scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
        assert len(scans) == 1, (table, len(scans))
