"""The shuffled (sort-merge) join path used for large anchor tables gives the same results."""

from collections import Counter
from contextlib import contextmanager

import duckdb
import pytest

from anchorage.operators.temporal import TimeWindow, range_join
from anchorage.plans.icu import jobs
from anchorage.plans.icu.reference_sql import REFERENCE_SQL
from tests.test_temporal_joins import WINDOWS, _brute, _data


def rounded(row):
    """A row with its floats to nine digits: sums may differ in the last ones with the order of rows."""
    return tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row)


@contextmanager
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("window", WINDOWS[:3] + WINDOWS[4:5])
def test_sort_merge_range_join_matches_brute_force(spark, window):
    anchors, events, a_df, e_df = _data(spark, seed=21)
    with no_broadcast(spark):
        pairs = range_join(a_df, e_df, ["key"], "et", window, "t")
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        got = Counter((r["anchor_id"], r["event_id"]) for r in pairs.collect())
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert got == _brute(anchors, events, window)


@pytest.mark.parametrize("name", ["vital_sign_window_means", "sbt_history_features", "sofa_at_extubation",
                                  "nearest_height", "overlap_exposure_flags", "extubation_outcome_labels"])
def test_block_jobs_without_broadcast_equal_reference_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ("procedureevents", "admissions", "vital_signs", "stay_events", "stay_intervals", "drug_intervals",
              "ventilation_durations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    with no_broadcast(spark):
        got = Counter(rounded(tuple(r)) for r in getattr(jobs, name)(spark, root).collect())
    assert got == Counter(rounded(tuple(r)) for r in con.execute(REFERENCE_SQL[name]).fetchall())
