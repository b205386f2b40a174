"""Approximate quantiles: exact counts, returned values are inputs of near-target rank."""

import math

import pytest

from anchorage.plans.icu import jobs
from anchorage.operators.quantiles import QUANTILES, quantile_summary


def _check(values, row, columns):
    n = len(values)
    assert row["n"] == n
    if n == 0:
        assert all(row[c] is None for c in columns)
        return
    ordered = sorted(values)
    tol = max(1, 0.01 * n)
    for q, c in zip(QUANTILES, columns):
        v = row[c]
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert ranks, (c, v)
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in ranks) <= tol, (c, v, target)


COLUMNS = ["p05", "p25", "p50", "p75", "p95"]


def test_time_to_event_quantiles_follow_the_rank_rule(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = jobs.outcome_labels(spark, root).collect()
    rows = {r.outcome: r.asDict() for r in jobs.approx_time_to_event_quantiles(spark, root).collect()}
    assert set(rows) == {"time_to_reintubation", "time_to_niv", "time_to_disch", "time_to_death"}
    for outcome, row in rows.items():
        _check([getattr(r, outcome) for r in labels if getattr(r, outcome) is not None], row, COLUMNS)


def test_feature_quantiles_and_an_empty_column(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    means = jobs.vital_sign_window_means(spark, root).collect()
    rows = {r.feature: r.asDict() for r in jobs.approx_feature_quantiles(spark, root).collect()}
    for feature, row in rows.items():
        _check([getattr(r, feature) for r in means if getattr(r, feature) is not None], row, COLUMNS)
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    out = {r.k: r.asDict() for r in quantile_summary(df, ["a", "b"], "k").collect()}
    assert out["b"]["n"] == 0 and out["b"]["p50"] is None
    _check([1.0, 2.0], out["a"], COLUMNS)
