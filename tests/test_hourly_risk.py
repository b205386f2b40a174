"""Hourly features against the anchor joins, ventilated hours by hand, and the quality of hourly scores."""

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from anchorage.operators import aggregates as A
from anchorage.operators.blocks import block, summarize
from anchorage.operators.hourly import summarize_hours
from anchorage.operators.temporal import TimeWindow
from anchorage.plans.icu import blocks as B
from anchorage.plans.icu import jobs
from anchorage.plans.icu.features import feature_blocks
from anchorage.plans.icu.hourly_risk import hourly_extubation_risk, hourly_features, ventilated_hours
from anchorage.session import cut_lineage
from anchorage.sources.store import TableStore
from anchorage.sources.tables import Tables


def test_ventilated_hours_by_hand(spark, table_dir):
    def at(hour, minute=0):
        return datetime(2131, 3, 4, hour, minute)

    table_dir("icustays", [{"stay_id": 1, "subject_id": 5, "hadm_id": 6, "outtime": at(12, 30)}, {"stay_id": 2, "subject_id": 5, "hadm_id": 6}])
    rows = [(1, at(3), at(5)), (1, at(4, 30), at(6, 59)),  # overlapping; the hour of the start does not count
            (1, at(10, 1), None), (2, at(10), None), (2, at(8, 5), at(8, 55)), (2, at(9), at(7)), (3, at(1), at(2))]
    table_dir("ventilation_durations", [
        {"stay_id": s, "starttime": a, "endtime": b, "ventilation_status": "InvasiveVent"} for s, a, b in rows]
        + [{"stay_id": 1, "starttime": at(0), "endtime": at(23), "ventilation_status": "invasivevent"}])
    read = Tables(spark, table_dir.root).read
    got = ventilated_hours(read("ventilation_durations"), read("icustays")).collect()
    assert sorted((r["stay_id"], r[B.T].hour) for r in got) == [(1, 4), (1, 5), (1, 6), (1, 11), (1, 12), (3, 2)]


def test_bounded_windows_cross_midnight_and_leave_unasked_hours_out(spark):
    def at(day, hour, minute=0):
        return datetime(2131, 3, day, hour, minute)

    moments = spark.createDataFrame([(1, at(5, 0)), (1, at(5, 2)), (1, at(5, 2)), (1, at(6, 1)), (2, at(5, 0)), (None, at(5, 0))],
                                    "k int, t timestamp_ntz")
    rows = [(1, at(4, 1), 100.0), (1, at(4, 20), 1.0), (1, at(4, 22, 30), 2.0), (1, at(4, 23, 59), None), (1, at(5, 0), 6.0),
            (1, at(5, 2), 50.0), (1, None, 9.0), (None, at(4, 23), 9.0)]
    events = spark.createDataFrame(rows, "k int, time timestamp_ntz, v double")
    blocks = [block(f"b{n}", "events", ["k"], "time", TimeWindow.lookback(timedelta(hours=n)),
                    [A.window_mean(f"mean{n}", "v"), A.window_total(f"total{n}", "v"), A.distinct_count(f"values{n}", "v")]) for n in (4, 24)]
    found = summarize_hours(moments, blocks, {"events": events}, "t")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == [
        (1, at(5, 0), 1.5, 3.0, 2, pytest.approx(103 / 3), 103.0, 3),
        (1, at(5, 2), 4.0, 8.0, 2, 3.0, 9.0, 3), (1, at(5, 2), 4.0, 8.0, 2, 3.0, 9.0, 3),
        (1, at(6, 1), None, 0.0, 0, 50.0, 50.0, 1),
        (2, at(5, 0), None, 0.0, 0, None, 0.0, 0), (None, at(5, 0), None, 0.0, 0, None, 0.0, 0)]
    # A window function would slide over every hour of a patient, asked for or not.
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def test_sliding_windows_equal_the_anchor_joins(spark, data_dir):
    read = Tables(spark, f"{data_dir}/sf0.01").read
    hours = ventilated_hours(read("ventilation_durations"), read("icustays"))
    # One hour of each stay, since the anchor joins keep one row for each stay.
    one = cut_lineage(hours.groupBy("stay_id", "subject_id", "hadm_id").agg(F.max_by(B.T, F.xxhash64(B.T)).alias(B.T)))
    names = [agg.name for b in feature_blocks() for agg in b.aggs if not agg.name.startswith("bg_") and agg.name not in (
        "glucose", "bicarbonate", "hematocrit", "hemoglobin", "chloride", "calcium", "potassium")]
    expected = {r["stay_id"]: r for r in summarize(one, feature_blocks(), B.block_sources(read), B.KEY, B.T).collect()}
    got = hourly_features(hours, read).join(one.select("stay_id", B.T), ["stay_id", B.T]).collect()
    assert len(got) == len(expected) > 50
    for row in got:
        for name in names:
            assert row[name] == pytest.approx(expected[row["stay_id"]][name], abs=1e-6), (row["stay_id"], row[B.T], name)


def test_scores_before_extubation_tell_who_returns(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    store = TableStore(spark, tempfile.mkdtemp(prefix="anchorage-hourly-"))
    scores = hourly_extubation_risk(spark, root, store)
    assert scores.columns == ["stay_id", "hour_time", "score"]
    assert scores.count() == scores.select("stay_id", "hour_time").distinct().count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    anchors = jobs.extubation_feature_table(spark, root).where("stay_id is not null").select(
        "stay_id", B.T, F.col("time_to_reintubation").isNotNull().cast("double").alias("label")).distinct()
    last = anchors.join(scores, "stay_id").where(F.col("hour_time") <= F.col(B.T)).groupBy("stay_id", B.T, "label").agg(
        F.max_by("score", "hour_time").alias("score"))
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(last) >= 0.65
