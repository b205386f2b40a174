"""Episodes, states by day, single-feature discrimination and source checks, on hand-worked rows and against brute force."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from anchorage.operators.coverage import covered_time
from anchorage.operators.rank import totals_below
from anchorage.plans.icu import jobs
from anchorage.plans.icu.codes import EXTUBATION, INTUBATION
from anchorage.plans.icu.episodes import airway_episodes, outcome_states
from anchorage.plans.icu.source_check import table_check

T = datetime(2131, 5, 1, 22)
EVENT = "subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, procedure string"


def at(hours):
    return T + timedelta(hours=hours)


def test_episodes_by_hand(spark):
    rows = [(1, 0, INTUBATION), (1, 0, INTUBATION), (1, 5, INTUBATION), (1, 30, EXTUBATION), (1, 30, "Tracheostomy"),  # joined, ended next day
            (1, 40, INTUBATION), (1, 40, "Unplanned"), (1, 90, INTUBATION),  # an end without an episode, then one left open
            (2, 0, EXTUBATION), (2, 1, EXTUBATION), (3, 7, INTUBATION)]
    events = spark.createDataFrame([(9, h, None, at(t), p) for h, t, p in rows], EVENT)
    got = [tuple(r) for r in airway_episodes(events).orderBy("hadm_id", "episode").collect()]
    assert got == [
        (1, 1, at(0), 2, at(30), min(EXTUBATION, "Tracheostomy"), 30.0), (1, 2, None, 0, at(40), "Unplanned", None), (1, 3, at(40), 2, None, None, None),
        (2, 1, None, 0, at(0), EXTUBATION, None), (2, 2, None, 0, at(1), EXTUBATION, None), (3, 1, at(7), 1, None, None, None)]


def test_states_by_hand(spark):
    anchors = spark.createDataFrame([(h, h, T) for h in range(1, 7)], "hadm_id long, stay_id long, extubate_time timestamp_ntz")
    events = spark.createDataFrame([(9, 1, 1, at(24), INTUBATION), (9, 2, 2, at(25), INTUBATION), (9, 3, 3, at(24 * 29), INTUBATION)], EVENT)
    # 1 returns at exactly one day; 2 leaves before it would return; 4 died before T; 5 leaves after the last day; 6 is unknown.
    leaving = [(1, None, at(50)), (2, None, at(24)), (3, at(30), at(29)), (4, at(-5), None), (5, None, at(24 * 40))]
    admissions = spark.createDataFrame(leaving, "hadm_id long, deathtime timestamp_ntz, dischtime timestamp_ntz")
    got = {r["day"]: tuple(r)[1:5] for r in outcome_states(anchors, events, admissions).collect()}
    assert sorted(got) == list(range(29))
    assert got[0] == (5, 0, 1, 0) and got[1] == (3, 1, 1, 1) and got[2] == got[28] == (2, 1, 2, 1)
    none = outcome_states(anchors.limit(0), events, admissions).collect()
    assert len(none) == 29 and {tuple(r)[1:] for r in none} == {(0, 0, 0, 0, None)}


def test_totals_below_equal_a_running_sum(spark):
    rows = [(k, float(v), v % 3) for k in "ab" for v in range(200)]
    got = totals_below(spark.createDataFrame(rows, "k string, v double, n long"), ["k"], "v", "n", "below").collect()
    assert {(r["k"], r["v"]): r["below"] for r in got} == {(k, v): sum(i % 3 for i in range(int(v))) for k, v, _ in rows}


def test_discrimination_equals_a_count_of_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = jobs.extubation_feature_table(spark, root).where("stay_id is not null").toPandas()
    event, found = table["time_to_reintubation"].notna(), {r["feature"]: r for r in jobs.predictor_discrimination(spark, root).collect()}
    assert len(found) == 102
    for name, row in found.items():
        values = table[name].astype(float).round(6)
        a, b = values[event].dropna().to_numpy(), values[~event].dropna().to_numpy()
        assert (row["n1"], row["n0"]) == (len(a), len(b)), name
        if len(a) and len(b):
            pairs = (a[:, None] > b).mean() + (a[:, None] == b).mean() / 2
            assert row["auc"] == pytest.approx(pairs, abs=1e-9), name
        else:
            assert row["auc"] is None


def test_faults_are_counted_by_hand(spark, table_dir):
    table_dir("patients", [{"subject_id": 1}, {"subject_id": 2}])
    table_dir("admissions", [{"hadm_id": 10, "subject_id": 1}, {"hadm_id": 20, "subject_id": 2}])
    table_dir("icustays", [{"stay_id": 100, "subject_id": 1, "hadm_id": 10}])
    good = {"stay_id": 100, "subject_id": 1, "hadm_id": 10, "starttime": at(0), "endtime": at(1)}
    table_dir("drug_intervals", [
        good, good, {**good, "drug": "x"}, {**good, "stay_id": None}, {**good, "stay_id": 7}, {**good, "subject_id": 3, "hadm_id": 30},
        {**good, "subject_id": 2}, {**good, "stay_id": None, "hadm_id": 20}, {**good, "endtime": at(-1)}, {**good, "endtime": None}])
    dims = [spark.read.parquet(f"{table_dir.root}/{n}.parquet") for n in ("patients", "admissions", "icustays", "drug_intervals")]
    assert tuple(table_check("drugs", dims[3], *dims[:3]).first()) == ("drugs", 10, 1, 2, 3, 1)


def test_the_last_earlier_height(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    heights = spark.read.parquet(f"{root}/stay_events.parquet").where("category = 'height' and amount is not null").select("subject_id", "charttime", "amount").toPandas()
    anchors = {r["stay_id"]: r["extubate_time"] for r in jobs.IcuData(spark, root).anchors.collect()}
    got = jobs.height_before_extubation(spark, root).where(F.col("stay_id").isNotNull()).collect()
    assert len(got) >= len(anchors) > 0
    for row in got:
        own = heights[(heights["subject_id"] == row["subject_id"]) & (heights["charttime"] < anchors[row["stay_id"]])].sort_values(["charttime", "amount"], ascending=[False, True])
        assert row["last_height"] == (own["amount"].iloc[0] if len(own) else None)


def test_characteristics_equal_plain_statistics(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = jobs.extubation_feature_table(spark, root).where("stay_id is not null").toPandas()
    event, rows = table["time_to_reintubation"].notna(), jobs.cohort_characteristics_by_outcome(spark, root).collect()
    levels = {(r["feature"], r["level"]) for r in rows}
    assert len(levels) == len(rows) and len({f for f, _ in levels}) == 106
    for r in rows:
        values = table[r["feature"]].dropna()
        if r["level"] is None:
            values = values.astype(float).round(6)
        else:
            values = (values.str.strip(" ").str.lower() == r["level"]).astype(float)
            assert values.any()
        for g, part in enumerate((values[~event], values[event])):
            assert r[f"n{g}"] == len(part), r
            for name, expected in (("mean", part.mean()), ("sd", part.std())):
                got = r[f"{name}{g}"]
                assert got is None if expected != expected else got == pytest.approx(expected, abs=1e-9), (r, name)
        if None in (r["sd0"], r["sd1"]) or r["sd0"] == r["sd1"] == 0:
            assert r["smd"] is None
        else:
            assert r["smd"] == pytest.approx((r["mean1"] - r["mean0"]) / ((r["sd0"] ** 2 + r["sd1"] ** 2) / 2) ** 0.5)


def test_covered_time_by_hand(spark):
    rows = [("a", 0, 30), ("a", 0, 30), ("a", 10, 20), ("a", 30, 31), ("a", 100, 101), ("b", 5, 5), ("b", 9, 3), ("c", 1, 60), (None, 2, 4), (None, 3, 5)]
    periods = spark.createDataFrame([(k, at(s), at(e)) for k, s, e in rows], "k string, s timestamp_ntz, e timestamp_ntz")
    got = {r["k"]: r["covered"] / 3.6e9 for r in covered_time(periods, ["k"], "s", "e").collect()}
    assert got == {"a": 32.0, "c": 59.0, None: 3.0}
