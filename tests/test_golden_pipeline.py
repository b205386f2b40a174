"""The hand-worked extubation case: every stage on a few invented rows.

All rows below are made up for the test.  T is 2024-01-10 12:00; patient n
has admission 10n and stay 100n.  Expected values were worked out by hand from
the study's definitions.
"""

from datetime import datetime, timedelta

import pytest

from anchorage.plans.icu import jobs
from anchorage.plans.icu.features import FEATURE_TABLE_COLUMNS
from anchorage.sources.store import TableStore

T = datetime(2024, 1, 10, 12, 0, 0)
H = timedelta(hours=1)
D = timedelta(days=1)


def _proc(n, t, item):
    return {"subject_id": n, "hadm_id": 10 * n, "stay_id": 100 * n, "starttime": t, "itemid": item}


@pytest.fixture()
def golden(table_dir):
    w = table_dir
    w("procedureevents", [
        _proc(1, T, 227194), _proc(1, T, 227194), _proc(1, T, 224385), _proc(1, T + 36 * H, 224385),
        _proc(1, T + 5 * D, 227194), _proc(2, T, 227194), _proc(3, T - D, 225468), _proc(3, T, 227194),
        _proc(3, T + 28 * D, 224385), _proc(4, T, 227194), _proc(4, T + 28 * D + timedelta(seconds=1), 224385),
        _proc(4, T, 999999)])
    w("admissions", [{"hadm_id": 10, "subject_id": 1, "age": 65.0, "dischtime": T + 40 * D + 8 * H},
                     {"hadm_id": 20, "subject_id": 2, "age": 17.0}, {"hadm_id": 40, "subject_id": 4, "age": 18.0}])
    w("patients", [{"subject_id": 1, "gender": "M", "anchor_age": 60}])
    w("icustays", [{"stay_id": 100, "subject_id": 1, "hadm_id": 10, "intime": T - 60 * H},
                   {"stay_id": 400, "subject_id": 4, "hadm_id": 40, "intime": T - 90 * timedelta(minutes=1)}])
    v = {"subject_id": 1, "stay_id": 100}
    w("vital_signs", [
        {**v, "charttime": T - 4 * H, "heart_rate": 80.0, "resp_rate": 20.0, "mbp": 70.0, "mbp_ni": 99.0},
        {**v, "charttime": T - H, "heart_rate": 100.0, "resp_rate": 20.0, "mbp_ni": 90.0},
        {**v, "charttime": T, "heart_rate": 500.0, "resp_rate": 50.0, "mbp": 1.0, "mbp_ni": 1.0},
        {**v, "charttime": T - 4 * H - timedelta(seconds=1), "heart_rate": 500.0, "resp_rate": 50.0, "mbp": 1.0},
        {**v, "charttime": T - H, "cvp": 10.0}, {**v, "charttime": T - H, "cvp": 20.0},
        {**v, "charttime": T - H, "cvp": 30.0},
        {**v, "charttime": T - H, "gcs": 15.0}, {**v, "charttime": T - H, "gcs": 9.0}])
    w("ventilator_charting", [{**v, "charttime": T - H, "tidal_volume_observed": tv, "peep": p}
                              for tv, p in ((100.0, 5.0), (1000.0, 5.0), (1001.0, 8.0))])
    w("blood_gas", [
        {"subject_id": 1, "hadm_id": 10, "specimen_id": 1, "charttime": T - H, "specimen_pred": "ART", "so2": 96.0,
         "fio2_chartevents": 40.0, "fio2": 50.0, "glucose": 110.0, "calcium": 1.2},
        {"subject_id": 1, "hadm_id": 10, "specimen_id": 2, "charttime": T - H, "specimen_pred": "VEN", "so2": 60.0,
         "fio2_chartevents": 21.0, "fio2": 21.0, "glucose": 300.0, "calcium": 1.0}])
    w("lab_results", [{"subject_id": 1, "hadm_id": 10, "specimen_id": 3, "charttime": T - H, "panel": "chemistry",
                       "calcium": 9.0}])
    s = {"stay_id": 100, "subject_id": 1}
    w("stay_events", [
        {**s, "charttime": T - 30 * H, "category": "sbt", "flag": 1},
        {**s, "charttime": T - 12 * H, "category": "sbt", "flag": 1},
        {**s, "charttime": T - 2 * H, "category": "sbt", "flag": 0},
        {**s, "charttime": T, "category": "sbt", "flag": 1},
        {**s, "charttime": T - 24 * H, "category": "urine_output", "amount": 100.0},
        {**s, "charttime": T - H, "category": "urine_output", "amount": 50.0},
        {**s, "charttime": T, "category": "urine_output", "amount": 999.0},
        {**s, "charttime": T - H, "category": "blood_products", "item": "RBC", "amount": 300.0},
        {**s, "charttime": T - H, "category": "blood_products", "item": "rbc", "amount": 50.0},
        {**s, "charttime": T - H, "category": "crrt", "flag": 0},
        {**s, "charttime": T - 3 * D, "category": "height", "amount": 170.0},
        {**s, "charttime": T + D, "category": "height", "amount": 180.0},
        {**s, "charttime": None, "category": "height", "amount": 150.0}])
    d = {"stay_id": 100, "subject_id": 1, "hadm_id": 10}
    w("drug_intervals", [
        {**d, "drug_class": "heparin", "drug": "heparin", "starttime": T - 10 * H, "endtime": T + H},
        {**d, "drug_class": "vasopressor", "drug": "dopamine", "starttime": T - 10 * H, "endtime": T - 4 * H},
        *[{**d, "drug_class": "antibiotic", "drug": name, "starttime": T - H, "endtime": T + D}
          for name in ("Vancomycin", "vancomycin", "vancomycin")]])
    w("ventilation_durations", [
        {"stay_id": 100, "starttime": T - 50 * H, "endtime": T - 40 * H, "ventilation_status": "InvasiveVent"},
        {"stay_id": 100, "starttime": T - 10 * H, "endtime": T + 2 * H, "ventilation_status": "InvasiveVent"},
        {"stay_id": 100, "starttime": T - H, "endtime": None, "ventilation_status": "InvasiveVent"},
        {"stay_id": 100, "starttime": T, "endtime": T + 6 * H, "ventilation_status": "NonInvasiveVent"},
        {"stay_id": 100, "starttime": T + 30 * D, "endtime": T + 30 * D + 12 * H,
         "ventilation_status": "NonInvasiveVent"}])
    w("stay_intervals", [
        {"stay_id": 100, "kind": "weight", "starttime": T - D, "endtime": T, "weight": 81.0},
        {"stay_id": 100, "kind": "weight", "starttime": T, "endtime": T + D, "weight": 90.0},
        {"stay_id": 100, "kind": "sofa", "starttime": T - H, "endtime": T, "sofa_24hours": 7},
        {"stay_id": 100, "kind": "sofa", "starttime": T, "endtime": T + H, "sofa_24hours": 9}])
    return w.root


def test_cohort_and_labels(spark, golden):
    store = TableStore(spark, golden + "/store")
    assert jobs.extubation_procedure_events(spark, golden, store).count() == 11
    cohort = {(r.stay_id, r.extubate_time): r for r in jobs.extubation_cohort(spark, golden, store).collect()}
    assert {k: (r.age, r.ext_num, r.excluded) for k, r in cohort.items()} == {
        (100, T): (65.0, 1, 0), (100, T + 5 * D): (65.0, 2, 1), (200, T): (17.0, 1, 1),
        (300, T): (None, 1, 0), (400, T): (18.0, 1, 0)}
    assert cohort[(100, T)].starttime == T - 4 * H and cohort[(100, T)].endtime == T
    labels = {r.stay_id: r for r in jobs.extubation_outcome_labels(spark, golden, store).collect()}
    assert {s: r.time_to_reintubation for s, r in labels.items()} == {100: 1.5, 300: 28.0, 400: None}
    r = labels[100]
    assert (r.deathtime, r.time_to_death, r.time_to_disch) == (None, None, 40.3333)
    assert (r.niv_time, r.time_to_niv, r.niv_duration) == (T, 0.0, 0.75)


def test_feature_row_of_stay_100(spark, golden):
    table = jobs.extubation_feature_table(spark, golden)
    assert table.columns == FEATURE_TABLE_COLUMNS and len(table.columns) == 121
    rows = {r.stay_id: r.asDict() for r in table.collect()}
    assert set(rows) == {100, 300, 400}
    r = rows[100]
    expected = {
        "heart_rate": 90.0, "resp_rate": 20.0, "mbp": 80.0, "cvp": 15.0, "tidal_volume": 550.0, "peep": 6.0,
        "so2": 96.0, "fio2": 40.0, "spo2fio2ratio": 2.4, "clucose": 110.0, "calcium": 9.0, "gcs": 9.0,
        "sbt_success_times": 2, "sbt_failure_times": 1, "sbt_24h": 1, "sbt_12h": 1, "sbt_4h": 0,
        "urine_output": 150.0, "trans_rbc": 300.0, "trans_ffp": 0.0, "trans_platelet": 0.0,
        "heparin_use": 0, "vaso_use": 1, "antibiotic_types": 2, "vancomycin": 1, "linezolid": 0, "crrt_use": 0,
        "vent_duration": 21.0, "height": 180.0, "weight": 81.0, "sofa_24hours": 7, "renal_24hours": 0,
        "io_time": 24.0, "time_to_disch": 40.3333, "time_to_reintubation": 1.5, "niv_duration": 0.75,
        "age": 65.0, "gender": "M"}
    assert {k: r[k] for k in expected} == expected
    assert r["rsb"] == pytest.approx(20 / 550 * 1000)
    assert r["rox_index"] == pytest.approx(0.12)
    assert r["bmi"] == pytest.approx(25.0)
    assert rows[400]["io_time"] == 1.5
    empty = rows[300]
    assert empty["io_time"] == 24.0
    for c in ("sbt_success_times", "sbt_4h", "urine_output", "heparin_use", "vaso_use", "antibiotic_types",
              "crrt_use", "sofa_24hours", "trans_rbc"):
        assert empty[c] == 0, c
    for c in ("heart_rate", "cvp", "gcs", "vent_duration", "height", "weight", "bmi"):
        assert empty[c] is None, c


def test_departures_ties_overlaps_and_zero_fio2(spark, table_dir):
    w = table_dir
    # Two stays of one admission extubated at the same time both rank 1 and pool their follow-up.
    w("procedureevents", [_proc(1, T, 227194), {**_proc(1, T, 227194), "stay_id": 101},
                          _proc(1, T + 2 * D, 224385)])
    w("admissions", [{"hadm_id": 10, "subject_id": 1, "age": 50.0}])
    w("ventilation_durations", [
        {"stay_id": 100, "starttime": T + H, "endtime": T + 7 * H, "ventilation_status": "NonInvasiveVent"},
        {"stay_id": 101, "starttime": T + 2 * H, "endtime": T + 14 * H, "ventilation_status": "NonInvasiveVent"}])
    w("stay_intervals", [  # overlapping weights repeat the anchor
        {"stay_id": 100, "kind": "weight", "starttime": T - D, "endtime": T + D, "weight": 80.0},
        {"stay_id": 100, "kind": "weight", "starttime": T - H, "endtime": T + H, "weight": 82.0}])
    w("blood_gas", [{"subject_id": 1, "hadm_id": 10, "specimen_id": 1, "charttime": T - H, "specimen_pred": "ART.",
                     "so2": 95.0, "fio2": 0.0}])
    w("stay_events", [])
    w("vital_signs", [{"subject_id": 1, "stay_id": 100, "charttime": T - H, "resp_rate": 20.0}])
    w("ventilator_charting", [])
    root = w.root
    labels = {r.stay_id: r for r in jobs.outcome_labels(spark, root).collect()}
    assert set(labels) == {100, 101}
    assert labels[100].niv_time == labels[101].niv_time == T + H
    assert labels[100].niv_duration == labels[101].niv_duration == 0.75
    assert labels[100].time_to_reintubation == 2.0
    audit = jobs.tied_anchor_audit(spark, root).collect()
    assert [(r.hadm_id, r.anchors, r.stays) for r in audit] == [(10, 2, 2)]
    weights = sorted(r.weight for r in jobs.weight_and_bmi_at_extubation(spark, root).collect() if r.stay_id == 100)
    assert weights == [80.0, 82.0]
    ratios = {r.stay_id: r for r in jobs.respiratory_ratio_features(spark, root).collect()}
    assert ratios[100].spo2fio2ratio is None and ratios[100].rox_index is None


def test_rewritten_inputs_rebuild_the_shared_cohort(spark, table_dir):
    w = table_dir
    w("procedureevents", [_proc(1, T, 227194)])
    w("admissions", [{"hadm_id": 10, "subject_id": 1, "age": 50.0}])
    assert [r.stay_id for r in jobs.tied_anchor_audit(spark, w.root).collect()] == []
    assert jobs.cohort_attrition_counts(spark, w.root).where("step = 'included'").first().anchors == 1
    # The same folder rewritten with a second, tied extubation in another stay.
    w("procedureevents", [_proc(1, T, 227194), {**_proc(1, T, 227194), "stay_id": 101}])
    assert jobs.cohort_attrition_counts(spark, w.root).where("step = 'included'").first().anchors == 2


def test_rebuild_resumes_after_a_stop(spark, golden):
    from anchorage.plans.icu.rebuild import full_rebuild
    store = TableStore(spark, golden + "/rebuild")
    first = {r.stage: r.status for r in full_rebuild(spark, golden, store, "run-1", until="extubation_cohort").collect()}
    assert first == {"in_extubation": "built", "extubation_cohort": "built"}
    second = {r.stage: r.status for r in full_rebuild(spark, golden, store, "run-1").collect()}
    assert second == {"in_extubation": "kept", "extubation_cohort": "kept", "extubation_labels": "built",
                      "extubation_features": "built"}
    assert store.read("extubation_features").count() == 3
    fresh = {r.status for r in full_rebuild(spark, golden, store, "run-2").collect()}
    assert fresh == {"built"}
