"""Failure model: patient-level folds, probabilities, stored artefacts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from anchorage.plans.icu import jobs
from anchorage.plans.icu.model import MODEL_FEATURES, train_failure_model, training_rows
from anchorage.plans.icu.model_report import performance_by_group
from anchorage.sources.store import TableStore


def test_folds_keep_patients_together_and_scores_are_probabilities(spark, data_dir):
    features = jobs.extubation_feature_table(spark, f"{data_dir}/sf0.01")
    rows = training_rows(features)
    per_patient = rows.groupBy("subject_id").agg(F.count_distinct("fold").alias("folds"))
    assert per_patient.where("folds > 1").count() == 0
    assert not {"time_to_reintubation", "stay_id", "hadm_id"} & set(MODEL_FEATURES)
    store = TableStore(spark, tempfile.mkdtemp(prefix="anchorage-model-"))
    scores = train_failure_model(features, store)
    assert scores.columns == ["stay_id", "hadm_id", "label", "score"]
    assert scores.count() == rows.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert store.is_complete("failure_model_features") and store.is_complete("failure_model_scores")


def test_performance_by_group_equals_counting_pairs(spark, table_dir):
    people = [(1, "F", " White"), (2, "M", "white"), (3, None, None), (4, "F", ""), (5, "f ", "WHITE")]
    table_dir("patients", [{"subject_id": i, "gender": g} for i, g, _ in people])
    table_dir("admissions", [{"hadm_id": i, "ethnicity": e} for i, _, e in people])
    table_dir("icustays", [{"stay_id": i, "subject_id": i} for i, _, _ in people])
    scored = [(1, 1, 1, 0.5), (2, 2, 0, 0.5), (3, 3, 1, 0.9), (4, 4, 0, 0.25), (5, 5, 0, 0.75), (6, 6, 1, 0.1)]  # the last is unknown
    scores = spark.createDataFrame(scored, "stay_id long, hadm_id long, label int, score double")
    tables = [spark.read.parquet(f"{table_dir.root}/{n}.parquet") for n in ("admissions", "icustays", "patients")]
    got = {(r["attribute"], r["level"]): r for r in performance_by_group(scores, *tables).collect()}
    groups = {("all", None): [0, 1, 2, 3, 4, 5], ("gender", "f"): [0, 3, 4], ("gender", "m"): [1], ("gender", None): [2, 5],
              ("ethnicity", "white"): [0, 1, 4], ("ethnicity", ""): [3], ("ethnicity", None): [2, 5]}
    assert groups.keys() == {k for k in got if k[0] in ("all", "gender", "ethnicity")} and len(got) == 10
    for key, members in groups.items():
        rows = [scored[i][2:] for i in members]
        pairs = [(a > b) + (a == b) / 2 for x, a in rows if x for y, b in rows if not y]
        row = got[key]
        assert (row["n"], row["events"]) == (len(rows), sum(x for x, _ in rows))
        assert row["brier"] == pytest.approx(sum((s - x) ** 2 for x, s in rows) / len(rows))
        assert row["mean_score"] == pytest.approx(sum(s for _, s in rows) / len(rows))
        assert row["auc"] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
