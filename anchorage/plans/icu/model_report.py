"""Accuracy and calibration of the risk model, for all patients and for each group of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.operators.temporal import lookup_join
from anchorage.plans.icu.discrimination import areas_under_curve
from anchorage.plans.icu.model import extubation_failure_model
from anchorage.sources.tables import Tables

ATTRIBUTES = ["ethnicity", "admission_type", "first_careunit", "gender", "anchor_year_group"]


def performance_by_group(scores: DataFrame, admissions: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Event rate, mean score, Brier score and area under the ROC curve per attribute and level.

    Levels differ in more than case and outer spaces; missing values form one null level, and the attribute ``all``
    holds every row.  Rows are first counted by score, so a large group is never gathered in one task.
    """
    rows = lookup_join(scores, admissions, ["hadm_id"], ["ethnicity", "admission_type"])
    rows = lookup_join(rows, icustays, ["stay_id"], ["first_careunit", "subject_id"])
    rows = lookup_join(rows, patients, ["subject_id"], ["gender", "anchor_year_group"])
    levels = [F.struct(F.lit("all").alias("attribute"), F.lit(None).cast("string").alias("level")),
              *[F.struct(F.lit(c).alias("attribute"), F.lower(F.trim(c)).alias("level")) for c in ATTRIBUTES]]
    key = ["attribute", "known", "text"]  # a null level, told apart from an empty one
    counts = rows.select("label", "score", F.explode(F.array(*levels)).alias("g")).groupBy(
        "g.attribute", F.col("g.level").isNotNull().alias("known"), F.coalesce("g.level", F.lit("")).alias("text"), "score").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
    score, n = F.col("score"), F.col("n0") + F.col("n1")
    errors = F.col("n0") * score * score + F.col("n1") * (score - 1) * (score - 1)
    sums = counts.groupBy(*key).agg(F.sum(n).alias("n"), F.sum("n1").alias("events"), F.sum(n * score).alias("scores"), F.sum(errors).alias("errors"))
    return sums.join(areas_under_curve(counts, key, "score"), key).select(
        "attribute", F.when(F.col("known"), F.col("text")).alias("level"), "n", "events", (F.col("events") / F.col("n")).alias("event_rate"),
        (F.col("scores") / F.col("n")).alias("mean_score"), (F.col("errors") / F.col("n")).alias("brier"), "auc")


def model_performance_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Train the model on ``root``, store its out-of-fold scores, and report on them."""
    read = Tables(spark, root).read
    return performance_by_group(extubation_failure_model(spark, root), read("admissions"), read("icustays"), read("patients"))
