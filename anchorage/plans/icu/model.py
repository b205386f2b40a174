"""Reintubation-within-28-days model trained on the feature table with Spark ML.

Rows are included extubations with a stay; the label is 1 when a reintubation
followed within 28 days.  Features are the table's pre-extubation columns only
(no ids, no outcome columns).  Patients are split into folds by a hash of
``subject_id``, so all anchors of a patient fall in one fold; each fold is
scored by a model fitted on the other folds, and a final model fitted on all
rows is stored with its feature list.  Fitting is distributed by Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.plans.icu.features import FEATURE_COLUMNS
from anchorage.sources.store import TableStore

FOLDS = 5
# Text attributes are left out; gender enters as a 0/1 indicator.
_TEXT = {"gender", "anchor_year_group", "admission_type", "ethnicity"}
# The nearest height may be charted after the extubation, so it and the body-mass index are left out.
_LATER = {"height", "bmi"}
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in _TEXT | _LATER] + ["male"]


def male() -> Column:
    """Gender as 1 or 0; null where it is neither M nor F."""
    return F.when(F.col("gender") == "M", 1.0).when(F.col("gender") == "F", 0.0)


def training_rows(features: DataFrame) -> DataFrame:
    """One row per stay: label, fold and numeric features.

    A stay repeated by overlapping validity intervals is averaged into one row.
    """
    rows = features.where(F.col("stay_id").isNotNull()).withColumn("male", male())
    label = F.when(F.col("time_to_reintubation").isNotNull(), 1).otherwise(0)
    agg = rows.groupBy("stay_id").agg(
        F.first("hadm_id", ignorenulls=True).alias("hadm_id"),
        F.first("subject_id", ignorenulls=True).alias("subject_id"),
        F.max(label).alias("label"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in MODEL_FEATURES])
    return agg.withColumn("fold", F.pmod(F.xxhash64("subject_id"), F.lit(FOLDS)).cast("int"))


def _pipeline(features: list[str]) -> Pipeline:
    """Median imputation, standardisation, elastic-net logistic regression."""
    imputed = [f"{c}__imp" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05, elasticNetParam=0.5,
                           maxIter=50),
    ])


def _usable(rows: DataFrame, features: list[str]) -> list[str]:
    """Features with at least one value (the imputer needs one to fill from)."""
    counts = rows.agg(*[F.count(c).alias(c) for c in features]).first()
    return [c for c in features if counts[c] > 0]


def out_of_fold_scores(rows: DataFrame, features: list[str]) -> DataFrame:
    """Score each fold with a model fitted on the other folds."""
    parts = []
    for k in range(FOLDS):
        train = rows.where(F.col("fold") != k)
        test = rows.where(F.col("fold") == k)
        model = _pipeline(_usable(train, features)).fit(train)
        parts.append(model.transform(test).select(
            "stay_id", "hadm_id", F.col("label").cast("int").alias("label"),
            vector_to_array("probability")[1].alias("score")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def train_failure_model(features: DataFrame, store: TableStore) -> DataFrame:
    """Store out-of-fold scores, the final model and its feature list; return the scores."""
    rows = store.write(training_rows(features), "failure_model_rows")
    scores = store.write(out_of_fold_scores(rows, _usable(rows, MODEL_FEATURES)), "failure_model_scores")
    store_final_model(rows, store)
    return scores


def store_final_model(rows: DataFrame, store: TableStore) -> PipelineModel:
    """Fit the final model on all ``rows``, store it with its feature list, and return the stored one."""
    usable = _usable(rows, MODEL_FEATURES)
    _pipeline(usable).fit(rows).write().overwrite().save(store.path("failure_model"))
    listing = rows.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(usable)], "position int, feature string")
    store.write(listing, "failure_model_features")
    return PipelineModel.load(store.path("failure_model"))


def extubation_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the feature table built from ``root``; scores stored in the warehouse."""
    from anchorage.plans.icu.jobs import default_store, extubation_feature_table
    return train_failure_model(extubation_feature_table(spark, root), default_store(spark))
