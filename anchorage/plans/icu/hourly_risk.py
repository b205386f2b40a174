"""Each ventilated patient's risk of reintubation if extubated now, for every full hour.

The features are those of the final model, computed as if the patient were extubated at that hour from
data timed before it.  Windows slide over hourly sums, so each reading is read once and not once for each hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.functions.time import MICROS
from anchorage.operators import aggregates as A
from anchorage.operators.blocks import Block, block
from anchorage.operators.hourly import summarize_hours
from anchorage.operators.temporal import TimeWindow
from anchorage.plans.icu import blocks as B
from anchorage.plans.icu.codes import INVASIVE_STATUS
from anchorage.plans.icu.features import feature_blocks, table_columns, with_attributes
from anchorage.plans.icu.model import MODEL_FEATURES, male, store_final_model, training_rows
from anchorage.session import cut_lineage
from anchorage.sources.store import TableStore
from anchorage.sources.tables import Tables


def ventilated_hours(ventilation: DataFrame, icustays: DataFrame) -> DataFrame:
    """One row per stay and full clock hour with ``start < hour <= end`` of some invasive ventilation.

    An open period ends when the patient leaves the unit; without that time it gives no hours.
    The hour is named as the extubation time, which it stands for.
    """
    stays = icustays.select("stay_id", "subject_id", "hadm_id", "outtime")
    periods = ventilation.where(F.col("ventilation_status") == INVASIVE_STATUS).join(stays, "stay_id", "left").withColumn(
        "last", F.date_trunc("hour", F.coalesce("endtime", "outtime")).cast("timestamp_ntz")).withColumn(
        "first", (F.date_trunc("hour", "starttime") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz"))
    hours = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias(B.T)
    return periods.where(F.col("first") <= F.col("last")).select("stay_id", "subject_id", "hadm_id", hours).distinct()


def _history_blocks() -> list[Block]:
    """Breathing trials and ventilation before T in a form that does not depend on T."""
    trial = A.equals("category", "sbt")
    recent = [block(f"sbt_{n}h", "stay_events", B.BY_STAY, "charttime", TimeWindow.lookback(timedelta(hours=n)),
                    [A.exposure_flag(f"sbt_{n}h")], where=f"{trial} AND {A.equals('flag', 1)}") for n in (24, 12, 4)]
    counts = [A.success_count("sbt_success_times", "flag"), A.failure_count("sbt_failure_times", "flag")]
    # A period counts +1 from its start and -1 from its end on, so the hours until T are the open ones' times T less their starts.
    running = [A.window_total("open_periods", "opened"), A.window_total("open_since", "since")]
    return [*recent, block("sbt", "stay_events", B.BY_STAY, "charttime", TimeWindow.history(), counts, where=trial),
            block("ventilation", "ventilation_changes", B.BY_STAY, "changed", TimeWindow.history(), running)]


def _epoch_hours(time: str):
    return F.timestamp_diff("MICROSECOND", F.lit("2100-01-01").cast("timestamp_ntz"), F.col(time)) / F.lit(float(MICROS["hour"]))


def ventilation_changes(ventilation: DataFrame) -> DataFrame:
    """Starts and ends of invasive ventilation, with their effect on the hours ventilated so far."""
    periods = ventilation.where(F.col("ventilation_status") == INVASIVE_STATUS)
    start = F.struct(F.col("starttime").alias("changed"), F.lit(1.0).alias("opened"), _epoch_hours("starttime").alias("since"))
    # A period that ends before it starts counts from its start on, with its negative length.
    end = F.struct(F.when(F.col("endtime").isNotNull(), F.greatest("starttime", "endtime")).alias("changed"),
                   F.lit(-1.0).alias("opened"), (-_epoch_hours("endtime")).alias("since"))
    return periods.select("stay_id", F.explode(F.array(start, end)).alias("c")).select("stay_id", "c.*")


def hourly_features(hours: DataFrame, read) -> DataFrame:
    """The model's features for every row of ``hours`` (from ``ventilated_hours``)."""
    sources = B.block_sources(read)
    sources["ventilation_changes"] = ventilation_changes(read("ventilation_durations"))
    blocks = [b for b in feature_blocks() if b.name not in ("sbt", "vent_duration")] + _history_blocks()
    valid = B.valid_intervals(hours.select("stay_id", B.T), read("stay_intervals"))
    scores = [F.avg(F.when(F.col("kind") == "sofa", F.coalesce(c, F.lit(0)))).alias(c) for c in B.SOFA_COLUMNS]
    valid = valid.groupBy("stay_id", B.T).agg(*scores, F.avg(F.when(F.col("kind") == "weight", F.col("weight"))).alias("weight"))
    # Attributes come first, while rows are narrow; every source then asks for these hours, so they are made once.
    attributed = cut_lineage(with_attributes(hours, read).join(valid, ["stay_id", B.T], "left"))
    known = summarize_hours(attributed, blocks, sources, B.T).withColumn(
        "vent_duration", F.col("open_periods") * _epoch_hours(B.T) - F.col("open_since"))
    columns = table_columns([c for c in MODEL_FEATURES if c != "male"])
    table = known.withColumn("height", F.lit(None).cast("double")).select("stay_id", B.T, male().alias("male"), *columns)
    return table.select("stay_id", B.T, *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def hourly_risk(features: DataFrame, model: PipelineModel) -> DataFrame:
    """The model's probability of reintubation for every stay and hour."""
    return model.transform(features).select("stay_id", F.col(B.T).alias("hour_time"), vector_to_array("probability")[1].alias("score"))


def hourly_extubation_risk(spark: SparkSession, root: str, store: TableStore | None = None, model: str | None = None) -> DataFrame:
    """Score every ventilated hour and store the scores as ``hourly_extubation_risk``.

    ``model`` names the folder of a stored final model; without it, one is fitted on the extubations of ``root`` and stored first.
    """
    from anchorage.plans.icu.jobs import default_store, extubation_feature_table
    store = store or default_store(spark)
    if model is None:
        fitted = store_final_model(store.write(training_rows(extubation_feature_table(spark, root)), "failure_model_rows"), store)
    else:
        fitted = PipelineModel.load(model)
    read = Tables(spark, root).read
    hours = cut_lineage(ventilated_hours(read("ventilation_durations"), read("icustays")))
    return store.write(hourly_risk(hourly_features(hours, read), fitted), "hourly_extubation_risk")
