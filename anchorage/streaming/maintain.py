"""Keeping stored stages current while their inputs arrive as streams.

Inputs arrive late (charted days or weeks before they are stored) and repeated,
so results cannot be emitted once per time window and forgotten: a late
extubation changes the rank of every later one in its admission, and a late
reading changes a window mean.  Each job is therefore a ``foreachBatch``
handler that keeps stored tables equal to the batch jobs over all input so far:

* every stored table is cut into buckets of its key, which a batch replaces or adds to in one step
  together with its own number (see ``anchorage.sources.parts``).  A stop at any point leaves a
  whole table, and a batch that is replayed after a restart is neither lost nor doubled;
* a batch rebuilds derived rows only in the buckets of the admissions or stays it touches, and reads only the
  stored inputs of these buckets.

Nothing is dropped for lateness.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anchorage.operators.temporal import TimeWindow, range_join
from anchorage.plans.icu.codes import EXTUBATION, INTUBATION, LOOKBACK
from anchorage.plans.icu.stages import (COHORT_COLUMNS, IN_EXTUBATION_COLUMNS, LABEL_COLUMNS, index_cohort,
                                        outcome_labels, procedure_events)
from anchorage.sources.store import TableStore

BUCKETS = 64
BUCKET = "key_bucket"

PROCEDURE_COLUMNS = ["subject_id", "hadm_id", "stay_id", "itemid", "starttime"]
VENTILATION_COLUMNS = ["stay_id", "starttime", "endtime", "ventilation_status"]
VITAL_MEASURES = ["heart_rate", "resp_rate", "mbp", "sbp", "dbp", "temperature", "spo2"]


def _vital_readings() -> dict[str, Column]:
    """Per-reading measures; pressures prefer the invasive value over the cuff."""
    fallback = {"mbp": "mbp_ni", "sbp": "sbp_ni", "dbp": "dbp_ni"}
    return {m: F.coalesce(F.col(m), F.col(fallback[m])) if m in fallback else F.col(m) for m in VITAL_MEASURES}


def key_bucket(col: str, buckets: int = BUCKETS) -> Column:
    """Hash bucket of a key; a null key has a bucket of its own hash too."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _bucketed(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(BUCKET, key_bucket(key))


def _touched(df: DataFrame, key: str) -> list[int]:
    """The buckets of the keys in ``df``: at most ``BUCKETS`` numbers."""
    return [r[0] for r in df.select(key_bucket(key)).distinct().collect()]


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           name: str) -> StreamingQuery:
    return (stream.writeStream.queryName(name).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).start())


# --- airway procedure events ----------------------------------------------------

def procedure_events_handler(store: TableStore, table: str = "in_extubation"):
    events = store.parts(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events.append(_bucketed(procedure_events(batch.select(*PROCEDURE_COLUMNS)), "hadm_id"), BUCKET, batch_id)
    return handle


def start_procedure_events(stream: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Append decoded airway procedures to ``in_extubation`` as procedure events arrive."""
    return _start(stream, procedure_events_handler(store), checkpoint, "procedure_events")


def stored_in_extubation(store: TableStore) -> DataFrame:
    return store.parts("in_extubation").read().select(*IN_EXTUBATION_COLUMNS)


# --- extubation cohort -------------------------------------------------------------

class _Cohort:
    """The stored events and the cohort made from them, both in buckets of admissions."""

    def __init__(self, store: TableStore, ages: DataFrame):
        self.events, self.cohort, self.ages = store.parts("in_extubation"), store.parts("extubation_cohort"), ages

    def update(self, airway: DataFrame, batch_id: int) -> None:
        """Add ``airway`` and rebuild the cohort where it has an extubation, from the events of the same buckets."""
        self.events.append(_bucketed(airway, "hadm_id"), BUCKET, batch_id)
        touched = _touched(airway.where(F.col("procedure") == EXTUBATION), "hadm_id")
        rebuilt = index_cohort(self.events.read(touched).select(*IN_EXTUBATION_COLUMNS), self.ages)
        self.cohort.replace(_bucketed(rebuilt, "hadm_id"), BUCKET, touched, batch_id)


def cohort_handler(store: TableStore, ages: DataFrame):
    current = _Cohort(store, ages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        current.update(procedure_events(batch.select(*PROCEDURE_COLUMNS)), batch_id)
        batch.unpersist()
    return handle


def start_cohort(stream: DataFrame, ages: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Keep ``extubation_cohort`` equal to the batch cohort while procedure events arrive.

    ``ages`` is the static ``hadm_id, age`` lookup.  Ranks of stored anchors are
    recomputed whenever an extubation of their admission arrives, however late.
    """
    return _start(stream, cohort_handler(store, ages), checkpoint, "extubation_cohort")


def stored_cohort(store: TableStore) -> DataFrame:
    return store.parts("extubation_cohort").read().select(*COHORT_COLUMNS)


# --- outcome labels -------------------------------------------------------------------

def label_inputs(procedures: DataFrame, ventilation: DataFrame) -> DataFrame:
    """One stream of both inputs of the labels, tagged by source."""
    p = procedures.select(F.lit("procedure").alias("source"), "subject_id", "hadm_id", "stay_id", "itemid",
                          "starttime", F.lit(None).cast("timestamp_ntz").alias("endtime"),
                          F.lit(None).cast("string").alias("ventilation_status"))
    v = ventilation.select(F.lit("ventilation").alias("source"), F.lit(None).cast("bigint").alias("subject_id"),
                           F.lit(None).cast("bigint").alias("hadm_id"), "stay_id",
                           F.lit(None).cast("bigint").alias("itemid"), "starttime", "endtime", "ventilation_status")
    return p.unionByName(v)


def labels_handler(store: TableStore, admissions: DataFrame):
    current = _Cohort(store, admissions.select("hadm_id", "age"))
    periods, stored = store.parts("ventilation_durations"), store.parts("extubation_labels")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        airway = procedure_events(batch.where(F.col("source") == "procedure").select(*PROCEDURE_COLUMNS))
        vent = batch.where(F.col("source") == "ventilation").select(*VENTILATION_COLUMNS)
        current.update(airway, batch_id)
        periods.append(_bucketed(vent, "stay_id"), BUCKET, batch_id)
        by_airway = airway.where(F.col("procedure").isin(EXTUBATION, INTUBATION)).select("hadm_id")
        # Ventilation rows name only their stay; the cohort's ids lead to the admission.
        by_vent = current.cohort.read().join(vent.select("stay_id").distinct(), "stay_id", "left_semi").select("hadm_id")
        touched = _touched(by_airway.unionByName(by_vent), "hadm_id")
        cohort = current.cohort.read(touched).select(*COHORT_COLUMNS)
        stays = periods.read(_touched(cohort, "stay_id")).select(*VENTILATION_COLUMNS)
        labels = outcome_labels(cohort, current.events.read(touched).select(*IN_EXTUBATION_COLUMNS), admissions, stays.join(
            cohort.select("stay_id").distinct(), "stay_id", "left_semi"))
        stored.replace(_bucketed(labels, "hadm_id"), BUCKET, touched, batch_id)
        batch.unpersist()
    return handle


def start_labels(procedures: DataFrame, ventilation: DataFrame, admissions: DataFrame, store: TableStore,
                 checkpoint: str) -> StreamingQuery:
    """Keep ``extubation_labels`` (and the cohort it needs) current as both inputs arrive.

    Label buckets are recomputed when an extubation or intubation of their
    admission arrives or a ventilation period of one of their stays does; an
    anchor that becomes excluded disappears with its bucket's rewrite.
    """
    return _start(label_inputs(procedures, ventilation), labels_handler(store, admissions), checkpoint,
                  "extubation_labels")


def stored_labels(store: TableStore) -> DataFrame:
    return store.parts("extubation_labels").read().select(*LABEL_COLUMNS)


# --- vital-sign window means ---------------------------------------------------------

SUMS = "vital_window_sums"


def _sum_columns() -> list[str]:
    return [c for m in VITAL_MEASURES for c in (f"s_{m}", f"n_{m}")]


def initialize_vital_means(store: TableStore, anchors: DataFrame) -> None:
    """Start the stored sums with one row per anchor stay and no readings yet."""
    empty = anchors.select("stay_id").distinct().select("stay_id", *[c for m in VITAL_MEASURES for c in (
        F.lit(0.0).alias(f"s_{m}"), F.lit(0).cast("bigint").alias(f"n_{m}"))])
    store.parts(SUMS).replace(_bucketed(empty, "stay_id"), BUCKET, range(BUCKETS))


def vital_means_handler(store: TableStore, anchors: DataFrame):
    keyed, sums = anchors.select("stay_id", "subject_id", "extubate_time"), store.parts(SUMS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= sums.applied:  # stopped after the sums were stored
            return
        readings = batch.select("subject_id", "charttime", *[e.alias(m) for m, e in _vital_readings().items()])
        pairs = range_join(keyed, readings, ["subject_id"], "charttime", TimeWindow.lookback(LOOKBACK),
                           "extubate_time")
        new = pairs.groupBy("stay_id").agg(*[
            agg for m in VITAL_MEASURES for agg in (F.sum(F.col(m).cast("double")).alias(f"s_{m}"), F.count(m).alias(f"n_{m}"))]).persist()
        touched = _touched(new, "stay_id")
        both = sums.read(touched).select("stay_id", *_sum_columns()).unionByName(new)
        added = both.groupBy("stay_id").agg(*[F.sum(c).alias(c) for c in _sum_columns()])
        sums.replace(_bucketed(added, "stay_id"), BUCKET, touched, batch_id)
        new.unpersist()
    return handle


def start_vital_means(stream: DataFrame, anchors: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Maintain four-hour vital-sign means per anchor stay while readings arrive.

    The state is a sum and count per stay and measure, bucketed
    by stay.  Each batch adds the readings that fall in some anchor's window to
    the touched buckets only.  New sums and the number of their batch are stored in one step,
    so a batch replayed after a restart is not added twice.
    """
    return _start(stream, vital_means_handler(store, anchors), checkpoint, "vital_window_means")


def stored_vital_means(store: TableStore) -> DataFrame:
    sums = store.parts(SUMS).read()
    return sums.select("stay_id", *[
        F.try_divide(F.col(f"s_{m}").cast("double"), F.col(f"n_{m}").cast("double")).alias(m)
        for m in VITAL_MEASURES])
