"""Stages 1-3 of the study: airway events, the extubation cohort, outcome labels."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.functions.time import rounded_elapsed
from anchorage.operators.aggregates import first_time, total_duration
from anchorage.operators.rank import spread_rank
from anchorage.operators.select import (anchor_window, decode_codes, exclusion_flag, filter_code_set,
                                        filter_equals)
from anchorage.operators.sets import distinct_events
from anchorage.operators.temporal import TimeWindow, lookup_join, range_join
from anchorage.plans.icu.codes import (EXTUBATION, INTUBATION, LOOKBACK, MIN_AGE, NIV_STATUSES,
                                       PROCEDURE_LABELS, REINTUBATION_HORIZON)

IN_EXTUBATION_COLUMNS = ["subject_id", "hadm_id", "stay_id", "charttime", "procedure"]
COHORT_COLUMNS = ["subject_id", "hadm_id", "stay_id", "extubate_time", "age", "ext_num",
                  "starttime", "endtime", "excluded"]
LABEL_COLUMNS = ["hadm_id", "stay_id", "deathtime", "time_to_death", "dischtime", "time_to_disch",
                 "reintubate_time", "time_to_reintubation", "niv_time", "niv_duration", "time_to_niv"]


def procedure_events(procedureevents: DataFrame) -> DataFrame:
    """Stage 1: airway procedures labelled by code; ``charttime`` is the start.

    A narrow scan-filter-project: the code filter reaches the Parquet scan.
    Repeated input rows stay repeated.
    """
    airway = filter_code_set(procedureevents, "itemid", list(PROCEDURE_LABELS))
    return airway.select("subject_id", "hadm_id", "stay_id", F.col("starttime").alias("charttime"),
                         decode_codes("itemid", PROCEDURE_LABELS).alias("procedure"))


def index_cohort(in_extubation: DataFrame, ages: DataFrame) -> DataFrame:
    """Stage 2: one anchor per distinct extubation, ranked within its admission.

    ``ext_num`` is the rank by time within ``hadm_id`` (ties share a rank),
    computed day by day so no admission gathers in one task;
    ``excluded`` is 1 for patients under 18 or for later extubations of an
    admission, and a missing age alone never excludes.  Excluded rows are kept.
    ``ages`` has ``hadm_id, age``.
    """
    ext = distinct_events(
        filter_equals(in_extubation, "procedure", EXTUBATION)
        .select("subject_id", "hadm_id", "stay_id", F.col("charttime").alias("extubate_time")),
        ["subject_id", "hadm_id", "stay_id", "extubate_time"])
    ranked = spread_rank(ext, ["hadm_id"], "extubate_time", "ext_num")
    aged = lookup_join(ranked, ages, ["hadm_id"], ["age"])
    windowed = anchor_window(aged, "extubate_time", LOOKBACK)
    flag = exclusion_flag([F.col("age") < MIN_AGE, F.col("ext_num") > 1])
    return windowed.withColumn("excluded", flag).select(*COHORT_COLUMNS)


def first_reintubation(anchors: DataFrame, in_extubation: DataFrame) -> DataFrame:
    """Earliest intubation in ``(T, T + 28 d]`` of the same admission, per ``hadm_id``.

    ``anchors`` has ``hadm_id, extubate_time``; anchors of one admission pool.
    """
    intub = filter_equals(in_extubation, "procedure", INTUBATION).select("hadm_id", "charttime")
    pairs = range_join(anchors.select("hadm_id", "extubate_time"), intub, ["hadm_id"], "charttime",
                       TimeWindow.horizon(REINTUBATION_HORIZON), "extubate_time")
    return pairs.groupBy("hadm_id").agg(first_time("reintubate_time", "charttime").expr())


def first_niv(anchors: DataFrame, ventilation_durations: DataFrame,
              statuses: Sequence[str] = NIV_STATUSES) -> DataFrame:
    """First non-invasive support starting at or after T in the anchor's stay, and
    the total days of such support, pooled per ``hadm_id``.

    ``anchors`` has ``hadm_id, stay_id, extubate_time``.  There is no upper
    bound, so the join is salted rather than bucketed.
    """
    niv = ventilation_durations.where(F.col("ventilation_status").isin(list(statuses))) \
        .select("stay_id", "starttime", "endtime")
    pairs = range_join(anchors.select("hadm_id", "stay_id", "extubate_time"), niv, ["stay_id"], "starttime",
                       TimeWindow.followup(), "extubate_time")
    return pairs.groupBy("hadm_id").agg(
        first_time("niv_time", "starttime").expr(),
        total_duration("niv_duration", "starttime", "endtime", "day").expr())


def death_and_discharge(anchors: DataFrame, admissions: DataFrame) -> DataFrame:
    """Death and discharge times of each anchor's admission and days to each."""
    times = lookup_join(anchors.select("hadm_id", "stay_id", "extubate_time"), admissions, ["hadm_id"],
                        ["deathtime", "dischtime"])
    return times.select(
        "hadm_id", "stay_id",
        "deathtime", rounded_elapsed("extubate_time", "deathtime", "day").alias("time_to_death"),
        "dischtime", rounded_elapsed("extubate_time", "dischtime", "day").alias("time_to_disch"),
        "extubate_time")


def reintubation_labels(anchors: DataFrame, in_extubation: DataFrame) -> DataFrame:
    """Per anchor: first reintubation within the horizon and days until it."""
    re = first_reintubation(anchors, in_extubation)
    out = anchors.select("hadm_id", "stay_id", "extubate_time").join(re, "hadm_id", "left")
    return out.select("hadm_id", "stay_id", "reintubate_time",
                      rounded_elapsed("extubate_time", "reintubate_time", "day").alias("time_to_reintubation"))


def niv_labels(anchors: DataFrame, ventilation_durations: DataFrame,
               statuses: Sequence[str] = NIV_STATUSES) -> DataFrame:
    """Per anchor: first later non-invasive support, its total days, days until it."""
    niv = first_niv(anchors, ventilation_durations, statuses)
    out = anchors.select("hadm_id", "stay_id", "extubate_time").join(niv, "hadm_id", "left")
    return out.select("hadm_id", "stay_id", "niv_time", "niv_duration",
                      rounded_elapsed("extubate_time", "niv_time", "day").alias("time_to_niv"))


def outcome_labels(cohort: DataFrame, in_extubation: DataFrame, admissions: DataFrame,
                   ventilation_durations: DataFrame, statuses: Sequence[str] = NIV_STATUSES) -> DataFrame:
    """Stage 3: one label row per included anchor (stays may be null).

    Follow-up is pooled per admission, so tied anchors of one admission share
    their reintubation and non-invasive support values.
    """
    co = cohort.where(F.col("excluded") == 0).select("hadm_id", "stay_id", "extubate_time")
    re = first_reintubation(co, in_extubation)
    niv = first_niv(co, ventilation_durations, statuses)
    base = death_and_discharge(co, admissions)
    out = base.join(re, "hadm_id", "left").join(niv, "hadm_id", "left")
    return out.select(
        "hadm_id", "stay_id", "deathtime", "time_to_death", "dischtime", "time_to_disch",
        "reintubate_time", rounded_elapsed("extubate_time", "reintubate_time", "day").alias("time_to_reintubation"),
        "niv_time", "niv_duration", rounded_elapsed("extubate_time", "niv_time", "day").alias("time_to_niv"))
