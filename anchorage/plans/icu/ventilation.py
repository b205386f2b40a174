"""Outcomes counted in time on the ventilator: ventilator-free days, and unplanned extubations per ventilated day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.functions.time import MICROS, shift_time
from anchorage.operators.coverage import covered_time
from anchorage.operators.temporal import TimeWindow, lookup_join, range_join
from anchorage.plans.icu.codes import INTUBATION, INVASIVE_STATUS, REINTUBATION_HORIZON, UNPLANNED_EXTUBATIONS

_DAY = float(MICROS["day"])


def ventilation_periods(ventilation: DataFrame, icustays: DataFrame) -> DataFrame:
    """Invasive ventilation of known stays; an open period ends when the patient leaves the unit."""
    stays = icustays.select("stay_id", "subject_id", "hadm_id", "first_careunit", "outtime")
    return ventilation.where(F.col("ventilation_status") == INVASIVE_STATUS).join(stays, "stay_id").withColumn(
        "endtime", F.coalesce("endtime", "outtime")).where("endtime > starttime")


def ventilator_free_days(ventilation: DataFrame, icustays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per admission, the days alive and off the ventilator in the 28 days after ventilation first starts.

    Patients who die within that time have none.
    """
    periods = ventilation_periods(ventilation, icustays).select("hadm_id", "starttime", "endtime")
    starts = periods.groupBy("hadm_id").agg(F.min("starttime").alias("vent_start"))
    until = shift_time("vent_start", REINTUBATION_HORIZON)
    within = periods.join(starts, "hadm_id").withColumn("endtime", F.least("endtime", until))
    days = F.coalesce("covered", F.lit(0)) / F.lit(_DAY)
    out = starts.join(covered_time(within, ["hadm_id"], "starttime", "endtime"), "hadm_id", "left").withColumn("ventilated_days", days)
    out = lookup_join(out, admissions, ["hadm_id"], ["deathtime"]).withColumn(
        "died", F.when(F.col("deathtime") <= until, 1).otherwise(0))
    free = F.when(F.col("died") == 1, 0.0).otherwise(F.lit(float(REINTUBATION_HORIZON.days)) - F.col("ventilated_days"))
    return out.select("hadm_id", "vent_start", "ventilated_days", "died", free.alias("ventilator_free_days"))


def unplanned_extubation_rates(in_extubation: DataFrame, ventilation: DataFrame, icustays: DataFrame, patients: DataFrame) -> DataFrame:
    """Unplanned extubations per 1,000 days of invasive ventilation, and how many were followed by an intubation within 28 days.

    One row per first care unit and period; events without a known stay or patient have rows of their own.
    """
    group = ["first_careunit", "anchor_year_group"]
    places = lookup_join(icustays.select("stay_id", "subject_id", "first_careunit"), patients, ["subject_id"], ["anchor_year_group"])
    time = covered_time(ventilation_periods(ventilation, icustays), ["stay_id"], "starttime", "endtime")
    removed = in_extubation.where(F.col("procedure").isin(*UNPLANNED_EXTUBATIONS)).select("hadm_id", "stay_id", "charttime").distinct()
    tubes = in_extubation.where(F.col("procedure") == INTUBATION).select("hadm_id", F.col("charttime").alias("intubated"))
    again = range_join(removed.select("hadm_id", "charttime").distinct(), tubes, ["hadm_id"], "intubated",
                       TimeWindow.horizon(REINTUBATION_HORIZON), "charttime").select("hadm_id", "charttime").distinct()
    removed = removed.join(again.withColumn("again", F.lit(1)), ["hadm_id", "charttime"], "left").select(
        "stay_id", F.lit(1).alias("unplanned"), F.coalesce("again", F.lit(0)).alias("reintubated"))
    counted = time.unionByName(removed, allowMissingColumns=True)
    sums = lookup_join(counted, places, ["stay_id"], group).groupBy(*group).agg(
        (F.coalesce(F.sum("covered"), F.lit(0)) / F.lit(_DAY)).alias("ventilation_days"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("unplanned", "reintubated")])
    return sums.withColumn("rate", F.try_divide(F.lit(1000.0) * F.col("unplanned"), "ventilation_days"))
