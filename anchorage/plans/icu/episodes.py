"""Intubation episodes of an admission, and the course of its extubations over the following days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.time import MICROS, elapsed, elapsed_us
from anchorage.plans.icu.codes import INTUBATION
from anchorage.plans.icu.stages import death_and_discharge, first_reintubation

FOLLOW_UP_DAYS = 28


def airway_episodes(in_extubation: DataFrame) -> DataFrame:
    """One row for each intubation episode: when it began and ended, how, and after how many hours.

    An intubation opens an episode or joins the open one; any other procedure ends the open one, or is an
    episode by itself.  At one time, repeated intubations count once, of several ends the alphabetically first counts, and
    an end comes before an intubation.

    An event opens an episode exactly if no intubation stands right before it, so an episode's number is the number
    of such events so far.  Both are found day by day, and one row for each day of an admission carries them on.
    """
    tube = F.col("procedure") == INTUBATION
    events = in_extubation.where("charttime is not null and procedure is not null").groupBy("hadm_id", "charttime", tube.alias("tube")).agg(
        F.min("procedure").alias("procedure")).withColumn("day", F.to_date("charttime"))
    on_day = Window.partitionBy("hadm_id", "day").orderBy("charttime", "tube")
    days = Window.partitionBy("hadm_id").orderBy("day")

    def with_days(rows: DataFrame, by_day: DataFrame) -> DataFrame:
        by_day = by_day.withColumnsRenamed({"hadm_id": "__hadm", "day": "__day"})
        return rows.join(by_day, F.col("hadm_id").eqNullSafe(F.col("__hadm")) & (F.col("day") == F.col("__day"))).drop("__hadm", "__day")

    last = events.groupBy("hadm_id", "day").agg(F.max(F.struct("charttime", "tube"))["tube"].alias("last")).select(
        "hadm_id", "day", F.lag("last").over(days).alias("carried"))
    opened = with_days(events, last).withColumn(
        "opens", (~F.coalesce(F.lag("tube").over(on_day), "carried", F.lit(False))).cast("long"))
    before = opened.groupBy("hadm_id", "day").agg(F.sum("opens").alias("n")).select(
        "hadm_id", "day", (F.sum("n").over(days) - F.col("n")).alias("before"))
    numbered = with_days(opened, before).withColumn("episode", F.col("before") + F.sum("opens").over(on_day))
    end = F.struct("charttime", "procedure")
    found = numbered.groupBy("hadm_id", "episode").agg(
        F.min(F.when(F.col("tube"), F.col("charttime"))).alias("intubate_time"), F.count_if("tube").alias("intubations"),
        F.min(F.when(~F.col("tube"), end)).alias("end"))
    return found.select("hadm_id", "episode", "intubate_time", "intubations", F.col("end.charttime").alias("end_time"),
                        F.col("end.procedure").alias("end_procedure"), elapsed("intubate_time", "end.charttime", "hour").alias("hours"))


def outcome_states(anchors: DataFrame, in_extubation: DataFrame, admissions: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """How many anchors are event-free, reintubated, dead or discharged on each day after extubation.

    An anchor leaves the event-free state once, for its first event.  So it is counted once, on the day of
    that change, and the days' counts are added up; no row is made for each anchor and day.
    """
    times = death_and_discharge(anchors, admissions).join(first_reintubation(anchors, in_extubation), "hadm_id", "left").withColumn(
        "leaving", F.coalesce("deathtime", "dischtime"))
    returned = F.col("reintubate_time").isNotNull() & F.coalesce(F.col("leaving") >= F.col("reintubate_time"), F.lit(True))
    event = F.when(returned, F.col("reintubate_time")).otherwise(F.col("leaving"))
    state = F.when(returned, "reintubated").when(F.col("deathtime").isNotNull(), "died").when(F.col("dischtime").isNotNull(), "discharged")
    waited = F.greatest(F.lit(0), F.ceil(elapsed_us("extubate_time", event) / F.lit(MICROS["day"])))
    # At most one row for each day and state; changes after the last day stay event-free.
    changes = times.groupBy(state.alias("state"), F.least(waited, F.lit(days + 1)).cast("int").alias("day")).count()
    states = ["reintubated", "died", "discharged"]
    daily = changes.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("day")).join(changes.where(F.col("day") <= days), "day", "left")
    counts = daily.groupBy("day").agg(*[F.coalesce(F.sum(F.when(F.col("state") == s, F.col("count"))), F.lit(0)).alias(s) for s in states])
    so_far = Window.orderBy("day")
    total = changes.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("anchors"))
    added = counts.select("day", *[F.sum(s).over(so_far).alias(s) for s in states]).join(F.broadcast(total))
    return added.select("day", (F.col("anchors") - sum(F.col(s) for s in states)).alias("event_free"), *states,
                        F.try_divide(F.col("reintubated").cast("double"), F.col("anchors").cast("double")).alias("reintubated_share"))
