"""First purchase per user and week as the anchor, with a lookback mean and a follow-up.

The same operators as the clinical study, over a generic event log
(``user_id, ts, event_type, value``): the anchor is a user's first purchase of
each week, the lookback summary is the mean event value in the four hours
before it, and the outcome is the user's next error within 28 days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.functions.time import rounded_elapsed
from anchorage.operators import aggregates as A
from anchorage.operators.blocks import block, summarize
from anchorage.operators.temporal import TimeWindow, lookup_join

KEY = ["user_id", "week", "anchor_time"]
OUTPUT_COLUMNS = ["user_id", "week", "anchor_time", "excluded", "mean_value_4h", "next_error_time",
                  "days_to_next_error"]


def week_number(ts, origin: date) -> F.Column:
    """Whole weeks since ``origin``: floor(whole days since origin / 7)."""
    days = F.datediff(F.to_date(ts), F.lit(origin))
    return F.floor(days / F.lit(7)).cast("bigint")


def first_event_anchors(events: DataFrame, kind: str, origin: date) -> DataFrame:
    """The earliest event of ``kind`` per user and week (ties share the time).

    Events without a time cannot anchor anything and are skipped."""
    e = events.where((F.col("event_type") == kind) & F.col("ts").isNotNull()).select("user_id", week_number(F.col("ts"), origin).alias("week"),
                                                        "ts")
    return e.groupBy("user_id", "week").agg(F.min("ts").alias("anchor_time"))


def purchase_error_followup(events: DataFrame, customer: DataFrame, origin: date = date(2024, 1, 1),
                            lookback: timedelta = timedelta(hours=4),
                            horizon: timedelta = timedelta(days=28)) -> DataFrame:
    """One row per anchor: exclusion by negative balance, lookback mean, next error."""
    ev = events.select("user_id", "ts", "event_type", "value")
    anchors = first_event_anchors(ev, "purchase", origin)
    flagged = lookup_join(anchors, customer, {"user_id": "c_custkey"}, ["c_acctbal"])
    flagged = flagged.select(*KEY, F.when(F.col("c_acctbal") < 0, 1).otherwise(0).cast("int").alias("excluded"))
    blocks = [block("lookback", "events", ["user_id"], "ts", TimeWindow.lookback(lookback),
                    [A.window_mean("mean_value_4h", "value")]),
              block("next_error", "errors", ["user_id"], "ts", TimeWindow.horizon(horizon),
                    [A.first_time("next_error_time", "ts")])]
    sources = {"events": ev.select("user_id", "ts", "value"),
               "errors": ev.where(F.col("event_type") == "error").select("user_id", "ts")}
    summary = summarize(anchors, blocks, sources, KEY, "anchor_time")
    out = flagged.join(summary, KEY, "left")
    return out.select(*KEY, "excluded", "mean_value_4h", "next_error_time",
                      rounded_elapsed("anchor_time", "next_error_time", "day").alias("days_to_next_error"))
