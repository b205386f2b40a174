"""Anchor-relative joins: attribute lookups, time-range joins and point-in-time lookups.

Every join here is keyed by an equality (patient, admission or stay) and tests
event times against bounds derived from the anchor time T.  The key equality is
always a top-level conjunct, so Spark plans a hash or sort-merge join with the
time test as a residual, never a nested loop.

Scale notes
-----------
* A bounded window ``[T - 4h, T)`` adds a time bucket to the join key: each event
  carries the bucket of its time, and each anchor is repeated for the few
  buckets its window touches.  Every (anchor, event) pair then meets in exactly
  one bucket, and a patient with a tenth of all readings spreads over as many
  join tasks as they have buckets instead of landing in one.
* An unbounded window (all history before T, all follow-up after T) cannot be
  bucketed, so the event side is split by a hash salt and anchors are repeated
  once per salt value.  Again every pair meets exactly once.
* Joins are inner joins of events to anchors; the caller aggregates and then
  left-joins back to the anchors to give anchors without matches their empty
  values.  Inner joins let Spark broadcast the (small, stored) anchor side when
  its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and let
  adaptive execution split skewed partitions of either side otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.time import bucket_id, shift_time

# Number of hash salts for joins whose window has no bound on one side.
UNBOUNDED_SALTS = 8
# Bucket widths (hours) that tile a day; the range join picks the smallest one
# that is at least the window length, or whole days for longer windows.
_DAY_DIVISORS = (1, 2, 3, 4, 6, 8, 12, 24)
# Nested blocks of validity intervals: level n holds blocks of 4^n hours, the top one of about 1,900 years.
TOP_LEVEL = 12

_EV = "__e_"


@dataclass(frozen=True)
class TimeWindow:
    """Event times relative to the anchor time T.

    ``lower`` and ``upper`` are offsets from T (``None`` = unbounded), with
    ``lower_closed`` / ``upper_closed`` saying whether each bound is included.
    """

    lower: timedelta | None
    upper: timedelta | None
    lower_closed: bool = True
    upper_closed: bool = False

    @staticmethod
    def lookback(length: timedelta) -> "TimeWindow":
        """``[T - length, T)``: the anchor's own lookback window."""
        return TimeWindow(-length, timedelta(0), True, False)

    @staticmethod
    def history(until: timedelta = timedelta(0)) -> "TimeWindow":
        """``(-inf, T + until)``: everything strictly before."""
        return TimeWindow(None, until, True, False)

    @staticmethod
    def horizon(length: timedelta) -> "TimeWindow":
        """``(T, T + length]``: follow-up up to a horizon."""
        return TimeWindow(timedelta(0), length, False, True)

    @staticmethod
    def followup() -> "TimeWindow":
        """``[T, inf)``: everything at or after T."""
        return TimeWindow(timedelta(0), None, True, False)

    @property
    def bounded(self) -> bool:
        return self.lower is not None and self.upper is not None

    def length_hours(self) -> float:
        return (self.upper - self.lower).total_seconds() / 3600.0


def choose_bucket_hours(window: TimeWindow) -> int:
    """Bucket width for a bounded window: the window length, at most one day."""
    length = window.length_hours()
    for width in _DAY_DIVISORS:
        if width >= length:
            return width
    return 24


def _and(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _pairs(on: Mapping[str, str] | Sequence[str]) -> dict[str, str]:
    if isinstance(on, Mapping):
        return dict(on)
    return {c: c for c in on}


def lookup_join(anchors: DataFrame, dim: DataFrame, on: Mapping[str, str] | Sequence[str],
                columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Left equi-join attaching attribute columns of a dimension table.

    ``columns`` lists dimension columns to attach, or maps new names to them.
    Anchors without a dimension row get nulls; a repeated dimension key repeats
    the anchor, as a plain left join does.
    """
    keys = _pairs(on)
    names = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    dim_sel = dim.select(*[F.col(d).alias(_EV + a) for a, d in keys.items()],
                         *[F.col(src).alias(dst) for dst, src in names.items()])
    cond = _and(anchors[a] == dim_sel[_EV + a] for a in keys)
    joined = anchors.join(dim_sel, cond, "left")
    return joined.select(*[anchors[c] for c in anchors.columns], *[dim_sel[c] for c in names])


def range_join(anchors: DataFrame, events: DataFrame, on: Mapping[str, str] | Sequence[str],
               time: str, window: TimeWindow, anchor_time: str, *,
               bucket_hours: int | None = None, salts: int | None = None,
               residual: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Inner join of events to anchors on keys and a time window around T.

    Returns one row per matching (anchor, event) pair with all anchor columns
    and the event columns (an event column named like an anchor column is
    dropped, so project the event side first).  ``residual`` is an extra
    condition over the output columns, such as a test on the event's end time.
    """
    keys = _pairs(on)
    carry = [c for c in events.columns if c not in anchors.columns]
    needed = list(dict.fromkeys([*keys.values(), time, *carry]))
    t = F.col(_EV + time)
    a_extra: dict[str, Column] = {}
    e_extra: dict[str, Column] = {}
    if window.lower is not None:
        a_extra["__lo"] = shift_time(anchor_time, window.lower)
    if window.upper is not None:
        a_extra["__hi"] = shift_time(anchor_time, window.upper)
    if window.bounded:
        width = bucket_hours or choose_bucket_hours(window)
        a_extra["__b"] = F.explode(F.sequence(bucket_id(a_extra["__lo"], width), bucket_id(a_extra["__hi"], width)))
        e_extra["__b"] = bucket_id(t, width)
    else:
        n = salts or UNBOUNDED_SALTS
        if n > 1:
            a_extra["__s"] = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
            e_extra["__s"] = F.pmod(F.xxhash64(*[F.col(_EV + c) for c in needed]), F.lit(n)).cast("int")
    an = anchors.select("*", *[e.alias(k) for k, e in a_extra.items()])
    ev = events.where(F.col(time).isNotNull()).select(*[F.col(c).alias(_EV + c) for c in needed])
    if e_extra:
        ev = ev.select("*", *[e.alias(k) for k, e in e_extra.items()])
    conds: list[Column] = [an[k] == ev[k] for k in e_extra]
    conds.extend(an[a] == ev[_EV + e] for a, e in keys.items())
    if window.lower is not None:
        conds.append(ev[_EV + time] >= an["__lo"] if window.lower_closed else ev[_EV + time] > an["__lo"])
    if window.upper is not None:
        conds.append(ev[_EV + time] <= an["__hi"] if window.upper_closed else ev[_EV + time] < an["__hi"])
    joined = an.join(ev, _and(conds), "inner")
    out = joined.select(*[an[c] for c in anchors.columns], *[ev[_EV + c].alias(c) for c in carry])
    if residual is not None:
        out = out.where(residual(out))
    return out


def interval_endpoints(intervals: DataFrame, start: str, end: str, point: str = "point") -> DataFrame:
    """One row per non-null endpoint of each interval, the time in ``point``.

    An endpoint join is a point range join over these rows: an interval
    counts when its start or its end lies in the window.  An interval with both
    ends inside appears twice, which changes no flag or distinct count.
    """
    others = [c for c in intervals.columns if c not in (start, end)]
    ends = F.explode(F.array(F.col(start), F.col(end))).alias(point)
    return intervals.select(*others, F.col(start), F.col(end), ends).where(F.col(point).isNotNull())


def _block_level(first: Column, last: Column) -> Column:
    """The lowest level whose blocks are at least as long as the hours from ``first`` to ``last``."""
    hours = last - first + F.lit(1)
    return sum((F.when(hours > F.lit(4 ** level), 1).otherwise(0) for level in range(TOP_LEVEL)), F.lit(0))


def valid_at_join(anchors: DataFrame, intervals: DataFrame, on: Mapping[str, str] | Sequence[str],
                  start: str, end: str, anchor_time: str) -> DataFrame:
    """Inner point-in-time join: intervals with ``start < T <= end``.

    Not deduplicated: overlapping intervals give one row each.  Time is cut into
    nested blocks, four of one level making one of the next.  An interval
    is filed on the level of its own length, where it touches two blocks at most, and
    an anchor looks into one block of each level.  So one equality join serves
    intervals of every length, and long ones are not repeated for each hour.
    """
    keys = _pairs(on)
    carry = [c for c in intervals.columns if c not in anchors.columns]
    needed = list(dict.fromkeys([*keys.values(), start, end, *carry]))
    iv = intervals.select(*[F.col(c).alias(_EV + c) for c in needed]).where(F.col(_EV + end) > F.col(_EV + start))
    first, last = bucket_id(F.col(_EV + start), 1), bucket_id(F.col(_EV + end), 1)
    width = F.expr("cast(power(4, __level) as bigint)")
    filed = iv.withColumns({"__first": first, "__last": last}).withColumn(
        "__level", _block_level(F.col("__first"), F.col("__last"))).withColumn(
        "__block", F.explode(F.sequence(F.floor(F.col("__first") / width), F.floor(F.col("__last") / width))))
    an = anchors.withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL)))).withColumn(
        "__block", F.floor(bucket_id(anchor_time, 1) / width))
    conds = [an["__level"] == filed["__level"], an["__block"] == filed["__block"], *(an[a] == filed[_EV + e] for a, e in keys.items()),
             an[anchor_time] > filed[_EV + start], an[anchor_time] <= filed[_EV + end]]
    return an.join(filed, _and(conds), "inner").select(
        *[an[c] for c in anchors.columns], *[filed[_EV + c].alias(c) for c in carry])


def with_unmatched(anchors: DataFrame, matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join semantics from an inner match: anchors without any match get one
    row with null match columns.  ``keys`` identify an anchor."""
    extra = [c for c in matches.columns if c not in anchors.columns]
    m = matches.select(*keys, *extra)
    return anchors.join(m, list(keys), "left")


def surrounding_values(anchors: DataFrame, events: DataFrame, on: Mapping[str, str] | Sequence[str],
                       time: str, value: str, anchor_time: str) -> DataFrame:
    """For each distinct key and T: ``previous``, the last event at or before T, and ``next``, the first at or after it.

    Both are structs of ``t`` and ``v``, null where there is no such event.  Events at the same time count as
    one with the smallest value.  Events without a time are ignored, and so are null keys.

    No event is paired with every anchor of its key.  Each day of a key is sorted once, events and anchors together; beyond T's own day,
    one row for each day of the key, with its first and last event, leads to the nearest day that has any.
    """
    keys = _pairs(on)
    names = [f"__k{i}" for i in range(len(keys))]
    reading = F.struct(F.col("t"), F.col("v"))
    present = _and(F.col(k).isNotNull() for k in names)
    events = events.select(*[F.col(e).alias(k) for k, e in zip(names, keys.values())], F.col(time).alias("t"), F.col(value).alias("v"))
    events = events.where(present & F.col("t").isNotNull()).groupBy(*names, "t").agg(F.min("v").alias("v")).withColumn(
        "day", F.to_date("t")).withColumn("reading", reading)
    wanted = anchors.select(*[F.col(a).alias(k) for k, a in zip(names, keys)], F.col(anchor_time).alias("t")).where(
        present & F.col("t").isNotNull()).distinct().withColumn("day", F.to_date("t"))

    points = events.select(*names, "day", "t", "reading").unionByName(wanted.withColumn("reading", F.lit(None).cast(events.schema["reading"].dataType)))
    in_day = Window.partitionBy(*names, "day")
    near = points.withColumn("previous", F.max("reading").over(in_day.orderBy("t").rangeBetween(Window.unboundedPreceding, 0))).withColumn(
        "next", F.min("reading").over(in_day.orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, 0)))
    near = near.where(F.col("reading").isNull()).select(*names, "day", "t", "previous", "next")

    none = F.lit(None).cast(events.schema["reading"].dataType)
    days = events.groupBy(*names, "day").agg(F.min("reading").alias("first"), F.max("reading").alias("last")).unionByName(
        wanted.select(*names, "day", none.alias("first"), none.alias("last"))).groupBy(*names, "day").agg(
        F.max("first").alias("first"), F.max("last").alias("last"))
    by_day = Window.partitionBy(*names)
    days = days.select(*names, "day", F.max("last").over(by_day.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                       F.min("first").over(by_day.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)).alias("after"))
    found = near.join(days, [*names, "day"], "left")
    return found.select(*[F.col(k).alias(a) for k, a in zip(names, keys)], F.col("t").alias(anchor_time),
                        F.coalesce("previous", "before").alias("previous"), F.coalesce("next", "after").alias("next"))


def nearest_value(anchors: DataFrame, events: DataFrame, on: Mapping[str, str] | Sequence[str],
                  time: str, value: str, anchor_time: str, group_keys: Sequence[str], out: str) -> DataFrame:
    """The value of the event closest in time to T, before or after it.

    Candidates are all events with the anchor's key.  The winner has the smallest
    absolute time gap; events with a null time come after all others; ties go to
    the earlier time, then the smaller value, null values last.  Anchors that share
    ``group_keys`` pool their candidates; those without any get null.
    """
    keys = _pairs(on)
    around = surrounding_values(anchors, events, on, time, value, anchor_time)
    timeless = events.where(F.col(time).isNull()).groupBy(*[F.col(e).alias(a) for a, e in keys.items()]).agg(F.min(value).alias("v"))
    pairs = anchors.select(*dict.fromkeys([*group_keys, *keys, anchor_time])).join(around, [*keys, anchor_time], "left").join(
        timeless, [*keys], "left")

    def candidate(t: Column, v: Column) -> Column:
        gap = F.abs(F.timestamp_diff("MICROSECOND", F.col(anchor_time), t))
        return F.struct(t.isNull().alias("t_null"), gap.alias("gap"), t.alias("t"), v.isNull().alias("v_null"), v.alias("v"))

    sides = [candidate(F.col(side)["t"], F.col(side)["v"]) for side in ("previous", "next")]
    best = pairs.groupBy(*group_keys).agg(F.min(F.least(*sides, candidate(F.lit(None).cast("timestamp_ntz"), F.col("v")))).alias("__best"))
    return anchors.join(best.select(*group_keys, F.col("__best.v").alias(out)), list(group_keys), "left")
