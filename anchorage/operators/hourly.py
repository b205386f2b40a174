"""Feature blocks for many full clock hours of the same patients or stays.

An anchor join pairs every event with all the hours whose windows hold it.  Here each event is read once: it is
summed up with the others of its key and hour, and the sums are then combined into windows.

* Bounded windows meet their events by key and day.  One shuffle serves both steps, a long stay spreads over many tasks,
  and events of days that no window asks for go no further.
* Windows over all history run along the hours of a key: a task holds one row for each of them, however many events that key has.
"""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from functools import reduce
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.time import bucket_id
from anchorage.operators.aggregates import Agg
from anchorage.operators.blocks import Block
from anchorage.operators.temporal import TimeWindow

_HOUR = timedelta(hours=1)
# Blocks of one source are summed up together up to this many values: thirty means at once took three times as long as seventeen.
MAX_VALUES = 20
_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def _length(window: TimeWindow) -> int | None:
    """The n of ``[T - n hours, T)``; None for all history before T."""
    whole = window.lower is None or window.lower % _HOUR == timedelta(0)
    if window.upper != timedelta(0) or window.upper_closed or not window.lower_closed or not whole:
        raise ValueError("hourly windows end right before T and begin a whole number of hours earlier")
    return None if window.lower is None else -(window.lower // _HOUR)


def _partials(agg: Agg, value: str) -> list[Column]:
    """What one hour contributes to ``agg``, from the column ``value``."""
    if agg.function == "avg":
        return [F.sum(value).alias(f"{agg.name}__sum"), F.count(value).alias(f"{agg.name}__n")]
    if agg.function == "count_distinct":
        return [F.collect_set(value).alias(agg.name)]
    return [_MERGE[agg.function](value).alias(agg.name)]


def _combined(agg: Agg, part: Callable[[str], Column], over: Callable[[Column], Column] = lambda c: c) -> Column:
    """``agg`` from hourly contributions; ``part`` names one, and ``over`` puts an aggregate over its window."""
    if agg.function == "avg":
        out = F.try_divide(over(F.sum(part(f"{agg.name}__sum"))), over(F.sum(part(f"{agg.name}__n"))))
    elif agg.function == "count_distinct":
        out = F.size(F.array_distinct(F.flatten(over(F.collect_list(part(agg.name))))))
    else:
        out = over(_MERGE[agg.function](part(agg.name)))
    return (out if agg.divisor is None else out / F.lit(agg.divisor)).alias(agg.name)


def _day(hour: Column) -> Column:
    return F.floor(hour / F.lit(24))


def _recent(asked: DataFrame, events: DataFrame, keys: list[str], parts: list[Column], members: Sequence[Block]) -> DataFrame:
    """Bounded windows: an event meets the asked hours of each day that it can count for, as one row for each day of a key."""
    longest = max(_length(b.window) for b in members)
    at, by_day = F.col("__at"), [*keys, "__day"]
    hours = asked.groupBy(*keys, _day(F.col("__hour")).alias("__day")).agg(F.collect_set("__hour").alias("__hours"))
    days = F.explode(F.sequence(_day(at + F.lit(1)), _day(at + F.lit(longest)))).alias("__day")
    sums = events.select("*", days).join(hours, by_day).groupBy(*by_day, "__hours", "__at").agg(*parts)
    later = F.array_intersect("__hours", F.sequence(at + F.lit(1), at + F.lit(longest)))
    pairs = sums.select("*", F.explode(later).alias("__hour"))

    def within(length: int) -> Callable[[str], Column]:
        return F.col if length == longest else lambda name: F.when(F.col("__hour") - at <= F.lit(length), F.col(name))

    found = pairs.groupBy(*by_day, "__hour").agg(*[_combined(agg, within(_length(b.window))) for b in members for agg in b.aggs])
    return found.drop("__day")


def _history(asked: DataFrame, events: DataFrame, keys: list[str], parts: list[Column], members: Sequence[Block]) -> DataFrame:
    """Windows over everything before T, along the hours of each key."""
    sums = events.groupBy(*keys, F.col("__at").alias("__hour")).agg(*parts).withColumn("__asked", F.lit(False))
    line = sums.unionByName(asked.distinct().withColumn("__asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy(*keys).orderBy("__hour").rangeBetween(Window.unboundedPreceding, -1)
    found = [_combined(agg, F.col, lambda c: c.over(before)) for b in members for agg in b.aggs]
    return line.select(*keys, "__hour", "__asked", *found).where("__asked").drop("__asked")


def summarize_hours(moments: DataFrame, blocks: Sequence[Block], sources: Mapping[str, DataFrame], moment: str) -> DataFrame:
    """``moments`` with every block's aggregates, each as ``summarize`` gives it for an anchor at that time.

    ``moment`` holds full clock hours.  Windows are whole hours before T or all history; aggregates must not depend on T.
    Rows of ``moments`` are kept as they are, repeated ones and those with null keys too.
    """
    groups: dict[tuple, list[list[Block]]] = {}
    width: Counter = Counter()
    for b in blocks:
        if b.residual is not None:
            raise ValueError(f"block {b.name} tests events against T")
        members = groups.setdefault((b.source, b.on, b.time, _length(b.window) is None), [[]])
        if members[-1] and sum(len(m.aggs) for m in [*members[-1], b]) > MAX_VALUES:
            members.append([])
        members[-1].append(b)
        width[tuple(a for a, _ in b.on)] += len(b.aggs)
    base = result = moments.withColumn("__hour", bucket_id(moment, 1))
    # Results with the same keys are joined one after another, the widest last, so that no wide row is shuffled again.
    # Each source's values travel through the joins as one struct, which is copied whole.
    ordered = sorted(((group, members) for group, parts in groups.items() for members in parts),
                     key=lambda g: (width[k := tuple(a for a, _ in g[0][1])], k))
    for i, ((source, on, time, unbounded), members) in enumerate(ordered):
        keys = [a for a, _ in on]
        masks = [b.where for b in members]
        events = sources[source].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (time, *[e for _, e in on])]))
        if all(masks):
            events = events.where(" OR ".join(f"({m})" for m in masks))
        names = [f"__value{i}" for i in range(sum(len(b.aggs) for b in members))]
        aggs = [(agg, b.where) for b in members for agg in b.aggs]
        events = events.select(*[F.col(e).alias(a) for a, e in on], bucket_id(time, 1).alias("__at"),
                               *[F.expr(agg.masked(mask)).alias(n) for n, (agg, mask) in zip(names, aggs)])
        parts = [p for n, (agg, _) in zip(names, aggs) for p in _partials(agg, n)]
        asked = base.select(*keys, "__hour").where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        found = (_history if unbounded else _recent)(asked, events, keys, parts, members)
        packed = F.struct(*[agg.name for agg, _ in aggs]).alias(f"__found{i}")
        result = result.join(found.select(*keys, "__hour", packed), [*keys, "__hour"], "left")
    values = result.select(*moments.columns, *[f"__found{i}.*" for i in range(len(ordered))])
    return values.select(*moments.columns, *[agg.final() for b in blocks for agg in b.aggs])
