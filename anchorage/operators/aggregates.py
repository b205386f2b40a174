"""Aggregates over anchor-event pairs, each with its value for an empty window.

An ``Agg`` names a function and the value it takes from each row.  Its expression can carry a row mask: when
several feature blocks share one source and one join, each block's event filter
becomes a mask on its own aggregates, so one scan and one join serve them all.
``empty`` is the final value for an anchor with no counted row (None = null).

Aggregates and masks are written as Spark SQL expression text and turned into
columns by one ``F.expr`` call each, which keeps building plans with a hundred
aggregates cheap on the driver.

Means and sums take doubles as stored, so their last digits may depend on the order of rows.  All aggregates are algebraic, so Spark computes them as partial
aggregates before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from anchorage.functions.time import MICROS


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: Any) -> str:
    """A Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float):
        return repr(value) + "D"
    if isinstance(value, int):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def equals(column: str, value: Any) -> str:
    """Mask text: ``column`` equals ``value`` exactly."""
    return f"{sql_name(column)} = {sql_literal(value)}"


def one_of(column: str, values) -> str:
    """Mask text: ``column`` is one of ``values`` (nulls never match)."""
    return f"{sql_name(column)} IN ({', '.join(sql_literal(v) for v in values)})"


def below(column: str, limit: float) -> str:
    """Mask text: ``column`` is strictly below ``limit``."""
    return f"{sql_name(column)} < {sql_literal(limit)}"


@dataclass(frozen=True, eq=False)
class Agg:
    """``function`` (avg, sum, min, max or count_distinct) of ``value``, divided by ``divisor`` if given."""

    name: str
    function: str
    value: str
    empty: Any = None
    dtype: str | None = None
    divisor: float | None = None

    def masked(self, mask: str | None = None) -> str:
        """The value of a row, null for rows outside the mask."""
        return self.value if mask is None else f"CASE WHEN {mask} THEN {self.value} END"

    def sql(self, mask: str | None = None) -> str:
        value = self.masked(mask)
        e = f"count(DISTINCT {value})" if self.function == "count_distinct" else f"{self.function}({value})"
        if self.divisor is not None:
            e = f"{e} / {sql_literal(self.divisor)}"
        return f"CAST({e} AS {self.dtype})" if self.dtype else e

    def expr(self, mask: str | None = None) -> Column:
        return F.expr(self.sql(mask)).alias(self.name)

    def final(self) -> Column:
        c = sql_name(self.name)
        if self.empty is not None:
            c = f"coalesce({c}, {sql_literal(self.empty)})"
        if self.dtype:
            c = f"CAST({c} AS {self.dtype})"
        return F.expr(c).alias(self.name)


def _double(value: str) -> str:
    return f"CAST({value} AS DOUBLE)"


def _us(start: str, end: str) -> str:
    return f"timestampdiff(MICROSECOND, {start}, {end})"


def window_mean(name: str, col: str | None = None) -> Agg:
    """Unweighted mean of the non-null values; null when none."""
    src = sql_name(col or name)
    return Agg(name, "avg", _double(src))


def fallback_mean(name: str, primary: str, backup: str) -> Agg:
    """Per row the primary reading, else the backup, then the mean."""
    v = f"coalesce({sql_name(primary)}, {sql_name(backup)})"
    return Agg(name, "avg", _double(v))


def valid_range_mean(name: str, col: str, lo: float, hi: float) -> Agg:
    """Mean over values within ``[lo, hi]``; the row still counts elsewhere."""
    c = sql_name(col)
    v = f"CASE WHEN {c} BETWEEN {sql_literal(lo)} AND {sql_literal(hi)} THEN {c} END"
    return Agg(name, "avg", _double(v))


def window_min(name: str, col: str | None = None) -> Agg:
    """The lowest value; null when none."""
    src = sql_name(col or name)
    return Agg(name, "min", src)


def window_total(name: str, col: str) -> Agg:
    """Total of the non-null values; 0 when none."""
    src = sql_name(col)
    return Agg(name, "sum", _double(src), empty=0.0, dtype="double")


def category_total(name: str, category: str, value: str, amount: str) -> Agg:
    """Total amount of rows whose category equals ``value`` exactly; 0 when none."""
    v = f"CASE WHEN {equals(category, value)} THEN {sql_name(amount)} END"
    return Agg(name, "sum", _double(v), empty=0.0, dtype="double")


def success_count(name: str, flag: str) -> Agg:
    """Number of successes (sum of a 0/1 flag); 0 when none."""
    f = sql_name(flag)
    return Agg(name, "sum", f, empty=0, dtype="bigint")


def failure_count(name: str, flag: str) -> Agg:
    """Number of failures (sum of 1 - flag); a null flag counts as neither."""
    v = f"1 - {sql_name(flag)}"
    return Agg(name, "sum", v, empty=0, dtype="bigint")


def horizon_flag(name: str, flag: str, time: str, anchor_time: str, hours: int) -> Agg:
    """1 if some row at or after T - hours has flag 1, else 0."""
    v = (f"CASE WHEN {sql_name(time)} >= {sql_name(anchor_time)} - INTERVAL {int(hours)} HOURS "
         f"THEN {sql_name(flag)} ELSE 0 END")
    return Agg(name, "max", v, empty=0, dtype="int")


def exposure_flag(name: str) -> Agg:
    """1 if any event matched the anchor, else 0 (a semi-join kept as a column)."""
    return Agg(name, "max", "1", empty=0, dtype="int")


def distinct_count(name: str, col: str) -> Agg:
    """Exact, case-sensitive number of distinct non-null values; 0 when none."""
    src = sql_name(col)
    return Agg(name, "count_distinct", src, empty=0, dtype="bigint")


def keyword_flag(name: str, col: str, word: str) -> Agg:
    """1 if some value contains ``word`` ignoring case, else 0."""
    v = f"CASE WHEN contains(lower({sql_name(col)}), {sql_literal(word.lower())}) THEN 1 ELSE 0 END"
    return Agg(name, "max", v, empty=0, dtype="int")


def first_time(name: str, col: str) -> Agg:
    """The earliest time; null when none."""
    src = sql_name(col)
    return Agg(name, "min", src)


def total_duration(name: str, start: str, end: str, unit: str) -> Agg:
    """Sum of interval lengths in ``unit``, unclipped and unrounded; rows
    with a null end are skipped; null when nothing counts."""
    us = _us(sql_name(start), sql_name(end))
    return Agg(name, "sum", us, dtype="double", divisor=float(MICROS[unit]))


def clipped_duration(name: str, start: str, end: str, anchor_time: str, unit: str) -> Agg:
    """Sum of interval lengths cut off at T (a null end counts as T)."""
    us = _us(sql_name(start), f"least({sql_name(end)}, {sql_name(anchor_time)})")
    return Agg(name, "sum", us, dtype="double", divisor=float(MICROS[unit]))
