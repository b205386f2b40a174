"""Projections, code filters, decoding, anchor windows and exclusion flags."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.functions.time import shift_time


def filter_code_set(df: DataFrame, col: str, codes: Sequence) -> DataFrame:
    """Rows whose code is in ``codes``; null codes drop."""
    return df.where(F.col(col).isin(list(codes)))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def decode_codes(col: str, mapping: Mapping) -> Column:
    """The label of each code, null for codes not in ``mapping``."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), F.col(col))


def anchor_window(df: DataFrame, time: str, lookback: timedelta,
                  start: str = "starttime", end: str = "endtime") -> DataFrame:
    """Adds ``start = T - lookback`` and ``end = T``."""
    return df.withColumns({start: shift_time(time, -lookback), end: F.col(time)})


def exclusion_flag(rules: Sequence[Column]) -> Column:
    """1 if any rule is true, else 0; a rule that is unknown does not exclude."""
    return F.when(reduce(lambda a, b: a | b, rules), F.lit(1)).otherwise(F.lit(0)).cast("int")
