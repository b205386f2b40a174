"""Deduplication and deduplicating unions."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame


def distinct_events(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``cols``; nulls count as equal.

    Runs as a hash aggregate with map-side combining, so repeated rows collapse
    before the shuffle.
    """
    return df.select(*cols).distinct()


def union_sources(dfs: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """A deduplicating union of several sources over ``cols``."""
    parts = [d.select(*cols) for d in dfs]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()
