"""Assembling block results into one wide row per anchor."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame


def assemble_features(anchors: DataFrame, parts: Sequence[tuple[DataFrame, Sequence[str]]],
                      columns: Sequence[Column | str]) -> DataFrame:
    """Left-join each ``(part, keys)`` to the anchors, then select ``columns``.

    Parts are summaries with one row per key (or validity lookups that may
    repeat an anchor on purpose); joining many parts on the same key reuses the
    key partitioning, so the chain adds no shuffle of the anchors per join.
    """
    out = anchors
    for part, keys in parts:
        out = out.join(part, list(keys), "left")
    return out.select(*columns)
