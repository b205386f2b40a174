"""Approximate quantile summaries of several columns in one pass."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Relative rank error of percentile_approx is 1 / accuracy.
ACCURACY = 10_000


def quantile_summary(df: DataFrame, columns: Sequence[str], label: str,
                     quantiles: Sequence[float] = QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """One row per column: exact non-null count and approximate quantiles.

    The columns are unpivoted into (label, value) rows and summarised by one
    grouped ``percentile_approx``; each task keeps a bounded sketch per column,
    so no column's values are gathered in one place.  Quantiles are null when
    a column has no values.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in columns])).alias("kv"))
    rows = stacked.select(F.col("kv.k").alias(label), F.col("kv.v").alias("v"))
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    summary = rows.groupBy(label).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", list(quantiles), accuracy).alias("__q"))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], f"{label} string")
    out = every.join(summary, label, "left")
    return out.select(label, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
