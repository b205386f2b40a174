"""Numbering events within a group."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.session import cut_lineage


def event_rank(df: DataFrame, key: Sequence[str], time: str, out: str = "rank") -> DataFrame:
    """Rank of each row by time within its key; ties share a rank and leave a
    gap, null times last; rows with a null key form one group."""
    w = Window.partitionBy(*key).orderBy(F.col(time).asc_nulls_last())
    return df.withColumn(out, F.rank().over(w).cast("bigint"))


def spread_rank(df: DataFrame, key: Sequence[str], time: str, out: str = "rank") -> DataFrame:
    """``event_rank`` computed without gathering any key into one task.

    The rank of a row is 1 plus the number of rows of its key with a strictly
    earlier time: those of earlier days, and those earlier on the same day.
    Rows are counted by key and time, so a task holds a key's times of one day,
    or one row for each of a key's days.  Null keys form one group and null
    times rank last, as in the window form.
    """
    keys = list(key)
    counts = df.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("__n")).withColumn("__day", F.to_date(time))
    before = Window.partitionBy(*keys, "__day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    earlier = Window.partitionBy(*keys).orderBy(F.col("__day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy(*keys, "__day").agg(F.sum("__n").alias("__all")).withColumn(
        "__offset", F.coalesce(F.sum("__all").over(earlier), F.lit(0)))
    on_day = [local[k].eqNullSafe(days[k]) for k in [*keys, "__day"]]
    ranks = local.join(days, on_day).select(
        *[local[k].alias(f"__k{i}") for i, k in enumerate(keys)], local[time].alias("__t"),
        (F.lit(1) + days["__offset"] + local["__before"]).cast("bigint").alias(out))
    on_row = [df[k].eqNullSafe(ranks[f"__k{i}"]) for i, k in enumerate(keys)] + [df[time].eqNullSafe(ranks["__t"])]
    return df.join(ranks, on_row, "left").select(*[df[c] for c in df.columns], ranks[out])


def totals_below(df: DataFrame, key: Sequence[str], order: str, amount: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``amount`` over the key's rows with a smaller ``order``.

    ``order`` must not repeat within a key.  Range partitions hold consecutive values; each sums its
    own and starts at the total of those before it, so no key's column is gathered in one task.
    """
    keys, parts = list(key), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(df.repartitionByRange(parts, *keys, order).withColumn("__part", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys, "__part").agg(F.sum(amount).alias("__sum")).select(
        *keys, "__part", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("__local", F.coalesce(F.sum(amount).over(local), F.lit(0))).join(offsets, [*keys, "__part"]).withColumn(
        out, F.col("__offset") + F.col("__local")).drop("__part", "__offset", "__local")
