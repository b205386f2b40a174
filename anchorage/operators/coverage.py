"""Time covered by overlapping periods."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.functions.time import elapsed_us


def covered_time(periods: DataFrame, key: Sequence[str], start: str, end: str, out: str = "covered") -> DataFrame:
    """Per key, the microseconds that lie in at least one of its periods; overlapping and repeated ones count once.

    Periods are cut at midnight, and each day is swept by itself, so no key's periods meet in one task.
    Periods that don't end after their start cover nothing; a key with only such periods has no row.
    """
    days = F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY"))
    whole = periods.where(F.col(end) > F.col(start)).select(*key, start, end, F.explode(days).alias("__day"))
    midnight = F.col("__day").cast("timestamp_ntz")
    parts = whole.select(*key, "__day", F.greatest(F.col(start), midnight).alias("__from"),
                         F.least(F.col(end), midnight + F.expr("INTERVAL 1 DAY")).alias("__to"))
    parts = parts.groupBy(*key, "__day", "__from").agg(F.max("__to").alias("__to"))
    earlier = Window.partitionBy(*key, "__day").orderBy("__from").rowsBetween(Window.unboundedPreceding, -1)
    added = elapsed_us(F.greatest(F.col("__from"), F.max("__to").over(earlier)), "__to")
    return parts.select(*key, F.greatest(F.lit(0), added).alias("__added")).groupBy(*key).agg(F.sum("__added").alias(out))
