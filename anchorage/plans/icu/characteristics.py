"""The study's baseline table: every feature compared between extubations with and without reintubation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from anchorage.plans.icu.features import FEATURE_COLUMNS

_GROUPS = (0, 1)


def _by_group(aggregate, column: str) -> list[Column]:
    return [aggregate(F.when(F.col("event") == g, F.col(column))) for g in _GROUPS]


def characteristics(features: DataFrame, outcome: str = "time_to_reintubation") -> DataFrame:
    """Counts, means, standard deviations and standardised mean difference of every feature, over anchors with a stay.

    Group 1 has an ``outcome``, group 0 has none.  A text feature has one row for each value it takes,
    whatever its case and outer spaces, compared as a share of the known values.
    """
    texts = [c for c in FEATURE_COLUMNS if isinstance(features.schema[c].dataType, StringType)]
    numbers = [c for c in FEATURE_COLUMNS if c not in texts]
    rows = features.where("stay_id is not null").withColumn("event", F.col(outcome).isNotNull().cast("int"))

    def long(names: list[str], value) -> DataFrame:
        return rows.select("event", F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in names])).alias("x")).select("event", "x.*")

    values = long(numbers, lambda c: F.round(F.col(c).cast("double"), 6)).groupBy("feature").agg(*[
        e.alias(f"{name}{g}") for name, aggregate in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp))
        for g, e in zip(_GROUPS, _by_group(aggregate, "value"))])
    every = features.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, numbers))).alias("feature"))
    measured = every.join(values, "feature", "left").withColumns(
        {"level": F.lit(None).cast("string"), **{f"n{g}": F.coalesce(f"n{g}", F.lit(0)) for g in _GROUPS}})

    # A share's deviation follows from its counts, so texts are counted by value only.
    held = long(texts, lambda c: F.lower(F.trim(c))).where("value is not null").groupBy("feature", F.col("value").alias("level")).agg(
        *[F.count_if(F.col("event") == g).alias(f"held{g}") for g in _GROUPS])
    known = held.groupBy("feature").agg(*[F.sum(f"held{g}").alias(f"n{g}") for g in _GROUPS])
    shares = held.join(known, "feature")
    for g in _GROUPS:
        n, k = F.col(f"n{g}"), F.col(f"held{g}").cast("double")
        shares = shares.withColumns({f"mean{g}": F.try_divide(k, n), f"sd{g}": F.when(n > 1, F.sqrt(k * (n - k) / n / F.greatest(F.lit(1), n - 1)))})

    columns = ["feature", "level", "n0", "n1", "mean0", "mean1", "sd0", "sd1"]
    pooled = F.sqrt((F.col("sd0") * F.col("sd0") + F.col("sd1") * F.col("sd1")) / 2)
    return reduce(DataFrame.unionByName, (measured.select(*columns), shares.select(*columns))).withColumn(
        "smd", F.try_divide(F.col("mean1") - F.col("mean0"), pooled))
