"""How well each single feature tells extubations with reintubation from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from anchorage.operators.rank import totals_below
from anchorage.plans.icu.features import FEATURE_COLUMNS


def areas_under_curve(counts: DataFrame, key: list[str], value: str) -> DataFrame:
    """``n0``, ``n1`` and ``auc`` per key, from the number of rows of each group at each ``value``; keys must not be null."""
    ranked = totals_below(counts, key, value, "n0", "below")
    # Twice the number of pairs won, in whole numbers.
    won = F.sum((F.col("n1") * (2 * F.col("below") + F.col("n0"))).cast("decimal(38,0)"))
    areas = ranked.groupBy(*key).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), won.cast("double").alias("won"))
    return areas.select(*key, "n0", "n1", F.try_divide("won", 2 * F.col("n0").cast("double") * F.col("n1")).alias("auc"))


def discrimination(features: DataFrame, outcome: str = "time_to_reintubation") -> DataFrame:
    """The exact area under the ROC curve of every numeric feature, over anchors with a stay.

    It is the share of pairs, one value from each group, whose value is larger in the group with the ``outcome``;
    equal values, after rounding to six decimals, count half.  Values are counted first, and
    each then beats as many values of the other group as lie below it.
    """
    names = [c for c in FEATURE_COLUMNS if isinstance(features.schema[c].dataType, NumericType)]
    known = features.where("stay_id is not null")
    values = known.select(F.col(outcome).isNotNull().alias("event"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in names])).alias("x"))
    counts = values.where("x.value is not null").groupBy("x.feature", "x.value").agg(
        F.count_if(~F.col("event")).alias("n0"), F.count_if("event").alias("n1"))
    areas = areas_under_curve(counts, ["feature"], "value")
    every = features.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("feature"))
    return every.join(areas, "feature", "left").select(
        "feature", F.coalesce("n0", F.lit(0)).alias("n0"), F.coalesce("n1", F.lit(0)).alias("n1"), "auc")
