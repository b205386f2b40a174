"""Packing into length buckets with the least padding, and batches within a token budget.

1. A document longer than the context is cut into pieces of that length, so
   every token is used and a length is never above the context.
2. The histogram of piece lengths over the whole corpus (at most one row for each possible
   length) goes to the driver, where dynamic programming chooses the bucket boundaries that
   minimise the padding: no other choice of as many buckets pads less.
3. A bucket's batches each hold as many pieces, padded to the boundary, as the token budget allows.
   Pieces are numbered within many slices of a bucket at once, and the slices' counts
   give each slice its first number, so even a bucket with most of the corpus is
   numbered in parallel, and only its last batch may be short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` are distinct and ascending.  A bucket ends at an occurring
    length; more buckets never pad more, so all are used if there are as many
    lengths.  Of equally good choices, the one with the smallest boundaries from
    the top down is taken.
    """
    n, lengths = len(lengths), lengths.astype(np.float64)
    if n <= buckets:
        return [int(x) for x in lengths]
    rows = np.concatenate(([0.0], np.cumsum(counts, dtype=np.float64)))
    # Padded tokens of the first j lengths in k buckets; the tokens themselves are a constant.
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choice = np.zeros((buckets, n + 1), np.int64)
    for k in range(buckets):
        new = np.full(n + 1, np.inf)
        for j in range(1, n + 1):
            total = cost[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            choice[k, j] = i = int(np.argmin(total))
            new[j] = total[i]
        cost = new
    ends, j = [], n
    for k in range(buckets - 1, -1, -1):
        ends.append(int(lengths[j - 1]))
        j = choice[k, j]
    return ends[::-1]


def packed(lengths: DataFrame, context: int = 4096, buckets: int = 16, budget: int = 65536, slice_rows: int = 200_000) -> DataFrame:
    """``doc_id``, ``piece``, ``first_token``, ``n_tokens``, ``bucket`` (padded length), ``batch`` and ``place``.

    ``lengths`` has ``doc_id`` and ``n_tokens``.  Batches are numbered from 0 in
    each bucket.  Rows without tokens give no piece; repeated rows and null ids
    are packed like any other.  An empty table gives an empty result.
    """
    if budget < context:
        raise ValueError("the budget must hold a piece of full context")
    pieces = stored(lengths.where("n_tokens > 0").select(
        "doc_id", F.col("n_tokens").cast("long").alias("all"),
        F.explode(F.expr(f"sequence(0L, cast((n_tokens - 1) div {context} as bigint))")).alias("piece")).select(
        "doc_id", "piece", (F.col("piece") * context).alias("first_token"),
        F.least(F.lit(context), F.col("all") - F.col("piece") * context).cast("int").alias("n_tokens")), "pieces")
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most `context` rows
    if not histogram:
        return pieces.selectExpr("*", "0 as bucket", "0L as batch", "0 as place")
    ends = best_boundaries(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    slices = sum(r[1] for r in histogram) // slice_rows + 1
    bucket = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda e: e >= F.col("n_tokens")), 1)
    placed = pieces.withColumn("bucket", bucket).withColumn("slice", F.expr(f"pmod(xxhash64(doc_id, piece), {slices})"))
    # One row for each bucket and slice.
    before = placed.groupBy("bucket", "slice").count().selectExpr(
        "bucket", "slice", "sum(count) over (partition by bucket order by slice) - count as before")
    numbered = placed.selectExpr("*", "row_number() over (partition by bucket, slice order by doc_id, piece) - 1 as number")
    number, room = F.col("before") + F.col("number"), F.expr(f"{budget} div bucket")
    return numbered.join(before, ["bucket", "slice"]).select(
        "doc_id", "piece", "first_token", "n_tokens", "bucket",
        F.floor(number / room).alias("batch"), F.pmod(number, room).cast("int").alias("place"))
