"""Hard negatives by inner product, found in an R-tree of integer vectors.

1. Vectors are packed by sort-tile-recursion: a range partition cuts the first coordinate into slabs, and each
   slab is sorted and cut along the next coordinates into leaves.  Leaves and blocks of leaves carry their
   bounding boxes.
2. A box gives each coordinate of a vector an interval, and so the inner product with a query an interval too.
   Blocks are visited by the highest product they allow, leaves of a block through a queue in the same order.
   Boxes outside a query's score window, or strictly below its kth match so far, are skipped.
3. One search finds the best rows of an anchor's own label, its positives.  Their scores set the windows of a
   second search, over rows of other labels.

Boxes never rule out a match, so the result is exact.  Where vectors have no structure, hardly any box can be skipped,
and the search compares the anchors with all rows, block by block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored
from anchorage.llm.vectors import BLOCK_ROWS, Best, from_bytes, matrix, searched, to_bytes, usable

LEAF_ROWS = 512
SLAB_ROWS = 8 * BLOCK_ROWS
SHELVES = 64  # blocks are paired shelf by shelf

PACKED = "block long, n int, ids binary, labels binary, vectors binary, boxes binary, windows binary, low array<double>, high array<double>"


def tiles(x: np.ndarray, rows: int) -> list[np.ndarray]:
    """Positions of ``x`` in leaves of at most ``rows``, by sort-tile-recursion over its columns."""

    def cut(at: np.ndarray, column: int) -> list[np.ndarray]:
        leaves = -(-len(at) // rows)
        if leaves <= 1:
            return [at]
        if column == x.shape[1]:  # equal rows
            return [at[i:i + rows] for i in range(0, len(at), rows)]
        slabs = int(np.ceil(leaves ** (1 / (x.shape[1] - column))))
        size = -(-leaves // slabs) * rows
        at = at[np.argsort(x[at, column], kind="stable")]
        return [leaf for i in range(0, len(at), size) for leaf in cut(at[i:i + size], column + 1)]

    return cut(np.arange(len(x)), 0) if len(x) else []


def _packed(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of neighbouring vectors.  ``rows`` has ``id``, ``label``, ``vector`` and ``low`` and ``high``, arrays of score bounds."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        slab = pd.concat([pd.DataFrame(columns=["id", "label", "vector", "low", "high"]), *batches], ignore_index=True)
        x = matrix(slab["vector"], width)
        leaves = tiles(x, LEAF_ROWS)
        for k in range(0, len(leaves), BLOCK_ROWS // LEAF_ROWS):
            own = leaves[k:k + BLOCK_ROWS // LEAF_ROWS]
            at, boxes = np.concatenate(own), np.array([[x[leaf].min(axis=0), x[leaf].max(axis=0)] for leaf in own])
            windows = np.array([[np.array(slab[side].iat[i], float) for side in ("low", "high")] for i in at])
            yield pd.DataFrame({
                "block": [(part << 32) + k], "n": [len(at)], "ids": [slab["id"].to_numpy("<i8")[at].tobytes()],
                "labels": [slab["label"].to_numpy("<i8")[at].tobytes()], "vectors": [to_bytes(x[at])], "boxes": [boxes.tobytes()],
                "windows": [windows.tobytes()], "low": [boxes[:, 0].min(axis=0)], "high": [boxes[:, 1].max(axis=0)]})

    slabs = rows.count() // SLAB_ROWS + 1
    # The id deals out equal vectors, however many there are.
    return stored(rows.repartitionByRange(slabs, F.try_element_at("vector", F.lit(1)), "id").mapInPandas(pack, PACKED), "vector-blocks")


def _best_in_windows(queries: DataFrame, blocks: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """``query``, ``window``, ``id``, ``score`` and ``rank`` of the first ``k`` rows in each score window of each query."""

    def search(query: NamedTuple, found: Iterator[NamedTuple]) -> pd.DataFrame:
        n = query.n
        x, names, labels = from_bytes(query.vectors, n, width), np.frombuffer(query.ids, "<i8"), np.frombuffer(query.labels, "<i8")
        low, high = np.frombuffer(query.windows).reshape(n, 2, -1).transpose(1, 0, 2)
        windows = low.shape[1]
        best, above, below = Best(n * windows, k), np.maximum(x, 0), np.minimum(x, 0)
        for block in found:
            rows, ids, groups = from_bytes(block.vectors, block.n, width), np.frombuffer(block.ids, "<i8"), np.frombuffer(block.labels, "<i8")
            least, most = np.frombuffer(block.boxes).reshape(-1, 2, width).transpose(1, 0, 2)
            upper, lower = above @ most.T + below @ least.T, above @ least.T + below @ most.T
            queue = [(-top, leaf) for leaf, top in enumerate(upper.max(axis=0))]
            heapq.heapify(queue)
            while queue:
                leaf = heapq.heappop(queue)[1]
                floor = np.maximum(low, best.floor.reshape(n, windows))
                open_ = np.flatnonzero(((upper[:, leaf, None] >= floor) & (lower[:, leaf, None] <= high)).any(axis=1))
                if not len(open_):
                    continue
                own = slice(leaf * LEAF_ROWS, (leaf + 1) * LEAF_ROWS)
                scores = x[open_] @ rows[own].T
                fits = ((labels[open_, None] == groups[own]) == same_label) & (names[open_, None] != ids[own])
                hits = []
                for w in range(windows):
                    i, j = np.nonzero(fits & (scores >= floor[open_, w, None]) & (scores <= high[open_, w, None]))
                    hits.append((open_[i] * windows + w, ids[own][j], scores[i, j]))
                best.add(*map(np.concatenate, zip(*hits, strict=True)))
        return pd.DataFrame({"query": names[best.slot // windows], "window": best.slot % windows, "id": best.id, "score": best.score.astype("int64")})

    def shelved(side: DataFrame, *names: str) -> DataFrame:
        return side.select(F.col("block").alias(names[0]), F.col("low").alias(names[1]), F.col("high").alias(names[2]))

    product = "greatest(low[i] * least[i], low[i] * most[i], high[i] * least[i], high[i] * most[i])"
    pairs = shelved(queries, "query_block", "low", "high").withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(SHELVES - 1)))).join(
        shelved(blocks, "block", "least", "most").withColumn("shelf", F.expr(f"cast(pmod(xxhash64(block), {SHELVES}) as int)")), "shelf")
    meetings = pairs.selectExpr("query_block", "block", f"aggregate(sequence(0, {width - 1}), 0D, (sum, i) -> sum + {product}) as promise")
    found = searched(queries.drop("low", "high"), blocks.drop("low", "high"), meetings, search, "query long, window int, id long, score long")
    return found.distinct().selectExpr(
        "*", "row_number() over (partition by query, window order by score desc, id) as rank").where(f"rank <= {k}")


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score just below the positive.

    ``rows`` has ``id``, ``label`` and ``vector``; ``anchors`` is an SQL condition on ``id``.  Components become
    ``floor(scale * x)``, and a score is the inner product with the anchor; higher ones come first, ties by smaller id.
    Positives are an anchor's first rows of its own label, negatives the first rows of other labels whose
    score lies between both ``percent`` of the positive's.  The result has ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id or label, and vectors that are null or hold null or non-finite components, take no part.  Short
    vectors count as if they ended in zeros.  Rows that repeat an id and vector count once.  Scores are exact below 2^53.
    """
    whole = usable(rows.where("id is not null and label is not null"), "vector").select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.expr(f"transform(vector, x -> floor({scale}D * x))").cast("array<double>").alias("vector"))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    everything = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    blocks = _packed(whole.select("*", everything[0].alias("low"), everything[1].alias("high")), width)
    chosen = whole.where(anchors)
    first = _best_in_windows(_packed(chosen.select("*", everything[0].alias("low"), everything[1].alias("high")), width), blocks, width, positives, True)
    first = stored(first.select("query", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # A window that no positive fills is empty: its lower bound is above its upper one.
    scores = first.groupBy("query").agg(F.map_from_entries(F.collect_set(F.struct("window", "positive_score"))).alias("scores"))
    places = f"sequence(0, {positives - 1})"
    bounds = scores.selectExpr(
        "query as id", f"transform({places}, w -> coalesce(cast(ceil(scores[w] * {percent[0]} / 100BD) as double), double('infinity'))) as low",
        f"transform({places}, w -> coalesce(cast(floor(scores[w] * {percent[1]} / 100BD) as double), double('-infinity'))) as high")
    second = _best_in_windows(_packed(chosen.join(bounds, "id"), width), blocks, width, negatives, False)
    return second.join(first, ["query", "window"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
