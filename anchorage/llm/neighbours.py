"""Approximate nearest neighbours by a hierarchical k-means tree with best-bin-first search.

1. The tree is fitted to a bounded sample of the vectors: k-means cuts them into branches, and every branch
   again, until few are left.  The tree goes to all tasks; its size depends on the sample alone.
2. Every vector goes down the tree to a leaf.  Leaves are stored in blocks, large ones in several.
3. A query visits leaves through a priority queue over all branches seen so far, the one with the nearest centre first.
4. How many leaves to visit is calibrated: some queries are compared with all vectors, and visits
   are widened until the leaves visited hold the wanted share of their true neighbours.

Leaves only decide what is compared: distances are exact.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored
from anchorage.llm.linear_svm import fitted_in_a_task
from anchorage.llm.vectors import BLOCK_ROWS, Best, from_bytes, matrix, searched, to_bytes, usable

BRANCHES, LEAF_SAMPLE = 8, 64
QUERY_ROWS = 256

PACKED = "block long, n int, ids binary, vectors binary, leaf int, visits binary"


class Tree(NamedTuple):
    """Centres of all nodes but the root; ``first`` and ``last`` bound a node's children, ``leaf`` numbers leaves (else -1).

    The root's bounds come first in ``first`` and ``last``, and its number in ``leaf``; node i's are at i + 1.
    """

    centres: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaf: np.ndarray


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def fitted_tree(x: np.ndarray, seed: int = 0) -> Tree:
    """A tree over the rows of ``x`` whose leaves hold at most ``LEAF_SAMPLE`` of them, or rows that are all alike."""
    random, centres, first, last, leaf = np.random.default_rng(seed), [], [0], [0], [-1]
    open_, leaves = [(0, x)], 0
    while open_:
        node, own = open_.pop(0)
        parts = []
        if len(own) > LEAF_SAMPLE:
            middle = own[random.choice(len(own), BRANCHES, replace=False)]
            for _ in range(10):
                near = _nearest(own, middle)
                middle = np.array([own[near == k].mean(axis=0) for k in np.unique(near)])
            near = _nearest(own, middle)
            parts = [(middle[k], own[near == k]) for k in np.unique(near)]
        if len(parts) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        first[node], last[node] = len(centres), len(centres) + len(parts)
        for centre, rows in parts:
            centres.append(centre)
            open_.append((len(centres), rows))
            first.append(0), last.append(0), leaf.append(-1)
    return Tree(np.array(centres).reshape(-1, x.shape[1]), np.array(first), np.array(last), np.array(leaf))


def leaves_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``x`` comes to by always taking the nearest branch."""
    at = np.zeros(len(x), int)
    while (tree.leaf[at] < 0).any():
        for node in np.unique(at[tree.leaf[at] < 0]):
            rows = np.flatnonzero(at == node)
            at[rows] = tree.first[node] + _nearest(x[rows], tree.centres[tree.first[node]:tree.last[node]]) + 1
    return tree.leaf[at]


def visited(tree: Tree, x: np.ndarray, leaves: int) -> list[int]:
    """The first ``leaves`` leaves for the query ``x``, best bin first."""
    distances = ((tree.centres - x)**2).sum(axis=1).tolist()
    queue, found = [(0.0, 0)], []
    while queue and len(found) < leaves:
        node = heapq.heappop(queue)[1]
        if tree.leaf[node] >= 0:
            found.append(int(tree.leaf[node]))
        for child in range(tree.first[node], tree.last[node]):
            heapq.heappush(queue, (distances[child], child + 1))
    return found


def _tree(rows: DataFrame, width: int, sample: int) -> Tree:
    def fit(part: pd.DataFrame) -> bytes:
        file = io.BytesIO()
        np.savez(file, *fitted_tree(matrix(part["vector"], width)))
        return file.getvalue()

    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector")
    with np.load(io.BytesIO(fitted_in_a_task(chosen, fit))) as file:
        return Tree(*file.values())


def _filed(rows: DataFrame, tree: Tree, width: int) -> tuple[DataFrame, DataFrame]:
    """The leaf of every row, and the rows packed in blocks of one leaf each."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["vector"], width)
            yield pd.DataFrame({"id": batch["id"], "leaf": leaves_of(tree, x), "data": [to_bytes(v) for v in x]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.concatenate([from_bytes(v, 1, width) for v in rows["data"]])
        return pd.DataFrame({"block": [rows["block"].iat[0]], "n": [len(rows)], "ids": [rows["id"].to_numpy("<i8").tobytes()],
                             "vectors": [to_bytes(x)], "leaf": [rows["leaf"].iat[0]], "visits": [None]})

    placed = stored(rows.mapInPandas(place, "id long, leaf int, data binary"), "leaves-of-vectors")
    parts = placed.groupBy("leaf").count().select("leaf", F.expr(f"(count - 1) div {BLOCK_ROWS} + 1").alias("parts"))
    dealt = placed.join(parts, "leaf").withColumn("block", F.expr("xxhash64(leaf, pmod(xxhash64(id), parts))")).drop("parts")
    return placed.select("id", "leaf"), stored(dealt.groupBy("block").applyInPandas(pack, PACKED), "leaf-blocks")


def _nearest_in_leaves(queries: DataFrame, blocks: DataFrame, tree: Tree, width: int, k: int, leaves: int) -> DataFrame:
    """``query``, ``id``, ``score`` and ``rank`` of the ``k`` nearest rows in the first ``leaves`` leaves of each query."""
    count = int(tree.leaf.max()) + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                part = batch.iloc[start:start + QUERY_ROWS]
                x, visits = matrix(part["vector"], width), np.zeros((len(part), count), bool)
                for row, query in zip(visits, x, strict=True):
                    row[visited(tree, query, leaves)] = True
                yield pd.DataFrame({"block": [number], "n": [len(part)], "ids": [part["id"].to_numpy("<i8").tobytes()], "vectors": [to_bytes(x)],
                                    "leaf": [-1], "visits": [visits.tobytes()], "wanted": [visits.sum(axis=0)]})
                number += 1

    def search(query: NamedTuple, found: Iterator[NamedTuple]) -> pd.DataFrame:
        x, names = from_bytes(query.vectors, query.n, width), np.frombuffer(query.ids, "<i8")
        visits, lengths, best = np.frombuffer(query.visits, bool).reshape(query.n, count), (x**2).sum(axis=1), Best(query.n, k)
        for block in found:
            rows, ids, open_ = from_bytes(block.vectors, block.n, width), np.frombuffer(block.ids, "<i8"), np.flatnonzero(visits[:, block.leaf])
            # The product formula is fast but rounds; it only rules out rows that are clearly too far.
            sums = lengths[open_, None] + (rows**2).sum(axis=1)
            i, j = np.nonzero((sums - 2 * x[open_] @ rows.T - 1e-9 * sums <= best.floor[open_, None]**2) & (names[open_, None] != ids))
            for start in range(0, len(i), 2**16):
                a, b = open_[i[start:start + 2**16]], j[start:start + 2**16]
                best.add(a, ids[b], -np.sqrt(((rows[b] - x[a])**2).sum(axis=1)))
        return pd.DataFrame({"query": names[best.slot], "id": best.id, "score": -best.score})

    packed = stored(queries.mapInPandas(pack, f"{PACKED}, wanted array<long>"), "query-blocks")
    wanted = packed.select(F.col("block").alias("query_block"), F.posexplode("wanted").alias("leaf", "promise")).where("promise > 0")
    meetings = wanted.join(blocks.select("block", "leaf"), "leaf").select("query_block", "block", "promise")
    found = searched(packed.drop("wanted"), blocks, meetings, search, "query long, id long, score double")
    return found.distinct().selectExpr("*", "row_number() over (partition by query order by score, id) as rank").where(f"rank <= {k}")


def nearest_neighbours(rows: DataFrame, queries: str, k: int = 10, recall: float = 0.95, sample: int = 20_000, trials: int = 200) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``id`` and ``score``, the Euclidean distance.

    ``rows`` has ``id`` and ``vector``; ``queries`` is an SQL condition on ``id``.  Nearer rows come first, ties by smaller id, and
    no row with the query's own id.  The tree is fitted to at most ``sample`` vectors; visits are calibrated on at most
    ``trials`` queries until ``recall`` of their neighbours are found.  Both choices go by a hash of the id.

    Rows without id, and vectors that are null, all zero, or hold null or non-finite components, take no part.  Short vectors
    count as if they ended in zeros.  Rows that repeat an id and vector count once.
    """
    whole = usable(rows.where("id is not null"), "vector").where("exists(vector, x -> x <> 0)").select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    tree = _tree(whole, width, sample)
    leaves, blocks = _filed(whole, tree, width)
    asked = whole.where(queries)

    tried = stored(asked.orderBy(F.xxhash64("id"), "id").limit(trials), "trial-queries")
    true = _nearest_in_leaves(tried, blocks, tree, width, k, int(tree.leaf.max()) + 1)
    # At most `trials` * `k` rows, each with a leaf in which a query should look.
    homes = true.join(leaves, "id").join(tried.withColumnRenamed("id", "query"), "query").select("query", "vector", "leaf").toPandas()
    needed = np.zeros(len(homes), int)
    for _, own in homes.groupby("query"):
        place = {leaf: i for i, leaf in enumerate(visited(tree, matrix(own["vector"].iloc[:1], width)[0], len(tree.leaf)), 1)}
        needed[homes.index.get_indexer(own.index)] = own["leaf"].map(place)
    visits = int(np.quantile(needed, recall, method="higher")) if len(needed) else 1
    return _nearest_in_leaves(asked, blocks, tree, width, k, visits).select(
        F.col("query").alias("query_id"), "rank", "id", "score")
