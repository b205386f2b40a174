"""Vectors in blocks: rows packed into arrays, and the best matches kept while a task reads block after block.

A search sends blocks of queries to blocks of vectors.  A task gets a query block first and then its vector
blocks, the most promising one first, and keeps only the best matches of each query.  So the rows that leave
a task are as many as its queries need, however many vectors it has compared them with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored

BLOCK_ROWS = 2048


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector and all of its components are there and finite."""
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return rows.where(f"{vector} is not null and {finite}")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def to_bytes(x: np.ndarray) -> bytes:
    """The numbers in four bytes each where that loses nothing, else in eight."""
    with np.errstate(over="ignore"):
        short = x.astype("<f4")
    return (short if (short == x).all() else x.astype("<f8")).tobytes()


def from_bytes(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"<f{len(data) // (rows * width)}").astype(float).reshape(rows, width)


class Best:
    """The first ``k`` matches of each query: higher scores first, ties by smaller id.

    A match is a slot (the query's number), an id and a score; equal matches count once.
    """

    def __init__(self, slots: int, k: int):
        self.k, self.floor = k, np.full(slots, -np.inf)  # a query's kth score so far
        self.slot, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(slot):
            return
        slot, ids, score = (np.concatenate(x) for x in ((self.slot, slot), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, slot))
        slot, ids, score = slot[order], ids[order], score[order]
        new = np.append(True, (slot[1:] != slot[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1]))
        slot, ids, score = slot[new], ids[new], score[new]
        starts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        rank = np.arange(len(slot)) - np.repeat(starts, np.diff(np.append(starts, len(slot))))
        keep = rank < self.k
        last = rank == self.k - 1
        self.floor[slot[last]] = score[last]
        self.slot, self.id, self.score = slot[keep], ids[keep], score[keep]


def searched(queries: DataFrame, blocks: DataFrame, meetings: DataFrame, search: Callable[[NamedTuple, Iterator[NamedTuple]], pd.DataFrame],
             schema: str, blocks_per_task: int = 16) -> DataFrame:
    """``search(query block, its vector blocks)`` for all ``meetings``, in parts of about ``blocks_per_task`` vector blocks.

    ``queries`` and ``blocks`` have the same columns and one row for each block, whose name is ``block``; ``meetings`` pairs
    their names as ``query_block`` and ``block`` and gives each pair's ``promise``.  The most promising blocks come first.
    """
    parts = meetings.groupBy("query_block").count().select("query_block", F.expr(f"(count - 1) div {blocks_per_task} + 1").alias("parts"))
    dealt = stored(meetings.join(parts, "query_block").withColumn("part", F.expr("pmod(xxhash64(block), parts)")).drop("parts"), "meetings")
    first = dealt.select("query_block", "part").distinct().join(queries.withColumnRenamed("block", "query_block"), "query_block").select(
        "query_block", "part", F.lit(True).alias("is_query"), F.lit(0.0).alias("promise"), *[c for c in queries.columns if c != "block"])
    others = dealt.join(blocks, "block").select(
        "query_block", "part", F.lit(False).alias("is_query"), F.col("promise").cast("double").alias("promise"),
        *[c for c in queries.columns if c != "block"])
    ordered = first.union(others).repartition("query_block", "part").sortWithinPartitions(
        "query_block", "part", F.desc("is_query"), F.desc("promise"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        query = next(rows, None)
        while query is not None:
            following = []

            def own() -> Iterator[NamedTuple]:
                for row in rows:
                    if row.is_query:
                        following.append(row)
                        return
                    yield row

            found = own()
            yield search(query, found)
            query = following[0] if following else None

    return ordered.mapInPandas(run, schema)
