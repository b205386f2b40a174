"""Linear support vector machines on labelled samples of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, chosen by a hash of their id.

    Null labels and ids are ignored; of several labels of a document the largest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull()).groupBy("doc_id").agg(
        F.max(target).cast("int").alias("label"))
    # So small a table is broadcast, and the texts are not shuffled.
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "labelled")
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).join(chosen, "doc_id").select(
        "doc_id", "text", "label")


def fitted_in_a_task(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes:
    """``fit`` applied to the whole ``sample`` in one task of an executor.  The caller bounds the sample."""
    columns = sample.columns

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=columns), *batches], ignore_index=True)
        yield pd.DataFrame({"model": [fit(rows)]})

    return sample.repartition(1).mapInPandas(whole, "model binary").first()[0]


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: np.ndarray,
                            passes: int = 20) -> np.ndarray:
    """Weights with the least squared length and hinge loss, the loss of row i weighing ``cost[i]``.

    Each row is a pair of positions and values; ``signs`` are 1 or -1.  One dual
    variable after the other takes its best value while the others stay.
    """
    weights, duals = np.zeros(size), np.zeros(len(rows))
    lengths = np.array([values @ values for _, values in rows]) if rows else np.zeros(0)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            if lengths[i] > 0:
                at, values = rows[i]
                slope = signs[i] * (weights[at] @ values) - 1
                new = min(max(duals[i] - slope / lengths[i], 0.0), cost[i])
                if new != duals[i]:
                    weights[at] += (new - duals[i]) * signs[i] * values
                    duals[i] = new
    return weights


def balanced_cost(labels: np.ndarray, cost: float) -> np.ndarray:
    """Costs that give both classes the same total weight."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
    return np.where(labels == 1, cost * 0.5 / share, cost * 0.5 / (1 - share))


def calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities by a logistic curve (Platt's targets)."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * (w - [1, 0]))
    return float(w[0]), float(w[1])
