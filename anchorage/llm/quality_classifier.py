"""Quality scores from a support vector machine on indicators scaled by naive Bayes.

A text is described by which n-grams it contains: single words, pairs of words, and runs of three
word shapes (case, digits, symbols, and whether the word repeats the one before).
Each indicator is scaled by the logarithm of how much more often it occurs in
good texts than in bad ones, and a linear hinge-loss model is fitted to the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.linear_svm import balanced_cost, calibration, dual_coordinate_descent, fitted_in_a_task, labelled_sample

WORD_SLOTS = 2**17  # hashed words and pairs of words
SHAPES = 16
SIZE = WORD_SLOTS + SHAPES**3 + 1  # the last indicator is always set
MAX_WORDS = 300_000  # words remembered by a task before it starts anew

_RECORD = np.dtype([("hash", "<u8"), ("shape", "u1")])
_SYMBOLS = re.compile(rb"[^\w\s.,;:'\"()\x80-\xff-]")


def _record(word: bytes) -> bytes:
    """A word's hash and its shape from 0 to 7: symbols, digits, capitals."""
    shape = bool(_SYMBOLS.search(word)) + 2 * bool(re.search(rb"[0-9]", word)) + 4 * (len(word) > 1 and word.isupper())
    return xxhash.xxh3_64_digest(word.lower())[::-1] + bytes([shape])


def indicators() -> Callable[[bytes | None], np.ndarray]:
    """A function from UTF-8 texts to the sorted positions of their indicators."""
    seen: dict[bytes, bytes] = {}

    def positions(text: bytes | None) -> np.ndarray:
        words = (text or b"").split()
        if len(seen) > MAX_WORDS:
            seen.clear()
        for word in set(words).difference(seen):
            seen[word] = _record(word)
        records = np.frombuffer(b"".join(map(seen.__getitem__, words)), _RECORD)
        hashes, shapes = records["hash"].astype(np.uint64), records["shape"].astype(np.int64)
        shapes[1:] += 8 * (hashes[1:] == hashes[:-1])
        pairs = (hashes[1:] ^ (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xC2B2AE3D27D4EB4F)
        runs = (shapes[2:] * SHAPES + shapes[1:-1]) * SHAPES + shapes[:-2] + WORD_SLOTS
        found = np.zeros(SIZE, bool)
        found[-1] = True
        for part in ((hashes >> np.uint64(47)).astype(np.int64), (pairs >> np.uint64(47)).astype(np.int64), runs):
            found[part] = True
        return np.flatnonzero(found)

    return positions


def _fit(sample: pd.DataFrame) -> bytes:
    """The weight of each indicator, then slope and offset of the calibration, as 32-bit floats."""
    sample = sample.sort_values(["doc_id", "text"])  # rows arrive in any order
    find = indicators()
    rows, labels = [find(text) for text in sample["text"]], sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return np.append(np.zeros(SIZE), [1.0, 4.0 * (labels.mean() - 0.5) if len(labels) else 0.0]).astype("<f4").tobytes()
    # Every fifth row is left out of the fit and calibrates its margins.
    fit = np.arange(len(rows)) % 5 != 0 if len(rows) >= 50 else np.ones(len(rows), bool)
    good, bad = np.ones(SIZE), np.ones(SIZE)
    for row, label, used in zip(rows, labels, fit, strict=True):
        if used:
            (good if label == 1 else bad)[row] += 1
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    # Rows have unit length, so long texts weigh as much as short ones.
    scaled = [(row, ratio[row] / max(np.linalg.norm(ratio[row]), 1e-12)) for row in rows]
    used = np.flatnonzero(fit)
    weights = dual_coordinate_descent([scaled[i] for i in used], np.where(labels[used] == 1, 1, -1), SIZE,
                                      balanced_cost(labels[used], 10.0))
    apart = np.flatnonzero(~fit) if len(set(labels[~fit])) == 2 else used
    slope, offset = calibration(np.array([weights[scaled[i][0]] @ scaled[i][1] for i in apart]), labels[apart])
    return np.concatenate([weights, ratio, [slope, offset]]).astype("<f4").tobytes()


def quality_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``docs``; a higher score makes the label 1 likelier.

    The model is fitted to at most ``max_examples`` documents that
    ``labels`` (``doc_id``, ``quality``) covers.  Whole texts are scored; null
    and empty ones get the score of a text without any n-gram.  Without examples of both
    labels, all texts get the same score.
    """
    model = np.frombuffer(fitted_in_a_task(labelled_sample(docs, labels, "quality", max_examples), _fit), "<f4").astype(float)
    if len(model) == SIZE + 2:
        return docs.select("doc_id", F.lit(float(1 / (1 + np.exp(-model[-1])))).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB, whatever the corpus

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, ratio, (slope, offset) = shared.value[:SIZE], shared.value[SIZE:2 * SIZE], shared.value[2 * SIZE:]
        worth, squares, find = weights * ratio, ratio**2, indicators()
        for batch in batches:
            margins = np.array([worth[row].sum() / max(squares[row].sum() ** 0.5, 1e-12) for row in map(find, batch["text"])])
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")
