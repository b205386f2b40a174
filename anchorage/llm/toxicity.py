"""Toxicity scores from a support vector machine with a subsequence string kernel.

Two words are alike if they share many subsequences of three characters; each
counts less the wider it is spread.  So an insult still resembles itself with
characters inserted, left out or spaced apart.  A fourth power makes
chance resemblance vanish.  A sentence's kernel with a word sums over its distinct words.

Nystroem's method makes the kernel linear: landmarks are varied words typical of toxic
examples, whitened by their own kernel matrix.  A linear hinge-loss model is trained on the kernels of all
sentences of a text, summed and corrected for its length.  So insults spread over a text add up.  In a long text they
may still drown; a text is therefore also toxic if one sentence alone weighs more than those of nearly all clean examples.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.linear_svm import balanced_cost, calibration, dual_coordinate_descent, fitted_in_a_task, labelled_sample

ALIKE = 0.7  # words whose kernel is higher need only one landmark
TYPICAL = 6.0  # least log-likelihood ratio of a landmark
DECAY, SPREAD, LONGEST = 0.7, 8, 24  # weight of a step, widest subsequence, longest stretch of a word compared at once
MAX_WORDS = 400_000  # words remembered by a task before it starts anew
TEXTS = 500  # texts whose new words are compared together
CLASSES = 32

# Marks and the white space after them, or a line's end.  A pattern that begins with one set of characters is found fastest.
_SENTENCES = re.compile(rb"[.!?\n](?:(?<=\n)|[.!?]*\s)")
_SINGLE = re.compile(rb" \S \S ")  # in every text with spaced letters
_SPACED = re.compile(rb"(?<!\S)(?:\S[ ]){3,}\S(?!\S)")
# Marks around or inside a word are left out before it is compared.
_MARKS = bytes(b for b in range(128) if not chr(b).isalnum() and b != 32)
# Letters have a class each; other bytes share the remaining six.
_CLASS = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])


def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights of all three-character subsequences of a word, scaled so that the weights' length is 1."""
    places = [(i, j, k) for i in range(length) for j in range(i + 1, length) for k in range(j + 1, min(length, i + SPREAD))]
    weights = np.array([DECAY ** (k - i - 2) for i, _, k in places])
    return np.array(places).reshape(-1, 3), weights / max(np.linalg.norm(weights), 1e-12)


TRIPLES = [_triples(n) for n in range(LONGEST + 1)]


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the subsequences of ``words``, which all have the same length."""
    places, weights = TRIPLES[len(words[0])]
    letters = _CLASS[np.frombuffer(b"".join(words), np.uint8)].reshape(len(words), -1)
    a, b, c = (letters[:, places[:, k]] for k in range(3))
    return (a * CLASSES + b) * CLASSES + c, weights


def sentences(text: bytes | None) -> list[list[bytes]]:
    """The distinct words of each sentence, without marks; the last list has the words whose letters stand spaced apart."""
    text = (text or b"").lower()
    spaced = [found.group().replace(b" ", b"") for found in _SPACED.finditer(text)] if _SINGLE.search(text) else []
    return [b" ".join(dict.fromkeys(words)).translate(None, _MARKS).split(b" ")
            for words in [*map(bytes.split, _SENTENCES.split(text)), spaced] if words]


class Kernel:
    """Kernels of words with fixed landmarks, remembered for words seen before.

    With ``weights``, one for each landmark, a word has their weighted sum instead of one kernel for each.
    """

    def __init__(self, landmarks: list[bytes], weights: np.ndarray | None = None) -> None:
        self.size, self.weights = len(landmarks), weights
        # Few subsequences occur in any landmark: for each code, its landmarks and weights lie in one stretch.
        parts = [subsequences([word]) for word in landmarks]
        codes = np.concatenate([codes[0] for codes, _ in parts])
        order = np.argsort(codes, kind="stable")
        self.landmark = np.repeat(np.arange(self.size), [len(weights) for _, weights in parts])[order]
        self.weight = np.concatenate([weights for _, weights in parts])[order]
        self.found = np.bincount(codes, minlength=CLASSES**3)
        self.starts = np.cumsum(self.found) - self.found
        self.seen: dict[bytes, np.ndarray | float] = {}

    def likeness(self, parts: list[bytes]) -> np.ndarray:
        """Kernels of ``parts``, which all have the same length, with each landmark."""
        codes, weights = subsequences(parts)
        found = self.found[codes]
        per_part, found, codes = found.sum(axis=1), found.ravel(), codes.ravel()
        at = np.repeat(self.starts[codes] - np.cumsum(found) + found, found)
        at += np.arange(len(at))
        # All places are valid; "clip" spares numpy a slower check of each.
        sums = np.repeat(np.tile(weights, len(parts)), found)
        sums *= self.weight.take(at, mode="clip")
        cells = self.landmark.take(at, mode="clip")
        cells += np.repeat(np.arange(len(parts)) * self.size, per_part)
        out = np.bincount(cells, sums, len(parts) * self.size).reshape(len(parts), self.size)
        return np.square(np.square(out, out=out), out=out)

    def learn(self, words: set[bytes]) -> None:
        """Compute the kernels of new words; words that resemble no landmark have 0."""
        by_length: dict[int, list[tuple[bytes, bytes]]] = {}
        stretched: dict[bytes, np.ndarray | float] = {}
        for word in words.difference(self.seen):
            self.seen[word] = 0.0
            if len(word) <= LONGEST:
                if len(word) >= 3:
                    by_length.setdefault(len(word), []).append((word, word))
                continue
            # Very long words are compared in overlapping stretches.
            stretched[word] = 0.0
            for start in range(0, len(word) - LONGEST // 2, LONGEST // 2):
                part = word[start:start + LONGEST]
                by_length.setdefault(len(part), []).append((word, part))
        for pairs in by_length.values():
            for start in range(0, len(pairs), 32):  # so few that the sums stay in the processor's cache
                chunk = pairs[start:start + 32]
                likeness = self.likeness([part for _, part in chunk])
                values = likeness if self.weights is None else (likeness @ self.weights).tolist()
                for k in np.flatnonzero(likeness.max(axis=1) > 0.01).tolist():
                    word = chunk[k][0]
                    if word in stretched:
                        stretched[word] = np.maximum(stretched[word], likeness[k])
                    else:
                        self.seen[word] = values[k]
        for word, kernels in stretched.items():
            if np.ndim(kernels):
                self.seen[word] = kernels if self.weights is None else float(kernels @ self.weights)

    def sentence_sums(self, *texts: bytes | None) -> list[tuple[np.ndarray | float, int]]:
        """For each sentence of ``texts`` the sum over its words, and their number."""
        return [sums for found in self.sums_by_text(texts) for sums in found]

    def sums_by_text(self, texts: Iterable[bytes | None]) -> Iterator[list[tuple[np.ndarray | float, int]]]:
        """For each text its sentences' sums over their words, and the numbers of these."""
        for some in batched(texts, TEXTS):
            found = [sentences(text) for text in some]
            if len(self.seen) > MAX_WORDS:
                self.seen.clear()
            self.learn({word for text in found for words in text for word in words})
            for text in found:
                yield [(sum(map(self.seen.__getitem__, words)), len(words)) for words in text]


def _text_sums(landmarks: list[bytes], texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the kernels with ``landmarks`` summed over its sentences' words, and the number of these.

    Each word is compared once, and only a few thousand words' kernels are held at a time.
    """
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    places = [np.array([number[word] for words in sentences(text) for word in words], np.int64) for text in texts]
    sizes = np.array([len(at) for at in places])
    at, text = np.concatenate(places), np.repeat(np.arange(len(places)), sizes)
    sums, words, step = np.zeros((len(places), len(landmarks))), list(number), 4096
    rows = list(sums)
    for start in range(0, len(words), step):
        kernel, some = Kernel(landmarks), words[start:start + step]
        kernel.learn(set(some))
        kernels = [kernel.seen[word] for word in some]
        mine = np.flatnonzero((at >= start) & (at < start + step))
        for which, k in zip(text[mine].tolist(), (at[mine] - start).tolist(), strict=True):
            rows[which] += kernels[k]
    return sums, sizes


def _landmarks(sample: pd.DataFrame) -> list[bytes]:
    """Words much more frequent among toxic texts than among others, the most typical first.

    Words like one already chosen are skipped; every other typical word becomes a landmark.
    """
    toxic, other = Counter(), Counter()
    for text, label in zip(sample["text"], sample["label"], strict=True):
        words = {word.translate(None, _MARKS) for word in (text or b"").lower().split()}
        (toxic if label == 1 else other).update(words)
    n_toxic, n_other = max(1, (sample["label"] == 1).sum()), max(1, (sample["label"] != 1).sum())
    rated = {}
    for word, n in toxic.items():
        chance = (other[word] + 0.5) * n_toxic / n_other
        if 3 <= len(word) <= LONGEST and n > max(1, chance):
            rated[word] = n * np.log(n / chance) - n + chance
    left = sorted((word for word in rated if rated[word] > TYPICAL), key=lambda word: (-rated[word], word))
    if not left:
        return []
    chosen, kernel, free = [], Kernel(left), np.ones(len(left), bool)
    for k, word in enumerate(left):
        if free[k]:
            chosen.append(word)
            free &= kernel.likeness([word])[0] <= ALIKE**4
    return chosen


def _evidence(kernel: Kernel, texts: Iterable[bytes | None], rate: float, offset: float) -> list[tuple[float, float]]:
    """For each text its weight, corrected for its length, and that of its weightiest sentence.

    ``rate`` is what a word that resembles no insult weighs.
    """
    evidence = []
    for found in kernel.sums_by_text(texts):
        sums = [(total + rate * n, n) for total, n in found]
        whole = sum(weight for weight, _ in sums) / max(1, sum(n for _, n in sums)) ** 0.5
        evidence.append((whole + offset, max((weight for weight, _ in sums), default=0.0)))
    return evidence


def _margins(evidence: list[tuple[float, float]], bar: float) -> np.ndarray:
    """The whole text's weight, or how far its weightiest sentence exceeds ``bar`` if that is more."""
    whole, best = np.array(evidence, float).reshape(-1, 2).T
    return np.maximum(whole, best / bar - 1)


def _fit(sample: pd.DataFrame) -> bytes:
    """Landmarks, one a line, an empty line, then as 64-bit floats their weights, rate, offset, bar and calibration."""
    sample = sample.sort_values("doc_id")
    labels = sample["label"].to_numpy()
    # Every fifth row is left out of the fit and calibrates its margins.
    fit = np.arange(len(sample)) % 5 != 0 if len(sample) >= 50 else np.ones(len(sample), bool)
    landmarks = _landmarks(sample[fit])
    if len(set(labels[fit])) < 2 or not landmarks:
        return b"\n\n" + np.array([0.0, 1.0, -2.0]).tobytes()
    kernel = Kernel(landmarks)
    kernel.learn(set(landmarks))
    own = np.stack([kernel.seen[word] for word in landmarks])
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    white = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    rows = np.ones((fit.sum(), len(landmarks) + 2))
    sums, sizes = _text_sums(landmarks, sample["text"][fit])
    roots = np.sqrt(np.maximum(1, sizes))
    rows[:, :-2] = sums / roots[:, None] @ white
    rows[:, -2] = roots / 30  # about as large as the others
    weights = dual_coordinate_descent([(np.arange(rows.shape[1]), row) for row in rows], np.where(labels[fit] == 1, 1, -1),
                                      rows.shape[1], balanced_cost(labels[fit], 1.0))
    combined, rate, offset = white @ weights[:-2], weights[-2] / 30, weights[-1]
    kernel = Kernel(landmarks, combined)
    evidence = np.array(_evidence(kernel, sample["text"], rate, offset))
    bar = max(1.0, np.quantile(evidence[fit & (labels != 1), 1], 0.99))
    apart = ~fit if len(set(labels[~fit])) == 2 else fit
    slope, shift = calibration(np.clip(_margins(evidence[apart], bar), -2, 2), labels[apart])
    return b"\n".join(landmarks) + b"\n\n" + np.concatenate([combined, [rate, offset, bar, slope, shift]]).tobytes()


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``docs``; a higher score makes the label 1 likelier.

    The model is fitted to at most ``max_examples`` documents that
    ``labels`` (``doc_id``, ``toxic``) covers.  Whole texts are scored; null and
    empty ones get the score of a text that resembles no insult.  Without examples of both labels, all
    texts get the same low score.
    """
    names, _, numbers = fitted_in_a_task(labelled_sample(docs, labels, "toxic", max_examples), _fit).partition(b"\n\n")
    landmarks, numbers = names.split(b"\n") if names else [], np.frombuffer(numbers)
    if not landmarks:
        return docs.select("doc_id", F.lit(float(1 / (1 + np.exp(-numbers[-1])))).alias("score"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rate, offset, bar, slope, shift = numbers[-5:].tolist()
        kernel = Kernel(landmarks, numbers[:-5])
        for batch in batches:
            margins = _margins(_evidence(kernel, batch["text"], rate, offset), bar)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")
