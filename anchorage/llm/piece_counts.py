"""How many pieces a unigram tokenizer cuts a text into, without building the pieces.

An Aho-Corasick automaton enumerates all vocabulary pieces inside a word in one
pass.  Dynamic programming keeps, for each position, only the best score and its
number of pieces.  Rules follow the tokenizer: of equally good ways to reach a position, the one with
the longest last piece wins; a character without a piece of its own costs
ten more than the worst piece and counts as its UTF-8 bytes.

Pieces hold spaces only at their beginning, so words are cut independently, and
a word seen before is not cut again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how the vocabulary writes a space
MAX_WORDS = 300_000  # words remembered by a task before it starts anew

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


def model_file(folder: str | None = None) -> str:
    """The path of the vocabulary in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vocabulary(path: str) -> list[tuple[str, float]]:
    """All pieces of a SentencePiece model with their stored scores, by id."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]


def piece_counter(pieces: list[tuple[str, float]]) -> Callable[[str | None], int]:
    """A function from texts to their numbers of pieces; null and empty texts have none."""
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        if SPACE in piece.lstrip(SPACE):
            raise ValueError(f"the piece {piece!r} has a space inside")
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - 10
    single = {piece for piece, _ in pieces if len(piece) == 1}
    seen: dict[str, int] = {}

    def count(word: str) -> int:
        scores, counts = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        reached = 0  # positions up to here are final

        def finish(upto: int) -> None:
            # A character without a piece can always be passed; its path comes last, so it must be better.
            for end in range(reached + 1, upto + 1):
                char = word[end - 1]
                if char not in single and (scores[end] is None or scores[end - 1] + unknown > scores[end]):
                    scores[end], counts[end] = scores[end - 1] + unknown, counts[end - 1] + len(char.encode())

        for last, (length, score) in automaton.iter(word):
            # Matches come by end, the longest first; all ends before this one are complete.
            if last > reached:
                finish(last)
                reached = last
            start, end = last + 1 - length, last + 1
            total = scores[start] + score
            if scores[end] is None or total > scores[end]:
                scores[end], counts[end] = total, counts[start] + 1
        finish(len(word))
        return counts[-1]

    def count_text(text: str | None) -> int:
        if not text:
            return 0
        if len(seen) > MAX_WORDS:
            seen.clear()
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE))
        for word in set(words).difference(seen):
            seen[word] = count(word)
        return sum(map(seen.__getitem__, words))

    return count_text


def piece_counts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``n_pieces`` for each row of ``docs``, over whole texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(vocabulary(path))
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_pieces": [counter(text) for text in batch["text"]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(count, "doc_id long, n_pieces long")
