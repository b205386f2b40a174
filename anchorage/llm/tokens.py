"""Token ids of whole texts, encoded once for each distinct word that a worker meets.

The tokenizer drops white space and never joins text across it, so a text's ids
are those of its space-separated words in turn.  Words repeat; a table of those seen
saves nearly all the work of the tokenizer.  A Python worker keeps it from task to task.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

MAX_WORDS = 690_000  # words remembered by a worker before it starts anew; a few more make the table twice as large
TEXTS = 500  # texts split into words at a time

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch

MARK = "\x01"  # stands between words that are encoded together; its own token ends no other word


def tokenizer_file(folder: str | None = None) -> str:
    """The path of the word tokenizer in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _encoded_lines(path: str) -> Callable[[set[str]], Iterator[tuple[list[str], np.ndarray, np.ndarray]]]:
    """A function that encodes words in groups; each has its words, all their ids, and where each word's ids end.

    One id that belongs to no word stands between two words.
    """
    tokenizer = Tokenizer.from_file(path)
    # To words of plain letters the normalizer does nothing but lower their case, and nothing cuts them.
    letters = Tokenizer(tokenizer.model)
    letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    [mark] = tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(new: set[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        marked = [w for w in new if MARK in w]
        for word, encoding in zip(marked, tokenizer.encode_batch_fast(marked, add_special_tokens=False), strict=True):
            yield [word], np.array(encoding.ids, "<u4"), np.array([len(encoding.ids)])
        # Words encoded as one line cost less than half as much as one by one, and plain ones less again.
        rest = new.difference(marked)
        simple = set(filter(_LETTERS, rest))
        for encoder, words in ((letters, list(simple)), (tokenizer, list(rest - simple))):
            for line in (words[start:start + 200] for start in range(0, len(words), 200)):
                text = f" {MARK} ".join(line)
                [encoding] = encoder.encode_batch_fast([text.lower() if encoder is letters else text], add_special_tokens=False)
                found = np.array(encoding.ids, "<u4")
                yield line, found, np.append(np.flatnonzero(found == mark), len(found))

    return encode


def _by_word(path: str, values: Callable[[np.ndarray, np.ndarray], list]) -> Callable[[Iterable[str | None]], Iterator[Iterator]]:
    """A function from texts to the values of their words; ``values`` makes them from ids and their ends."""
    encode, seen = _encoded_lines(path), {}

    def look_up(texts: Iterable[str | None]) -> Iterator[Iterator]:
        # A text's words take many times its room, so only a few hundred texts are split at a time.
        for some in batched(texts, TEXTS):
            # Only these characters are white space to the tokenizer and to every rule before it.
            split = [(t or "").replace("\n", " ").replace("\t", " ").split(" ") for t in some]
            words = {w for line in split for w in line}
            new = words.difference(seen)
            if len(seen) + len(new) > MAX_WORDS:
                seen.clear()
                new = words
            for line, ids, ends in encode(new):
                seen.update(zip(line, values(ids, ends), strict=True))
            for line in split:
                yield map(seen.__getitem__, line)

    return look_up


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data, starts = ids.tobytes(), [0, *(ends[:-1] + 1).tolist()]
    return [data[4 * start:4 * end] for start, end in zip(starts, ends.tolist(), strict=True)]


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> Callable[[Iterable[str | None]], list[np.ndarray]]:
    """A function from texts to their arrays of token ids, without special tokens; null gives none."""
    look_up = _by_word(path, _cut)
    return lambda texts: [np.frombuffer(b"".join(words), "<u4") for words in look_up(texts)]


@functools.lru_cache(maxsize=1)
def word_counter(path: str) -> Callable[[Iterable[str | None]], list[int]]:
    """A function from texts to their numbers of token ids; it remembers a word's number alone."""
    look_up = _by_word(path, lambda ids, ends: (np.diff(ends, prepend=-1) - 1).tolist())
    return lambda texts: [sum(words) for words in look_up(texts)]


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for each row of ``docs``; null and empty texts have 0."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count_tokens = word_counter(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_tokens": count_tokens(batch["text"])})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        count, "doc_id long, n_tokens long")
