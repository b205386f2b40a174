"""Personal data and secrets: exact patterns, and a span classifier trained without labels.

E-mail and IP addresses, card and phone numbers follow exact patterns and are
always reported.  Secrets (tokens, keys, passwords) have no exact pattern, so
they are learned by weak supervision:

1. Candidates are long strings of letters and digits, and any string of four characters or more that is assigned
   to a word that names a credential.  Labelers vote on each: a regular expression
   for the string's form, a gazetteer of words that name credentials or harmless codes,
   and the context.  A labeler may abstain.
2. Spark counts the vote patterns over the whole corpus.  There are a few dozen,
   however large the corpus; from them expectation maximisation estimates how
   reliable each labeler is, and so how likely each pattern means a secret.
3. These probabilities train a logistic classifier on features of the span, again
   from counts of feature patterns.  It decides in the final pass, also where labelers abstain.

Positions are in code points, with the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")  # whole runs, so that none is scanned twice
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")

# Words before a string that name a credential, and words that name a harmless code.
CREDENTIALS = frozenset(("token", "secret", "password", "passwd", "key", "apikey", "api_key", "credential", "auth", "bearer"))
HARMLESS = frozenset(("version", "commit", "revision", "checksum", "md5", "sha1", "sha256", "digest", "isbn", "doi", "uuid"))
LABELERS = 3
# A value in quotes may have spaces; one without ends before closing punctuation.
_ASSIGNED = re.compile(
    r"(?<![A-Za-z0-9])(?:" + "|".join(sorted(CREDENTIALS, key=lambda word: (-len(word), word))) + r")[\"']?[ \t]{0,8}[:=]{1,2}[ \t]{0,8}"
    r"(?:\"([^\"\n]{4,200})\"|'([^'\n]{4,200})'|([^\s\"']{3,}[^\s\"'.,;:!?)\]}]))", re.IGNORECASE)


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _addresses(text: str) -> Iterator[Span]:
    for found in _DOTTED.finditer(text):
        parts, start = found.group().split("."), found.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _numbers(text: str) -> Iterator[Span]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() <= 37:
            digits = found.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                yield "card", found.start(), found.end()


def _phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found.group()) <= 15:
            yield "phone", found.start(), found.end()


def exact_spans(text: str) -> list[Span]:
    """The spans of the four exact patterns, by kind and then by start; linear in the text's length."""
    return [*(_emails(text) if "@" in text else ()), *_addresses(text), *_numbers(text),
            *(_phones(text) if "+" in text else ())]


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], int]]:
    """Strings that may be secrets: start, end, votes (1, -1, or 0 to abstain) and features as bits."""
    given = [found.span(found.lastindex) for found in _ASSIGNED.finditer(text)]
    long, k = [], 0
    for found in _CANDIDATE.finditer(text):
        start, end = found.span()
        while k < len(given) and given[k][1] <= start:
            k += 1
        digits = sum(c.isdigit() for c in found.group())
        if 0 < digits < end - start and not (k < len(given) and given[k][0] <= start and end <= given[k][1]):
            long.append((start, end, False))
    for start, end, credential in sorted([*long, *((a, b, True) for a, b in given)]):
        string = text[start:end]
        digits = sum(c.isdigit() for c in string)
        before = re.findall(r"[A-Za-z0-9_]+|[=:\"']", text[max(0, start - 24):start].lower())
        words = [b for b in before if b not in "=:\"'"][-2:]
        credential = credential or bool(CREDENTIALS.intersection(words))
        assigned = any(b in "=:" for b in before[-2:])
        quoted = text[start - 1:start] in ("'", '"') and text[end:end + 1] in ("'", '"')
        mixed = 0.1 < digits / len(string) < 0.9 and len(set(string.lower())) >= 8 and not re.search(r"[a-z]{8}|[A-Z]{8}", string)
        # The form of a short string says nothing against it.
        votes = (1 if mixed else -1 if len(string) >= 16 else 0,
                 1 if credential else -1 if HARMLESS.intersection(words) else 0,
                 1 if assigned or quoted else -1 if start and text[start - 1] in "/.@" else 0)
        features = (mixed, len(string) >= 24, len(string) >= 32, assigned, quoted, digits > len(string) / 4,
                    bool(re.fullmatch(r"[0-9a-fA-F]+", string)), "/" in string or "_" in string or "-" in string,
                    credential and assigned, len(string) < 16)
        yield start, end, votes, sum(bool(f) << k for k, f in enumerate(features))


FEATURES = 10


def secret_chances(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each row of ``votes`` marks a secret, by expectation maximisation.

    Labelers are taken as independent given the truth.  Each has a rate of voting
    1, 0 and -1 on secrets and on others, smoothed by a few pretended
    observations that say labelers are right more often than not; these also decide when there is little data.
    """
    expected = np.array([[1.0, 3.0, 6.0], [6.0, 3.0, 1.0]])  # votes -1, 0, 1 on secrets and on others
    rates = np.repeat((expected / 10)[:, None], votes.shape[1], axis=1)
    share = 0.5
    for _ in range(rounds):
        odds = [np.log(rates[c][np.arange(votes.shape[1]), votes + 1]).sum(axis=1) for c in (0, 1)]
        chance = 1 / (1 + (1 - share) / share * np.exp(np.clip(odds[1] - odds[0], -500, 500)))
        share = (counts @ chance + 5) / (counts.sum() + 10)
        for c, weight in enumerate((counts * chance, counts * (1 - chance))):
            seen = expected[c] + np.stack([(votes == v).T @ weight for v in (-1, 0, 1)], axis=1)
            rates[c] = seen / seen.sum(axis=1, keepdims=True)
    return chance


def fitted_classifier(features: np.ndarray, chances: np.ndarray, counts: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Weights (the last is the offset) of a logistic classifier for feature bits, by Newton's method."""
    x = np.column_stack([(features[:, None] >> np.arange(FEATURES)) & 1, np.ones(len(features), int)]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (chances - p)) - decay * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + decay * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def secret_table(docs: DataFrame) -> list[bool]:
    """For each value of the feature bits, whether the classifier trained on ``docs`` calls it a secret."""

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*v, f) for text in batch["text"] for _, _, v, f in candidates(text or "")]
            yield pd.DataFrame(rows, columns=["a", "b", "c", "features"], dtype="int32").value_counts().reset_index(name="n")

    # At most 27 * 1024 patterns come to the driver.
    seen = docs.select(F.col("text").cast("string").alias("text")).mapInPandas(
        votes, "a int, b int, c int, features int, n long").groupBy("a", "b", "c", "features").agg(F.sum("n").alias("n")).toPandas()
    seen = seen.sort_values(["a", "b", "c", "features"])
    if seen.empty:
        return [False] * 2**FEATURES
    counts = seen["n"].to_numpy(float)
    weights = fitted_classifier(seen["features"].to_numpy(), secret_chances(seen[["a", "b", "c"]].to_numpy(), counts), counts)
    bits = (np.arange(2**FEATURES)[:, None] >> np.arange(FEATURES)) & 1
    return (bits @ weights[:-1] + weights[-1] > 0).tolist()


def all_spans(text: str, is_secret: list[bool]) -> tuple[list[Span], list[Span]]:
    """The exact spans, and the secrets that do not lie wholly inside one of them."""
    exact = exact_spans(text)
    return exact, [("secret", a, b) for a, b, _, features in candidates(text)
                   if is_secret[features] and not any(s <= a and b <= e for _, s, e in exact)]


def personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``exact``.

    Spans are ordered by kind, then start.  Null and empty texts have none; other columns are not read.
    """
    is_secret = secret_table(docs)

    def find(texts: pd.Series) -> pd.Series:
        found = (all_spans(text or "", is_secret) for text in texts)
        return pd.Series([[{"kind": k, "start": a, "end": b, "exact": group is exact} for group in (exact, added) for k, a, b in group]
                          for exact, added in found])

    spans = F.pandas_udf(find, "array<struct<kind:string,start:int,end:int,exact:boolean>>")
    return docs.select("doc_id", spans(F.col("text").cast("string")).alias("spans"))


def span_list(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]``, ``[PHONE]`` and so on.

    Overlapping spans are replaced together, under the name of the first.  Rows and all other columns stay; a null text stays null.
    """
    is_secret = secret_table(docs)

    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for kind, start, end in sorted((s for group in all_spans(text, is_secret) for s in group), key=lambda s: (s[1], -s[2])):
            if start >= done:
                parts += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    return docs.withColumn("text", F.pandas_udf(lambda texts: texts.map(mask), "string")(F.col("text").cast("string")))
