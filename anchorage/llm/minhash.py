"""Near duplicates by SetSketch registers, banding, likelihood and exact checks.

1. Each text becomes its set of word shingles.  Texts with the same set form a
   class; only one document of each class goes on.
2. A set is summed up in registers: each holds the smallest of exponentially
   distributed hashes of the shingles, kept as a truncated power of a base close
   to 1.  Registers of a union are the maxima of the registers, and two sets
   agree in a register with a probability close to their Jaccard similarity.
3. Documents that agree in a whole band of registers share a bucket.
4. First each member of a bucket is compared with the bucket's most central one, whose
   buckets are the fullest.  This links most of a large group at once.
5. Members that still lie in different components are then compared in blocks: a block of
   documents meets another if they share a bucket, unless all of both are linked already.  No pair of a
   bucket is skipped, yet a text is sent once for each block it meets, not once for each pair.
6. Wherever documents meet, the joint maximum likelihood estimate of the similarity from their registers and
   set sizes drops pairs far below the limit; the rest are compared on full sets.

With 36 bands of 6 registers, a pair at similarity 0.8 shares no bucket with
probability 2e-5, at 0.85 with 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored
from anchorage.llm.components import connected_components
from anchorage.llm.shingles import shingle_set

BANDS, ROWS = 36, 6
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
BLOCK_ROWS, BLOCK_SHINGLES = 256, 2**18  # documents and shingles that a block holds on average, at most
SLICE = 2**13  # shingles counted at once

_random = np.random.default_rng(20)
_FLIP = _random.integers(0, 2**64, REGISTERS, np.uint64)
_TIMES = _random.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes, as 16-bit numbers; larger for smaller minima."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    hashed = np.empty((128, REGISTERS), np.uint64)  # stays in the processor's cache
    for start in range(0, len(shingles), 128):
        part = shingles[start:start + 128, None]
        block = hashed[:len(part)]
        np.bitwise_xor(part, _FLIP, out=block)
        np.multiply(block, _TIMES, out=block)
        np.minimum(least, block.min(axis=0), out=least)
    # The minimum of exponential variables is the same function of the minimum of uniform ones.
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarities with the highest joint likelihood, for rows of registers and set sizes.

    With shares u and v of both sizes in their sum and a base close to 1, a register of ``a`` is larger with
    probability u - v J, smaller with v - u J and equal with J.  The likelihood of the numbers of
    larger, smaller and equal registers then has its maximum at the smaller root of a quadratic equation.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    total = a.shape[1]
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    middle = u**2 * (total - above) + v**2 * (total - below)
    root = np.sqrt(np.maximum(middle**2 - 4 * (u * v)**2 * total * (total - above - below), 0))
    return np.minimum((middle - root) / (2 * u * v * total), np.minimum(u / v, v / u))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (a 128-bit digest of the set) and ``registers`` for each row."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             registers_of(shingles).tobytes() if len(shingles) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInPandas(sketch, "doc_id long, n_shingles long, set_key binary, registers binary")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of all sets of ``left`` with all of ``right``."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)  # exact up to 2^24

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        members, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, members), max(0, len(common) - 1))
        hit = common[at] == members if len(common) else np.zeros(len(members), bool)
        return rows[hit], at[hit]

    sides = [(len(sets), *places(sets)) for sets in (left, right)]
    for start in range(0, len(common), SLICE):
        marks = []
        for n, rows, at in sides:
            inside = (at >= start) & (at < start + SLICE)
            marks.append(np.zeros((n, min(SLICE, len(common) - start)), np.float32))
            marks[-1][rows[inside], at[inside] - start] = 1
        counts += marks[0] @ marks[1].T
    return counts


def spanning_links(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """As few of the ``close`` pairs of positions as join the same components, given those of ``left`` and ``right``."""
    names, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    now, links = np.arange(len(names)), []
    for i in np.flatnonzero(close.any(axis=1)):
        others = np.flatnonzero(close[i])
        own = now[codes[i]]
        ends, first = np.unique(now[codes[len(left) + others]], return_index=True)
        links += [(i, others[k]) for end, k in zip(ends, first, strict=True) if end != own]
        now[np.isin(now, ends)] = own
    return links


def links_between(units: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the components of close documents which meet in a unit.

    ``units`` has ``unit``, ``side`` (0 or 1), ``rep`` and ``component``: documents of side 0 meet those of
    side 1, or each other if the unit has no side 1.  Sets are close if 100 * intersection >= ``percent`` * union.
    """
    # Six standard errors below the limit, the estimate misses fewer than one pair in 10^8.
    limit = percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        left, right = unit[unit["side"] == 0], unit[unit["side"] == 1]
        right = right if len(right) else left
        a, b = (np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(-1, REGISTERS) for rows in (left, right))
        m, n = (rows["n_shingles"].to_numpy(float) for rows in (left, right))
        apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        likely = apart & (100 * np.minimum(m[:, None], n) >= percent * np.maximum(m[:, None], n))
        i, k = np.nonzero(likely)
        for part in range(0, len(i), 4096):
            x, y = i[part:part + 4096], k[part:part + 4096]
            likely[x, y] = estimated_similarity(a[x], b[y], m[x], n[y]) >= limit
        if not likely.any():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        in_left, in_right = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
        left, right = left.iloc[in_left], right.iloc[in_right]
        shared = shared_counts(*([shingle_set(t, size) for t in rows["text"]] for rows in (left, right)))
        close = likely[np.ix_(in_left, in_right)] & (100 * shared >= percent * (m[in_left, None] + n[in_right] - shared))
        links = spanning_links(close, left["component"].to_numpy(), right["component"].to_numpy())
        return pd.DataFrame({"a": [left["rep"].iat[i] for i, _ in links], "b": [right["rep"].iat[k] for _, k in links]}, dtype="int64")

    return units.join(texts, "rep").groupBy("unit").applyInPandas(compare, "a long, b long")


def in_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` (with ``rep`` and ``n_shingles``) and the ``block`` of each: an even part, of bounded average size, of those with the same ``keys``."""
    parts = rows.groupBy(*keys).agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"))
    return rows.join(parts, [*keys]).withColumn("block", F.xxhash64(*keys, F.expr("pmod(xxhash64(rep), parts)"))).drop("parts")


def _texts_of(docs: DataFrame, reps: DataFrame, size: int) -> DataFrame:
    """``rep``, ``n_shingles``, ``registers`` and ``text`` for each of ``reps``."""

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A repeated doc_id brings other texts along; the digest tells them apart.
        for batch in batches:
            same = [xxhash.xxh3_128_digest(shingle_set(t, size).tobytes()) == k for t, k in zip(batch["text"], batch["set_key"], strict=True)]
            yield batch[np.array(same, bool)].drop(columns="set_key")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    found = texts.join(reps.select("rep", "doc_id", "set_key", "n_shingles", "registers"), "doc_id").drop("doc_id")
    return found.mapInPandas(own, "rep long, n_shingles long, registers binary, text binary").dropDuplicates(["rep"])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``set_key``.

    Documents whose sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100 are linked; ``component_id`` is the smallest
    ``doc_id`` reachable over links and ``kept`` marks the document that has it.
    A null or empty text is linked with nothing.  A row without ``doc_id``
    takes part in no link, has a null ``component_id`` and is kept.  Rows that
    repeat a ``doc_id`` are treated as documents that happen to have one name.
    """
    rows = stored(sketches(docs, size).withColumn("row", F.monotonically_increasing_id()), "sketches")
    named = rows.where("doc_id is not null and n_shingles > 0")
    # One row stands for each distinct set.  Rows, not ids, are the nodes of the graph, since ids may repeat.
    classes = stored(named.groupBy("set_key").agg(F.min("row").alias("rep"), F.min("doc_id").alias("first_id")), "classes")
    reps = stored(named.join(classes.select(F.col("rep").alias("row")), "row").withColumnRenamed("row", "rep"), "representatives")

    width = 2 * ROWS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))
    members = reps.select("rep", "n_shingles", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    crowd = members.groupBy("rep").agg(F.sum("n").alias("crowd"))
    texts = stored(_texts_of(docs, reps.join(crowd.select("rep"), "rep"), size), "texts")

    central = members.join(crowd, "rep").groupBy("bucket").agg(F.max(F.struct("crowd", "rep"))["rep"].alias("central"))
    members = stored(members.join(central, "bucket").where("rep <> central"), "others")
    meetings = in_blocks(members.select("rep", "n_shingles", "central").distinct(), "central")
    units = meetings.selectExpr("block as unit", "0 as side", "central as rep").distinct().union(
        meetings.selectExpr("block as unit", "1 as side", "rep"))
    links = stored(links_between(units.withColumn("component", F.col("rep")), texts, size, percent), "central-links")
    groups = connected_components(links)

    # Buckets whose members, without the central one, lie in several components.
    def component(node: str, name: str) -> DataFrame:
        return groups.select(F.col("node").alias(node), F.col("component").alias(name))

    members = members.join(component("rep", "component"), "rep", "left").join(component("central", "home"), "central", "left").select(
        "bucket", "rep", "n_shingles", "n", F.coalesce("component", "rep").alias("component"), F.coalesce("home", "central").alias("home"))
    several = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = stored(members.join(several.select("bucket"), "bucket"), "open-buckets")
    # A document is at home where its fullest bucket's central one is; ``whole`` names the component that all of a block lie in.
    at_home = members.groupBy("rep", "n_shingles", "component").agg(F.max(F.struct("n", "home"))["home"].alias("home")).withColumn(
        "whole", F.expr("if(component = home, component, -1)"))
    blocks = stored(in_blocks(at_home, "home", "whole"), "blocks")
    met = members.select("bucket", "rep").join(blocks.select("rep", "block", "whole"), "rep").select("bucket", "block", "whole").distinct()
    pairs = met.join(met.select("bucket", F.col("block").alias("other"), F.col("whole").alias("other_whole")), "bucket").where(
        "block <= other and (whole = -1 or whole <> other_whole)").select("block", "other").distinct().withColumn(
        "unit", F.xxhash64("block", "other"))
    sides = pairs.selectExpr("unit", "0 as side", "block").union(pairs.where("block <> other").selectExpr("unit", "1 as side", "other as block"))
    units = sides.join(blocks.select("block", "rep", "component"), "block").drop("block")
    groups = connected_components(links.union(stored(links_between(units, texts, size, percent), "block-links")))

    placed = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = rows.join(placed.join(smallest, "component").select("set_key", "component_id"), "set_key", "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return joined.select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "set_key").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns, whatever these are called.

    Of repeated rows with one ``doc_id`` and the same shingles, one stays; which one is left open.
    Rows without ``doc_id`` all stay.
    """

    @F.pandas_udf("binary")
    def set_key(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: xxhash.xxh3_128_digest(shingle_set(text, size).tobytes()))

    groups = stored(near_duplicates(docs, size, percent).where("doc_id is not null").select("doc_id", "set_key", "kept"), "verdicts")
    names = groups.groupBy("doc_id").agg(F.count("*").alias("n_rows"), F.max("kept").alias("kept"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").cast("binary").alias("body"))
    # Only the list of those that go meets the texts, and once.  It is the shorter one, and small enough to be sent to them in most corpora.
    gone = stored(names.where("n_rows > 1 or not kept").select("doc_id"), "documents-to-drop")
    once = packed.join(gone, packed["id"] == gone["doc_id"], "left_anti").select("doc")
    # Rows that share an id are told apart by their shingles.  There are hardly ever any.
    several = stored(groups.where("kept").join(names.where("n_rows > 1").select("doc_id"), "doc_id").select("doc_id", "set_key").distinct(), "repeated-ids")
    repeated = packed.join(several, packed["id"] == several["doc_id"]).where(set_key("body") == F.col("set_key")).dropDuplicates(["id", "set_key"])
    return once.union(repeated.select("doc")).select("doc.*")
