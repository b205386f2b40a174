"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

1. Texts and items are read as runs of five words.  A window can only reach the similarity if so large a share of its
   runs occurs in an item, in any order.  The best such window starts with one of these runs, so windows as long as the
   item are taken there.  This loses none that could match and leaves out nearly all of the corpus.
2. Items and windows get a 64-bit SimHash of their weighted five-word runs.
3. Fingerprints are cut into one block more than the radius.  Two fingerprints
   within the radius differ in fewer bits than there are blocks, so at least one block is
   equal; looking up a window's blocks therefore finds every item of its length within the radius.
4. The exact weighted similarity decides: runs weigh as often as they occur,
   and the sum of the smaller weights is divided by the sum of the larger ones.

At a similarity of 0.8 fingerprints differ by about 10 bits, with a deviation of
3; the default radius of 20 misses fewer than one in a thousand such windows, and
none that equal the item.  Items of fewer than five words must occur word for word.  Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import SPACES, stored, whole_text, windows_of

SHINGLE = 5


def shingled(rows: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep``, ``n_words`` and ``runs``, the hashes of the lower-cased text's five-word runs in order."""
    words = rows.select(*keep, F.expr(f"array_remove(split(lower({text}), '{SPACES}+'), '')".replace("\\", "\\\\")).alias("words"))
    hashed = words.select(*keep, F.size("words").alias("n_words"), F.expr("transform(words, x -> xxhash64(x))").alias("words"))
    return hashed.select(*keep, "n_words", F.expr(windows_of("words", SHINGLE)).alias("runs"))


def simhash(runs: str) -> str:
    """SQL for the fingerprint: bit i is set if most of the hashes have it set."""
    return (f"aggregate(sequence(0, 63), 0L, (bits, i) -> bits | shiftleft(cast("
            f"2 * size(filter({runs}, x -> (shiftright(x, i) & 1L) = 1L)) > size({runs}) as bigint), i))")


def blocks(fingerprint: str, radius: int) -> str:
    """SQL for ``radius`` + 1 structs (``no``, ``bits``) that together hold all 64 bits of a fingerprint."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    return "array(" + ", ".join(
        f"struct({k} as no, shiftrightunsigned({fingerprint}, {low}) & {(1 << (high - low)) - 1}L as bits)"
        for k, (low, high) in enumerate(zip(cuts, cuts[1:]))) + ")"


def shared_weight(a: str, b: str) -> str:
    """SQL for the sum of the smaller weights of two arrays' elements, which weigh as often as they occur."""
    return (f"aggregate(array_intersect({a}, {b}), 0, (sum, x) -> sum + "
            f"least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """The benchmark items that documents contain: ``doc_id``, ``item_id``, ``first_word``, ``n_words``,
    ``similarity`` and ``text_key``.

    One row for each text and item, with the most similar window (of equals, the first
    that starts with a run of the item).  ``text_key`` tells apart texts that share a ``doc_id`` or have none;
    repeated rows of both give one row.  Null texts contain nothing, and nothing contains a null item.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31")
    read = stored(shingled(benchmark.select("item_id", whole_text().alias("body")), "body", ["item_id", "body"]), "benchmark-items")
    items = stored(read.where(f"n_words >= {SHINGLE}").selectExpr(
        "item_id", "n_words as length", "runs as item_runs", f"{simhash('runs')} as item_print"), "benchmark-prints")
    item_runs = stored(items.select("item_id", "length", F.explode("item_runs").alias("run")).distinct(), "benchmark-runs")

    texts = docs.select("doc_id", whole_text().alias("body")).withColumn("text_key", F.xxhash64("doc_id", "body"))
    runs = shingled(texts, "body", ["text_key"]).select("text_key", "n_words", F.posexplode_outer("runs").alias("at", "run"))
    hits = runs.join(item_runs, "run").groupBy("text_key", "item_id", "length", "n_words").agg(F.array_sort(F.collect_set("at")).alias("at"))
    # Sets of n runs each with this similarity share 2s / (1 + s) of them; a text shorter than the item, s at least.
    least = f"cast(ceil((length - {SHINGLE - 1}) * if(n_words < length, {similarity}D, {2 * similarity / (1 + similarity)}D) - 1e-9D) as int)"
    dense = hits.withColumn("least", F.greatest(F.lit(1), F.expr(least))).where("size(at) >= least").withColumn("starts", F.expr(
        f"transform(filter(at, (a, i) -> get(at, i + least - 1) <= a + length - {SHINGLE}), a -> greatest(0, least(a, n_words - length)))"))
    places = stored(dense.select("text_key", "length", F.explode("starts").alias("start")).groupBy("text_key").agg(
        F.collect_set(F.struct("length", "start")).alias("places")), "window-places")

    # Only texts with such windows are read again, once for repeated rows.
    suspects = shingled(texts.join(places, "text_key"), "body", ["doc_id", "text_key", "places"]).dropDuplicates(["text_key"])
    windows = suspects.select("doc_id", "text_key", F.explode(F.expr(
        f"transform(places, p -> struct(p.length, p.start, slice(runs, p.start + 1, p.length - {SHINGLE - 1}) as window_runs))")).alias("w"))
    prints = stored(windows.select("doc_id", "text_key", "w.*").withColumn("window_print", F.expr(simhash("window_runs"))), "window-prints")
    blocked = prints.select("*", F.explode(F.expr(blocks("window_print", radius))).alias("block"))
    item_blocks = items.select("*", F.explode(F.expr(blocks("item_print", radius))).alias("block"))
    near = blocked.join(item_blocks, ["length", "block"]).where(f"bit_count(window_print ^ item_print) <= {radius}")
    # A pair that agrees in several blocks is measured once.
    near = near.dropDuplicates(["text_key", "item_id", "start"])
    measured = near.withColumn("shared", F.expr(shared_weight("window_runs", "item_runs"))).withColumn(
        "similarity", F.expr("shared / (size(window_runs) + size(item_runs) - shared)"))
    found = measured.where(F.col("similarity") >= similarity).groupBy("text_key", "item_id").agg(
        F.max_by(F.struct("doc_id", F.col("start").alias("first_word"), F.size("window_runs").alias("size"), "similarity"),
                 F.struct("similarity", -F.col("start"))).alias("best")).select(
        "best.doc_id", "item_id", "best.first_word", (F.col("best.size") + SHINGLE - 1).alias("n_words"), "best.similarity", "text_key")

    short = read.where(f"n_words between 1 and {SHINGLE - 1}")
    for [size] in short.select("n_words").distinct().collect():  # at most four lengths
        phrases = _phrases(short.where(F.col("n_words") == size), ["item_id"], size).drop("at")
        same = _phrases(texts, ["doc_id", "text_key"], size).join(phrases, "phrase").groupBy("doc_id", "text_key", "item_id").agg(F.min("at").alias("at"))
        found = found.union(same.select("doc_id", "item_id", "at", F.lit(size), F.lit(1.0), "text_key"))
    return found


def _phrases(rows: DataFrame, keep: list[str], size: int) -> DataFrame:
    """``keep``, ``at`` and ``phrase`` for all runs of ``size`` words."""
    words = rows.select(*keep, F.expr(f"array_remove(split(lower(body), '{SPACES}+'), '')".replace("\\", "\\\\")).alias("words"))
    return words.select(*keep, F.posexplode(F.expr(
        f"transform(sequence(1, greatest(1, size(words) - {size - 1})), i -> array_join(slice(words, i, {size}), ' '))")).alias("at", "phrase"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns, whatever these are called."""
    # Stored, the list shows how short it is, and Spark can send it to the documents instead of shuffling them.
    found = stored(contaminated(docs, benchmark, **limits).select("text_key").distinct(), "leaking-texts")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", whole_text()).alias("text_key"))
    return keyed.join(found, "text_key", "left_anti").select("doc.*")
