"""Licence phrases and notices in texts, found by voting on diagonals.

1. The hashes of all three-word runs of a text are joined with those of the templates.
   Each match votes for a diagonal, its place in the text less its place in the template:
   a copied template votes for one diagonal from beginning to end.
2. Short phrases must be complete: every run votes for the same diagonal.
3. Notices may have words changed, put in or left out.  Any vote makes a candidate: the stretch
   of text where the notice would lie, with some words to spare.
4. A candidate is verified: enough of the notice's words must occur there in order, and
   the pairs of words that tell licences apart must be intact.

Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored, whole_text, windows_of

RUN = 3

# Phrases that count wherever they stand complete, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Characteristic sentences of public licence notices, in lower case and without punctuation, and their labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "mozilla public license version 2": "mpl-2",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}

# Pairs of words that a notice must keep: another version, or the "GNU Lesser General" licence, is another licence.
DISTINCTIVE = ("gnu general", "version 2", "version 3", "v 2")

# Length of the longest common subsequence of `span` and `notice`, row by row.
_IN_ORDER = """element_at(aggregate(span, array_repeat(0, size(notice) + 1), (above, word) ->
    aggregate(sequence(1, size(notice)), array(0), (line, j) ->
        concat(line, array(greatest(above[j], line[j - 1], above[j - 1] + if(word = notice[j - 1], 1, 0)))))), -1)"""


def _words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``words``, the runs of letters and digits of ``body`` with A-Z in lower case.

    lower() also turns the Kelvin sign and the dotted capital I into ASCII letters; these two are replaced before.
    """
    return docs.select(*keep, F.expr(
        "array_remove(split(lower(replace(replace(body, '\\u212A', '\\uFFFD'), '\\u0130', '\\uFFFD')),"
        " '[\\\\x00-\\\\x2F\\\\x3A-\\\\x60\\\\x7B-\\\\x7F]+'), '')").alias("words"))


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 covered: float = 0.8, drift: int = 3) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, places of phrases, labels and a score.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are
    their smallest and largest start; ``base_labels`` are the phrases' labels, ``labels`` also those of
    notices; ``score`` is the largest share of a template found.  Templates are
    lower-case ASCII of at least three words.  Null texts count as empty; repeated rows get the same result each.
    """
    spark = docs.sparkSession
    rows = [(text, label, text in phrases, [p for p in DISTINCTIVE if f" {p} " in f" {text} "]) for text, label in [*phrases.items(), *notices.items()]]
    templates = _words(spark.createDataFrame(rows, "body string, label string, whole boolean, pairs array<string>"),
                       ["body", "label", "whole", "pairs"])
    hashed = templates.withColumn("hashes", F.expr("transform(words, x -> xxhash64(x))"))
    runs = stored(hashed.select(F.col("body").alias("template"), "label", "whole", (F.size("words") - RUN + 1).alias("n_runs"),
                                F.posexplode(F.expr(windows_of("hashes", RUN))).alias("place", "run")), "license-runs")

    texts = docs.select("doc_id", whole_text().alias("body")).withColumn("text_key", F.xxhash64("doc_id", "body"))
    words = _words(texts, ["text_key"]).select("text_key", F.expr("transform(words, x -> xxhash64(x))").alias("words"))
    found = words.select("text_key", F.posexplode_outer(F.expr(windows_of("words", RUN))).alias("at", "run")).join(runs, "run")
    # The sets of places are as short as the templates; repeated rows add nothing to them.
    diagonals = found.groupBy("text_key", "template", "label", "whole", "n_runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"))
    votes = stored(diagonals, "license-votes")

    complete = votes.where("whole and size(places) = n_runs").select(
        "text_key", "label", F.col("diagonal").alias("start"), F.lit(1.0).alias("share"), "whole")
    # The words of a text are cut where its candidates lie, so that no copy of a whole text is made for each.
    candidates = votes.where("not whole").groupBy("text_key").agg(F.collect_set(F.struct("template", "diagonal")).alias("candidates"))
    spans = words.join(candidates, "text_key").select("text_key", F.explode(F.expr(
        f"transform(candidates, c -> struct(c.template, c.diagonal, slice(words, greatest(c.diagonal - {drift}, 0) + 1,"
        f" size(split(c.template, ' ')) + {drift} + least(c.diagonal, {drift})) as span))")).alias("c")).select("text_key", "c.*")
    wanted = hashed.where("not whole").select(F.col("body").alias("template"), "label", F.col("hashes").alias("notice"), F.expr(
        "transform(pairs, p -> xxhash64(xxhash64(split(p, ' ')[0]), xxhash64(split(p, ' ')[1])))").alias("kept"))
    verified = spans.join(F.broadcast(wanted), "template").where(
        F.size(F.array_except("kept", F.expr(windows_of("span", 2)))) == 0
    ).withColumn("share", F.expr(f"{_IN_ORDER} / size(notice)")).where(f"share >= {covered}").select(
        "text_key", "label", F.col("diagonal").alias("start"), "share", F.lit(False).alias("whole"))
    summary = complete.union(verified).groupBy("text_key").agg(
        F.count_if("whole").alias("n_base"),
        F.min(F.when(F.col("whole"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("whole"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    counted = _words(texts, ["doc_id", "text_key"]).select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    return counted.join(summary, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
