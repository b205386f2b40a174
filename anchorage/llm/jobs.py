"""The corpus operators applied to a folder of Parquet tables.

Every function takes the session and the folder, reads whole tables, and returns
one result.  The operators' modules say how each works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.llm import (
    decontamination,
    hard_negatives,
    licenses,
    merkle,
    minhash,
    neighbours,
    packing,
    personal_data,
    piece_counts,
    quality_classifier,
    quality_rules,
    token_store,
    tokens,
    toxicity,
)
from anchorage.llm.common import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a training batch, in length buckets with the least padding."""
    counted = tokens.token_counts(table(spark, folder, "documents"), tokens.tokenizer_file())
    return packing.packed(counted)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts the rules use."""
    return quality_rules.quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"), size=4, percent=80).select(
        "doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    exact = F.filter("spans", lambda s: s.exact)
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(exact), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model is fitted to; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, from a model fitted to two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    scored = quality_classifier.quality_scores(docs, table(spark, folder, "labels").where(~_held_out(3, 1)))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, from a model fitted to three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    scored = toxicity.toxicity_scores(docs, table(spark, folder, "labels").where(~_held_out(4, 2)))
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.license_scan(table(spark, folder, "documents"))


def piece_counts_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many pieces a unigram tokenizer cuts each document into."""
    return piece_counts.piece_counts(table(spark, folder, "documents"), piece_counts.model_file())


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to a token store, looks every document up there, and describes what it finds."""
    docs = table(spark, folder, "documents")
    path = f"{shared_folder(spark)}/token-store-{uuid.uuid4().hex}"
    token_store.write_tokens(docs, path, tokens.tokenizer_file(), end_id=2)
    return token_store.described(spark, path, docs)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the corpus manifest: its leaf, roots and proof, and whether the proof holds.

    As a drill, one document in seven is checked with ``n_chars`` one too large, which its proof must expose.
    """
    docs = table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(
        altered & F.col("n_chars").isNotNull(), leaf(F.col("n_chars").cast("long") + 1)).alias("claimed"))
    tree = merkle.manifest(rows, "lang", "doc_id")
    root = F.lit(tree.root)
    return merkle.proved(tree, tree.leaves, "doc_id").select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2("beside", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == root).alias("verified"))


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh vector counts under the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, "id % 50 = 0")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(rows, "id % 100 = 0").withColumnRenamed("id", "vec_id")
