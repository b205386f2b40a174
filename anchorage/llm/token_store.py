"""Token ids in binary blocks, with a minimal perfect hash index for access by document.

A store is a folder with two Parquet tables, so any storage that Spark reaches can hold it:

* ``blocks``: raw token ids of consecutive documents, in ascending order of ``doc_id``, as
  little-endian unsigned integers of 16 or 32 bits (``width``), with the documents' ids and lengths; ``number`` names a block.
* ``index``: documents are dealt to buckets by a hash of their id.  A bucket has a minimal perfect hash,
  which gives each of its n ids another slot from 0 to n - 1 in a few bits an id, and for each slot
  the document's fingerprint, block and place.  The fingerprint tells ids that are not in the store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.llm.common import stored
from anchorage.llm.tokens import word_encoder

BLOCK_TOKENS = 2**18
BUCKET_KEYS = 50_000

FEW_BLOCKS = 1000  # so many can be named in a filter

BLOCKS = "number long, part int, block int, width int, doc_ids array<long>, lengths array<long>, ids binary"
INDEX = "bucket long, n_keys long, levels array<binary>, fingerprints binary, parts binary, blocks binary, places binary, lengths binary"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = (keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> list[bytes]:
    """The levels of a minimal perfect hash of distinct 64-bit ``keys``.

    A level is a bit array twice as long as its keys.  A key alone at its bit is settled;
    the others go on to the next level.  A key's slot is the number of bits set before its own.
    """
    levels = []
    while len(keys):
        size = max(64, -(-2 * len(keys) // 8) * 8)
        at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[at]]
    return levels


def slots_of(keys: np.ndarray, levels: list[bytes]) -> np.ndarray:
    """The slots of ``keys``; -1 for some keys that the hash was not made for, any slot for others."""
    slots, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for seed, level in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(level, np.uint8))
        at = (_mixed(keys[open_], seed) % np.uint64(len(bits))).astype(np.int64)
        ranks, hit = np.cumsum(bits, dtype=np.int64), bits[at] == 1
        slots[open_[hit]] = before + ranks[at[hit]] - 1
        before += int(ranks[-1])
        open_ = open_[~hit]
    return slots


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them to a new store at ``path``.

    Null texts count as empty.  Rows without ``doc_id`` come first and are not indexed; of rows that
    repeat one, all are stored in no fixed order and the first is indexed.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, count = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, rows, total = [], [], 0

        def block() -> pd.DataFrame:
            ids = np.concatenate(rows)
            width = 2 if ids.max() < 2**16 else 4
            return pd.DataFrame({"number": [(part << 32) + count], "part": [part], "block": [count], "width": [width], "doc_ids": [names],
                                 "lengths": [[len(r) for r in rows]], "ids": [ids.astype(f"<u{width}").tobytes()]})

        for batch in batches:
            for name, ids in zip(batch["doc_id"].astype(object), encode(list(batch["text"])), strict=True):
                names.append(None if pd.isna(name) else int(name))
                rows.append(np.append(ids, np.uint32(end_id)))
                total += len(rows[-1])
                if total >= BLOCK_TOKENS:
                    yield block()
                    names, rows, total, count = [], [], 0, count + 1
        if rows:
            yield block()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The range partitions' numbers follow doc_id.
    ordered = texts.repartitionByRange(_parts(docs), "doc_id").sortWithinPartitions("doc_id")
    # Small row groups, whose statistics let a reader skip all blocks but those it names.
    ordered.mapInPandas(blocks, BLOCKS).write.option("parquet.block.size", 2**20).parquet(f"{path}/blocks")
    _write_index(docs.sparkSession, path)


def _parts(docs: DataFrame) -> int:
    """As many range partitions as the session shuffles into."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _write_index(spark: SparkSession, path: str) -> None:
    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["doc_id"].to_numpy(np.int64).view(np.uint64)
        levels = perfect_hash(keys)
        rows = rows.iloc[np.argsort(slots_of(keys, levels))]
        prints = (_mixed(rows["doc_id"].to_numpy(np.int64).view(np.uint64), 99) >> np.uint64(32)).astype("<u4")
        columns = [prints, *(rows[c].to_numpy(t) for c, t in (("part", "<u4"), ("block", "<u4"), ("place", "<u8"), ("length", "<u8")))]
        return pd.DataFrame([(key[0], len(rows), levels, *(c.tobytes() for c in columns))], columns=[c.split()[0] for c in INDEX.split(", ")])

    placed = spark.read.parquet(f"{path}/blocks").select("part", "block", "lengths", F.posexplode("doc_ids").alias("k", "doc_id")).where(
        "doc_id is not null").selectExpr("doc_id", "part", "block", "lengths[k] as length",
                                         "aggregate(slice(lengths, 1, k), 0L, (sum, x) -> sum + x) as place")
    first = placed.groupBy("doc_id").agg(F.min(F.struct("part", "block", "place", "length")).alias("at")).select("doc_id", "at.*")
    buckets = first.count() // BUCKET_KEYS + 1
    first.groupBy(F.expr(f"pmod(xxhash64(doc_id), {buckets})").alias("bucket")).applyInPandas(index, INDEX).write.parquet(f"{path}/index")


def _lookup(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``block``, ``place`` and ``length`` of the distinct ``doc_id`` of ``keys`` that the index has."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    buckets = index.count()

    def find(key: tuple, wanted: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or bucket.empty:
            return pd.DataFrame({"doc_id": [], "part": [], "block": [], "place": [], "length": []}, dtype="int64")
        row, keys = bucket.iloc[0], wanted["doc_id"].to_numpy(np.int64).view(np.uint64)
        slots = slots_of(keys, list(row["levels"]))
        prints = np.frombuffer(row["fingerprints"], "<u4")[slots]
        hit = (slots >= 0) & (prints == (_mixed(keys, 99) >> np.uint64(32)))

        def take(column: str, kind: str) -> np.ndarray:
            return np.frombuffer(row[column], kind)[slots[hit]].astype(np.int64)

        return pd.DataFrame({"doc_id": wanted["doc_id"].to_numpy()[hit], "part": take("parts", "<u4"), "block": take("blocks", "<u4"),
                             "place": take("places", "<u8"), "length": take("lengths", "<u8")})

    wanted = keys.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn(
        "bucket", F.expr(f"pmod(xxhash64(doc_id), {buckets})"))
    return wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        find, "doc_id long, part int, block int, place long, length long")


def described(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The documents of ``keys`` in the store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The index gives each document's place, and the blocks what stands there; a wrong place finds nothing.
    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each partition, then one for each block, carry the running totals.
    sizes = blocks.selectExpr("part", "block", "aggregate(lengths, 0L, (sum, x) -> sum + x) as size")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).selectExpr("part", "sum(size) over (order by part) - size as before")
    starts = sizes.join(parts, "part").selectExpr(
        "part", "block", "before + sum(size) over (partition by part order by block) - size as first")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, lengths = np.frombuffer(row.ids, f"<u{row.width}").astype("<u4"), np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({"part": row.part, "block": row.block, "place": ends - lengths, "length": lengths,
                                    "ids_crc32": [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths, strict=True)]})

    checked = blocks.select("part", "block", "width", "lengths", "ids").mapInPandas(
        check, "part int, block int, place long, length long, ids_crc32 long")
    found = _lookup(spark, path, keys).join(checked, ["part", "block", "place", "length"])
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), F.col("length").alias("n_tokens"), "ids_crc32")


def token_ids(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` for the distinct ``doc_id`` of ``keys`` that are in the store.

    Each key costs one look at its bucket of the index and one at its block; where the keys lie in few blocks, no others are read.
    """
    found = stored(_lookup(spark, path, keys), "token-places")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    named = found.select("part", "block").distinct().limit(FEW_BLOCKS + 1).collect()
    if len(named) <= FEW_BLOCKS:
        blocks = blocks.where(F.col("number").isin([(r["part"] << 32) + r["block"] for r in named]))
    blocks = blocks.select("part", "block", "width", F.col("ids").alias("block_ids"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [
                np.frombuffer(b, f"<u{w}").astype(np.int64) for b, w in zip(batch["bytes"], batch["width"], strict=True)]})

    return found.join(blocks, ["part", "block"]).selectExpr(
        "doc_id", "width", "substring(block_ids, cast(place * width + 1 as int), cast(length * width as int)) as bytes").mapInPandas(
        cut, "doc_id long, ids array<long>")
