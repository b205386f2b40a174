"""A Merkle manifest of a table, and proofs that many leaves fetch together.

Every group of rows (a language, say) is a tree of digests in ascending order of a key, and the groups' roots
are in turn the leaves of one more tree, whose top signs the whole table.

1. Rows get their places without a global sort in one task: a range partition numbers its own rows and starts
   at the sum of those before it.
2. Nodes are made in blocks of 1,024 aligned leaves, ten levels at a time.
3. For a proof, the leaves of a block find the fewest nodes that lead from all of them to the top (an octopus
   multiproof): a node that follows from the block's own leaves is not asked for.  One join fetches these nodes,
   the shared inner nodes are derived once, and each leaf's own proof is read off locally.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.llm.common import stored

LEVELS = 10  # a block holds 2 ** LEVELS nodes at most
TOP = ""  # the tree over the groups' roots; other trees' names are never empty

NODE = "tree string, size long, level int, place long, digest string"
# Names a block of leaves.  One column, as rows that lie together by tree would not be dealt out again by tree and block.
BLOCK = "concat_ws('/', place div {}, tree)"


class Manifest(NamedTuple):
    """``leaves`` has the given rows with ``tree``, ``place``, ``size`` (leaves of the tree), ``top_place`` and ``top_size``;
    ``nodes`` has every node of every tree, leaves included; ``root`` is null for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def digest_of(*columns: Column) -> Column:
    """The hex SHA-256 of the values written as byte count, colon and text; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hashed(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``tree`` by ``order``, and ``size``, the rows of the tree."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()), "merkle-rows")
    # At most one row for each partition and each tree.
    before = dealt.groupBy("tree", "part").count().selectExpr(
        "tree", "part", "sum(count) over (partition by tree order by part) - count as before", "sum(count) over (partition by tree) as size")
    local = dealt.selectExpr("*", f"row_number() over (partition by part, tree order by {', '.join(order)}) - 1 as local")
    return local.join(before, ["tree", "part"]).withColumn("place", F.col("before") + F.col("local")).drop("part", "before", "local")


def _nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees whose leaves are ``tree``, ``size``, ``place``, ``digest``."""

    def above(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, size, level, first = rows["tree"].iat[0], int(rows["size"].iat[0]), int(rows["level"].iat[0]), int(rows["place"].iat[0])
        remaining = -(-size // 2**level)
        digests, made = list(rows["digest"]), []
        for _ in range(LEVELS):
            if remaining == 1:
                break
            digests = [_hashed(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
            level, first, remaining = level + 1, first // 2, (remaining + 1) // 2
            made.append(pd.DataFrame({"tree": tree, "size": size, "level": level, "place": range(first, first + len(digests)), "digest": digests}))
        return pd.concat(made)

    largest = leaves.agg(F.max("size")).first()[0] or 0
    found = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    lowest, level = found, 0
    while largest > 2**level:
        blocks = lowest.where(F.col("size") > 2**level).groupBy(F.expr(BLOCK.format(2**LEVELS)).alias("block"))
        made = stored(blocks.applyInPandas(above, NODE), "merkle-nodes")
        level += LEVELS
        lowest, found = made.where(F.col("level") == level), found.union(made)
    return found.drop("size")


def _height(size: str) -> str:
    """SQL for the level of the top of a tree of ``size`` leaves."""
    return f"if({size} > 1, length(bin({size} - 1)), 0)"


def manifest(rows: DataFrame, group: str, key: str) -> Manifest:
    """The trees over ``rows``, which have a ``leaf`` digest each.

    Leaves ascend by ``key`` within ``group``, groups by name (null first, then by UTF-8 bytes), and rows that
    share both by their digest.  Two neighbours make a node; one left over at a level is hashed alone.
    A null key comes first and null groups form one tree.
    """
    named = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")))
    leaves = stored(_numbered(named, key, "leaf"), "merkle-leaves")
    nodes = _nodes(leaves.select("tree", "size", "place", F.col("leaf").alias("digest")))
    tops = leaves.select("tree", "size").distinct().withColumn("level", F.expr(_height("size"))).join(nodes.where("place = 0"), ["tree", "level"])
    roots = stored(_numbered(tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"), "name"), "merkle-roots")
    upper = stored(_nodes(roots.select("tree", "size", "place", "digest")), "merkle-top")
    root = upper.orderBy(F.desc("level")).select("digest").first()
    places = roots.select(F.col("name").alias("tree"), F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    return Manifest(leaves.join(places, "tree"), nodes.union(upper), root and root[0])


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, determine the root of ``size`` leaves."""
    missing, level, places = [], 0, np.unique(places)
    while size > 1:
        beside = places ^ 1
        missing += [(level, int(p)) for p in beside[(beside < size) & ~np.isin(beside, places)]]
        places, size, level = np.unique(places >> 1), (size + 1) // 2, level + 1
    return missing


def _derive(known: dict[tuple[int, int], str], places: list[int], size: int) -> dict[tuple[int, int], str]:
    """Adds the nodes above ``places`` to ``known``; returns the digests beside each path, from each node up to the top."""
    steps = [sorted(set(places))]
    while size > 1:
        level = len(steps)
        steps.append(sorted({p >> 1 for p in steps[-1]}))
        for p in steps[-1]:
            known[level, p] = _hashed(*(known[level - 1, c] for c in (2 * p, 2 * p + 1) if c < size))
        size = (size + 1) // 2
    beside = {(len(steps) - 1, 0): ""}
    for level in range(len(steps) - 2, -1, -1):
        for p in steps[level]:
            beside[level, p] = known.get((level, p ^ 1), "") + beside[level + 1, p >> 1]
    return beside


def _folded(digest: str, place: int, size: int, beside: str) -> str:
    """The root that follows from a leaf's ``digest`` and the digests ``beside`` its path."""
    while size > 1:
        if place ^ 1 < size:
            other, beside = beside[:64], beside[64:]
            digest = _hashed(other, digest) if place & 1 else _hashed(digest, other)
        else:
            digest = _hashed(digest)
        place, size = place >> 1, (size + 1) // 2
    return digest


def proved(tree: Manifest, leaves: DataFrame, key: str) -> DataFrame:
    """For each of ``leaves`` (rows of the manifest, all or some): ``key``, ``leaf``, ``subroot``, ``beside`` and ``folded_root``.

    ``subroot`` is the root of the leaf's group and ``beside`` the leaf's proof: the digests beside its path, from the leaf to the
    table's root.  ``folded_root`` follows from them and from the leaf, or from the digest in the column ``claimed`` where that is not null.
    """
    block = F.expr(BLOCK.format(2**LEVELS)).alias("block")
    rows = leaves.select("tree", block, "place", "size", "top_place", "top_size", F.col(key).alias("key"), "leaf", "claimed")

    def wanted(part: pd.DataFrame) -> pd.DataFrame:
        first = part.iloc[0]
        own = [(first["tree"], *at) for at in missing_nodes(part["place"].to_numpy(), int(first["size"]))]
        top = [(TOP, *at) for at in missing_nodes(np.array([first["top_place"]]), int(first["top_size"]))]
        out = pd.DataFrame(own + top, columns=["tree", "level", "place"])
        return out.assign(block=first["block"])

    asked = stored(rows.groupBy("block").applyInPandas(wanted, "block string, tree string, level int, place long"), "merkle-asked")
    fetched = asked.join(tree.nodes, ["tree", "level", "place"])

    def expand(part: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if part.empty:
            return pd.DataFrame(columns=["key", "leaf", "subroot", "beside", "folded_root"])
        first = part.iloc[0]
        size, top_place, top_size = int(first["size"]), int(first["top_place"]), int(first["top_size"])
        known: dict[str, dict[tuple[int, int], str]] = {first["tree"]: {}, TOP: {}}
        for name, level, place, digest in zip(nodes["tree"], nodes["level"], nodes["place"], nodes["digest"], strict=True):
            known[name][level, place] = digest
        own, top, places = known[first["tree"]], known[TOP], part["place"].tolist()
        own.update({(0, p): leaf for p, leaf in zip(places, part["leaf"], strict=True)})
        beside = _derive(own, places, size)
        subroot = own[max(own)]
        top[0, top_place] = subroot
        above = _derive(top, [top_place], top_size)[0, top_place]
        root = top[max(top)]
        folded = [root if claimed is None else _folded(_folded(claimed, p, size, beside[0, p]), top_place, top_size, above)
                  for p, claimed in zip(places, part["claimed"], strict=True)]
        return pd.DataFrame({"key": part["key"], "leaf": part["leaf"], "subroot": subroot,
                             "beside": [beside[0, p] + above for p in places], "folded_root": folded})

    kind = leaves.schema[key].dataType.simpleString()
    return rows.groupBy("block").cogroup(fetched.groupBy("block")).applyInPandas(
        expand, f"key {kind}, leaf string, subroot string, beside string, folded_root string").withColumnRenamed("key", key)
