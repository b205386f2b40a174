"""Feature blocks: a declared summary of one event source around each anchor.

A ``Block`` names its source, how it matches anchors (key equality and time
window), an optional row filter (Spark SQL text) and its aggregates.  ``summarize`` turns a list
of blocks into one row per anchor:

1. blocks that share source, keys, time column and window are fused: the
   source is scanned and joined once, each block's filter becomes a mask on its
   own aggregates, and the prefilter is the union of the blocks' filters;
2. each fused group is an inner range join followed by one hash aggregate on
   the anchor key (partial aggregation happens before the shuffle);
3. the group results are left-joined back to the anchors on the anchor key and
   each aggregate gets its empty value.

The anchor key must identify anchors; block results are therefore one row per
anchor and all assembly joins are on the same key, so their partitioning is
reused across the joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.operators.aggregates import Agg
from anchorage.operators.temporal import TimeWindow, range_join


@dataclass(frozen=True, eq=False)
class Block:
    name: str
    source: str
    on: tuple[tuple[str, str], ...]
    time: str
    window: TimeWindow
    aggs: tuple[Agg, ...]
    where: str | None = None
    residual: Callable[[DataFrame], Column] | None = None
    salts: int | None = None
    options: dict = field(default_factory=dict)

    def fuse_key(self) -> tuple:
        # Blocks fuse only when they join the same way, residual test included.
        residual = id(self.residual) if self.residual is not None else None
        return (self.source, self.on, self.time, self.window, residual, self.salts)


def block(name: str, source: str, on: Mapping[str, str] | Sequence[str], time: str,
          window: TimeWindow, aggs: Sequence[Agg], where: str | None = None,
          residual: Callable[[DataFrame], Column] | None = None, salts: int | None = None) -> Block:
    keys = tuple(dict(on).items()) if isinstance(on, Mapping) else tuple((c, c) for c in on)
    return Block(name, source, keys, time, window, tuple(aggs), where, residual, salts)


def _or(conds: Sequence[str]) -> str:
    return " OR ".join(f"({c})" for c in conds)


def summarize_group(anchors: DataFrame, events: DataFrame, blocks: Sequence[Block],
                    anchor_key: Sequence[str], anchor_time: str) -> DataFrame:
    """Aggregates of blocks sharing one join: one row per matched anchor key."""
    first = blocks[0]
    masks = [b.where for b in blocks]
    if all(m is not None for m in masks):
        events = events.where(_or(masks))
    keep_mask = len(blocks) > 1
    match_cols = [a for a, _ in first.on]
    a_cols = list(dict.fromkeys([*anchor_key, *match_cols, anchor_time]))
    pairs = range_join(anchors.select(*a_cols), events, dict(first.on), first.time, first.window,
                       anchor_time, salts=first.salts, residual=first.residual)
    exprs = [agg.expr(b.where if keep_mask else None) for b in blocks for agg in b.aggs]
    return pairs.groupBy(*anchor_key).agg(*exprs)


def summarize(anchors: DataFrame, blocks: Sequence[Block], sources: Mapping[str, DataFrame],
              anchor_key: Sequence[str], anchor_time: str, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per anchor with every block's aggregates and their empty values.

    ``keep`` lists anchor columns to carry into the result (default: the key).
    Anchors sharing a key value pool their matches into one row, as a group-by
    on the key does.
    """
    groups: dict[tuple, list[Block]] = {}
    for b in blocks:
        groups.setdefault(b.fuse_key(), []).append(b)
    base = anchors.select(*dict.fromkeys([*(keep or anchor_key), *anchor_key])).distinct()
    keyed = anchors.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in anchor_key]))
    result = base
    for members in groups.values():
        events = sources[members[0].source]
        summary = summarize_group(keyed, events, members, anchor_key, anchor_time)
        result = result.join(summary, list(anchor_key), "left")
    finals = [agg.final() for b in blocks for agg in b.aggs]
    return result.select(*base.columns, *finals)
