"""Reusable DataFrame operators for event-anchored analytics."""

from anchorage.operators import aggregates
from anchorage.operators.assemble import assemble_features
from anchorage.operators.blocks import Block, block, summarize
from anchorage.operators.quantiles import quantile_summary
from anchorage.operators.rank import event_rank, spread_rank
from anchorage.operators.select import (anchor_window, decode_codes, exclusion_flag, filter_code_set,
                                        filter_equals)
from anchorage.operators.sets import distinct_events, union_sources
from anchorage.operators.temporal import (TimeWindow, interval_endpoints, lookup_join, nearest_value,
                                          range_join, surrounding_values, valid_at_join, with_unmatched)

__all__ = [
    "aggregates", "assemble_features", "Block", "block", "summarize", "quantile_summary",
    "event_rank", "spread_rank", "anchor_window", "decode_codes", "exclusion_flag",
    "filter_code_set", "filter_equals", "distinct_events", "union_sources",
    "TimeWindow", "interval_endpoints", "lookup_join", "nearest_value", "range_join", "surrounding_values",
    "valid_at_join", "with_unmatched",
]
