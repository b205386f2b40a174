"""anchorage: event-anchored cohort, label and feature engineering on Spark.

The library turns large timestamped event tables into an anchor table (one
index event per episode), outcome labels measured forward from each anchor and
wide feature rows summarised over windows before it.  Everything is expressed
with DataFrame operations so that Catalyst plans the joins, aggregates and
shuffles; see ``anchorage.operators`` for the reusable pieces and
``anchorage.plans.icu`` for the intensive-care extubation study built from them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
