"""Batch jobs over the shared event log, each a function of (session, table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anchorage.plans.events.followup import purchase_error_followup
from anchorage.sources.tables import Tables


def purchase_anchor_error_followup(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return purchase_error_followup(tables.read("events"), tables.read("customer", ["c_custkey", "c_acctbal"]))
