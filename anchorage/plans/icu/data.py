"""The study's input tables and the anchor tables derived from them."""

from __future__ import annotations

import threading
from collections import OrderedDict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.plans.icu.stages import index_cohort, procedure_events
from anchorage.session import cut_lineage
from anchorage.sources.tables import Tables

ANCHOR_COLUMNS = ["subject_id", "hadm_id", "stay_id", "extubate_time"]
COHORT_INPUTS = ["procedureevents", "admissions"]
# Materialised cohorts of this process, by session, folder and input fingerprint.
_SHARED_COHORTS: "OrderedDict[tuple, DataFrame]" = OrderedDict()
_SHARED_LIMIT = 8
_SHARED_LOCK = threading.Lock()


def shared_cohort(spark: SparkSession, tables: Tables) -> DataFrame:
    """The cohort of ``tables``, materialised once per session and input state.

    Jobs of one session that read the same, unchanged inputs reuse the stored
    (checkpointed) cohort instead of rebuilding it; a rewritten input file
    changes the fingerprint and the cohort is rebuilt.
    """
    key = (spark.sparkContext.applicationId, tables.root, tables.fingerprint(COHORT_INPUTS))
    with _SHARED_LOCK:
        if key in _SHARED_COHORTS:
            _SHARED_COHORTS.move_to_end(key)
            return _SHARED_COHORTS[key]
        cohort = cut_lineage(index_cohort(procedure_events(tables.read("procedureevents")),
                                          tables.read("admissions", ["hadm_id", "age"])))
        _SHARED_COHORTS[key] = cohort
        while len(_SHARED_COHORTS) > _SHARED_LIMIT:
            _SHARED_COHORTS.popitem(last=False)
        return cohort


def included(cohort: DataFrame) -> DataFrame:
    """Cohort rows that are not excluded."""
    return cohort.where(F.col("excluded") == 0)


def stay_anchors(cohort: DataFrame) -> DataFrame:
    """Included anchors with a stay, as keys and T: the rows feature blocks describe."""
    return included(cohort).where(F.col("stay_id").isNotNull()).select(*ANCHOR_COLUMNS)


class IcuData:
    """Reads the study tables from one folder and provides the derived cohort.

    The cohort is materialised once per session and input state (see
    ``shared_cohort``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables(spark, root)

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return self.tables.read(name, columns)

    @cached_property
    def in_extubation(self) -> DataFrame:
        return procedure_events(self.read("procedureevents"))

    @cached_property
    def cohort(self) -> DataFrame:
        return shared_cohort(self.spark, self.tables)

    @cached_property
    def anchors(self) -> DataFrame:
        return stay_anchors(self.cohort)
