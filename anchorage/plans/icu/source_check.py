"""Checks of the source tables for faults that silently change features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = [("starttime", "endtime"), ("admittime", "dischtime"), ("intime", "outtime")]
IDS = ["subject_id", "hadm_id", "stay_id"]


def _repeated(table: DataFrame) -> DataFrame:
    """How many rows repeat an earlier one.  Rows are compared by 128 bits of hashes, so only these are shuffled."""
    cells = [c for name in table.columns for c in (F.col(name).isNull(), F.col(name))]  # a null is no value of its own to a hash
    rows = table.groupBy(F.xxhash64(F.lit(1), *cells).alias("a"), F.xxhash64(F.lit(2), *cells).alias("b")).count()
    return rows.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows"))


def table_check(name: str, table: DataFrame, patients: DataFrame, admissions: DataFrame, icustays: DataFrame) -> DataFrame:
    """One row of counts for ``table``.

    Rows are first counted by their ids, which leaves about one row for each stay to be looked up in the attribute tables.
    """
    ids = [F.col(c) if c in table.columns else F.lit(None).cast("bigint").alias(c) for c in IDS]
    reversed_ = [F.col(b) < F.col(a) for a, b in PERIODS if a in table.columns and b in table.columns]
    backwards = F.coalesce(reduce(lambda a, b: a | b, reversed_, F.lit(False)), F.lit(False))
    rows = table.select(*ids, backwards.alias("backwards")).groupBy(*IDS).agg(F.count("*").alias("n"), F.count_if("backwards").alias("reversed"))
    people = patients.select("subject_id").distinct().withColumn("is_patient", F.lit(True))
    stays = icustays.groupBy("stay_id").agg(F.min("subject_id").alias("stay_subject"), F.min("hadm_id").alias("stay_hadm"), F.lit(True).alias("is_stay"))
    visits = admissions.groupBy("hadm_id").agg(F.min("subject_id").alias("hadm_subject"), F.lit(True).alias("is_admission"))
    known = rows.join(people, "subject_id", "left").join(visits, "hadm_id", "left").join(stays, "stay_id", "left")
    unknown = " or ".join(f"({key} is not null and {flag} is null)" for key, flag in zip(IDS, ("is_patient", "is_admission", "is_stay")))
    conflict = "coalesce(stay_subject <> subject_id, false) or coalesce(stay_hadm <> hadm_id, false) or coalesce(hadm_subject <> subject_id, false)"

    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.expr(f"if({condition}, n, 0)")), F.lit(0))

    counts = known.agg(total("true").alias("row_count"), total(unknown).alias("unknown_ids"), total(conflict).alias("conflicting_ids"),
                       F.coalesce(F.sum("reversed"), F.lit(0)).alias("reversed_periods"))
    return counts.join(F.broadcast(_repeated(table))).select(
        F.lit(name).alias("table_name"), "row_count", "repeated_rows", "unknown_ids", "conflicting_ids", "reversed_periods")


def source_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each of ``tables``, which include ``patients``, ``admissions`` and ``icustays``."""
    dims = [tables[name] for name in ("patients", "admissions", "icustays")]
    return reduce(DataFrame.unionByName, [table_check(name, table, *dims) for name, table in tables.items()])
