"""Rebuild the four stored stages in dependency order, resuming after a stop.

Stages: airway events, cohort, labels, feature table.  Each stage reads the
stored result of the stages before it, is written in full (replacing earlier
content, even while later stages exist) under the current run id.  Rerunning with the same run id keeps every stage already
completed by that run and rebuilds the rest, so a stop costs at most the stage
that was running.  The default run id is a fingerprint of the input files
(paths, sizes and modification times), so unchanged inputs resume and changed
inputs rebuild from scratch.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.plans.icu import stages
from anchorage.plans.icu.features import feature_table
from anchorage.sources.store import TableStore
from anchorage.sources.tables import CatalogTables, Tables

STORE_DATABASE = "extubation"
STAGES = ["in_extubation", "extubation_cohort", "extubation_labels", "extubation_features"]
# What the stages are called in a catalog.
CATALOG_NAMES = dict(zip(STAGES, ["in_extubation", "extubation_cohort", "extubation_outcome_labels", "extubation_feature_table"]))
INPUTS = ["procedureevents", "patients", "admissions", "icustays", "vital_signs", "lab_results", "blood_gas",
          "ventilator_charting", "stay_events", "drug_intervals", "ventilation_durations", "stay_intervals"]


def input_fingerprint(spark: SparkSession, tables: Tables) -> str:
    """Hash of the input files' paths, sizes and modification times (metadata only)."""
    return tables.fingerprint(INPUTS)


def build_stage(stage: str, store: TableStore, tables: Tables | CatalogTables, run_id: str) -> DataFrame:
    """Build one stage from the stored stages of the same run, store it, and return the stored rows."""
    read = tables.read
    if stage == "in_extubation":
        built = stages.procedure_events(read("procedureevents"))
    elif stage == "extubation_cohort":
        built = stages.index_cohort(store.read("in_extubation", run_id), read("admissions", ["hadm_id", "age"]))
    elif stage == "extubation_labels":
        built = stages.outcome_labels(store.read("extubation_cohort", run_id), store.read("in_extubation", run_id),
                                      read("admissions"), read("ventilation_durations"))
    else:
        built = feature_table(store.read("extubation_cohort", run_id), store.read("extubation_labels", run_id), read)
    return store.write(built, stage, run_id=run_id)


def stored_stage(spark: SparkSession, root: str, store: TableStore, stage: str) -> DataFrame:
    """Rebuild and store one stage; earlier ones are built only where none is stored for the present inputs."""
    tables = Tables(spark, root)
    run_id = input_fingerprint(spark, tables)
    for earlier in STAGES[:STAGES.index(stage)]:
        if not store.is_complete(earlier, run_id):
            build_stage(earlier, store, tables, run_id)
    return build_stage(stage, store, tables, run_id)


def full_rebuild(spark: SparkSession, root: str, store: TableStore, run_id: str | None = None,
                 until: str | None = None) -> DataFrame:
    """Run the stages in order and return one status row per stage run.

    ``until`` stops after the named stage; a later call with the same run id
    continues from the first stage not yet completed.
    """
    tables = Tables(spark, root)
    run_id = run_id or input_fingerprint(spark, tables)
    status = []
    last = STAGES.index(until) if until else len(STAGES) - 1
    for stage in STAGES[:last + 1]:
        if store.is_complete(stage, run_id):
            status.append((stage, run_id, "kept"))
            continue
        build_stage(stage, store, tables, run_id)
        status.append((stage, run_id, "built"))
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("stage"), F.lit(r).alias("run_id"),
                     F.lit(st).alias("status")) for i, (s, r, st) in enumerate(status)]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def extubation_full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild into the session's warehouse: status and row count per stage."""
    store = TableStore.in_warehouse(spark, STORE_DATABASE)
    run_id = input_fingerprint(spark, Tables(spark, root))
    summary = full_rebuild(spark, root, store, run_id)
    sizes = None
    for s in STAGES:
        part = store.read(s, run_id).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("stage"), "rows")
        sizes = part if sizes is None else sizes.unionByName(part)
    return summary.join(sizes, "stage", "left").select("position", "stage", "run_id", "status", "rows")


def catalog_rebuild(spark: SparkSession, sources: str, target: str) -> DataFrame:
    """Run the study on the tables of the catalog database ``sources`` and leave its four stages as tables in ``target``.

    A stage is written in full before the catalog points to it, so readers see the old table or the new one.
    Every run reads its sources anew.  Returns each stored table's rows, columns and nulls, read back by name.
    """
    tables, store, run_id = CatalogTables(spark, sources), TableStore.in_warehouse(spark, f"{target}-stages"), uuid.uuid4().hex
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}")
    for stage in STAGES:
        build_stage(stage, store, tables, run_id)
        name, path = f"{target}.{CATALOG_NAMES[stage]}", store.version(stage, run_id)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=path, source="parquet")

    def summary(stage: str) -> DataFrame:
        table = spark.table(f"{target}.{CATALOG_NAMES[stage]}")
        nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in table.columns])
        return table.agg(F.count("*").alias("row_count"), F.lit(len(table.columns)).alias("column_count"), F.coalesce(F.sum(nulls), F.lit(0))
                         .alias("null_values")).select(F.lit(CATALOG_NAMES[stage]).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(summary, STAGES))
