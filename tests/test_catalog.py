"""Source tables read by name, and rewritten inputs that must be noticed."""

import os
import shutil

from anchorage.plans.icu import jobs
from anchorage.plans.icu.rebuild import INPUTS, catalog_rebuild
from anchorage.sources.tables import Tables


def test_the_study_runs_on_catalog_tables_and_reads_replaced_ones_anew(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    spark.sql("CREATE DATABASE IF NOT EXISTS hospital")
    for name in INPUTS:
        spark.catalog.createTable(f"hospital.{name}", path=f"{root}/{name}.parquet", source="parquet")
    first = {r["table_name"]: tuple(r) for r in catalog_rebuild(spark, "hospital", "study").collect()}
    assert {n: r[2] for n, r in first.items()} == {
        "in_extubation": 5, "extubation_cohort": 9, "extubation_outcome_labels": 11, "extubation_feature_table": 121}
    assert first["extubation_feature_table"][1] == jobs.extubation_feature_table(spark, root).count()
    assert first == {r["table_name"]: tuple(r) for r in catalog_rebuild(spark, "hospital", "study").collect()}

    half = spark.read.parquet(f"{root}/procedureevents.parquet").where("hadm_id % 2 = 0")
    half.write.parquet(f"{tmp_path}/procedureevents")
    spark.sql(f"ALTER TABLE hospital.procedureevents SET LOCATION '{tmp_path}/procedureevents'")
    again = {r["table_name"]: tuple(r) for r in catalog_rebuild(spark, "hospital", "study").collect()}
    assert 0 < again["in_extubation"][1] < first["in_extubation"][1]


def test_a_rewrite_of_the_same_size_in_a_subfolder_is_noticed(spark, data_dir, tmp_path):
    part = tmp_path / "admissions.parquet" / "year=2131"
    part.mkdir(parents=True)
    file = part / "part-0.parquet"
    shutil.copy(f"{data_dir}/sf0.001/admissions.parquet", file)
    top = os.stat(tmp_path / "admissions.parquet")
    tables = Tables(spark, str(tmp_path))
    before = tables.fingerprint(["admissions", "missing"])
    assert before == tables.fingerprint(["admissions", "missing"])
    os.utime(file, (top.st_atime + 60, top.st_mtime + 60))
    assert tables.fingerprint(["admissions", "missing"]) != before
