"""Stored stages: replaced safely, and never mixed between inputs."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from anchorage.operators.aggregates import window_mean
from anchorage.plans.icu import jobs
from anchorage.plans.icu.data import IcuData, included
from anchorage.plans.icu.rebuild import full_rebuild
from anchorage.sources.store import TableStore


def test_an_earlier_result_stays_readable(spark, data_dir, tmp_path):
    store, root = TableStore(spark, str(tmp_path)), f"{data_dir}/sf0.001"
    cohort = jobs.extubation_cohort(spark, root, store)
    n = cohort.count()
    jobs.extubation_outcome_labels(spark, root, store)
    jobs.extubation_cohort(spark, root, store)
    assert len(cohort.collect()) == n


def test_two_jobs_may_write_at_once(spark, data_dir, tmp_path):
    store, root = TableStore(spark, str(tmp_path)), f"{data_dir}/sf0.001"
    with ThreadPoolExecutor(2) as pool:
        results = list(pool.map(lambda _: jobs.extubation_procedure_events(spark, root, store).count(), range(4)))
    assert len(set(results)) == 1


def test_a_rebuild_after_a_job_on_other_data_has_its_own_rows(spark, data_dir, tmp_path):
    store, small = TableStore(spark, str(tmp_path)), f"{data_dir}/sf0.001"
    full_rebuild(spark, small, store, "small", until="extubation_cohort")
    n = store.read("extubation_cohort", "small").count()
    assert jobs.extubation_cohort(spark, f"{data_dir}/sf0.01", store).count() > n
    status = full_rebuild(spark, small, store, "small", until="extubation_labels").collect()
    assert [r.status for r in status] == ["kept", "kept", "built"]
    assert store.read("extubation_cohort", "small").count() == n
    assert store.read("extubation_labels", "small").count() == store.read("extubation_cohort", "small").where("excluded = 0").count()


def test_means_take_values_as_stored(spark):
    rows = spark.createDataFrame([(1.2345e-7,), (3.4567e-7,)], "x double")
    assert rows.agg(window_mean("x").expr()).first()[0] == (1.2345e-7 + 3.4567e-7) / 2


def test_extubations_that_share_a_stay_do_not_multiply(spark, data_dir):
    root = f"{data_dir}/odd"
    data = IcuData(spark, root)
    anchors = included(data.cohort).select("subject_id", "hadm_id", "stay_id", "extubate_time")
    expected = anchors
    for kind, column in (("sofa", "sofa_24hours"), ("weight", "weight")):
        periods = data.read("stay_intervals").where(F.col("kind") == kind).select(
            "stay_id", "starttime", "endtime", F.lit(1).alias(kind))
        at = anchors.select("stay_id", "extubate_time").distinct().join(periods, "stay_id").where(
            "starttime < extubate_time and extubate_time <= endtime").groupBy("stay_id", "extubate_time").agg(F.count("*").alias(kind))
        expected = expected.join(at, ["stay_id", "extubate_time"], "left")
    n = expected.agg(F.sum(F.coalesce("sofa", F.lit(1)) * F.coalesce("weight", F.lit(1)))).first()[0]
    assert jobs.extubation_feature_table(spark, root).count() == n
