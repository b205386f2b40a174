"""Laws that hold on any data: bounds, orderings, partition independence, laws between jobs."""

from collections import Counter

from pyspark.sql import functions as F

from anchorage.plans.icu import jobs


def test_recent_success_flags_are_nested(spark, data_dir):
    rows = jobs.sbt_history_features(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r.sbt_4h <= r.sbt_12h <= r.sbt_24h for r in rows)


def test_icu_hours_capped_and_reintubation_within_horizon(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert all(r.io_time <= 24 for r in jobs.icu_hours_before_extubation(spark, root).collect())
    times = [r.time_to_reintubation for r in jobs.reintubation_within_28_days(spark, root).collect()]
    assert all(0 < t <= 28 for t in times if t is not None)


def test_variants_only_widen(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    niv = {r.stay_id: r for r in jobs.niv_after_extubation(spark, root).collect()}
    wide = {r.stay_id: r for r in jobs.niv_or_highflow_after_extubation(spark, root).collect()}
    for k, r in niv.items():
        if r.niv_time is not None:
            assert wide[k].niv_time <= r.niv_time
            assert wide[k].niv_duration >= r.niv_duration - 1e-9
    over = {r.stay_id: r for r in jobs.overlap_exposure_flags(spark, root).collect()}
    for r in jobs.heparin_exposure_flag(spark, root).collect():
        assert over[r.stay_id].heparin_use >= r.heparin_use


def test_attrition_laws(spark, data_dir):
    c = {r.step: r.anchors for r in jobs.cohort_attrition_counts(spark, f"{data_dir}/sf0.01").collect()}
    assert c["included"] == c["first_in_admission"] - c["under_18"]
    assert c["extubation_rows"] >= c["distinct_anchors"] >= c["first_in_admission"]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    base = Counter(tuple(r) for r in jobs.vital_sign_window_means(spark, root).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert Counter(tuple(r) for r in jobs.vital_sign_window_means(spark, root).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    base = Counter(tuple(r) for r in jobs.extubation_outcome_labels(spark, root).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert Counter(tuple(r) for r in jobs.extubation_outcome_labels(spark, root).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_readings_at_t_change_no_lookback_feature(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    base = Counter(tuple(r) for r in jobs.vital_sign_window_means(spark, root).collect())
    cohort = jobs.extubation_cohort(spark, root)
    vitals = spark.read.parquet(f"{root}/vital_signs.parquet")
    # Made-up readings exactly at each extubation time; a lookback window excludes T.
    extra = cohort.where("excluded = 0").select(
        "subject_id", "stay_id", F.col("extubate_time").alias("charttime"), F.lit(999.0).alias("heart_rate"))
    out = tmp_path / "t"
    for name in ("procedureevents", "admissions"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(str(out / f"{name}.parquet"))
    vitals.unionByName(extra, allowMissingColumns=True).write.parquet(str(out / "vital_signs.parquet"))
    changed = Counter(tuple(r) for r in jobs.vital_sign_window_means(spark, str(out)).collect())
    assert changed == base
