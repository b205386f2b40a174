"""The wide table agrees column by column with the stand-alone block jobs."""

import pytest

from anchorage.plans.icu import jobs
from anchorage.plans.icu.features import FEATURE_TABLE_COLUMNS

PARTS = {
    "vital_sign_window_means": ["heart_rate", "resp_rate", "mbp", "sbp", "dbp", "spo2", "temperature"],
    "central_venous_pressure_mean": ["cvp"],
    "worst_gcs_window": ["gcs"],
    "chemistry_window_means": ["albumin", "total_protein", "aniongap", "bun", "creatinine", "globulin"],
    "liver_enzyme_window_means": ["alt", "ast", "alp", "tbil", "dbil", "ibil"],
    "coagulation_window_means": ["fibrinogen", "inr", "pt", "ptt"],
    "blood_count_window_means": ["mch", "mchc", "mcv", "platelet", "rbc", "rdw", "wbc"],
    "nt_pro_bnp_window_mean": ["nt_pro_bnp"],
    "arterial_blood_gas_means": ["ph", "pao2", "paco2", "fio2", "pao2fio2ratio", "so2", "baseexcess", "aado2",
                                 "totalco2", "sodium", "lactate"],
    "lab_source_preference": ["bicarbonate", "chloride", "calcium", "potassium", "clucose", "hematocrit",
                              "hemoglobin"],
    "ventilator_setting_means": ["plateau_pressure", "tidal_volume", "peep"],
    "ventilator_pressure_means": ["psv_level", "mean_airway_pressure", "mip"],
    "respiratory_ratio_features": ["rsb", "spo2fio2ratio", "rox_index"],
    "urine_output_24h": ["urine_output"],
    "crystalloid_bolus_24h": ["cry_amount"],
    "colloid_bolus_24h": ["col_amount"],
    "blood_product_totals_24h": ["trans_rbc", "trans_ffp", "trans_platelet"],
    "sbt_history_features": ["sbt_success_times", "sbt_failure_times", "sbt_24h", "sbt_12h", "sbt_4h"],
    "crrt_active_flag": ["crrt_use"],
    "heparin_exposure_flag": ["heparin_use"],
    "vasopressor_exposure_flag": ["vaso_use"],
    "antibiotic_exposure_features": ["antibiotic_types", "vancomycin", "linezolid"],
    "invasive_ventilation_hours": ["vent_duration"],
    "icu_hours_before_extubation": ["io_time"],
    "nearest_height": ["height"],
    "anchor_attributes": ["hypertension", "charlson", "age", "gender", "admission_type", "sapsii"],
    "reintubation_within_28_days": ["reintubate_time", "time_to_reintubation"],
    "niv_after_extubation": ["niv_time", "niv_duration", "time_to_niv"],
}


@pytest.fixture(scope="module")
def table(spark, data_dir):
    rows = jobs.extubation_feature_table(spark, f"{data_dir}/sf0.01").collect()
    by_stay = {}
    for r in rows:
        if r.stay_id is not None:
            by_stay.setdefault(r.stay_id, r.asDict())
    return rows, by_stay


@pytest.mark.parametrize("job", list(PARTS))
def test_feature_columns_equal_block_jobs(spark, data_dir, table, job):
    _, by_stay = table
    part = {r.stay_id: r.asDict() for r in getattr(jobs, job)(spark, f"{data_dir}/sf0.01").collect()}
    assert set(part) == set(by_stay)
    for stay, values in part.items():
        for c in PARTS[job]:
            assert by_stay[stay][c] == values[c], (job, stay, c)


def test_missingness_matches_the_table(spark, data_dir, table):
    rows, _ = table
    report = {r.column: r for r in jobs.feature_table_missingness(spark, f"{data_dir}/sf0.01").collect()}
    assert [c for c, _ in sorted(((c, r.position) for c, r in report.items()), key=lambda x: x[1])] \
        == FEATURE_TABLE_COLUMNS
    for c, r in report.items():
        nulls = sum(1 for row in rows if row[c] is None)
        assert (r.rows, r.nulls) == (len(rows), nulls)
        assert r.null_share == pytest.approx(nulls / len(rows))
