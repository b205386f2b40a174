"""Declared schemas of the input tables.

Reading with a declared schema means a file with a drifted type fails loudly
instead of silently changing a query's result types, and Spark skips schema
inference.  Ids are bigint, times are timestamps without zone (microseconds),
flags and scores are int, measurements double.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


_SPECS = {
    "patients": "subject_id bigint, gender string, anchor_age int, anchor_year_group string, dod timestamp",
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp, dischtime timestamp, deathtime timestamp, "
        "admission_type string, insurance string, ethnicity string, age double, hypertension int, dm int, "
        "copd int, chf int, mi int, ckd int, leu int, st int, ca int, ld int, charlson_comorbidity_index int"),
    "icustays": (
        "stay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string, last_careunit string, "
        "intime timestamp, outtime timestamp, los double, sapsii int"),
    "procedureevents": (
        "subject_id bigint, hadm_id bigint, stay_id bigint, orderid bigint, itemid bigint, starttime timestamp, "
        "endtime timestamp, storetime timestamp, value double, statusdescription string, location string"),
    "vital_signs": (
        "subject_id bigint, stay_id bigint, charttime timestamp, storetime timestamp, heart_rate double, "
        "sbp double, dbp double, mbp double, sbp_ni double, dbp_ni double, mbp_ni double, resp_rate double, "
        "temperature double, spo2 double, cvp double, gcs double"),
    "lab_results": (
        "subject_id bigint, hadm_id bigint, specimen_id bigint, charttime timestamp, panel string, "
        "albumin double, globulin double, total_protein double, aniongap double, bicarbonate double, bun double, "
        "calcium double, chloride double, creatinine double, glucose double, potassium double, alt double, "
        "ast double, alp double, bilirubin_total double, bilirubin_direct double, bilirubin_indirect double, "
        "fibrinogen double, inr double, pt double, ptt double, hematocrit double, hemoglobin double, mch double, "
        "mchc double, mcv double, platelet double, rbc double, rdw double, wbc double, nt_pro_bnp double"),
    "blood_gas": (
        "subject_id bigint, hadm_id bigint, specimen_id bigint, charttime timestamp, specimen_pred string, "
        "ph double, po2 double, pco2 double, fio2_chartevents double, fio2 double, pao2fio2ratio double, "
        "so2 double, baseexcess double, bicarbonate double, aado2_calc double, totalco2 double, "
        "hematocrit double, hemoglobin double, chloride double, calcium double, potassium double, "
        "sodium double, lactate double, glucose double"),
    "ventilator_charting": (
        "subject_id bigint, stay_id bigint, charttime timestamp, plateau_pressure double, "
        "tidal_volume_observed double, peep double, psv_level double, mean_airway_pressure double, mip double"),
    "stay_events": (
        "stay_id bigint, subject_id bigint, charttime timestamp, category string, item string, amount double, "
        "flag int"),
    "drug_intervals": (
        "stay_id bigint, subject_id bigint, hadm_id bigint, drug_class string, drug string, "
        "starttime timestamp, endtime timestamp, rate double"),
    "ventilation_durations": "stay_id bigint, starttime timestamp, endtime timestamp, ventilation_status string",
    "stay_intervals": (
        "stay_id bigint, kind string, starttime timestamp, endtime timestamp, weight double, "
        "respiration_24hours int, coagulation_24hours int, liver_24hours int, cardiovascular_24hours int, "
        "cns_24hours int, renal_24hours int, sofa_24hours int"),
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
}

SCHEMAS: dict[str, StructType] = {name: _schema(spec) for name, spec in _SPECS.items()}
