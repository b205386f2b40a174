"""Reference SQL of the study's jobs, in DuckDB's dialect, over the raw tables.

Each constant states in plain SQL what one job returns, with the tables
registered as views under their names.  They serve as independent checks of
the Spark jobs: a test runs both and compares the rows.  Means and totals take
values as stored, so their last digits may depend on the order of rows; times
are rounded in integer microseconds.
"""

from __future__ import annotations


def _mean(expr: str) -> str:
    return f"AVG(CAST({expr} AS DOUBLE))"


def _total(expr: str) -> str:
    return f"COALESCE(SUM(CAST({expr} AS DOUBLE)), 0.0)"


def _days(start: str, end: str) -> str:
    us = f"date_diff('microsecond', {start}, {end})"
    return f"(sign({us}) * ((abs({us}) + 4320000) // 8640000) / 10000.0)"


def _hours(start: str, end: str) -> str:
    us = f"date_diff('microsecond', {start}, {end})"
    return f"(sign({us}) * ((abs({us}) + 180000) // 360000) / 10000.0)"


COHORT_CTES = """
WITH in_extubation AS (
    SELECT subject_id, hadm_id, stay_id, starttime AS charttime,
        CASE itemid
            WHEN 227194 THEN 'Extubation'
            WHEN 225448 THEN 'Percutaneous Tracheostomy'
            WHEN 225468 THEN 'Unplanned Extubation (patient-initiated)'
            WHEN 225477 THEN 'Unplanned Extubation (non-patient initiated)'
            WHEN 224385 THEN 'Intubation'
            WHEN 226237 THEN 'Open Tracheostomy'
        END AS procedure
    FROM procedureevents
    WHERE itemid IN (227194, 225448, 225468, 225477, 224385, 226237)
), ext AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime AS extubate_time
    FROM in_extubation WHERE procedure = 'Extubation'
), ranked AS (
    SELECT e.*, ad.age, rank() OVER (PARTITION BY e.hadm_id ORDER BY e.extubate_time) AS ext_num
    FROM ext e LEFT JOIN admissions ad ON e.hadm_id = ad.hadm_id
), cohort AS (
    SELECT subject_id, hadm_id, stay_id, extubate_time, age, CAST(ext_num AS BIGINT) AS ext_num,
        extubate_time - INTERVAL 4 HOUR AS starttime, extubate_time AS endtime,
        CAST(CASE WHEN age < 18 OR ext_num > 1 THEN 1 ELSE 0 END AS INTEGER) AS excluded
    FROM ranked
), included AS (
    SELECT * FROM cohort WHERE excluded = 0
), anchors AS (
    SELECT subject_id, hadm_id, stay_id, extubate_time AS t FROM included WHERE stay_id IS NOT NULL
)
"""

EXTUBATION_PROCEDURE_EVENTS_SQL = COHORT_CTES + "SELECT * FROM in_extubation"

EXTUBATION_COHORT_SQL = COHORT_CTES + "SELECT * FROM cohort"

_REINTUBATION_CTE = """
, re AS (
    SELECT i.hadm_id, MIN(p.charttime) AS reintubate_time
    FROM (SELECT DISTINCT hadm_id, extubate_time FROM included) i
    JOIN in_extubation p ON p.procedure = 'Intubation' AND p.hadm_id = i.hadm_id
        AND p.charttime > i.extubate_time AND p.charttime <= i.extubate_time + INTERVAL 28 DAY
    GROUP BY i.hadm_id
)
"""


def _niv_cte(statuses: str) -> str:
    return f"""
, niv AS (
    SELECT i.hadm_id, MIN(v.starttime) AS niv_time,
        SUM(date_diff('microsecond', v.starttime, v.endtime)) / 86400000000.0 AS niv_duration
    FROM included i
    JOIN ventilation_durations v ON v.stay_id = i.stay_id AND v.starttime >= i.extubate_time
        AND v.ventilation_status IN ({statuses})
    GROUP BY i.hadm_id
)
"""


EXTUBATION_OUTCOME_LABELS_SQL = COHORT_CTES + _REINTUBATION_CTE + _niv_cte("'NonInvasiveVent'") + f"""
SELECT i.hadm_id, i.stay_id,
    ad.deathtime, {_days('i.extubate_time', 'ad.deathtime')} AS time_to_death,
    ad.dischtime, {_days('i.extubate_time', 'ad.dischtime')} AS time_to_disch,
    re.reintubate_time, {_days('i.extubate_time', 're.reintubate_time')} AS time_to_reintubation,
    niv.niv_time, niv.niv_duration, {_days('i.extubate_time', 'niv.niv_time')} AS time_to_niv
FROM included i
LEFT JOIN admissions ad ON i.hadm_id = ad.hadm_id
LEFT JOIN re ON i.hadm_id = re.hadm_id
LEFT JOIN niv ON i.hadm_id = niv.hadm_id
"""

REINTUBATION_WITHIN_28_DAYS_SQL = COHORT_CTES + _REINTUBATION_CTE + f"""
SELECT i.hadm_id, i.stay_id, re.reintubate_time,
    {_days('i.extubate_time', 're.reintubate_time')} AS time_to_reintubation
FROM included i LEFT JOIN re ON i.hadm_id = re.hadm_id
"""


def _niv_select() -> str:
    return f"""
SELECT i.hadm_id, i.stay_id, niv.niv_time, niv.niv_duration,
    {_days('i.extubate_time', 'niv.niv_time')} AS time_to_niv
FROM included i LEFT JOIN niv ON i.hadm_id = niv.hadm_id
"""


NIV_AFTER_EXTUBATION_SQL = COHORT_CTES + _niv_cte("'NonInvasiveVent'") + _niv_select()

NIV_OR_HIGHFLOW_AFTER_EXTUBATION_SQL = COHORT_CTES + _niv_cte("'NonInvasiveVent', 'HighFlow'") + _niv_select()

DEATH_AND_DISCHARGE_TIMES_SQL = COHORT_CTES + f"""
SELECT i.hadm_id, i.stay_id,
    ad.deathtime, {_days('i.extubate_time', 'ad.deathtime')} AS time_to_death,
    ad.dischtime, {_days('i.extubate_time', 'ad.dischtime')} AS time_to_disch
FROM included i LEFT JOIN admissions ad ON i.hadm_id = ad.hadm_id
"""

ANCHOR_ATTRIBUTES_SQL = COHORT_CTES + """
SELECT a.stay_id, a.subject_id, a.hadm_id,
    ad.hypertension, ad.dm, ad.copd, ad.chf, ad.mi, ad.ckd, ad.leu, ad.st, ad.ca, ad.ld,
    ad.charlson_comorbidity_index AS charlson, ad.age, p.gender, p.anchor_year_group,
    ad.admission_type, ad.ethnicity, icu.sapsii
FROM anchors a
LEFT JOIN admissions ad ON a.hadm_id = ad.hadm_id
LEFT JOIN patients p ON a.subject_id = p.subject_id
LEFT JOIN icustays icu ON a.stay_id = icu.stay_id
"""

ICU_HOURS_BEFORE_EXTUBATION_SQL = COHORT_CTES + f"""
SELECT a.stay_id, LEAST(24.0, {_hours('icu.intime', 'a.t')}) AS io_time
FROM anchors a LEFT JOIN icustays icu ON a.stay_id = icu.stay_id
"""

SOFA_AT_EXTUBATION_SQL = COHORT_CTES + """
SELECT a.stay_id,
    CAST(COALESCE(s.respiration_24hours, 0) AS INTEGER) AS respiration_24hours,
    CAST(COALESCE(s.coagulation_24hours, 0) AS INTEGER) AS coagulation_24hours,
    CAST(COALESCE(s.liver_24hours, 0) AS INTEGER) AS liver_24hours,
    CAST(COALESCE(s.cardiovascular_24hours, 0) AS INTEGER) AS cardiovascular_24hours,
    CAST(COALESCE(s.cns_24hours, 0) AS INTEGER) AS cns_24hours,
    CAST(COALESCE(s.renal_24hours, 0) AS INTEGER) AS renal_24hours,
    CAST(COALESCE(s.sofa_24hours, 0) AS INTEGER) AS sofa_24hours
FROM anchors a
LEFT JOIN stay_intervals s ON s.kind = 'sofa' AND s.stay_id = a.stay_id AND s.starttime < a.t AND a.t <= s.endtime
"""

_HEIGHT_CTE = """
, he AS (
    SELECT stay_id, height FROM (
        SELECT a.stay_id, h.amount AS height,
            row_number() OVER (PARTITION BY a.stay_id ORDER BY h.charttime IS NULL,
                abs(date_diff('microsecond', a.t, h.charttime)), h.charttime, h.amount IS NULL, h.amount) AS rn
        FROM anchors a
        LEFT JOIN stay_events h ON h.category = 'height' AND h.subject_id = a.subject_id
    ) WHERE rn = 1
)
"""

NEAREST_HEIGHT_SQL = COHORT_CTES + _HEIGHT_CTE + "SELECT stay_id, height FROM he"

WEIGHT_AND_BMI_AT_EXTUBATION_SQL = COHORT_CTES + _HEIGHT_CTE + """
SELECT a.stay_id, w.weight, he.height,
    w.weight / NULLIF((he.height / 100.0) * (he.height / 100.0), 0) AS bmi
FROM anchors a
LEFT JOIN stay_intervals w ON w.kind = 'weight' AND w.stay_id = a.stay_id AND w.starttime < a.t AND a.t <= w.endtime
LEFT JOIN he ON a.stay_id = he.stay_id
"""

COHORT_ATTRITION_COUNTS_SQL = COHORT_CTES + """
SELECT 'extubation_rows' AS step, CAST(COUNT(*) AS BIGINT) AS anchors FROM procedureevents WHERE itemid = 227194
UNION ALL SELECT 'distinct_anchors', CAST(COUNT(*) AS BIGINT) FROM cohort
UNION ALL SELECT 'first_in_admission', CAST(COUNT(*) AS BIGINT) FROM cohort WHERE ext_num = 1
UNION ALL SELECT 'under_18', CAST(COUNT(*) AS BIGINT) FROM cohort WHERE ext_num = 1 AND age < 18
UNION ALL SELECT 'age_unknown', CAST(COUNT(*) AS BIGINT) FROM cohort WHERE ext_num = 1 AND age IS NULL
UNION ALL SELECT 'included', CAST(COUNT(*) AS BIGINT) FROM cohort WHERE excluded = 0
"""


def _window_means(table: str, key: str, columns: dict[str, str], extra: str = "", hours: int = 4) -> str:
    cols = ",\n    ".join(f"{_mean(src)} AS {out}" for out, src in columns.items())
    return COHORT_CTES + f"""
SELECT a.stay_id,
    {cols}
FROM anchors a
LEFT JOIN {table} e ON e.{key} = a.{key} {extra}
    AND e.charttime >= a.t - INTERVAL {hours} HOUR AND e.charttime < a.t
GROUP BY a.stay_id
"""


def _same(*cols: str) -> dict[str, str]:
    return {c: f"e.{c}" for c in cols}


_CHEMISTRY = _same("albumin", "globulin", "total_protein", "aniongap", "bicarbonate", "bun", "calcium",
                   "chloride", "creatinine", "glucose", "potassium")
_BLOOD_COUNT = _same("hematocrit", "hemoglobin", "mch", "mchc", "mcv", "platelet", "rbc", "rdw", "wbc")
_BLOOD_GAS = {"ph": "e.ph", "pao2": "e.po2", "paco2": "e.pco2", "fio2": "COALESCE(e.fio2_chartevents, e.fio2)",
              "pao2fio2ratio": "e.pao2fio2ratio", "so2": "e.so2", "baseexcess": "e.baseexcess",
              "bicarbonate": "e.bicarbonate", "aado2": "e.aado2_calc", "totalco2": "e.totalco2",
              "hematocrit": "e.hematocrit", "hemoglobin": "e.hemoglobin", "chloride": "e.chloride",
              "calcium": "e.calcium", "potassium": "e.potassium", "sodium": "e.sodium", "lactate": "e.lactate",
              "glucose": "e.glucose"}
_VITALS = {"heart_rate": "e.heart_rate", "resp_rate": "e.resp_rate", "mbp": "COALESCE(e.mbp, e.mbp_ni)",
           "sbp": "COALESCE(e.sbp, e.sbp_ni)", "dbp": "COALESCE(e.dbp, e.dbp_ni)",
           "temperature": "e.temperature", "spo2": "e.spo2"}
_ARTERIAL = "AND e.specimen_pred IN ('ART.', 'ART')"

CHEMISTRY_WINDOW_MEANS_SQL = _window_means("lab_results", "subject_id", _CHEMISTRY, "AND e.panel = 'chemistry'")
LIVER_ENZYME_WINDOW_MEANS_SQL = _window_means(
    "lab_results", "subject_id",
    {"alt": "e.alt", "ast": "e.ast", "alp": "e.alp", "tbil": "e.bilirubin_total", "dbil": "e.bilirubin_direct",
     "ibil": "e.bilirubin_indirect"}, "AND e.panel = 'enzyme'")
COAGULATION_WINDOW_MEANS_SQL = _window_means("lab_results", "subject_id", _same("fibrinogen", "inr", "pt", "ptt"),
                                             "AND e.panel = 'coagulation'")
NT_PRO_BNP_WINDOW_MEAN_SQL = _window_means("lab_results", "subject_id", _same("nt_pro_bnp"),
                                           "AND e.panel = 'lab_other'")
BLOOD_COUNT_WINDOW_MEANS_SQL = _window_means("lab_results", "subject_id", _BLOOD_COUNT,
                                             "AND e.panel = 'complete_blood_count'")
ARTERIAL_BLOOD_GAS_MEANS_SQL = _window_means("blood_gas", "subject_id", _BLOOD_GAS, _ARTERIAL)
VITAL_SIGN_WINDOW_MEANS_SQL = _window_means("vital_signs", "subject_id", _VITALS)
STAY_MATCHED_VITAL_MEANS_SQL = _window_means("vital_signs", "stay_id", _VITALS)
CENTRAL_VENOUS_PRESSURE_MEAN_SQL = _window_means("vital_signs", "subject_id", _same("cvp"), "AND e.cvp < 30")
VENTILATOR_SETTING_MEANS_SQL = _window_means(
    "ventilator_charting", "subject_id",
    {"plateau_pressure": "e.plateau_pressure",
     "tidal_volume": "CASE WHEN e.tidal_volume_observed BETWEEN 100 AND 1000 THEN e.tidal_volume_observed END",
     "peep": "e.peep"})
VENTILATOR_PRESSURE_MEANS_SQL = _window_means("ventilator_charting", "subject_id",
                                              _same("psv_level", "mean_airway_pressure", "mip"))

WORST_GCS_WINDOW_SQL = COHORT_CTES + """
SELECT a.stay_id, MIN(e.gcs) AS gcs
FROM anchors a
LEFT JOIN vital_signs e ON e.subject_id = a.subject_id
    AND e.charttime >= a.t - INTERVAL 4 HOUR AND e.charttime < a.t
GROUP BY a.stay_id
"""


def _lab_part(name: str, columns: dict[str, str], table: str, extra: str) -> str:
    cols = ", ".join(f"{_mean(src)} AS {out}" for out, src in columns.items())
    return f"""
, {name} AS (
    SELECT a.stay_id, {cols}
    FROM anchors a
    LEFT JOIN {table} e ON e.subject_id = a.subject_id {extra}
        AND e.charttime >= a.t - INTERVAL 4 HOUR AND e.charttime < a.t
    GROUP BY a.stay_id
)
"""


LAB_SOURCE_PREFERENCE_SQL = (
    COHORT_CTES
    + _lab_part("ch", _CHEMISTRY, "lab_results", "AND e.panel = 'chemistry'")
    + _lab_part("cbc", _BLOOD_COUNT, "lab_results", "AND e.panel = 'complete_blood_count'")
    + _lab_part("bg", _BLOOD_GAS, "blood_gas", _ARTERIAL)
    + """
SELECT ch.stay_id,
    COALESCE(ch.bicarbonate, bg.bicarbonate) AS bicarbonate, COALESCE(ch.chloride, bg.chloride) AS chloride,
    COALESCE(ch.calcium, bg.calcium) AS calcium, COALESCE(ch.potassium, bg.potassium) AS potassium,
    COALESCE(ch.glucose, bg.glucose) AS clucose, COALESCE(cbc.hematocrit, bg.hematocrit) AS hematocrit,
    COALESCE(cbc.hemoglobin, bg.hemoglobin) AS hemoglobin
FROM ch JOIN cbc ON ch.stay_id = cbc.stay_id JOIN bg ON ch.stay_id = bg.stay_id
""")

RESPIRATORY_RATIO_FEATURES_SQL = (
    COHORT_CTES
    + _lab_part("vi", {"resp_rate": "e.resp_rate"}, "vital_signs", "")
    + _lab_part("vs", {"tidal_volume": "CASE WHEN e.tidal_volume_observed BETWEEN 100 AND 1000 "
                                       "THEN e.tidal_volume_observed END"}, "ventilator_charting", "")
    + _lab_part("bg", {"so2": "e.so2", "fio2": "COALESCE(e.fio2_chartevents, e.fio2)"}, "blood_gas", _ARTERIAL)
    + """
SELECT vi.stay_id,
    vi.resp_rate / NULLIF(vs.tidal_volume, 0) * 1000 AS rsb,
    bg.so2 / NULLIF(bg.fio2, 0) AS spo2fio2ratio,
    bg.so2 / NULLIF(bg.fio2, 0) / NULLIF(vi.resp_rate, 0) AS rox_index
FROM vi JOIN vs ON vi.stay_id = vs.stay_id JOIN bg ON vi.stay_id = bg.stay_id
""")


def _stay_total(out: str, category: str) -> str:
    return COHORT_CTES + f"""
SELECT a.stay_id, {_total('e.amount')} AS {out}
FROM anchors a
LEFT JOIN stay_events e ON e.category = '{category}' AND e.stay_id = a.stay_id
    AND e.charttime >= a.t - INTERVAL 24 HOUR AND e.charttime < a.t
GROUP BY a.stay_id
"""


URINE_OUTPUT_24H_SQL = _stay_total("urine_output", "urine_output")
CRYSTALLOID_BOLUS_24H_SQL = _stay_total("cry_amount", "crystalloid_bolus")
COLLOID_BOLUS_24H_SQL = _stay_total("col_amount", "colloid_bolus")

BLOOD_PRODUCT_TOTALS_24H_SQL = COHORT_CTES + f"""
SELECT a.stay_id,
    {_total("CASE WHEN e.item = 'RBC' THEN e.amount END")} AS trans_rbc,
    {_total("CASE WHEN e.item = 'FFP' THEN e.amount END")} AS trans_ffp,
    {_total("CASE WHEN e.item = 'platelet' THEN e.amount END")} AS trans_platelet
FROM anchors a
LEFT JOIN stay_events e ON e.category = 'blood_products' AND e.stay_id = a.stay_id
    AND e.charttime >= a.t - INTERVAL 24 HOUR AND e.charttime < a.t
GROUP BY a.stay_id
"""

CRRT_ACTIVE_FLAG_SQL = COHORT_CTES + """
SELECT a.stay_id, CAST(MAX(CASE WHEN e.stay_id IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS crrt_use
FROM anchors a
LEFT JOIN stay_events e ON e.category = 'crrt' AND e.flag = 1 AND e.stay_id = a.stay_id
    AND e.charttime >= a.t - INTERVAL 24 HOUR AND e.charttime < a.t
GROUP BY a.stay_id
"""

SBT_HISTORY_FEATURES_SQL = COHORT_CTES + """
SELECT a.stay_id,
    CAST(COALESCE(SUM(e.flag), 0) AS BIGINT) AS sbt_success_times,
    CAST(COALESCE(SUM(1 - e.flag), 0) AS BIGINT) AS sbt_failure_times,
    CAST(COALESCE(MAX(CASE WHEN e.charttime >= a.t - INTERVAL 24 HOUR THEN e.flag ELSE 0 END), 0) AS INTEGER) AS sbt_24h,
    CAST(COALESCE(MAX(CASE WHEN e.charttime >= a.t - INTERVAL 12 HOUR THEN e.flag ELSE 0 END), 0) AS INTEGER) AS sbt_12h,
    CAST(COALESCE(MAX(CASE WHEN e.charttime >= a.t - INTERVAL 4 HOUR THEN e.flag ELSE 0 END), 0) AS INTEGER) AS sbt_4h
FROM anchors a
LEFT JOIN stay_events e ON e.category = 'sbt' AND e.stay_id = a.stay_id AND e.charttime < a.t
GROUP BY a.stay_id
"""

INVASIVE_VENTILATION_HOURS_SQL = COHORT_CTES + """
SELECT a.stay_id,
    SUM(date_diff('microsecond', v.starttime, LEAST(v.endtime, a.t))) / 3600000000.0 AS vent_duration
FROM anchors a
LEFT JOIN ventilation_durations v ON v.stay_id = a.stay_id AND v.starttime < a.t
    AND v.ventilation_status = 'InvasiveVent'
GROUP BY a.stay_id
"""

_ENDPOINT_IN_WINDOW = """(
        (d.starttime >= a.t - INTERVAL 4 HOUR AND d.starttime < a.t)
        OR (d.endtime >= a.t - INTERVAL 4 HOUR AND d.endtime < a.t))"""
_OVERLAP = """(
        (d.starttime >= a.t - INTERVAL 4 HOUR AND d.starttime < a.t)
        OR (d.endtime >= a.t - INTERVAL 4 HOUR AND d.endtime < a.t)
        OR (d.starttime < a.t - INTERVAL 4 HOUR AND (d.endtime >= a.t OR d.endtime IS NULL)))"""


def _drug_flag(out: str, drug_class: str, key: str, test: str) -> str:
    return f"""
SELECT a.stay_id, CAST(MAX(CASE WHEN d.drug IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS {out}
FROM anchors a
LEFT JOIN drug_intervals d ON d.drug_class = '{drug_class}' AND d.{key} = a.{key} AND {test}
GROUP BY a.stay_id
"""


HEPARIN_EXPOSURE_FLAG_SQL = COHORT_CTES + _drug_flag("heparin_use", "heparin", "stay_id", _ENDPOINT_IN_WINDOW)
VASOPRESSOR_EXPOSURE_FLAG_SQL = COHORT_CTES + _drug_flag("vaso_use", "vasopressor", "stay_id", _ENDPOINT_IN_WINDOW)

ANTIBIOTIC_EXPOSURE_FEATURES_SQL = COHORT_CTES + f"""
SELECT a.stay_id, CAST(COUNT(DISTINCT d.drug) AS BIGINT) AS antibiotic_types,
    CAST(MAX(CASE WHEN lower(d.drug) LIKE '%vancomycin%' THEN 1 ELSE 0 END) AS INTEGER) AS vancomycin,
    CAST(MAX(CASE WHEN lower(d.drug) LIKE '%linezolid%' THEN 1 ELSE 0 END) AS INTEGER) AS linezolid
FROM anchors a
LEFT JOIN drug_intervals d ON d.drug_class = 'antibiotic' AND d.subject_id = a.subject_id AND {_ENDPOINT_IN_WINDOW}
GROUP BY a.stay_id
"""

OVERLAP_EXPOSURE_FLAGS_SQL = COHORT_CTES + f"""
, h AS ({_drug_flag("heparin_use", "heparin", "stay_id", _OVERLAP)})
, v AS ({_drug_flag("vaso_use", "vasopressor", "stay_id", _OVERLAP)})
, ab AS ({_drug_flag("antibiotic_use", "antibiotic", "subject_id", _OVERLAP)})
SELECT h.stay_id, h.heparin_use, v.vaso_use, ab.antibiotic_use
FROM h JOIN v ON h.stay_id = v.stay_id JOIN ab ON h.stay_id = ab.stay_id
"""

VASOPRESSOR_INTERVAL_UNION_SQL = """
SELECT DISTINCT stay_id, starttime, endtime FROM drug_intervals WHERE drug_class = 'vasopressor'
"""

VALIDITY_OVERLAP_AUDIT_SQL = COHORT_CTES + """
SELECT * FROM (
    SELECT a.stay_id,
        CAST(COUNT(*) FILTER (WHERE s.kind = 'sofa') AS BIGINT) AS sofa_matches,
        CAST(COUNT(*) FILTER (WHERE s.kind = 'weight') AS BIGINT) AS weight_matches
    FROM anchors a
    JOIN stay_intervals s ON s.stay_id = a.stay_id AND s.starttime < a.t AND a.t <= s.endtime
    GROUP BY a.stay_id
) WHERE sofa_matches > 1 OR weight_matches > 1
"""

TIED_ANCHOR_AUDIT_SQL = COHORT_CTES + """
SELECT hadm_id, CAST(COUNT(*) AS BIGINT) AS anchors, CAST(COUNT(DISTINCT stay_id) AS BIGINT) AS stays,
    MIN(extubate_time) AS extubate_time
FROM included GROUP BY hadm_id HAVING COUNT(*) >= 2
"""

PATIENT_RECURRENCE_COUNTS_SQL = COHORT_CTES + """
SELECT subject_id, CAST(COUNT(*) AS BIGINT) AS anchors, CAST(COUNT(DISTINCT hadm_id) AS BIGINT) AS admissions,
    MIN(extubate_time) AS first_extubation, MAX(extubate_time) AS last_extubation
FROM included GROUP BY subject_id HAVING COUNT(*) >= 2
"""

OUTCOME_RATES_BY_CAREUNIT_SQL = COHORT_CTES + _REINTUBATION_CTE + f"""
, labels AS (
    SELECT i.hadm_id, i.stay_id, ad.deathtime,
        {_days('i.extubate_time', 're.reintubate_time')} AS time_to_reintubation
    FROM included i
    LEFT JOIN admissions ad ON i.hadm_id = ad.hadm_id
    LEFT JOIN re ON i.hadm_id = re.hadm_id
)
SELECT icu.first_careunit, CAST(COUNT(*) AS BIGINT) AS anchors,
    CAST(COUNT(l.time_to_reintubation) AS BIGINT) AS reintubated, CAST(COUNT(l.deathtime) AS BIGINT) AS died,
    COUNT(l.time_to_reintubation) / COUNT(*) AS reintubation_rate
FROM labels l LEFT JOIN icustays icu ON l.stay_id = icu.stay_id
GROUP BY icu.first_careunit
"""

def _coverage(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT stay_id FROM anchors)) AS BIGINT) AS anchors,
        CAST(COUNT(DISTINCT a.stay_id) AS BIGINT) AS with_readings
    FROM anchors a JOIN {table} e ON e.subject_id = a.subject_id
        AND e.charttime >= a.t - INTERVAL 4 HOUR AND e.charttime < a.t
"""


WINDOW_COVERAGE_BY_SOURCE_SQL = COHORT_CTES + """
, c AS (""" + " UNION ALL ".join(_coverage(t) for t in ("vital_signs", "lab_results", "blood_gas",
                                                       "ventilator_charting")) + """)
SELECT source, anchors, with_readings, with_readings / anchors AS share FROM c
"""

_VENTILATION_CTE = """
, periods AS (
    SELECT i.hadm_id, i.stay_id, v.starttime AS s, COALESCE(v.endtime, i.outtime) AS e
    FROM ventilation_durations v JOIN icustays i ON v.stay_id = i.stay_id
    WHERE v.ventilation_status = 'InvasiveVent' AND COALESCE(v.endtime, i.outtime) > v.starttime
)
"""


def _covered(source: str, key: str) -> str:
    """Merges overlapping periods into islands and adds up their lengths."""
    return f"""
    SELECT {key}, SUM(EPOCH_US(e) - EPOCH_US(s)) / 86400000000.0 AS days FROM (
        SELECT {key}, island, MIN(s) AS s, MAX(e) AS e FROM (
            SELECT *, SUM(CASE WHEN s <= reached THEN 0 ELSE 1 END) OVER (PARTITION BY {key} ORDER BY s, e, n) AS island FROM (
                SELECT *, MAX(e) OVER (PARTITION BY {key} ORDER BY s, e, n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
                FROM (SELECT *, ROW_NUMBER() OVER () AS n FROM {source}))) GROUP BY {key}, island) GROUP BY {key}"""


VENTILATOR_FREE_DAYS_SQL = COHORT_CTES + _VENTILATION_CTE + f"""
, starts AS (SELECT hadm_id, MIN(s) AS vent_start FROM periods GROUP BY hadm_id)
, early AS (
    SELECT p.hadm_id, p.s, LEAST(p.e, t.vent_start + INTERVAL 28 DAY) AS e FROM periods p JOIN starts t ON p.hadm_id = t.hadm_id
    WHERE p.s < t.vent_start + INTERVAL 28 DAY
)
, covered AS ({_covered("early", "hadm_id")})
SELECT t.hadm_id, t.vent_start, c.days AS ventilated_days,
    CASE WHEN a.deathtime <= t.vent_start + INTERVAL 28 DAY THEN 1 ELSE 0 END AS died,
    CASE WHEN a.deathtime <= t.vent_start + INTERVAL 28 DAY THEN 0.0 ELSE 28 - c.days END AS ventilator_free_days
FROM starts t JOIN covered c ON t.hadm_id = c.hadm_id LEFT JOIN admissions a ON t.hadm_id = a.hadm_id
"""

UNPLANNED_EXTUBATION_RATES_SQL = COHORT_CTES + _VENTILATION_CTE + f"""
, removed AS (SELECT DISTINCT hadm_id, stay_id, charttime FROM in_extubation WHERE procedure LIKE 'Unplanned Extubation%')
, counted AS (
    SELECT stay_id, days, 0 AS unplanned, 0 AS reintubated FROM ({_covered("periods", "stay_id")})
    UNION ALL
    SELECT stay_id, 0, 1, CASE WHEN EXISTS (SELECT 1 FROM in_extubation t WHERE t.procedure = 'Intubation' AND t.hadm_id = r.hadm_id
        AND t.charttime > r.charttime AND t.charttime <= r.charttime + INTERVAL 28 DAY) THEN 1 ELSE 0 END FROM removed r
)
SELECT i.first_careunit, p.anchor_year_group, SUM(days) AS ventilation_days, CAST(SUM(unplanned) AS BIGINT) AS unplanned,
    CAST(SUM(reintubated) AS BIGINT) AS reintubated, 1000 * SUM(unplanned) / NULLIF(SUM(days), 0) AS rate
FROM counted c LEFT JOIN icustays i ON c.stay_id = i.stay_id LEFT JOIN patients p ON i.subject_id = p.subject_id
GROUP BY i.first_careunit, p.anchor_year_group
"""

REFERENCE_SQL = {
    "extubation_procedure_events": EXTUBATION_PROCEDURE_EVENTS_SQL,
    "extubation_cohort": EXTUBATION_COHORT_SQL,
    "extubation_outcome_labels": EXTUBATION_OUTCOME_LABELS_SQL,
    "reintubation_within_28_days": REINTUBATION_WITHIN_28_DAYS_SQL,
    "niv_after_extubation": NIV_AFTER_EXTUBATION_SQL,
    "niv_or_highflow_after_extubation": NIV_OR_HIGHFLOW_AFTER_EXTUBATION_SQL,
    "death_and_discharge_times": DEATH_AND_DISCHARGE_TIMES_SQL,
    "anchor_attributes": ANCHOR_ATTRIBUTES_SQL,
    "icu_hours_before_extubation": ICU_HOURS_BEFORE_EXTUBATION_SQL,
    "sofa_at_extubation": SOFA_AT_EXTUBATION_SQL,
    "nearest_height": NEAREST_HEIGHT_SQL,
    "weight_and_bmi_at_extubation": WEIGHT_AND_BMI_AT_EXTUBATION_SQL,
    "cohort_attrition_counts": COHORT_ATTRITION_COUNTS_SQL,
    "chemistry_window_means": CHEMISTRY_WINDOW_MEANS_SQL,
    "liver_enzyme_window_means": LIVER_ENZYME_WINDOW_MEANS_SQL,
    "coagulation_window_means": COAGULATION_WINDOW_MEANS_SQL,
    "nt_pro_bnp_window_mean": NT_PRO_BNP_WINDOW_MEAN_SQL,
    "blood_count_window_means": BLOOD_COUNT_WINDOW_MEANS_SQL,
    "lab_source_preference": LAB_SOURCE_PREFERENCE_SQL,
    "urine_output_24h": URINE_OUTPUT_24H_SQL,
    "crystalloid_bolus_24h": CRYSTALLOID_BOLUS_24H_SQL,
    "colloid_bolus_24h": COLLOID_BOLUS_24H_SQL,
    "blood_product_totals_24h": BLOOD_PRODUCT_TOTALS_24H_SQL,
    "sbt_history_features": SBT_HISTORY_FEATURES_SQL,
    "vital_sign_window_means": VITAL_SIGN_WINDOW_MEANS_SQL,
    "central_venous_pressure_mean": CENTRAL_VENOUS_PRESSURE_MEAN_SQL,
    "worst_gcs_window": WORST_GCS_WINDOW_SQL,
    "ventilator_setting_means": VENTILATOR_SETTING_MEANS_SQL,
    "ventilator_pressure_means": VENTILATOR_PRESSURE_MEANS_SQL,
    "arterial_blood_gas_means": ARTERIAL_BLOOD_GAS_MEANS_SQL,
    "respiratory_ratio_features": RESPIRATORY_RATIO_FEATURES_SQL,
    "stay_matched_vital_means": STAY_MATCHED_VITAL_MEANS_SQL,
    "invasive_ventilation_hours": INVASIVE_VENTILATION_HOURS_SQL,
    "heparin_exposure_flag": HEPARIN_EXPOSURE_FLAG_SQL,
    "antibiotic_exposure_features": ANTIBIOTIC_EXPOSURE_FEATURES_SQL,
    "crrt_active_flag": CRRT_ACTIVE_FLAG_SQL,
    "vasopressor_exposure_flag": VASOPRESSOR_EXPOSURE_FLAG_SQL,
    "vasopressor_interval_union": VASOPRESSOR_INTERVAL_UNION_SQL,
    "overlap_exposure_flags": OVERLAP_EXPOSURE_FLAGS_SQL,
    "validity_overlap_audit": VALIDITY_OVERLAP_AUDIT_SQL,
    "tied_anchor_audit": TIED_ANCHOR_AUDIT_SQL,
    "patient_recurrence_counts": PATIENT_RECURRENCE_COUNTS_SQL,
    "outcome_rates_by_careunit": OUTCOME_RATES_BY_CAREUNIT_SQL,
    "window_coverage_by_source": WINDOW_COVERAGE_BY_SOURCE_SQL,
    "ventilator_free_days": VENTILATOR_FREE_DAYS_SQL,
    "unplanned_extubation_rates": UNPLANNED_EXTUBATION_RATES_SQL,
}
