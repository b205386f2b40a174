"""Feature blocks of the extubation study, declared per source.

Each function returns the blocks read from one source table.  The summaries
keyed by ``stay_id`` describe included anchors with a stay; T is the
extubation time.  Windows and match keys follow the study: measurements charted
for the patient in the four hours before T (readings from the patient's other
stays count), totals of the stay in the 24 hours before T, and unbounded
history for breathing trials and ventilation.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.functions.time import rounded_elapsed
from anchorage.functions.values import capped, safe_divide
from anchorage.operators import aggregates as A
from anchorage.operators.blocks import Block, block, summarize
from anchorage.operators.temporal import (TimeWindow, interval_endpoints, lookup_join, nearest_value,
                                          surrounding_values, valid_at_join, with_unmatched)
from anchorage.plans.icu.codes import (ARTERIAL_SPECIMENS, CVP_LIMIT, INVASIVE_STATUS, IO_TIME_CAP_HOURS,
                                       LOOKBACK, TIDAL_VOLUME_RANGE, TRAILING)

T = "extubate_time"
KEY = ["stay_id"]
BY_PATIENT = ["subject_id"]
BY_STAY = ["stay_id"]
LOOK = TimeWindow.lookback(LOOKBACK)
DAY = TimeWindow.lookback(TRAILING)

CHEMISTRY = ["albumin", "globulin", "total_protein", "aniongap", "bicarbonate", "bun", "calcium",
             "chloride", "creatinine", "glucose", "potassium"]
ENZYMES = {"alt": "alt", "ast": "ast", "alp": "alp", "tbil": "bilirubin_total",
           "dbil": "bilirubin_direct", "ibil": "bilirubin_indirect"}
COAGULATION = ["fibrinogen", "inr", "pt", "ptt"]
BLOOD_COUNT = ["hematocrit", "hemoglobin", "mch", "mchc", "mcv", "platelet", "rbc", "rdw", "wbc"]
BLOOD_GAS = {"ph": "ph", "pao2": "po2", "paco2": "pco2", "fio2": None, "pao2fio2ratio": "pao2fio2ratio",
             "so2": "so2", "baseexcess": "baseexcess", "bicarbonate": "bicarbonate", "aado2": "aado2_calc",
             "totalco2": "totalco2", "hematocrit": "hematocrit", "hemoglobin": "hemoglobin",
             "chloride": "chloride", "calcium": "calcium", "potassium": "potassium", "sodium": "sodium",
             "lactate": "lactate", "glucose": "glucose"}
VITAL_COLUMNS = ["heart_rate", "resp_rate", "mbp", "sbp", "dbp", "temperature", "spo2"]
SOFA_COLUMNS = ["respiration_24hours", "coagulation_24hours", "liver_24hours", "cardiovascular_24hours",
                "cns_24hours", "renal_24hours", "sofa_24hours"]


# --- vital signs (by patient, four hours) ---------------------------------

def vital_sign_blocks(match: list[str] = BY_PATIENT) -> list[Block]:
    """Vital-sign means, invasive pressure preferred per reading over the cuff."""
    aggs = [A.window_mean("heart_rate"), A.window_mean("resp_rate"),
            A.fallback_mean("mbp", "mbp", "mbp_ni"), A.fallback_mean("sbp", "sbp", "sbp_ni"),
            A.fallback_mean("dbp", "dbp", "dbp_ni"), A.window_mean("temperature"), A.window_mean("spo2")]
    return [block("vitals", "vital_signs", match, "charttime", LOOK, aggs)]


def cvp_blocks() -> list[Block]:
    """Mean central venous pressure; readings at or above the artifact limit drop."""
    return [block("cvp", "vital_signs", BY_PATIENT, "charttime", LOOK, [A.window_mean("cvp")],
                  where=A.below("cvp", CVP_LIMIT))]


def gcs_blocks() -> list[Block]:
    """Lowest Glasgow coma score."""
    return [block("gcs", "vital_signs", BY_PATIENT, "charttime", LOOK, [A.window_min("gcs")])]


# --- laboratory panels (by patient, four hours) ---------------------------

def _panel(name: str, panel: str, columns: dict[str, str]) -> Block:
    aggs = [A.window_mean(out, src) for out, src in columns.items()]
    return block(name, "lab_results", BY_PATIENT, "charttime", LOOK, aggs, where=A.equals("panel", panel))


def chemistry_blocks() -> list[Block]:
    return [_panel("chemistry", "chemistry", {c: c for c in CHEMISTRY})]


def enzyme_blocks() -> list[Block]:
    return [_panel("enzyme", "enzyme", ENZYMES)]


def coagulation_blocks() -> list[Block]:
    return [_panel("coagulation", "coagulation", {c: c for c in COAGULATION})]


def nt_pro_bnp_blocks() -> list[Block]:
    return [_panel("lab_other", "lab_other", {"nt_pro_bnp": "nt_pro_bnp"})]


def blood_count_blocks() -> list[Block]:
    return [_panel("blood_count", "complete_blood_count", {c: c for c in BLOOD_COUNT})]


def blood_gas_blocks(prefix: str = "") -> list[Block]:
    """Arterial blood gas means; charted FiO2 preferred per sample.

    ``prefix`` renames the outputs, for tables that also hold panel values of
    the same names."""
    aggs = [A.fallback_mean(prefix + out, "fio2_chartevents", "fio2") if src is None
            else A.window_mean(prefix + out, src) for out, src in BLOOD_GAS.items()]
    return [block("blood_gas", "blood_gas", BY_PATIENT, "charttime", LOOK, aggs,
                  where=A.one_of("specimen_pred", ARTERIAL_SPECIMENS))]


# --- ventilator charting (by patient, four hours) -------------------------

def ventilator_setting_blocks() -> list[Block]:
    lo, hi = TIDAL_VOLUME_RANGE
    aggs = [A.window_mean("plateau_pressure"), A.valid_range_mean("tidal_volume", "tidal_volume_observed", lo, hi),
            A.window_mean("peep")]
    return [block("vent_setting", "ventilator_charting", BY_PATIENT, "charttime", LOOK, aggs)]


def ventilator_pressure_blocks() -> list[Block]:
    aggs = [A.window_mean("psv_level"), A.window_mean("mean_airway_pressure"), A.window_mean("mip")]
    return [block("vent_pressure", "ventilator_charting", BY_PATIENT, "charttime", LOOK, aggs)]


# --- stay events (by stay) -------------------------------------------------

def _category(name: str) -> str:
    return A.equals("category", name)


def urine_output_blocks() -> list[Block]:
    return [block("urine", "stay_events", BY_STAY, "charttime", DAY,
                  [A.window_total("urine_output", "amount")], where=_category("urine_output"))]


def crystalloid_blocks() -> list[Block]:
    return [block("crystalloid", "stay_events", BY_STAY, "charttime", DAY,
                  [A.window_total("cry_amount", "amount")], where=_category("crystalloid_bolus"))]


def colloid_blocks() -> list[Block]:
    return [block("colloid", "stay_events", BY_STAY, "charttime", DAY,
                  [A.window_total("col_amount", "amount")], where=_category("colloid_bolus"))]


def blood_product_blocks() -> list[Block]:
    aggs = [A.category_total("trans_rbc", "item", "RBC", "amount"),
            A.category_total("trans_ffp", "item", "FFP", "amount"),
            A.category_total("trans_platelet", "item", "platelet", "amount")]
    return [block("blood_products", "stay_events", BY_STAY, "charttime", DAY, aggs,
                  where=_category("blood_products"))]


def crrt_blocks() -> list[Block]:
    return [block("crrt", "stay_events", BY_STAY, "charttime", DAY, [A.exposure_flag("crrt_use")],
                  where=f"{_category('crrt')} AND {A.equals('flag', 1)}")]


def sbt_blocks() -> list[Block]:
    """Breathing-trial history: counts before T and recent-success flags."""
    aggs = [A.success_count("sbt_success_times", "flag"), A.failure_count("sbt_failure_times", "flag"),
            A.horizon_flag("sbt_24h", "flag", "charttime", T, 24),
            A.horizon_flag("sbt_12h", "flag", "charttime", T, 12),
            A.horizon_flag("sbt_4h", "flag", "charttime", T, 4)]
    return [block("sbt", "stay_events", BY_STAY, "charttime", TimeWindow.history(), aggs, where=_category("sbt"))]


# --- drug intervals --------------------------------------------------------

def _endpoint_block(name: str, drug_class: str, match: list[str], aggs: list[A.Agg]) -> Block:
    return block(name, "drug_endpoints", match, "point", LOOK, aggs, where=A.equals("drug_class", drug_class))


def heparin_blocks() -> list[Block]:
    return [_endpoint_block("heparin", "heparin", BY_STAY, [A.exposure_flag("heparin_use")])]


def vasopressor_blocks() -> list[Block]:
    return [_endpoint_block("vasopressor", "vasopressor", BY_STAY, [A.exposure_flag("vaso_use")])]


def antibiotic_blocks() -> list[Block]:
    aggs = [A.distinct_count("antibiotic_types", "drug"), A.keyword_flag("vancomycin", "drug", "vancomycin"),
            A.keyword_flag("linezolid", "drug", "linezolid")]
    return [_endpoint_block("antibiotic", "antibiotic", BY_PATIENT, aggs)]


def _running_at_anchor(df: DataFrame):
    return F.col("endtime").isNull() | (F.col("endtime") >= F.col(T))


def spanning_blocks() -> list[Block]:
    """Intervals that start before the window and are still running at T."""
    running = _running_at_anchor
    until = TimeWindow.history(-LOOKBACK)
    out = []
    for name, drug_class, match in (("heparin_span", "heparin", BY_STAY), ("vaso_span", "vasopressor", BY_STAY),
                                    ("antibiotic_span", "antibiotic", BY_PATIENT)):
        out.append(block(name, "drug_intervals", match, "starttime", until, [A.exposure_flag(name)],
                         where=A.equals("drug_class", drug_class), residual=running))
    return out


# --- ventilation -----------------------------------------------------------

def invasive_ventilation_blocks() -> list[Block]:
    """Hours of invasive ventilation started before T, each cut off at T."""
    return [block("vent_duration", "ventilation_durations", BY_STAY, "starttime", TimeWindow.history(),
                  [A.clipped_duration("vent_duration", "starttime", "endtime", T, "hour")],
                  where=A.equals("ventilation_status", INVASIVE_STATUS))]


def coverage_blocks(source: str) -> list[Block]:
    """Whether the patient has any row of ``source`` in the four-hour window."""
    return [block(f"has_{source}", source, BY_PATIENT, "charttime", LOOK, [A.exposure_flag(f"has_{source}")])]


# --- sources ---------------------------------------------------------------

class _Sources(dict):
    """Source relations built on first use, so a job reads only the tables it needs."""

    def __init__(self, factories: dict):
        super().__init__()
        self._factories = factories

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._factories[name]()
        return self[name]


def block_sources(read) -> dict[str, DataFrame]:
    """Source relations by name; ``read(name, columns)`` reads a study table."""
    def drugs():
        return read("drug_intervals", ["stay_id", "subject_id", "drug_class", "drug", "starttime", "endtime"])

    return _Sources({
        "vital_signs": lambda: read("vital_signs"),
        "lab_results": lambda: read("lab_results"),
        "blood_gas": lambda: read("blood_gas"),
        "ventilator_charting": lambda: read("ventilator_charting"),
        "stay_events": lambda: read("stay_events", ["stay_id", "charttime", "category", "item", "amount", "flag"]),
        "drug_intervals": drugs,
        "drug_endpoints": lambda: interval_endpoints(drugs(), "starttime", "endtime"),
        "ventilation_durations": lambda: read("ventilation_durations"),
    })


def summarize_blocks(anchors: DataFrame, blocks: list[Block], sources: dict[str, DataFrame]) -> DataFrame:
    """One row per anchor stay with the aggregates of ``blocks``."""
    return summarize(anchors, blocks, sources, KEY, T)


# --- attribute lookups, validity intervals, nearest height -----------------

def anchor_attributes(anchors: DataFrame, patients: DataFrame, admissions: DataFrame,
                      icustays: DataFrame) -> DataFrame:
    """Comorbidities, Charlson index, age, demographics, admission type, SAPS II."""
    adm_cols = {"hypertension": "hypertension", "dm": "dm", "copd": "copd", "chf": "chf", "mi": "mi",
                "ckd": "ckd", "leu": "leu", "st": "st", "ca": "ca", "ld": "ld",
                "charlson": "charlson_comorbidity_index", "age": "age", "admission_type": "admission_type",
                "ethnicity": "ethnicity"}
    out = lookup_join(anchors, admissions, ["hadm_id"], adm_cols)
    out = lookup_join(out, patients, ["subject_id"], ["gender", "anchor_year_group"])
    out = lookup_join(out, icustays, ["stay_id"], ["sapsii"])
    return out.select("stay_id", "subject_id", "hadm_id", "hypertension", "dm", "copd", "chf", "mi", "ckd",
                      "leu", "st", "ca", "ld", "charlson", "age", "gender", "anchor_year_group",
                      "admission_type", "ethnicity", "sapsii")


def icu_hours(anchors: DataFrame, icustays: DataFrame) -> DataFrame:
    """Hours from ICU admission to T, rounded to 4 places and capped; a missing
    admission time gives the cap."""
    out = lookup_join(anchors, icustays, ["stay_id"], ["intime"])
    return out.select("stay_id", capped(rounded_elapsed("intime", T, "hour"), float(IO_TIME_CAP_HOURS))
                      .alias("io_time"))


def valid_intervals(moments: DataFrame, stay_intervals: DataFrame) -> DataFrame:
    """All interval rows valid at T, of any kind, for distinct ``stay_id`` and T."""
    return valid_at_join(moments, stay_intervals, ["stay_id"], "starttime", "endtime", T)


def valid_at(anchors: DataFrame, stay_intervals: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """Rows of ``kind`` valid at T (``start < T <= end``) by stay; one row per
    match, and one row with nulls for an anchor without any."""
    iv = stay_intervals.where(F.col("kind") == kind).select("stay_id", "starttime", "endtime", *columns)
    keyed = anchors.select("stay_id", T)
    matches = valid_at_join(keyed.distinct(), iv, ["stay_id"], "starttime", "endtime", T).select("stay_id", T, *columns)
    return with_unmatched(keyed, matches, ["stay_id", T])


def sofa_at(anchors: DataFrame, stay_intervals: DataFrame) -> DataFrame:
    """SOFA scores valid at T; missing scores are 0; overlaps repeat the anchor."""
    rows = valid_at(anchors, stay_intervals, "sofa", SOFA_COLUMNS)
    return rows.select("stay_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in SOFA_COLUMNS])


def nearest_height(anchors: DataFrame, stay_events: DataFrame) -> DataFrame:
    """Height charted closest to T for the patient, before or after it.

    One row per anchor stay; anchors sharing a stay pool their candidates."""
    heights = stay_events.where(F.col("category") == "height").select("subject_id", "charttime", "amount")
    out = nearest_value(anchors.select("stay_id", "subject_id", T), heights, ["subject_id"], "charttime",
                        "amount", T, KEY, "height")
    return out.select("stay_id", "height").distinct()


def height_before(anchors: DataFrame, stay_events: DataFrame) -> DataFrame:
    """The last height charted for the patient strictly before T, and its time; one row per anchor.

    Heights without an amount or a time never count; of several at one time the smallest does."""
    heights = stay_events.where("category = 'height' and amount is not null").select("subject_id", "charttime", "amount")
    moments = anchors.withColumn("moment", F.expr(f"{T} - INTERVAL '0.000001' SECOND"))
    around = surrounding_values(moments, heights, ["subject_id"], "charttime", "amount", "moment")
    return moments.join(around, ["subject_id", "moment"], "left").select(
        "subject_id", "hadm_id", "stay_id", F.col("previous.v").alias("last_height"), F.col("previous.t").alias("height_time"))


def body_mass_index(weight, height):
    """``weight / (height / 100)^2``; null when either is null or height is 0."""
    metres = height / F.lit(100.0)
    return safe_divide(weight, metres * metres)


def weight_and_bmi(anchors: DataFrame, stay_intervals: DataFrame, stay_events: DataFrame) -> DataFrame:
    """Weight valid at T (overlaps repeat the anchor), nearest height and BMI."""
    weights = valid_at(anchors, stay_intervals, "weight", ["weight"])
    heights = nearest_height(anchors, stay_events)
    out = weights.join(heights, "stay_id", "left")
    return out.select("stay_id", "weight", "height", body_mass_index(F.col("weight"), F.col("height")).alias("bmi"))


def respiratory_ratios(resp_rate, tidal_volume, so2, fio2) -> list:
    """Rapid shallow breathing index, SpO2/FiO2 from blood-gas so2, ROX index."""
    return [(safe_divide(resp_rate, tidal_volume) * F.lit(1000.0)).alias("rsb"),
            safe_divide(so2, fio2).alias("spo2fio2ratio"),
            safe_divide(safe_divide(so2, fio2), resp_rate).alias("rox_index")]
