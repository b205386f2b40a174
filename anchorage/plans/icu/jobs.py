"""Batch jobs of the extubation study, each a function of (session, table folder).

Every job reads the study tables from ``root`` (one Parquet table per name) and
returns a DataFrame; nothing is collected to the driver.  Jobs documented as
storing a stage write it to a ``TableStore`` (by default in the session's
warehouse folder) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.operators.sets import union_sources
from anchorage.plans.icu import audits
from anchorage.plans.icu import blocks as B
from anchorage.plans.icu import stages, ventilation
from anchorage.plans.icu.characteristics import characteristics
from anchorage.plans.icu.codes import NIV_OR_HIGHFLOW_STATUSES
from anchorage.plans.icu.data import IcuData, included
from anchorage.plans.icu.features import feature_table, missingness
from anchorage.plans.icu.discrimination import discrimination
from anchorage.plans.icu.episodes import airway_episodes as episodes_of
from anchorage.plans.icu.episodes import outcome_states
from anchorage.plans.icu.rebuild import INPUTS, STORE_DATABASE, stored_stage
from anchorage.plans.icu.source_check import source_check
from anchorage.sources.store import TableStore

def default_store(spark: SparkSession) -> TableStore:
    return TableStore.in_warehouse(spark, STORE_DATABASE)


def _blocks(spark: SparkSession, root: str, blocks: list, columns: list[str]) -> DataFrame:
    data = IcuData(spark, root)
    out = B.summarize_blocks(data.anchors, blocks, B.block_sources(data.read))
    return out.select("stay_id", *columns)


# --- stored stages -----------------------------------------------------------

def extubation_procedure_events(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stage 1 stored as ``in_extubation``, replacing earlier content."""
    return stored_stage(spark, root, store or default_store(spark), "in_extubation")


def extubation_cohort(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stage 2 from the stored ``in_extubation``, stored as ``extubation_cohort``."""
    return stored_stage(spark, root, store or default_store(spark), "extubation_cohort")


def extubation_outcome_labels(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stage 3 from the stored cohort and ``in_extubation``, stored as ``extubation_labels``."""
    return stored_stage(spark, root, store or default_store(spark), "extubation_labels")


def stored_feature_table(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stage 4 alone, from the stored cohort and labels, stored as ``extubation_features``."""
    return stored_stage(spark, root, store or default_store(spark), "extubation_features")


# --- labels ------------------------------------------------------------------

def reintubation_within_28_days(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return stages.reintubation_labels(included(data.cohort), data.in_extubation)


def niv_after_extubation(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return stages.niv_labels(included(data.cohort), data.read("ventilation_durations"))


def niv_or_highflow_after_extubation(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return stages.niv_labels(included(data.cohort), data.read("ventilation_durations"), NIV_OR_HIGHFLOW_STATUSES)


def death_and_discharge_times(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return stages.death_and_discharge(included(data.cohort), data.read("admissions")).drop("extubate_time")


def outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return stages.outcome_labels(data.cohort, data.in_extubation, data.read("admissions"),
                                 data.read("ventilation_durations"))


# --- attributes and lookups ----------------------------------------------------

def anchor_attributes(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return B.anchor_attributes(data.anchors, data.read("patients"), data.read("admissions"), data.read("icustays"))


def icu_hours_before_extubation(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return B.icu_hours(data.anchors, data.read("icustays"))


def sofa_at_extubation(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return B.sofa_at(data.anchors, data.read("stay_intervals"))


def nearest_height(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return B.nearest_height(data.anchors, data.read("stay_events"))


def height_before_extubation(spark: SparkSession, root: str) -> DataFrame:
    """The patient's last height before each included extubation, for models that may use no later data."""
    data = IcuData(spark, root)
    return B.height_before(included(data.cohort), data.read("stay_events"))


def weight_and_bmi_at_extubation(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return B.weight_and_bmi(data.anchors, data.read("stay_intervals"), data.read("stay_events"))


# --- window summaries ----------------------------------------------------------

def chemistry_window_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.chemistry_blocks(), B.CHEMISTRY)


def liver_enzyme_window_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.enzyme_blocks(), list(B.ENZYMES))


def coagulation_window_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.coagulation_blocks(), B.COAGULATION)


def nt_pro_bnp_window_mean(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.nt_pro_bnp_blocks(), ["nt_pro_bnp"])


def blood_count_window_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.blood_count_blocks(), B.BLOOD_COUNT)


def arterial_blood_gas_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.blood_gas_blocks(), list(B.BLOOD_GAS))


def lab_source_preference(spark: SparkSession, root: str) -> DataFrame:
    """Panel values preferred over blood-gas values, chosen after averaging."""
    blocks = [*B.chemistry_blocks(), *B.blood_count_blocks(), *B.blood_gas_blocks(prefix="bg_")]
    s = _blocks(spark, root, blocks, ["bicarbonate", "chloride", "calcium", "potassium", "glucose",
                                      "hematocrit", "hemoglobin", "bg_bicarbonate", "bg_chloride", "bg_calcium",
                                      "bg_potassium", "bg_glucose", "bg_hematocrit", "bg_hemoglobin"])
    pick = {"bicarbonate": "bicarbonate", "chloride": "chloride", "calcium": "calcium", "potassium": "potassium",
            "clucose": "glucose", "hematocrit": "hematocrit", "hemoglobin": "hemoglobin"}
    return s.select("stay_id", *[F.coalesce(F.col(src), F.col("bg_" + src)).alias(out) for out, src in pick.items()])


def vital_sign_window_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.vital_sign_blocks(), B.VITAL_COLUMNS)


def stay_matched_vital_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.vital_sign_blocks(match=B.BY_STAY), B.VITAL_COLUMNS)


def central_venous_pressure_mean(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.cvp_blocks(), ["cvp"])


def worst_gcs_window(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.gcs_blocks(), ["gcs"])


def ventilator_setting_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.ventilator_setting_blocks(), ["plateau_pressure", "tidal_volume", "peep"])


def ventilator_pressure_means(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.ventilator_pressure_blocks(), ["psv_level", "mean_airway_pressure", "mip"])


def respiratory_ratio_features(spark: SparkSession, root: str) -> DataFrame:
    blocks = [*B.vital_sign_blocks(), *B.ventilator_setting_blocks(), *B.blood_gas_blocks(prefix="bg_")]
    s = _blocks(spark, root, blocks, ["resp_rate", "tidal_volume", "bg_so2", "bg_fio2"])
    return s.select("stay_id", *B.respiratory_ratios(F.col("resp_rate"), F.col("tidal_volume"),
                                                     F.col("bg_so2"), F.col("bg_fio2")))


def invasive_ventilation_hours(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.invasive_ventilation_blocks(), ["vent_duration"])


def urine_output_24h(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.urine_output_blocks(), ["urine_output"])


def crystalloid_bolus_24h(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.crystalloid_blocks(), ["cry_amount"])


def colloid_bolus_24h(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.colloid_blocks(), ["col_amount"])


def blood_product_totals_24h(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.blood_product_blocks(), ["trans_rbc", "trans_ffp", "trans_platelet"])


def sbt_history_features(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.sbt_blocks(),
                   ["sbt_success_times", "sbt_failure_times", "sbt_24h", "sbt_12h", "sbt_4h"])


def crrt_active_flag(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.crrt_blocks(), ["crrt_use"])


def heparin_exposure_flag(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.heparin_blocks(), ["heparin_use"])


def antibiotic_exposure_features(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.antibiotic_blocks(), ["antibiotic_types", "vancomycin", "linezolid"])


def vasopressor_exposure_flag(spark: SparkSession, root: str) -> DataFrame:
    return _blocks(spark, root, B.vasopressor_blocks(), ["vaso_use"])


def overlap_exposure_flags(spark: SparkSession, root: str) -> DataFrame:
    """Exposure flags under true overlap: an endpoint in the window, or running across it."""
    blocks = [*B.heparin_blocks(), *B.vasopressor_blocks(), *B.antibiotic_blocks(), *B.spanning_blocks()]
    s = _blocks(spark, root, blocks, ["heparin_use", "vaso_use", "antibiotic_types", "heparin_span", "vaso_span",
                                      "antibiotic_span"])
    return s.select("stay_id", F.greatest("heparin_use", "heparin_span").alias("heparin_use"),
                    F.greatest("vaso_use", "vaso_span").alias("vaso_use"),
                    F.greatest(F.when(F.col("antibiotic_types") > 0, 1).otherwise(0), F.col("antibiotic_span"))
                    .cast("int").alias("antibiotic_use"))


def vasopressor_interval_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct infusion periods per stay over the six vasopressor and inotrope drugs."""
    data = IcuData(spark, root)
    drugs = data.read("drug_intervals", ["stay_id", "drug_class", "starttime", "endtime"])
    vaso = drugs.where(F.col("drug_class") == "vasopressor")
    return union_sources([vaso], ["stay_id", "starttime", "endtime"])


# --- wide table, audits, summaries -----------------------------------------------

def extubation_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide training table, built in one plan with the cohort materialised once."""
    data = IcuData(spark, root)
    labels = stages.outcome_labels(data.cohort, data.in_extubation, data.read("admissions"),
                                   data.read("ventilation_durations"))
    return feature_table(data.cohort, labels, data.read)


def feature_table_missingness(spark: SparkSession, root: str) -> DataFrame:
    return missingness(extubation_feature_table(spark, root))


def airway_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Intubation episodes of every admission, each with its length and how it ended."""
    return episodes_of(IcuData(spark, root).in_extubation)


def outcome_states_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Included extubations by state on each of the 28 days after extubation."""
    data = IcuData(spark, root)
    return outcome_states(included(data.cohort), data.in_extubation, data.read("admissions"))


def predictor_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """The area under the ROC curve of each numeric feature against reintubation."""
    return discrimination(extubation_feature_table(spark, root))


def cohort_characteristics_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Every pre-extubation feature compared between extubations with and without reintubation."""
    return characteristics(extubation_feature_table(spark, root))


def ventilator_free_days(spark: SparkSession, root: str) -> DataFrame:
    """Days alive without invasive ventilation in the 28 days after it first starts, per admission."""
    data = IcuData(spark, root)
    return ventilation.ventilator_free_days(data.read("ventilation_durations"), data.read("icustays"), data.read("admissions"))


def unplanned_extubation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Unplanned extubations per 1,000 ventilated days, by care unit and period."""
    data = IcuData(spark, root)
    return ventilation.unplanned_extubation_rates(
        data.in_extubation, data.read("ventilation_durations"), data.read("icustays"), data.read("patients"))


def source_table_check(spark: SparkSession, root: str) -> DataFrame:
    """Counts of repeated rows, unknown or contradictory ids and reversed periods in every source table."""
    data = IcuData(spark, root)
    return source_check({name: data.read(name) for name in INPUTS})


def cohort_attrition_counts(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return audits.cohort_attrition(data.read("procedureevents", ["itemid"]), data.cohort)


def validity_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return audits.validity_overlaps(data.anchors, data.read("stay_intervals"))


def tied_anchor_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.tied_anchors(IcuData(spark, root).cohort)


def patient_recurrence_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.patient_recurrence(IcuData(spark, root).cohort)


def outcome_rates_by_careunit(spark: SparkSession, root: str) -> DataFrame:
    data = IcuData(spark, root)
    return audits.outcome_rates_by_careunit(outcome_labels(spark, root), data.read("icustays"))


def window_coverage_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Included anchors with any vital sign, lab, blood gas or ventilator row in the window."""
    data = IcuData(spark, root)
    return audits.window_coverage(data.anchors, B.block_sources(data.read), B.coverage_blocks)


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audits.feature_quantiles(vital_sign_window_means(spark, root))


def approx_time_to_event_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audits.time_to_event_quantiles(outcome_labels(spark, root))
