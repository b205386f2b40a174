"""Stage 4: the wide training table, one row per included extubation.

Column order: keys and times, 106 pre-extubation features, then 9 outcomes.
Blocks are summarised per source (sources shared by several blocks are scanned
and joined once) and assembled by left joins on ``stay_id``; SOFA and weight
come from validity intervals and repeat an anchor when intervals overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.functions.time import rounded_elapsed
from anchorage.functions.values import capped, prefer_source
from anchorage.operators.assemble import assemble_features
from anchorage.operators.blocks import summarize
from anchorage.operators.temporal import lookup_join
from anchorage.plans.icu import blocks as B
from anchorage.plans.icu.codes import IO_TIME_CAP_HOURS
from anchorage.plans.icu.data import included, stay_anchors
from anchorage.plans.icu.stages import LABEL_COLUMNS
from anchorage.session import cut_lineage

KEY_COLUMNS = ["subject_id", "hadm_id", "stay_id", "starttime", "endtime", "extubate_time"]
OUTCOME_COLUMNS = LABEL_COLUMNS[2:]
FEATURE_COLUMNS = [
    "hypertension", "dm", "copd", "chf", "mi", "ckd", "leu", "st", "ca", "ld", "charlson",
    "age", "gender", "anchor_year_group", "admission_type", "ethnicity", "weight", "height", "bmi", "sapsii",
    *B.SOFA_COLUMNS,
    "gcs", "sbt_success_times", "sbt_failure_times", "sbt_24h", "sbt_12h", "sbt_4h",
    "heart_rate", "resp_rate", "mbp", "sbp", "dbp", "spo2", "temperature", "cvp",
    "plateau_pressure", "tidal_volume", "peep", "rsb", "psv_level", "mean_airway_pressure", "mip",
    "albumin", "total_protein", "aniongap", "bun", "creatinine", "globulin",
    "fibrinogen", "inr", "pt", "ptt",
    "mch", "mchc", "mcv", "platelet", "rbc", "rdw", "wbc",
    "alt", "ast", "alp", "tbil", "dbil", "ibil", "nt_pro_bnp",
    "ph", "pao2", "paco2", "fio2", "pao2fio2ratio", "so2", "baseexcess", "bicarbonate", "aado2", "totalco2",
    "hematocrit", "hemoglobin", "chloride", "calcium", "potassium", "sodium", "lactate", "clucose",
    "spo2fio2ratio", "rox_index",
    "io_time", "urine_output", "col_amount", "cry_amount", "trans_rbc", "trans_ffp", "trans_platelet",
    "heparin_use", "antibiotic_types", "linezolid", "vancomycin", "crrt_use", "vaso_use", "vent_duration",
]
FEATURE_TABLE_COLUMNS = KEY_COLUMNS + FEATURE_COLUMNS + OUTCOME_COLUMNS

# Features that become 0 in the assembled row even for an anchor without a stay.
_ZERO_WHEN_MISSING = [*B.SOFA_COLUMNS, "urine_output", "col_amount", "cry_amount", "trans_rbc", "trans_ffp",
                      "trans_platelet"]
# Values taken from a laboratory panel, else from the blood gas of the window.
_LAB_PREFERENCE = {"bicarbonate": ("bicarbonate", "bg_bicarbonate"), "hematocrit": ("hematocrit", "bg_hematocrit"),
                   "hemoglobin": ("hemoglobin", "bg_hemoglobin"), "chloride": ("chloride", "bg_chloride"),
                   "calcium": ("calcium", "bg_calcium"), "potassium": ("potassium", "bg_potassium"),
                   "clucose": ("glucose", "bg_glucose")}


def feature_blocks() -> list:
    """Every summary block of the feature table."""
    return [*B.vital_sign_blocks(), *B.cvp_blocks(), *B.gcs_blocks(),
            *B.chemistry_blocks(), *B.enzyme_blocks(), *B.coagulation_blocks(), *B.nt_pro_bnp_blocks(),
            *B.blood_count_blocks(), *B.blood_gas_blocks(prefix="bg_"),
            *B.ventilator_setting_blocks(), *B.ventilator_pressure_blocks(),
            *B.urine_output_blocks(), *B.crystalloid_blocks(), *B.colloid_blocks(), *B.blood_product_blocks(),
            *B.crrt_blocks(), *B.sbt_blocks(),
            *B.heparin_blocks(), *B.vasopressor_blocks(), *B.antibiotic_blocks(),
            *B.invasive_ventilation_blocks()]


def with_attributes(rows: DataFrame, read) -> DataFrame:
    """``rows`` with the attributes of their admission, patient and stay."""
    out = lookup_join(rows, read("admissions"), ["hadm_id"], {
        "hypertension": "hypertension", "dm": "dm", "copd": "copd", "chf": "chf", "mi": "mi", "ckd": "ckd",
        "leu": "leu", "st": "st", "ca": "ca", "ld": "ld", "charlson": "charlson_comorbidity_index", "age": "age",
        "admission_type": "admission_type", "ethnicity": "ethnicity"})
    out = lookup_join(out, read("patients"), ["subject_id"], ["gender", "anchor_year_group"])
    return lookup_join(out, read("icustays"), ["stay_id"], ["sapsii", "intime"])


def table_columns(names: list[str]) -> list[Column]:
    """The named columns of the table, from joined attributes and block summaries."""
    derived = {
        "bmi": B.body_mass_index(F.col("weight"), F.col("height")),
        "io_time": capped(rounded_elapsed("intime", B.T, "hour"), float(IO_TIME_CAP_HOURS)),
        **{name: prefer_source(a, b) for name, (a, b) in _LAB_PREFERENCE.items()},
    }
    rsb, sf, rox = B.respiratory_ratios(F.col("resp_rate"), F.col("tidal_volume"), F.col("bg_so2"), F.col("bg_fio2"))
    derived.update({"rsb": rsb, "spo2fio2ratio": sf, "rox_index": rox})
    derived.update({c: F.col(f"bg_{c}") for c in ("ph", "pao2", "paco2", "fio2", "pao2fio2ratio", "so2", "baseexcess",
                                                  "aado2", "totalco2", "sodium", "lactate")})
    cols = []
    for c in names:
        e = derived.get(c, F.col(c))
        cols.append((F.coalesce(e, F.lit(0)) if c in _ZERO_WHEN_MISSING else e).alias(c))
    return cols


def feature_table(cohort: DataFrame, labels: DataFrame, read) -> DataFrame:
    """Assemble the wide table from the stored cohort and labels.

    ``read(name, columns)`` reads a study table.  All included anchors appear,
    those without a stay with null stay-level features.
    """
    anchors = stay_anchors(cohort)
    attrs = with_attributes(included(cohort).select(*KEY_COLUMNS), read)
    stay_intervals = read("stay_intervals")
    stay_events = read("stay_events")
    # Anchors can share a stay and a time; each part has their values once, so that they do not multiply.
    moments = anchors.select("stay_id", B.T).distinct()
    # One lookup for both kinds of intervals; the result is as small as the anchors.
    valid = cut_lineage(B.valid_intervals(moments, stay_intervals))
    sofa = valid.where("kind = 'sofa'").select("stay_id", B.T, *B.SOFA_COLUMNS)
    weight = valid.where("kind = 'weight'").select("stay_id", B.T, "weight")
    height = B.nearest_height(anchors, stay_events)
    # Both parts are anchor-sized; materialising them keeps the assembly plan small
    # and means a lost executor does not recompute every block.
    summary = cut_lineage(summarize(anchors, feature_blocks(), B.block_sources(read), B.KEY, B.T))
    admission = F.coalesce("hadm_id", F.lit(-1)).alias("admission")
    label_cols = cut_lineage(labels.select("stay_id", admission, *OUTCOME_COLUMNS).dropDuplicates(["stay_id", "admission"]))
    attrs = attrs.select("*", admission)
    parts = [(sofa, ["stay_id", B.T]), (weight, ["stay_id", B.T]), (height, ["stay_id"]), (summary, ["stay_id"]),
             (label_cols, ["stay_id", "admission"])]
    return assemble_features(attrs, parts, table_columns(FEATURE_TABLE_COLUMNS))


def missingness(features: DataFrame) -> DataFrame:
    """Share of rows with a null value, per column of the feature table, in one pass."""
    columns = [c for c in features.columns]
    counts = features.agg(F.count(F.lit(1)).alias("rows"),
                          *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    entries = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                                           F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)]))
    rows = counts.select("rows", entries.alias("e"))
    return rows.select(F.col("e.column").alias("column"), F.col("e.position").alias("position"),
                       F.col("rows").cast("bigint").alias("rows"), F.col("e.nulls").cast("bigint").alias("nulls"),
                       F.try_divide(F.col("e.nulls").cast("double"), F.col("rows").cast("double")).alias("null_share"))
