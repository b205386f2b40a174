"""Clinical codes, labels and study parameters of the extubation study."""

from __future__ import annotations

from datetime import timedelta

# Airway procedure item codes of ICU procedure events and their labels.
PROCEDURE_LABELS = {
    227194: "Extubation",
    225448: "Percutaneous Tracheostomy",
    225468: "Unplanned Extubation (patient-initiated)",
    225477: "Unplanned Extubation (non-patient initiated)",
    224385: "Intubation",
    226237: "Open Tracheostomy",
}
EXTUBATION_CODE = 227194
INTUBATION_CODE = 224385
EXTUBATION = "Extubation"
INTUBATION = "Intubation"
UNPLANNED_EXTUBATIONS = ("Unplanned Extubation (patient-initiated)", "Unplanned Extubation (non-patient initiated)")

# Study parameters: adult cut-off, feature lookback, reintubation horizon.
MIN_AGE = 18
LOOKBACK = timedelta(hours=4)
TRAILING = timedelta(hours=24)
REINTUBATION_HORIZON = timedelta(days=28)
IO_TIME_CAP_HOURS = 24

# Ventilation statuses counted as non-invasive support after extubation; the
# wider variant adds high-flow oxygen.
NIV_STATUSES = ("NonInvasiveVent",)
NIV_OR_HIGHFLOW_STATUSES = ("NonInvasiveVent", "HighFlow")
INVASIVE_STATUS = "InvasiveVent"

# Blood-gas specimens accepted as arterial, compared exactly.
ARTERIAL_SPECIMENS = ("ART.", "ART")
# Plausible observed tidal volume (mL), inclusive.
TIDAL_VOLUME_RANGE = (100.0, 1000.0)
# Central venous pressure readings at or above this are artifacts.
CVP_LIMIT = 30.0
# Vasopressor and inotrope drugs combined into one exposure.
