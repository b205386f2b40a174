"""Structured Streaming jobs that keep stored stages current as inputs arrive."""

from anchorage.streaming.maintain import (initialize_vital_means, start_cohort, start_labels, start_procedure_events,
                                          start_vital_means, stored_cohort, stored_in_extubation, stored_labels,
                                          stored_vital_means)

__all__ = ["initialize_vital_means", "start_cohort", "start_labels", "start_procedure_events", "start_vital_means",
           "stored_cohort", "stored_in_extubation", "stored_labels", "stored_vital_means"]
