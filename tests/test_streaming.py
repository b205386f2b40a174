"""Streaming maintenance equals the batch jobs, with late rows, repeats and a restart.

The procedure rows are made up for the test.
"""

import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest

from anchorage import streaming as S
from anchorage.plans.icu import stages
from anchorage.sources.schemas import SCHEMAS
from anchorage.sources.store import TableStore

T = datetime(2131, 6, 1, 8, 0)
D = timedelta(days=1)


def _row(subject, hadm, stay, t, item, stored):
    return (subject, hadm, stay, 1, item, t, t, stored, 1.0, "done", None)


BATCHES = [
    # a later extubation of admission 10 arrives first ...
    [_row(1, 10, 100, T + D, 227194, T + D), _row(2, 20, 200, T, 227194, T)],
    # ... and the earlier one arrives a week late, with a repeat of an earlier row
    [_row(1, 10, 100, T, 227194, T + 7 * D), _row(2, 20, 200, T, 227194, T + 7 * D),
     _row(2, 20, 200, T + 2 * D, 224385, T + 7 * D)],
    [_row(3, 30, 300, T, 227194, T + 8 * D), _row(3, 30, None, T, 227194, T + 8 * D)],
]


def test_cohort_stream_reranks_late_extubations_across_a_restart(spark):
    run = tempfile.mkdtemp(prefix="anchorage-stream-test-")
    landing, store = f"{run}/landing", TableStore(spark, f"{run}/store")
    schema = SCHEMAS["procedureevents"]
    ages = spark.createDataFrame([(10, 70.0), (20, 40.0), (30, 16.0)], "hadm_id long, age double")

    def run_once():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        q = S.start_cohort(stream, ages, store, f"{run}/checkpoint")
        q.processAllAvailable()
        q.stop()

    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        if i != 1:  # two files land before the second start: a restart picks both up
            run_once()
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], schema)
    expected = stages.index_cohort(stages.procedure_events(all_rows), ages)
    got = Counter(tuple(r) for r in S.stored_cohort(store).collect())
    assert got == Counter(tuple(r) for r in expected.collect())
    ranks = {(r.stay_id, r.extubate_time): (r.ext_num, r.excluded) for r in S.stored_cohort(store).collect()}
    assert ranks[(100, T + D)] == (2, 1) and ranks[(100, T)] == (1, 0)
    in_ext = S.stored_in_extubation(store)
    assert in_ext.count() == sum(len(b) for b in BATCHES)
