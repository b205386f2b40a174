"""Each job equals its reference SQL run by DuckDB over the same tables, row for row."""

import os
from collections import Counter

import duckdb
import pytest

from anchorage.plans.events import jobs as events_jobs
from anchorage.plans.events.reference_sql import REFERENCE_SQL as EVENTS_SQL
from anchorage.plans.icu import jobs as icu_jobs
from anchorage.plans.icu.reference_sql import REFERENCE_SQL as ICU_SQL

CASES = [(name, icu_jobs) for name in ICU_SQL] + [(name, events_jobs) for name in EVENTS_SQL]
SQL = {**ICU_SQL, **EVENTS_SQL}
DATASETS = ["sf0.01", "odd"]


def _views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.fixture(scope="module")
def connections(data_dir):
    return {d: _views(f"{data_dir}/{d}") for d in DATASETS if os.path.isdir(f"{data_dir}/{d}")}


def _key(row):
    """A row with its floats to nine digits: sums may differ in the last ones with the order of rows."""
    return tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,module", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, data_dir, connections, dataset, name, module):
    if dataset not in connections:
        pytest.skip(f"{dataset} not present")
    df = getattr(module, name)(spark, f"{data_dir}/{dataset}")
    cur = connections[dataset].execute(SQL[name])
    assert df.columns == [d[0] for d in cur.description]
    expected = Counter(_key(r) for r in cur.fetchall())
    got = Counter(_key(tuple(r)) for r in df.collect())
    assert got == expected, (list((got - expected).elements())[:3], list((expected - got).elements())[:3])
