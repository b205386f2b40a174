"""Shared fixtures: one local session, the test-data folder, table writers."""

from __future__ import annotations

import os
import tempfile

import pytest

from anchorage.session import build_session, checkpoint_dir
from anchorage.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="anchorage-wh-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="anchorage-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def table_dir(spark):
    """A fresh folder and a writer of small tables with the declared schemas."""
    root = tempfile.mkdtemp(prefix="anchorage-tables-")

    def write(name: str, rows: list[dict]) -> None:
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    write.root = root
    return write
