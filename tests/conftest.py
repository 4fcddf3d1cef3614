"""Shared fixtures: one local session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ledgerhawk.session import build_session

TABLES = ["payments", "card_txns", "upload_rows", "feature_requests", "holdout_scores",
          "upload_sessions", "detection_results"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="ledgerhawk-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerhawk-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def duck(sql: str, data_dir: str):
    """Run reference SQL with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).df()
    for name in rows.select_dtypes("datetimetz"):
        rows[name] = rows[name].dt.tz_localize(None)
    return rows
