"""Every job with reference SQL equals it in DuckDB on the smallest tables."""

import duckdb
import pytest

from tickwindow import jobs
from tickwindow.oracle import SETTINGS_RUNNABLE_SQL, reference_sql

TABLES = ["feed_records", "trade_ticks", "captured_frames", "channel_subs", "window_settings", "metric_store",
          "broker_records"]
# The strict monitor stops on the invalid records the tables hold; its failure is tested on its own.
JOB_NAMES = sorted(name for name in reference_sql() if hasattr(jobs, name) and name != "strict_trade_monitor")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.001/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_equals_reference_sql(spark, duck, data_dir, name):
    got = _rows(getattr(jobs, name)(spark, f"{data_dir}/sf0.001").collect())
    want = _rows(duck.sql(reference_sql()[name]).fetchall())
    assert got == want


def test_settings_runnable_flags(spark, duck, data_dir):
    got = _rows((r["setting_id"], r["runnable"]) for r in jobs.settings_check(spark, f"{data_dir}/sf0.001").collect())
    assert got == _rows(duck.sql(SETTINGS_RUNNABLE_SQL).fetchall())
    reasons = {r["setting_id"]: r["reason"] for r in jobs.settings_check(spark, f"{data_dir}/sf0.001").collect()}
    assert all((reason is None) == runnable for (sid, runnable) in got for s, reason in reasons.items() if s == sid)
    assert all(reason for reason in reasons.values() if reason is not None)
