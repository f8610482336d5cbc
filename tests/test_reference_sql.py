"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import pytest

from telemetry_frames.plans import jobs
from telemetry_frames.reference_sql import reference_sql

from frames import duck_rows, spark_rows

QUERIES = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, tables)
    got = spark_rows(df)
    want = duck_rows(QUERIES[name], tables, df.columns)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", ["daily_counter_snapshots", "latest_mbean_dump", "readings_as_of"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(jobs, name)(spark, sf001)
        assert spark_rows(df) == duck_rows(QUERIES[name], sf001, df.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
