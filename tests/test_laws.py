"""Decorators keep rows, types and values; options are checked before work starts."""

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetry_frames.operators import decorate, instruments

from builders import observations

NAMES = st.text(alphabet="ab.-_9 é", min_size=1, max_size=8)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(NAMES, st.sampled_from(["counter", "gauge", "histogram", "meter", "timer"]),
                          st.integers(0, 50)), min_size=1, max_size=12))
def test_decorators_keep_count_type_and_value(spark, rows):
    obs = observations(spark, [(1, n, k, i, i, float(v)) for i, (n, k, v) in enumerate(rows)])
    exported = instruments.export_instruments(instruments.readings(obs))
    base = sorted((r.source_name, r.type, r.value) for r in exported.collect())
    decorated = decorate.set_help(decorate.stamp_time(decorate.add_labels(
        decorate.rename_metrics(exported, "([ab])", "x$1"), "env=prod"), enabled=True,
        at=datetime(2026, 11, 9, tzinfo=timezone.utc)))
    decorated = decorate.map_samples(decorated, family=F.upper("family"))
    out = decorated.collect()
    assert sorted((r.source_name, r.type, r.value) for r in out) == base
    assert all(r.labels[-1]["name"] == "env" and r.timestamp_ms == 1794182400000 for r in out)


def test_invalid_literal_options_fail_before_any_job(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        decorate.rename_metrics(df, "(x", "y")
    with pytest.raises(ValueError):
        decorate.rename_metrics(df, "x", "")
    with pytest.raises(ValueError):
        decorate.add_labels(df, "a")
    with pytest.raises(ValueError):
        decorate.map_samples(df, value=F.lit(1.0))
