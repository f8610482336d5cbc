"""Observation ingestion: redeliveries, quarantine and rerun behaviour."""

import math

from telemetry_frames.sources.ingest import ingest_observations

from builders import observations


def test_earliest_delivery_wins_and_invalid_rows_are_quarantined(spark):
    rows = [
        (1, "c", "counter", 10, 1, 5.0, 20),
        (1, "c", "counter", 10, 1, 5.0, 11),        # same observation delivered again, earlier
        (1, "c", "counter", 10, 2, 1.0, 12), (1, "c2", "counter", 10, 2, 3.0, 12),  # tie: greater value
        (1, "g", "gauge", 10, 3, float("nan"), 12),
        (1, "h", "histogram", 10, 4, float("inf"), 12),
        (1, "x", "Counter", 10, 5, 1.0, 12),
        (1, "x", "counter", 10, 6, None, 12),
        (2, "c", "counter", 10, 1, 2.0, 12),
    ]
    out = ingest_observations(observations(spark, rows))
    clean = {(r.emitter_id, r.seq): (r.raw_name, r.value) for r in out.clean.collect()}
    assert set(clean) == {(1, 1), (1, 2), (1, 3), (2, 1)}
    assert clean[(1, 2)] == ("c2", 3.0)
    assert math.isnan(clean[(1, 3)][1])
    reasons = {r.seq: r.reason for r in out.quarantine.collect()}
    assert reasons == {4: "non_finite_value", 5: "unknown_kind", 6: "null_value"}
    assert {str(r.obs_date) for r in out.clean.collect()} == {"2026-11-02"}


def test_extra_copies_do_not_change_the_result(spark):
    rows = [(1, "c", "counter", i, i, float(i), i + 1) for i in range(20)]
    df = observations(spark, rows)
    once = ingest_observations(df).clean
    more = ingest_observations(df.union(df).union(df.limit(5))).clean
    assert sorted(map(str, once.collect())) == sorted(map(str, more.collect()))


def test_ingest_job_rerun_replaces_its_output(spark, sf001):
    from telemetry_frames.plans import jobs

    first = jobs.ingest_observations(spark, sf001).count()
    second = jobs.ingest_observations(spark, sf001).count()
    assert first == second
