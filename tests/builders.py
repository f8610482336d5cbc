"""Small input frames built inside tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from telemetry_frames.schema import EMITTERS, MBEANS, OBSERVATIONS, SINK_PROPERTIES

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def observations(spark, rows):
    """rows: (emitter_id, raw_name, kind, ts_seconds, seq, value[, received_seconds])."""
    full = []
    for r in rows:
        e, n, k, t, q, v = r[:6]
        recv = r[6] if len(r) > 6 else t + 0.5
        full.append((e, n, k, at(t), q, v, at(recv)))
    return spark.createDataFrame(full, OBSERVATIONS)


def emitters(spark, rows):
    """rows: (emitter_id, namespace, app_id, app_name, executor_id, hostname)."""
    return spark.createDataFrame([tuple(r) + (T0,) for r in rows], EMITTERS)


def properties(spark, rows):
    """rows: (prop_id, app_id, line_no, prop_key, prop_value)."""
    return spark.createDataFrame(rows, SINK_PROPERTIES)


def mbeans(spark, rows):
    """rows: (emitter_id, seconds, object_name, attribute, value)."""
    return spark.createDataFrame([(e, at(t), o, a, v) for e, t, o, a, v in rows], MBEANS)


def labels(pairs):
    return [{"name": k, "value": v} for k, v in pairs]


def as_pairs(arr):
    return None if arr is None else [(x["name"], x["value"]) for x in arr]
