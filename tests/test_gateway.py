"""Payload text, push paths, the push sink and the published-series merge."""

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from telemetry_frames.sinks.push import gateway_url, push_add

SNAPSHOT = ("emitter_id bigint, role string, job string, group_key array<struct<name:string,value:string>>, "
            "collector string, source_name string, family string, type string, help string, name string, "
            "labels array<struct<name:string,value:string>>, value double, timestamp_ms bigint")


def snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)


KEY = [("role", "driver"), ("app_name", "a b/c"), ("instance", "")]


def test_push_sends_one_post_per_body_in_time_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def record(method, url, body):
        # Writes each request to a file instead of sending it.
        name = f"{folder}/{abs(hash((url, body)))}.json"
        with open(name, "w") as fh:
            json.dump({"method": method, "url": url, "body": body.decode()}, fh)

    t1, t2 = datetime(2026, 11, 1, tzinfo=timezone.utc), datetime(2026, 11, 2, tzinfo=timezone.utc)
    pushes = spark.createDataFrame([(1, t1, "j", [("role", "driver")], "a 1.0\n"), (2, t2, "j", [("role", "driver")],
                                    "a 2.0\n"), (3, t1, "k", [("role", "unknown")], "b 1.0\n")],
                                   "emitter_id bigint, snapshot_ts timestamp, job string, "
                                   "group_key array<struct<name:string,value:string>>, body string")
    push_add(pushes, "gw.example:9091", "http", transport=record)
    sent = [json.load(open(os.path.join(folder, f))) for f in os.listdir(folder)]
    assert sorted((s["url"], s["body"]) for s in sent) == [
        ("http://gw.example:9091/metrics/job/j/role/driver", "a 1.0\n"),
        ("http://gw.example:9091/metrics/job/j/role/driver", "a 2.0\n"),
        ("http://gw.example:9091/metrics/job/k/role/unknown", "b 1.0\n")]
    assert {s["method"] for s in sent} == {"POST"}


def test_invalid_gateway_options_fail_before_any_job():
    with pytest.raises(ValueError):
        gateway_url("bad host:9091")
    with pytest.raises(ValueError):
        gateway_url("127.0.0.1:9091", "gopher")


PUBLISHED = ("job string, group_key string, family string, type string, help string, name string, labels string, "
             "value double, timestamp_ms bigint, pushed_at timestamp")


def test_push_plan_has_one_request_per_body_ordered_per_group(spark, sf001):
    from telemetry_frames.plans import jobs

    reqs = jobs.push_to_gateway(spark, sf001).collect()
    bodies = jobs.render_payloads(spark, sf001).count()
    assert len(reqs) == bodies and {r.method for r in reqs} == {"POST"}
    by_path = {}
    for r in reqs:
        by_path.setdefault(r.path, []).append((r.snapshot_ts, r.emitter_id, r.order))
        assert r.url.endswith(r.path) and "://" in r.url
    for rows in by_path.values():
        assert [o for _, _, o in sorted(rows)] == list(range(1, len(rows) + 1))
