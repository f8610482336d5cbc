"""Push log reports, gateway growth, stale series, body sizes, routing, run comparison and the caller's own filter."""

import json
import tempfile
from datetime import date
from pathlib import Path

from builders import at, emitters, observations
from frames import spark_rows
from pyspark.sql import functions as F

from telemetry_frames.operators import collectors, delivery, quantiles, runs
from telemetry_frames.plans import jobs
from telemetry_frames.plans.report import report
from telemetry_frames.schema import PUBLISHED_SERIES, PUSH_LOG
from telemetry_frames.sinks.push import push_add

DAY = 86_400
GROUP = "array<struct<name:string,value:string>>"


def push_log(spark, rows):
    """rows: (emitter_id, report seconds, sent seconds, status)."""
    return spark.createDataFrame([(i, e, at(r), at(s), status, None) for i, (e, r, s, status) in enumerate(rows)], PUSH_LOG)


def test_delivery_counts_attempts_for_the_day_of_their_report(spark):
    log = push_log(spark, [(1, 0, 1, 500), (1, 0, DAY + 2, 200), (1, 60, 61, None), (2, DAY, DAY + 1, 299), (9, 0, 1, 300)])
    job = spark.createDataFrame([(1, "a"), (2, "a")], "emitter_id long, job string")
    assert {tuple(r) for r in delivery.push_delivery(log, job).collect()} == {
        ("a", date(2026, 11, 2), 2, 3, 2, 1, 1, DAY + 2.0), ("a", date(2026, 11, 3), 1, 1, 0, 0, 0, 1.0),
        ("unknown", date(2026, 11, 2), 1, 1, 1, 0, 1, None)}


def test_outages_run_across_days(spark):
    log = push_log(spark, [(1, 0, 1, 200), (1, 10, 11, 500), (1, DAY, DAY + 1, 500), (1, 2 * DAY, 2 * DAY + 1, 500),
                           (1, 2 * DAY + 5, 2 * DAY + 6, 200), (1, 2 * DAY + 9, 2 * DAY + 10, None), (2, 5, 6, 404)])
    want = spark.createDataFrame([(1, at(10), at(2 * DAY), 3, at(0), at(2 * DAY + 5)),
                                  (1, at(2 * DAY + 9), at(2 * DAY + 9), 1, at(2 * DAY + 5), None), (2, at(5), at(5), 1, None, None)],
                                 delivery.push_outages(log).schema)
    assert spark_rows(delivery.push_outages(log)) == spark_rows(want)


def test_growth_fills_quiet_days(spark):
    addresses = spark.createDataFrame([(1, "a", [("role", "driver")])], f"emitter_id long, job string, group_key {GROUP}")
    published = spark.createDataFrame([("old", "{}", "f", "gauge", "h", "f", "{}", 1.0, None, at(0))], PUBLISHED_SERIES)
    log = push_log(spark, [(1, 0, 2 * DAY, 200), (1, 0, DAY, 500), (7, 0, 5 * DAY, 200)])
    assert [tuple(r) for r in delivery.gateway_growth(log, published, addresses).orderBy("day").collect()] == [
        (date(2026, 11, 2), 1, 1, 1), (date(2026, 11, 3), 1, 0, 0), (date(2026, 11, 4), 2, 1, 1)]


def test_runs_are_compared_with_the_one_before(spark):
    known = emitters(spark, [(1, None, "app-1", "etl", "driver", "h"), (2, "", "app-1", "etl", "1", "h"), (3, "ns", "app-2", "etl", "driver", "h"),
                             (4, None, "app-3", None, "driver", "h")])
    totals = spark.createDataFrame([(1, "app-1.driver.jobs", 2.0), (2, "app-1.1.jobs", 3.0), (3, "ns.driver.jobs", 7.0), (3, "new", 1.0),
                                    (4, "jobs", 9.0)], "emitter_id long, raw_name string, value double")
    assert {tuple(r) for r in runs.compare_runs(totals, known).collect()} == {
        ("app-1", "etl", "jobs", 5.0, None, None), ("app-2", "etl", "jobs", 7.0, "app-1", 5.0), ("app-2", "etl", "new", 1.0, "app-1", None),
        ("app-3", None, "jobs", 9.0, None, None)}


def test_each_push_reaches_its_own_gateway_in_time_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def record(method, url, body):
        # Adds each request to a file of its address, in the order sent.
        with open(f"{folder}/{url.split('/')[2]}", "a") as file:
            file.write(json.dumps([url, body.decode()]) + "\n")

    pushes = spark.createDataFrame([(1, at(9), "j", [("role", "driver")], "late", "http://one/"), (2, at(1), "j", [("role", "driver")], "early", "http://one"),
                                    (3, at(5), "j", [("role", "driver")], "other", "https://Two")],
                                   f"emitter_id long, snapshot_ts timestamp, job string, group_key {GROUP}, body string, push_url string")
    push_add(pushes, F.col("push_url"), transport=record)
    sent = {p.name: [json.loads(line) for line in p.read_text().splitlines()] for p in Path(folder).iterdir()}
    path = "/metrics/job/j/role/driver"
    assert sent == {"one": [[f"http://one{path}", "early"], [f"http://one{path}", "late"]], "Two": [[f"https://Two{path}", "other"]]}


def test_a_callers_rule_replaces_the_name_filter(spark):
    known = emitters(spark, [(1, None, "app-1", "etl", "driver", "h")])
    seen = observations(spark, [(1, "jobs", "counter", 0, 1, 1.0), (1, "delay", "timer", 1, 2, 5.0), (1, "CodeGenerator.delay", "timer", 2, 3, 5.0)])
    found = report(seen, known, predicate=jobs.keep_kinds, predicate_options={"kinds": "timer", "without": "CodeGenerator"})
    assert {r.family for r in found.collect()} == {"delay"}


def test_collectors_are_refused_whole_when_a_name_is_taken(spark):
    active = spark.createDataFrame([(1, c, True, i) for i, c in enumerate("abcd", 1)], "emitter_id long, collector string, active boolean, position int")
    offered = spark.createDataFrame([(1, *x) for x in [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "x"), ("d", "y")]],
                                    "emitter_id long, collector string, name string")
    found = collectors.admit_collectors(active, offered)
    assert {(r.collector, r.clashes, r.admitted) for r in found.collect()} == {("a", 0, True), ("b", 1, False), ("c", 0, True), ("d", 2, False)}


def test_exact_quantiles_hold_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(1, 300_001).selectExpr("1 AS k", "cast(id AS double) AS v")
        row = quantiles.exact_quantiles(values, ["k"], "v", [("0.5", "p50"), ("0.999", "p999")]).first()
        assert (row["count"], row.p50, row.p999) == (300_000, 150_001.0, 299_701.0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
