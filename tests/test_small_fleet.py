"""Jobs about groups, collectors and pushes over the tables of three processes."""

import os
import tempfile
import uuid

import pytest

from telemetry_frames.functions.labels import labels_text
from telemetry_frames.plans import jobs
from telemetry_frames.schema import COLLECTOR_LOG, JMX_CONFIGS, PUBLISHED_SERIES

from builders import at, emitters, mbeans, observations, properties

APP = "app"


@pytest.fixture(scope="module")
def fleet(spark):
    """Two executors with one number, which share a push group, and a driver; the first executor's collector is gone."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = lambda df, name: df.write.parquet(f"{folder}/{name}.parquet")
    write(emitters(spark, [(1, "job", APP, "a", "1", "h"), (2, "job", APP, "a", "1", "i"), (3, "job", APP, "a", "driver", "h")]), "emitters")
    write(observations(spark, [(1, "count", "counter", 1, 1, 1.0), (1, "gauge", "gauge", 1, 2, 1.0), (2, "count", "counter", 2, 1, 2.0), (2, "cost", "gauge", 2, 2, 2.0),
                               (3, "count", "counter", 3, 1, 3.0)]), "observations")
    options = {"pushgateway-address": "gw:9091/", "metrics-filter-class": "Names", "metrics-filter-regex": "co.*", "metrics-filter-kinds": "counter,timer"}
    write(properties(spark, [(i, APP, i, f"*.sink.prometheus.{k}", v) for i, (k, v) in enumerate(options.items(), 1)]), "sink_properties")
    write(mbeans(spark, []), "mbeans")
    write(spark.createDataFrame([], JMX_CONFIGS), "jmx_configs")
    log = [(1, 1, "dropwizard", "register", at(0)), (2, 1, "dropwizard", "unregister", at(9)), (3, 3, "dropwizard", "unregister", at(0)), (4, 3, "dropwizard", "register", at(0))]
    write(spark.createDataFrame([dict(zip(("event_id", "emitter_id", "collector", "action", "at"), x, strict=True)) for x in log], COLLECTOR_LOG), "collector_log")
    driver = jobs.emitter_addresses(spark, folder).where("emitter_id = 3").select("job", labels_text("group_key").alias("group_key")).first()
    series = lambda job, key, family: {"job": job, "group_key": key, "family": family, "type": "gauge", "help": "", "name": family, "labels": "{}", "value": 1.0,
                                       "timestamp_ms": None, "pushed_at": at(0)}
    write(spark.createDataFrame([series(*driver, "gone"), series(*driver, "count"), series("old", "{}", "count")], PUBLISHED_SERIES), "published_series")
    return folder


def test_collectors_unregistered_for_good_leave_no_samples(spark, fleet):
    assert {r.emitter_id for r in jobs.drop_retired_collectors(spark, fleet).collect()} == {2, 3}


def test_groups_are_counted_and_shared_ones_found(spark, fleet):
    assert [(r.n_emitters, r.emitter_ids) for r in jobs.shared_groups(spark, fleet).collect()] == [(2, [1, 2])]
    assert sorted((r.n_emitters, r.n_families, r.n_samples) for r in jobs.group_inventory(spark, fleet).collect()) == [(1, 1, 1), (2, 3, 3)]


def test_what_no_process_writes_any_more_is_stale(spark, fleet):
    assert [(r.job, r.n_series) for r in jobs.stale_groups(spark, fleet).collect()] == [("old", 1)]
    assert sorted((r.job, r.family, r.group_active) for r in jobs.stale_series(spark, fleet).collect()) == [("job", "gone", True), ("old", "count", False)]


def test_the_user_s_filter_reads_its_own_options(spark, fleet):
    assert sorted(map(tuple, jobs.user_filter(spark, fleet).collect())) == [(i, "count", "counter") for i in (1, 2, 3)]


@pytest.mark.parametrize("job", [jobs.push_to_gateway, jobs.route_pushes])
def test_a_client_gets_every_request_in_order(spark, fleet, job):
    sent = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def client(method, url, body):
        with open(os.path.join(sent, f"{len(os.listdir(sent)):03}-{uuid.uuid4().hex}"), "w") as file:
            file.write(f"{method} {url} {body.decode()}")

    urls = [r.url for r in job(spark, fleet, client=client).collect()]
    requests = [open(os.path.join(sent, name)).read() for name in sorted(os.listdir(sent))]
    assert len(requests) == len(urls) == 3 and all(x.startswith("http://gw:9091/metrics/job/job/") for x in urls)
    shared = max(urls, key=urls.count)
    assert [x.split()[-1] for x in requests if shared in x] == ["1.0", "2.0"]
