"""The report with keyword options, and its start-up checks."""

import pytest

from telemetry_frames.operators.snapshots import snapshots
from telemetry_frames.plans.report import report

from builders import as_pairs, emitters, observations


def test_report_with_keyword_options(spark):
    obs = observations(spark, [(1, "app.driver.jvm.heap", "counter", 1, 1, 3.0),
                               (2, "app.2.executor.runTime", "counter", 2, 1, 5.0)])
    who = emitters(spark, [(1, "test-job-name", "test-app-id", "test-app-name", "driver", "h"),
                           (2, "test-job-name", "test-app-id", "test-app-name", "2", "h")])
    rows = {r.emitter_id: r for r in report(obs, who, labels="a=1,b=22", group_key="key1=AA,key2=BB",
                                           capture_regex="(.*driver_)(.+)", replacement="$2").collect()}
    assert rows[1].job == "test-job-name" and rows[1].name == "jvm_heap"
    assert as_pairs(rows[1].group_key) == [("role", "driver"), ("key1", "AA"), ("key2", "BB")]
    assert as_pairs(rows[2].group_key) == [("role", "executor"), ("number", "2"), ("key1", "AA"), ("key2", "BB")]
    assert as_pairs(rows[2].labels) == [("a", "1"), ("b", "22")]


def test_report_with_a_reject_all_filter_class_and_regex(spark):
    obs = observations(spark, [(1, "keep.me", "counter", 1, 1, 3.0), (1, "drop.me", "counter", 2, 2, 5.0)])
    who = emitters(spark, [(1, None, "app", "name", "driver", "h")])
    names = [r.name for r in report(obs, who, filter_class="com.example.RegexFilter", filter_regex="keep.*").collect()]
    assert names == ["keep_me"]


@pytest.mark.parametrize("options", [
    {"capture_regex": "(x"}, {"capture_regex": "x", "replacement": ""}, {"period": 999, "unit": "milliseconds"},
    {"address": "bad host:9091"}, {"labels": "a"}, {"nonsense": 1},
])
def test_invalid_options_fail_before_any_job(spark, options):
    obs = observations(spark, [(1, "c", "counter", 1, 1, 1.0)])
    who = emitters(spark, [(1, None, "app", "name", "driver", "h")])
    with pytest.raises(Exception):
        report(obs, who, **options)


def test_snapshot_period_is_checked(spark):
    obs = observations(spark, [(1, "c", "counter", 1, 1, 1.0), (1, "c", "counter", 25, 2, 2.0)])
    assert [r.value for r in snapshots(obs, "10 seconds").orderBy("snapshot_ts").collect()] == [1.0, 1.0, 3.0]
    with pytest.raises(ValueError):
        snapshots(obs, "999 ms")
