"""Role, job, instance and grouping-key rules of each process."""


from telemetry_frames.operators import identity
from telemetry_frames.plans.report import addresses, settings_by_emitter

from builders import as_pairs, emitters, properties

NS, APP, NAME = "test-job-name", "test-app-id", "test-app-name"


def test_roles_follow_app_and_executor_ids(spark):
    df = emitters(spark, [
        (1, None, APP, NAME, "driver", "h"), (2, None, APP, NAME, "<driver>", "h"),
        (3, None, APP, NAME, "2", "h"), (4, None, APP, NAME, "Driver", "h"), (5, None, APP, NAME, "", "h"),
        (6, None, APP, NAME, None, "h"), (7, None, None, NAME, "driver", "h"), (8, None, None, None, None, None),
    ])
    got = {r.emitter_id: r.role for r in df.select("emitter_id", identity.role().alias("role")).collect()}
    assert got == {1: "driver", 2: "driver", 3: "executor", 4: "executor", 5: "executor",
                   6: "unknown", 7: "unknown", 8: "unknown"}


def test_job_prefers_namespace_even_when_empty(spark):
    df = emitters(spark, [
        (1, NS, APP, NAME, "driver", "h"), (2, None, APP, NAME, "1", "h"), (3, None, APP, NAME, None, "h"),
        (4, "", APP, NAME, "1", "h"), (5, NS, None, None, None, None),
    ])
    got = {r.emitter_id: r.job for r in df.select("emitter_id", identity.job().alias("job")).collect()}
    assert got == {1: NS, 2: APP, 3: "unknown", 4: "", 5: NS}


def test_namespace_variables_expand_once(spark):
    # App names made up for the test; one holds a variable that must stay as written.
    df = emitters(spark, [
        (1, "${spark.app.name}-${spark.executor.id}", APP, "${spark.app.id}", "3", "h"),
        (2, "x-${spark.app.id}-${spark.unknown}", None, NAME, "driver", "h"),
        (3, None, APP, NAME, "1", "h"), (4, "", APP, NAME, "1", "h"),
        (5, "ünï ${spark.app.name}", APP, "naïve app", "1", "h"),
    ])
    got = {r.emitter_id: r.ns for r in df.select("emitter_id", identity.expanded_namespace().alias("ns")).collect()}
    assert got == {1: "${spark.app.id}-3", 2: "x-${spark.app.id}-${spark.unknown}", 3: None, 4: "",
                   5: "ünï naïve app"}


def _keys(spark, props_rows, emitter_rows):
    settings = settings_by_emitter(emitters(spark, emitter_rows).drop("started_at"),
                                   properties(spark, props_rows))
    return {r.emitter_id: (r.role, r.job, as_pairs(r.group_key)) for r in addresses(settings).collect()}


def test_grouping_keys_of_the_sink_fixture(spark):
    base = [(1, APP, 1, "*.sink.prometheus.labels", "a=1,b=22")]
    custom = base + [(2, APP, 2, "*.sink.prometheus.group-key", "key1=AA,key2=BB")]
    people = [(1, NS, APP, NAME, "driver", "host-a"), (2, NS, APP, NAME, "2", "host-b"),
              (3, NS, APP, NAME, None, "host-c")]
    got = _keys(spark, custom, people)
    assert got[1] == ("driver", NS, [("role", "driver"), ("key1", "AA"), ("key2", "BB")])
    assert got[2] == ("executor", NS, [("role", "executor"), ("number", "2"), ("key1", "AA"), ("key2", "BB")])
    assert got[3] == ("unknown", NS, [("role", "unknown")])
    got = _keys(spark, base, [(4, NS, APP, NAME, "<driver>", "h"), (5, NS, APP, NAME, "2", "h")])
    assert got[4][2] == [("role", "driver"), ("app_name", NAME), ("instance", APP), ("a", "1"), ("b", "22")]
    assert got[5][2] == [("role", "executor"), ("app_name", NAME), ("instance", APP), ("number", "2"),
                         ("a", "1"), ("b", "22")]


def test_labels_named_like_built_in_entries_replace_them(spark):
    props = [(1, APP, 1, "*.sink.prometheus.labels", "instance=mine,role=boss"),
             (2, APP, 2, "*.sink.prometheus.enable-hostname-in-instance", "TRUE")]
    got = _keys(spark, props, [(1, None, APP, None, "driver", None), (2, None, APP, NAME, "1", "host-b")])
    assert got[1][2] == [("app_name", ""), ("instance", "mine"), ("role", "boss")]
    assert got[2][2] == [("app_name", NAME), ("number", "1"), ("instance", "mine"), ("role", "boss")]


def test_hostname_instance_and_invalid_settings(spark):
    props = [(1, APP, 1, "driver.sink.prometheus.enable-hostname-in-instance", "true"),
             (2, APP, 2, "executor.sink.prometheus.period", "1 "),
             (3, None, 1, "*.sink.prometheus.period", "10")]
    got = _keys(spark, props, [(1, None, APP, NAME, "driver", None), (2, None, APP, NAME, "1", "h"),
                               (3, None, None, None, None, "svc")])
    assert got[1][2] == [("role", "driver"), ("app_name", NAME), ("instance", "")]
    assert 2 not in got
    assert got[3] == ("unknown", "unknown", [("role", "unknown")])


def test_group_key_helpers_on_a_plain_frame(spark):
    df = emitters(spark, [(1, None, APP, NAME, "2", "h")])
    df = identity.with_instance(df)
    default = identity.with_group_key(df, labels=[("env", "prod")]).first().group_key
    custom = identity.with_group_key(df, group_key=[("k", "v")]).first().group_key
    assert as_pairs(default) == [("role", "executor"), ("app_name", NAME), ("instance", APP), ("number", "2"),
                                 ("env", "prod")]
    assert as_pairs(custom) == [("role", "executor"), ("number", "2"), ("k", "v")]


def test_parsed_labels_raise_or_null(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from telemetry_frames.functions.labels import with_parsed_labels

    df = spark.createDataFrame([("a=1",), ("bad",)], "t string")
    assert [as_pairs(r.t) for r in with_parsed_labels(df, "t", on_error="null").collect()] == [[("a", "1")], None]
    with pytest.raises((PySparkException, Py4JJavaError)):
        with_parsed_labels(df, "t").collect()
