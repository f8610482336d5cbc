"""Sink option resolution, validation and typed settings."""

from telemetry_frames.sources import config

from builders import properties

APP = "app-1"


def errors(spark, rows):
    checks = config.validate_sink_options(config.resolve_sink_options(properties(spark, rows)))
    return {(r.app_id, r.role): list(r.errors) for r in checks.collect()}


def test_role_specific_keys_win_and_later_lines_win(spark):
    rows = [(1, APP, 1, "*.sink.prometheus.period", "10"), (2, APP, 2, "driver.sink.prometheus.period", "20"),
            (3, APP, 3, "*.sink.prometheus.period", "30"), (4, None, 1, "*.sink.prometheus.period", "40"),
            (5, APP, 4, "*.source.jvm.class", "x"), (6, APP, 5, "executor.sink.prometheus.Period", "50")]
    got = {(r.app_id, r.role, r.option): (r.value, r.prop_id)
           for r in config.resolve_sink_options(properties(spark, rows)).collect()}
    assert got[(APP, "driver", "period")] == ("20", 2)
    assert got[(APP, "executor", "period")] == ("30", 3)
    assert got[(APP, "unknown", "period")] == ("30", 3)
    assert got[(None, "driver", "period")] == ("40", 4)
    assert got[(APP, "executor", "Period")] == ("50", 6)
    assert not any(k[2] == "class" and k[0] == APP and v[0] == "x" for k, v in got.items())


def test_start_up_rules(spark):
    rows = [
        (1, "a", 1, "*.sink.prometheus.metrics-name-capture-regex", "(x"),
        (2, "b", 1, "*.sink.prometheus.metrics-name-capture-regex", "(\\d+)"),
        (3, "c", 1, "*.sink.prometheus.period", "999"), (4, "c", 2, "*.sink.prometheus.unit", "milliseconds"),
        (5, "d", 1, "*.sink.prometheus.pushgateway-address", "bad host:9091"),
        (6, "e", 1, "*.sink.prometheus.period", "60 "), (7, "e", 2, "*.sink.prometheus.unit", "fortnights"),
        (8, "f", 1, "*.sink.prometheus.enable-jmx-collector", "yes"),
        (9, "f", 2, "*.sink.prometheus.pushgateway-address-protocol", "gopher"),
        (10, "g", 1, "*.sink.prometheus.labels", "a"), (11, "g", 2, "*.sink.prometheus.group-key", ""),
        (12, "h", 1, "*.sink.prometheus.period", "+5"), (13, "h", 2, "*.sink.prometheus.unit", "Seconds"),
        (14, "i", 1, "*.sink.prometheus.period", "1"), (15, "i", 2, "*.sink.prometheus.unit", "NANOSECONDS"),
    ]
    got = errors(spark, rows)
    assert got[("a", "driver")] == ["regex_invalid", "replacement_missing"]
    assert got[("b", "driver")] == ["replacement_missing"]
    assert got[("c", "driver")] == ["period_too_short"]
    assert got[("d", "driver")] == ["address_invalid"]
    assert got[("e", "driver")] == ["period_invalid", "unit_invalid"]
    assert got[("f", "driver")] == ["boolean_invalid", "protocol_invalid"]
    assert got[("g", "driver")] == ["group_key_invalid", "labels_invalid"]
    assert got[("h", "driver")] == []
    assert got[("i", "driver")] == ["period_too_short"]


def test_typed_settings_and_defaults(spark):
    rows = [(1, APP, 1, "*.sink.prometheus.period", "2"), (2, APP, 2, "*.sink.prometheus.unit", "minutes"),
            (3, APP, 3, "*.sink.prometheus.metrics-filter-class", "com.example.Filter"),
            (4, APP, 4, "*.sink.prometheus.metrics-filter-regex", "a.*"),
            (5, APP, 5, "*.sink.prometheus.metrics-filter-b-key", "x"),
            (6, APP, 6, "*.sink.prometheus.metrics-filter-9bad", "y"),
            (7, APP, 7, "*.sink.prometheus.enable-jmx-collector", "TRUE"),
            (8, APP, 8, "*.sink.prometheus.pushgateway-address-protocol", "HTTPS")]
    s = {r.role: r for r in config.sink_settings(properties(spark, rows)).collect()}["driver"]
    assert s.period_ms == 120000 and s.push_url == "HTTPS://127.0.0.1:9091"
    assert s.enable_jmx is True and s.enable_dropwizard is True and s.enable_timestamp is False
    assert s.jmx_config == "/opt/spark/conf/jmx_collector.yaml" and s.replacement == "" and s.capture_regex is None
    assert [(x.name, x.value) for x in s.filter_options] == [("b-key", "x"), ("regex", "a.*")]
    assert s.filter_class == "com.example.Filter" and list(s.labels) == [] and s.group_key is None


def test_jmx_config_files(spark):
    bodies = [
        ("/a.yaml", 'lowercaseOutputName: TRUE\nwhitelistObjectNames: ["java.lang:*", \'x:y=z\']\n'),
        ("/b.yaml", "# c\nlowercaseOutputLabelNames: true\nwhitelistObjectNames:\n  - \"a:b=c,*\"\n  - d:*\n"
                    "rules:\n  - pattern: x\n"),
        ("/c.yaml", "whitelistObjectNames: []\n"),
        ("/d.yaml", "rules: []\n"),
    ]
    df = spark.createDataFrame(bodies, "config_path string, body string")
    got = {r.config_path: (r.lowercase_names, r.lowercase_label_names, list(r.whitelist))
           for r in config.parse_jmx_configs(df).collect()}
    assert got == {"/a.yaml": (True, False, ["java.lang:*", "x:y=z"]), "/b.yaml": (False, True, ["a:b=c,*", "d:*"]),
                   "/c.yaml": (False, False, []), "/d.yaml": (False, False, [])}


def test_whitelists_over_several_lines_and_with_windows_line_ends_are_read_whole(spark):
    bodies = ['whitelistObjectNames: ["a:*",\n  "b:*", # don\'t ]\n  c:* ]\nrules: []', "lowercaseOutputName: true\r\nwhitelistObjectNames:\r\n  - a:*\r\n  - 'b:*' # x\r\n  - c:*\r\nx: y",
              'whitelistObjectNames: [\r\n"a:*",\r\n"b:*",\r\nc:*\r\n]', 'whitelistObjectNames: ["a:*", "b:*", c:*]']
    rows = config.parse_jmx_configs(spark.createDataFrame([(str(i), body) for i, body in enumerate(bodies)], "config_path string, body string")).collect()
    assert [r.whitelist for r in rows] == [["a:*", "b:*", "c:*"]] * 4
    assert [r.lowercase_names for r in rows] == [False, True, False, False]
