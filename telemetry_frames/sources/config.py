"""Push-sink configuration: property lines to effective, validated, typed settings.

Each application's metrics properties file is a set of rows in
``sink_properties``; the cluster services' file has a null ``app_id``. Options
are resolved per (application, process role), validated with the sink's
start-up rules, and typed with the sink's defaults. Everything is a grouped
DataFrame computation, so it scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import empty_labels, parse_label_text
from telemetry_frames.functions.names import java_regex_compiles
from telemetry_frames.schema import LABELS

# Keys that configure the push sink: <instance>.sink.prometheus.<option>.
SINK_KEY = r"\A(\*|driver|executor)\.sink\.prometheus\.(.+)\z"
ROLES = ("driver", "executor", "unknown")

# Defaults of the push sink when an option is absent.
DEFAULTS = {
    "period": "10",
    "unit": "SECONDS",
    "pushgateway-address": "127.0.0.1:9091",
    "pushgateway-address-protocol": "http",
    "pushgateway-enable-timestamp": "false",
    "metrics-name-replacement": "",
    "enable-dropwizard-collector": "true",
    "enable-jmx-collector": "false",
    "enable-hostname-in-instance": "false",
    "jmx-collector-config": "/opt/spark/conf/jmx_collector.yaml",
}
# Time units a period may be given in, with their length in milliseconds as a
# numerator/denominator pair so conversion truncates toward zero like the JVM.
UNIT_MILLIS = {
    "NANOSECONDS": (1, 1_000_000),
    "MICROSECONDS": (1, 1_000),
    "MILLISECONDS": (1, 1),
    "SECONDS": (1_000, 1),
    "MINUTES": (60_000, 1),
    "HOURS": (3_600_000, 1),
    "DAYS": (86_400_000, 1),
}
# URL protocols the JVM accepts for the gateway address.
PROTOCOLS = ("http", "https", "ftp", "file", "jar")
# Options named metrics-filter-<key> pass <key> to the user's filter.
FILTER_OPTION = r"\Ametrics-filter-([A-Za-z][A-Za-z0-9-]*)\z"

# Option columns of the wide (one row per app and role) form.
OPTION_COLUMNS = {
    "period": "period",
    "unit": "unit",
    "pushgateway-address": "address",
    "pushgateway-address-protocol": "protocol",
    "pushgateway-enable-timestamp": "enable_timestamp",
    "metrics-name-capture-regex": "capture_regex",
    "metrics-name-replacement": "replacement",
    "labels": "labels",
    "group-key": "group_key",
    "enable-dropwizard-collector": "enable_dropwizard",
    "enable-jmx-collector": "enable_jmx",
    "enable-hostname-in-instance": "hostname_instance",
    "jmx-collector-config": "jmx_config",
    "metrics-filter-class": "filter_class",
}


def resolve_sink_options(sink_properties: DataFrame) -> DataFrame:
    """Effective option values per ``(app_id, role, option)``.

    Within one file the line with the greatest ``line_no`` wins for a repeated
    key. Drivers read ``driver.`` keys before ``*.``, executors ``executor.``
    before ``*.``, and processes of unknown role only ``*.``.
    """
    keyed = (sink_properties
             .withColumn("_inst", F.regexp_extract("prop_key", SINK_KEY, 1))
             .withColumn("option", F.regexp_extract("prop_key", SINK_KEY, 2))
             .filter(F.col("prop_key").rlike(SINK_KEY)))
    latest = (keyed.groupBy("app_id", "_inst", "option")
              .agg(F.max_by(F.struct("prop_value", "prop_id"), "line_no").alias("_w")))
    roles = F.when(F.col("_inst") == "*", F.array(*[F.lit(r) for r in ROLES])) \
        .otherwise(F.array(F.col("_inst")))
    spread = (latest
              .withColumn("role", F.explode(roles))
              .withColumn("_specific", (F.col("_inst") != "*").cast("int")))
    best = (spread.groupBy("app_id", "role", "option")
            .agg(F.max_by("_w", "_specific").alias("_w")))
    return best.select("app_id", "role", "option",
                       F.col("_w.prop_value").alias("value"), F.col("_w.prop_id").alias("prop_id"))


def option_table(options: DataFrame) -> DataFrame:
    """Wide form: one row per ``(app_id, role)`` with one nullable column per option."""
    aggs = [F.max(F.when(F.col("option") == opt, F.col("value"))).alias(col)
            for opt, col in OPTION_COLUMNS.items()]
    filt = F.filter(
        F.collect_list(F.when(F.col("option").rlike(FILTER_OPTION) & (F.col("option") != "metrics-filter-class"),
                              F.struct(F.regexp_extract("option", FILTER_OPTION, 1).alias("name"),
                                       F.col("value").alias("value")))),
        lambda x: x.isNotNull())
    return options.groupBy("app_id", "role").agg(*aggs, F.array_sort(filt).alias("filter_options"))


def _int32(text: Column) -> Column:
    """The text as a 32-bit integer, or null unless it is an optionally signed run of digits."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def _period_parts(wide: DataFrame) -> tuple[Column, Column, Column]:
    period_text = F.coalesce(F.col("period"), F.lit(DEFAULTS["period"]))
    unit_up = F.upper(F.coalesce(F.col("unit"), F.lit(DEFAULTS["unit"])))
    return _int32(period_text), unit_up, period_text


def _to_millis(period: Column, unit_up: Column) -> Column:
    expr = None
    for unit, (mul, div) in UNIT_MILLIS.items():
        value = period.cast("long") * F.lit(mul)
        if div != 1:
            value = _div_trunc(value, div)
        expr = F.when(unit_up == unit, value) if expr is None else expr.when(unit_up == unit, value)
    return expr


def _div_trunc(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, as the JVM does."""
    q = F.floor(F.abs(value) / F.lit(divisor)).cast("long")
    return F.when(value < 0, -q).otherwise(q)


def _bool_ok(c: Column) -> Column:
    return c.isNull() | F.lower(c).isin("true", "false")


def validate_sink_options(options: DataFrame) -> DataFrame:
    """Failed start-up rules per ``(app_id, role)``: ``errors`` ascending, ``valid`` when none."""
    return validate_wide(option_table(options))


def validate_wide(wide: DataFrame) -> DataFrame:
    return with_checks(wide).select("app_id", "role", "errors", "valid")


def with_checks(wide: DataFrame) -> DataFrame:
    """The wide option table plus ``errors`` (failed rules, ascending) and ``valid``."""
    period, unit_up, _ = _period_parts(wide)
    unit_ok = unit_up.isin(*UNIT_MILLIS)
    period_ok = period.isNotNull()
    seconds = _div_trunc(_to_millis(period, unit_up), 1000)
    protocol = F.coalesce(F.col("protocol"), F.lit(DEFAULTS["pushgateway-address-protocol"]))
    address = F.coalesce(F.col("address"), F.lit(DEFAULTS["pushgateway-address"]))
    url = F.concat(protocol, F.lit("://"), address)
    uri_ok = F.try_reflect(F.lit("java.net.URI"), F.lit("create"), url).isNotNull()
    regex = F.col("capture_regex")
    rules = [
        ("address_invalid", ~uri_ok),
        ("boolean_invalid", ~(_bool_ok(F.col("enable_timestamp")) & _bool_ok(F.col("enable_dropwizard"))
                              & _bool_ok(F.col("enable_jmx")) & _bool_ok(F.col("hostname_instance")))),
        ("group_key_invalid", ~parse_label_text(F.col("group_key"))["ok"]),
        ("labels_invalid", ~parse_label_text(F.col("labels"))["ok"]),
        ("period_invalid", ~period_ok),
        ("period_too_short", period_ok & unit_ok & (seconds < 1)),
        ("protocol_invalid", ~F.lower(protocol).isin(*PROTOCOLS)),
        ("regex_invalid", regex.isNotNull() & ~java_regex_compiles(regex)),
        ("replacement_missing", regex.isNotNull()
         & (F.col("replacement").isNull() | (F.col("replacement") == ""))),
        ("unit_invalid", ~unit_ok),
    ]
    errors = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]), lambda x: x.isNotNull())
    return wide.withColumn("errors", F.array_sort(errors)).withColumn("valid", F.size("errors") == 0)


def _bool(c: Column, default: str) -> Column:
    return F.lower(F.coalesce(c, F.lit(default))) == "true"


def settings_columns() -> list[Column]:
    """Typed settings, defaults filled in, from the option columns of the wide form."""
    period = _int32(F.coalesce(F.col("period"), F.lit(DEFAULTS["period"])))
    unit_up = F.upper(F.coalesce(F.col("unit"), F.lit(DEFAULTS["unit"])))
    protocol = F.coalesce(F.col("protocol"), F.lit(DEFAULTS["pushgateway-address-protocol"]))
    address = F.coalesce(F.col("address"), F.lit(DEFAULTS["pushgateway-address"]))
    labels = parse_label_text(F.col("labels"))["labels"]
    group_key = F.when(F.col("group_key").isNotNull(), parse_label_text(F.col("group_key"))["labels"])
    return [
        _to_millis(period, unit_up).alias("period_ms"),
        F.concat(protocol, F.lit("://"), address).alias("push_url"),
        _bool(F.col("enable_timestamp"), DEFAULTS["pushgateway-enable-timestamp"]).alias("enable_timestamp"),
        F.col("capture_regex"),
        F.coalesce(F.col("replacement"), F.lit(DEFAULTS["metrics-name-replacement"])).alias("replacement"),
        F.coalesce(labels, empty_labels()).cast(LABELS).alias("labels"),
        group_key.cast(LABELS).alias("group_key"),
        _bool(F.col("enable_dropwizard"), DEFAULTS["enable-dropwizard-collector"]).alias("enable_dropwizard"),
        _bool(F.col("enable_jmx"), DEFAULTS["enable-jmx-collector"]).alias("enable_jmx"),
        _bool(F.col("hostname_instance"), DEFAULTS["enable-hostname-in-instance"]).alias("hostname_instance"),
        F.coalesce(F.col("jmx_config"), F.lit(DEFAULTS["jmx-collector-config"])).alias("jmx_config"),
        F.col("filter_class"),
        F.coalesce(F.col("filter_options"), empty_labels()).cast(LABELS).alias("filter_options"),
    ]


SETTINGS_NAMES = ("period_ms", "push_url", "enable_timestamp", "capture_regex", "replacement", "labels",
                  "group_key", "enable_dropwizard", "enable_jmx", "hostname_instance", "jmx_config",
                  "filter_class", "filter_options")


def _valid_wide(sink_properties: DataFrame) -> DataFrame:
    return with_checks(option_table(resolve_sink_options(sink_properties))).drop("errors")


def sink_settings(sink_properties: DataFrame) -> DataFrame:
    """Typed effective settings of every ``(app_id, role)`` whose options are valid."""
    wide = _valid_wide(sink_properties).filter("valid")
    return wide.select("app_id", "role", *settings_columns())


def emitter_settings(emitters_with_role: DataFrame, sink_properties: DataFrame) -> DataFrame:
    """Attach the settings of each emitter's ``(app_id, role)`` as extra columns.

    Emitters whose pair has no property lines get the defaults; emitters whose
    pair is invalid are left out. The option table has one row per application
    and role, so this join is small on the right.
    """
    wide = _valid_wide(sink_properties).alias("w")
    e = emitters_with_role.alias("e")
    joined = e.join(wide, [F.col("e.app_id").eqNullSafe(F.col("w.app_id")), F.col("e.role") == F.col("w.role")],
                    "left").filter(F.coalesce(F.col("w.valid"), F.lit(True)))
    option_cols = [F.col(f"w.{c}").alias(c) for c in list(OPTION_COLUMNS.values()) + ["filter_options"]]
    return joined.select(*[F.col(f"e.{c}") for c in emitters_with_role.columns], *option_cols) \
        .select(*emitters_with_role.columns, *settings_columns())


# --- JMX collector configuration files -------------------------------------------------

def _yaml_value(body: Column, key: str) -> Column:
    """Scalar of ``key: value`` at the start of a line, comments removed, blanks trimmed."""
    raw = F.regexp_extract(body, rf"(?m)^{key}[ \t]*:[ \t]*([^#\n]*)", 1)
    return F.regexp_replace(raw, r"\A\s+|\s+\z", "")


def _unquote(c: Column) -> Column:
    t = F.regexp_replace(c, r"\A\s+|\s+\z", "")
    return F.regexp_replace(t, r"""\A(["'])(.*)\1\z""", "$2")


def parse_jmx_configs(jmx_configs: DataFrame) -> DataFrame:
    """Whitelist and lower-casing switches of each JMX collector YAML file.

    Handles the documented keys only: ``lowercaseOutputName``,
    ``lowercaseOutputLabelNames`` and ``whitelistObjectNames`` as a flow list
    ``[a, b]``, over one line or several, or a block list of ``- a`` lines. Lines may end
    as on Windows. Other keys are ignored.
    """
    body = F.regexp_replace("body", r"\r\n?", "\n")
    # A flow list may go over several lines, each with a comment of its own.
    comment = r"(?<=[\s,\[])#[^\n]*"
    item = rf"""(?:{comment}|"[^"\n]*"|'[^'\n]*'|[^\]"'])"""
    flow = F.regexp_extract(body, rf"(?m)^whitelistObjectNames[ \t]*:[ \t]*\[({item}*+)\]", 1)
    flow = F.regexp_replace(flow, rf"""("[^"\n]*"|'[^'\n]*')|{comment}""", "$1")
    has_flow = body.rlike(r"(?m)^whitelistObjectNames[ \t]*:[ \t]*\[")
    block = F.regexp_extract(body, r"(?m)^whitelistObjectNames[ \t]*:[ \t]*(?:#[^\n]*)?\n((?:[ \t]*(?:-[^\n]*|#[^\n]*)?(?:\n|\z))+?)(?=[^\s#-]|\z)", 1)
    flow_items = F.filter(F.transform(F.regexp_extract_all(flow, F.lit(r"""(?:"[^"]*"|'[^']*'|[^,"'])+"""), F.lit(0)), _unquote), lambda x: x != "")
    block_items = F.transform(
        F.filter(F.split(block, "\n", -1), lambda x: x.rlike(r"\A[ \t]*-")),
        lambda x: _unquote(F.regexp_replace(F.regexp_replace(x, r"\A[ \t]*-[ \t]*", ""), r"[ \t]+#.*\z", "")))
    whitelist = F.when(has_flow, flow_items).otherwise(block_items)
    return jmx_configs.select(
        "config_path",
        (F.lower(_yaml_value(body, "lowercaseOutputName")) == "true").alias("lowercase_names"),
        (F.lower(_yaml_value(body, "lowercaseOutputLabelNames")) == "true").alias("lowercase_label_names"),
        whitelist.cast("array<string>").alias("whitelist"),
    )
