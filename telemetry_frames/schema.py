"""Declared schemas of the telemetry tables and of the frames passed between operators.

Tables are always read with these schemas, never inferred, so a malformed or
reordered file fails fast instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One label: an ordered (name, value) pair. Label sets and grouping keys are
# arrays of these, because order matters and names may repeat before merging.
LABEL = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
LABELS = T.ArrayType(LABEL)

QUANTILE = T.StructType([
    T.StructField("q", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

EMITTERS = T.StructType([
    T.StructField("emitter_id", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("executor_id", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("emitter_id", T.LongType()),
    T.StructField("raw_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

MBEANS = T.StructType([
    T.StructField("emitter_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("value", T.StringType()),
])

SINK_PROPERTIES = T.StructType([
    T.StructField("prop_id", T.LongType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("prop_key", T.StringType()),
    T.StructField("prop_value", T.StringType()),
])

JMX_CONFIGS = T.StructType([
    T.StructField("config_path", T.StringType()),
    T.StructField("body", T.StringType()),
])

COLLECTOR_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("emitter_id", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("at", T.TimestampType()),
])

PUBLISHED_SERIES = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("group_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("help", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("pushed_at", T.TimestampType()),
])

PUSH_LOG = T.StructType([
    T.StructField("push_id", T.LongType()),
    T.StructField("emitter_id", T.LongType()),
    T.StructField("report_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("responded_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "emitters": EMITTERS,
    "observations": OBSERVATIONS,
    "mbeans": MBEANS,
    "sink_properties": SINK_PROPERTIES,
    "jmx_configs": JMX_CONFIGS,
    "collector_log": COLLECTOR_LOG,
    "published_series": PUBLISHED_SERIES,
    "push_log": PUSH_LOG,
}

# Instrument kinds an observation may carry.
KINDS = ("counter", "gauge", "histogram", "meter", "timer")

# Summary quantiles exported for histograms and timers, with their column names.
QUANTILES = (("0.5", "p50"), ("0.75", "p75"), ("0.95", "p95"),
             ("0.98", "p98"), ("0.99", "p99"), ("0.999", "p999"))

# Help text given to every instrument family by the instrument exporter.
DEFAULT_HELP = "Generated from Dropwizard metric import"

# Sample columns, in the order operators emit them.
SAMPLE_COLUMNS = ("emitter_id", "source_name", "family", "type", "help",
                  "name", "labels", "value", "timestamp_ms")
COLLECTED_COLUMNS = ("emitter_id", "collector", "collector_ord", "source_name",
                     "family", "type", "help", "name", "labels", "value",
                     "timestamp_ms")
