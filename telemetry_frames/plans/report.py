"""The report: from raw tables to addressed, deduplicated samples per process.

Flow (one batch plan; Catalyst fuses the projections):

    observations -> ingest -> readings -> filter -> export -> decorate  (instruments)
    mbeans       -> ingest -> latest dump -> export -> whitelist -> decorate  (JMX)
    -> combine -> dedupe families -> address (role, job, grouping key)

Shuffles: one for redelivery removal, one per reading aggregation, one for
family deduplication. Identity and settings are per-process tables joined to
per-series rows (never to raw observations).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import literal_labels
from telemetry_frames.functions.names import full_match, rename, sanitize_name
from telemetry_frames.functions.timefmt import epoch_millis
from telemetry_frames.operators import identity
from telemetry_frames.operators.decorate import NamePredicate, filter_metrics
from telemetry_frames.operators.families import combine_collectors, dedupe_families
from telemetry_frames import storage
from telemetry_frames.operators.instruments import export_instruments, reading_partials, readings_from_partials
from telemetry_frames.operators.jmx import apply_lowercasing, export_mbeans, latest_dump, whitelist_matches
from telemetry_frames.schema import DEFAULT_HELP, LABELS
from telemetry_frames.sources.config import emitter_settings, parse_jmx_configs
from telemetry_frames.sources.ingest import ingest_mbean_dumps, ingest_observations

IDENTITY_COLUMNS = ("emitter_id", "namespace", "app_id", "app_name", "executor_id", "hostname")


def all_emitters(emitters: DataFrame, *activity: DataFrame) -> DataFrame:
    """Emitters plus every ``emitter_id`` seen in ``activity`` frames without an emitters row.

    Unknown processes get null identity fields, so they resolve to role ``unknown``.
    """
    known = emitters.select(*IDENTITY_COLUMNS)
    ids = None
    for frame in activity:
        part = frame.select("emitter_id").distinct()
        ids = part if ids is None else ids.unionByName(part)
    if ids is None:
        return known
    missing = ids.distinct().join(known.select("emitter_id"), "emitter_id", "left_anti")
    nulls = [F.lit(None).cast("string").alias(c) for c in IDENTITY_COLUMNS[1:]]
    return known.unionByName(missing.select("emitter_id", *nulls))


def settings_by_emitter(emitters: DataFrame, sink_properties: DataFrame) -> DataFrame:
    """Identity, role and typed sink settings of every emitter whose settings are valid."""
    return emitter_settings(identity.with_role(emitters), sink_properties)


def addresses(settings: DataFrame) -> DataFrame:
    """Role, job and grouping key of each emitter (custom key when the settings have one)."""
    inst = identity.instance(F.col("hostname_instance"))
    with_inst = settings.withColumn("instance", inst).withColumn("app_name", F.coalesce("app_name", F.lit("")))
    key = F.when(F.col("group_key").isNotNull(), identity.custom_group_key("group_key")) \
        .otherwise(identity.default_group_key("labels"))
    return with_inst.select("emitter_id", "role", identity.job().alias("job"), key.cast(LABELS).alias("group_key"))


def snapshot_times(clean_obs: DataFrame, dumps: DataFrame) -> DataFrame:
    """Each emitter's snapshot time: its latest observation ``ts`` or dump, whichever is later."""
    a = clean_obs.groupBy("emitter_id").agg(F.max("ts").alias("_t"))
    b = dumps.groupBy("emitter_id").agg(F.max("snapshot_ts").alias("_t"))
    return a.unionByName(b).groupBy("emitter_id").agg(F.max("_t").alias("snapshot_ts"))


def filter_predicate() -> Column:
    """The configured name filter: a ``regex`` option must match the whole raw name."""
    regex = F.get(F.filter("filter_options", lambda x: x["name"] == "regex"), 0)["value"]
    return F.col("filter_class").isNull() | regex.isNull() | full_match(F.col("raw_name"), regex)


def filter_instruments(instruments: DataFrame, settings: DataFrame) -> DataFrame:
    """Instruments (any frame with ``emitter_id, raw_name``) admitted by their emitter's filter.

    Emitters with invalid settings are absent from ``settings`` and drop out.
    """
    s = settings.select("emitter_id", "filter_class", "filter_options")
    return instruments.join(s, "emitter_id").filter(filter_predicate()).drop("filter_class", "filter_options")


def _stamp(enable: Column, snapshot_ts: Column) -> Column:
    return F.when(enable, epoch_millis(snapshot_ts)).cast("long")


def instrument_samples(exported: DataFrame, settings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Exported instrument samples decorated with each emitter's own settings.

    Renamed (family and sample name separately), labelled after the sample's
    own labels, given the constant help text and stamped when timestamps are on.
    """
    s = settings.filter("enable_dropwizard").select(
        "emitter_id", "capture_regex", "replacement", F.col("labels").alias("_extra"), "enable_timestamp")
    rows = exported.join(s, "emitter_id").join(snapshots, "emitter_id", "left")
    return rows.select(
        "emitter_id", "source_name",
        rename(F.col("family"), F.col("capture_regex"), F.col("replacement")).alias("family"),
        "type", F.lit(DEFAULT_HELP).alias("help"),
        rename(F.col("name"), F.col("capture_regex"), F.col("replacement")).alias("name"),
        F.concat("labels", "_extra").cast(LABELS).alias("labels"),
        "value", _stamp(F.col("enable_timestamp"), F.col("snapshot_ts")).alias("timestamp_ms"),
    )


def jmx_samples(dumps: DataFrame, settings: DataFrame, jmx_configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """JMX samples of emitters with JMX on and a known config: whitelisted, lower-cased, labelled, stamped.

    Never renamed. ``dumps`` are typed dump rows (``ingest_mbean_dumps``).
    """
    configs = parse_jmx_configs(jmx_configs)
    s = settings.filter("enable_jmx").select(
        "emitter_id", F.col("jmx_config").alias("config_path"), F.col("labels").alias("_extra"), "enable_timestamp")
    s = s.join(configs, "config_path")
    latest = latest_dump(dumps).join(s.select("emitter_id", "config_path"), "emitter_id")
    beans = latest.select("config_path", "object_name", "domain", "properties").distinct()
    patterns = configs.select("config_path", F.explode(
        F.when(F.size("whitelist") > 0, F.col("whitelist")).otherwise(F.array(F.lit("*:*")))).alias("pattern"))
    admitted = whitelist_matches(beans, patterns)
    kept = latest.join(admitted, ["config_path", "object_name"], "left_semi")
    exported = export_mbeans(kept.drop("config_path")).drop("snapshot_ts")
    rows = exported.join(s, "emitter_id").join(snapshots, "emitter_id", "left")
    rows = apply_lowercasing(rows, F.col("lowercase_names"), F.col("lowercase_label_names"))
    return rows.select(
        "emitter_id", "source_name", "family", "type",
        F.concat(F.lit("JMX metric "), F.col("family")).alias("help"),
        "name", F.concat("labels", "_extra").cast(LABELS).alias("labels"), "value",
        _stamp(F.col("enable_timestamp"), F.col("snapshot_ts")).alias("timestamp_ms"),
    )


class ReportInputs:
    """Shared intermediate frames of one report.

    Built from raw tables with :meth:`from_tables`, or by a stream from its
    state tables: per-instrument readings, typed dumps and snapshot times.
    """

    def __init__(self, emitters: DataFrame, sink_properties: DataFrame, jmx_configs: DataFrame,
                 readings: DataFrame, dumps: DataFrame, snapshots: DataFrame, activity: tuple = (),
                 materialize: bool = False):
        self.sink_properties = sink_properties
        self.jmx_configs = jmx_configs
        self.dumps = dumps
        self.snapshots = snapshots
        self._readings = readings
        self.predicate, self.predicate_options = None, {}
        self.emitters = all_emitters(emitters, *activity)
        settings = settings_by_emitter(self.emitters, sink_properties)
        # One row per process, read by every branch of the report.
        self.settings = storage.materialize(settings) if materialize else settings

    @classmethod
    def from_tables(cls, emitters: DataFrame, observations: DataFrame, mbeans: DataFrame,
                    sink_properties: DataFrame, jmx_configs: DataFrame) -> "ReportInputs":
        """Report inputs from raw tables, with the shared intermediates computed once.

        Observations are reduced to mergeable reading partials (one row per
        instrument, or per distinct value for summaries) and dumps to each
        emitter's latest one; both are materialized, so the readings, the
        snapshot times and the identity lookups read small stored tables
        instead of re-running ingestion in every branch.
        """
        clean = ingest_observations(observations).clean
        parts = storage.materialize(reading_partials(clean))
        dumps = storage.materialize(latest_dump(ingest_mbean_dumps(mbeans).clean))
        # The latest dump time counts every dumped row, numeric or not.
        times = (parts.groupBy("emitter_id").agg(F.max("max_ts").alias("_t"))
                 .unionByName(mbeans.groupBy("emitter_id").agg(F.max("snapshot_ts").alias("_t")))
                 .groupBy("emitter_id").agg(F.max("_t").alias("snapshot_ts")))
        return cls(emitters, sink_properties, jmx_configs, readings_from_partials(parts), dumps, times,
                   (parts, dumps), materialize=True)

    def with_filter(self, predicate: NamePredicate, options: Mapping[str, str] | None = None) -> "ReportInputs":
        """Let the caller's ``predicate(name, kind, options)`` decide which instruments are reported, instead of the settings."""
        self.predicate, self.predicate_options = predicate, dict(options or {})
        return self

    def readings(self) -> DataFrame:
        return self._readings

    def exported(self, filtered: bool = False) -> DataFrame:
        rd = self.readings()
        if filtered and self.predicate is not None:
            rd = filter_metrics(rd, self.predicate, options=self.predicate_options)
        elif filtered:
            rd = filter_instruments(rd, self.settings)
        return export_instruments(rd)

    def instrument_samples(self, filtered: bool = False) -> DataFrame:
        return instrument_samples(self.exported(filtered), self.settings, self.snapshots)

    def jmx_samples(self) -> DataFrame:
        return jmx_samples(self.dumps, self.settings, self.jmx_configs, self.snapshots)

    def combined(self, filtered: bool = False) -> DataFrame:
        return combine_collectors(self.instrument_samples(filtered), self.jmx_samples())

    def addresses(self) -> DataFrame:
        return addresses(self.settings)

    def snapshot(self) -> DataFrame:
        """Addressed, deduplicated samples of the whole report."""
        deduped = dedupe_families(self.combined(filtered=True))
        addr = self.addresses()
        return deduped.join(addr, "emitter_id").select(*SNAPSHOT_COLUMNS)


SNAPSHOT_COLUMNS = ("emitter_id", "role", "job", "group_key", "collector", "source_name", "family", "type", "help",
                    "name", "labels", "value", "timestamp_ms")


# --- the minimum report: counters only, no property settings ---------------------------

MINIMUM_RENAME = ("(.*driver_)(.+)", "$2")
MINIMUM_LABELS = (("a", "1"), ("b", "22"))


def report_counters(counters: DataFrame, emitters: DataFrame, pattern: str = MINIMUM_RENAME[0],
                    replacement: str = MINIMUM_RENAME[1], labels=MINIMUM_LABELS) -> DataFrame:
    """What counter values each process would publish now, and under which job and key.

    Counters are sanitised and renamed; per emitter and family only the greatest
    raw name survives. The default grouping key uses ``instance = app_id``.
    """
    extra = literal_labels(list(labels))
    f = rename(sanitize_name(F.col("raw_name")), pattern, replacement)
    samples = counters.select("emitter_id", "raw_name", f.alias("family"), F.col("value"))
    samples = dedupe_families(samples.withColumn("collector_ord", F.lit(1))
                              .withColumn("source_name", F.col("raw_name")).withColumn("type", F.lit("gauge")))
    ident = all_emitters(emitters, counters)
    ident = identity.with_role(ident).withColumn("instance", F.coalesce("app_id", F.lit(""))) \
        .withColumn("app_name", F.coalesce("app_name", F.lit("")))
    addr = ident.select("emitter_id", identity.job().alias("job"),
                        identity.default_group_key(extra).alias("group_key"))
    return samples.join(addr, "emitter_id").select(
        "emitter_id", "job", "group_key", "family", F.col("family").alias("name"),
        extra.alias("labels"), "value")


# --- the report with keyword options ----------------------------------------------------

# Keyword arguments of report() and the sink options they stand for.
OPTION_KEYWORDS = {
    "period": "period", "unit": "unit", "address": "pushgateway-address",
    "protocol": "pushgateway-address-protocol", "enable_timestamp": "pushgateway-enable-timestamp",
    "capture_regex": "metrics-name-capture-regex", "replacement": "metrics-name-replacement",
    "labels": "labels", "group_key": "group-key", "enable_dropwizard": "enable-dropwizard-collector",
    "enable_jmx": "enable-jmx-collector", "hostname_instance": "enable-hostname-in-instance",
    "jmx_config": "jmx-collector-config", "filter_class": "metrics-filter-class",
}


def _check_options(spark, options: dict) -> dict[str, str]:
    """Validate keyword options on the driver, before any Spark job, and render them as option text."""
    from telemetry_frames.functions.labels import parse_label_pairs
    from telemetry_frames.sinks.push import gateway_url

    unknown = set(options) - set(OPTION_KEYWORDS) - {k for k in options if k.startswith("filter_")}
    if unknown:
        raise ValueError(f"unknown report options: {sorted(unknown)}")
    text = {}
    for key, value in options.items():
        if value is None:
            continue
        name = OPTION_KEYWORDS.get(key) or "metrics-filter-" + key[len("filter_"):].replace("_", "-")
        text[name] = str(value).lower() if isinstance(value, bool) else str(value)
    period = int(text.get("period", "10"))
    unit = text.get("unit", "SECONDS").upper()
    if unit not in ("NANOSECONDS", "MICROSECONDS", "MILLISECONDS", "SECONDS", "MINUTES", "HOURS", "DAYS"):
        raise ValueError(f"invalid period unit {unit!r}")
    scale = {"NANOSECONDS": 1e-9, "MICROSECONDS": 1e-6, "MILLISECONDS": 1e-3, "SECONDS": 1, "MINUTES": 60,
             "HOURS": 3600, "DAYS": 86400}[unit]
    if int(period * scale) < 1:
        raise ValueError("the reporting period must be at least one second")
    gateway_url(text.get("pushgateway-address", "127.0.0.1:9091"), text.get("pushgateway-address-protocol", "http"))
    regex = text.get("metrics-name-capture-regex")
    if regex is not None:
        if not text.get("metrics-name-replacement"):
            raise ValueError("a capture regex needs a non-empty replacement")
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(regex)
    for key in ("labels", "group-key"):
        if key in text:
            parse_label_pairs(text[key])
    return text


def report(observations: DataFrame, emitters: DataFrame, mbeans: DataFrame | None = None,
           jmx_configs: DataFrame | None = None, predicate: NamePredicate | None = None,
           predicate_options: Mapping[str, str] | None = None, **options) -> DataFrame:
    """The whole report with the same settings for every process, given as keyword options.

    Options (``labels="a=1"``, ``capture_regex=..., replacement=...``,
    ``group_key=...``, ``enable_jmx=True``, ``filter_class=..., filter_regex=...``)
    are validated before any job starts, then written as one ``*.sink.prometheus.*``
    option set per application (a generated row per application and option, no
    join), so the report runs exactly as with a properties table. A ``predicate`` over an instrument's name, kind and
    ``predicate_options`` takes the place of the name filter.
    """
    spark = observations.sparkSession
    text = _check_options(spark, options)
    from telemetry_frames.schema import JMX_CONFIGS, MBEANS

    # Every application file, plus the services' file (null app id) for unknown processes.
    apps = emitters.select("app_id").unionByName(spark.createDataFrame([(None,)], "app_id string")).distinct()
    entries = F.array(*[F.struct(F.lit(f"*.sink.prometheus.{k}").alias("k"), F.lit(v).alias("v"))
                        for k, v in text.items()]) if text else None
    if entries is None:
        props = spark.createDataFrame([], "prop_id bigint, app_id string, line_no int, prop_key string, "
                                          "prop_value string")
    else:
        props = apps.select("app_id", F.posexplode(entries).alias("line_no", "_e")).select(
            F.monotonically_increasing_id().alias("prop_id"), "app_id", (F.col("line_no") + 1).cast("int")
            .alias("line_no"), F.col("_e.k").alias("prop_key"), F.col("_e.v").alias("prop_value"))
    mbeans = mbeans if mbeans is not None else spark.createDataFrame([], MBEANS)
    jmx_configs = jmx_configs if jmx_configs is not None else spark.createDataFrame([], JMX_CONFIGS)
    inputs = ReportInputs.from_tables(emitters, observations, mbeans, props, jmx_configs)
    return (inputs.with_filter(predicate, predicate_options) if predicate else inputs).snapshot()
