"""Jobs over a folder of telemetry tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Jobs that persist results (ingestion, the report table, payload files, the
published-series table) write under the session's checkpoint folder (see
:mod:`telemetry_frames.storage`) and return the table they wrote.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_frames import storage
from telemetry_frames.functions.labels import parse_label_text as parse_label_column
from telemetry_frames.functions.names import rename, sanitize_name
from telemetry_frames.operators import collectors, decorate, delivery, diagnostics, families, history, identity, instruments, period_summaries, runs
from telemetry_frames.operators import snapshots as snap
from telemetry_frames.operators.jmx import export_mbeans as _export_mbeans
from telemetry_frames.operators.jmx import latest_dump
from telemetry_frames.plans import gateway
from telemetry_frames.plans.report import (ReportInputs, addresses, all_emitters, filter_instruments, report_counters as _report_counters,
                                           settings_by_emitter)
from telemetry_frames.schema import DEFAULT_HELP, OBSERVATIONS
from telemetry_frames.sinks.push import Transport, push_requests, send_requests
from telemetry_frames.sources import config
from telemetry_frames.sources.ingest import ingest_mbean_dumps as _ingest_dumps
from telemetry_frames.sources.ingest import ingest_observations as _ingest_obs
from telemetry_frames.sources.tables import Tables

log = logging.getLogger(__name__)

# Parameters of the documented examples the jobs below run with.
EXAMPLE_RENAME = ("(.*driver_)(.+)", "${2}")
EXAMPLE_LABELS = "label1=val1,label2=val2"
READINGS_AS_OF = datetime(2026, 11, 5, tzinfo=timezone.utc)
STAMP_AT = datetime(2026, 11, 9, tzinfo=timezone.utc)
PUSHED_AT = datetime(2026, 11, 9, tzinfo=timezone.utc)
LOOKUP_NAME = "BlockManager_memory_memUsed_MB"
PERIOD_MICROS = 10_000_000


def _clean(t: Tables) -> DataFrame:
    return _ingest_obs(t.observations).clean


def _report(t: Tables) -> ReportInputs:
    return ReportInputs.from_tables(t.emitters, t.observations, t.mbeans, t.sink_properties, t.jmx_configs)


def _exported(t: Tables) -> DataFrame:
    return instruments.export_instruments(instruments.readings(_clean(t)))


# --- ingestion -------------------------------------------------------------------------

def ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean observation table, partitioned by ``obs_date``; invalid rows go to a quarantine table."""
    t = Tables(spark, tables_dir)
    out = _ingest_obs(t.observations)
    clean_path = storage.output_dir(spark, tables_dir, "observations_clean")
    storage.overwrite(out.clean, clean_path, ("obs_date",))
    storage.overwrite(out.quarantine, storage.output_dir(spark, tables_dir, "observations_quarantine"))
    return spark.read.parquet(clean_path).select(*OBSERVATIONS.fieldNames(), "obs_date")


def ingest_mbean_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed JMX dump table; values that are neither numbers nor booleans are quarantined."""
    t = Tables(spark, tables_dir)
    out = _ingest_dumps(t.mbeans)
    path = storage.output_dir(spark, tables_dir, "mbean_dumps")
    storage.overwrite(out.clean, path)
    storage.overwrite(out.quarantine, storage.output_dir(spark, tables_dir, "mbean_quarantine"))
    return spark.read.parquet(path)


# --- configuration ---------------------------------------------------------------------

def resolve_sink_options(spark, tables_dir):
    """Effective option value per application file, process role and option (role-specific keys first, later lines win)."""
    return config.resolve_sink_options(Tables(spark, tables_dir).sink_properties)


def validate_sink_options(spark, tables_dir):
    """Failed start-up rules per application and role; valid when none fail."""
    return config.validate_sink_options(config.resolve_sink_options(Tables(spark, tables_dir).sink_properties))


def sink_settings(spark, tables_dir):
    """Typed settings with defaults for every application and role whose options are valid."""
    return config.sink_settings(Tables(spark, tables_dir).sink_properties)


def parse_jmx_configs(spark, tables_dir):
    """Whitelist and lower-casing switches of every JMX collector configuration file."""
    return config.parse_jmx_configs(Tables(spark, tables_dir).jmx_configs)


def parse_label_text(spark, tables_dir):
    """Every ``labels`` and ``group-key`` option line parsed into labels, or flagged malformed."""
    props = Tables(spark, tables_dir).sink_properties
    keyed = props.withColumn("option", F.regexp_extract("prop_key", config.SINK_KEY, 2)) \
        .filter(F.col("prop_key").rlike(config.SINK_KEY) & F.col("option").isin("labels", "group-key"))
    parsed = parse_label_column(F.col("prop_value"))
    return keyed.select("prop_id", "app_id", "option", parsed["ok"].alias("ok"), parsed["labels"].alias("labels"))


# --- identity --------------------------------------------------------------------------

def emitter_roles(spark, tables_dir):
    """Role of every process: driver, executor or unknown."""
    return Tables(spark, tables_dir).emitters.select("emitter_id", identity.role().alias("role"))


def expand_namespace(spark, tables_dir):
    """Each process's namespace with the supported variables substituted once."""
    return Tables(spark, tables_dir).emitters.select("emitter_id", identity.expanded_namespace().alias("namespace"))


def emitter_jobs(spark, tables_dir):
    """Push job of every process: expanded namespace, else application id, else unknown."""
    return Tables(spark, tables_dir).emitters.select("emitter_id", identity.role().alias("role"),
                                                     identity.job().alias("job"))


def _settings(t: Tables) -> DataFrame:
    return settings_by_emitter(t.emitters.select(
        "emitter_id", "namespace", "app_id", "app_name", "executor_id", "hostname"), t.sink_properties)


def emitter_instances(spark, tables_dir):
    """Instance and application-name labels of every process with valid settings."""
    s = _settings(Tables(spark, tables_dir))
    return s.select("emitter_id", identity.instance(F.col("hostname_instance")).alias("instance"),
                    F.coalesce("app_name", F.lit("")).alias("app_name"))


def default_group_keys(spark, tables_dir):
    """Default grouping key of every process with valid settings."""
    s = _settings(Tables(spark, tables_dir))
    s = s.withColumn("instance", identity.instance(F.col("hostname_instance"))) \
        .withColumn("app_name", F.coalesce("app_name", F.lit("")))
    return s.select("emitter_id", identity.default_group_key("labels").alias("group_key"))


def custom_group_keys(spark, tables_dir):
    """Stable grouping key of processes whose settings set a group key."""
    s = _settings(Tables(spark, tables_dir)).filter(F.col("group_key").isNotNull())
    return s.select("emitter_id", identity.custom_group_key("group_key").alias("group_key"))


def emitter_addresses(spark, tables_dir):
    """Role, job and grouping key each process with valid settings pushes under."""
    return addresses(_settings(Tables(spark, tables_dir)))


def attach_identity(spark, tables_dir):
    """Counter totals with the namespace, application and executor that produced them."""
    t = Tables(spark, tables_dir)
    totals = instruments.counter_totals(_clean(t)).select("emitter_id", "raw_name", "value")
    return identity.attach_identity(totals, t.emitters)


def shared_groups(spark, tables_dir):
    """Push groups written by two or more processes, which overwrite each other."""
    return gateway.shared_groups(emitter_addresses(spark, tables_dir))


def push_paths(spark, tables_dir):
    """Gateway URL path of every push group."""
    return gateway.push_paths(emitter_addresses(spark, tables_dir))


def stale_groups(spark, tables_dir):
    """Groups the gateway still holds that no current process pushes to."""
    t = Tables(spark, tables_dir)
    return gateway.stale_groups(t.published_series, emitter_addresses(spark, tables_dir))


# --- instruments -----------------------------------------------------------------------

def counter_totals(spark, tables_dir):
    """Total and number of increments of every counter."""
    return instruments.counter_totals(_clean(Tables(spark, tables_dir)))


def gauge_values(spark, tables_dir):
    """Latest reading of every gauge and its time."""
    return instruments.gauge_values(_clean(Tables(spark, tables_dir)))


def meter_totals(spark, tables_dir):
    """Total marks of every meter."""
    return instruments.meter_totals(_clean(Tables(spark, tables_dir)))


def histogram_summaries(spark, tables_dir):
    """Exact six-quantile summary and count of every histogram."""
    return instruments.histogram_summaries(_clean(Tables(spark, tables_dir)))


def timer_summaries(spark, tables_dir):
    """Exact six-quantile summary (seconds) and count of every timer."""
    return instruments.timer_summaries(_clean(Tables(spark, tables_dir)))


def histogram_summaries_approx(spark, tables_dir):
    """Sketch-based six-quantile summaries of histograms and timers, counts exact."""
    return instruments.summaries(_clean(Tables(spark, tables_dir)), approx=True)


def readings_as_of(spark, tables_dir):
    """The readings table a report at a fixed moment would export."""
    rd = instruments.readings(_clean(Tables(spark, tables_dir)), as_of=READINGS_AS_OF)
    return rd.select("emitter_id", "snapshot_ts", "raw_name", "kind", "value", "count", "quantiles")


def export_instruments(spark, tables_dir):
    """Every instrument's reading as typed metric-family samples."""
    return _exported(Tables(spark, tables_dir))


def sanitize_names(spark, tables_dir):
    """Legal metric name of every distinct raw instrument name."""
    names = Tables(spark, tables_dir).observations.select("raw_name").filter(F.col("raw_name").isNotNull()).distinct()
    return names.select("raw_name", sanitize_name("raw_name").alias("name"))


def rename_metrics(spark, tables_dir):
    """Sanitised names renamed with the documented capture regex and replacement."""
    names = sanitize_names(spark, tables_dir).select("name").distinct()
    return names.select("name", rename(F.col("name"), *EXAMPLE_RENAME).alias("renamed"))


def add_labels(spark, tables_dir):
    """Exported samples with constant labels appended after their own."""
    return decorate.add_labels(export_instruments(spark, tables_dir), EXAMPLE_LABELS)


def stamp_time(spark, tables_dir):
    """Exported samples stamped with one push timestamp."""
    return decorate.stamp_time(export_instruments(spark, tables_dir), enabled=True, at=STAMP_AT)


def set_help(spark, tables_dir):
    """Every exported family with the constant help text."""
    families_ = export_instruments(spark, tables_dir).select("emitter_id", "source_name", "family", "type").distinct()
    return decorate.set_help(families_, DEFAULT_HELP)


def rewrite_sample_fields(spark, tables_dir):
    """Example rewrite: prefix families and names with ``spark_`` and tag each sample with its kind."""
    from telemetry_frames.functions.labels import label

    df = export_instruments(spark, tables_dir)
    return decorate.map_samples(
        df.withColumn("help", F.lit(DEFAULT_HELP)).withColumn("timestamp_ms", F.lit(None).cast("long")),
        family=F.concat(F.lit("spark_"), F.col("family")),
        name=F.concat(F.lit("spark_"), F.col("name")),
        labels=lambda d: F.concat(F.col("labels"), F.array(label("series_type", F.col("type")))),
    )


def name_collisions(spark, tables_dir):
    """Families that several raw names collapse into, and the source that survives."""
    return diagnostics.name_collisions(export_instruments(spark, tables_dir))


def type_conflicts(spark, tables_dir):
    """Family names one process exports with more than one type."""
    return diagnostics.type_conflicts(export_instruments(spark, tables_dir))


def _instrument_keys(t: Tables) -> DataFrame:
    return _clean(t).select("emitter_id", "raw_name", "kind").distinct()


def filter_metrics(spark, tables_dir):
    """Instruments each application's configured name filter admits."""
    t = Tables(spark, tables_dir)
    keys = _instrument_keys(t)
    return filter_instruments(keys, settings_by_emitter(all_emitters(t.emitters, keys), t.sink_properties))


def user_filter(spark, tables_dir):
    """A user predicate configured by each application's ``metrics-filter-<key>`` options.

    The example predicate keeps names matching the ``regex`` option and, when a
    ``kinds`` option lists kinds, only instruments of those kinds.
    """
    t = Tables(spark, tables_dir)
    keys = _instrument_keys(t)
    settings = settings_by_emitter(all_emitters(t.emitters, keys), t.sink_properties)
    keys = keys.join(settings.select("emitter_id", "filter_class", "filter_options"), "emitter_id")
    from telemetry_frames.functions.names import full_match

    def opt(key):
        return F.get(F.filter("filter_options", lambda x: x["name"] == key), 0)["value"]

    def predicate(name, kind, options):
        regex, kinds = opt("regex"), opt("kinds")
        by_name = regex.isNull() | full_match(name, regex)
        by_kind = kinds.isNull() | F.array_contains(F.split(kinds, ","), kind)
        return F.col("filter_class").isNull() | (by_name & by_kind)

    return decorate.filter_metrics(keys, predicate=predicate).select("emitter_id", "raw_name", "kind")


def instrument_samples(spark, tables_dir):
    """Exported samples decorated with each process's own settings."""
    return _report(Tables(spark, tables_dir)).instrument_samples()


def jmx_samples(spark, tables_dir):
    """JMX samples of processes with JMX on: whitelisted, lower-cased if asked, labelled, stamped."""
    return _report(Tables(spark, tables_dir)).jmx_samples()


def export_mbeans(spark, tables_dir):
    """Untyped samples of each process's latest JMX dump under the default options."""
    t = Tables(spark, tables_dir)
    return _export_mbeans(latest_dump(_ingest_dumps(t.mbeans).clean))


def jmx_dropped_attributes(spark, tables_dir):
    """JMX attribute values that cannot become samples, by bean and attribute."""
    return diagnostics.jmx_dropped_attributes(_ingest_dumps(Tables(spark, tables_dir).mbeans).quarantine)


def latest_mbean_dump(spark, tables_dir):
    """For each process and hour of its dumping life, the dump a report then would use."""
    return snap.latest_dump_by_hour(_ingest_dumps(Tables(spark, tables_dir).mbeans).clean)


# --- families and collectors -----------------------------------------------------------

def combine_collectors(spark, tables_dir):
    """Instrument and JMX samples of every process in one set, instruments first."""
    return _report(Tables(spark, tables_dir)).combined()


def dedupe_families(spark, tables_dir):
    """Only the last whole family per process, family name and type."""
    return families.dedupe_families(combine_collectors(spark, tables_dir))


def nest_families(spark, tables_dir):
    """Deduplicated samples presented as families with ordered sample lists."""
    return families.nest_families(dedupe_families(spark, tables_dir))


def flatten_families(spark, tables_dir):
    """Nested families back to one row per sample, numbered by list position."""
    return families.flatten_families(nest_families(spark, tables_dir))


def select_names(spark, tables_dir):
    """Samples restricted to the names the gateway already holds, then deduplicated."""
    t = Tables(spark, tables_dir)
    return families.select_names(combine_collectors(spark, tables_dir), t.published_series.select("name"))


def sample_value(spark, tables_dir):
    """Value of one series per process, bypassing deduplication."""
    t = Tables(spark, tables_dir)
    renamed = decorate.rename_metrics(_exported(t), *EXAMPLE_RENAME)
    return families.sample_value(renamed, t.emitters, LOOKUP_NAME)


def active_collectors(spark, tables_dir):
    """Each process's collectors with their final state and registration order."""
    return collectors.active_collectors(Tables(spark, tables_dir).collector_log)


def drop_retired_collectors(spark, tables_dir):
    """Combined samples without those of collectors that were unregistered for good."""
    active = active_collectors(spark, tables_dir)
    return collectors.drop_retired_collectors(combine_collectors(spark, tables_dir), active)


def admit_collectors(spark, tables_dir):
    """The registration rule: collectors refused whole when a name clashes with an earlier one."""
    t = Tables(spark, tables_dir)
    r = _report(t)
    offered = r.combined().select("emitter_id", "collector", "name")
    return collectors.admit_collectors(collectors.active_collectors(t.collector_log), offered)


# --- reports ---------------------------------------------------------------------------

def report_counters(spark, tables_dir):
    """Minimum report: counter values each process would publish, with job and grouping key."""
    t = Tables(spark, tables_dir)
    return _report_counters(instruments.counter_totals(_clean(t)), t.emitters)


def _validated(t: Tables) -> Tables:
    """Check all settings before any report work. Processes with invalid ones publish nothing."""
    checks = config.validate_sink_options(config.resolve_sink_options(t.sink_properties))
    bad = checks.filter(~F.col("valid")).count()
    if bad:
        log.warning("%d invalid sink settings publish nothing; validate_sink_options lists them", bad)
    return t


def report_snapshot_frame(spark, tables_dir) -> DataFrame:
    """The whole report as a DataFrame: addressed, deduplicated samples of every process."""
    return _report(_validated(Tables(spark, tables_dir))).snapshot()


def report_snapshot(spark, tables_dir):
    """The whole report, written as a table of addressed samples."""
    path = storage.output_dir(spark, tables_dir, "report_snapshot")
    storage.overwrite(report_snapshot_frame(spark, tables_dir), path)
    return spark.read.parquet(path)


def render_payloads(spark, tables_dir):
    """Exposition bodies per emitter, written as one text file per push."""
    rendered = gateway.render_payloads(storage.materialize(report_snapshot_frame(spark, tables_dir)))
    n_refused = rendered.refused.count()
    if n_refused:
        log.warning("%d emitters refused: a sample carries one label name twice", n_refused)
    storage.overwrite(rendered.refused, storage.output_dir(spark, tables_dir, "payloads_refused"))
    gateway.write_payloads(rendered.pushes, storage.output_dir(spark, tables_dir, "payloads"))
    return rendered.pushes


def _push_requests(spark, tables_dir, client: Transport | None) -> DataFrame:
    """One request per rendered body to its own application's gateway; sent in order if there is a ``client``."""
    r = _report(_validated(Tables(spark, tables_dir)))
    pushes = gateway.render_payloads(storage.materialize(r.snapshot())).pushes.join(r.snapshots, "emitter_id")
    requests = push_requests(pushes.join(r.settings.select("emitter_id", "push_url"), "emitter_id"), F.col("push_url"))
    if client:
        requests = storage.materialize(requests)
        send_requests(requests, client)
    return requests


def push_to_gateway(spark, tables_dir, client: Transport | None = None):
    """The POST requests a push sends, per group in time order; ``client(method, url, body)`` is called with each."""
    return _push_requests(spark, tables_dir, client)


def route_pushes(spark, tables_dir, client: Transport | None = None):
    """Every rendered body with the address at its own application's gateway and its place in the sending order.

    ``client(method, url, body)`` is called with each request, in that order.
    """
    return _push_requests(spark, tables_dir, client).select("emitter_id", "url", F.col("order").cast("long").alias("position"), "body")


def payload_sizes(spark, tables_dir):
    """Lines and bytes of the bodies each job pushes."""
    return gateway.payload_sizes(gateway.render_payloads(storage.materialize(report_snapshot_frame(spark, tables_dir))).pushes)


def keep_kinds(name, kind, options):
    """Report rule: instruments of the comma-separated ``kinds`` whose name doesn't contain the text ``without``."""
    return F.array_contains(F.split(F.lit(options["kinds"]), ","), kind) & ~F.contains(name, F.lit(options["without"]))


def report_with_user_filter(spark, tables_dir):
    """The whole report with a caller's rule in place of the configured filters: latency timers and histograms only."""
    r = _report(_validated(Tables(spark, tables_dir)))
    return r.with_filter(keep_kinds, {"kinds": "timer,histogram", "without": "CodeGenerator"}).snapshot()


def stale_series(spark, tables_dir):
    """Series the gateway holds that no current report writes; their number per job goes to a table of its own."""
    t = Tables(spark, tables_dir)
    found = storage.materialize(gateway.stale_series(t.published_series, report_snapshot_frame(spark, tables_dir),
                                                     emitter_addresses(spark, tables_dir)))
    storage.overwrite(found.groupBy("job").count(), storage.output_dir(spark, tables_dir, "stale_series_by_job"))
    return found


def push_delivery(spark, tables_dir):
    """Per job and day, how many reports reached the gateway, needed retries or were lost."""
    return delivery.push_delivery(Tables(spark, tables_dir).push_log, emitter_jobs(spark, tables_dir))


def push_outages(spark, tables_dir):
    """Stretches in which none of a process's reports reached the gateway."""
    return delivery.push_outages(Tables(spark, tables_dir).push_log)


def gateway_growth(spark, tables_dir):
    """Per day, how many push groups the gateway holds and how many are still written."""
    t = Tables(spark, tables_dir)
    return delivery.gateway_growth(t.push_log, t.published_series, emitter_addresses(spark, tables_dir))


def compare_runs(spark, tables_dir):
    """Counter totals of every application run beside those of its previous run."""
    t = Tables(spark, tables_dir)
    return runs.compare_runs(instruments.counter_totals(_clean(t)), t.emitters)


def compare_executors(spark, tables_dir):
    """Every executor's task and fetch times beside those of its whole run, slowest first."""
    t = Tables(spark, tables_dir)
    return runs.compare_executors(_clean(t).where("kind = 'timer'"), t.emitters)


def group_inventory(spark, tables_dir):
    """Processes, families and samples of every push group in the report."""
    return gateway.group_inventory(report_snapshot_frame(spark, tables_dir))


def upsert_published_series(spark, tables_dir):
    """Merge the report into the published-series table and publish the result atomically."""
    t = Tables(spark, tables_dir)
    snapshot = storage.materialize(report_snapshot_frame(spark, tables_dir))
    merged = gateway.upsert_published_series(t.published_series, snapshot, PUSHED_AT)
    table = storage.output_dir(spark, tables_dir, "published_series")
    version = storage.publish(merged, table)
    return spark.read.parquet(version).select(*gateway.PUBLISHED_COLUMNS)


# --- time series -----------------------------------------------------------------------

def daily_counter_snapshots(spark, tables_dir):
    """Cumulative value of every counter at the end of each UTC day of its process's life."""
    return snap.daily_counter_snapshots(_clean(Tables(spark, tables_dir)))


def periodic_snapshots(spark, tables_dir):
    """Every counter, meter and gauge at the end of every 10-second period of its process's life."""
    return snap.periodic_snapshots(_clean(Tables(spark, tables_dir)), PERIOD_MICROS)


def periodic_summaries(spark, tables_dir):
    """Quantiles and count of every histogram and timer at the end of every 10-second period of its process's life."""
    return period_summaries.periodic_summaries(_clean(Tables(spark, tables_dir)), PERIOD_MICROS)


def value_history(spark, tables_dir):
    """Every counter, meter and gauge as stretches of unchanged value, written as a table for ``history.values_at``."""
    path = storage.output_dir(spark, tables_dir, "value_history")
    storage.overwrite(history.value_history(_clean(Tables(spark, tables_dir))), path)
    return spark.read.parquet(path)


def late_observations(spark, tables_dir):
    """Per process, observations that missed their own period's snapshot, and the worst delay."""
    return diagnostics.late_observations(_clean(Tables(spark, tables_dir)), PERIOD_MICROS)


def observation_redeliveries(spark, tables_dir):
    """Per process, how often observations were delivered again and how far apart."""
    return diagnostics.observation_redeliveries(Tables(spark, tables_dir).observations)


def series_count_approx(spark, tables_dir):
    """Estimated distinct instrument names per push job (exact for small jobs)."""
    t = Tables(spark, tables_dir)
    return diagnostics.series_count_approx(t.observations, emitter_jobs(spark, tables_dir))
