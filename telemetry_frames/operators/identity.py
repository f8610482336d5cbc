"""Process identity: role, job, instance and push grouping key of each emitter.

All of these are row-wise Column expressions over the ``emitters`` dimension;
the only joins are to the (small, per-application) settings table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import label, merge_labels
from telemetry_frames.schema import LABELS

# Executor ids that mark the driver process.
DRIVER_IDS = ("driver", "<driver>")
# Namespace variables substituted before the namespace becomes the job name.
NAMESPACE_VARIABLES = {
    "${spark.app.name}": "app_name",
    "${spark.app.id}": "app_id",
    "${spark.executor.id}": "executor_id",
}


def role() -> Column:
    """``driver``, ``executor`` or ``unknown`` from ``app_id`` and ``executor_id`` (exact text)."""
    app, ex = F.col("app_id"), F.col("executor_id")
    return (F.when(app.isNotNull() & ex.isin(*DRIVER_IDS), F.lit("driver"))
            .when(app.isNotNull() & ex.isNotNull(), F.lit("executor"))
            .otherwise(F.lit("unknown")))


def with_role(df: DataFrame) -> DataFrame:
    return df.withColumn("role", role())


def expanded_namespace() -> Column:
    """``namespace`` with each supported ``${...}`` variable replaced in one pass.

    The text is cut into variable tokens and literal runs, each token is mapped
    to its value (or kept when the value is null) and the pieces are joined, so
    substituted text is never expanded again.
    """
    alternatives = "|".join(t.replace("$", r"\$").replace("{", r"\{").replace("}", r"\}").replace(".", r"\.")
                            for t in NAMESPACE_VARIABLES)
    token_or_text = rf"(?:{alternatives})|(?:(?!(?:{alternatives}))[\s\S])+"
    pieces = F.regexp_extract_all(F.col("namespace"), F.lit(token_or_text), 0)

    def substitute(p: Column) -> Column:
        out = None
        for token, column in NAMESPACE_VARIABLES.items():
            value = F.coalesce(F.col(column), p)
            out = F.when(p == token, value) if out is None else out.when(p == token, value)
        return out.otherwise(p)

    return F.when(F.col("namespace").isNull(), F.lit(None).cast("string")) \
        .otherwise(F.array_join(F.transform(pieces, substitute), ""))


def job() -> Column:
    """Push job: the expanded namespace when not null, else the app id, or ``unknown``."""
    return F.coalesce(expanded_namespace(),
                      F.when(role() == "unknown", F.lit("unknown")).otherwise(F.col("app_id")))


def with_job(df: DataFrame) -> DataFrame:
    return df.withColumn("job", job())


def instance(use_hostname) -> Column:
    """Instance label: hostname when enabled, else app id; null becomes ``''``."""
    flag = F.lit(use_hostname) if isinstance(use_hostname, bool) else use_hostname
    return F.when(flag, F.coalesce(F.col("hostname"), F.lit(""))).otherwise(F.coalesce(F.col("app_id"), F.lit("")))


def with_instance(df: DataFrame, use_hostname=False) -> DataFrame:
    return df.withColumn("instance", instance(use_hostname)) \
        .withColumn("app_name", F.coalesce(F.col("app_name"), F.lit("")))


def default_group_key(labels, instance_col="instance", app_name_col="app_name") -> Column:
    """Role, app name, instance, executor number, then ``labels`` merged in order.

    A label named like a built-in entry replaces it; unknown processes get only
    ``role=unknown`` and ignore labels.
    """
    r = role()
    app_name = F.col(app_name_col)
    inst = F.col(instance_col)
    driver = F.array(label("role", "driver"), label("app_name", app_name), label("instance", inst))
    executor = F.array(label("role", "executor"), label("app_name", app_name), label("instance", inst),
                       label("number", F.col("executor_id")))
    base = F.when(r == "driver", driver).otherwise(executor)
    extra = F.col(labels) if isinstance(labels, str) else labels
    return F.when(r == "unknown", F.array(label("role", "unknown"))) \
        .otherwise(merge_labels(base, extra)).cast(LABELS)


def custom_group_key(group_key) -> Column:
    """Role, executor number, then the user's key merged in order (labels play no part)."""
    r = role()
    driver = F.array(label("role", "driver"))
    executor = F.array(label("role", "executor"), label("number", F.col("executor_id")))
    base = F.when(r == "driver", driver).otherwise(executor)
    key = F.col(group_key) if isinstance(group_key, str) else group_key
    return F.when(r == "unknown", F.array(label("role", "unknown"))) \
        .otherwise(merge_labels(base, key)).cast(LABELS)


def attach_identity(readings: DataFrame, emitters: DataFrame) -> DataFrame:
    """Left-join identity columns and role; readings without an emitter row stay, as ``unknown``.

    ``emitters`` has one row per process and is small next to the readings, but it
    still grows with the cluster, so the join strategy is left to the optimizer
    (AQE turns it into a broadcast when its runtime size allows).
    """
    ident = emitters.select("emitter_id", "namespace", "app_id", "app_name", "executor_id")
    return readings.join(ident, "emitter_id", "left").withColumn("role", role())


def with_group_key(df: DataFrame, labels=None, group_key=None) -> DataFrame:
    """Add ``group_key``: the custom key when ``group_key`` is given (Column, column name
    or literal pairs), otherwise the default key with ``labels`` merged in.

    The frame needs ``app_id``, ``executor_id`` and, for the default key,
    ``app_name`` and ``instance`` (see :func:`with_instance`).
    """
    from telemetry_frames.functions.labels import empty_labels, literal_labels

    def as_col(v):
        if v is None:
            return empty_labels()
        if isinstance(v, Column):
            return v
        if isinstance(v, str):
            return F.col(v)
        return literal_labels(list(v))

    if group_key is not None:
        return df.withColumn("group_key", custom_group_key(as_col(group_key)))
    return df.withColumn("group_key", default_group_key(as_col(labels)))
