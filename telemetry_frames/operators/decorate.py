"""Sample decorators: field rewrites, renaming, labels, timestamps, help and filters.

Every decorator is a projection (or, for filters, a predicate) over the
samples frame; chained decorators collapse into one projection in the plan.
Type, value and row count never change except in the filters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import literal_labels, parse_label_pairs
from telemetry_frames.functions.names import full_match, rename
from telemetry_frames.functions.timefmt import epoch_millis
from telemetry_frames.schema import DEFAULT_HELP, LABELS

FieldRule = Column | Callable[[DataFrame], Column] | None
REWRITABLE = ("family", "help", "name", "labels", "timestamp_ms")


def map_samples(df: DataFrame, **rules: FieldRule) -> DataFrame:
    """Replace any of ``family``, ``help``, ``name``, ``labels``, ``timestamp_ms``.

    Each rule is a Column, or a callable receiving the frame and returning one;
    missing rules keep the field. Rules see the fields as they were before this
    call, so they compose like one builder.
    """
    unknown = set(rules) - set(REWRITABLE)
    if unknown:
        raise ValueError(f"cannot rewrite {sorted(unknown)}; allowed: {REWRITABLE}")
    cols = {}
    for field, rule in rules.items():
        if rule is None:
            continue
        c = rule(df) if callable(rule) and not isinstance(rule, Column) else rule
        cols[field] = c.cast(LABELS) if field == "labels" else c
    return df.withColumns(cols) if cols else df


def rename_metrics(df: DataFrame, pattern, replacement) -> DataFrame:
    """Rename family and sample names separately with a Java regex and replacement.

    Literal arguments are checked first: a pattern needs a non-empty replacement.
    ``${n}`` in the replacement means ``$n``.
    """
    if isinstance(pattern, str):
        import re

        if not replacement:
            raise ValueError("a capture regex needs a non-empty replacement")
        try:
            re.compile(pattern)
        except re.error as exc:
            raise ValueError(f"invalid capture regex {pattern!r}: {exc}") from exc
    return df.withColumns({"family": rename(F.col("family"), pattern, replacement),
                           "name": rename(F.col("name"), pattern, replacement)})


def add_labels(df: DataFrame, labels) -> DataFrame:
    """Append labels after each sample's own, in order, without a collision check.

    ``labels`` is ``k=v,...`` text (validated now), a list of pairs, or a Column.
    """
    if isinstance(labels, str):
        extra = literal_labels(parse_label_pairs(labels))
    elif isinstance(labels, Column):
        extra = labels
    else:
        extra = literal_labels(list(labels))
    return df.withColumn("labels", F.concat(F.col("labels"), extra).cast(LABELS))


def stamp_time(df: DataFrame, enabled=True, at: datetime | Column | str | None = None) -> DataFrame:
    """Give all samples of one collection the same push timestamp (epoch ms), or null when off.

    ``at`` defaults to ``snapshot_ts``, so retries of one snapshot are stamped alike.
    """
    if isinstance(enabled, bool) and not enabled:
        return df.withColumn("timestamp_ms", F.lit(None).cast("long"))
    if at is None:
        when = F.col("snapshot_ts")
    elif isinstance(at, Column):
        when = at
    elif isinstance(at, str):
        when = F.col(at)
    else:
        when = F.lit(at).cast("timestamp")
    stamped = epoch_millis(when)
    if isinstance(enabled, Column):
        stamped = F.when(enabled, stamped)
    return df.withColumn("timestamp_ms", stamped)


def set_help(df: DataFrame, text: str | Column = DEFAULT_HELP) -> DataFrame:
    return df.withColumn("help", F.lit(text) if isinstance(text, str) else text)


NamePredicate = Callable[[Column, Column, Mapping[str, str]], Column]


def filter_metrics(df: DataFrame, predicate: NamePredicate | Column | None = None,
                   regex: str | Column | None = None, options: Mapping[str, str] | None = None,
                   name_col: str = "raw_name", kind_col: str = "kind") -> DataFrame:
    """Keep instruments a filter admits, before export. The default keeps everything.

    ``regex`` must match the whole raw name. ``predicate`` is a user function
    ``(name, kind, options) -> Column`` configured by string options; it may
    wrap a vectorised ``pandas_udf``. A Column predicate is used as it is.
    """
    if regex is not None:
        df = df.filter(full_match(F.col(name_col), regex))
    if predicate is None:
        return df
    if isinstance(predicate, Column):
        return df.filter(predicate)
    return df.filter(predicate(F.col(name_col), F.col(kind_col), dict(options or {})))


def regex_filter(name: Column, kind: Column, options: Mapping[str, str]) -> Column:
    """Example user filter: keep names fully matching the ``regex`` option, if given."""
    pattern = options.get("regex")
    return F.lit(True) if pattern is None else full_match(name, pattern)


def reject_all(name: Column, kind: Column, options: Mapping[str, str]) -> Column:
    """A filter that admits nothing, whatever its options."""
    return F.lit(False)
