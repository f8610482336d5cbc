"""JMX attribute dumps to samples: naming, whitelisting and lower-casing.

A bean ``domain:k1=v1,k2=v2`` with attribute ``A`` becomes the untyped sample
``domain_v1_A`` (sanitised) carrying the remaining properties as labels.
Whitelist patterns are matched once per distinct (config, object name) pair,
a table bounded by the number of bean types, and then joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.labels import label
from telemetry_frames.functions.names import sanitize_name
from telemetry_frames.schema import LABELS


def latest_dump(dumps: DataFrame) -> DataFrame:
    """Rows of each emitter's latest dump (greatest ``snapshot_ts``).

    Joined on ``(emitter_id, snapshot_ts)``, so a process with many dumps is
    spread over tasks by dump time; only one dump's rows share a key.
    """
    last = dumps.groupBy("emitter_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return dumps.join(last, ["emitter_id", "snapshot_ts"]).select(*dumps.columns)


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'\A"(.*)"\z', "$1")


def export_mbeans(dumps: DataFrame, lowercase_names=False, lowercase_label_names=False,
                  whitelist: list[str] | None = None) -> DataFrame:
    """Untyped samples from typed dump rows (see ``ingest_mbean_dumps``).

    Name: ``domain_<first property value>_<attribute>``, or ``domain_<attribute>``
    without properties, sanitised. Labels: the other properties in written
    order, names sanitised, values with one pair of surrounding quotes removed.
    ``whitelist`` keeps only beans matching one of its object-name patterns
    (empty or None: all beans).
    """
    if whitelist:
        spark = dumps.sparkSession
        patterns = spark.createDataFrame([("", p) for p in whitelist], "config_path string, pattern string")
        beans = dumps.select(F.lit("").alias("config_path"), "object_name", "domain", "properties").distinct()
        dumps = dumps.join(whitelist_matches(beans, patterns).select("object_name"), "object_name", "left_semi")
    props = F.col("properties")
    first_value = F.when(F.size(props) > 0, F.concat(props[0]["value"], F.lit("_"))).otherwise(F.lit(""))
    raw = F.concat(F.col("domain"), F.lit("_"), first_value, F.col("attribute"))
    name = sanitize_name(raw)
    rest = F.slice(props, 2, F.greatest(F.size(props), F.lit(1)))
    labels = F.transform(F.when(F.size(props) > 1, rest).otherwise(F.array().cast(LABELS)),
                         lambda p: label(sanitize_name(p["name"]), _unquote(p["value"])))
    out = dumps.select(
        "emitter_id", "snapshot_ts", "object_name", "attribute",
        name.alias("source_name"), name.alias("family"), F.lit("untyped").alias("type"),
        name.alias("name"), labels.cast(LABELS).alias("labels"), F.col("value"),
    )
    return apply_lowercasing(out, lowercase_names, lowercase_label_names)


def apply_lowercasing(df: DataFrame, lowercase_names, lowercase_label_names) -> DataFrame:
    """Lower-case family, name and source name, and/or label names; flags may be Columns."""
    ln = F.lit(lowercase_names) if isinstance(lowercase_names, bool) else lowercase_names
    lln = F.lit(lowercase_label_names) if isinstance(lowercase_label_names, bool) else lowercase_label_names
    lowered = {c: F.when(ln, F.lower(F.col(c))).otherwise(F.col(c)) for c in ("source_name", "family", "name")}
    lowered["labels"] = F.when(lln, F.transform("labels", lambda x: label(F.lower(x["name"]), x["value"]))) \
        .otherwise(F.col("labels")).cast(LABELS)
    return df.withColumns(lowered)


def _glob_regex(c: Column) -> Column:
    """Java regex for a glob with ``*`` (any run) and ``?`` (one character)."""
    quoted = F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    star = F.replace(quoted, F.lit("*"), F.lit("\\E.*\\Q"))
    return F.concat(F.lit("^"), F.replace(star, F.lit("?"), F.lit("\\E.\\Q")), F.lit("\\z"))


def whitelist_matches(beans: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pairs ``(config_path, object_name)`` whose bean a whitelist pattern admits.

    ``beans`` has distinct ``config_path, object_name, domain, properties``;
    ``patterns`` has ``config_path, pattern`` (an empty whitelist is ``*:*``). The pattern's domain is a glob; its ``k=v`` pairs
    must all be present in the bean; unless its property part is or ends in
    ``*`` the bean may have no other properties.
    """
    pat = patterns.select(
        "config_path",
        F.when(F.contains("pattern", F.lit(":")), F.substring_index("pattern", ":", 1))
        .otherwise(F.col("pattern")).alias("_pdom"),
        F.when(F.contains("pattern", F.lit(":")), F.expr("substring(pattern, instr(pattern, ':') + 1)"))
        .otherwise(F.lit("")).alias("_pprops"),
    )
    pieces = F.filter(F.split("_pprops", ",", -1), lambda x: x != "")
    pat = pat.select(
        "config_path", _glob_regex(F.col("_pdom")).alias("_dom_re"),
        F.filter(pieces, lambda x: x != "*").alias("_need"),
        (F.element_at(F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit(""))), -1) == "*")
        .alias("_open"),
    )
    bean_pairs = F.transform("properties", lambda p: F.concat(p["name"], F.lit("="), p["value"]))
    joined = beans.join(pat, "config_path")
    ok = (F.regexp(F.col("domain"), F.col("_dom_re"))
          & F.forall("_need", lambda n: F.array_contains(bean_pairs, n))
          & (F.col("_open") | (F.size("properties") == F.size(F.array_distinct("_need")))))
    return joined.filter(ok).select("config_path", "object_name").distinct()
