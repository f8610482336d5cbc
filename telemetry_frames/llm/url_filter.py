"""URL filtering: host and path rules, and a logistic regression for the URLs that no rule decides.

The model sees the character n-grams of host and path, hashed into a fixed
number of buckets. Its labelled table is a bounded sample of the URLs that the
rules decide, so it learns what the rules' hosts and paths look like and
extends that to hosts without a rule.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path)
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a URL without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text (host and path) and verdict of the longest rule that fits, or nulls.

    A rule fits its host and every subdomain of it, where the path starts with the rule's.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text, verdict = F.when(fits, rule_host + rule_path).otherwise(text), F.when(fits, what).otherwise(verdict)
    return text, verdict


def ngrams(text: Column, sizes: tuple[int, ...] = (2, 3, 4)) -> Column:
    """All character n-grams of the given sizes; texts shorter than a size have none of it."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [F.when(F.length(marked) >= n, F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1),
                                                       lambda i, n=n: F.substring(marked, i, F.lit(n))))
             .otherwise(F.array().cast("array<string>")) for n in sizes]
    return F.concat(*grams)


def judge_urls(urls: DataFrame, rules: list[Rule], url_col: str = "url", max_labelled: int = 20_000,
               buckets: int = 1 << 14, default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (null where a rule decides).

    ``max_labelled`` bounds the training table: distinct URLs in hash order, half
    of them of either verdict, when there are that many. Where the rules decide no URL, or
    all in the same way, that verdict or else ``default`` holds for the rest.
    Input columns with the names of result columns are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    others = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    # The caller's columns travel in one struct, whatever they are called.
    parts = urls.select(F.struct(*(others or [url_col])).alias("row"), host.alias("host"), path.alias("path"))
    columns = [*(F.col("row")[c].alias(c) for c in others), "host", "path", "rule"]
    rule, ruled = longest_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "_ruled": ruled})
    labelled = None
    for what in ("allow", "block"):
        side = (judged.where(F.col("_ruled") == what).select("host", "path", (F.col("_ruled") == "block").cast("double").alias("_label"))
                .distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled // 2))
        labelled = side if labelled is None else labelled.unionAll(side)
    labelled = labelled.withColumn("_grams", F.concat(ngrams(F.col("host")), ngrams(F.col("path")))).cache()
    seen = {r[0] for r in labelled.select("_label").distinct().collect()}
    if len(seen) < 2:
        labelled.unpersist()
        rest = {0.0: "allow", 1.0: "block"}[seen.pop()] if seen else default
        return judged.select(*columns, F.coalesce("_ruled", F.lit(rest)).alias("verdict"),
                             F.lit(None).cast("double").alias("block_score"))
    model = Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_blocked", rawPredictionCol="_raw",
                           probabilityCol="_probability", regParam=0.01, maxIter=30)]).fit(labelled)
    labelled.unpersist()
    scored = model.transform(judged.withColumn("_grams", F.concat(ngrams(F.col("host")), ngrams(F.col("path")))))
    learned = F.when(F.col("_blocked") == 1.0, "block").otherwise("allow")
    blocked = F.get(vector_to_array(F.col("_probability")), F.lit(1))
    return scored.select(*columns, F.coalesce("_ruled", learned).alias("verdict"),
                         F.when(F.col("_ruled").isNull(), blocked).alias("block_score"))
