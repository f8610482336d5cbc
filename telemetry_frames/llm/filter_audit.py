"""What every quality filter of a chain removes, in any order, and its fair share of what they remove together.

Which filters a document fails is all that matters to such questions. So one aggregation over
the documents counts them by the set of filters they fail; what a coalition of filters removes is a sum of
these counts, and every order of the chain is made of differences between coalitions.

A filter's fair share (its Shapley value) is the grand coalition's Hart-Mas-Colell potential less that of the
coalition without it. Potentials are built up from smaller coalitions to larger ones, in whole numbers: all are
multiplied by the number of orders.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.groups import with_group_values

BLANKS = " \t\n\x0b\f\r"
COUNTED = ("removed", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Four text filters and when a text fails them:

    - A: fewer than 200 words
    - B: less than half of the words are distinct
    - C: more than 3 % of the characters are capital letters A-Z
    - D: holds one of ``# $ % & * |``
    """
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _coalitions(failures: DataFrame, names: list[str]) -> DataFrame:
    """Per part: number of documents, and how many of all, good and toxic ones each coalition removes, in arrays by its bits."""
    counts = failures.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    each = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = each.groupBy("part", "coalition").agg(F.sum("removed").alias("documents"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in COUNTED])
    ordered = sums.groupBy("part").agg(F.max("documents").alias("documents"), F.array_sort(F.collect_list(F.struct("coalition", *COUNTED))).alias("found"))
    return ordered.select("part", "documents", *[F.col("found")[c].alias(c) for c in COUNTED])


def _potentials(removed: Column, filters: int) -> Column:
    """Potential of every coalition, times the number of orders: what it removes and its subcoalitions' potentials, over its size."""
    orders = math.factorial(filters)

    def extend(known: Column, coalition: Column) -> Column:
        without = [F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition - (1 << i))).otherwise(0) for i in range(filters)]
        total = reduce(Column.__add__, without, orders * F.get(removed, coalition))
        return F.array_append(known, F.call_function("div", total, F.bit_count(coalition).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 ** filters - 1)), F.array(F.lit(0).cast("long")), extend)


def audit_filters(docs: DataFrame, failures: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step in it.

    ``failures`` names each filter (one letter, up to six) with the condition under which a document fails it. ``good`` and
    ``toxic`` mark documents whose loss is counted apart. Null conditions count as false, null parts as the empty string.

    Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after it, ``removed`` in it, ``redundant`` (fail this filter, but
    were gone before), ``unique_fails`` (fail no other one), ``good_lost`` and ``toxic_lost`` in it, and ``shapley``, the filter's share
    of all removals, summed over all orders. An empty table has no parts and gives no rows.
    """
    names = list(failures)
    failed = reduce(Column.bitwiseOR, [F.when(failures[x], 1 << i).otherwise(0) for i, x in enumerate(names)])
    marked = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"), good.alias("good"), toxic.alias("toxic"))
    parts = _coalitions(marked, names).withColumn("potential", _potentials(F.col("removed"), len(names)))

    coalition = lambda letters: reduce(Column.__add__, [F.when(F.contains(letters, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(names)])
    rows = parts.withColumn("filter_order", F.explode(F.lit(list(map("".join, permutations(names))))))
    rows = rows.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    rows = rows.withColumn("before", coalition(F.left("filter_order", F.col("step") - 1)))
    rows = rows.withColumn("own", coalition(F.substr("filter_order", "step", F.lit(1))))
    grand, after = 2 ** len(names) - 1, F.col("before") + F.col("own")
    gain = lambda c: F.get(c, after) - F.get(c, "before")
    return rows.select(
        "part", "filter_order", "step", (F.col("documents") - F.get("removed", after)).alias("kept"), gain("removed").alias("removed"),
        (F.get("removed", "own") - gain("removed")).alias("redundant"), (F.get("removed", F.lit(grand)) - F.get("removed", grand - F.col("own"))).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(grand)) - F.get("potential", grand - F.col("own"))).alias("shapley"))


def audit_text_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``audit_filters`` for the text filters A to D, and E for repeated texts, over ``docs``, with one part per value of ``part_col``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) marks good and toxic documents by 1; unlabelled ones are neither.
    A text is repeated if a row with a smaller id has the same one. Null texts count as empty, null ids as larger than all others.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       *[failed.alias(name) for name, failed in text_failures(text).items()])
    rows = with_group_values(rows, ["digest"], F.xxhash64("id"), first=(F.min, "id"))
    rows = rows.withColumn("E", F.coalesce(F.col("id") > F.col("first"), F.col("first").isNotNull()))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(rows.join(marks, "id", "left"), {x: F.col(x) for x in "ABCDE"}, F.col("part"), F.col("good"), F.col("toxic"))
