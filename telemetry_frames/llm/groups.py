"""Groups of any size: values computed over a group and joined to its rows, and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.store import stored


def with_group_values(rows: DataFrame, keys: list[str], spread_by: Column, shares: int = 256,
                      **values: tuple[Callable[[Column], Column], str | Column]) -> DataFrame:
    """``rows`` with an aggregate of its group for every ``name=(function, column)``.

    The functions must combine their own results (min, max, sum). A group may hold a third of
    all rows, so each is spread over ``shares`` by the hash ``spread_by``, both to aggregate and to join.
    """
    rows = rows.withColumn("_share", F.pmod(spread_by, F.lit(shares)))
    found = (rows.groupBy(*keys, "_share").agg(*[f(c).alias(name) for name, (f, c) in values.items()])
             .groupBy(*keys).agg(*[f(name).alias(name) for name, (f, _) in values.items()], F.collect_list("_share").alias("_shares"))
             .select(*keys, *values, F.explode("_shares").alias("_share")))
    return rows.join(found, [*keys, "_share"]).drop("_share")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links``, whose columns are ``a`` and ``b``.

    Every round hangs each id's larger neighbours under its smallest one, then does the
    same for the smaller neighbours, until nothing changes. Rounds grow with the logarithm of the longest chain.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        """Links of the neighbours ``v`` of each ``u`` to the smallest id around ``u``."""
        least = stored(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("least")))
        around = pairs.join(least, "u")
        moved = around.where(F.col("v") > F.col("u")) if larger else around.unionByName(least.withColumn("v", F.col("u")))
        return moved.select(F.col("least").alias("a"), F.col("v").alias("b")).where("a < b").distinct()

    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.selectExpr("a AS u", "b AS v").unionAll(edges.selectExpr("b AS u", "a AS v"))
        edges = stored(hang(stored(hang(both, True)).selectExpr("b AS u", "a AS v"), False))
        before, now = now, state(edges)
    return edges.selectExpr("b AS id", "a AS component").unionAll(edges.selectExpr("a AS id", "a AS component").distinct())
