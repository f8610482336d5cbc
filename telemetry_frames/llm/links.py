"""Which documents are linked by similar sets of word shingles, found from lists in which any two similar ones meet.

Lists may hold a third of all documents, so they are never paired with themselves. Every list compares its members with two
of them only: its first, and its most central one. What is left are similar pairs whose ends are still in different
components; links inside a component change nothing. Lists with few members give all of them.

Members of longer lists with several components are put into new lists, one for each shingle of theirs, rarest first. Two similar sets x and y
share at least percent / (100 + percent) * (|x| + |y|) shingles. So a set with only m shingles left in this order can first meet
sets up to a certain size there, its reach. That soon ends: documents with many edits of their own don't meet in the shingles that all
copies share, and few pairs are left to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.groups import components
from telemetry_frames.llm.keyset import key_set
from telemetry_frames.llm.store import stored
from telemetry_frames.llm.words import LOWER, Words, row_shingles, slices

#: Bytes of text whose shingles a task holds at once. Hashes and sort keys take many times as much.
SLICE = 1 << 20


def rarest(values: DataFrame) -> DataFrame:
    """Lists (``value``, ``id``, ``n``, ``weight``, ``left``) in which any two similar documents meet, from all their values.

    ``values`` holds one row per document and value, with the number ``overlap`` of values that the document has in common with any
    similar one. Of the values in order of frequency, all but the last ``overlap - 1`` are enough. ``weight`` is higher the more its values occur elsewhere, so
    the original of many edited copies has the highest among them. ``left`` counts the document's values from this one on.
    """
    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            size = lists.value_lengths().to_numpy()
            documents, value = (lists.flatten().field(i).to_numpy() for i in (0, 1))
            row = np.repeat(np.arange(len(batch)), size)
            order = np.lexsort((value, documents, row))
            left = np.repeat(np.cumsum(size), size) - np.arange(len(row))
            weight = np.bincount(row, np.round(np.log2(documents) * 1000), len(batch)).astype(np.int64)
            # Values of one document only come first; they take up places but have no list.
            last = np.maximum(batch.column("overlap").to_numpy(), 1)[row]
            keep = left >= last
            row = row[keep]
            yield pa.RecordBatch.from_arrays([pa.array(value[order][keep]), *(batch.column(x).take(pa.array(row)) for x in ("id", "n")),
                                              pa.array(weight[row]), pa.array(left[keep])], ["value", "id", "n", "weight", "left"])

    shared = stored(values.groupBy("value").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1"))
    found = values.join(shared, "value").groupBy("id", "n", "overlap").agg(F.collect_list(F.struct("documents", "value")).alias("found"))
    found = found.select("id", "n", F.col("overlap").cast("long").alias("overlap"), "found")
    return found.mapInArrow(first_places, f"value long, id {dict(values.dtypes)['id']}, n long, weight long, left long")


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with an id in the only column of ``ids``, and a few others, chosen where they are read: a join would send all texts about.

    They are stored, so later steps read only them, and no task runs this choice and the comparison of texts at once.
    """
    known = key_set(ids.select(F.xxhash64(ids.columns[0]).alias("key")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["id", "text"]).filter(pa.array(known.may_have(batch.column("key").to_numpy())))

    return stored(docs.select("id", "text", F.xxhash64("id").alias("key")).mapInArrow(keep, docs.select("id", "text").schema))


def whole_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Input of ``rarest``: every shingle of the documents."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=SLICE)):
            words = Words(batch.column("text"), LOWER)
            values, rows = row_shingles(words, words.hashes(), size)
            n = np.diff(rows)
            row = np.repeat(np.arange(len(batch)), n)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), pa.array(n[row]), pa.array(values.view(np.int64))], ["id", "n", "value"])

    found = docs.mapInArrow(read, f"id {dict(docs.dtypes)['id']}, n long, value long")
    return found.select("id", "n", F.ceil(percent * F.col("n") / 100).alias("overlap"), "value")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    docs = among(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    texts = (pairs.join(docs.withColumnsRenamed({"id": "a", "text": "left"}), "a")
             .join(docs.withColumnsRenamed({"id": "b", "text": "right"}), "b").select("a", "b", "left", "right"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for some in slices(whole, "left", SLICE) for part in slices(some, "right", SLICE)):
            sides = []
            for column in ("left", "right"):
                words = Words(batch.column(column), LOWER)
                values, rows = row_shingles(words, words.hashes(), size)
                sides.append((np.repeat(np.arange(len(batch)), np.diff(rows)), values))
            row, values = (np.concatenate(x) for x in zip(*sides, strict=True))
            order = np.lexsort((values, row))
            row, values = row[order], values[order]
            common = np.bincount(row[1:][(row[1:] == row[:-1]) & (values[1:] == values[:-1])], minlength=len(batch))
            union = np.bincount(row, minlength=len(batch)) - common
            yield batch.select(["a", "b"]).filter(pa.array((100 * common >= percent * union) & (union > 0)))

    return texts.mapInArrow(confirm, pairs.schema)


def linked(lists: DataFrame, docs: DataFrame, size: int, percent: int, likely: Callable[[DataFrame], DataFrame], short: int = 16) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable over links) of all documents with links.

    ``lists`` (``value``, ``id``, ``n``, ``weight``) must bring any two similar documents together, ``docs`` has their ``id`` and ``text``,
    and ``likely`` drops most pairs (``a``, ``b``) that can't be similar. Lists with up to ``short`` members give pairs directly, which
    takes less than making new lists of them and finds the same links.
    """
    def compare(pairs: DataFrame) -> DataFrame:
        return stored(confirmed(stored(likely(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())), docs, size, percent))

    def mixed(lists: DataFrame, found: DataFrame) -> DataFrame:
        """Rows of the lists whose members are in several components, with their number and the component of the most central one (``main``)."""
        own = lists.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        kinds = own.groupBy("value").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.max_by("component", "weight").alias("main"),
                                          F.count(F.lit(1)).alias("members"))
        return stored(own.join(kinds.where("first < last").select("value", "main", "members"), "value"))

    def across(lists: DataFrame, fits: str) -> DataFrame:
        """Pairs in one list but different components that fit in size. One of both is always outside the list's main component."""
        sides = [lists.select("value", "main", *[F.col(x).alias(f"{x}_{side}") for x in ("id", "n", "component", *(["reach"] if "reach" in lists.columns else []))]) for side in "ab"]
        pairs = sides[0].where("component_a != main").join(sides[1].drop("main"), "value").where("component_a != component_b").where(fits)
        return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))

    def stars(lists: DataFrame) -> DataFrame:
        hubs = lists.groupBy("value").agg(F.min("id").alias("first"), F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("centre"))
        hubs = hubs.select("value", F.explode(F.array("first", -F.col("centre.id"))).alias("b"))
        return lists.select("value", F.col("id").alias("a")).join(hubs, "value").where("a != b").select("a", "b")

    links = compare(stars(lists))
    found = stored(components(links))
    left = mixed(lists, found)
    brief = across(left.where(F.col("members") <= short), f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    apart = left.where(F.col("members") > short).select("id").distinct()
    whole = rarest(whole_sets(among(docs, apart).join(apart, "id", "left_semi"), size, percent))
    whole = whole.withColumn("reach", F.floor((100 + percent) * F.col("left") / percent) - F.col("n")).drop("left")
    whole = stored(whole)
    sizes = whole.groupBy("value").agg(F.min("n").alias("least"))
    whole = mixed(whole.join(sizes, "value").where("reach >= least"), found)
    rest = brief.unionAll(across(whole, "n_a <= reach_b AND n_b <= reach_a"))
    return stored(components(links.unionAll(compare(rest))))
