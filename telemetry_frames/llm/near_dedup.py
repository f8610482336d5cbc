"""Near-duplicate documents by MinHash bands and bottom-k sketches of their word shingles.

A MinHash is a set's smallest value under one of many hash functions; two sets agree in it as often as they are similar. A band
is a few of them together, so any two similar documents agree in one of their bands, while others hardly ever do, however many
documents use the same phrases. Documents with a band in common meet in an inverted list. Pairs from the lists are filtered by
the similarity that their joint sketch (the ``k`` smallest hashes of both) estimates, and the rest is decided on the full shingle sets.

Documents with equal shingle sets count as one, and groups of thousands of copies never expand into all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.links import SLICE, linked, rarest
from telemetry_frames.llm.store import stored
from telemetry_frames.llm.words import LOWER, Words, mix, row_shingles, slices

#: Standard deviations between the similarity asked for and the smallest overlap or estimate let through.
MARGIN = 4.5

#: Largest share of pairs with just the similarity asked for that agree in no band.
MISSED = 1e-5


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands, and of MinHashes in each, for a similarity of ``percent`` / 100."""
    share = min(percent, 99) / 100
    width = max(1, min(5, int(math.log(0.3) / math.log(share))))
    return math.ceil(math.log(MISSED) / math.log(1 - share**width)), width


def bands(values: np.ndarray, rows: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """One hash for each row and band, from every row's shingles (``values`` from ``rows[i]`` to ``rows[i + 1]``); rows mustn't be empty."""
    count, width = shape
    # Odd factors reorder the values, which are hashes already, one to one. Half of their bits tell shingles apart well enough.
    values = (values >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(1, count * width + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    out = np.empty((len(rows) - 1, count), np.uint64)
    for band in range(count):
        found = np.full(len(out), band, np.uint64)
        for factor in factors[band * width:(band + 1) * width]:
            found = mix(found * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(values * factor, rows[:-1]))
        out[:, band] = found
    return out


def sketches(docs: DataFrame, size: int, k: int, percent: int) -> DataFrame:
    """``id``, number of distinct shingles ``n``, two checksums of the whole set, its ``k`` smallest hashes and its ``bands``."""
    shape = band_shape(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=SLICE)):
            words = Words(batch.column("text"), LOWER)
            values, rows = row_shingles(words, words.hashes(), size)
            n = np.diff(rows)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(seed)))]) for seed in (1, 2)]
            kept = np.minimum(n, k)
            ends = np.cumsum(kept)
            place = np.arange(ends[-1]) + np.repeat(rows[:-1] - (ends - kept), kept)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                             pa.array((values[place] >> np.uint64(1)).astype(np.int64)))
            filled = n > 0
            found = bands(values, np.append(rows[:-1][filled], len(values)), shape) if filled.any() else np.empty(0, np.uint64)
            places = np.concatenate([[0], np.cumsum(filled * shape[0])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), *(pa.array((s[rows[1:]] - s[rows[:-1]]).view(np.int64)) for s in sums), lists,
                 pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(found.ravel().view(np.int64)))],
                ["id", "n", "sum1", "sum2", "sketch", "bands"])

    return docs.mapInArrow(sketch, f"id {dict(docs.dtypes)['id']}, n long, sum1 long, sum2 long, sketch array<long>, bands array<long>")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int, k: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are similar enough by the estimate of their joint sketch."""
    side = sets.select("id", "sketch")
    known = (pairs.join(side.withColumnsRenamed({"id": "a", "sketch": "left"}), "a")
             .join(side.withColumnsRenamed({"id": "b", "sketch": "right"}), "b"))
    joint = F.slice(F.array_sort(F.array_union("left", "right")), 1, k)
    both = F.size(F.array_intersect(F.array_intersect("left", "right"), "joint"))
    share = percent / 100
    likely = both >= F.size("joint") * share - MARGIN * F.sqrt(F.size("joint") * share * (1 - share))
    return known.withColumn("joint", joint).where(likely).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    k: int = 48) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``size``-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id reachable over links, and that document is
    kept. With fewer words the whole text is one shingle. Null texts and texts without words
    are linked with nothing and kept. Ids must be unique; repeated rows are one document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    every = stored(sketches(docs, size, k, percent))
    same = ["n", "sum1", "sum2"]
    sets = stored(every.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")))
    # One band in common is enough, so all of them have lists.
    lists = stored(rarest(sets.select("id", "n", F.lit(1).alias("overlap"), F.explode("bands").alias("value"))))
    found = linked(lists, docs, size, percent, lambda pairs: _likely(pairs, sets, percent, k))

    firsts = sets.select(*same, "id").join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    result = every.select("id", *same).join(firsts, same, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component is kept, with all their columns."""
    kept = near_duplicates(docs, size, percent, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
