"""Linking documents with similar sets of word shingles by parity sketches.

A parity sketch adds up a set's hashes by XOR, so shingles that two sets share cancel out. One sketch has a bit for every
hash position: the number of bits in which two of them differ is never more than the number of shingles in only one of the sets.
The other deals the set's hashes to blocks and adds up whole hashes: a block is equal in both sets just if they differ in none of its shingles.

Similar sets differ in few shingles, d at most. Sketched with more than d blocks, they have blocks in common (the pigeonhole
principle), so lists of equal blocks bring them together. The number of blocks depends on a band of set sizes; sets
near its end also get the blocks of the next one. Blocks with many shingles come first, and only as many as are needed are listed.
Candidates are then filtered by the bits in which they differ, and the rest is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.keyset import key_set
from telemetry_frames.llm.links import linked
from telemetry_frames.llm.store import stored
from telemetry_frames.llm.words import LOWER, Words, mix, row_shingles, slices


def block_keys(values: np.ndarray, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of the blocks to list, for sets of sorted hashes given by each row's first place in ``values``.

    Of two sets at least ``percent`` % alike, (100 - percent) / (100 + percent) of both sizes together may differ.
    """
    n = np.diff(rows)
    # Bands end at powers of two. A set meets larger ones in the band of the largest that may be similar.
    band, larger = (np.ceil(np.log2(np.maximum(x, 1))).astype(np.int64) for x in (n, 100 * n // percent))
    row = np.concatenate([np.flatnonzero(n), np.flatnonzero(larger > band)])
    band = np.concatenate([band[n > 0], larger[larger > band]])
    most = 2 ** band
    differ = lambda size, other: (100 - percent) * (size + other) // (100 + percent)
    blocks = differ(most, most) * 3 // 2 + 1
    needed = np.minimum(differ(n[row], np.minimum(most, 100 * n[row] // percent)) + 1, blocks)

    size, first = n[row], np.cumsum(blocks) - blocks
    owner = np.repeat(np.arange(len(row)), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + rows[row][owner]
    # Hashes are sorted, and so are their blocks, which follow from the upper half.
    block = first[owner] + ((values[place] >> np.uint64(32)) * blocks[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    total = int(blocks.sum())
    count, parity = np.zeros(total, np.int64), np.zeros(total, np.uint64)
    count[block[starts]] = np.diff(np.append(starts, len(block)))
    if len(starts):
        parity[block[starts]] = np.bitwise_xor.reduceat(mix(values[place]), starts)
    owner = np.repeat(np.arange(len(row)), blocks)
    number = np.arange(total) - first[owner]
    key = mix(mix((number << 32 | band[owner] << 26 | np.minimum(count, (1 << 26) - 1)).astype(np.uint64)) + parity)
    order = np.lexsort((key, -count, owner))
    listed = order[np.arange(total) - first[owner] < needed[owner]]
    return row[owner[listed]], key[listed]


def parity_bits(values: np.ndarray) -> bytes:
    """One bit for each of 2^k positions, at least one position per hash: whether an odd number of hashes falls on it."""
    size = 1 << max(3, int(len(values) - 1).bit_length())
    odd = np.bincount((mix(values.copy()) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many positions two sketches differ; the longer one is folded to the length of the other."""
    if len(a) < len(b):
        a, b = b, a
    found, bits = int.from_bytes(a, "little"), 8 * len(a)
    while bits > 8 * len(b):
        bits //= 2
        found = found >> bits ^ found & (1 << bits) - 1
    return (found ^ int.from_bytes(b, "little")).bit_count()


def _sketched(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``id``, number of distinct shingles ``n``, two checksums of the whole set, its parity ``bits`` and the ``keys`` of its blocks."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = Words(batch.column("text"), LOWER)
            values, rows = row_shingles(words, words.hashes(), size)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(seed)))]) for seed in (1, 2)]
            row, keys = block_keys(values, rows, percent)
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(len(batch) + 1))
            bits = [parity_bits(values[a:b]) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(rows)), *(pa.array((s[rows[1:]] - s[rows[:-1]]).view(np.int64)) for s in sums), pa.array(bits, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order].view(np.int64)))], ["id", "n", "sum1", "sum2", "bits", "keys"])

    return docs.mapInArrow(sketch, f"id {dict(docs.dtypes)['id']}, n long, sum1 long, sum2 long, bits binary, keys array<long>")


def _lists(sets: DataFrame) -> DataFrame:
    """Input of ``linked``: the blocks that several sets have. A set weighs more the more of its blocks others have."""
    shared = key_set(stored(sets.select(F.explode("keys").alias("value")).groupBy("value").count().where("count > 1").select("value")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            known = shared.may_have(keys)
            row = row[known]
            weight = np.bincount(row, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(keys[known]), *(batch.column(x).take(pa.array(row)) for x in ("id", "n")), pa.array(weight[row])],
                                             ["value", "id", "n", "weight"])

    return sets.select("id", "n", "keys").mapInArrow(keep, f"value long, id {dict(sets.dtypes)['id']}, n long, weight long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``size``-word shingles (A-Z lower-cased) have a Jaccard similarity of at least
    ``percent`` / 100, which must be over a half; ``component_id`` is the smallest id reachable over links. With fewer words the
    whole text is one shingle. Null texts and texts without words are linked with nothing. Ids must be whole numbers and unique;
    rows with a null id are in no component but their own, which is null.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be over 50 and at most 100, not {percent}")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    every = stored(_sketched(docs, size, percent))
    same = ["n", "sum1", "sum2"]
    sets = stored(every.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("keys").alias("keys")))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = [differing_bits(a, b) for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True)]
            both = batch.column("n").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * np.array(differ, np.int64) <= (100 - percent) * both))

    def likely(pairs: DataFrame) -> DataFrame:
        sides = [sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(name)) for x, name in (("a", "left"), ("b", "right"))]
        known = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "left", "right", (F.col("n_a") + F.col("n_b")).alias("n"))
        return known.mapInArrow(close, pairs.schema)

    found = linked(stored(_lists(sets)), docs, size, percent, likely)
    firsts = sets.select(*same, "id").join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    result = every.select("id", *same).join(firsts, same, "left")
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
