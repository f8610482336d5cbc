"""Phrases whose words stand together more often than their parts would suggest, mined with Rabin-Karp fingerprints.

Most runs of words occur once, so their text never leaves the task that reads it. Prefix polynomials over the words'
hashes give every run's fingerprint by one subtraction. The corpus is read three times:

1. fingerprints of single words and pairs are counted;
2. those of longer runs are, where all pairs in them may be frequent;
3. runs with a frequent fingerprint are looked up at one place where they occur, checked against it,
   and counted by their text, so that fingerprints shared by different phrases change nothing.

What the second and third reading look for is sent to tasks as a bitmap of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.llm.keyset import KeySet, key_set
from telemetry_frames.llm.store import stored
from telemetry_frames.llm.words import LOWER, Words, mix, slices

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 4 << 20


class Runs:
    """Fingerprints of all runs of words in a batch of texts that cross no end of a piece, apart for every ``part``."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = Words(batch.column("text"), LOWER, b" \t" + PIECE_ENDS)
        self.hashes = self.words.hashes()
        n = len(self.words)
        self.row = np.repeat(np.arange(len(batch)), np.diff(self.words.rows))
        ends = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(PIECE_ENDS, np.uint8))
        # Both numbers only grow, so two words have the same sum just if they are in the same row and piece.
        self.piece = np.searchsorted(np.flatnonzero(ends[self.words.data]), self.words.starts) + self.row
        powers = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers(_BASE)[:n])])
        self.back = powers(pow(_BASE, -1, 1 << 64))
        self.seeds = batch.column("seed").to_numpy().view(np.uint64)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``size`` words."""
        n = max(0, len(self.words) - size + 1)
        starts = np.flatnonzero(self.piece[:n] == self.piece[size - 1:size - 1 + n])
        found = (self.prefix[starts + size] - self.prefix[starts]) * self.back[starts]
        return starts, mix(mix(found + np.uint64(size)) + self.seeds[self.row[starts]])

    def text(self, start: int, size: int, data: bytes) -> str:
        return b" ".join(data[self.words.starts[start]:self.words.ends[start + size - 1]].split()).decode()


def _counted(docs: DataFrame, sizes: range, least: int, pairs: KeySet | None = None) -> DataFrame:
    """Fingerprints (``print``) of runs of these sizes that occur at least ``least`` times; given ``pairs``, of those with no other pairs in them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=_SLICE_BYTES)):
            runs = Runs(batch)
            if pairs:
                starts, found = runs.of(2)
                known = np.zeros(len(runs.words) + 1, bool)
                known[starts] = pairs.may_have(found)
            for size in sizes:
                starts, found = runs.of(size)
                if pairs:
                    found = found[np.logical_and.reduce([known[starts + i] for i in range(size - 1)])]
                found, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["print", "n"])

    return docs.mapInArrow(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print")


def _phrases(docs: DataFrame, longest: int, wanted: KeySet) -> DataFrame:
    """``part``, ``phrase``, its ``size`` in words and how often it occurs (``a``), for the wanted fingerprints; also each part's number of words, under a null phrase."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, limit=_SLICE_BYTES)):
            runs = Runs(batch)
            data = runs.words.data.tobytes()
            total = np.diff(runs.words.rows)
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.nulls(len(batch), pa.string()), pa.array(np.zeros(len(batch), np.int32)), pa.array(total)],
                                             ["part", "phrase", "size", "a"])
            for size in range(1, longest + 1):
                starts, found = runs.of(size)
                keep = wanted.may_have(found)
                starts, found = starts[keep], found[keep]
                _, first, back, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                first = starts[first]
                # A run that only shares its fingerprint with the first one is a phrase of its own.
                other = runs.seeds[runs.row[starts]] != runs.seeds[runs.row[first[back]]]
                for i in range(size):
                    other |= runs.hashes[starts + i] != runs.hashes[first[back] + i]
                times = np.append(times - np.bincount(back[other], minlength=len(first)), np.ones(other.sum(), np.int64))
                first = np.append(first, starts[other])
                texts = pa.array([runs.text(at, size, data) for at in first.tolist()], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("part").take(pa.array(runs.row[first])), texts, pa.array(np.full(len(first), size, np.int32)), pa.array(times)],
                                                 ["part", "phrase", "size", "a"])

    found = docs.mapInArrow(read, "part string, phrase string, size int, a long")
    return found.groupBy("part", "phrase", "size").agg(F.sum("a").alias("a"))


def _joined(words: Column | str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, inside: int = 80, top: int = 2000, text_col: str = "text", part_col: str = "lang",
                 unknown: str = "und") -> DataFrame:
    """The ``top`` phrases of every part (language): ``part_col``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A-Z are lower-cased, texts are split at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs. Phrases have 2 to ``longest``
    words and occur ``a`` times, ``least`` or more. Cut in two, ``l`` and ``r`` are the occurrences of both halves and the score is 2,000,000 * a / (l + r),
    rounded down; the cut with the lowest score counts, of equal ones the first. A phrase goes if a longer one that contains it occurs at least
    ``inside`` % as often. ``n`` is the part's number of words.

    Null texts have no words, and null parts are called ``unknown``. Every row counts, repeated ones too. Parts without such phrases give no rows.
    """
    docs = docs.select(F.coalesce(part_col, F.lit(unknown)).alias("part"), F.col(text_col).alias("text")).withColumn("seed", F.xxhash64("part"))
    short = stored(_counted(docs, range(1, 3), least))
    long = stored(_counted(docs, range(3, longest + 1), least, key_set(short)))
    found = stored(_phrases(docs, longest, key_set(short.unionAll(long))).where((F.col("a") >= least) | F.col("phrase").isNull()))
    phrases = found.where(F.col("phrase").isNotNull())
    totals = found.where(F.col("phrase").isNull()).select("part", F.col("a").alias("n"))

    split = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = split.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("part", "phrase", "a", "cut", _joined("words", F.lit(1), F.col("cut")).alias("left"),
                       _joined("words", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("part", F.col("phrase").alias(side), F.col("a").alias(count)), ["part", side])
    # Decimals, since the product may pass 64 bits.
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("part", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _joined("words", start, size))))
    around = split.where("size > 2").select("part", F.explode(spans).alias("phrase"), "a").groupBy("part", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["part", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    order = Window.partitionBy("part").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "part")
    return ranked.select(F.col("part").alias(part_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
