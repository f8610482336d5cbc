"""Removing passages that already occur in an earlier document, with a compressed full-text index per shard.

A passage counts when a window of ``window`` consecutive words also starts in a document with a smaller id.
Equal windows have the same anchor, the smallest hash of the runs of five words in it, so
windows are dealt to shards by anchor and every shard holds all that may be equal. Anchors of
one document only are dropped before any text moves. Words travel as 32-bit hashes,
so a window is compared by 13 of them.

A line that many documents hold in different surroundings gives its anchor a passage for each of them. Such an anchor's
windows are passages of their own, dealt by a hash of the whole window, so no shard grows with the number of
documents that share a line.

Each shard indexes its passages as an FM-index: the Burrows-Wheeler transform of their words, stored as a wavelet tree of bits.
Passages stream through it by backward search, which follows each place's match to the left for as
long as the index has it. Places whose match reaches the threshold are reported with
the smallest document id in their interval.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.keyset import key_set
from telemetry_frames.llm.store import stored
from telemetry_frames.llm.words import BLANKS, Words, shingles, slices

_ANCHOR_WORDS = 5
#: Every byte as it is, but any blank as a space.
_ONE_BLANK = np.array([0x20 if b in BLANKS else b for b in range(256)], np.uint8)


class Bits:
    """A packed bit vector that counts the ones before any place, with one running count for every 64 bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits.astype(np.uint8), bitorder="little")
        self.blocks = np.append(packed, np.zeros(-len(packed) % 8 + 8, np.uint8)).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int32)]).astype(np.int32)

    def ones(self, places: np.ndarray) -> np.ndarray:
        block = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below).astype(np.int64)


class WaveletTree:
    """Rank queries on a sequence of symbols: one packed bit vector for each bit of the symbols, lowest first."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in range(max(1, int(size - 1).bit_length())):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, Bits(ones), len(symbols) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the occurrences of each symbol in [low, high) lie once all levels have sorted the sequence by symbol."""
        for bit, bits, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            a, b = bits.ones(low), bits.ones(high)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return low, high


class PassageIndex:
    """FM-index of passages (runs of word hashes, one after the other) with the document id of each."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, ids: np.ndarray, window: int):
        self.window, self.alphabet = window, np.unique(words)
        ends = np.cumsum(sizes)
        # Symbol 0 ends every passage; words are numbered from 1.
        text = np.insert(np.searchsorted(self.alphabet, words) + 1, ends, 0)
        owner = np.repeat(ids, sizes + 1)
        # Suffixes are sorted by their first ``window`` words or more: ranks of short runs are packed into one number and
        # ranked again until they cover that many. The text is cyclic.
        rank, length = text.astype(np.int64), 1
        while length <= window:
            base, count, packed = int(rank.max()) + 1, 1, rank
            while count * length <= window and base ** (count + 1) < 1 << 63:
                packed, count = packed * base + np.roll(rank, -count * length), count + 1
            length *= count
            if length <= window:
                rank = np.unique(packed, return_inverse=True)[1]
        suffixes = np.argsort(packed)
        self.owner = owner[suffixes]
        self.bits = WaveletTree(text[suffixes - 1], len(self.alphabet) + 1)
        self.size = len(text)

    def earliest(self, words: np.ndarray, starts: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Smallest document id that has the window at each of ``starts`` in ``words``; the largest integer where none has.

        When the words searched are the indexed ones, ``own`` holds the document id of each start. A match narrowed down to one
        place is then the window itself, and need not be followed further.
        """
        symbols = np.searchsorted(self.alphabet, words)
        known = np.append(self.alphabet, 0)[symbols] == words
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        out, alive = np.full(len(starts), np.iinfo(np.int64).max), np.arange(len(starts))
        for back in range(self.window)[::-1]:
            place = starts[alive] + back
            low[alive], high[alive] = self.bits.rank(symbols[place] + 1, low[alive], high[alive])
            high[alive] = np.where(known[place], high[alive], low[alive])
            matches = high[alive] - low[alive]
            if own is not None:
                alone = alive[matches == 1]
                out[alone] = own[alone]
            alive = alive[matches > (own is not None)]
        if len(alive):
            spans, back = np.unique(np.stack([low[alive], high[alive]], 1), axis=0, return_inverse=True)
            # Windows of one length have intervals that are equal or apart, so the minimum over each is a single pass.
            edges = np.append(spans.ravel(), self.size)
            least = np.minimum.reduceat(np.append(self.owner, np.iinfo(np.int64).max), edges)[:-1:2]
            out[alive] = least[back.ravel()]
        return out


def _anchors(hashes: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window that lies in one row, and its anchor."""
    runs = shingles(hashes, _ANCHOR_WORDS)
    span = window - _ANCHOR_WORDS + 1
    if len(runs) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least, done = runs, 1
    while done < span:
        step = min(done, span - done)
        least, done = np.minimum(least[:-step], least[step:]), done + step
    starts = np.arange(len(least))
    inside = starts + window <= rows[np.searchsorted(rows, starts, "right")] if len(rows) else starts < 0
    return starts[inside], least[inside].view(np.int64)


def _runs(rows: np.ndarray, starts: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of every run of neighbouring windows with the same row and anchor."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1) | (anchors[1:] != anchors[:-1])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(rows)))


def _without(words: Words, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    """Number of words of each row, how many windows at ``starts`` cover, and the others joined by blanks, with each row's ends in them."""
    n = len(words)
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1)
    gone = np.cumsum(change[:n]) > 0
    removed = np.diff(np.append(0, np.cumsum(gone))[words.rows])
    kept = np.flatnonzero(~gone)
    row = np.searchsorted(words.rows, kept, "right")
    # A word that another one follows in its row takes the blank after it along.
    begin, end = words.starts[kept], words.ends[kept] + np.append(row[1:] == row[:-1], False)[:len(kept)]
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[begin] += 1
    edges[end] -= 1
    data = _ONE_BLANK[words.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]]
    return np.diff(words.rows), removed, data.tobytes(), np.append(0, np.cumsum(end - begin))[np.searchsorted(kept, words.rows)]


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True,
                           shard_words: int = 1 << 20) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``kept_sha256``, and ``kept_text`` if asked for.

    Words are runs of anything but blanks and stay unchanged; those kept are joined by one blank. Null and empty texts have no words. Ids are whole numbers. They only say which
    document is earlier: rows with the same id are documents of their own, none earlier than the other, and
    rows with a null id count as later than all others.

    An index holds about ``shard_words`` words. Anchors that may have more than a sixteenth of that are dealt by window.
    """
    # Rows with the same id and text lose the same words, so these tell rows apart well enough.
    docs = docs.select(F.col(id_col).cast("long").alias("own_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("id", F.coalesce("own_id", F.lit(np.iinfo(np.int64).max))).withColumn("digest", F.xxhash64("own_id", "text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = Words(batch.column("text"))
            starts, found = _anchors(words.hashes(), words.rows, window)
            row = np.searchsorted(words.rows, starts, "right") - 1
            first, _ = _runs(row, starts, found)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row[first])), pa.array(found[first])], ["id", "anchor"])

    held = docs.select("id", "text").mapInArrow(anchors, "id long, anchor long").groupBy("anchor")
    shared = stored(held.agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("passages")).where("least < most").select("anchor", "passages"))
    wanted = key_set(shared.select("anchor"))
    # A passage has about as many words beyond its first window as that has.
    frequent = key_set(shared.where(F.col("passages") > shard_words // (32 * window)).select("anchor"), bits=22)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = Words(batch.column("text"))
            hashes = words.hashes()
            starts, found = _anchors(hashes, words.rows, window)
            keep = wanted.may_have(found)
            starts, found = starts[keep], found[keep]
            single = frequent.may_have(found)
            found[single] = shingles(hashes, window)[starts[single]].view(np.int64)
            row = np.searchsorted(words.rows, starts, "right") - 1
            # Neighbouring windows with the same anchor form one passage.
            first, size = _runs(row, starts, found)
            size = size + window - 1
            ends = np.cumsum(size)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[first] - (ends - size), size)
            row = row[first]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).take(pa.array(row)) for x in ("id", "digest")), pa.array(found[first]), pa.array(starts[first] - words.rows[row]),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array((hashes[place] >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
                ["id", "digest", "anchor", "start", "words"])

    found = docs.select("id", "digest", "text").mapInArrow(passages, "id long, digest long, anchor long, start long, words array<int>")
    found = stored(found.withColumn("passage", F.xxhash64("anchor", "words")))
    # A passage that many documents share is searched once, under the smallest id.
    distinct = stored(found.groupBy("anchor", "passage").agg(F.min("id").alias("id"), F.first("words").alias("words")))
    total = distinct.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table.column("words").chunk(0)
        words, sizes = lists.flatten().to_numpy().view(np.uint32), lists.value_lengths().to_numpy()
        index = PassageIndex(words, sizes, table.column("id").to_numpy(), window)
        begin = np.cumsum(sizes) - sizes
        windows = sizes - window + 1
        ends = np.cumsum(windows)
        starts = np.arange(ends[-1]) + np.repeat(begin - (ends - windows), windows)
        least = index.earliest(words, starts, np.repeat(table.column("id").to_numpy(), windows))
        least = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(least))
        for batch in pa.table([table.column("passage"), least], ["passage", "least"]).to_batches(10_000):
            yield batch

    earliest = stored(distinct.repartition(shards, "anchor").mapInArrow(search, "passage long, least array<long>"))
    repeated = (found.select("id", "digest", "start", "passage").join(earliest, "passage")
                .select("id", "digest", F.filter(F.transform("least", lambda x, i: F.when(x < F.col("id"), F.col("start") + i)), lambda x: x.isNotNull()).alias("starts"))
                .where(F.size("starts") > 0).groupBy("id", "digest").agg(F.flatten(F.collect_list("starts")).alias("starts")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words, lists = Words(batch.column("text")), batch.column("starts")
            first = np.repeat(words.rows[:-1], lists.value_lengths().fill_null(0).to_numpy())
            n, removed, data, ends = _without(words, lists.flatten().to_numpy() + first, window)
            kept = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("own_id"), pa.array(n), pa.array(removed), pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                 pa.array([x.decode() for x in kept] if with_text else [None] * len(kept), pa.string())],
                ["id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    done = docs.join(repeated, ["id", "digest"], "left").mapInArrow(rewrite, "id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    done = done.withColumnRenamed("id", id_col)
    return done if with_text else done.drop("kept_text")
