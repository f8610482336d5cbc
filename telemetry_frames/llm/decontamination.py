"""Finding benchmark items in documents, also with edits, by an embedding of edit distance into Hamming distance.

Words are the symbols. A window of a document, as long as an item, is embedded
by a random walk: each step writes out the current word, and a random bit of
step and word says whether to move on. Sequences a few edits apart soon
walk in step again and then write out the same words. Locality-sensitive hashing reads a few random places of the
walk; with enough repetitions, a window close to an item agrees with it
in at least one of them. The exact edit distance decides.

Only windows with a run of words of the item in its place are embedded. That
loses nothing: an item cut into more runs than edits are allowed keeps one of
them whole.

The longer two sequences are, the longer their walks stay out of step after an edit. Long items are
therefore searched in pieces, and a document that holds one of the pieces holds part of the item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.llm.store import stored
from telemetry_frames.llm.words import BLANKS, LOWER, Words, mix, shingles, slices

#: Bytes that part words here: blanks and ASCII punctuation, so that neither hides an item.
BREAKS = BLANKS + bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Characters of scripts that put no blanks between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Items with fewer words are only found in documents that consist of nothing else.
WHOLE_ONLY = 3
_WINDOWS = 1 << 14
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def walk_keys(words: np.ndarray, sampled: np.ndarray) -> np.ndarray:
    """Hash of the words that each sequence (row of ``words``) writes out at sampled steps of its walks.

    ``sampled`` has a row for each repetition, which is a walk of its own, and says which steps count. Past its end a sequence writes 0.
    """
    n = words.shape[1]
    padded = np.concatenate([words, np.zeros((len(words), 1), np.uint64)], 1)
    at, keys = np.zeros((len(sampled), len(words)), np.int64), np.zeros((len(sampled), len(words)), np.uint64)
    row, walks = np.arange(len(words)), np.arange(1, len(sampled) + 1, dtype=np.uint64)[:, None] * _PRIME
    for step in range(sampled.shape[1]):
        word, counts = padded[row, at], sampled[:, step]
        keys[counts] = mix(keys[counts] * _PRIME + word[counts])
        at += (mix((word ^ np.uint64(step)) + walks) & np.uint64(1)).astype(np.int64)
        np.minimum(at, n, out=at)
    return keys.T


def edit_distances(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Smallest number of inserted, deleted and replaced words between ``item`` and every row of ``windows``."""
    column = np.arange(windows.shape[1] + 1)
    row = np.tile(column, (len(windows), 1))
    for i, word in enumerate(item, 1):
        row[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != word))
        row[:, 0] = i
        row = np.minimum.accumulate(row - column, 1) + column  # insertions
    return row[:, -1]


@dataclass
class Items:
    """Pieces of benchmark items ready for search: the item's number, the piece's words, and how many edits are allowed."""

    numbers: list[int]
    words: list[np.ndarray]
    edits: list[int]
    repeats: int
    places: int
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self):
        found = defaultdict(list)
        for i, (words, edits) in enumerate(zip(self.words, self.edits, strict=True)):
            run = len(words) // (edits + 1)
            found[min(run, 4)] += [(value, i, at) for at, value in enumerate(shingles(words, min(run, 4)))]
        for run, rows in found.items():
            value, item, at = (np.array(x) for x in zip(*rows, strict=True))
            order = np.argsort(value.astype(np.uint64), kind="stable")
            self.runs[run] = value.astype(np.uint64)[order], item[order], at[order]

    def agree(self, item: int, windows: np.ndarray) -> np.ndarray:
        """Whether each window has a key in common with the item, in any repetition."""
        # A walk takes two steps a word on average.
        steps, draw = 2 * windows.shape[1], np.random.default_rng(windows.shape[1])
        sampled = draw.random((self.repeats, steps)).argsort(1) < self.places
        keys = walk_keys(np.concatenate([self.words[item][None], windows]), sampled)
        return (keys[1:] == keys[0]).any(1)


def _matches(items: Items, words: np.ndarray, rows: np.ndarray) -> set[tuple[int, int]]:
    """(row, item number) of every item found in a row's words, whose first places are in ``rows``."""
    spots = []
    for run, (values, piece, at) in items.runs.items():
        here = shingles(words, run)
        first, last = np.searchsorted(values, here), np.searchsorted(values, here, "right")
        hit = np.flatnonzero(last > first)
        times = (last - first)[hit]
        which = np.repeat(first[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        spots.append(np.stack([piece[which], np.repeat(hit, times) - at[which], np.repeat(hit, times)], 1))
    spots = np.concatenate(spots) if spots else np.empty((0, 3), np.int64)
    spots = spots[np.argsort(spots[:, 0], kind="stable")]
    row = np.searchsorted(rows, spots[:, 2], "right") - 1
    pieces, first = np.unique(spots[:, 0], return_index=True)
    found: set[tuple[int, int]] = set()
    for i, mine in zip(pieces, map(slice, first, [*first[1:], len(spots)]), strict=True):
        n, edits = len(items.words[i]), items.edits[i]
        # Insertions and deletions before the run shift the window's start.
        start = (spots[mine, 1][:, None] + np.arange(-edits, edits + 1)).ravel()
        own = np.repeat(row[mine], 2 * edits + 1)
        start, own = np.unique(np.stack([np.clip(start, rows[own], np.maximum(rows[own + 1] - n, rows[own])), own]), axis=1)
        if n < WHOLE_ONLY:
            alone = rows[own + 1] - rows[own] == n
            start, own = start[alone], own[alone]
        for at in range(0, len(start), _WINDOWS):
            place, held = start[at:at + _WINDOWS, None] + np.arange(n), own[at:at + _WINDOWS]
            windows = np.where(place < rows[held + 1][:, None], words[np.minimum(place, len(words) - 1)], 0)
            agree = items.agree(i, windows)
            near = edit_distances(items.words[i], windows[agree]) <= edits
            found |= {(r, items.numbers[i]) for r in held[agree][near].tolist()}
    return found


@dataclass
class Benchmark:
    """A benchmark's items as a stored table (``number``, ``item``, ``text``, ``block``) and how they are searched."""

    items: DataFrame
    blocks: int
    edit_percent: int
    min_words: int
    longest: int
    repeats: int
    places: int

    def block(self, which: int) -> Items:
        """The items of one block, cut into pieces."""
        rows = self.items.where(F.col("block") == which).select("number", "text").orderBy("number").collect()
        words = Words(pa.array([r.text for r in rows], pa.string()), LOWER, BREAKS)
        hashes = words.hashes()
        pieces = [(r.number, piece) for i, r in enumerate(rows) if (n := words.rows[i + 1] - words.rows[i])
                  for piece in np.array_split(hashes[words.rows[i]:words.rows[i + 1]], -(-n // self.longest))]
        edits = [max(1, self.edit_percent * len(w) // 100) if len(w) >= self.min_words else 0 for _, w in pieces]
        return Items([number for number, _ in pieces], [w for _, w in pieces], edits, self.repeats, self.places)


def _spaced(text: Column) -> Column:
    # Plain ASCII has as many bytes as characters, and none of these.
    return F.when(F.octet_length(text) == F.char_length(text), text).otherwise(F.regexp_replace(text, UNSPACED, " $0 "))


def prepare(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", edit_percent: int = 20, min_words: int = 8, longest: int = 64,
            recall: float = 0.99, agreement: float = 0.4, places: int = 2, block_bytes: int = 16 << 20) -> Benchmark:
    """Items of a benchmark of any size, dealt to blocks of about ``block_bytes`` of text that are searched one after the other.

    A document's window holds an item if they differ by at most ``edit_percent`` of its words. Windows are as long as
    the item, so a word too many or too few inside costs another edit at the end. Items of more than ``longest`` words are
    cut into equal pieces, each searched like an item. Items with fewer than ``min_words`` words must be there word for
    word; one or two words say nothing about a leak unless they are the document's whole text. Null texts and texts without words are
    held by no document. The number of repetitions follows from the ``recall`` wanted for windows whose walk agrees with
    the item's in a share ``agreement`` of its steps.
    """
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - agreement**places))
    rows = benchmark.select(F.col(item_col).alias("item"), _spaced(F.col(text_col)).alias("text")).where(F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    items = stored(rows.withColumns({"number": F.monotonically_increasing_id(), "block": F.pmod(F.xxhash64("text"), F.lit(max(1, blocks)))}))
    return Benchmark(items, blocks, edit_percent, min_words, longest, repeats, places)


def contaminated(docs: DataFrame, benchmark: Benchmark, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, the ``carry`` columns, ``item_ids`` found in it (sorted, a null id last, perhaps none) and ``contaminated``.

    Null and empty texts hold no item. What is found is kept per text, so rows with null or repeated ids do not mix.
    """
    def searching(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole, limit=16 << 20)):
                words = Words(batch.column("text"), LOWER, BREAKS)
                found = sorted(_matches(items, words.hashes(), words.rows))
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array([r for r, _ in found], pa.int64())),
                                                  pa.array([number for _, number in found], pa.int64())], ["key", "number"])
        return search

    key = F.sha2(F.col(text_col).cast("binary"), 256).alias("key")
    texts = docs.where(F.col(text_col) != "").select(key, _spaced(F.col(text_col)).alias("text"))
    rows = docs.select(F.struct(id_col, *carry).alias("carried"), key)
    none = F.array().cast(f"array<{benchmark.items.schema['item'].dataType.simpleString()}>")
    hits = [stored(texts.mapInArrow(searching(benchmark.block(i)), "key string, number long").distinct()) for i in range(benchmark.blocks)]
    if not hits:
        return rows.select("carried.*", none.alias("item_ids"), F.lit(False).alias("contaminated"))
    items = F.sort_array(F.collect_set(F.struct(F.col("item").isNull().alias("last"), "item")))
    # Stored, so that its size is known when the join is planned.
    found = stored(reduce(DataFrame.unionAll, hits).join(benchmark.items.select("number", "item"), "number")
                   .groupBy("key").agg(F.transform(items, lambda x: x["item"]).alias("item_ids")))
    return (rows.join(found, "key", "left")
            .select("carried.*", F.coalesce("item_ids", none).alias("item_ids"), F.col("item_ids").isNotNull().alias("contaminated")))
