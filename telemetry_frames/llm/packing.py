"""Packing documents into training sequences with bounded-space online best-fit.

Pieces arrive one by one. A fixed number of sequences is open; a bitset has bit
``f`` set while an open sequence has ``f`` free places, so the tightest fit is the lowest set
bit at or above the piece's length. When a new sequence is needed and
none may be opened, the fullest closes first.

Tokenizing runs on the documents' own partitions. Only the pieces' lengths are
shuffled, into tasks of a fixed number of pieces, so the sequences left partly filled at the end of a
task stay a small share at any size.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from telemetry_frames.llm import tokens
from telemetry_frames.storage import materialize


def best_fit(lengths: Iterable[int], capacity: int, open_limit: int) -> Iterator[tuple[int, int]]:
    """(sequence number, offset) for each length, in order; lengths are from 1 to ``capacity``."""
    by_free: dict[int, list[int]] = defaultdict(list)
    free_set = made = opened = 0
    for length in lengths:
        fitting = free_set >> length
        if fitting or opened == open_limit:
            lowest = length + (fitting & -fitting).bit_length() - 1 if fitting else (free_set & -free_set).bit_length() - 1
            sequence = by_free[lowest].pop()
            if not by_free[lowest]:
                free_set &= ~(1 << lowest)
            opened -= 1
        if fitting:
            free = lowest
        else:
            sequence, free, made = made, capacity, made + 1
        yield sequence, capacity - free
        if free > length:
            by_free[free - length].append(sequence)
            free_set |= 1 << (free - length)
            opened += 1


def document_pieces(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document's pieces of at most ``length`` ids: place in the document and checksum, without the ids.

    Null texts count as empty; an empty text is one piece that holds only ``end_id``.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = tokens.encode(tokenizer_file, text, end_id).astype("<u4")
                rows += [(doc, piece, start, n, zlib.crc32(ids[start:start + n].tobytes()))
                         for piece, (start, n) in enumerate(tokens.cuts(len(ids), length))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)[id_col]
    found = (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
             .mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"))
    return found.withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 1024, open_limit: int = 2048, pieces_per_task: int = 250_000) -> DataFrame:
    """``pieces`` (anything with a ``length`` column of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Sequence ids are unique but not consecutive. Ties and repeated rows are packed like any other piece.
    """
    pieces = materialize(pieces)
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if rows:
            table = pd.concat(rows, ignore_index=True)
            lengths = table["length"].to_numpy()
            arrival = np.lexsort((-lengths, np.arange(len(lengths)) // open_limit))
            placed = np.empty((len(lengths), 2), "int64")
            placed[arrival] = list(best_fit(lengths[arrival].tolist(), capacity, open_limit))
            yield table.assign(sequence_id=placed[:, 0] + (TaskContext.get().partitionId() << 40), offset=placed[:, 1])

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*columns).repartition(tasks, *columns).sortWithinPartitions(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", open_limit: int = 2048) -> DataFrame:
    """Where every piece of every document lies: one row per piece with ``sequence_id`` and ``offset``."""
    return pack(document_pieces(docs, tokenizer_file, length, end_id, id_col, text_col), length, open_limit)
