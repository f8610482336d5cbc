"""Packed token-id sequences as binary rows, ready for a training reader.

Documents longer than a sequence are cut without loss. Pieces are packed by
best-fit-decreasing: longest first, each into the sequence with the least free
space that still takes it, found by descending a segment tree over free space.
Every output row is one line of the id matrix, with the segments' cumulative
lengths and the places where positions start again from 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from telemetry_frames.llm import tokens


class FreeSpace:
    """Open sequences by free space: a segment tree over 0..capacity whose nodes count the sequences below them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, free: int, sequence: int) -> None:
        self.sequences[free].append(sequence)
        self._change(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free space, sequence) of the tightest fit, or None."""
        node = length + self.leaves
        while not self.count[node]:
            # Up until a right neighbour exists, which holds the next larger free spaces.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.sequences[free].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence, in packing order."""
    space, packed = FreeSpace(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, sequence = space.take(lengths[i]) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(i)
        if free > lengths[i]:
            space.add(free - lengths[i], sequence)
    return packed


def packed_sequences(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2, pad_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", block_tokens: int = 1 << 24) -> DataFrame:
    """One row per sequence of exactly ``length`` ids.

    - ``input_ids``: little-endian ids, ``id_bytes`` bytes each, padded with ``pad_id``
    - ``cu_seqlens``: 0 and the end of every segment; the last entry is where padding starts
    - ``position_resets``: offsets at which positions start from 0 again (each segment, then the padding)
    - ``segments``: document, piece number and first id of every segment, in order

    Null texts count as empty; an empty text is one segment that holds only ``end_id``. Each task packs
    its documents in blocks of about ``block_tokens`` ids, which bounds its memory.
    """
    kind = dict(docs.dtypes)[id_col]

    def write(block: list, first: int) -> pd.DataFrame:
        ids_of = [ids for *_, ids in block]
        rows = []
        for n, members in enumerate(best_fit_decreasing([len(ids) for ids in ids_of], length)):
            ends = np.cumsum([0, *(len(ids_of[i]) for i in members)])
            row = np.full(length, pad_id, ids_of[0].dtype)
            row[:ends[-1]] = np.concatenate([ids_of[i] for i in members])
            rows.append((first + n, row.tobytes(), row.itemsize, ends.tolist(), [x for x in ends.tolist() if x < length],
                         [{"id": block[i][0], "piece": block[i][1], "start": block[i][2]} for i in members]))
        return pd.DataFrame(rows, columns=["sequence_id", "input_ids", "id_bytes", "cu_seqlens", "position_resets", "segments"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, block, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = tokens.encode(tokenizer_file, text, end_id)
                block += [(doc, piece, start, ids[start:start + n]) for piece, (start, n) in enumerate(tokens.cuts(len(ids), length))]
                held += len(ids)
                if held >= block_tokens:
                    yield (table := write(block, made))
                    made, block, held = made + len(table), [], 0
        if block:
            yield write(block, made)

    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInPandas(
        run, "sequence_id long, input_ids binary, id_bytes int, cu_seqlens array<int>, position_resets array<int>, "
             f"segments array<struct<id: {kind}, piece: int, start: long>>")


def unpack(sequences: DataFrame) -> DataFrame:
    """The pieces' ids again, one row per segment: document id, piece, start and ids as little-endian bytes."""
    return sequences.selectExpr("input_ids", "id_bytes", "cu_seqlens", "posexplode(segments) AS (at, segment)").selectExpr(
        "segment.*", "substring(input_ids, cu_seqlens[at] * id_bytes + 1, (cu_seqlens[at + 1] - cu_seqlens[at]) * id_bytes) AS ids")
