"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads windows of a text's bytes in both directions and gives every
position a probability for each language; a document's probabilities are the
means over all its positions. It is trained here, in numpy, by backpropagation
through time on a bounded sample of labelled documents of every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_frames.llm.words import slices

UNKNOWN = "und"
LETTER = r"\p{L}"
_LANES = 4096


def _gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear sigmoid."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(x - x.max(-1, keepdims=True), out=x)
    x /= x.sum(-1, keepdims=True)
    return x


class ByteGru:
    """Weights of both directions: ``table`` (what a byte adds to the gates), ``state`` (what the last state adds), ``out``."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {"out": np.zeros((2 * hidden + 1, len(languages)), np.float32)}
        for side in (0, 1):
            self.weights[f"table{side}"] = rng.normal(0, 0.5, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"state{side}"] = rng.normal(0, 0.3, (hidden, 3 * hidden)).astype(np.float32)

    def _read(self, data: np.ndarray, side: int, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after every position; ``data`` is (positions, lanes), read from its end for side 1."""
        n, table, state = self.hidden, self.weights[f"table{side}"], self.weights[f"state{side}"]
        h = np.zeros((data.shape[1], n), np.float32)
        states, steps = np.empty((*data.shape, n), np.float32), []
        for t in range(len(data))[::-1 if side else 1]:
            x = np.take(table, data[t], axis=0, mode="clip")
            gates = _gate(x[:, :2 * n] + h @ state[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(x[:, 2 * n:] + (r * h) @ state[:, 2 * n:])
            if keep:
                steps.append((t, h, gates, c))
            h = h + z * (c - h)
            states[t] = h
        return states, steps

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Of each language at every position, (positions, lanes, languages)."""
        n, out = self.hidden, self.weights["out"]
        forth, back = self._read(data, 0)[0], self._read(data, 1)[0]
        return _softmax(forth @ out[:n] + back @ out[n:2 * n] + out[-1])

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all positions, by backpropagation through time."""
        n, out = self.hidden, self.weights["out"]
        reads = [self._read(data, side, keep=True) for side in (0, 1)]
        seen = np.concatenate([reads[0][0], reads[1][0], np.ones((*data.shape, 1), np.float32)], -1)
        error = _softmax(seen @ out)
        error[:, np.arange(len(labels)), labels] -= 1
        error /= data.size
        found = {"out": np.einsum("tlh,tlc->hc", seen, error)}
        order = np.argsort(data, axis=None, kind="stable")
        present, first = np.unique(data.ravel()[order], return_index=True)
        for side, (_, steps) in enumerate(reads):
            state, later = self.weights[f"state{side}"], 0
            to_state, to_input = np.zeros_like(state), np.empty((*data.shape, 3 * n), np.float32)
            toward = error @ out[side * n:(side + 1) * n].T
            for t, before, gates, c in reversed(steps):
                z, r, dh = gates[:, :n], gates[:, n:], toward[t] + later
                dc = dh * z * (1 - c * c)
                through = dc @ state[:, 2 * n:].T
                dgates = np.concatenate([dh * (c - before), through * before], 1) * (0.25 * ((gates > 0) & (gates < 1)))
                later = dh * (1 - z) + through * r + dgates @ state[:, :2 * n].T
                to_state[:, :2 * n] += before.T @ dgates
                to_state[:, 2 * n:] += (r * before).T @ dc
                to_input[t, :, :2 * n], to_input[t, :, 2 * n:] = dgates, dc
            table = np.zeros((256, 3 * n), np.float32)
            table[present] = np.add.reduceat(to_input.reshape(-1, 3 * n)[order], first)
            found |= {f"state{side}": to_state, f"table{side}": table}
        return found


def train(texts: list[bytes], labels: list[str], window: int = 48, steps: int = 200, lanes: int = 256, rate: float = 0.02,
          hidden: int = 8, seed: int = 7) -> ByteGru:
    """Adam on random windows; every language is drawn equally often. Texts must not be empty."""
    languages = sorted(set(labels))
    net, rng = ByteGru(languages, hidden, seed), np.random.default_rng(seed)
    rows = [[np.frombuffer(t.ljust(window), np.uint8) for t, x in zip(texts, labels, strict=True) if x == lang] for lang in languages]
    mean = {k: np.zeros_like(w) for k, w in net.weights.items()}
    square = {k: np.zeros_like(w) for k, w in net.weights.items()}
    for step in range(1, steps + 1):
        drawn = rng.integers(len(languages), size=lanes)
        picked = [rows[x][rng.integers(len(rows[x]))] for x in drawn]
        data = np.stack([t[(at := rng.integers(len(t) - window + 1)):at + window] for t in picked], 1)
        for k, g in net.gradients(data, drawn).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.weights[k] -= rate * min(1, 2 - 2 * step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return net


def train_on(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_per_language: int = 1000, excerpt: int = 600, **options) -> ByteGru | None:
    """A network trained on excerpts of documents with a language, or None without any.

    Every language gives at most ``max_per_language`` excerpts, each of another text, so neither a rare language nor one
    with many copies of a text is lost. Which texts, and which part of each, follows from a hash of the text.
    """
    rows = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(LETTER))
            .select(F.xxhash64(text_col).alias("key"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    # Texts are chosen by their hashes alone; only the excerpts of those chosen move.
    chosen = (rows.select("lang", "key").distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
              .where(F.col("place") <= max_per_language).select("lang", "key"))
    start = F.pmod("key", F.greatest(F.length("text") - excerpt, F.lit(1))).cast("int") + 1
    found = (rows.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "key").agg(F.min(F.substring("text", start, F.lit(excerpt))).alias("text"))
             .orderBy("key", "lang").collect())
    return train([r.text.encode() for r in found], [r.lang for r in found], **options) if found else None


def _pooled(net: ByteGru, texts: pa.Array, window: int) -> np.ndarray:
    """Mean probabilities of every text over all its bytes; zeros for empty texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    size = np.diff(offsets)
    windows = -(-size // window)
    row = np.repeat(np.arange(len(texts)), windows)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)) * window
    total = np.zeros((len(texts), len(net.languages)))
    for at in range(0, len(row), _LANES):
        rows, place = row[at:at + _LANES], start[at:at + _LANES] + np.arange(window)[:, None]
        inside = place < offsets[rows + 1]
        found = net.probabilities(np.where(inside, data[np.minimum(place, len(data) - 1)], 32).astype(np.uint8))
        np.add.at(total, rows, (found * inside[..., None]).sum(0))
    return total / np.maximum(size, 1)[:, None]


def identify(docs: DataFrame, net: ByteGru | None, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (), window: int = 48) -> DataFrame:
    """One row per document: its id, the ``carry`` columns, ``lang_pred`` and ``score`` (the mean probability of that language).

    Null texts, texts without a letter, and all texts if there is no network get ``und`` and 0.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = _pooled(net, batch.column("text"), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried"), batch.column("lettered"), pa.array(np.array(net.languages, object)[found.argmax(1)], pa.string()), pa.array(found.max(1))],
                ["carried", "lettered", "lang_pred", "score"])

    rows = docs.select(F.struct(id_col, *carry).alias("carried"), F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False)).alias("lettered"), F.col(text_col).alias("text"))
    if net is None:
        return rows.select("carried.*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = f"carried {rows.schema['carried'].dataType.simpleString()}, lettered boolean, lang_pred string, score double"
    return rows.mapInArrow(label, schema).select("carried.*", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                                                 F.when(F.col("lettered"), F.least("score", F.lit(1.0))).otherwise(0.0).alias("score"))
