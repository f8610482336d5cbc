"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: A place where every text may be cut without changing its tokens: a word ends and a blank starts the next one.
_WORD_END = re.compile(r"(?<=[a-z])(?= [a-z])")
_SLICE = 50_000


@functools.cache
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per process; special tokens' strings are ordinary text."""
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    return loaded


#: How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _merger(path: str) -> tiktoken.Encoding | None:
    """The same byte-level vocabulary for a faster encoder with equal ids, if its ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    split, vocab = stored["pre_tokenizer"] or {}, stored["model"].get("vocab")
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not stored["normalizer"]
    if not plain or stored["model"]["type"] != "BPE":
        return None
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in stored["model"]["merges"]]
    if merged != sorted(merged) or len(vocab) - len(merged) - 256 not in (0, 1):
        return None
    # Bytes that print stand for themselves, the others in order for the letters from U+0100 on.
    letters = sorted(ByteLevel.alphabet())
    own = [ord(x) for x in letters if ord(x) < 256]
    byte = dict(zip(letters, own + [b for b in range(256) if b not in own], strict=True))
    added = {x["content"] for x in stored["added_tokens"]}
    ranks = {bytes(byte[x] for x in token): i for token, i in vocab.items() if token not in added}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _ids(path: str, text: str) -> list[int]:
    merger = _merger(path)
    return merger.encode_ordinary(text) if merger else tokenizer(path).encode(text, add_special_tokens=False).ids


@functools.cache
def id_type(path: str) -> str:
    """Little-endian numpy type that holds every id of the vocabulary."""
    return "<u2" if tokenizer(path).get_vocab_size() <= 1 << 16 else "<u4"


def _slices(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > 2 * _SLICE:
        cut = _WORD_END.search(text, start + _SLICE)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(path: str, text: str | None, end_id: int) -> np.ndarray:
    """Ids of a whole text followed by ``end_id``; null is an empty text.

    Long texts are encoded slice by slice, which bounds memory and gives the same ids.
    """
    kind = id_type(path)
    ids = [np.array(_ids(path, part), kind) for part in _slices(text or "")]
    return np.concatenate([*ids, np.array([end_id], kind)])


def cuts(n: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids: all full but the first, which takes what is left over."""
    first = n % length or length
    return [(0, min(first, n)), *((start, length) for start in range(first, n, length))]
