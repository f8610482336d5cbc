import functools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetry_frames.llm import packing, token_output, tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300).collect()
    # Made up for the test: a null, an empty text, white space, a special token's name, and one very long text.
    odd = [(-1, None), (-2, ""), (-3, " \n\t  x y "), (-4, "<|endoftext|> it's 12² \U0001f642"), (-5, "abc def, ghi! " * 20_000)]
    return [(r.doc_id, r.text) for r in rows] + odd


@functools.cache
def plain_tokenizer(path):
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    return loaded


def expected(vocabulary, text):
    return [*plain_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 2]


def test_ids_are_those_of_the_tokenizer(vocabulary, texts):
    assert tokens._merger(vocabulary)
    for _, text in texts:
        assert tokens.encode(vocabulary, text, 2).tolist() == expected(vocabulary, text)


def test_other_vocabularies_are_encoded_as_they_are():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert tokens._merger(path) is None
    assert tokens.encode(path, "Some words", 2).tolist() == expected(path, "Some words")


def test_every_document_is_packed_whole_and_without_gaps(spark, vocabulary, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumnRenamed("text", "body")
    rows = packing.pack_documents(docs, vocabulary, text_col="body").collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == dict(texts).keys()
    for doc, text in texts:
        ids = np.array(expected(vocabulary, text), "<u4")
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 1024 for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for members in by_sequence.values():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == [0, *np.cumsum([r.length for r in members])[:-1]]
        assert sum(r.length for r in members) <= 1024
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 1024 + 1


def test_the_fullest_sequence_closes_first():
    # Open with 5, 3 and 1 free places; a fourth of 8 needs the one with 1 to close, so a later 1 goes to the one with 3.
    placed = list(packing.best_fit([5, 7, 9, 8, 1], 10, 3))
    assert placed == [(0, 0), (1, 0), (2, 0), (3, 0), (3, 8)]


def test_sequences_unpack_to_the_same_ids(spark, vocabulary, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sequences = token_output.packed_sequences(docs, vocabulary, block_tokens=50_000)
    for r in sequences.collect():
        assert len(r.input_ids) == 1024 * r.id_bytes and r.cu_seqlens[0] == 0 and r.position_resets == [x for x in r.cu_seqlens if x < 1024]
    found = {}
    for r in token_output.unpack(sequences).collect():
        found.setdefault(r.id, {})[r.start] = np.frombuffer(r.ids, "<u2").tolist()
    assert {doc: [i for start in sorted(parts) for i in parts[start]] for doc, parts in found.items()} == {
        doc: expected(vocabulary, text) for doc, text in texts}


def test_best_fit_decreasing_takes_the_tightest_fit():
    assert token_output.best_fit_decreasing([4, 6, 3, 7, 1], 10) == [[3, 2], [1, 0], [4]]


def test_an_empty_table_packs_to_nothing(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, vocabulary).count() == 0
    assert token_output.packed_sequences(docs, vocabulary).count() == 0
