"""Links by parity sketches against comparing all pairs; all texts are made up for the test."""

import random

import numpy as np

from telemetry_frames.llm.parity_join import block_keys, differing_bits, parity_bits, similar_documents


def hashes(draw, n):
    return np.array(sorted(draw.getrandbits(64) for _ in range(n)), np.uint64)


def test_similar_sets_always_share_a_listed_block():
    draw = random.Random(1)
    for _ in range(400):
        base = hashes(draw, draw.choice([1, 2, 9, 12, 16, 17, 60, 127, 130, 500, 1030]))
        # The most edits that leave the sets 85 % alike, all removed, all added, or both.
        n = len(base)
        gone = draw.choice([0, 15 * n // 200, 15 * n // 100])
        other = np.sort(np.concatenate([base[gone:], hashes(draw, max(0, int((n - gone) / .85 - n)))]))
        common = len(np.intersect1d(base, other))
        assert 100 * common >= 85 * (n + len(other) - common)
        rows, keys = block_keys(np.concatenate([base, other]), np.array([0, n, n + len(other)]), 85)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_bits_never_differ_more_than_the_sets():
    draw = random.Random(2)
    for _ in range(200):
        a = hashes(draw, draw.randrange(1, 400))
        b = np.concatenate([a[draw.randrange(len(a)):], hashes(draw, draw.randrange(400))])
        if len(b):
            assert differing_bits(parity_bits(a), parity_bits(b)) <= len(np.setxor1d(a, b))
    assert differing_bits(parity_bits(hashes(draw, 300)), parity_bits(hashes(draw, 300))) > 100


def test_documents_are_linked_as_by_comparing_all_pairs(spark):
    draw = random.Random(3)
    texts = [None, "", " \t", "one", "ONE", "one two", "one two three four", "One two three four", "one two three four five"]
    for length in (30, 120, 400):
        base = [f"w{draw.randrange(5000)}" for _ in range(length)]
        for _ in range(25):
            copy = list(base)
            for at in draw.sample(range(length), draw.randrange(1 + length // 30)):
                copy[at] = draw.choice([f"new{draw.randrange(9)}", "w1 w2", ""])
            texts.append(" ".join(copy[:draw.choice([length, length - length // 12])]))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + 4]) for i in range(len(own) - 3)} or ({tuple(own)} if own else set()))
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 4, 85).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert 20 < len(set(component)) < len(texts) - 20


def test_no_documents_have_no_links(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
