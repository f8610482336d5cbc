"""Mined phrases against counting every run of words in plain Python; all texts are made up for the test."""

import random
import re
from collections import Counter

from telemetry_frames.llm import collocations as module
from telemetry_frames.llm.collocations import collocations


def plain(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            score, _, l, r = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            longer = [b for p, b in f.items() if len(p) > len(phrase) and b >= least and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if not any(100 * b >= 80 * a for b in longer):
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


def texts():
    draw = random.Random(1)
    fixed = ["New York", "as  well\tas", "a b c d", "a b c", "é ü", "x x x x x", "\U0001F600 z", "～ z"]
    return [("".join(draw.choice([*fixed, *"abcdefgh", "rare%d" % draw.randrange(999)]) + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n", "  "])
                     for _ in range(draw.randrange(90))), draw.choice(["en", "de", "", None])) for _ in range(150)] + [(None, "en"), ("", "fr"), (" . ", "fr")]


def test_phrases_equal_those_counted_one_by_one(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    for top in (12, 2000):
        assert sorted(map(tuple, collocations(docs, least=10, top=top).collect())) == sorted(plain(rows, 10, top))


def test_phrases_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    class Coarse(module.Runs):
        def of(self, size):
            starts, found = super().of(size)
            return starts, found >> module.np.uint64(59) << module.np.uint64(59)

    monkeypatch.setattr(module, "Runs", Coarse)
    rows = texts()
    found = collocations(spark.createDataFrame(rows, "text string, lang string"), least=10)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 10, 2000))


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
