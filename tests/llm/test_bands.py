"""Near duplicates meet in bands, and other documents don't, however common their phrases are."""

import random

import numpy as np
from pyspark.sql import functions as F

from telemetry_frames.llm import near_dedup


def test_documents_with_common_phrases_only_do_not_meet(spark):
    draw = random.Random(5)
    # Made up for the test: 400 texts over 40 words, so every pair of words is in many of them; the last ones are near copies.
    texts = [" ".join(f"w{draw.randrange(40)}" for _ in range(200)) for _ in range(400)]
    texts += [t + " edited" for t in texts[:10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = near_dedup.sketches(docs, 2, 48, 80).select("id", F.explode("bands").alias("value"))
    lists = found.groupBy("value").agg(F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    pairs = {tuple(sorted(r.ids)) for r in lists.collect()}
    assert {(i, 400 + i) for i in range(10)} <= pairs
    assert len(pairs) < 40


def test_sets_at_the_limit_agree_in_a_band():
    draw = np.random.default_rng(3)
    shape = near_dedup.band_shape(80)
    missed = 0
    for _ in range(2000):
        # 80 of 100 values in common.
        values = draw.integers(0, 2**63, 100).astype(np.uint64)
        both = np.concatenate([np.sort(values[:90]), np.sort(np.concatenate([values[:80], values[90:]]))])
        one, other = near_dedup.bands(both, np.array([0, 90, 180]), shape)
        missed += not (one == other).any()
    assert missed <= 1
