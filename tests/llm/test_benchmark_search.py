"""Search for benchmark items against a plain edit distance; all texts are made up for the tests."""

import random

from telemetry_frames.llm import decontamination


def words(draw, n):
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def found(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    rows = decontamination.contaminated(docs, decontamination.prepare(benchmark, **options)).collect()
    assert all(r.contaminated == bool(r.item_ids) for r in rows)
    return {r.doc_id: r.item_ids for r in rows}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_items_of_any_length_are_found_with_a_fifth_of_their_words_replaced(spark):
    draw = random.Random(5)
    items, texts = {}, []
    for n in (20, 100, 400, 800):
        for i in range(20):
            item = words(draw, n)
            items[f"{n}-{i}"] = " ".join(item)
            for at in draw.sample(range(n), n // 5):
                item[at] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(words(draw, 50) + item + words(draw, 50)))
    rows = found(spark, texts, items)
    for k in range(4):
        names = list(items)[20 * k:20 * k + 20]
        assert sum(rows[20 * k + i] == [name] for i, name in enumerate(names)) >= 18


def test_windows_match_as_by_comparing_each_with_every_item(spark):
    draw = random.Random(6)
    items = {f"i{k}": words(draw, n) for k, n in enumerate((8, 13, 25, 40))}
    texts = []
    for _ in range(60):
        own = list(draw.choice(list(items.values())))
        for _ in range(draw.randrange(len(own) // 3 + 1)):
            at = draw.randrange(len(own))
            own[at:at + 1] = draw.choice([["other"], [], [own[at], "more"]])
        texts.append(words(draw, draw.randrange(9)) + own + words(draw, draw.randrange(9)))
    rows = found(spark, [" ".join(t) for t in texts], {k: " ".join(w) for k, w in items.items()})
    right = {(i, k) for i, t in enumerate(texts) for k, w in items.items()
             if any(distance(w, t[at:at + len(w)]) <= max(1, len(w) // 5) for at in range(max(1, len(t) - len(w) + 1)))}
    got = {(i, k) for i, ids in rows.items() for k in ids}
    assert got <= right
    assert len(got) >= 0.95 * len(right) > 20


def test_short_items_must_be_there_word_for_word(spark):
    texts = ["Say: what is the capital of France?", "what was the capital of France", "yes", "yes, of course", "そして日本の首都はどこですかと聞いた", "", None]
    items = {"question": "What is the capital of France", "answer": "Yes", "unspaced": "日本の首都はどこですか", "blank": " ", "empty": ""}
    assert found(spark, texts, items) == {0: ["question"], 1: [], 2: ["answer"], 3: [], 4: ["unspaced"], 5: [], 6: []}


def test_blocks_of_items_give_the_same_as_one(spark):
    draw = random.Random(7)
    items = {f"i{k}": " ".join(words(draw, 20)) for k in range(12)}
    texts = [f"{a} and {b}" for a, b in zip(items.values(), list(items.values())[1:], strict=False)] * 2
    rows = found(spark, texts, items, block_bytes=400)
    assert rows == found(spark, texts, items)
    assert rows[0] == ["i0", "i1"] and rows[11] == rows[0]


def test_no_items_or_no_documents(spark):
    assert found(spark, ["a text", None], {"none": None}) == {0: [], 1: []}
    assert found(spark, [], {"one": "some words"}) == {}
