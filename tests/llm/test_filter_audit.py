"""The audit of filter orders against filtering step by step; all texts are made up for the test."""

import random
from itertools import permutations

from telemetry_frames.llm.filter_audit import audit_text_filters


def failures(rows):
    for doc, text, _ in rows:
        words = (text or "").split()
        yield {x for x, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text or "") > 3 * len(text or ""), "D": any(c in "#$%&*|" for c in text or ""),
            "E": any(d < doc and (t or "") == (text or "") for d, t, _ in rows)}.items() if failed}


def test_every_order_is_counted_as_by_filtering_step_by_step(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["Aé", "b", "c#", "dd"] if draw.random() < .2 else [f"w{i}" for i in range(draw.choice([90, 900]))])
                      for _ in range(draw.choice([0, 3, 199, 200, 260]))) for _ in range(60)]
    texts += [None, "", " \t\n", *texts[:9], " b\x0bc\r\n" * 130]
    rows = [(i, text, draw.choice([None, "", "de", "en"])) for i, text in enumerate(texts)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(rows), 2)}
    found = audit_text_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                               spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")).collect()
    expected, failed = {}, list(failures(rows))
    for part in ("", "de", "en"):
        own = [(doc, failed[doc]) for doc, _, lang in rows if (lang or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, x in enumerate(order, 1):
                gone = [doc for doc, f in left if x in f]
                left = [(doc, f) for doc, f in left if x not in f]
                share[x] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(x in f for _, f in own) - len(gone), sum(f == {x} for _, f in own),
                    sum(labels.get(doc, (0, 0))[0] == 1 for doc in gone), sum(labels.get(doc, (0, 0))[1] == 1 for doc in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(share[order[step - 1]])
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == expected and len(found) == 3 * 600


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")
    assert audit_text_filters(empty, empty).collect() == []
