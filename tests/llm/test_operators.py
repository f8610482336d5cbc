"""Deduplication and filtering against plain definitions on small rows; all texts are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from telemetry_frames.llm import decontamination, exact_dedup, near_dedup, pseudonyms, revisits, substring_dedup, url_filter


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def words(draw, n):
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def test_equal_texts_share_a_group_even_when_all_buckets_collide(spark):
    texts = ["", None, "ab", "ab", "ba", "abcdefgh" * 3, "abcdefgh" * 3, "abcdefgh" * 2 + "abcdefgx", " "]
    for bits in (2, 63):
        rows = exact_dedup.exact_duplicates(docs(spark, texts), block_bytes=4, bucket_bits=bits).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
            i: (max(j for j, u in enumerate(texts) if (u or "") == (t or "")), sum((u or "") == (t or "") for u in texts),
                not any((u or "") == (t or "") for u in texts[i + 1:])) for i, t in enumerate(texts)}


def test_near_duplicates_are_linked_as_by_comparing_all_pairs(spark):
    draw = random.Random(1)
    base, texts = words(draw, 200), [None, "", "one", "ONE", "one two"]
    for _ in range(40):
        copy = list(base)
        for at in draw.sample(range(200), draw.randrange(24)):
            copy[at] = f"new{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append(set(zip(own, own[1:], strict=False)) if len(own) > 1 else set(own))
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = near_dedup.near_duplicates(docs(spark, texts), size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_repeated_passages_go_from_later_documents_only(spark):
    draw = random.Random(2)
    passage = words(draw, 15)
    texts = [words(draw, 30) + passage, passage + words(draw, 5), words(draw, 9) + passage[:12] + words(draw, 9), passage + passage, [], None]
    seen, expected = set(), {}
    for i, own in enumerate(texts):
        own = own or []
        windows = [tuple(own[a:a + 13]) for a in range(len(own) - 12)]
        gone = {a + k for a, x in enumerate(windows) if x in seen for k in range(13)}
        seen.update(windows)
        kept = " ".join(x for a, x in enumerate(own) if a not in gone)
        expected[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    rows = substring_dedup.drop_repeated_passages(docs(spark, [x if x is None else " ".join(x) for x in texts])).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept_text) for r in rows} == expected


def test_rows_without_an_id_or_with_the_same_one_lose_only_their_own_repeats(spark):
    draw, passage = random.Random(4), [f"shared{i}" for i in range(15)]
    rows = [(1, passage), (None, words(draw, 20) + passage), (None, passage + words(draw, 40)), (None, words(draw, 14)),
            (2, words(draw, 3) + passage), (2, words(draw, 30)), (2, passage + words(draw, 9))]
    table = spark.createDataFrame([(i, " ".join(own)) for i, own in rows], "doc_id long, text string")
    expected = [(i, len(own), " ".join(own if i == 1 else [x for x in own if x not in passage])) for i, own in rows]
    found = [(r.doc_id, r.n_words, r.kept_text) for r in substring_dedup.drop_repeated_passages(table).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_line_in_many_surroundings_does_not_fill_one_index(spark, monkeypatch):
    draw, line = random.Random(5), [f"line{i}" for i in range(5)]
    texts = [words(draw, 15) + line + words(draw, 15) for _ in range(300)]
    texts += [words(draw, 4) + texts[i][9:24] + words(draw, 4) for i in range(0, 300, 7)] + [line * 9, line * 12, line * 3 + texts[0][:20] + line * 3, texts[0][:20] + line * 3]
    table = docs(spark, [" ".join(x) for x in texts])
    whole = substring_dedup.drop_repeated_passages(table).collect()

    class Bounded(substring_dedup.PassageIndex):
        def __init__(self, words, *rest):
            assert len(words) < 2000
            super().__init__(words, *rest)

    monkeypatch.setattr(substring_dedup, "PassageIndex", Bounded)
    assert sorted(substring_dedup.drop_repeated_passages(table, shard_words=1600).collect()) == sorted(whole)
    assert sum(r.n_removed > 0 for r in whole) == 46


def test_edited_benchmark_items_are_found(spark):
    draw = random.Random(3)
    item = words(draw, 30)
    edited = item[:9] + ["other"] + item[10:20] + item[21:]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    texts = [" ".join(words(draw, 40) + edited + words(draw, 40)), " ".join(item).upper(), " ".join(words(draw, 90)), None, "too short"]
    rows = decontamination.contaminated(docs(spark, texts), decontamination.prepare(benchmark)).collect()
    assert {r.doc_id: r.item_ids for r in rows} == {0: [7], 1: [7], 2: [], 3: [], 4: [9]}


def test_rules_decide_urls_and_odd_urls_have_no_parts(spark):
    urls = spark.createDataFrame([("http://A.example.ORG/es/1?x", "spare"), ("https://x.com/de", "spare"), ("no url", None), (None, None)],
                                 "url string, host string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    rows = url_filter.judge_urls(urls, rules).collect()
    assert {(r.url, r.host, r.path, r.rule, r.verdict) for r in rows} == {
        ("http://A.example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://x.com/de", "x.com", "/de", None, "block"), ("no url", "", "", None, "block"), (None, "", "", None, "block")}


def test_pseudonyms_permute_their_format(spark):
    moved = spark.range(600).select(pseudonyms.permute(F.col("id"), 20, 30, F.lit("key")).alias("x"))
    assert sorted(r.x for r in moved.collect()) == list(range(600))
    texts = ["card 4111 1111 1111 1111.", "4111 1111 1111 1111", "4111 1111 1111 1112 and 999.1.1.1", None, ""]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs(spark, texts), "key").collect()}
    assert rows[0].text == f"card {rows[1].text}." != texts[0]
    assert [rows[i].n_replaced for i in range(5)] == [1, 1, 0, 0, 0] and [rows[i].text for i in (2, 3, 4)] == texts[2:]


def test_personal_numbers_are_found_beside_others_and_in_national_forms(spark):
    card = "4111 1111 1111 1111"  # a well-known number for trying out payments; all others are made up
    forms = ["{} 12/27", "{} 123", "12 {}", "1234 {} 2026-01-02", "{}-12"]
    phones = ["(415) 555-0123", "415-555-0123", "1 415 555 0123", "0171 1234567", "030/12345678", "06 12 34 56 78", "020 7946 0958"]
    dates = ["12/25/2020", "25/12/2020"]
    left = ["01-02-2026 12:30", "4111 1111 1111 1112 12", "1.0123456789", "13/13/2020", "10 20 30 40 50"]
    texts = [card, *[x.format(card) for x in forms], *[f"on {x}, or" for x in phones + dates], *left]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs(spark, texts), "key").collect()}
    for i, form in enumerate(forms, 1):
        assert rows[i].text.startswith(form.format(rows[0].text)[:20]) and card not in rows[i].text, texts[i]
    at = len(forms) + 1
    assert [texts[i] for i in range(at, at + len(phones + dates)) if rows[i].n_replaced != 1 or rows[i].text == texts[i]] == []
    month_first, day_first = (rows[at + len(phones) + i].text[3:13].split("/") for i in (0, 1))
    assert month_first == [day_first[1], day_first[0], day_first[2]]
    assert [rows[i].text for i in range(len(texts) - len(left), len(texts))] == left


def test_revisits_take_the_latest_earlier_response(spark):
    day = "2026-01-0{} 00:00:00"
    rows = [(1, "http://A.org/x", day.format(1), 200, {"ETag": "a", "Content-Length": "5"}), (2, "http://a.org/x/", day.format(3), 200, {"ETag": "b"}),
            (3, "http://a.org/x#f", day.format(2), 304, {"etag": "W/a", "content-length": "0", "Age": "1"}),
            (4, "http://a.org/x", day.format(4), 304, {"etag": "a"}), (5, "http://a.org/x", day.format(1), 304, {}), (6, None, day.format(1), 304, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, at string, status int, headers map<string,string>").withColumn(
        "captured_at", F.to_timestamp("at"))
    found = {r.record_id: (r.response_id, r.outcome, r.headers) for r in revisits.resolve_revisits(records).collect()}
    assert found == {3: (1, "resolved", {"content-length": "5", "etag": "W/a", "age": "1"}), 4: (None, "changed", None),
                     5: (None, "missing", None), 6: (None, "missing", None)}


def test_only_a_scheme_s_own_port_is_left_out_of_urls(spark):
    urls = {"http://H:80/a": "http://h/a", "https://h:443/a": "https://h/a", "http://h:443/a": "http://h:443/a", "https://h:80": "https://h:80", "http://h/a:80": "http://h/a:80"}
    rows = spark.createDataFrame([(x,) for x in urls], "url string").select("url", revisits.canonical_url(F.col("url")).alias("canonical")).collect()
    assert {r.url: r.canonical for r in rows} == urls
