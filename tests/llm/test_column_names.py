"""Callers' columns pass through whatever they are called; all values are made up for the tests."""

from pyspark.sql import functions as F

from telemetry_frames.llm import exact_dedup, pseudonyms, url_filter

NAMES = ["_cards", "cards", "found", "row", "_found", "_share", "identity", "id", "names", "_ruled", "_host", "_label", "col1"]


def named(spark, column, values):
    rows = spark.createDataFrame(list(enumerate(values)), f"doc_id long, {column} string")
    return rows.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES])


def untouched(rows):
    return all(r[name] == f"{name} {r.doc_id}" for r in rows for name in NAMES)


def test_pseudonyms(spark):
    rows = pseudonyms.pseudonymize(named(spark, "text", ["call +44 20 7946 0958", None, "nothing"]), "key").orderBy("doc_id").collect()
    assert untouched(rows)
    assert [r.n_replaced for r in rows] == [1, 0, 0]


def test_exact_duplicates(spark):
    docs = named(spark, "text", ["a", "b", "a"])
    rows = exact_dedup.exact_duplicates(docs, carry=tuple(NAMES)).orderBy("doc_id").collect()
    assert untouched(rows)
    assert [r.keep_id for r in rows] == [2, 1, 2]
    kept = exact_dedup.drop_exact_duplicates(docs).collect()
    assert untouched(kept) and {r.doc_id for r in kept} == {1, 2}


def test_url_verdicts_learned_from_rules(spark):
    urls = [f"http://{host}/{part}/{i}" for i in range(40) for host, part in (("shop.org", "ads"), ("paper.org", "news"))]
    asked = ["http://other.net/ads/7", "http://other.net/news/7"]
    rules = [("block", "shop.org", "/ads/"), ("allow", "paper.org", "/")]
    rows = url_filter.judge_urls(named(spark, "url", urls + asked), rules).collect()
    assert untouched(rows) and len(rows) == 82
    verdicts = {r.url: (r.rule, r.verdict) for r in rows}
    assert verdicts[asked[0]] == (None, "block") and verdicts[asked[1]] == (None, "allow")
    assert verdicts[urls[0]] == ("shop.org/ads/", "block")
