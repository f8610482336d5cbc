"""Language identification and the corpus stage built on it; all texts are made up for the tests."""

import corpus_pipeline
from telemetry_frames.llm import jobs, language_id


def test_documents_stay_where_none_has_a_language(spark):
    rows = [(1, "a clean text", None), (2, None, None), (3, "12 34 !", None), (4, "další text", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.known_language(spark, docs, "").collect()) == [rows[0], rows[3]]


def test_rare_languages_are_learned_beside_many_texts_and_copies(spark):
    many = spark.range(40_000).selectExpr("concat('text ', id) AS text", "'aa' AS lang")
    copies = spark.range(5_000).selectExpr("'the same text' AS text", "'bb' AS lang")
    rare = spark.createDataFrame([("jiný text", "cc")], "text string, lang string")
    net = language_id.train_on(many.unionAll(copies).unionAll(rare), steps=1)
    assert net.languages == ["aa", "bb", "cc"]


def test_languages_of_documents_kept_from_training_are_told(spark, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").where("held_out AND lang_pred != 'und'")
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    right, total = found.join(labels, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 100 and right >= 0.95 * total
