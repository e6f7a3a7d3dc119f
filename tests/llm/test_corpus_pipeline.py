"""Stages of the corpus pipeline on small texts made up for the test."""

import random

from corpus_pipeline import drop_near_duplicates, drop_repeats, drop_unknown_language
from tests.llm.test_filters import made_text


def test_a_document_delivered_twice_stays_once(spark):
    pick = random.Random(11)
    texts = [made_text(pick, "aa", 80) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (3, texts[1] + " ka"), (4, texts[2]), (4, texts[3])]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    expected = [(1, texts[0]), (2, texts[1]), *sorted([(4, texts[2]), (4, texts[3])])]
    assert sorted(map(tuple, kept.collect())) == expected
    assert sorted(map(tuple, drop_repeats(spark, kept, "").collect())) == expected


def test_documents_in_no_learned_language_go(spark):
    pick = random.Random(12)
    rows = [(i, made_text(pick, lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    foreign = [(900, "\u043f\u0440\u0438\u0432\u0435\u0442 \u043c\u0438\u0440 " * 9, None), (901, "whyq fjord waxy numb " * 9, None), (902, "12 !?", None)]
    docs = spark.createDataFrame(rows + foreign, "doc_id long, text string, lang string")
    kept = drop_unknown_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, *_ in rows]


def test_all_documents_stay_if_no_language_can_be_learned(spark):
    docs = spark.createDataFrame([(1, "one", None), (2, "two", None)], "doc_id long, text string, lang string")
    assert drop_unknown_language(spark, docs, "").count() == 2
