"""What the stages of the document pipeline keep, cut and pass through."""

import random

import pytest
from pyspark.sql import functions as F

from vatio.llm import language, leaks, repeats, similar

OWN = ["score", "lang_pred", "spans", "text_key", "kept", "rest", "cuts", "leaks"]


def prose(seed, words, letters=9):
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, letters))) for _ in range(words))


def test_a_passage_of_short_words_is_cut_and_replacement_characters_stay(spark):
    passage = prose(1, 51, 4)
    assert len(passage) < 256
    few = prose(2, 30, 9)  # long enough in bytes, but not a passage of over fifty words
    rows = [(k, f"� {prose(10 + k, 30)} é{passage}é {prose(20 + k, 9)} {few[:200]}") for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in repeats.cut_repeated_passages(spark, docs, "").collect():
        assert passage not in row.text and "�" in row.text and few[:200] in row.text
        assert prose(10 + row.doc_id, 30) in row.text and prose(20 + row.doc_id, 9) in row.text


def test_short_benchmark_passages_match(spark):
    passages = spark.createDataFrame([(1, "Quartz owl 7up"), (2, "Eleven and thirty letters in all 123"), (3, None), (4, "?"), (5, "")],
                                     "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(3, 9)} quartz, OWL 7up {prose(4, 9)}"), (2, f"{prose(5, 9)} quartz owls 8up"),
                                  (3, "so elevem and thirti letters in all 123"), (4, "elevem and thirti letters im all 123"), (5, None)],
                                 "doc_id long, text string")
    # fewer than a tenth of so few letters may differ: none of twelve, two of thirty
    found = leaks.find_leaks(docs, passages).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id")
    assert sorted(map(tuple, found.collect())) == [(1, 1), (3, 2)]


@pytest.mark.parametrize("stage", [language.keep_known_languages, similar.keep_one_of_each, repeats.cut_repeated_passages, leaks.drop_leaked])
def test_own_columns_pass_through_unchanged(spark, small_root, stage):
    rows = [(k, prose(k, 60), "en") for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {name: F.concat(F.lit(name), "doc_id") for name in OWN})
    kept = stage(spark, docs, small_root)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
