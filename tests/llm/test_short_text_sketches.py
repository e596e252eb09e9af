"""Links between very short texts, made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentivol.llm.near_duplicates import near_duplicates


def test_short_texts_just_similar_enough_are_linked(spark):
    word = lambda k: F.concat(F.lit(f"w{k}x"), F.floor(F.col("id") / 2))
    four = F.concat_ws(" ", *map(word, range(4)))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"),
                                    F.when(F.col("id") % 2 == 0, four).otherwise(F.concat_ws(" ", four, word(4))).alias("text"))
    assert near_duplicates(docs, shingle_words=1).filter("kept").count() == 2000
