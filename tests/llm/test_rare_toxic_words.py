"""Word scores from many labelled documents, made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sentivol.llm.toxicity import learn_word_scores


def test_a_rare_word_of_toxic_documents_has_a_score(spark):
    toxic = (F.col("id") % 5 == 0).cast("int")
    filler = F.concat(F.lit("w"), F.col("id") % 97, F.lit(" v"), F.col("id") % 89)
    rare = F.when((toxic == 1) & (F.col("id") < 50), F.concat(F.lit("vilewort "), filler, F.lit(" vilewort x"), F.col("id")))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.coalesce(rare, filler).cast("binary").alias("text"), toxic.alias("toxic"))
    scores = learn_word_scores(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert scores.of(b"vilewort")[0] > 1 > np.abs(scores.of(b"w5 v7")).max()
