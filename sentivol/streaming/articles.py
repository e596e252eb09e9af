"""Landed classifier outputs as a stream: latest valid article scores, upserted per article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivol import runtime
from sentivol.functions.scores import TONE_LABELS, class_probability, softmax, valid_logits
from sentivol.plans.news import ARTICLE_KIND, TONE_MODEL
from sentivol.sources.tables import stream_table
from sentivol.streaming import upsert

SCORES_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()), T.StructField("negative", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()), T.StructField("positive", T.DoubleType()),
    T.StructField("sentiment_score", T.DoubleType()), T.StructField("scored_at", T.TimestampType())])


def streaming_article_scores_upsert(spark: SparkSession, source_dir: str,
                                    output_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each article's latest valid tone probabilities from streamed logits.

    Invalid rows go to a quarantine table and never enter the state; the
    state keeps, per article, the valid row with the latest (scored_at,
    score_id), so an older row arriving late cannot replace a newer one.
    """
    root = runtime.state_path(spark, "streaming_article_scores", output_dir)
    logits = stream_table(spark, source_dir, "text_logits", max_files_per_trigger)
    rows = logits.filter((F.col("doc_kind") == ARTICLE_KIND) & (F.col("model") == TONE_MODEL))
    rows = rows.withColumn("valid", valid_logits(F.col("labels"), F.col("logits"), TONE_LABELS))
    quarantine = upsert.append_stream(rows.filter(~F.col("valid")).drop("valid"),
                                      f"{root}/quarantine", f"{root}/_checkpoints/quarantine")
    probs = softmax(F.col("logits"))
    payload = F.struct(*[class_probability(F.col("labels"), probs, c).alias(c)
                         for c in TONE_LABELS], F.col("scored_at"))
    best = (rows.filter(F.col("valid")).groupBy("doc_id")
            .agg(F.max_by(payload, F.struct("scored_at", "score_id")).alias("p")))
    scores = best.select(F.col("doc_id").alias("article_id"), "p.negative", "p.neutral",
                         "p.positive", (F.col("p.positive") - F.col("p.negative"))
                         .alias("sentiment_score"), "p.scored_at")
    upserts = upsert.upsert_stream(scores, f"{root}/scores_log", f"{root}/_checkpoints/scores")
    upsert.run_all(quarantine, upserts)
    log = upsert.read_log(spark, f"{root}/scores_log", SCORES_SCHEMA)
    return upsert.latest_per_key(log, ["article_id"]).select(*SCORES_SCHEMA.fieldNames())
