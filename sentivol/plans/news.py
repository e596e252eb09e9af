"""News jobs: model-input text for articles, scores from classifier logits, daily means.

Classifier outputs are landed as logits per document (``text_logits``).
Each document may be scored more than once; the latest valid output wins,
and invalid outputs (missing or non-finite logits, unknown labels) are set
aside, never used.  Symbols in news are free text, so they are trimmed and
upper-cased before grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivol import runtime
from sentivol.functions.scores import (ENTAILMENT_LABELS, TONE_LABELS, class_probability,
                                       softmax, valid_logits)
from sentivol.functions.text import clean_article, count_words, model_input_text
from sentivol.functions.times import parse_utc_datetime, utc_date
from sentivol.sources.tables import read_table

ARTICLE_KIND, TONE_MODEL = "article", "tone-3c-v1"
HEADLINE_KIND, ENTAILMENT_MODEL = "headline", "nli-zs-v2"

MODEL_INPUT_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("finbert_text", T.StringType()),
])


def normalized_symbol(c: Column) -> Column:
    """Trimmed, upper-cased symbol; null when empty."""
    s = F.upper(F.trim(c))
    return F.when(s != F.lit(""), s)


# ---------------------------------------------------------------- model input

def articles_with_time(articles: DataFrame) -> DataFrame:
    return (articles.filter(F.col("date_time").isNotNull() & F.col("title").isNotNull()
                            & F.col("article_text").isNotNull())
            .withColumn("_ts", parse_utc_datetime(F.col("date_time"))))


def model_input_frame(articles: DataFrame, max_words: int = 400) -> DataFrame:
    """Dated model-input text: title, ' [SEP] ' and the cleaned body's last ``max_words`` words."""
    timed = articles_with_time(articles).filter(F.col("_ts").isNotNull())
    return timed.select(
        "article_id", "symbol", "source", F.col("_ts").alias("date_time"),
        utc_date(F.col("_ts")).alias("date"), "title",
        model_input_text(F.col("title"), F.col("article_text"), max_words).alias("finbert_text"))


def news_model_input(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Model-input text per article; rows whose time does not parse are quarantined."""
    articles = read_table(spark, source_dir, "news_articles")
    timed = articles_with_time(articles)
    runtime.write_and_read(timed.filter(F.col("_ts").isNull()).drop("_ts"),
                           runtime.output_path(spark, "news_time_quarantine", output_dir))
    out = model_input_frame(articles)
    return runtime.write_and_read(out, runtime.output_path(spark, "news_model_input", output_dir))


def cleaning_loss_frame(articles: DataFrame, max_words: int = 400) -> DataFrame:
    """Per source, words of the articles before and after the list removal and the word limit.

    ``words_left_anchored`` is what stays if only numbers that start their line count as list items.
    Each article is reduced to its counts before copies are dropped, so no text is shuffled.
    """
    text = F.col("article_text")
    left, anchored = clean_article(text), clean_article(text, anchored=True)
    counts = (articles_with_time(articles).filter(F.col("_ts").isNotNull())
              .select("article_id", "source", count_words(text).alias("n_in"), count_words(left).alias("n_left"),
                      count_words(anchored).alias("n_anchored"), (left != anchored).alias("cut"))
              .dropDuplicates(["article_id"]))
    total = lambda c, name: F.sum(c).cast("long").alias(name)
    return counts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_articles"), total("n_in", "words_in"), total("n_left", "words_left"),
        total(F.least("n_left", F.lit(max_words)), "words_model"), total("n_anchored", "words_left_anchored"),
        F.count_if("cut").alias("n_articles_cut"))


def article_cleaning_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each source's text the tone model never sees, and how much prose an anchored removal keeps."""
    return cleaning_loss_frame(read_table(spark, source_dir, "news_articles"))


# ---------------------------------------------------------------- landed logits

def _logit_rows(logits: DataFrame, kind: str, model: str, classes: tuple[str, ...]) -> DataFrame:
    rows = logits.filter((F.col("doc_kind") == kind) & (F.col("model") == model))
    return rows.withColumn("valid", valid_logits(F.col("labels"), F.col("logits"), classes))


def latest_valid(rows: DataFrame, classes: tuple[str, ...]) -> DataFrame:
    """Per doc_id, class probabilities of the valid row with the latest (scored_at, score_id)."""
    probs = softmax(F.col("logits"))
    payload = F.struct(*[class_probability(F.col("labels"), probs, c).alias(c) for c in classes],
                       F.col("scored_at"))
    best = (rows.filter(F.col("valid"))
            .groupBy("doc_id")
            .agg(F.max_by(payload, F.struct("scored_at", "score_id")).alias("p")))
    return best.select("doc_id", "p.*")


def article_scores_frame(logits: DataFrame) -> DataFrame:
    rows = _logit_rows(logits, ARTICLE_KIND, TONE_MODEL, TONE_LABELS)
    best = latest_valid(rows, TONE_LABELS)
    return best.select(F.col("doc_id").alias("article_id"), "negative", "neutral", "positive",
                       (F.col("positive") - F.col("negative")).alias("sentiment_score"),
                       "scored_at")


def article_sentiment_scores(spark: SparkSession, source_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """One latest sentiment score per article from landed three-class tone logits."""
    logits = read_table(spark, source_dir, "text_logits")
    rows = _logit_rows(logits, ARTICLE_KIND, TONE_MODEL, TONE_LABELS)
    runtime.write_and_read(rows.filter(~F.col("valid")).drop("valid"),
                           runtime.output_path(spark, "article_logit_quarantine", output_dir))
    out = article_scores_frame(logits)
    return runtime.write_and_read(out, runtime.output_path(spark, "article_scores", output_dir))


def daily_news_frame(model_input: DataFrame, scores: DataFrame) -> DataFrame:
    joined = model_input.join(scores.select("article_id", "sentiment_score"), "article_id")
    return (joined.withColumn("symbol", normalized_symbol(F.col("symbol")))
            .filter(F.col("symbol").isNotNull())
            .groupBy("symbol", "date")
            .agg(F.avg("sentiment_score").alias("news_sentiment"),
                 F.count(F.lit(1)).alias("n_articles")))


def daily_news_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean article sentiment per normalized symbol."""
    model_input = model_input_frame(read_table(spark, source_dir, "news_articles"))
    scores = article_scores_frame(read_table(spark, source_dir, "text_logits"))
    return daily_news_frame(model_input, scores)


def bullishness_frame(logits: DataFrame) -> DataFrame:
    """Latest valid bullishness per scored ``headline_id``."""
    rows = _logit_rows(logits, HEADLINE_KIND, ENTAILMENT_MODEL, ENTAILMENT_LABELS)
    return latest_valid(rows, ENTAILMENT_LABELS).select(
        F.col("doc_id").alias("headline_id"),
        (F.col("entailment") - F.col("contradiction")).alias("bart_mnli_bullish_score"))


def headline_scores_frame(headlines: DataFrame, logits: DataFrame) -> DataFrame:
    return (headlines.drop("title").join(bullishness_frame(logits), "headline_id", "left")
            .select("headline_id", "symbol", "published", "publisher", "url",
                    "bart_mnli_bullish_score"))


def headline_bullishness(spark: SparkSession, source_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Zero-shot bullishness of every headline from landed entailment logits; gzip Parquet out."""
    out = headline_scores_frame(read_table(spark, source_dir, "headlines"),
                                read_table(spark, source_dir, "text_logits"))
    return runtime.write_and_read(out, runtime.output_path(spark, "headline_bullishness", output_dir),
                                  compression="gzip")


def daily_headline_bullishness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean headline bullishness per normalized symbol."""
    scored = headline_scores_frame(read_table(spark, source_dir, "headlines"),
                                   read_table(spark, source_dir, "text_logits"))
    return (scored.withColumn("symbol", normalized_symbol(F.col("symbol")))
            .filter(F.col("symbol").isNotNull() & F.col("published").isNotNull()
                    & F.col("bart_mnli_bullish_score").isNotNull())
            .groupBy("symbol", utc_date(F.col("published")).alias("date"))
            .agg(F.avg("bart_mnli_bullish_score").alias("bullishness"),
                 F.count(F.lit(1)).alias("n_headlines")))


def news_coverage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalized symbol: distinct articles and headlines and the dates they span.

    Both sources are stacked into one table and aggregated once, so a
    symbol found in either source appears without a full outer join.
    """
    articles = model_input_frame(read_table(spark, source_dir, "news_articles")).select(
        normalized_symbol(F.col("symbol")).alias("symbol"), F.col("article_id").alias("id"),
        "date", F.lit("article").alias("kind"))
    heads = (read_table(spark, source_dir, "headlines").filter(F.col("published").isNotNull())
             .select(normalized_symbol(F.col("symbol")).alias("symbol"),
                     F.col("headline_id").alias("id"), utc_date(F.col("published")).alias("date"),
                     F.lit("headline").alias("kind")))
    both = articles.unionByName(heads).filter(F.col("symbol").isNotNull())
    return both.groupBy("symbol").agg(
        F.count_distinct(F.when(F.col("kind") == "article", F.col("id"))).alias("n_articles"),
        F.count_distinct(F.when(F.col("kind") == "headline", F.col("id"))).alias("n_headlines"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


# ---------------------------------------------------------------- CSV handover

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": '""',
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, UTF-8 without byte-order mark, quotes doubled, nulls and '' kept distinct."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Unquoted empty fields (written nulls) are read as this token and then turned into null,
# so a quoted empty field stays the empty string.
_READ_NULL_TOKEN = "\u0000"


def csv_read_options(**more: str) -> dict[str, str]:
    return dict(CSV_OPTIONS, emptyValue="", nullValue=_READ_NULL_TOKEN, **more)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV written by ``write_csv`` with a declared schema; nulls and '' stay apart."""
    return spark.read.schema(schema).options(**csv_read_options(mode="FAILFAST")).csv(path)


def model_input_csv_handover(spark: SparkSession, source_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Hand the model input over as CSV and read it back with a declared schema, losing nothing."""
    model_input = model_input_frame(read_table(spark, source_dir, "news_articles"))
    staged = runtime.write_and_read(model_input,
                                    runtime.output_path(spark, "news_model_input", output_dir))
    path = runtime.output_path(spark, "news_model_input_csv", output_dir)
    write_csv(staged, path)
    back = read_csv(spark, path, MODEL_INPUT_SCHEMA)
    sent, received = staged.count(), back.count()
    if sent != received:
        raise RuntimeError(f"CSV handover lost rows: wrote {sent}, read back {received}")
    return back
