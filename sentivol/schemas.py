"""Declared schemas of the raw tables and of the JSON price responses.

Every reader compares the files with one of these, so a missing column or a
changed type fails before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

ASSETS = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("listed", T.DateType()),
    T.StructField("hypothesis", T.StringType()),
])

PRICE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("request_to_ts", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUOTE_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("adj_close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

COMMENTS_EPOCH = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("forum", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("retrieved_utc", T.LongType()),
])

COMMENTS_DATED = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("forum", T.StringType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("article_text", T.StringType()),
])

HEADLINES = T.StructType([
    T.StructField("headline_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
])

TEXT_LOGITS = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("doc_kind", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

WORD_FORMS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("is_stop", T.BooleanType()),
])

DAILY_PANEL = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("realized_vol", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("vader_score", T.DoubleType()),
    T.StructField("post_count", T.LongType()),
    T.StructField("news_sentiment", T.DoubleType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "assets": ASSETS,
    "price_pages": PRICE_PAGES,
    "quote_exports": QUOTE_EXPORTS,
    "comments_epoch": COMMENTS_EPOCH,
    "comments_dated": COMMENTS_DATED,
    "news_articles": NEWS_ARTICLES,
    "headlines": HEADLINES,
    "text_logits": TEXT_LOGITS,
    "lexicon": LEXICON,
    "word_forms": WORD_FORMS,
    "daily_panel": DAILY_PANEL,
}

# One bar of a landed price response.
BAR = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volumefrom", T.DoubleType()),
    T.StructField("volumeto", T.DoubleType()),
])

# The parts of a price API response the jobs read; other keys are ignored.
PRICE_RESPONSE = T.StructType([
    T.StructField("Response", T.StringType()),
    T.StructField("Message", T.StringType()),
    T.StructField("Data", T.StructType([
        T.StructField("TimeFrom", T.LongType()),
        T.StructField("TimeTo", T.LongType()),
        T.StructField("Data", T.ArrayType(BAR)),
    ])),
])

BAR_COLUMNS = ["asset_id", "symbol", "date", "open", "high", "low", "close",
               "volumefrom", "volumeto"]
