"""Whole jobs over a few landed rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from landing import land
from sentivol.plans import comments, news, panel, prices

UTC = dt.timezone.utc
DAYS = [dt.date(2020, 1, 10 + n) for n in range(7)]
NOON = [dt.datetime(2020, 1, 10 + n, 12) for n in range(7)]
SECONDS = [int(t.replace(tzinfo=UTC).timestamp()) for t in NOON]


def _logits(score_id, doc_id, labels, weights, hour, kind="article", model="tone-3c-v1"):
    """Logits whose softmax is proportional to ``weights``."""
    return {"score_id": score_id, "doc_kind": kind, "doc_id": doc_id, "model": model, "labels": labels.split(),
            "logits": weights and [math.log(w) for w in weights], "scored_at": dt.datetime(2020, 2, 1, hour)}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Comments, news, prices and dictionaries made up for the test."""
    folder = str(tmp_path_factory.mktemp("landed"))
    epoch = [(1, SECONDS[1], "Good day!", 3), (1, SECONDS[1], "Good day!", 3), (2, SECONDS[1], "<b>bad</b> day", 1),
             (3, SECONDS[2], "", 2), (4, None, "good @ all", 5)]
    land(spark, folder, "comments_epoch", [dict(zip(("comment_id", "created_utc", "body", "score"), r), forum="f") for r in epoch])
    dated = [(9, "2020-01-11 12:00:00", "Good day!", 50), (10, "not a date", "good @ all", 7), (11, "2020-01-13T12:00:00", "day", None)]
    land(spark, folder, "comments_dated", [dict(zip(("comment_id", "datetime", "body", "score"), r)) for r in dated])
    land(spark, folder, "lexicon", [{"word": "good", "valence": 2.0, "kind": "valence"}, {"word": "bad", "valence": -3.0, "kind": "valence"}])
    quotes = [("2020-01-10", "100"), ("2020-01-11", "200"), ("2020-01-12", "400"), ("2020-01-13", "oops")]
    land(spark, folder, "quote_exports", [
        {"export_id": n, "symbol": "XBT", "date": date, **dict.fromkeys(("open", "high", "low", "close", "adj_close"), price), "volume": "5"}
        for n, (date, price) in enumerate(quotes)])
    land(spark, folder, "news_articles", [
        {"article_id": n, "symbol": symbol, "date_time": "2020-01-11 0%d:00:00" % n, "title": "Up", "article_text": "All good"}
        for n, symbol in ((1, " xbt "), (2, "XBT"), (3, "XBT"), (4, None))])
    land(spark, folder, "headlines", [{"headline_id": n, "symbol": "XBT", "title": "t", "url": f"u{n}"} for n in (1, 2)])
    nli = dict(kind="headline", model="nli-zs-v2")
    land(spark, folder, "text_logits", [
        _logits(1, 1, "neutral negative positive", [1, 2, 5], 3), _logits(2, 1, "neutral negative positive", [5, 2, 1], 2),
        _logits(3, 2, "negative neutral positive", [3, 1, 1], 3), _logits(4, 2, "negative neutral positive", [1, 1, 8], 3) | {"model": "other"},
        _logits(5, 2, "negative neutral positive", None, 9), _logits(6, 4, "negative neutral positive", [1, 1, 1], 1),
        _logits(7, 1, "entailment neutral contradiction", [2, 1, 1], 1, **nli)])
    bars = [{"time": s - 43200, "close": float(n), "volumeto": 2.0 * n} for n, s in enumerate(SECONDS)]
    body = json.dumps({"Response": "Success", "Data": {"Data": bars}})
    land(spark, folder, "price_pages", [{"page_id": 1, "asset_id": 1, "symbol": "XBT", "fetched_at": NOON[0], "body": body}])
    land(spark, folder, "assets", [{"asset_id": 1, "symbol": "XBT"}])
    land(spark, folder, "word_forms", [{"word": "was", "lemma": None, "is_stop": True}])
    land(spark, folder, "daily_panel", [{"asset_id": 1, "realized_vol": float("nan")}, {"asset_id": 1, "realized_vol": None}])
    return folder


def _rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_comments_kept_and_dropped(spark, landed):
    assert _rows(comments.comment_dedup_loss(spark, landed)) == [(5, 3, 8, 5, 3, 2, 1)]


def test_time_coverage_of_the_dumps(spark, landed):
    assert _rows(comments.comment_time_profile(spark, landed), "source") == [
        ("dated", 3, 1, NOON[1], NOON[3], SECONDS[2]), ("epoch", 5, 1, NOON[1], NOON[2], SECONDS[1] + 86400 / 4),
        ("merged", 5, 1, NOON[1], NOON[3], SECONDS[1] + 86400 * 3 / 4)]


def test_what_cleaning_removes(spark, landed):
    stats = {r.body: tuple(r)[2:] for r in comments.comment_cleaning_stats(spark, landed).collect()}
    assert stats == {"Good day!": (9, 9, 2, 2, 0, 0.0), "<b>bad</b> day": (14, 7, 2, 2, 7, 0.5), "": (0, 0, 0, 0, 0, 0.0),
                     "good @ all": (10, 8, 3, 2, 2, 0.2), "day": (3, 3, 1, 1, 0, 0.0)}
    assert _rows(comments.cleaning_summary(spark, landed)) == [(5, 36, 27, 8, 7, 9, 25.0)]


def test_first_comments_for_review(spark, landed):
    assert _rows(comments.comment_cleaning_sample(spark, landed), "rank") == [
        (1, NOON[1], "<b>bad</b> day", "bad day"), (2, NOON[1], "Good day!", "Good day!"), (3, NOON[2], "", ""),
        (4, NOON[3], "day", "day"), (5, None, "good @ all", "good all")]


MEAN_OF_FIRST_DAY = (2 / math.sqrt(19) - 3 / math.sqrt(24)) / 2


def test_daily_comment_sentiment(spark, landed):
    got = _rows(comments.daily_social_sentiment(spark, landed), "date")
    assert got == [(DAYS[1], pytest.approx(MEAN_OF_FIRST_DAY), 2), (DAYS[2], 0.0, 1), (DAYS[3], 0.0, 1)]


def test_article_and_headline_scores(spark, landed):
    scores = {r.article_id: (r.negative, r.neutral, r.positive, r.sentiment_score) for r in news.article_sentiment_scores(spark, landed).collect()}
    assert scores == {1: pytest.approx((0.25, 0.125, 0.625, 0.375)), 2: pytest.approx((0.6, 0.2, 0.2, -0.4)),
                      4: pytest.approx((1 / 3, 1 / 3, 1 / 3, 0.0))}
    assert _rows(news.daily_news_sentiment(spark, landed)) == [("XBT", DAYS[1], pytest.approx(-0.0125), 2)]
    bullish = {r.headline_id: r.bart_mnli_bullish_score for r in news.headline_bullishness(spark, landed).collect()}
    assert bullish == {1: pytest.approx(0.25), 2: None}


def test_daily_table_joins_all_sources(spark, landed):
    assert _rows(panel.daily_table(spark, landed), "date") == [
        ("XBT", 1, DAYS[1], pytest.approx(math.log(2)), 200.0, pytest.approx(MEAN_OF_FIRST_DAY), 2, pytest.approx(-0.0125)),
        ("XBT", 2, DAYS[2], pytest.approx(math.log(2)), 400.0, 0.0, 1, 0.0)]


def test_latest_bars_are_the_last_five(spark, landed):
    assert _rows(prices.latest_bars(spark, landed), "rank") == [
        (1, rank, DAYS[7 - rank], 7.0 - rank, 2.0 * (7 - rank)) for rank in range(1, 6)]


def test_profile_of_raw_tables(spark, landed):
    found = {(r.table_name, r.column_name): (r.data_type, r.n_rows, r.n_non_null) for r in panel.raw_table_profile(spark, landed).collect()}
    assert found["comments_epoch", "created_utc"] == ("bigint", 5, 4)
    assert found["comments_epoch", "body"] == ("string", 5, 5)
    assert found["text_logits", "logits"] == ("array<double>", 7, 6)
    assert found["daily_panel", "realized_vol"] == ("double", 2, 1)
    assert found["word_forms", "lemma"] == ("string", 1, 0)
    assert {table for table, _ in found} == {"assets", "price_pages", "quote_exports", "comments_epoch", "comments_dated", "news_articles",
                                             "headlines", "text_logits", "lexicon", "word_forms", "daily_panel"}
