"""Jobs that explain volatility and what was written about it, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentivol.functions.text import clean_article
from sentivol.plans import causality, mentions, panel
from sentivol.sources.tables import read_table

PANEL = "asset_id long, date date, realized_vol double, price double, vader_score double, post_count long, news_sentiment double"
DAY = dt.date(2021, 3, 1)


def test_anchored_list_removal_keeps_prose(spark):
    cases = {"It rose in 2021. Then fell": "it rose in 2021. then fell", "Tips\n 2. Buy now\nEnd": "tips end",
             "1. First\n2. Second": "", "v1.2 stays": "v1.2 stays", "\n\n\t7.\nnext line goes\nlast": "last", "": ""}
    rows = spark.createDataFrame(list(cases.items()), "text string, want string")
    for row in rows.select("want", clean_article(rows.text, anchored=True).alias("got")).collect():
        assert row.got == row.want


@pytest.mark.parametrize("f, d1, d2, share", [(9.2766, 3, 3, 0.05), (3.7083, 3, 10, 0.05), (5.9525, 3, 12, 0.01), (2.6049, 3, 1000, 0.0506), (0, 3, 5, 1)])
def test_tail_of_the_f_distribution(f, d1, d2, share):
    assert causality.f_tail(f, d1, d2) == pytest.approx(share, abs=5e-4)
    grid = np.linspace(0, f, 200_001)[1:]
    density = grid ** (d1 / 2 - 1) * (1 + d1 * grid / d2) ** (-(d1 + d2) / 2) if f else np.zeros(1)
    wide = np.geomspace(1e-12, 1e9, 2_000_001)
    whole = wide ** (d1 / 2 - 1) * (1 + d1 * wide / d2) ** (-(d1 + d2) / 2)
    assert causality.f_tail(f, d1, d2) == pytest.approx(1 - np.trapezoid(density, grid if f else [0]) / np.trapezoid(whole, wide), abs=1e-4)


def _by_least_squares(rows, column):
    """The F statistic from two fits with NumPy."""
    y = [np.log1p(r["realized_vol"]) if r["realized_vol"] is not None else None for r in rows]
    x = [r[column] for r in rows]
    sample = [[y[i], *(y[i - k] for k in (1, 3, 7)), *(x[i - k] for k in (1, 3, 7))] for i in range(7, len(rows))]
    table = np.array([r for r in sample if None not in r], float)
    left = []
    for size in (4, 7):
        design = np.column_stack((np.ones(len(table)), table[:, 1:size]))
        left.append(((table[:, 0] - design @ np.linalg.lstsq(design, table[:, 0], rcond=None)[0]) ** 2).sum())
    return len(table), (left[0] - left[1]) / 3 / (left[1] / (len(table) - 7))


def test_causality_equals_two_least_squares_fits(spark):
    rng = np.random.default_rng(5)
    rows, mood = [], rng.normal(size=80)
    for day in range(80):
        vol = None if day == 30 else float(0.02 + 0.01 * rng.random() + 0.01 * abs(mood[day - 1]))
        rows.append({"asset_id": 1, "date": DAY + dt.timedelta(day), "realized_vol": vol, "price": None, "vader_score": float(abs(mood[day])),
                     "post_count": 1, "news_sentiment": float("nan") if day == 9 else 1e6 * float(rng.random())})
    constant = [r | {"asset_id": 2, "vader_score": 0.1, "news_sentiment": r["realized_vol"]} for r in rows]
    short = [r | {"asset_id": 3} for r in rows[:10]]
    df = spark.createDataFrame([tuple(r.values()) for r in rows + constant + short + rows[:5]], PANEL)
    got = {(r.asset_id, r.source): (r.n_rows, r.f_stat, r.p_value) for r in causality.causality_frame(df).collect()}
    rows[9]["news_sentiment"] = None
    for source, column in panel.SENTIMENT_SOURCES.items():
        n, f = _by_least_squares(rows, column)
        assert got[1, source][:2] == (n, pytest.approx(f, rel=1e-8))
    assert got[1, "comments"][2] < 0.001 < 0.02 < got[1, "news"][2]
    assert got[2, "comments"] == (69, None, None)
    assert got[3, "comments"] == (3, None, None) and len(got) == 6


def test_any_gap_policy_drops_rows_after_lagging(spark):
    rows = [(1, DAY + dt.timedelta(n), 0.01 * (n + 1), None if n == 8 else 5.0, 0.5, 1, float("nan") if n in (8, 9) else 0.1) for n in range(12)]
    df = panel.known_panel_rows(spark.createDataFrame(rows + rows[:2], PANEL))
    assert [r.date.day for r in panel.design_frame(df).orderBy("date").collect()] == [8, 9, 10, 11, 12]
    assert [r.date.day for r in panel.design_frame(df, drop_any_gap=True).orderBy("date").collect()] == [8, 11, 12]
    assert [tuple(r) for r in panel.row_loss_frame(df).collect()] == [(1, 12, 5, 3, 1, 0, 2)]


def test_comments_count_for_every_asset_they_mention(spark):
    assets = spark.createDataFrame([(1, "XBT", "Bit Gold"), (2, "ON", "On"), (3, "!!", ""), (4, "GOLD", "Gold Bar")], "asset_id long, symbol string, name string")
    lexicon = spark.createDataFrame([("good", 2.0, "valence"), ("bad", -2.0, "valence")], "word string, valence double, kind string")
    noon = dt.datetime(2021, 3, 1, 12)
    bodies = ["good XBT, XBT and BIT gold", "bad xbt", "bad bit  GOLD bar!", "on and on", "", None, "bit of gold"]
    rows = [(n, noon, body) for n, body in enumerate(bodies)] + [(9, None, "good XBT")]
    comments = spark.createDataFrame(rows, "comment_id long, datetime timestamp, body string")
    got = {r.asset_id: (r.date, r.post_count, round(r.vader_score, 9)) for r in mentions.asset_sentiment_frame(comments, assets, lexicon).collect()}
    assert got == {1: (DAY, 2, 0.0), 2: (DAY, 1, 0.0), 4: (DAY, 1, round(-2 / 19 ** 0.5, 9))}


def test_causality_covers_every_asset(spark, sf_tiny):
    daily = read_table(spark, sf_tiny, "daily_panel")
    assert causality.causality_frame(daily).count() == 2 * daily.select("asset_id").distinct().count()


def test_few_tokens_may_begin_a_phrase(spark):
    assets = spark.createDataFrame([(1, "XBT", "Green Coin"), (2, "LMN", "Lemon")], "asset_id long, symbol string, name string")
    may_begin = mentions.first_token_test(mentions.asset_phrases(assets))
    words = spark.createDataFrame([(w,) for w in ("XBT", "LMN", "green", "lemon", "xbt", "Green", "coin", "the")], "w string")
    got = {kind: {r.w for r in words.filter(may_begin(kind, F.col("w"))).collect()} for kind in ("symbol", "name")}
    assert got == {"symbol": {"XBT", "LMN"}, "name": {"green", "lemon"}}


def test_long_comments_are_searched_from_the_first_token_of_a_phrase(spark):
    assets = spark.createDataFrame([(1, "XBT", "Green Coin")], "asset_id long, symbol string, name string")
    lexicon = spark.createDataFrame([("good", "valence", 1.0)], "word string, kind string, valence double")
    bodies = ["a " * 5000 + "GREEN , coin!", "green", "coin green", "good xbt", "good 'XBT'"]
    comments = spark.createDataFrame([(i, dt.datetime(2021, 3, 1, 12), b) for i, b in enumerate(bodies)],
                                     "comment_id long, datetime timestamp, body string")
    rows = mentions.asset_sentiment_frame(comments, assets, lexicon).collect()
    assert [(r.asset_id, r.post_count, r.vader_score) for r in rows] == [(1, 2, 0.125)]
