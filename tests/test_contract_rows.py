"""Rules of comment, metric and refresh jobs on a few rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentivol.functions.times import parse_utc_datetime
from sentivol.operators.metrics import regression_metrics
from sentivol.plans.comments import comments_by_id, merge_dumps, sentiment_dispersion_frame, time_quartiles_frame
from sentivol.plans.panel import source_agreement_frame
from sentivol.sources.tables import read_table
from sentivol.streaming.prices import current_state, refresh_once

ROW = "src int, comment_id long, forum string, datetime timestamp, body string, score long"
T0, T1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)


def test_merge_keeps_the_first_dump_then_the_smallest_id_then_the_largest_score(spark):
    rows = [(1, 1, "f", T0, "a", 90), (0, 5, "f", T0, "a", 1), (0, 4, "f", T0, "a", None), (0, 4, "f", T0, "a", 7),
            (1, 9, "f", None, None, 3), (1, 8, "f", None, None, 2)]
    got = {(r.datetime, r.body): r.score for r in merge_dumps(spark.createDataFrame(rows, ROW)).collect()}
    assert got == {(T0, "a"): 7, (None, None): 2}


def test_survivor_of_a_comment_id(spark):
    rows = [(0, 1, "g", T1, "b", 5), (0, 1, "f", T0, "z", 5), (0, 1, "f", T0, None, 5), (1, 1, "a", T0, "a", 99),
            (0, 2, "f", None, "x", None), (0, 2, "f", T1, "x", -3)]
    got = sorted(tuple(r) for r in comments_by_id(spark.createDataFrame(rows, ROW)).collect())
    assert got == [(1, "f", T0, 5, None), (2, "f", T1, -3, "x")]


def test_time_quartiles_interpolate(spark):
    times = [(T0 + dt.timedelta(hours=h), "s") for h in (0, 10, 10, 40)] + [(None, "s"), (T1, "t")]
    rows = {r.source: tuple(r)[1:] for r in time_quartiles_frame(spark.createDataFrame(times, "datetime timestamp, source string")).collect()}
    hours = lambda h: T0 + dt.timedelta(hours=h)
    assert rows == {"s": (4, hours(7.5), hours(10), hours(17.5)), "t": (1, T1, T1, T1)}


def test_sentiment_dispersion(spark):
    rows = [(T0.date(), 0.0, 3), (T0.date(), 0.4, 1), (T1.date(), 0.7, 5)]
    got = sentiment_dispersion_frame(spark.createDataFrame(rows, "date date, vader_score double, post_count long")).orderBy("date").collect()
    assert tuple(got[0])[1:] == pytest.approx((2, 4, 0.2, 0.173205, 0.2, 0.1))
    assert tuple(got[1])[1:] == (1, 5, 0.0, 0.0, 0.0, 0.0)


def test_source_agreement(spark):
    nan = float("nan")
    rows = [(1, T0.date(), 0.5, 0.1), (1, T1.date(), -0.5, 0.3), (1, T1.date(), nan, 0.3), (2, T0.date(), None, 0.1)]
    got = source_agreement_frame(spark.createDataFrame(rows, "asset_id long, date date, vader_score double, news_sentiment double"))
    rows = {r.asset_id: tuple(r)[2:] for r in got.collect()}
    assert rows == {1: (2, 1, 0.5, pytest.approx(-1.0)), 2: (0, 0, None, None)}


def test_times_with_a_line_break_are_no_times(spark):
    values = ["2020-01-01 00:00:00", "2020-01-01 00:00:00\n", "2020-01-01\n", "2020-01-01"]
    df = spark.createDataFrame([(v,) for v in values], "t string").select(parse_utc_datetime(F.col("t")))
    assert [r[0] for r in df.collect()] == [T0, None, None, T0]


def test_metrics_have_a_pooled_row_without_forecasts(spark):
    empty = spark.createDataFrame([], "asset_id long, y double, p double")
    assert [(r.asset_id, r.n, r.rmse) for r in regression_metrics(empty, "y", "p", ["asset_id"]).collect()] == [(None, 0, None)]


def test_missing_column_fails(spark, out_dir):
    spark.createDataFrame([(1, T0.date())], "asset_id long, date date").write.parquet(f"{out_dir}/daily_panel.parquet")
    with pytest.raises(ValueError, match="vader_score"):
        read_table(spark, out_dir, "daily_panel")


def test_refresh_takes_late_pages_and_equal_fetch_times(spark, out_dir, sf_tiny):
    pages = read_table(spark, sf_tiny, "price_pages").withColumn("fetched_at", F.lit(T1).cast("timestamp"))
    for part in (pages.filter("page_id % 2 = 1"), pages.filter("page_id % 2 = 0"), pages):
        refresh_once(spark, part, f"{out_dir}/split")
    refresh_once(spark, pages, f"{out_dir}/whole")
    split, whole = (current_state(spark, f"{out_dir}/{name}") for name in ("split", "whole"))
    assert split.count() == whole.count() > 0
    assert split.exceptAll(whole.select(split.columns)).count() == 0
