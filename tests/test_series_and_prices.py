"""Price cleaning, returns, clipping, splits, folds, windows and metrics on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentivol.functions.numbers import round_half_even_ratio
from sentivol.functions.scores import class_probability, softmax, valid_logits
from sentivol.functions.times import epoch_day_seconds, epoch_to_timestamp, parse_utc_datetime
from sentivol.operators import metrics, series
from sentivol.plans import panel, prices
from sentivol.schemas import QUOTE_EXPORTS

# A small vendor export with one bad close and one bad date, made up for the test.
QUOTES = [
    (1, "T", "2024-01-01", None, None, None, "100", None, "5"),
    (2, "T", "2024-01-02", None, None, None, "110", None, None),
    (3, "T", "2024-01-03", None, None, None, "oops", None, "7"),
    (4, "T", "2024-01-04", None, None, None, "99", None, "1,000"),
    (5, "T", "2024-01-05", None, None, None, " 99 ", None, "2"),
    (6, "T", "2024-01-06", None, None, None, "198", None, "3"),
    (7, "T", "not-a-date", None, None, None, "50", None, "4"),
]


@pytest.fixture()
def quotes(spark):
    return spark.createDataFrame(QUOTES, QUOTE_EXPORTS)


def test_vendor_typing_drops_bad_rows(quotes):
    bars = prices.vendor_bars_frame(quotes).orderBy("export_id").collect()
    assert [r["export_id"] for r in bars] == [1, 2, 4, 5, 6]
    assert [r["volume"] for r in bars] == [5, None, None, 2, 3]


def test_strict_number_rules(spark):
    from sentivol.functions.numbers import strict_double
    values = ["1", "-2.5", "+3.", ".5", "1e3", " 7 ", "", "NaN", "inf", "-", "1,234.50",
              "oops", None, "1e400", "0x10"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_double(F.col("v"))).collect()]
    assert got == [1.0, -2.5, 3.0, 0.5, 1000.0, 7.0, None, None, None, None, None, None, None,
                   None, None]


def test_simple_and_log_volatility(quotes):
    simple = prices.simple_volatility_frame(prices.vendor_bars_frame(quotes)).orderBy("date")
    assert [round(r["simple_return"], 6) for r in simple.collect()] == [0.1, -0.1, 0.0, 1.0]
    logv = prices.log_volatility_frame(prices.vendor_bars_frame(quotes)).orderBy("date").collect()
    assert [round(r["log_return"], 6) for r in logv] == [0.09531, -0.105361, 0.0, 0.693147]
    assert [round(r["daily_volatility_log"], 6) for r in logv] == [0.09531, 0.105361, 0.002859,
                                                                  0.675514]


def test_zero_close_never_gives_an_infinite_return(spark):
    rows = [(1, "Z", "2024-01-01", None, None, None, "0", None, None),
            (2, "Z", "2024-01-02", None, None, None, "5", None, None),
            (3, "Z", "2024-01-03", None, None, None, "10", None, None)]
    bars = prices.vendor_bars_frame(spark.createDataFrame(rows, QUOTE_EXPORTS))
    simple = prices.simple_volatility_frame(bars).collect()
    assert [r["export_id"] for r in simple] == [3]


def test_series_do_not_affect_each_other(spark, quotes):
    other = [(100 + i, "U", f"2024-02-0{i}", None, None, None, str(10 * i), None, None)
             for i in range(1, 5)]
    both = quotes.unionByName(spark.createDataFrame(other, QUOTE_EXPORTS))
    alone = prices.log_volatility_frame(prices.vendor_bars_frame(quotes))
    mixed = prices.log_volatility_frame(prices.vendor_bars_frame(both)).filter(F.col("symbol") == "T")
    assert sorted(alone.collect()) == sorted(mixed.collect())


def test_time_parsing(spark):
    values = ["2019-02-03 10:00:00", "2019-02-03T10:00:00+00:00", "2019-02-03", "2019-02-30 10:00:00",
              "31/12/2018 09:00", "not a date", None, "2019-02-03 10:00:00+01:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_utc_datetime(F.col("v"))).collect()]
    ten = dt.datetime(2019, 2, 3, 10)
    assert got == [ten, ten, dt.datetime(2019, 2, 3), None, None, None, None, None]
    epochs = spark.createDataFrame([(v,) for v in [0, -1, None, 1293840000, 253402300800,
                                                   1_600_000_000_000]], "v long")
    got = [r[0] for r in epochs.select(epoch_to_timestamp(F.col("v"))).collect()]
    assert got == [dt.datetime(1970, 1, 1), None, None, dt.datetime(2011, 1, 1), None, None]
    day = spark.createDataFrame([(dt.date(2011, 1, 1),)], "d date")
    assert day.select(epoch_day_seconds(F.col("d"))).collect()[0][0] == 1293840000


def test_round_half_even_ratio(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 400), (0, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_half_even_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.12, 0.38, 0.01, 0.0, 0.67]


def test_softmax_and_label_mapping(spark):
    df = spark.createDataFrame(
        [(["negative", "neutral", "positive"], [1.0, 2.0, 3.0]),
         (["neutral", "positive", "negative"], [2.0, 3.0, 1.0]),
         (["negative", "neutral", "positive"], [1.0, None, 3.0]),
         (["negative", "neutral"], [1.0, 2.0]),
         (["negative", "neutral", "positive"], [1.0, float("nan"), 3.0])],
        "labels array<string>, logits array<double>")
    p = softmax(F.col("logits"))
    rows = df.select(valid_logits(F.col("labels"), F.col("logits"),
                                  ("negative", "neutral", "positive")).alias("ok"),
                     class_probability(F.col("labels"), p, "negative").alias("neg"),
                     class_probability(F.col("labels"), p, "positive").alias("pos")).collect()
    assert [r["ok"] for r in rows] == [True, True, False, False, False]
    for r in rows[:2]:
        assert r["neg"] == pytest.approx(0.090031, abs=1e-6)
        assert r["pos"] == pytest.approx(0.665241, abs=1e-6)
        assert r["pos"] - r["neg"] == pytest.approx(0.575210, abs=1e-6)


def _positions(spark, n):
    df = spark.createDataFrame([(1, i) for i in range(n)], "k long, position int")
    return df.withColumn("n", F.lit(n).cast("long"))


def test_chronological_split_sizes(spark):
    df = _positions(spark, 7).withColumn(
        "split", series.split_label(F.col("position"), F.col("n"), 0.8))
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts == {"train": 5, "test": 2}


def test_expanding_folds(spark):
    folds = series.expanding_folds(_positions(spark, 20), 5).collect()
    train = sorted(sum(1 for r in folds if r["fold"] == f and r["role"] == "train") for f in range(5))
    assert train == [5, 8, 11, 14, 17]
    for f in range(5):
        tests = [r["position"] for r in folds if r["fold"] == f and r["role"] == "test"]
        trains = [r["position"] for r in folds if r["fold"] == f and r["role"] == "train"]
        assert len(tests) == 3 and max(trains) < min(tests)


def test_rolling_windows(spark):
    rows = series.rolling_windows(_positions(spark, 6), 3).collect()
    by_window = {}
    for r in rows:
        by_window.setdefault(r["window"], {}).setdefault(r["role"], []).append(r["position"])
    assert {w: (sorted(v["train"]), v["test"]) for w, v in by_window.items()} == {
        3: ([0, 1, 2], [3]), 4: ([1, 2, 3], [4]), 5: ([2, 3, 4], [5])}


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 5.0)],
                               "k long, actual double, predicted double")
    rows = {r["k"]: r for r in metrics.regression_metrics(df, "actual", "predicted", ["k"]).collect()}
    for key in (1, None):
        assert rows[key]["rmse"] == pytest.approx(1.154701, abs=1e-6)
        assert rows[key]["mae"] == pytest.approx(0.666667, abs=1e-6)
        assert rows[key]["r2"] == pytest.approx(-1.0)
    const = spark.createDataFrame([(1, 2.0, 1.0), (1, 2.0, 3.0)], "k long, actual double, predicted double")
    assert metrics.regression_metrics(const, "actual", "predicted", ["k"]).collect()[0]["r2"] is None


def test_sentiment_features_fill_before_lag(spark):
    vol = spark.createDataFrame(
        [(1, "T", dt.date(2024, 1, d), 1.0, 0.0, v) for d, v in ((1, 0.1), (2, 0.2), (3, 0.3))],
        "export_id long, symbol string, date date, close double, simple_return double, "
        "daily_volatility_simple double").withColumn("export_id", F.dayofmonth("date").cast("long"))
    social = spark.createDataFrame([(dt.date(2024, 1, 1), 0.5)], "date date, vader_score double")
    rows = panel.sentiment_volatility_frame(vol, social).orderBy("date").collect()
    assert [(r["sentiment_lag1"], r["volatility_lag1"]) for r in rows] == [(0.5, 0.1), (0.0, 0.2)]


def test_design_matrix_counts(spark):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), 0.01 * (i + 1), 1.0, 0.1 * i, 1, 0.0)
            for i in range(30)]
    daily = spark.createDataFrame(rows, "asset_id long, date date, realized_vol double, price double, "
                                        "vader_score double, post_count long, news_sentiment double")
    design = panel.design_frame(panel.panel_rows(daily.unionByName(daily)))
    assert design.count() == 23
    first = design.orderBy("date").first()
    assert first["realized_vol_lag7"] == pytest.approx(__import__("math").log1p(0.01))
