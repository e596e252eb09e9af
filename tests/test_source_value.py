"""Comparison of data sources for the volatility forecast, on small rows made up for the test."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from sentivol.plans import panel
from sentivol.plans.source_value import compare_sources, feature_sets, first_test_date, source_forecasts

DAY = datetime.date(2020, 1, 1)


def _design(spark, rows):
    names = feature_sets()["all"]
    schema = "asset_id long, date date, y double, " + ", ".join(f"{c} double" for c in names)
    return spark.createDataFrame([(a, DAY + datetime.timedelta(d), y, *(values.get(c, 0.0) for c in names))
                                  for a, d, y, values in rows], schema)


def test_feature_sets_add_one_source_each():
    sets = feature_sets()
    assert sets["volatility"] == ["realized_vol_lag1", "realized_vol_lag3", "realized_vol_lag7"]
    assert sets["posts"] == sets["volatility"] + ["post_count_lag1", "post_count_lag3", "post_count_lag7"]
    assert len(sets) == 6 and len(sets["all"]) == len(panel.ALL_SOURCES) * 3


def test_test_rows_start_at_the_date_of_the_row_after_four_fifths(spark):
    days = [0, 0, 1, 2, 3, 4, 5, 6, 6, 6]    # position 8 of 10 lies on day 6
    assert first_test_date(_design(spark, [(1, d, 0.1, {}) for d in days])) == DAY + datetime.timedelta(6)
    assert first_test_date(_design(spark, [])) is None
    assert source_forecasts(_design(spark, [])) is None
    assert source_forecasts(_design(spark, [(1, 0, 0.1, {}), (2, 0, 0.2, {})])) is None


def test_the_source_that_drives_volatility_lowers_the_error(spark):
    rng = random.Random(3)
    rows = []
    for asset in (1, 2):
        for day in range(120):
            news = rng.choice([-1.0, 1.0])
            rows.append((asset, day, 0.5 + 0.3 * news, {"news_sentiment_lag1": news, "realized_vol_lag1": rng.random()}))
    forecasts = source_forecasts(_design(spark, rows), rounds=10)
    found = {(r.feature_set, r.asset_id): r for r in compare_sources(forecasts).collect()}
    assert len(found) == 6 * 3
    assert {r.n_test for (_, asset), r in found.items() if asset} == {24}
    assert found["news", None].n_test == 48 and found["news", None].rmse_change < -0.3
    assert found["posts", None].rmse_change == pytest.approx(0, abs=1e-9) == found["volatility", 1].rmse_change


def test_errors_by_hand(spark):
    rows = [("volatility", 1, 1.0, 2.0), ("volatility", 1, 3.0, 3.0), ("news", 1, 1.0, 1.0), ("news", 1, 3.0, 5.0),
            ("volatility", 2, 4.0, 4.0), ("news", 2, 4.0, 5.0)]
    found = {(r.feature_set, r.asset_id): r[2:] for r in compare_sources(spark.createDataFrame(
        rows, "feature_set string, asset_id long, realized_volatility double, predicted_volatility double")).collect()}
    assert found["volatility", 1] == pytest.approx((2, math.sqrt(0.5), 0.5, 0.0))
    assert found["news", 1] == pytest.approx((2, math.sqrt(2), -1.0, 1.0))
    assert found["news", 2] == (1, 1.0, None, None)    # one row has no variance, and volatility alone makes no error
    assert found["news", None][0] == 3 and found["news", None][1] == pytest.approx(math.sqrt(5 / 3))
