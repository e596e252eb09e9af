"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import os

import pytest

from compare import normalized_rows
from sentivol.plans import comments, news, panel, prices

JOBS = {
    "bar_volatility": prices.bar_volatility,
    "rolling_realized_volatility": prices.rolling_realized_volatility,
    "merge_comments": comments.merge_comments,
    "daily_social_sentiment": comments.daily_social_sentiment,
    "forum_daily_activity": comments.forum_daily_activity,
    "article_sentiment_scores": news.article_sentiment_scores,
    "design_matrix": panel.design_matrix,
    "sentiment_lead_lag_profile": panel.sentiment_lead_lag_profile,
}


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_under_other_shuffle_layouts(spark, odd, name):
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        conf.set("spark.sql.shuffle.partitions", "3")
        conf.set("spark.sql.adaptive.enabled", "false")
        few = normalized_rows([tuple(r) for r in JOBS[name](spark, odd).collect()])
    finally:
        for k, v in saved.items():
            conf.set(k, v)
    usual = normalized_rows([tuple(r) for r in JOBS[name](spark, odd).collect()])
    assert few == usual and usual
