"""Late comments in streams, request plans, design sources and terms, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from landing import land
from sentivol.plans import comments, csv_imports, inference, prices, terms
from sentivol.plans.panel import all_source_design_frame

DAY = 86400


def _comment(comment_id, day, body, score, retrieved=5, forum="f"):
    return {"comment_id": comment_id, "forum": forum, "created_utc": day * DAY, "body": body, "score": score,
            "retrieved_utc": retrieved}


def test_requests_cover_each_missing_day_once(spark):
    until, listed = dt.date(2020, 1, 10), dt.date(2011, 1, 5)
    assets = spark.createDataFrame([(1, "A", dt.date(2000, 1, 1)), (2, "B", listed), (3, "C", dt.date(2021, 1, 1)), (4, "D", until)],
                                   "asset_id long, symbol string, listed date")
    held = [(1, dt.date(2011, 1, 1)), (1, dt.date(2020, 1, 8)), (1, dt.date(2022, 1, 1)), (2, dt.date(2011, 1, 2)), (4, until)]
    plan = prices.request_plan_frame(assets, spark.createDataFrame(held, "asset_id long, date date"), until).collect()
    days = [(r.asset_id, r.from_date + dt.timedelta(days=k)) for r in plan for k in range(r.n_days)]
    every = lambda first: [first + dt.timedelta(days=k) for k in range((until - first).days + 1)]
    want = {(a, d) for a, first in ((1, dt.date(2011, 1, 1)), (2, listed)) for d in every(first)} - set(held)
    assert len(days) == len(set(days)) and set(days) == want
    ends = sorted((r.to_date, r.n_days, r.to_ts) for r in plan if r.asset_id == 1)
    assert ends[-1] == (until, 2, 1578614400) and ends[-2][:2] == (dt.date(2020, 1, 7), 2000)


def test_design_with_all_sources(spark):
    nan = float("nan")
    rows = [(1, dt.date(2020, 1, d), 0.1 * d, float(d), 0.5, d, nan if d == 2 else -0.5) for d in range(1, 12)]
    panel = spark.createDataFrame(rows + rows[:1], "asset_id long, date date, realized_vol double, price double, vader_score double, "
                                                   "post_count long, news_sentiment double")
    got = all_source_design_frame(panel).orderBy("date").collect()
    assert [r.date.day for r in got] == [8, 10, 11]     # the 9th needs the 2nd, whose news value is undefined
    assert (got[0].price_lag7, got[0].post_count_lag3, got[0].y) == (1.0, 5, math.log1p(0.8))


def test_terms_before_volatile_days(spark):
    panel = spark.createDataFrame([(dt.date(2020, 1, d), float(d)) for d in range(1, 21)] + [(dt.date(2020, 1, 21), float("nan"))],
                                  "date date, realized_vol double")
    days = terms.volatile_days(panel)
    assert sorted(r.date.day for r in days.filter("volatile").collect()) == [19, 20]
    at = lambda d: dt.datetime(2020, 1, d, 23)
    rows = [(at(18), "crash crash the"), (at(19), "calm"), (at(17), "crash"), (at(3), "calm"), (at(20), "crash"), (None, "crash"), (at(4), None)]
    stop = spark.createDataFrame([("the",)], "word string")
    got = {r.term: tuple(r)[1:] for r in terms.term_odds_frame(spark.createDataFrame(rows, "datetime timestamp, cleaned_body string"), days, stop).collect()}
    odds = lambda n, of: math.log((n + 0.5) / (of - n + 0.5))
    assert got == {"crash": (1, 1, round(odds(1, 2) - odds(1, 3), 6)), "calm": (1, 1, round(odds(1, 2) - odds(1, 3), 6))}


def test_export_has_no_empty_file_without_adaptive_plans(spark, sf_tiny, out_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        out = comments.comment_chunk_export(spark, sf_tiny, out_dir)
        files = out.groupBy(F.input_file_name()).count().count()
        assert files == len(out.inputFiles()) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_a_changed_lexicon_changes_the_next_run(spark, out_dir):
    land(spark, out_dir, "headlines", [{"headline_id": 1, "symbol": " xbt ", "title": "good"}, {"headline_id": 2, "symbol": "?", "title": "good"}])
    land(spark, out_dir, "assets", [{"asset_id": 1, "symbol": "XBT", "hypothesis": "It rises."}])
    found = []
    for _ in range(2):
        land(spark, out_dir, "lexicon", [{"word": "good", "valence": 1.0 + len(found), "kind": "valence"}])
        rows = inference.headline_zero_shot_inference(spark, out_dir).collect()
        found.append({r.doc_id: r.logits and r.logits[2] for r in rows})
        out_dir = _next_folder(spark, out_dir)
    assert found == [{1: 1.0, 2: None}, {1: 2.0, 2: None}]


def _next_folder(spark, folder):
    """A copy of the headlines and assets beside no lexicon."""
    for table in ("headlines", "assets"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{folder}/next/{table}.parquet")
    return f"{folder}/next"


def test_csv_records_that_do_not_fit_are_set_aside(spark, out_dir):
    os.makedirs(f"{out_dir}/csv")
    with open(f"{out_dir}/csv/a.csv", "w", encoding="utf-8-sig", newline="") as f:
        f.write('export_id,symbol,date,open,high,low,close,adj_close,volume\n1,A,2020-01-01,,,,"1,234.50",,\n'
                '2,A,2020-01-02,1,1,1,2.5,,7\nx,A,2020-01-02,1,1,1,2.5,,7\n3,A\n')
    assert [(r.export_id, r.close, r.volume) for r in csv_imports.import_vendor_quotes(spark, f"{out_dir}/csv", out_dir).collect()] == [(2, 2.5, 7)]
    unfit = spark.read.parquet(f"{out_dir}/quote_exports_quarantine/*")
    assert sorted(r[0].strip() for r in unfit.collect()) == ["3,A", "x,A,2020-01-02,1,1,1,2.5,,7"]
