"""CSV hand-over, chunked export, streaming restarts and incremental refreshes."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sentivol.plans import comments, news, prices
from sentivol.streaming import prices as stream_prices


def test_csv_round_trip_keeps_nulls_empties_quotes_and_lines(spark, out_dir):
    # Awkward article texts made up for the test.
    rows = [(1, "XBT", "src", dt.datetime(2020, 1, 1, 12), dt.date(2020, 1, 1), "Title, with comma",
             'line one\nline "two"\r\nthree'),
            (2, None, "", dt.datetime(2020, 1, 2), dt.date(2020, 1, 2), "", None),
            (3, " XBT ", "s", dt.datetime(2020, 1, 3), dt.date(2020, 1, 3), "emoji \U0001F680 ü 日本",
             "  leading and trailing  "),
            (4, "XBT", "s", None, None, '"', "\\back\\slash")]
    df = spark.createDataFrame(rows, news.MODEL_INPUT_SCHEMA)
    path = os.path.join(out_dir, "handover")
    news.write_csv(df, path)
    back = news.read_csv(spark, path, news.MODEL_INPUT_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert not raw.startswith(b"\xef\xbb\xbf")


def test_chunked_export_bounds_file_sizes(spark, sf_tiny, out_dir):
    out = comments.comment_chunk_export(spark, sf_tiny, out_dir, rows_per_file=50)
    runs = os.listdir(os.path.join(out_dir, "comment_chunks"))
    assert len(runs) == 1 and runs[0].startswith("run-")
    path = os.path.join(out_dir, "comment_chunks", runs[0])
    sizes = [pq.ParquetFile(os.path.join(path, f)).metadata.num_rows
             for f in os.listdir(path) if f.endswith(".parquet")]
    assert sizes and max(sizes) <= 50 and min(sizes) > 0
    assert sum(sizes) == out.count() == comments.cleaned_comments(spark, sf_tiny).count()


def _page(page_id, fetched, bars, response="Success"):
    body = json.dumps({"Response": response, "Message": "" if response == "Success" else "limit",
                       "Data": {"Data": [{"time": t, "open": c, "high": c, "low": c, "close": c,
                                          "volumefrom": 1.0, "volumeto": 2.0} for t, c in bars]}})
    return {"page_id": page_id, "asset_id": 1, "symbol": "XBT", "request_to_ts": 0,
            "fetched_at": fetched, "body": body}


DAY = 86400
T0 = 1293840000
UTC = dt.timezone.utc
# Landed pages made up for the test: a refetch revises day 1, an error page and a non-JSON body.
PAGES = [
    _page(10, dt.datetime(2022, 1, 1, tzinfo=UTC), [(T0, 1.0), (T0 + DAY, 2.0)]),
    _page(11, dt.datetime(2022, 1, 3, tzinfo=UTC), [(T0 + DAY, 20.0), (T0 + 2 * DAY, 3.0)]),
    _page(12, dt.datetime(2022, 1, 2, tzinfo=UTC), [(T0 + DAY, 200.0), (T0 - DAY, 9.0)]),
    _page(13, dt.datetime(2022, 1, 4, tzinfo=UTC), [], response="Error"),
    {"page_id": 14, "asset_id": 1, "symbol": "XBT", "request_to_ts": 0,
     "fetched_at": dt.datetime(2022, 1, 5, tzinfo=UTC), "body": "<html>not json</html>"},
]


def _write_pages(folder, pages, name):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(pages, schema=pa.schema([
        ("page_id", pa.int64()), ("asset_id", pa.int64()), ("symbol", pa.string()),
        ("request_to_ts", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("body", pa.string())]))
    pq.write_table(table, os.path.join(folder, name))


def _expected_bars():
    return {(dt.date(2011, 1, 1), 1.0), (dt.date(2011, 1, 2), 20.0), (dt.date(2011, 1, 3), 3.0)}


def test_batch_price_history_rules(spark, out_dir):
    source = os.path.join(out_dir, "src")
    os.makedirs(source)
    _write_pages(source, PAGES, "price_pages.parquet")
    bars = prices.price_history(spark, source, out_dir)
    assert {(r["date"], r["close"]) for r in bars.collect()} == _expected_bars()
    audit = {r["page_id"]: r for r in prices.price_page_audit(spark, source).collect()}
    assert audit[13]["is_error"] and audit[13]["message"] == "limit"
    assert audit[14]["is_error"] and audit[14]["bar_count"] == 0
    assert audit[12]["earliest_time"] == T0 - DAY and audit[12]["reached_start"]
    assert not audit[11]["reached_start"] and audit[11]["next_to_ts"] == T0 + DAY - 1


def test_streaming_ingest_restarts_and_ignores_arrival_order(spark, out_dir):
    source = os.path.join(out_dir, "stream_src")
    table = os.path.join(source, "price_pages.parquet")
    # Pages land one file at a time, the winning refetch first.
    _write_pages(table, [PAGES[1]], "part-0.parquet")
    _write_pages(table, [PAGES[3], PAGES[4]], "part-1.parquet")
    first = stream_prices.streaming_price_ingest(spark, source, out_dir, max_files_per_trigger=1)
    assert {(r["date"], r["close"]) for r in first.collect()} == {
        (dt.date(2011, 1, 2), 20.0), (dt.date(2011, 1, 3), 3.0)}
    _write_pages(table, [PAGES[2]], "part-2.parquet")
    _write_pages(table, [PAGES[0]], "part-3.parquet")
    again = stream_prices.streaming_price_ingest(spark, source, out_dir, max_files_per_trigger=1)
    assert {(r["date"], r["close"]) for r in again.collect()} == _expected_bars()
    rerun = stream_prices.streaming_price_ingest(spark, source, out_dir)
    assert sorted(rerun.collect()) == sorted(again.collect())
    quarantine = spark.read.parquet(os.path.join(out_dir, "streaming_price_ingest", "quarantine"))
    assert sorted(r["page_id"] for r in quarantine.collect()) == [13, 14]
