"""Price jobs: landed API pages and a second vendor's export to daily bars and volatility.

Volatility here is the absolute one-day return, not a rolling standard
deviation.  Log volatility is clipped to each series' own 1st and 99th
percentiles; the clipping bounds come from the whole series unless a job
says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.functions.numbers import strict_double, strict_long
from sentivol.functions.times import epoch_day_seconds, strict_date
from sentivol.operators import series
from sentivol.sources import price_pages as pp
from sentivol.sources.tables import read_table

VENDOR_ORDER = ["date", "export_id"]
LOWER_Q, UPPER_Q = 0.01, 0.99


# ---------------------------------------------------------------- vendor export

def type_vendor_rows(quotes: DataFrame) -> DataFrame:
    """Parse every export row, keeping the parse results and a drop reason."""
    typed = quotes.select(
        "export_id", "symbol",
        strict_date(F.col("date")).alias("date"),
        strict_double(F.col("open")).alias("open"),
        strict_double(F.col("high")).alias("high"),
        strict_double(F.col("low")).alias("low"),
        strict_double(F.col("close")).alias("close"),
        strict_long(F.col("volume")).alias("volume"),
        F.col("date").alias("raw_date"), F.col("close").alias("raw_close"),
    )
    bad_date = F.col("date").isNull()
    bad_close = F.col("close").isNull()
    reason = F.concat_ws(",", F.when(bad_date, F.lit("bad_date")),
                         F.when(bad_close, F.lit("bad_close")))
    return typed.withColumns({"bad_date": bad_date, "bad_close": bad_close,
                              "reason": F.when(bad_date | bad_close, reason)})


def vendor_bars_frame(quotes: DataFrame) -> DataFrame:
    """Typed daily bars from the vendor export; rows with a bad date or close are dropped."""
    typed = type_vendor_rows(quotes)
    return (typed.filter(F.col("reason").isNull())
                 .select("export_id", "symbol", "date", "open", "high", "low", "close", "volume"))


def write_vendor_bars(quotes: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the typed bars, and a quarantine table of the rows with a bad date or close."""
    spark = quotes.sparkSession
    typed = type_vendor_rows(quotes).cache()
    quarantine = typed.filter(F.col("reason").isNotNull()).select(
        "export_id", "symbol", "raw_date", "raw_close", "reason")
    runtime.write_and_read(quarantine, runtime.output_path(spark, "vendor_quarantine", output_dir))
    bars = (typed.filter(F.col("reason").isNull())
                 .select("export_id", "symbol", "date", "open", "high", "low", "close", "volume"))
    out = runtime.write_and_read(bars, runtime.output_path(spark, "vendor_bars", output_dir))
    typed.unpersist()
    return out


def vendor_bars(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type the vendor's string export; quarantine rows with a bad date or close, with the reason."""
    return write_vendor_bars(read_table(spark, source_dir, "quote_exports"), output_dir)


def price_cleaning_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol: export rows read, kept and dropped, and how many had a bad date or close."""
    typed = type_vendor_rows(read_table(spark, source_dir, "quote_exports"))
    return (typed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.count_if(F.col("bad_date")).alias("bad_date"),
        F.count_if(F.col("bad_close")).alias("bad_close"))
        .select("symbol", "rows_in", "rows_kept",
                (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
                "bad_date", "bad_close"))


def simple_volatility_frame(bars: DataFrame) -> DataFrame:
    with_returns = series.add_returns(bars, "close", ["symbol"], VENDOR_ORDER)
    return (with_returns.filter(F.col("simple_return").isNotNull())
            .select("export_id", "symbol", "date", "close", "simple_return",
                    F.abs("simple_return").alias("daily_volatility_simple")))


def simple_volatility(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily simple return and its absolute value per symbol, from cleaned vendor closes."""
    bars = vendor_bars_frame(read_table(spark, source_dir, "quote_exports"))
    out = simple_volatility_frame(bars)
    return runtime.write_and_read(out, runtime.output_path(spark, "simple_volatility", output_dir))


def log_returns_frame(bars: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows with a previous row and a positive, finite price ratio, with their log return."""
    with_returns = series.add_returns(bars, "close", keys, order)
    return (with_returns.filter(F.col("log_return").isNotNull())
            .withColumn("abs_log_return", F.abs("log_return")))


def winsorized_log_volatility(returns: DataFrame, keys: list[str]) -> DataFrame:
    """Clip |log return| to each series' whole-history 1st and 99th percentiles."""
    bounds = series.percentile_bounds(F.col("abs_log_return"), LOWER_Q, UPPER_Q, keys)
    return (returns.withColumn("_b", bounds)
            .withColumn("daily_volatility_log",
                        series.clip(F.col("abs_log_return"), F.col("_b")[0], F.col("_b")[1]))
            .drop("_b"))


def log_volatility_frame(bars: DataFrame) -> DataFrame:
    returns = log_returns_frame(bars, ["symbol"], VENDOR_ORDER)
    return (winsorized_log_volatility(returns, ["symbol"])
            .select("export_id", "symbol", "date", "close", "log_return", "daily_volatility_log"))


def log_volatility(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily log return per symbol and |log return| clipped to the symbol's 1st/99th percentiles."""
    bars = vendor_bars_frame(read_table(spark, source_dir, "quote_exports"))
    out = log_volatility_frame(bars)
    return runtime.write_and_read(out, runtime.output_path(spark, "log_volatility", output_dir))


def volatility_quantile_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 1st and 99th percentile of |daily log return| per symbol: the clipping bounds."""
    bars = vendor_bars_frame(read_table(spark, source_dir, "quote_exports"))
    returns = log_returns_frame(bars, ["symbol"], VENDOR_ORDER)
    return (returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.percentile("abs_log_return", F.array(F.lit(LOWER_Q), F.lit(UPPER_Q))).alias("_b"))
        .select("symbol", "n_returns", F.col("_b")[0].alias("lower"), F.col("_b")[1].alias("upper")))


def approx_volatility_quantiles(spark: SparkSession, source_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of |daily log return| per symbol.

    ``percentile_approx`` keeps a bounded sketch per group instead of every
    value, so it suits very many or very long series; with the default
    accuracy the rank error is at most n / 10000.
    """
    bars = vendor_bars_frame(read_table(spark, source_dir, "quote_exports"))
    returns = log_returns_frame(bars, ["symbol"], VENDOR_ORDER)
    probs = F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))
    return (returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.percentile_approx("abs_log_return", probs, accuracy).alias("_q"))
        .select("symbol", "n_returns", F.col("_q")[0].alias("q01"),
                F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q99")))


def train_only_winsorized_volatility(spark: SparkSession, source_dir: str,
                                     train: float = 0.8) -> DataFrame:
    """Clip |log return| with bounds fitted on each symbol's training rows only.

    Positions and the split come from one window over the symbol; the bounds
    are percentiles over the training rows (test rows masked to null), so no
    test-period return can move them.
    """
    bars = vendor_bars_frame(read_table(spark, source_dir, "quote_exports"))
    returns = log_returns_frame(bars, ["symbol"], VENDOR_ORDER)
    positioned = series.add_positions(returns, ["symbol"], VENDOR_ORDER)
    split = series.split_label(F.col("position"), F.col("n"), train)
    masked = F.when(split == F.lit("train"), F.col("abs_log_return"))
    bounds = series.percentile_bounds(masked, LOWER_Q, UPPER_Q, ["symbol"])
    out = (positioned.withColumns({"split": split, "_b": bounds})
           .filter(F.col("_b").isNotNull() & F.col("_b")[0].isNotNull())
           .withColumns({"lower": F.col("_b")[0], "upper": F.col("_b")[1]}))
    return out.select("export_id", "symbol", "date", "split", "lower", "upper",
                      series.clip(F.col("abs_log_return"), F.col("lower"), F.col("upper"))
                      .alias("daily_volatility_log"))


# ---------------------------------------------------------------- API pages

def price_history_state(pages: DataFrame, start: str | None = pp.HISTORY_START) -> DataFrame:
    """Bars table with page provenance: the latest page's bar per asset and day."""
    return pp.latest_bar_per_day(pp.bar_candidates(pp.parse_pages(pages), start))


def price_history_frame(pages: DataFrame, start: str | None = pp.HISTORY_START) -> DataFrame:
    return pp.bars_only(price_history_state(pages, start))


def price_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One daily bar per asset and day since 2011-01-01 from landed API pages.

    Error and empty pages are written to a quarantine table with their
    message; the bars table is written sorted by asset and date.  The parsed pages
    are written first, so that each body is parsed once.
    """
    pages = read_table(spark, source_dir, "price_pages")
    parsed = runtime.write_and_read(pp.parse_pages(pages).drop("body"),
                                    runtime.output_path(spark, "parsed_price_pages", output_dir))
    runtime.write_and_read(pp.quarantined_pages(parsed),
                           runtime.output_path(spark, "price_page_quarantine", output_dir))
    bars = pp.bars_only(pp.latest_bar_per_day(pp.bar_candidates(parsed)))
    return runtime.write_and_read(bars, runtime.output_path(spark, "price_history", output_dir),
                                  sort_within=("asset_id", "date"))


def price_page_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed page: failure, emptiness, earliest bar, whether 2011-01-01 was reached, next cursor."""
    return pp.audit_pages(pp.parse_pages(read_table(spark, source_dir, "price_pages")))


# Days that one API response can hold.
REQUEST_DAYS = 2000


def request_plan_frame(assets: DataFrame, history: DataFrame, until: dt.date) -> DataFrame:
    """Requests for the days up to ``until`` that ``history`` lacks, per asset.

    Gaps lie between neighbouring days of the history, so no calendar is built.  A long gap is
    cut into requests counted back from its last day, the way the API answers.
    """
    start = F.greatest(F.lit(pp.HISTORY_START).cast("date"), F.col("listed"))
    wanted = assets.select("asset_id", "symbol", start.alias("start")).filter(F.col("start") <= F.lit(until))
    held = (wanted.join(history.select("asset_id", "date"), "asset_id")
            .filter(F.col("date").between(F.col("start"), F.lit(until))))
    ends = wanted.withColumn("date", F.date_add(F.lit(until), 1))
    before = F.lag("date").over(series.series_window(["asset_id"], ["date"]))
    gaps = (held.unionByName(ends)
            .select("asset_id", "symbol", F.coalesce(F.date_add(before, 1), "start").alias("first"),
                    F.date_sub("date", 1).alias("last"))
            .filter("first <= last"))
    parts = F.sequence(F.lit(0), F.floor(F.datediff("last", "first") / REQUEST_DAYS).cast("int"))
    to_date = F.date_sub("last", F.col("part") * REQUEST_DAYS)
    return (gaps.withColumn("part", F.explode(parts))
            .select("asset_id", "symbol", F.greatest("first", F.date_sub(to_date, REQUEST_DAYS - 1)).alias("from_date"),
                    to_date.alias("to_date"))
            .select("*", (F.datediff("to_date", "from_date") + 1).alias("n_days"), epoch_day_seconds(F.col("to_date")).alias("to_ts")))


def price_request_plan(spark: SparkSession, source_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The API requests that would complete the price history up to the day of ``run_time``.

    By default that is the time of the latest fetched page; without any page there is nothing to plan from.
    """
    pages = read_table(spark, source_dir, "price_pages")
    latest = F.lit(run_time) if run_time else F.max("fetched_at")
    until = pages.agg(F.to_date(latest)).first()[0]
    return request_plan_frame(read_table(spark, source_dir, "assets"), price_history_frame(pages), until)


def latest_bars(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The last ``k`` daily bars of each asset, ranked 1 for the latest.

    ``row_number`` with a limit filter is planned as a per-partition group
    limit before the shuffle, so only ``k`` rows per asset and task move.
    """
    bars = price_history_frame(read_table(spark, source_dir, "price_pages"))
    w = series.series_window(["asset_id"], [F.col("date").desc()])
    ranked = bars.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("asset_id", "rank", "date", "close", "volumeto")


def bar_volatility_frame(bars: DataFrame) -> DataFrame:
    returns = log_returns_frame(bars, ["asset_id"], ["date"])
    clipped = winsorized_log_volatility(returns, ["asset_id"])
    return clipped.select("asset_id", "symbol", "date", "close", "simple_return",
                          F.abs("simple_return").alias("daily_volatility_simple"),
                          "log_return", "daily_volatility_log")


def bar_volatility(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Simple and winsorized log volatility per asset straight from the API bars."""
    bars = price_history_frame(read_table(spark, source_dir, "price_pages"))
    out = bar_volatility_frame(bars)
    return runtime.write_and_read(out, runtime.output_path(spark, "bar_volatility", output_dir),
                                  sort_within=("asset_id", "date"))


# Trailing spans, in return rows, of the rolling realized volatility.
ROLLING_SPANS = (7, 30)


def rolling_realized_volatility_frame(bars: DataFrame, spans=ROLLING_SPANS) -> DataFrame:
    """Sample standard deviation of log returns over each asset's trailing ``k`` return rows.

    A value appears only once the frame is full (``k`` returns); earlier rows
    get null.  All spans share one window ordering, so Spark computes them in
    one sorted pass per asset, on the partitioning the return lag already made.
    """
    returns = log_returns_frame(bars, ["asset_id"], ["date"])
    w = series.series_window(["asset_id"], ["date"])
    vol_cols = {}
    for k in spans:
        frame = w.rowsBetween(-(k - 1), 0)
        vol_cols[f"realized_vol_{k}d"] = F.when(
            F.count("log_return").over(frame) == k, F.stddev_samp("log_return").over(frame))
    return returns.withColumns(vol_cols).select(
        "asset_id", "symbol", "date", "log_return", *vol_cols)


def rolling_realized_volatility(spark: SparkSession, source_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Per asset and day, realized volatility over the trailing 7 and 30 daily log returns.

    A smoother volatility target than the single-day absolute return; read
    from the API bars and written keyed by asset and date.
    """
    bars = price_history_frame(read_table(spark, source_dir, "price_pages"))
    out = rolling_realized_volatility_frame(bars)
    return runtime.write_and_read(
        out, runtime.output_path(spark, "rolling_realized_volatility", output_dir),
        sort_within=("asset_id", "date"))


def vendor_close_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relative difference between each vendor close and the API close of the same symbol and day."""
    vendor = vendor_bars_frame(read_table(spark, source_dir, "quote_exports"))
    api = price_history_frame(read_table(spark, source_dir, "price_pages"))
    joined = vendor.alias("v").join(
        api.alias("a"),
        (F.col("v.symbol") == F.col("a.symbol")) & (F.col("v.date") == F.col("a.date")))
    rel = F.when(F.col("a.close") != 0,
                 F.abs(F.col("v.close") - F.col("a.close")) / F.col("a.close"))
    return joined.select(F.col("v.export_id").alias("export_id"), F.col("v.symbol").alias("symbol"),
                         F.col("v.date").alias("date"), F.col("a.close").alias("close_api"),
                         F.col("v.close").alias("close_vendor"), rel.alias("rel_diff"))
