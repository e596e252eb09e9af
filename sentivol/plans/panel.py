"""Daily modelling tables: assembly, validation, lags, splits, folds, windows and baselines.

Everything here works on daily rows per asset, aggregated from raw prices
and text first.  Each asset is one series; windows partition by the asset,
so all assets are processed in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.operators import metrics, series
from sentivol.plans import comments, news, prices
from sentivol.schemas import RAW_TABLES
from sentivol.sources.tables import read_table, require_columns, table_path

PANEL_KEYS = ["asset_id"]
# Rows of one asset and date are ordered by realized_vol then price (nulls first);
# the remaining columns only make the order total.
def panel_order() -> list[Column]:
    return [
        F.col("date").asc(),
        F.col("realized_vol").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("vader_score").asc_nulls_first(),
        F.col("post_count").asc_nulls_first(),
        F.col("news_sentiment").asc_nulls_first(),
    ]
LAGS = (1, 3, 7)
LAGGED_SOURCES = ("realized_vol", "vader_score")
FEATURES = [f"{c}_lag{k}" for c in LAGGED_SOURCES for k in LAGS]
PANEL_REQUIRED = {"asset_id": "bigint", "date": "date", "realized_vol": "double",
                  "vader_score": "double"}


def panel_rows(panel: DataFrame) -> DataFrame:
    """The landed daily panel with rows repeated whole counted once.

    Hash-partitioned by asset first: the de-duplication and every later
    per-asset window then share that one shuffle.
    """
    require_columns(panel, PANEL_REQUIRED)
    return panel.repartition(*PANEL_KEYS).dropDuplicates()


def load_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_rows(read_table(spark, source_dir, "daily_panel"))


# ---------------------------------------------------------------- assembly

def daily_table_frame(log_vol: DataFrame, social: DataFrame, news_daily: DataFrame) -> DataFrame:
    """One row per log-volatility row with that day's comment and news sentiment (0 when absent)."""
    base = log_vol.select("symbol", "export_id", "date",
                          F.col("daily_volatility_log").alias("realized_vol"),
                          F.col("close").alias("price"),
                          news.normalized_symbol(F.col("symbol")).alias("_sym"))
    social = social.select("date", "vader_score", "post_count")
    news_daily = news_daily.select(F.col("symbol").alias("_sym"), "date", "news_sentiment")
    joined = base.join(social, "date", "left").join(news_daily, ["_sym", "date"], "left")
    return joined.select(
        "symbol", "export_id", "date", "realized_vol", "price",
        F.coalesce("vader_score", F.lit(0.0)).alias("vader_score"),
        F.coalesce("post_count", F.lit(0)).cast("long").alias("post_count"),
        F.coalesce("news_sentiment", F.lit(0.0)).alias("news_sentiment"))


def daily_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Winsorized log volatility, close, comment sentiment, post count and news sentiment per day.

    Written as header CSV for hand-over; the returned rows are read back.
    """
    log_vol = prices.log_volatility_frame(
        prices.vendor_bars_frame(read_table(spark, source_dir, "quote_exports")))
    social = comments.daily_sentiment_frame(comments.scored_comments(spark, source_dir))
    news_daily = news.daily_news_sentiment(spark, source_dir)
    table = daily_table_frame(log_vol, social, news_daily)
    staged = runtime.cut_lineage(table)
    path = runtime.output_path(spark, "daily_table_csv", output_dir)
    news.write_csv(staged, path)
    return news.read_csv(spark, path, staged.schema)


def sentiment_volatility_frame(simple_vol: DataFrame, social: DataFrame) -> DataFrame:
    joined = simple_vol.join(social.select("date", "vader_score"), "date", "left")
    filled = joined.select(
        "symbol", "export_id", "date",
        F.coalesce("vader_score", F.lit(0.0)).alias("sentiment_score"),
        F.col("daily_volatility_simple").alias("volatility"))
    w = series.series_window(["symbol"], ["date", "export_id"])
    lagged = filled.withColumns({
        "sentiment_lag1": F.lag("sentiment_score").over(w),
        "volatility_lag1": F.lag("volatility").over(w),
        "_pos": F.row_number().over(w),
    })
    return lagged.filter(F.col("_pos") > 1).drop("_pos")


def sentiment_volatility_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily comment sentiment joined to each symbol's simple volatility, with previous-day lags."""
    simple_vol = prices.simple_volatility_frame(
        prices.vendor_bars_frame(read_table(spark, source_dir, "quote_exports")))
    social = comments.daily_sentiment_frame(comments.scored_comments(spark, source_dir))
    return sentiment_volatility_frame(simple_vol, social)


# ---------------------------------------------------------------- design and validation

def lagged_frame(panel: DataFrame, lags=LAGS, sources=LAGGED_SOURCES, log_target: bool = True) -> DataFrame:
    """The panel with the (log) target ``y``, lags of ``sources`` and ``seq``, the row's place in its asset's series.

    Lag columns of the target carry the target's name, ``realized_vol_lag1`` etc.,
    and hold the lagged (log) target.
    """
    target = F.log1p("realized_vol") if log_target else F.col("realized_vol")
    logged = panel.withColumn("y", target)
    renamed = {"realized_vol": "y"}
    w = series.series_window(PANEL_KEYS, panel_order())
    return logged.withColumns({
        **{f"{c}_lag{k}": F.lag(renamed.get(c, c), k).over(w) for c in sources for k in lags},
        "seq": F.row_number().over(w)})


def all_known(columns) -> Column:
    """Whether none of the columns is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def design_frame(panel: DataFrame, lags=LAGS, sources=LAGGED_SOURCES, keep_seq: bool = False,
                 log_target: bool = True, drop_any_gap: bool = False) -> DataFrame:
    """Log target and its and sentiment's lags per asset; incomplete rows dropped after lagging.

    ``keep_seq`` keeps ``seq``, so later steps can order rows that share a date exactly as here.
    ``drop_any_gap`` also drops rows with a null in any column of the panel, though no feature needs that day's value.
    """
    features = [f"{c}_lag{k}" for c in sources for k in lags]
    cols = ["asset_id", "date", "y", *features] + (["seq"] if keep_seq else [])
    needed = ["y", *features] + (panel.columns if drop_any_gap else [])
    return lagged_frame(panel, lags, sources, log_target).filter(all_known(needed)).select(*cols)


def design_matrix(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecasting design matrix: log target and lags 1, 3 and 7 of volatility and sentiment."""
    return design_frame(load_panel(spark, source_dir))


# All columns of the panel that can feed a forecast, in the order of the design's columns.
ALL_SOURCES = ("realized_vol", "price", "vader_score", "post_count", "news_sentiment")


def known_panel_rows(panel: DataFrame) -> DataFrame:
    """The panel's distinct rows, with undefined numbers as nulls."""
    known = [F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in panel.dtypes]
    return panel_rows(panel.select(*known))


def all_source_design_frame(panel: DataFrame) -> DataFrame:
    """The design with lags of every source; undefined numbers count as missing."""
    return design_frame(known_panel_rows(panel), sources=ALL_SOURCES)


def all_source_design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasting design matrix with lags of volatility, price, comments, posts and news."""
    return all_source_design_frame(read_table(spark, source_dir, "daily_panel"))


def row_loss_frame(panel: DataFrame) -> DataFrame:
    """Per asset, rows that the design keeps, and how many of them a gap in a same-day column would cost.

    Counts both policies of ``design_frame``: ``n_design_rows`` without and ``n_complete_rows`` with ``drop_any_gap``.
    """
    usable = all_known(["y", *FEATURES])
    lost = lambda c, name: F.count_if(usable & F.col(c).isNull()).alias(name)
    return lagged_frame(known_panel_rows(panel)).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(usable).alias("n_design_rows"),
        F.count_if(usable & all_known(ALL_SOURCES)).alias("n_complete_rows"),
        lost("price", "lost_price"), lost("vader_score", "lost_vader"), lost("news_sentiment", "lost_news"))


def design_row_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training days lost per asset if a gap in any column drops the row, and the columns that cost them."""
    return row_loss_frame(read_table(spark, source_dir, "daily_panel"))


def positioned_panel(panel: DataFrame) -> DataFrame:
    return series.add_positions(panel, PANEL_KEYS, panel_order())


def chronological_split(spark: SparkSession, source_dir: str, train: float = 0.8) -> DataFrame:
    """Each asset's earliest 80 percent of days train, the rest test; never shuffled."""
    pos = positioned_panel(load_panel(spark, source_dir))
    return pos.select("asset_id", "date", "position",
                      series.split_label(F.col("position"), F.col("n"), train).alias("split"))


def expanding_folds(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Five expanding-window time-series folds per asset, training always before testing."""
    pos = positioned_panel(load_panel(spark, source_dir))
    folds = series.expanding_folds(pos.select("asset_id", "date", "position", "n"), k)
    return folds.select("asset_id", "fold", "position", "date", "role")


def rolling_windows(spark: SparkSession, source_dir: str, size: int = 50) -> DataFrame:
    """Walk-forward windows: for each day after the first ``size``, the preceding days train."""
    pos = positioned_panel(load_panel(spark, source_dir))
    wins = series.rolling_windows(pos.select("asset_id", "date", "position", "n"), size)
    return wins.select("asset_id", "window", "position", "date", "role")


def persistence_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of 'tomorrow equals today' per asset and pooled: the baseline to beat."""
    panel = load_panel(spark, source_dir).filter(F.col("realized_vol").isNotNull())
    w = series.series_window(PANEL_KEYS, panel_order())
    fc = panel.withColumn("forecast", F.lag("realized_vol").over(w)).filter(
        F.col("forecast").isNotNull())
    return metrics.regression_metrics(fc, "realized_vol", "forecast", PANEL_KEYS)


def log_mean_baseline_metrics(spark: SparkSession, source_dir: str, span: int = 3) -> DataFrame:
    """Error of exp(mean of the last three log1p volatilities) - 1, per asset and pooled."""
    panel = load_panel(spark, source_dir).filter(F.col("realized_vol").isNotNull())
    w = series.series_window(PANEL_KEYS, panel_order()).rowsBetween(-span, -1)
    logged = F.log1p("realized_vol")
    fc = panel.withColumns({"_m": F.avg(logged).over(w), "_c": F.count(logged).over(w)})
    fc = fc.filter(F.col("_c") == span).withColumn("forecast", F.expm1("_m"))
    return metrics.regression_metrics(fc, "realized_vol", "forecast", PANEL_KEYS)


def guarded_corr(y: str, x: str, name: str) -> list[Column]:
    """``n_<name>``, the rows where both are non-null, and their Pearson correlation.

    The correlation is null with fewer than two such rows or a constant side.
    """
    both = F.col(y).isNotNull() & F.col(x).isNotNull()
    yv, xv = F.when(both, F.col(y)), F.when(both, F.col(x))
    n = F.count_if(both)
    ok = (n >= 2) & (F.var_pop(yv) > 0) & (F.var_pop(xv) > 0)
    return [n.alias(f"n_{name}"), F.when(ok, F.corr(yv, xv)).alias(f"corr_{name}")]


def sentiment_volatility_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each day's volatility with the previous day's sentiment, per asset."""
    panel = load_panel(spark, source_dir)
    w = series.series_window(PANEL_KEYS, panel_order())
    lagged = panel.withColumns({"vader_lag1": F.lag("vader_score").over(w),
                                "news_lag1": F.lag("news_sentiment").over(w)})
    return lagged.groupBy("asset_id").agg(*guarded_corr("realized_vol", "vader_lag1", "vader"),
                                          *guarded_corr("realized_vol", "news_lag1", "news"))


# Sentiment columns of the panel profiled against volatility, by the name of their source.
SENTIMENT_SOURCES = {"comments": "vader_score", "news": "news_sentiment"}
MAX_LEAD_LAG = 7


def lead_lag_profile_frame(panel: DataFrame, max_lag: int = MAX_LEAD_LAG) -> DataFrame:
    """Per asset, source and lag ``k``: correlation of volatility with sentiment ``k`` rows earlier.

    The panel has one row per day, so ``k`` rows are ``k`` days when no day is
    missing; rows of one date are ordered as in the design matrix.  All lags
    come from one sorted window pass, and the per-asset aggregation reuses the
    panel's partitioning by asset, so the job shuffles the panel once.
    """
    w = series.series_window(PANEL_KEYS, panel_order())
    shifted = {f"_{src}_{k}": (F.lag(col, k).over(w) if k else F.col(col))
               for src, col in SENTIMENT_SOURCES.items() for k in range(max_lag + 1)}
    aggs = [c for name in shifted for c in guarded_corr("realized_vol", name, name)]
    wide = panel.withColumns(shifted).groupBy("asset_id").agg(*aggs)
    cells = [F.struct(F.lit(src).alias("source"), F.lit(k).alias("lag"),
                      F.col(f"n__{src}_{k}").alias("n"), F.col(f"corr__{src}_{k}").alias("correlation"))
             for src in SENTIMENT_SOURCES for k in range(max_lag + 1)]
    return wide.select("asset_id", F.explode(F.array(*cells)).alias("c")).select("asset_id", "c.*")


def sentiment_lead_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far comment and news sentiment lead volatility: correlations at lags 0 to 7, per asset."""
    return lead_lag_profile_frame(load_panel(spark, source_dir))


def source_agreement_frame(panel: DataFrame) -> DataFrame:
    """Per asset and month: days with both sentiments, how many agree in sign, and their correlation."""
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    pairs = panel.select("asset_id", F.trunc("date", "month").alias("month"), known("vader_score").alias("v"),
                         known("news_sentiment").alias("n"))
    n_pairs, correlation = guarded_corr("v", "n", "pairs")
    same = F.count_if(F.signum("v") == F.signum("n"))
    return (pairs.groupBy("asset_id", "month").agg(n_pairs, same.alias("n_same_sign"), correlation.alias("correlation"))
            .select("asset_id", "month", "n_pairs", "n_same_sign",
                    F.when(F.col("n_pairs") > 0, F.col("n_same_sign") / F.col("n_pairs")).alias("same_sign_share"), "correlation"))


def sentiment_source_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether comments and news carry the same signal, month by month, before both feed a forecast."""
    return source_agreement_frame(load_panel(spark, source_dir))


def daily_panel_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per asset: rows, distinct days, repeated rows, span, missing days and null counts.

    Fails when a required column is missing or ``date`` is not a date.
    """
    panel = read_table(spark, source_dir, "daily_panel")
    require_columns(panel, PANEL_REQUIRED)
    everything = F.struct(*[F.col(c) for c in panel.columns])
    out = panel.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date").alias("n_days"),
        F.count_distinct(everything).alias("_distinct"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("realized_vol").isNull()).alias("null_target"),
        F.count_if(F.col("vader_score").isNull()).alias("null_vader"),
        F.count_if(F.col("news_sentiment").isNull()).alias("null_news"))
    span = F.datediff("last_date", "first_date") + F.lit(1)
    return out.select(
        "asset_id", "n_rows", "n_days",
        (F.col("n_rows") - F.col("_distinct")).alias("repeated_rows"),
        "first_date", "last_date",
        (span - F.col("n_days")).cast("long").alias("missing_days"),
        "null_target", "null_vader", "null_news")


def raw_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of every raw table.

    One aggregation per table counts all its columns at once; the counts are
    turned into rows with ``unpivot``.
    """
    parts = []
    for name in RAW_TABLES:
        df = spark.read.parquet(table_path(source_dir, name))
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                        *[F.count(F.col(c)).alias(c) for c in df.columns])
        long = counts.unpivot(["n_rows"], df.columns, "column_name", "n_non_null")
        types = spark.createDataFrame([(c, t) for c, t in df.dtypes],
                                      "column_name string, data_type string")
        parts.append(long.join(F.broadcast(types), "column_name")
                     .select(F.lit(name).alias("table_name"), "column_name", "data_type",
                             "n_rows", "n_non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
