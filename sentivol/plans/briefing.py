"""What people wrote on an asset's most volatile days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.functions.text import SPACE
from sentivol.functions.times import utc_date
from sentivol.plans import comments, news
from sentivol.sources.tables import read_table

ITEMS = 5
#: Bodies that a forum shows in place of a removed comment.
REMOVED = ("[deleted]", "[removed]")


def most_volatile_dates(daily_panel: DataFrame, percent: int = 1) -> DataFrame:
    """``asset_id`` and ``date`` where fewer than ``percent`` percent of the asset's dates were more volatile."""
    known = F.when(~F.isnan("realized_vol"), F.col("realized_vol"))
    days = daily_panel.groupBy("asset_id", "date").agg(F.max(known).alias("volatility")).filter("volatility is not null")
    asset = Window.partitionBy("asset_id")
    larger = F.rank().over(asset.orderBy(F.col("volatility").desc())) - 1
    return (days.withColumns({"larger": larger, "n": F.count(F.lit(1)).over(asset)})
            .filter(100 * F.col("larger") < percent * F.col("n")).select("asset_id", "date"))


def _first_items(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first items of each group, ranked; each task passes on no more than that many of a group."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= ITEMS)


def briefing_frame(days: DataFrame, merged: DataFrame, assets: DataFrame, headlines: DataFrame, scores: DataFrame) -> DataFrame:
    """Up to five comments with most votes and five headlines of strongest tone for each of ``days``.

    Comments speak of the whole market, so they are ranked once per date; headlines belong to the asset's symbol.
    """
    written = merged.filter(F.col("body").rlike(f"[^{SPACE}]") & ~F.col("body").isin(*REMOVED)).withColumn("date", utc_date(F.col("datetime")))
    top_comments = _first_items(written.join(days.select("date").distinct(), "date", "left_semi"), ["date"],
                                [F.col("score").desc_nulls_last(), F.col("datetime"), F.col("body")])
    symbol = F.upper(F.trim("symbol"))
    named = days.join(assets.select("asset_id", symbol.alias("symbol")), "asset_id")
    published = headlines.filter("title is not null").select("headline_id", symbol.alias("symbol"), utc_date(F.col("published")).alias("date"), "title")
    wanted = published.join(named.select("symbol", "date").distinct(), ["symbol", "date"], "left_semi").join(scores, "headline_id", "left")
    strength = F.abs(F.round("bart_mnli_bullish_score", 6))
    top_headlines = _first_items(wanted, ["symbol", "date"], [strength.desc_nulls_last(), F.col("headline_id")])
    item = lambda kind, text, weight: ["asset_id", "date", F.lit(kind).alias("kind"), "rank", F.col(text).alias("text"),
                                       F.col(weight).cast("double").alias("weight")]
    return (days.join(top_comments, "date").select(*item("comment", "body", "score"))
            .union(named.join(top_headlines, ["symbol", "date"]).select(*item("headline", "title", "bart_mnli_bullish_score"))))


def volatile_day_briefing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments and headlines of each asset's most volatile days, for an analyst to read."""
    table = lambda name: read_table(spark, source_dir, name)
    days = runtime.cut_lineage(most_volatile_dates(table("daily_panel")))
    return briefing_frame(days, comments.merged_comments(spark, source_dir), table("assets"), table("headlines"),
                          news.bullishness_frame(table("text_logits")))
