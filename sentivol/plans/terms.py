"""Words whose use in comments goes with volatile days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.functions.text import lexicon_tokens
from sentivol.functions.times import utc_date
from sentivol.plans import comments, panel
from sentivol.sources.tables import read_table


def volatile_days(daily_panel: DataFrame) -> DataFrame:
    """Per date with a volatility, its mean over all assets ranked: ``volatile`` marks the top tenth.

    The window spans all dates, which the calendar bounds to a few thousand rows.
    """
    known = F.when(~F.isnan("realized_vol"), F.col("realized_vol"))
    days = daily_panel.groupBy("date").agg(F.avg(known).alias("volatility")).filter("volatility is not null")
    larger = F.rank().over(Window.orderBy(F.col("volatility").desc())) - 1
    return days.select("date", (10 * larger < F.count(F.lit(1)).over(Window.partitionBy())).alias("volatile"))


def term_odds_frame(cleaned: DataFrame, days: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How much likelier each term is in comments written the day before a volatile day.

    ``cleaned`` has ``datetime`` and ``cleaned_body``, ``days`` comes from ``volatile_days`` and
    ``stop_words`` has ``word``.  A comment counts a term once.
    """
    before = days.select(F.date_sub("date", 1).alias("written"), "volatile")
    grouped = cleaned.withColumn("written", utc_date(F.col("datetime"))).join(before, "written")
    # a null beside each comment's terms counts the comments themselves
    terms = F.concat(F.array_distinct(lexicon_tokens(F.coalesce("cleaned_body", F.lit("")))), F.array(F.lit(None).cast("string")))
    counts = runtime.cut_lineage(grouped.select("volatile", F.explode(terms).alias("term")).groupBy("term").agg(
        F.count_if("volatile").alias("n_before_volatile"), F.count_if(~F.col("volatile")).alias("n_before_other")))
    total = counts.filter("term is null").first() or (None, 0, 0)
    log_odds = lambda n, all_comments: F.ln((F.col(n) + 0.5) / (F.lit(all_comments) - F.col(n) + 0.5))
    return (counts.filter("term is not null")
            .join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
            .withColumn("log_odds", F.round(log_odds("n_before_volatile", total[1]) - log_odds("n_before_other", total[2]), 6)))


def volatile_day_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terms of all comments by how much more often they appear the day before a volatile day."""
    return term_odds_frame(comments.cleaned_comments(spark, source_dir), volatile_days(panel.load_panel(spark, source_dir)),
                           read_table(spark, source_dir, "word_forms").filter("is_stop"))
