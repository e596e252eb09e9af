"""Comment jobs: merge two overlapping dumps, clean, profile, score and aggregate by day.

The comment corpus is the largest input.  Every step here is either a
per-row expression (cleaning and lexicon scoring run as built-in functions
in the JVM) or a hash aggregation with partial aggregation before the
shuffle, so a hot forum, a hot day or a body repeated thousands of times is
collapsed map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.functions.numbers import round_half_even_ratio
from sentivol.functions.text import clean_for_lexicon, count_chars, count_words
from sentivol.functions.times import epoch_to_timestamp, parse_utc_datetime, utc_date
from sentivol.operators.lexicon import add_lexicon_score
from sentivol.sources.tables import read_table

EPOCH, DATED = 0, 1
CHUNK_ROWS = 100_000


def _lowest_null(c: Column) -> Column:
    """A sort key under which a larger value wins and null loses (for min-based picks)."""
    return F.struct(c.isNull().alias("n"), F.bitwise_not(c).alias("v"))


def epoch_rows(epoch: DataFrame) -> DataFrame:
    """First-dump rows in the common layout (works on batch and streaming frames)."""
    return epoch.select("comment_id", "forum",
                        epoch_to_timestamp(F.col("created_utc")).alias("datetime"),
                        "body", "score", F.lit(EPOCH).alias("src"))


def dated_rows(dated: DataFrame) -> DataFrame:
    """Second-dump rows in the common layout (works on batch and streaming frames)."""
    return dated.select("comment_id", "forum",
                        parse_utc_datetime(F.col("datetime")).alias("datetime"),
                        "body", "score", F.lit(DATED).alias("src"))


def dump_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both dumps in one layout with a parsed UTC ``datetime`` and the dump they came from."""
    return epoch_rows(read_table(spark, source_dir, "comments_epoch")).unionByName(
        dated_rows(read_table(spark, source_dir, "comments_dated")))


def merge_order() -> Column:
    """The smallest wins among rows of one (datetime, body)."""
    return F.struct(F.col("src"), F.col("comment_id"), _lowest_null(F.col("score")))


def merge_dumps(rows: DataFrame) -> DataFrame:
    """One row per distinct (datetime, body), nulls equal.

    The surviving score comes from the first dump when the pair occurs
    there; within a dump the smallest comment_id wins, then the largest
    score.  One aggregation with ``min_by`` over that order, so the result
    never depends on input order.
    """
    return (rows.groupBy("datetime", "body")
            .agg(F.min_by("score", merge_order()).alias("score")))


def merged_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge_dumps(dump_rows(spark, source_dir))


def write_merged(merged: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the corpus sorted by datetime with nulls last.

    The body breaks ties, so the range partitioner can split a large group of untimed rows.
    """
    ordered = merged.orderBy(F.col("datetime").asc_nulls_last(), F.col("body").asc_nulls_last())
    return runtime.write_and_read(ordered, runtime.output_path(merged.sparkSession, "merged_comments", output_dir))


def merge_comments(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge both dumps into one time-stamped corpus without repeated (time, body) pairs."""
    return write_merged(merged_comments(spark, source_dir), output_dir)


def comment_dedup_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read from each dump, kept and dropped by the merge, and rows without a usable time."""
    rows = dump_rows(spark, source_dir)
    inputs = rows.agg(
        F.count_if(F.col("src") == EPOCH).alias("rows_epoch"),
        F.count_if(F.col("src") == DATED).alias("rows_dated"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"))
    kept = merge_dumps(rows).agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(F.col("datetime").isNull()).alias("kept_null_datetime"))
    # Two one-row aggregates side by side: stack them and take each column's value.
    both = inputs.unionByName(kept, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in inputs.columns + kept.columns])
    return both.select(
        "rows_epoch", "rows_dated",
        (F.col("rows_epoch") + F.col("rows_dated")).alias("rows_in"),
        "rows_kept",
        (F.col("rows_epoch") + F.col("rows_dated") - F.col("rows_kept")).alias("rows_dropped"),
        "null_datetime", "kept_null_datetime")


def _time_profile(df: DataFrame, source: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("datetime").isNull()).alias("n_null"),
        F.min("datetime").alias("earliest"),
        F.max("datetime").alias("latest"),
        F.avg(F.unix_micros("datetime") / F.lit(1_000_000.0)).alias("mean_epoch"),
    ).select(F.lit(source).alias("source"), "*")


def comment_time_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, untimed rows, earliest, latest and mean time of each dump and of the merge."""
    rows = dump_rows(spark, source_dir)
    return (_time_profile(rows.filter(F.col("src") == EPOCH), "epoch")
            .unionByName(_time_profile(rows.filter(F.col("src") == DATED), "dated"))
            .unionByName(_time_profile(merge_dumps(rows), "merged")))


def time_quartiles_frame(rows: DataFrame) -> DataFrame:
    """Exact quartiles of ``datetime`` per ``source``, interpolated between the two nearest times.

    Equal times are counted first, so a day has at most one row per distinct time.  Ranks come from sums
    within days and over days, and no task sees more than a day or the list of days.
    """
    day = utc_date(F.col("datetime"))
    times = rows.filter(F.col("datetime").isNotNull()).groupBy("source", day.alias("day"), "datetime").count()
    days = times.groupBy("source", "day").agg(F.sum("count").alias("in_day"))
    earlier = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    placed = days.select("source", "day", F.coalesce(F.sum("in_day").over(earlier), F.lit(0)).alias("before"),
                         F.sum("in_day").over(Window.partitionBy("source")).alias("n_times"))
    so_far = F.sum("count").over(Window.partitionBy("source", "day").orderBy("datetime"))
    ranked = times.join(placed, ["source", "day"]).withColumn("end", F.col("before") + so_far)
    columns = []
    for name, quarter in (("q25", 1), ("median", 2), ("q75", 3)):
        place = quarter * (F.col("n_times") - 1)    # in quarters of a rank
        at = lambda rank: F.min(F.when(F.col("end") > rank, F.unix_micros("datetime")))
        low, high = at(F.floor(place / 4)), at(F.ceil(place / 4))
        part = F.max(place % 4)
        columns.append(F.timestamp_micros(low + F.floor((high - low) * part / 4)).alias(name))
    return ranked.groupBy("source").agg(F.max("n_times").alias("n_times"), *columns)


def comment_time_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the middle half of each dump and of the merged corpus was written."""
    rows = dump_rows(spark, source_dir)
    named = rows.select(F.when(F.col("src") == EPOCH, "epoch").otherwise("dated").alias("source"), "datetime")
    found = time_quartiles_frame(named.unionByName(merge_dumps(rows).select(F.lit("merged").alias("source"), "datetime")))
    sources = spark.createDataFrame([("epoch",), ("dated",), ("merged",)], "source string")
    return sources.join(found, "source", "left").withColumn("n_times", F.coalesce("n_times", F.lit(0)))


def add_lexicon_cleaning(merged: DataFrame) -> DataFrame:
    return merged.withColumn("cleaned_body", clean_for_lexicon(F.col("body")))


def cleaned_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged corpus with ``cleaned_body`` for lexicon scoring."""
    return add_lexicon_cleaning(merged_comments(spark, source_dir)).select(
        "datetime", "body", "score", "cleaned_body")


def clean_comments_lexicon(spark: SparkSession, source_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Clean merged bodies for lexicon scoring: markup, symbols and web addresses go; case stays."""
    out = cleaned_comments(spark, source_dir)
    return runtime.write_and_read(out, runtime.output_path(spark, "cleaned_comments", output_dir))


def cleaning_stats_frame(cleaned: DataFrame) -> DataFrame:
    base = cleaned.select("datetime", "body", F.coalesce(F.col("body"), F.lit("")).alias("_b"),
                          F.col("cleaned_body").alias("_a"))
    stats = base.select(
        "datetime", "body",
        count_chars(F.col("_b")).cast("int").alias("chars_before"),
        count_chars(F.col("_a")).cast("int").alias("chars_after"),
        count_words(F.col("_b")).cast("int").alias("words_before"),
        count_words(F.col("_a")).cast("int").alias("words_after"))
    removed = F.col("chars_before") - F.col("chars_after")
    return stats.withColumns({
        "chars_removed": removed.cast("int"),
        "removed_fraction": round_half_even_ratio(removed, F.col("chars_before"), 2),
    })


def comment_cleaning_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merged comment: characters and words before and after cleaning, share removed."""
    return cleaning_stats_frame(cleaned_comments(spark, source_dir))


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals over the whole corpus of what lexicon cleaning removed, as one row."""
    stats = cleaning_stats_frame(cleaned_comments(spark, source_dir))
    sums = stats.agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.coalesce(F.sum("chars_before"), F.lit(0)).alias("chars_before"),
        F.coalesce(F.sum("chars_after"), F.lit(0)).alias("chars_after"),
        F.coalesce(F.sum("words_before"), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("words_after"), F.lit(0)).alias("words_after"),
        F.coalesce(F.sum("chars_removed"), F.lit(0)).alias("chars_removed"))
    return sums.withColumn(
        "removed_percent", round_half_even_ratio(F.col("chars_removed") * F.lit(100),
                                                 F.col("chars_before"), 1))


def scored_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged, cleaned comments with their compound lexicon score."""
    lexicon = read_table(spark, source_dir, "lexicon")
    return add_lexicon_score(cleaned_comments(spark, source_dir), "cleaned_body", lexicon)


def comment_lexicon_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compound sentiment in [-1, 1] of each cleaned comment from the word-valence lexicon."""
    return scored_comments(spark, source_dir).select(
        "datetime", "body", "score", "cleaned_body", "vader_score")


def daily_sentiment_frame(scored: DataFrame) -> DataFrame:
    """Mean score and row count per UTC day; rows without a time are skipped."""
    return (scored.filter(F.col("datetime").isNotNull())
            .groupBy(utc_date(F.col("datetime")).alias("date"))
            .agg(F.avg("vader_score").alias("vader_score"),
                 F.count(F.lit(1)).alias("post_count")))


def daily_social_sentiment(spark: SparkSession, source_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Daily mean comment sentiment and post count over the merged corpus."""
    out = daily_sentiment_frame(scored_comments(spark, source_dir))
    return runtime.write_and_read(out, runtime.output_path(spark, "daily_social_sentiment", output_dir))


def comments_by_id(rows: DataFrame, *, with_body: bool = True) -> DataFrame:
    """One row per comment_id: the first dump's if present, then largest score, then earliest time.

    Remaining ties go to the smallest forum, then to the smallest body.  Without the body, which then
    can't change the other columns, the text is neither read nor shuffled.
    """
    first = F.min(F.struct(F.col("src"), _lowest_null(F.col("score")).alias("s"), F.col("datetime").isNull().alias("tn"),
                           F.col("datetime"), F.col("forum"), *([F.col("body")] if with_body else [])))
    best = rows.groupBy("comment_id").agg(first.alias("c"))
    return best.select("comment_id", "c.forum", "c.datetime", F.bitwise_not("c.s.v").alias("score"),
                       *(["c.body"] if with_body else []))


def forum_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct comments and their total votes per forum and UTC day, across both dumps."""
    survivors = comments_by_id(dump_rows(spark, source_dir), with_body=False)
    return (survivors.filter(F.col("datetime").isNotNull())
            .groupBy("forum", utc_date(F.col("datetime")).alias("date"))
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score")))


def forum_daily_sentiment(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Lexicon sentiment of each surviving comment averaged per forum and UTC day."""
    survivors = comments_by_id(dump_rows(spark, source_dir)).filter(F.col("datetime").isNotNull())
    lexicon = read_table(spark, source_dir, "lexicon")
    scored = add_lexicon_score(survivors.withColumn("cleaned_body", clean_for_lexicon(F.col("body"))),
                               "cleaned_body", lexicon)
    out = (scored.groupBy("forum", utc_date(F.col("datetime")).alias("date"))
           .agg(F.count(F.lit(1)).alias("post_count"), F.avg("vader_score").alias("vader_score")))
    return runtime.write_and_read(out, runtime.output_path(spark, "forum_daily_sentiment", output_dir))


def sentiment_dispersion_frame(forum_days: DataFrame) -> DataFrame:
    """Spread of the forums' mean sentiment per day, each forum counting once or by its comments."""
    x, w = F.col("vader_score"), F.col("post_count")
    mean = F.sum(w * x) / F.sum(w)
    spread = lambda quartiles: quartiles[1] - quartiles[0]
    daily = forum_days.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_forums"), F.sum(w).alias("posts"), F.stddev_pop(x).alias("std"),
        F.sqrt(F.greatest(F.sum(w * x * x) / F.sum(w) - mean * mean, F.lit(0.0))).alias("std_weighted"),
        spread(F.percentile(x, [0.25, 0.75])).alias("iqr"), spread(F.percentile(x, [0.25, 0.75], w)).alias("iqr_weighted"))
    return daily.select("date", "n_forums", F.col("posts").alias("post_count"),
                        *(F.round(c, 6).alias(c) for c in ("std", "std_weighted", "iqr", "iqr_weighted")))


def forum_sentiment_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how far the forums' moods lie apart: a market-wide mood has a small spread."""
    return sentiment_dispersion_frame(forum_daily_sentiment(spark, source_dir))


def comment_chunk_export(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         rows_per_file: int = CHUNK_ROWS) -> DataFrame:
    """Write the cleaned corpus as Parquet files of at most ``rows_per_file`` rows; read it back.

    Each file covers a range of times.  Ranges are cut at rows that exist, so the first one is never empty.
    """
    cleaned = cleaned_comments(spark, source_dir).repartitionByRange("datetime", "body")
    path = runtime.output_path(spark, "comment_chunks", output_dir)
    return runtime.write_and_read(cleaned, path, max_records=rows_per_file)


def comment_cleaning_sample(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` merged comments by time (nulls last, then body) next to their cleaned text.

    ``orderBy`` + ``limit`` is planned as a distributed top-k, so only ``n``
    rows per task reach the final merge, and only they are cleaned.
    """
    merged = merged_comments(spark, source_dir)
    first = add_lexicon_cleaning(
        merged.orderBy(F.col("datetime").asc_nulls_last(), F.col("body").asc_nulls_last()).limit(n))
    w = Window.orderBy(F.col("datetime").asc_nulls_last(), F.col("body").asc_nulls_last())
    return first.select(F.row_number().over(w).cast("int").alias("rank"),
                        "datetime", "body", "cleaned_body")
