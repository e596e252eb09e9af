"""Comment sentiment of each asset, from the comments that mention it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentivol.functions.text import cased_tokens, clean_for_lexicon, lexicon_tokens
from sentivol.functions.times import utc_date
from sentivol.operators.lexicon import add_token_score

# First words of phrases are marked in this many bits, however many assets there are.
MARKS = 1 << 16


def asset_phrases(assets: DataFrame) -> DataFrame:
    """Token runs that mention an asset: its symbol, in the case it is written, and its name in any case."""
    runs = F.array(*(F.struct(F.lit(kind).alias("kind"), tokens(clean_for_lexicon(F.col(column))).alias("tokens"))
                     for kind, column, tokens in (("symbol", "symbol", cased_tokens), ("name", "name", lexicon_tokens))))
    return (assets.select("asset_id", F.explode(runs).alias("r")).filter(F.size("r.tokens") > 0)
            .select("asset_id", "r.kind", F.size("r.tokens").alias("n_tokens"), F.get("r.tokens", F.lit(0)).alias("first_token"),
                    _phrase(F.col("r.kind"), F.col("r.tokens")).alias("phrase")))


def _phrase(kind: Column, tokens: Column) -> Column:
    return F.concat_ws(" ", kind, tokens)


def _mark(kind: Column, token: Column) -> Column:
    return F.pmod(F.hash(kind, token), F.lit(MARKS))


def first_token_test(phrases: DataFrame) -> Callable[[str, Column], Column]:
    """Return ``f(kind, token)``: false only if no phrase of the kind begins with the token."""
    marks = phrases.select(_mark(F.col("kind"), F.col("first_token")).alias("mark")).distinct()
    words = dict(marks.groupBy(F.expr("mark div 64")).agg(F.expr("bit_or(shiftleft(1L, int(mark % 64)))")).collect())
    bits = F.from_json(F.lit(str([words.get(i, 0) for i in range(MARKS // 64)])), "array<bigint>")

    def may_begin(kind: str, token: Column) -> Column:
        mark = _mark(F.lit(kind), token)
        return F.getbit(F.get(bits, F.shiftright(mark, 6)), mark % 64) == 1

    return may_begin


def asset_sentiment_frame(comments: DataFrame, assets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per asset and UTC date, the number and mean lexicon score of the comments that mention the asset.

    ``comments`` needs ``comment_id`` (of any type), ``datetime`` and ``body``.  A comment counts once for every asset it
    mentions.  Each comment offers its token runs of the lengths that phrases have, from tokens that may begin a phrase,
    and an equality join finds the assets, so the work grows with the text and not with text times assets.
    """
    phrases = asset_phrases(assets)
    lengths = phrases.select("kind", "n_tokens").distinct().collect()    # a few: names have few words
    may_begin = first_token_test(phrases)
    split = (comments.filter("datetime is not null")
             .select("comment_id", utc_date(F.col("datetime")).alias("date"),
                     cased_tokens(clean_for_lexicon(F.col("body")), " ").alias("symbol"))
             .withColumn("name", F.transform("symbol", F.lower)))

    def starts(kind: str) -> Column:
        places = F.transform(kind, lambda token, at: F.when(may_begin(kind, token), at + 1))
        return F.filter(places, lambda at: at.isNotNull())

    def runs(kind: str, length: int) -> Column:
        return F.transform(f"{kind}_starts", lambda at: _phrase(F.lit(kind), F.slice(kind, at, F.lit(length))))

    scored = add_token_score(split, "name", lexicon).withColumns({f"{kind}_starts": starts(kind) for kind in ("symbol", "name")})
    offered = F.array_distinct(F.concat(F.array().cast("array<string>"), *(runs(*r) for r in lengths)))
    mentions = (scored.select("comment_id", "date", "vader_score", F.explode(offered).alias("phrase"))
                .join(phrases.select("asset_id", "phrase"), "phrase").dropDuplicates(["asset_id", "comment_id"]))
    return mentions.groupBy("asset_id", "date").agg(F.count(F.lit(1)).alias("post_count"), F.avg("vader_score").alias("vader_score"))
