"""Word-valence lexicon scoring of cleaned text.

A token that is a valence word contributes its valence ``v``; ``v`` is
multiplied by -0.74 when any of the three tokens before it is a negation
word; if the token just before is a booster with valence ``b``, ``|b|`` is
added in the sign of ``v``.  The sum ``s`` becomes ``s / sqrt(s*s + 15)``,
and text without a matching token scores 0.0.

The lexicon doesn't grow with the text.  Whatever its size, it becomes a
hash-bucketed literal inside the expression (``functions.lookup``), and every
row is scored by higher-order array functions, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentivol.functions.lookup import dictionary_lookup
from sentivol.functions.text import lexicon_tokens

# Factor applied to a valence after a negation word, and the normalisation constant.
NEGATION_FACTOR = -0.74
NORMALIZATION_ALPHA = 15.0
NEGATION_SPAN = 3


def _contributions(entries: Column) -> Column:
    """What each token adds to the sum, null where it is no valence word.

    ``entries`` is the token array mapped through the lexicon map once, so
    each token is looked up a single time and neighbours are read by index.
    """
    def contribution(e: Column, i: Column) -> Column:
        negated = F.lit(False)
        for back in range(1, NEGATION_SPAN + 1):
            prev = F.get(entries, i - back)
            negated = negated | F.coalesce(prev["kind"] == F.lit("negation"), F.lit(False))
        v = F.when(negated, e["valence"] * F.lit(NEGATION_FACTOR)).otherwise(e["valence"])
        before = F.get(entries, i - 1)
        boost = F.when(before["kind"] == F.lit("booster"), F.abs(before["valence"]) * F.signum(v))
        # The neighbours matter to valence words only, which are few.
        return F.when(e["kind"] == F.lit("valence"), v + F.coalesce(boost, F.lit(0.0)))

    return F.transform(entries, contribution)


def add_token_score(df: DataFrame, tokens: str, lexicon: DataFrame, out: str = "vader_score") -> DataFrame:
    """Add the compound lexicon score of column ``tokens``, the lexicon tokens of a text.

    Entries and sum are columns of their own, as an expression that stands in several places may run several times.
    """
    lex = dictionary_lookup(lexicon, "word", ["kind", "valence"])
    total = F.aggregate(_contributions(F.col("_entries")), F.lit(None).cast("double"),
                        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x))
    compound = F.col("_total") / F.sqrt(F.col("_total") * F.col("_total") + F.lit(NORMALIZATION_ALPHA))
    return (df.withColumn("_entries", F.transform(tokens, lex)).withColumn("_total", total)
            .withColumn(out, F.coalesce(compound, F.lit(0.0))).drop("_entries", "_total"))


def add_lexicon_score(df: DataFrame, text: str, lexicon: DataFrame, out: str = "vader_score") -> DataFrame:
    """Add the compound lexicon score of column ``text``."""
    return add_token_score(df.withColumn("_tokens", lexicon_tokens(F.col(text))), "_tokens", lexicon, out).drop("_tokens")
