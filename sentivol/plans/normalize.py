"""Normalised comment text for topic models: words, lemmas, no stop words.

The steps follow the lexicon cleaning, after emoji are first spelled out by
their names; then Treebank-style tokens are
lower-cased, mapped to their dictionary lemma (noun reading, so ``was``
gives ``wa``), and stop words and one-character tokens are dropped, in that
order.  Lemma and stop-word lookups read the ``word_forms`` table as a
in-expression dictionary, so no token is ever exploded into a
row of its own.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol.functions.lookup import dictionary_lookup
from sentivol.functions.text import clean_social, treebank_tokens
from sentivol.plans.comments import merged_comments
from sentivol.sources.tables import read_table

# Blocks of pictographs and symbols whose characters count as emoji.
EMOJI_RANGES = ((0x2600, 0x27BF), (0x2B05, 0x2B55), (0x1F300, 0x1F64F), (0x1F680, 0x1F6FF), (0x1F900, 0x1F9FF),
                (0x1FA70, 0x1FAFF))


def emoji_names() -> list[tuple[str, str]]:
    """Every emoji and its Unicode name as lower-case words; skin tones have none."""
    named = ((chr(c), unicodedata.name(chr(c), "")) for low, high in EMOJI_RANGES for c in range(low, high + 1))
    return [(emoji, name.lower().replace("-", " ")) for emoji, name in named if name and "FITZPATRICK" not in name]


def emoji_to_words(c: Column) -> Column:
    """Text with each emoji replaced by its name, set off by spaces; the control character 1 is dropped."""
    names = dictionary_lookup(SparkSession.active().createDataFrame(emoji_names(), "emoji string, name string"),
                              "emoji", ["name"])
    either = "[" + "".join(f"\\x{{{low:X}}}-\\x{{{high:X}}}" for low, high in EMOJI_RANGES) + "]"
    parts = F.split(F.regexp_replace(c, f"({either})", "\x01$1\x01"), "\x01")
    return F.array_join(F.transform(parts, lambda p: F.coalesce(F.concat(F.lit(" "), names(p)["name"], F.lit(" ")), p)), "")


def lemma_table(word_forms: DataFrame) -> DataFrame:
    """word -> (lemma, whether the word or its lemma is a stop word), from one join of the small table."""
    stops = word_forms.select(F.col("word").alias("lemma"), F.col("is_stop").alias("lemma_stop"))
    return (word_forms.select("word", "lemma", "is_stop").join(stops, "lemma", "left")
            .select("word", "lemma", (F.col("is_stop") | F.coalesce("lemma_stop", F.lit(False))).alias("lemma_stop")))


def normalize_frame(df: DataFrame, text: str, word_forms: DataFrame) -> DataFrame:
    """Add ``normalized_body``: lemmas of the non-stop-word tokens of ``text``, space separated.

    A token is a stop word if it or its lemma is one (``does`` has the lemma ``doe``), and a token
    outside the table is its own lemma and no stop word.
    """
    lookup = dictionary_lookup(lemma_table(word_forms), "word", ["lemma", "lemma_stop"])
    tokens = treebank_tokens(clean_social(emoji_to_words(F.col(text))))
    entries = F.transform(tokens, lambda t: F.struct(
        t.alias("t"), lookup(t).alias("e")))
    with_entries = df.withColumn("_entries", entries)
    kept = F.filter(F.col("_entries"), lambda x: ~F.coalesce(x["e"]["lemma_stop"], F.lit(False))
                    & (F.length(F.coalesce(x["e"]["lemma"], x["t"])) > 1))
    words = F.transform(kept, lambda x: F.coalesce(x["e"]["lemma"], x["t"]))
    return with_entries.withColumn("normalized_body", F.array_join(words, " ")).drop("_entries")


def clean_comments_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged comments with lower-cased, lemmatised, stop-word-free text."""
    merged = merged_comments(spark, source_dir)
    word_forms = read_table(spark, source_dir, "word_forms")
    return normalize_frame(merged, "body", word_forms).select(
        "datetime", "body", "score", "normalized_body")
