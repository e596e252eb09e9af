"""Text cleaning, tokenising and model-input builders on small hand-made inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentivol.functions.lookup import dictionary_lookup
from sentivol.functions.text import (clean_article, clean_for_lexicon, clean_social,
                                     count_words, keep_last_words, lexicon_tokens,
                                     model_input_text, treebank_tokens)
from sentivol.operators.lexicon import add_lexicon_score
from sentivol.plans.normalize import normalize_frame

# Bodies made up for the test, one group for each rule of the cleaning, in the order in which the rules apply.
CLEANING_RULES = {
    "text without visible characters is empty": [(None, ""), ("", ""), (" \u3000\x1f\n", "")],
    "hidden elements go with their content": [("up<style>b { top: 0 }</style> or<!-- why --> down", "up or down"),
                                              ("<SCRIPT src=x>run('now')</SCRIPT>quiet", "quiet")],
    "tags go, a bare less-than sign is no tag": [("a<br/>b 1 <2 c", "ab 1 2 c")],
    "entities are decoded once, after the tags": [("&lt;b&gt; &amp;quot; it&#39;s", "b quot it's")],
    "only words, white space and some marks stay": [("5 € = 4 £_x; (Straße) – \U0001F6F6 \"ok\"-ish", "5 4 _x Straße \"ok\"-ish")],
    "the digit of a keycap stays": [("dial 8\ufe0f\u20e3 twice", "dial 8 twice")],
    "white space becomes single spaces": [("\tone\u2003\r\n two\u00a0", "one two")],
    "no space before sentence marks": [("well , so\n. yes !no ?", "well, so. yes!no?")],
    "web addresses go last and leave their spaces": [("read www.site_9.com today", "read  today"), ("ends with www.b.com", "ends with "),
                                                     ("wwwXabcYcom", ""), ("www.b.org", "www.b.org")],
}


def _one(spark, values, expr, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


@pytest.mark.parametrize("rule", CLEANING_RULES)
def test_lexicon_cleaning(spark, rule):
    assert _one(spark, [text for text, _ in CLEANING_RULES[rule]], clean_for_lexicon) == [clean for _, clean in CLEANING_RULES[rule]]


def test_emoji_removal_differs_only_on_keycaps(spark):
    got = _one(spark, ["keycap 1️⃣ here", "plain \U0001F680 rocket"], clean_social)
    assert got == ["keycap here", "plain rocket"]


def test_word_counts_use_unicode_white_space(spark):
    got = _one(spark, ["a b c", "", "  x  "], count_words)
    assert got == [3, 0, 1]


def test_article_cleaning(spark):
    got = _one(spark, ["Top News\n1. First item\nEnd", "Rose in 2021. Then fell",
                       "A  B\n\nC"], clean_article)
    assert got == ["top news end", "rose in", "a b c"]


def test_keep_last_words(spark):
    got = _one(spark, ["a b c", "a  b", ""], lambda c: keep_last_words(c, 2))
    assert got == ["b c", "a  b", ""]


def test_model_input_text(spark):
    df = spark.createDataFrame([("Up", "Big Day")], "title string, body string")
    row = df.select(model_input_text(F.col("title"), F.col("body")).alias("a"),
                    model_input_text(F.col("title"), F.col("body"), include_body=False).alias("b")
                    ).collect()[0]
    assert row["a"] == "Up [SEP] big day"
    assert row["b"] == "Up [SEP] "


def test_lexicon_tokens_strip_edges(spark):
    got = _one(spark, ["Good, NOT bad!!! -- 'ok'"], lexicon_tokens)
    assert got == [["good", "not", "bad", "ok"]]


def test_treebank_tokens_split_contractions(spark):
    got = _one(spark, ["I can't go, it's late."], treebank_tokens)
    assert got == [["i", "ca", "n't", "go", ",", "it", "'s", "late", "."]]


@pytest.fixture()
def lexicon(spark):
    rows = [("good", 2.0, "valence"), ("bad", -2.5, "valence"), ("not", -0.74, "negation"),
            ("very", 0.293, "booster"), ("meh", 0.0, "valence")]
    return spark.createDataFrame(rows, "word string, valence double, kind string")


def _expected(s):
    return 0.0 if s is None else s / (s * s + 15) ** 0.5


def test_lexicon_scores_rules(spark, lexicon):
    texts = ["good", "not good", "very good", "very bad", "not very good x y good",
             "nothing here", "", "GOOD", "not a b good", "meh", "not a b c good"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    got = dict(add_lexicon_score(df, "t", lexicon).select("id", "vader_score").collect())
    want = [_expected(2.0), _expected(-1.48), _expected(2.293), _expected(-2.793),
            _expected(2.0 * -0.74 + 0.293 * -1 + 2.0), _expected(None), _expected(None),
            _expected(2.0), _expected(-1.48), 0.0, _expected(2.0)]
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w, abs=1e-12), texts[i]


def test_lexicon_size_does_not_change_scores(spark, lexicon):
    texts = ["not very good x y good", "very bad", "nothing", "bad bad not good", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    more = spark.range(250_000).select(F.concat(F.lit("zz"), "id").alias("word"), F.lit(1.0).alias("valence"),
                                       F.lit("valence").alias("kind"))
    scores = [dict(add_lexicon_score(df, "t", lex).select("id", "vader_score").collect())
              for lex in (lexicon, lexicon.unionByName(more))]
    assert scores[0] == scores[1]


def test_dictionary_lookup_handles_quotes_and_misses(spark):
    table = spark.createDataFrame([("it's", 1), ("a\\b", 2), ("plain", 3)], "k string, v int")
    lookup = dictionary_lookup(table, "k", ["v"])
    got = _one(spark, ["it's", "a\\b", "plain", "missing"], lambda c: lookup(c)["v"])
    assert got == [1, 2, 3, None]


def test_normalized_text_drops_stop_words_and_names_emoji(spark):
    forms = spark.createDataFrame(
        [("was", "wa", True), ("the", "the", True), ("coins", "coin", False),
         ("is", "is", True)], "word string, lemma string, is_stop boolean")
    df = spark.createDataFrame([("The coins was x \U0001F680\U0001F644 is",)], "body string")
    got = normalize_frame(df, "body", forms).collect()[0]["normalized_body"]
    assert got == "coin rocket face with rolling eyes"
