"""Language labels of words, on two languages made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from sentivol.llm.languages import ChainMessages, identify_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne", "sa"], "bb": ["sch", "ör", "gg", "unt", "eck", "wü"]}


def _text(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n))


def test_chain_probabilities_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(5)
    emissions, transitions, first = rng.random((7, 3)) + 0.01, rng.random((3, 3)) + 0.1, rng.random(3) + 0.1
    starts = np.array([True, False, False, True, False, False, False])
    words, pairs, total = np.zeros((7, 3)), np.zeros((3, 3)), 0.0
    for path in itertools.product(range(3), repeat=7):
        weight = np.prod([emissions[t, s] * (first[s] if starts[t] else transitions[path[t - 1], s]) for t, s in enumerate(path)])
        total += weight
        for t, s in enumerate(path):
            words[t, s] += weight
            if not starts[t]:
                pairs[path[t - 1], s] += weight
    messages = ChainMessages.of(emissions, starts, first, transitions)
    assert np.allclose(messages.probabilities(), words / total)
    assert np.allclose(messages.moves(starts, transitions), pairs / total)


def test_switched_text_is_labelled_word_by_word(spark):
    rng = random.Random(8)
    labelled = spark.createDataFrame([(_text(rng, lang, 60), lang) for lang in ("aa", "bb") for _ in range(40)]
                                     + [(None, "aa"), ("ka lo", None), ("", "bb"), ("42 %", "cc")], "text string, lang string")
    long = _text(rng, "aa", 400_000)
    texts = [_text(rng, "aa", 30).upper(), _text(rng, "bb", 30).upper(), _text(rng, "aa", 20) + ". " + _text(rng, "bb", 30),
             None, "", "12 – ３ …", long, "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, share string")
    rows = identify_languages(docs, labelled, "found").orderBy("doc_id").collect()
    assert [r.found.language for r in rows[:7]] == ["aa", "bb", "bb", "und", "und", "und", "aa"]
    assert rows[7].found.language in ("aa", "bb", "cc") and {r.share for r in rows} == {"kept"}
    assert [tuple(run) for run in rows[2].found.runs] == [(0, 20, "aa"), (20, 50, "bb")]
    assert abs(rows[2].found.share - 0.6) < 0.02 and rows[3].found.share == 0.0 and rows[3].found.runs == []
    assert rows[6].found.runs[0].start == 0 and rows[6].found.runs[-1].end == 400_000
    untaught = identify_languages(docs.limit(3), labelled.limit(0), "found").select(F.col("found.language")).distinct().collect()
    assert [r[0] for r in untaught] == ["und"]
    assert identify_languages(docs.limit(0), labelled, "found").count() == 0
