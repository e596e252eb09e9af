"""Near-duplicate groups against all pairs, on small rows made up for the test."""

from __future__ import annotations

import itertools
import random

from sentivol.llm.components import connected_components
from sentivol.llm.near_duplicates import keep_one_of_each_group, near_duplicates

SCHEMA = "doc_id long, text string, keys string"


def _rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(60)]
        for _ in range(8):
            text = [rng.choice(words) if rng.random() < 0.04 else w for w in base]
            rows.append(" ".join(text))
    rows += [rows[0], rows[0].upper(), rows[0].replace(" ", "\n\t"), None, "", "  \n", "one", "ONE", "one two", "x " * 5000]
    return [(100 - i, t, "clash") for i, t in enumerate(rows)]


def _expected(rows, size):
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_groups_match_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for size in (2, 5):
        got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs, shingle_words=size).collect()}
        assert got == _expected(rows, size)


def test_one_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", "k"), (2, "A b c d e f", "l"), (5, None, None), (6, None, "m")], SCHEMA)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 5, 6}


def test_empty_table_and_null_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b", "x"), (1, "a b", "x")], SCHEMA)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(None, None, True), (1, 1, True)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 61: 60}
