"""Hard negatives against a comparison of all pairs, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np

from sentivol.llm import hard_negatives
from sentivol.llm.hard_negatives import Band, length_buckets, mine_hard_negatives, search_buckets

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _by_comparison(rows, anchors, positives=5, k=10):
    scaled = {}
    for i, label, vector, _ in sorted((r for r in rows if r[1] is not None and r[2] is not None
                                       and all(x is not None and math.isfinite(x) for x in r[2])), reverse=True):
        scaled[i] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    out = []
    for a in sorted({i for i in anchors if i in scaled}):
        score = {i: sum(x * y for x, y in zip(v, scaled[a][1])) for i, (_, v) in scaled.items()
                 if i != a and len(v) == len(scaled[a][1])}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if scaled[i][0] == scaled[a][0]][:positives]:
            far = [i for i in ranked if scaled[i][0] != scaled[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, at + 1, i, score[p], score[i]) for at, i in enumerate(far[:k])]
    return out


def test_all_hard_negatives_are_found(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 8))
    rows = [(i, int(label), [float(x) for x in (centres[label] + rng.normal(size=8)) * rng.uniform(0.2, 3)], "x")
            for i, label in enumerate(rng.integers(0, 4, 400))]
    rows += [(500 + i, i % 3, rows[7][2], "same vector") for i in range(60)]
    rows += [(600, None, rows[0][2], ""), (601, 1, None, ""), (602, 1, [None] * 8, ""), (603, 1, [float("nan")] * 8, ""),
             (604, 2, [0.0] * 8, "zero"), (605, 2, [1.0, 2.0], "short"), (606, 1, [1.5, 2.0], "short"), (607, 2, [1.0, 2.1], "short"),
             rows[10], (20, 3, rows[11][2], "same id"), (608, 1, [], "no components")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = mine_hard_negatives(table, table.filter("vec_id % 10 = 0 or vec_id > 600"))
    want = _by_comparison(rows, [r[0] for r in rows if r[0] % 10 == 0 or r[0] > 600])
    assert len(want) > 500
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert mine_hard_negatives(table.limit(0), table).count() == mine_hard_negatives(table, table.limit(0)).count() == 0


def test_ranges_of_coordinates_drop_no_vector(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 150)
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(3000, 3)) * rng.uniform(1, 900, (3000, 1)))    # few dimensions: ranges prune much
    ids, labels = np.arange(3000), rng.integers(0, 2, 3000)
    buckets = length_buckets(ids, labels, vectors)
    bands = [[Band(-np.inf, np.inf, 5, np.empty(0, np.int64), np.empty(0))] for _ in range(50)]
    search_buckets(buckets, ids[:50], labels[:50], vectors[:50], bands, True)
    for a, (band,) in enumerate(bands):
        scores = vectors @ vectors[a]
        own = np.flatnonzero((labels == labels[a]) & (ids != a))
        assert band.ids.tolist() == own[np.lexsort((own, -scores[own]))][:5].tolist()
