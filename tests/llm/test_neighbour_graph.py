"""Graphs over vectors with many near copies, made up for the test."""

from __future__ import annotations

import numpy as np

from sentivol.llm.neighbour_graph import beam_search, build_graph


def test_every_vector_can_be_found():
    rng = np.random.default_rng(1)
    copies = np.repeat(rng.normal(size=(10, 16)), 50, axis=0) + rng.normal(size=(500, 16)) * 1e-3
    vectors = rng.permutation(np.vstack((rng.normal(size=(1000, 16)), copies))).astype(np.float32)
    graph, start = build_graph(vectors)
    near, _ = beam_search(vectors, graph, start, vectors[:1], len(vectors))
    assert sorted(near[0]) == list(range(len(vectors)))
    near, _ = beam_search(vectors, graph, start, vectors, 96)
    assert (near[:, 0] == np.arange(len(vectors))).mean() > 0.99


def test_small_tables_come_back_whole():
    for seed in range(100):
        vectors = np.random.default_rng(seed).normal(size=(1 + seed % 12, 4)).astype(np.float32)
        graph, start = build_graph(vectors)
        near, _ = beam_search(vectors, graph, start, vectors, 96)
        assert all(set(row) - {-1} == set(range(len(vectors))) for row in near)
