"""Ranked search against SQL and against full scores, on small rows made up for the test."""

from __future__ import annotations

import random

import duckdb
import numpy as np

from sentivol.llm.lexical_search import BENCHMARK_SEARCH_SQL, SliceIndex, search_documents


def _rows(n: int) -> tuple[list, list]:
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["École", "x1", "日本"]
    text = lambda most: " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(most)))
    docs = [(i, text(40).upper() if i % 3 else text(40)) for i in range(n)]
    docs += [(n, None), (n + 1, ""), (n + 2, "- ..."), (n + 3, docs[5][1]), (n + 4, docs[5][1]), (n + 5, "w1 " * 3000)]
    items = [(f"q{i}", text(15)) for i in range(20)] + [("none", None), ("empty", ""), ("unknown", "zzz"), ("twice", "w3"), ("twice", "w9 w3")]
    return docs, items


def test_rankings_equal_the_sql(spark):
    docs, items = _rows(300)
    found = search_documents(
        spark.createDataFrame([(i, t, "extra", 0.0) for i, t in docs], "doc_id long, text string, item_id string, score double").repartition(5),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, doc_id int"))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id VARCHAR, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", docs)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    want = con.execute(BENCHMARK_SEARCH_SQL).fetchall()
    assert len(want) > 150
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert [tuple(r) for r in search_documents(docs, items).collect()][0][:3] == (7, 1, 1)
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.select("doc_id", docs.text.cast("string").substr(0, 0).alias("text")), items).count() == 0


def test_skipping_loses_no_document():
    rng = np.random.default_rng(1)
    for trial in range(60):
        n, terms = int(rng.integers(1, 200)), 9
        impacts = np.where(rng.random((n, terms)) < rng.random(terms), rng.integers(1, 40, (n, terms)), 0)
        rows, of_term = np.nonzero(impacts)
        index = SliceIndex(n, rows, of_term, impacts[rows, of_term], terms)
        units = [(0, 4), (2, 3), (1, 7), (5,)]
        index.add_pairs([u for u in units if len(u) == 2], 5)
        scores = impacts[:, [t for u in units for t in u]].sum(axis=1)
        known = int(rng.integers(0, 60))
        documents, found = index.search(units, known, 5)
        assert (scores[documents] == found).all()
        wanted = np.lexsort((np.arange(n), -scores))[:5]
        wanted = wanted[(scores[wanted] > 0) & (scores[wanted] >= known)]
        assert set(wanted) <= set(documents.tolist())
