"""Ranked search by shared terms: the best documents for each of many queries.

A document's score is the sum of the impacts of the query's terms in it.
MaxScore skips the postings of terms whose highest impacts together can't
lift a document into the ranking.  Two terms seldom reach their highest impacts in the
same document, so the highest joint impact of a pair, taken from the
intersection of its postings, gives a tighter bound and more to skip.

The documents are never shuffled: each task indexes the terms of the queries in
its own documents, slice by slice, and carries the rankings found so far along,
which raises the scores that later slices must beat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sentivol import runtime
from sentivol.llm.ranking import best
from sentivol.llm.words import ALPHANUMERIC, batch_words, word_hashes
from sentivol.sources.tables import table_path

#: Query text that one pass over the documents looks for; more queries take more passes.
BLOCK_BYTES = 16_000_000
#: Documents and postings that a task indexes together.
SLICE_DOCUMENTS, SLICE_POSTINGS = 20_000, 4_000_000

#: DuckDB: the ten best ``documents`` of each ``benchmark`` item by the same integer score.
BENCHMARK_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings, totals GROUP BY term),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def _postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of every text, and row, term and occurrences of each known term in it."""
    lengths, keys = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
    for rows, words in batch_words(texts, ALPHANUMERIC):
        lengths += np.bincount(rows, minlength=len(texts))
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = vocabulary[at] == words
        keys.append(rows[known] * len(vocabulary) + at[known])
    keys, occurrences = np.unique(np.concatenate(keys), return_counts=True)
    return lengths, keys // len(vocabulary), keys % len(vocabulary), occurrences


def _document_frequencies(vocabulary):
    """Documents with each known term; row -1 counts the documents with any term, row -2 all terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        found, documents, terms = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            lengths, _, of_vocabulary, _ = _postings(batch.column("text"), known)
            found += np.bincount(of_vocabulary, minlength=len(known))
            documents += np.count_nonzero(lengths)
            terms += lengths.sum()
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((seen, [-1, -2]))),
                                          pa.array(np.concatenate((found[seen], [documents, terms])))], ["term", "n"])
    return count


@dataclass
class Statistics:
    """What the scores need to know about the whole corpus."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, terms: int, frequencies: np.ndarray) -> Statistics:
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequencies.tolist()]
        return cls(documents, terms, np.array(weights, np.int64))

    def impacts(self, terms: np.ndarray, occurrences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each posting adds to its document's score; more in short documents, less for each repetition."""
        dampening = 10 + 90 * lengths * self.documents // self.terms
        return self.weights[terms] * (1_000_000_000 * occurrences // (1000 * occurrences + 8 * dampening))


class SliceIndex:
    """Postings of some documents with their impacts, and the joint impacts of pairs of terms."""

    def __init__(self, n_documents: int, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((rows, terms))
        edges = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.n_documents = n_documents
        self.rows = np.split(rows[order], edges[1:-1])
        self.impacts = np.split(impacts[order], edges[1:-1])
        self.highest = [int(i.max()) if len(i) else 0 for i in self.impacts]
        self.pairs: dict[tuple[int, int], tuple[int, np.ndarray]] = {}

    def add_pairs(self, pairs: list[tuple[int, int]], k: int) -> None:
        """Intersect the postings of each pair; keep its highest joint impact and the ``k`` documents that lead."""
        dense, last = np.zeros(self.n_documents, np.int64), None
        for a, b in sorted(pairs):
            if a != last:
                dense[:] = 0
                dense[self.rows[a]] = self.impacts[a]
                last = a
            other = dense[self.rows[b]]
            both = np.flatnonzero(other)
            joint = other[both] + self.impacts[b][both]
            leading = np.argpartition(-joint, k)[:k] if len(joint) > k else np.arange(len(joint))
            bound = max(self.highest[a], self.highest[b], int(joint.max()) if len(joint) else 0)
            self.pairs[a, b] = bound, self.rows[b][both[leading]]

    def _add(self, term: int, documents: np.ndarray, scores: np.ndarray) -> None:
        """Add a term's impacts to the scores of sorted ``documents``."""
        rows = self.rows[term]
        if len(rows):
            at = np.minimum(np.searchsorted(rows, documents), len(rows) - 1)
            scores += np.where(rows[at] == documents, self.impacts[term][at], 0)

    def search(self, units: list[tuple[int, ...]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best and score ``least`` or more, with their full scores.

        ``units`` are the query's terms in pairs; a term left over stands alone.
        """
        bounded = sorted((self.pairs[u][0] if len(u) == 2 else self.highest[u[0]], u) for u in units)
        leaders = np.unique(np.concatenate([np.empty(0, np.int64)] + [self.pairs[u][1] for u in units if len(u) == 2]))
        if len(leaders) >= k:
            scores = np.zeros(len(leaders), np.int64)
            for _, unit in bounded:
                for term in unit:
                    self._add(term, leaders, scores)
            least = max(least, int(np.partition(scores, -k)[-k]))
        least = max(least, 1)
        sums = np.cumsum([bound for bound, _ in bounded])
        skipped = int(np.searchsorted(sums, least))    # these units alone can't reach the least score
        total = np.zeros(self.n_documents, np.int64)
        for _, unit in bounded[skipped:]:
            for term in unit:
                total[self.rows[term]] += self.impacts[term]
        missing = int(sums[skipped - 1]) if skipped else 0
        documents = np.flatnonzero(total >= least - missing)
        scores = total[documents]
        for at in range(skipped - 1, -1, -1):
            for term in bounded[at][1]:
                self._add(term, documents, scores)
            missing = int(sums[at - 1]) if at else 0
            left = scores + missing >= least
            documents, scores = documents[left], scores[left]
        return documents, scores


def _units(terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, ...]]:
    """The terms in pairs of similar weight, so that a pair's joint impact says most."""
    terms = terms[np.lexsort((terms, -weights[terms]))].tolist()
    return [tuple(sorted(terms[at:at + 2])) for at in range(0, len(terms), 2)]


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries, statistics, id_type = shared.value
        units = [_units(terms, statistics.weights) for _, terms in queries]
        pairs = sorted({u for of_query in units for u in of_query if len(u) == 2})
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)

        def finish(parts: list) -> None:
            """Search the documents gathered, and merge what is found into the rankings."""
            ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            shifts = np.cumsum([0] + [len(p[0]) for p in parts])
            rows = np.concatenate([p[2] + shift for p, shift in zip(parts, shifts)])
            terms, occurrences = np.concatenate([p[3] for p in parts]), np.concatenate([p[4] for p in parts])
            index = SliceIndex(len(ids), rows, terms, statistics.impacts(terms, occurrences, lengths[rows]), len(vocabulary))
            index.add_pairs(pairs, k)
            for at, of_query in enumerate(units):
                if of_query:
                    known, scores = found[at]
                    documents, new = index.search(of_query, int(scores[-1]) if len(scores) == k else 0, k)
                    found[at] = best(np.concatenate((known, ids[documents])), np.concatenate((scores, new)), k)

        parts, documents, postings = [], 0, 0
        for batch in batches:
            part = (batch.column("doc_id").to_numpy(), *_postings(batch.column("text"), vocabulary))
            parts.append(part)
            documents, postings = documents + len(part[0]), postings + len(part[2])
            if documents >= SLICE_DOCUMENTS or postings >= SLICE_POSTINGS:
                finish(parts)
                parts, documents, postings = [], 0, 0
        if parts:
            finish(parts)
        many = [len(scores) for _, scores in found]
        item = pa.array([item for item, _ in queries], id_type).take(pa.array(np.repeat(np.arange(len(queries)), many)))
        yield pa.RecordBatch.from_arrays([item, pa.array(np.concatenate([i for i, _ in found])),
                                          pa.array(np.concatenate([s for _, s in found]))], ["item_id", "doc_id", "score"])
    return search


def search_documents(docs: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query; all, if fewer.

    ``docs`` has ``doc_id`` (long) and ``text``, ``queries`` has ``item_id``
    and ``text``.  Terms are runs of ASCII letters and digits and of characters
    beyond ASCII, with A-Z lower-cased.  A query's terms count once each; rows that
    share an ``item_id`` are one query with the terms of all their texts.  Null
    and empty texts have no terms and get no rows.  Every row of ``docs`` is a
    document of its own, also if it repeats; those without a ``doc_id`` count
    in the corpus statistics but can't be returned.

    The queries are sent to the tasks in blocks of about ``BLOCK_BYTES``, each in
    two passes over the documents: one counts, the other searches.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; ties go by smaller ``doc_id``.
    """
    spark = docs.sparkSession
    runtime.ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    items = queries.select("item_id", F.col("text").cast("binary").alias("text")).filter("text is not null")
    id_type = items.schema["item_id"].dataType
    schema = f"item_id {id_type.simpleString()}, doc_id long, score long"
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        terms_of: dict = {}
        for item, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms_of.setdefault(item, []).append(word_hashes(bytes(text).lower(), ALPHANUMERIC))
        if not terms_of:
            continue
        vocabulary = np.unique(np.concatenate([w for words in terms_of.values() for w in words]))
        if not len(vocabulary):
            continue
        counted = (texts.mapInArrow(_document_frequencies(spark.sparkContext.broadcast(vocabulary)), "term long, n long")
                   .groupBy("term").agg(F.sum("n")).collect())
        counts = dict(tuple(r) for r in counted)
        if not counts.get(-1):
            continue
        statistics = Statistics.of(counts[-1], counts[-2], np.array([counts.get(t, 0) for t in range(len(vocabulary))]))
        asked = [(item, np.searchsorted(vocabulary, np.unique(np.concatenate(words)))) for item, words in terms_of.items()]
        shared = spark.sparkContext.broadcast((vocabulary, asked, statistics, to_arrow_type(id_type)))
        found = found.union(texts.filter("doc_id is not null").mapInArrow(_search(shared, k), schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    return search_documents(spark.read.parquet(table_path(source_dir, "documents")),
                            spark.read.parquet(table_path(source_dir, "benchmark")))
