"""Toxic passages as maximum-scoring segments of word log-odds.

The log-odds of a word compare how often it occurs in toxic and in clean
labelled documents, shrunk by a Dirichlet prior that follows the word's
frequency in the whole corpus.  A linear-time scan finds all maximal segments
of a document whose words speak for toxicity.  Long documents reach high
segment scores by chance, so the scores are calibrated by the extreme-value
distribution of clean documents, and their evidence becomes a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.llm.tables import saved, unused_name
from sentivol.llm.words import ALPHANUMERIC, mix, span_hashes, word_spans
from sentivol.sources.tables import table_path

#: Labelled documents that teach: all, or a pseudorandom sample of about so many.
LABELLED_ROWS = 200_000
#: A word, or the start of words, counts if it occurs in so many toxic documents, however many there are.
#: The sample of labelled documents bounds the table of scores.
LEAST_DOCUMENTS = 3
#: A feature must occur beside so many different words (of 64 groups), or it comes from copies of one text.
LEAST_CONTEXTS = 6
#: Weight of the corpus frequencies against the labelled counts, in features.
PRIOR_FEATURES = 10_000.0
#: Smaller log-odds, and those that chance explains within so many standard deviations, count as none.
LEAST_ODDS, LEAST_DEVIATIONS = 1.0, 4.0
#: Score at which segments of clean documents are counted for the calibration.
TAIL_SCORE = 2.0
#: Score of a word that tells nothing: under zero, so that segments end where toxic words do.
OTHER_WORD = -0.05
_PREFIX_BYTES = (4, 5)


def _features(text: bytes | None) -> np.ndarray:
    """For each word: its hash and those of its first bytes, which inflected and compound words share."""
    text = (text or b"").lower()
    starts, ends = word_spans(text, ALPHANUMERIC)
    rows = [span_hashes(text, starts, ends)]
    rows += [mix(span_hashes(text, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in _PREFIX_BYTES]
    return np.array(rows)


def _labelled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature, the clean and toxic documents that hold it and a bit for each group of words beside it in toxic ones.

    Feature 0 counts the features of all documents of a kind.
    """
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):    # bounds the memory
        features, bits, kinds = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            of_text = _features(text)
            own, at = np.unique(of_text, return_inverse=True)
            mask = np.zeros(len(own), np.uint64)
            if toxic:
                beside = np.uint64(1) << (np.roll(of_text[0], -1) >> np.uint64(58))
                np.bitwise_or.at(mask, at.ravel(), np.tile(beside, len(of_text)))
            features.append(own)
            bits.append(mask)
            kinds.append(np.full(len(own), toxic))
        features, bits, kinds = np.concatenate(features), np.concatenate(bits), np.concatenate(kinds)
        order = np.argsort(features, kind="stable")
        own, first, n = np.unique(features[order], return_index=True, return_counts=True)
        toxic = np.add.reduceat(kinds[order], first) if len(own) else n
        bits = np.bitwise_or.reduceat(bits[order], first) if len(own) else bits
        columns = np.append(own, np.uint64(0)), np.append(n - toxic, (n - toxic).sum()), np.append(toxic, toxic.sum()), np.append(bits, np.uint64(0))
        yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["feature", "clean", "toxic", "contexts"])


def _document_counts(known):
    """Documents that hold a known feature; under feature 0, the features of all documents, known or not."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                features = np.unique(_features(text))
                at = np.minimum(np.searchsorted(known.value, features), len(known.value) - 1)
                total[at[known.value[at] == features]] += 1
                total[-1] += len(features)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(known.value, np.uint64(0))[at].view(np.int64)), pa.array(total[at])], ["feature", "rest"])
    return count


def deviates(seen: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Whether chance fails to explain how clean and toxic documents share a feature."""
    expected = seen.sum(axis=1, keepdims=True) * totals / totals.sum()
    return 2 * (seen * np.log(np.maximum(seen, 1) / expected)).sum(axis=1) >= LEAST_DEVIATIONS ** 2


@dataclass
class WordScores:
    """Log-odds of the features that tell toxic from clean documents, sorted by feature."""

    features: np.ndarray
    scores: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> WordScores:
        """``counts``: clean, toxic and other documents with each feature; ``totals``: over all features.

        Shares of all features, not of documents, are compared, so that longer texts on one side don't matter.
        """
        share = counts.sum(axis=1) / totals.sum()
        prior, rest = PRIOR_FEATURES * share, PRIOR_FEATURES * (1 - share)
        odds = [np.log((counts[:, k] + prior) / (totals[k] - counts[:, k] + rest)) for k in (0, 1)]
        scores = odds[1] - odds[0]
        told = (np.abs(scores) >= LEAST_ODDS) & deviates(counts[:, :2], totals[:2])
        order = np.argsort(features[told])
        return cls(features[told][order], scores[told][order])

    def of(self, text: bytes | None) -> np.ndarray:
        """Score of each word: that of its strongest feature."""
        features = _features(text)
        if not len(self.features) or not features.size:
            return np.full(features.shape[1], OTHER_WORD)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        found = np.where(self.features[at] == features, self.scores[at], 0.0)
        best = np.take_along_axis(found, np.abs(found).argmax(axis=0)[None], axis=0)[0]
        return np.where(best == 0, OTHER_WORD, best)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in linear time, in order.

    No segment can be extended or cut to score more, and none overlap.
    """
    signs = scores > 0
    if not signs.any():
        return []
    first = np.flatnonzero(np.concatenate(([True], signs[1:] != signs[:-1])))
    sums, ends = np.add.reduceat(scores, first).tolist(), np.append(first[1:], len(scores)).tolist()
    total, open_segments = 0.0, []   # start, end, sum before it, sum at its end, previous with a lower start sum
    for start, end, value in zip(first.tolist(), ends, sums):
        before, total = total, total + value
        if value <= 0:
            continue
        low, high = before, total
        while True:
            k = len(open_segments) - 1
            while k >= 0 and open_segments[k][2] >= low:
                k = open_segments[k][4]
            if k < 0 or open_segments[k][3] >= high:
                open_segments.append((start, end, low, high, k))
                break
            start, low = open_segments[k][0], open_segments[k][2]
            del open_segments[k:]
    return [(s, e, high - low) for s, e, low, high, _ in open_segments]


def _scan(model):
    @F.arrow_udf("n_words long, passages array<struct<start: long, end: long, score: double>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for batch in texts:
            counts, found = [], []
            for text in batch.to_pylist():
                scores = model.value.of(text)
                counts.append(len(scores))
                found.append([{"start": s, "end": e, "score": v} for s, e, v in maximal_segments(scores)])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(passage))],
                                             ["n_words", "passages"])
    return scan


def learn_word_scores(texts: DataFrame, labels: DataFrame) -> WordScores:
    """Word scores from all rows of ``texts`` (``doc_id`` and ``text`` as bytes) and their ``labels``.

    Only features that the labelled documents show to deviate are counted in the others.
    """
    counted = (texts.join(labels, "doc_id").mapInArrow(_labelled_counts, "feature long, clean long, toxic long, contexts long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                       F.bit_count(F.bit_or("contexts")).alias("contexts"))
               .filter((F.col("feature") == 0) | (F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("contexts") >= LEAST_CONTEXTS))
               .select("feature", "clean", "toxic").toPandas().to_numpy(np.int64))
    total = counted[:, 0] == 0
    totals = counted[total, 1:].sum(axis=0)
    counted = counted[~total]
    if not len(counted) or not totals[0]:
        return WordScores(np.empty(0, np.uint64), np.empty(0))
    counted = counted[deviates(counted[:, 1:], totals)]
    known = np.sort(counted[:, 0].view(np.uint64))
    if not len(known):
        return WordScores(np.empty(0, np.uint64), np.empty(0))
    rest = dict(tuple(r) for r in texts.join(labels, "doc_id", "left_anti")
                .mapInArrow(_document_counts(texts.sparkSession.sparkContext.broadcast(known)), "feature long, rest long")
                .groupBy("feature").agg(F.sum("rest")).collect())
    counts = np.column_stack((counted[:, 1:], [rest.get(f, 0) for f in counted[:, 0].tolist()]))
    return WordScores.fit(counted[:, 0].view(np.uint64), counts, np.append(totals, rest.get(0, 0)))


def _evidence(found: Column, log_rate: float) -> Column:
    """Sum of the passages' scores over what chance explains in a text of this length, or the best one's.

    It is kept between -40 and 40, where the probability has long settled.
    """
    chance = F.lit(log_rate) + F.log(F.greatest(found["n_words"], F.lit(1)).cast("double"))
    over = F.transform(found["passages"], lambda p: p["score"] - chance)
    evidence = F.when(F.size(over) == 0, -chance).otherwise(F.greatest(
        F.array_max(over), F.aggregate(over, F.lit(0.0), lambda s, x: s + F.greatest(x, F.lit(0.0)))))
    return F.least(F.greatest(evidence, F.lit(-40.0)), F.lit(40.0))


def _logistic(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on (evidence, label, documents)."""
    x = np.array([[1.0, b[0]] for b in bins] + [[1.0, 0.0]])
    y = np.array([b[1] for b in bins] + [0.0])
    n = np.array([b[2] for b in bins] + [1.0])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (n * (y - p)) - 1e-3 * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def _teaching_labels(labels: DataFrame) -> DataFrame:
    """One label for each document; of more than ``LABELLED_ROWS`` documents, a sample by a hash of the id."""
    own = (labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
           .agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, LABELLED_ROWS / max(1, own.count()))
    return own.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))


def score_toxicity(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``docs`` with a struct ``column``: ``score``, ``n_words`` and the toxic ``passages``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; other values are no label, and of differing labels of one document the
    largest counts).  Only labelled rows of ``labels`` teach, and nothing but
    a text enters its score.  The score lies between 0 and 1: the
    probability that the label is 1, also for null and empty texts, which
    have no words.  ``passages`` holds the first and end word and the score of
    every maximal segment that chance doesn't explain, in order.  Without
    toxic or clean labels no word has a score, and every text gets the same low one.
    """
    spark = docs.sparkSession
    runtime.ship_package(spark)
    own = F.broadcast(_teaching_labels(labels))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    scores = learn_word_scores(texts, own)
    scan = _scan(spark.sparkContext.broadcast(scores))

    labelled = saved(texts.join(own, "doc_id").select("toxic", scan("text").alias("found")), "labelled_passages")
    tail = F.size(F.filter("found.passages", lambda p: p["score"] >= TAIL_SCORE))
    words, segments = labelled.filter("toxic = 0").agg(F.sum("found.n_words"), F.sum(tail)).first()
    log_rate = math.log(((segments or 0) + 0.5) / ((words or 0) + 1)) + TAIL_SCORE
    bins = (labelled.groupBy((F.round(_evidence(F.col("found"), log_rate) * 5) / 5).alias("x"), "toxic").count()
            .select("x", "toxic", "count").collect())
    intercept, slope = _logistic([tuple(b) for b in bins])
    found = unused_name(docs, "toxic_passages")
    scored = docs.withColumn(found, scan(F.col("text").cast("binary")))
    of_text = F.col(found)
    chance = log_rate + F.log(F.greatest(of_text["n_words"], F.lit(1)).cast("double"))
    return scored.withColumn(column, F.struct(
        (1 / (1 + F.exp(-(intercept + slope * _evidence(of_text, log_rate))))).alias("score"), of_text["n_words"].alias("n_words"),
        F.filter(of_text["passages"], lambda p: p["score"] >= chance).alias("passages"))).drop(found)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels never teach."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out fifth."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels")).filter(~held_out(F.col("doc_id")))
    return (score_toxicity(docs, labels, "found")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted")))


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely clean than toxic."""
    column = unused_name(docs, "toxicity")
    return score_toxicity(docs, labels, column).filter(F.col(column)["score"] < 0.5).drop(column)
