"""Hard negatives: vectors of another label that score nearly as high with an anchor as its positives do.

The vectors are dealt into shards, and in each of them sorted by length into
buckets.  A score that an anchor still needs, divided by its own length and the
longest of a bucket, is a least cosine.  It leaves a range of feasible values for every
coordinate of a vector's direction.  The bucket keeps a sorted list per coordinate, so
the ranges of the anchor's largest coordinates pick the candidates, and only
vectors in all ranges are verified by their exact score.  Buckets too short to reach the
score are skipped with all that follow.

A shard is indexed once, and all anchors stream through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.llm.ranking import best
from sentivol.llm.tables import saved

#: Vectors of one shard and of one bucket in it, coordinates looked up per anchor, and anchors verified together.
SHARD_ROWS, BUCKET_ROWS, FOCUS, ANCHOR_ROWS = 20_000, 2_000, 4, 256
#: Room for rounding in ranges of coordinates.
_ROUNDING = 1e-9


@dataclass
class Band:
    """Scores from ``low`` to ``high`` of which an anchor wants the ``k`` highest, and those found so far."""

    low: float
    high: float
    k: int
    ids: np.ndarray
    scores: np.ndarray

    def needed(self) -> float:
        """The least score that can still enter."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.needed()) & (scores <= self.high)
        if fits.any():
            self.ids, self.scores = best(np.concatenate((self.ids, ids[fits])),
                                         np.concatenate((self.scores, scores[fits])), self.k)


def feasible_ranges(directions: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value that a unit vector may have in each coordinate.

    It must reach the ``cosine`` (one per row, at most 1) with the unit vector that has the value
    in ``directions`` there.
    """
    cosine = np.clip(cosine, -1, 1)[:, None]
    centre, spread = directions * cosine, np.sqrt((1 - np.minimum(directions ** 2, 1)) * (1 - cosine ** 2))
    return (np.where(-directions >= cosine, -1, centre - spread) - _ROUNDING,
            np.where(directions >= cosine, 1, centre + spread) + _ROUNDING)


class Bucket:
    """Vectors of similar length, with the values of their directions in one sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, float(lengths.max())
        self.directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T
        self.order = np.argsort(self.directions, axis=1)
        self.values = np.take_along_axis(self.directions, self.order, axis=1)

    def candidates(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray | None:
        """Vectors within the ranges of all ``focus`` coordinates, or None if no range leaves less than half."""
        first = [int(np.searchsorted(self.values[f], v, "left")) for f, v in zip(focus, low)]
        end = [int(np.searchsorted(self.values[f], v, "right")) for f, v in zip(focus, high)]
        at = int(np.argmin(np.subtract(end, first)))
        if 2 * (end[at] - first[at]) > len(self.ids):
            return None
        found = self.order[focus[at], first[at]:end[at]]
        for k, f in enumerate(focus):
            if k != at:
                value = self.directions[f, found]
                found = found[(value >= low[k]) & (value <= high[k])]
        return found


def length_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """The vectors in buckets, longest first."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[at:at + BUCKET_ROWS] for at in range(0, len(order), BUCKET_ROWS)]
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def search_buckets(buckets: list[Bucket], ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
                   bands: list[list[Band]], same_label: bool) -> None:
    """Fill the ``bands`` of every anchor with vectors of its own label, or of the others; never with itself."""
    lengths = np.sqrt((anchors ** 2).sum(axis=1))
    directions = anchors / np.maximum(lengths, 1e-300)[:, None]
    focus = np.argsort(-np.abs(directions), axis=1, kind="stable")[:, :FOCUS]
    for bucket in buckets:
        needed = np.array([min(b.needed() for b in of_anchor) for of_anchor in bands])
        reach = lengths * bucket.longest
        active = np.flatnonzero(needed <= reach * (1 + _ROUNDING))
        if not len(active):
            return
        cosine = np.where(needed > 0, needed / np.maximum(reach, 1e-300), -1.0)
        low, high = feasible_ranges(np.take_along_axis(directions, focus, 1), cosine)
        # ranges that hold all values of the bucket tell nothing
        tells = ((low > bucket.values[focus, 0]) | (high < bucket.values[focus, -1])).any(axis=1)
        picked = {a: bucket.candidates(focus[a], low[a], high[a]) if tells[a] else None for a in active.tolist()}
        whole = [a for a, found in picked.items() if found is None]
        scores_of = dict(zip(whole, anchors[whole] @ bucket.vectors.T)) if whole else {}
        for a, found in picked.items():
            if found is None:
                found, scores = slice(None), scores_of[a]
            elif len(found):
                scores = bucket.vectors[found] @ anchors[a]
            else:
                continue
            fits = ((bucket.labels[found] == labels[a]) == same_label) & (bucket.ids[found] != ids[a])
            for band in bands[a]:
                band.add(bucket.ids[found][fits], scores[fits])


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of each vector size in a batch."""
    column = batch.column("vector")
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy().astype(np.float64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[np.repeat(sizes == size, sizes)].reshape(len(rows), size)


def _shard_search(wanted, same_label: bool):
    """Search one shard: its vectors come first, in order of their ids, then all anchors with their bands.

    ``wanted`` gives the bands of an anchor from its ``positives``.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        buckets: dict[int, list[Bucket]] = {}
        last = None
        for batch in (b.slice(at, ANCHOR_ROWS) for b in batches for at in range(0, b.num_rows, ANCHOR_ROWS)):
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            is_anchor = batch.column("is_anchor").to_numpy(zero_copy_only=False)
            repeats = ids == np.concatenate(([last if last is not None else ids[0] - 1], ids[:-1]))
            last = ids[-1]
            for rows, vectors in _by_size(batch):
                size = vectors.shape[1]
                stored = ~is_anchor[rows] & ~repeats[rows]
                if stored.any():
                    parts.setdefault(size, []).append((ids[rows][stored], labels[rows][stored], vectors[stored]))
                asking = is_anchor[rows]
                if not asking.any() or size not in parts:
                    continue
                if size not in buckets:
                    buckets[size] = length_buckets(*(np.concatenate(p) for p in zip(*parts[size])))
                bands = [wanted(p) for p in batch.column("positives").take(pa.array(rows[asking])).to_pylist()]
                own = ids[rows][asking]
                search_buckets(buckets[size], own, labels[rows][asking], vectors[asking], bands, same_label)
                found = [(a, k, band) for a, of_anchor in zip(own, bands) for k, band in enumerate(of_anchor)]
                many = [len(band.ids) for _, _, band in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([a for a, _, _ in found], many).astype(np.int64)),
                     pa.array(np.repeat([k for _, k, _ in found], many).astype(np.int32)),
                     pa.array(np.concatenate([band.ids for _, _, band in found]).astype(np.int64)),
                     pa.array(np.concatenate([band.scores for _, _, band in found]).astype(np.int64))],
                    ["anchor_id", "band", "vec_id", "score"])
    return search


def _band(low: float, high: float, k: int) -> Band:
    return Band(low, high, k, np.empty(0, np.int64), np.empty(0))


def _in_shards(vectors: DataFrame, anchors: DataFrame, shards: int, search) -> DataFrame:
    """Run ``search`` on every shard of ``vectors`` with all ``anchors``."""
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_anchor"),
                            "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("positives"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_anchor"),
                            "vec_id", "label", "vector", "positives")
    return (stored.union(asking).repartitionById(shards, "shard")
            .sortWithinPartitions("is_anchor", "vec_id", "label", "vector").drop("shard")
            .mapInArrow(search, "anchor_id long, band int, vec_id long, score long"))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, k: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` hardest negatives within a band of scores.

    Both tables have ``vec_id``, ``label`` and ``embedding`` (array of
    numbers).  Components are scaled and rounded down to integers, so the inner
    products that serve as scores are exact (while they stay under 2^53) and
    reruns agree.  An anchor's positives are the ``positives`` rows of its label that score
    highest.  A negative has another label and scores between ``low_percent``
    and ``high_percent`` of the positive: near enough to teach, but not so near
    that it is probably a missing label.  So positives that score under 0 have none.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part.  Of rows that share a ``vec_id`` the one with the smallest label,
    then vector, stands for all.  Vectors of different sizes aren't compared.  Without
    anchors, positives or negatives there are no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go by smaller id.
    """
    spark = vectors.sparkSession
    runtime.ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    valid = lambda df: (df.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    stored = saved(valid(vectors), "scaled_vectors")
    asking = saved(valid(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
                   .select("vec_id", "own.*"), "anchors")
    shards = stored.count() // SHARD_ROWS + 1

    ordered = Window.orderBy(F.col("score").desc(), "vec_id")
    near = _in_shards(stored, asking.withColumn("positives", F.lit(None).cast("array<long>")), shards,
                      _shard_search(lambda _: [_band(-np.inf, np.inf, positives)], True))
    near = (near.withColumn("place", F.row_number().over(ordered.partitionBy("anchor_id")))
            .filter(F.col("place") <= positives))
    near = saved(near.select("anchor_id", (F.col("place") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                             F.col("score").alias("positive_score")), "positives")

    of_anchor = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("band", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    bands = lambda scores: [_band(-(-low_percent * s // 100), high_percent * s // 100, k) for s in scores]
    far = _in_shards(stored, asking.join(of_anchor, "vec_id"), shards, _shard_search(bands, False))
    far = (far.withColumn("rank", F.row_number().over(ordered.partitionBy("anchor_id", "band"))).filter(F.col("rank") <= k))
    return far.join(near, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
