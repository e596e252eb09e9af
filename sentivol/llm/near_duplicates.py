"""Near-duplicate documents by b-bit MinHash.

Every distinct shingle set is sketched once: the minima of many hash
permutations give band keys that propose candidates, and two bits of each minimum's
hash are packed into bit planes.  Bit counts over the planes,
corrected for chance agreement, discard most candidates inside the join.  The
remaining pairs are confirmed on their whole shingle sets.

Copies share one shingle set and are collapsed before any pair is formed.
Inside a band bucket every set is first compared with the bucket's smallest
document only; other pairs are looked at just where the two are not yet
connected.  So a large group of near copies costs a number of comparisons in
proportion to its size, and still no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.llm.components import connected_components
from sentivol.llm.tables import saved
from sentivol.llm.words import NOT_BLANK, mix, shingle_hashes, word_hashes
from sentivol.sources.tables import table_path

#: Minima per band, and bands.  Sets with a similarity of 0.8 share no band once in a million.
BAND_ROWS, BANDS = 6, 45
#: How far the estimate of a pair may lie under the threshold: over four standard deviations.
ESTIMATE_SLACK = 0.13
#: Smaller sets are compared whole at once: that is cheap, and their minima vary more than the slack allows for.
ESTIMATED_SIZE = 40
_PLANE_LONGS = -(-BAND_ROWS * BANDS // 64)

_PERMUTATIONS = mix(np.arange(1, 2 * BAND_ROWS * BANDS + 1, dtype=np.uint64) << np.uint64(20))
_SLOPES = (_PERMUTATIONS[::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFTS = (_PERMUTATIONS[1::2] >> np.uint64(32)).astype(np.uint32)[:, None]


def minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each hash permutation over a set of 64-bit shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(BAND_ROWS * BANDS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, (short[at:at + 1024] * _SLOPES + _SHIFTS).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys) + column
    return mix(keys)


def bit_planes(low: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima's hashes, packed, followed by the second lowest bits.

    The minima's own low bits depend on few bits of the shingles, so those of small sets agree too often or too rarely.
    """
    low = mix(low.astype(np.uint64))
    bits = np.zeros((2, _PLANE_LONGS * 64), np.uint8)
    bits[0, :len(low)], bits[1, :len(low)] = low & 1, low >> 1 & 1
    return np.packbits(bits).view(np.uint64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys, planes = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes((text or b"").lower(), NOT_BLANK)
                shingles = np.unique(shingle_hashes(words, size))
                low = minima(shingles)
                counts.append(len(shingles))
                digests.append(_digest(shingles))
                keys.append(band_keys(low).view(np.int64) if len(shingles) else np.empty(0, np.int64))
                planes.append(bit_planes(low).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys", "planes"])
    return sketch


def estimated_similarity(planes_a: Column, planes_b: Column) -> Column:
    """Jaccard similarity by bit counts, corrected for minima that agree in two bits by chance."""
    differing = sum(
        (F.bit_count((planes_a[i].bitwiseXOR(planes_b[i]))
                     .bitwiseOR(planes_a[i + _PLANE_LONGS].bitwiseXOR(planes_b[i + _PLANE_LONGS])))
         for i in range(_PLANE_LONGS)), F.lit(0))
    return 1 - differing / F.lit(BAND_ROWS * BANDS * 0.75)


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [np.unique(shingle_hashes(word_hashes((text or b"").lower(), NOT_BLANK), size))
                        for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([_digest(s) for s in shingles], pa.binary()),
                 pa.array([s.view(np.int64) for s in shingles], pa.list_(pa.int64()))], ["doc_id", "digest", "shingles"])
    return sets


def _linked(percent: int) -> Column:
    """Whether two sets are similar enough.

    Sizes, and bit counts of all but small sets, discard most pairs, and the whole sets decide on the others.
    """
    sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    estimate = ((F.least("size_a", "size_b") < ESTIMATED_SIZE)
                | (estimated_similarity(F.col("planes_a"), F.col("planes_b")) >= percent / 100 - ESTIMATE_SLACK))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return sizes & estimate & (100 * both >= percent * (F.col("size_a") + F.col("size_b") - both))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text with fewer words than ``shingle_words`` is one shingle; a null
    text and one without words have none and are linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself
    included) and ``kept`` (whether that is the row's own).  Rows that repeat
    a ``doc_id`` are judged each by its own text.  A null ``doc_id`` is linked
    with nothing and kept, with a null ``component_id``.
    """
    spark = docs.sparkSession
    runtime.ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    sketches = saved(texts.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, "
                                      "digest binary, keys array<long>, planes array<long>"), "text_sketches")
    full = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = saved(full.groupBy("digest").agg(F.min("doc_id").alias("node")), "text_classes")
    nodes = full.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")

    # members of band buckets that hold more than one shingle set, with the bucket's first document
    banded = nodes.select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"))
    buckets = (banded.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
               .filter("first < last").select("key", "first"))
    members = saved(banded.join(buckets, "key"), "band_members")
    involved = members.select(F.col("node").alias("doc_id")).distinct()
    sets = texts.join(involved, "doc_id", "left_semi").mapInArrow(
        _shingle_sets(shingle_words), "doc_id long, digest binary, shingles array<long>").dropDuplicates(["doc_id", "digest"])
    signed = saved(nodes.join(sets, ["doc_id", "digest"])
                   .select(F.col("doc_id").alias("node"), "n_shingles", "planes", "shingles"), "signed_sets")
    side = lambda x: signed.toDF(x, f"size_{x}", f"planes_{x}", f"shingles_{x}")

    with_first = members.filter("node != first").select(F.col("node").alias("a"), "first").distinct()
    links = saved(with_first.join(side("a"), "a").join(side("b"), (F.col("first") == F.col("b")) & _linked(percent))
                  .select("a", "b"), "links")
    groups = connected_components(links)
    more = saved(_links_between(_areas(members, groups), side, _linked(percent)), "more_links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    of_class = (classes.join(groups, "node", "left")
                .select("digest", F.coalesce("component", "node").alias("component")))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _areas(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents that may still have links to other components, by ``area``, with their ``component``.

    Buckets whose first documents are connected form one area, so a pair that shares many buckets meets once.
    """
    of_first = groups.select(F.col("node").alias("first"), F.col("component").alias("area"))
    return saved(members.join(groups, "node", "left").join(of_first, "first", "left").select(
        F.coalesce("area", "first").alias("area"), "node", F.coalesce("component", "node").alias("component"))
        .distinct(), "areas")


def _links_between(areas: DataFrame, side, linked: Column) -> DataFrame:
    """Links between the components of each area.

    Members of the area's largest component meet only those outside it, so a large connected group costs
    comparisons in proportion to its size.
    """
    largest = (areas.groupBy("area", "component").count().groupBy("area")
               .agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("components"))
               .filter("components > 1").select("area", "largest"))
    open_areas = areas.join(largest, "area")
    a = (open_areas.filter("component != largest").select("area", F.col("node").alias("a"), F.col("component").alias("component_a"))
         .join(side("a"), "a"))
    b = open_areas.select("area", F.col("node").alias("b"), F.col("component").alias("component_b")).join(side("b"), "b")
    return (a.join(b, (a["area"] == b["area"]) & (F.col("component_a") != F.col("component_b")) & linked)
            .select("a", "b").distinct())


def document_word_pair_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, compared by their sets of word pairs."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return near_duplicates(docs, shingle_words=2)


def keep_one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near copies: of every group the one with the smallest ``doc_id`` stays.

    Rows that repeat a kept ``doc_id`` with the same text stay as they are.
    """
    dropped = near_duplicates(docs, **settings).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
