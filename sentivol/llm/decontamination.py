"""Benchmark passages inside documents, found by a prefix-filtered set join.

An item's windows are runs of consecutive words.  A document can only contain
a whole window if it contains the window's rarest word, so that word alone is
joined; the word's place in the window fixes where the window would have to
start in the document, and the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.llm.tables import saved, unused_name
from sentivol.llm.words import ALPHANUMERIC, word_hashes
from sentivol.sources.tables import table_path

#: Benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass
class WindowIndex:
    """Windows of benchmark items, sorted by the word that is looked up."""

    words: np.ndarray    # one row per window, padded with zeros
    lengths: np.ndarray
    items: np.ndarray    # position in item_ids
    item_ids: list
    lookup: np.ndarray   # the window's rarest word
    offsets: np.ndarray  # and its place in the window

    @classmethod
    def build(cls, texts: list[tuple[object, bytes]], size: int, counts: dict[int, int]) -> WindowIndex:
        rows, lengths, items, lookup, offsets = [], [], [], [], []
        for item, (_, text) in enumerate(texts):
            words = word_hashes(text.lower(), ALPHANUMERIC)
            length = min(size, len(words))
            for at in range(len(words) - length + 1 if length else 0):
                window = words[at:at + length]
                rare = min(range(length), key=lambda k: (counts.get(int(window[k]), 0), window[k]))
                rows.append(np.pad(window, (0, size - length)))
                lengths.append(length)
                items.append(item)
                lookup.append(window[rare])
                offsets.append(rare)
        lookup = np.array(lookup, np.uint64)
        order = np.argsort(lookup, kind="stable")
        return cls(np.array(rows, np.uint64).reshape(-1, size)[order], np.array(lengths, np.int64)[order],
                   np.array(items, np.int64)[order], [i for i, _ in texts], lookup[order],
                   np.array(offsets, np.int64)[order])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and windows of all occurrences in a document."""
        low = np.searchsorted(self.lookup, words, "left")
        many = np.searchsorted(self.lookup, words, "right") - low
        at = np.repeat(np.arange(len(words)), many)
        window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        start = at - self.offsets[window]
        fits = (start >= 0) & (start + self.lengths[window] <= len(words))
        start, window = start[fits], window[fits]
        size = np.arange(self.words.shape[1])
        beyond = size >= self.lengths[window][:, None]
        same = (words[np.minimum(start[:, None] + size, len(words) - 1)] == self.words[window]) | beyond
        found = same.all(axis=1)
        return start[found], window[found]


def _count_words(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = word_hashes((text or b"").lower(), ALPHANUMERIC)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                total += np.bincount(at[known[at] == words], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[seen].view(np.int64)), pa.array(total[seen])], ["word", "n"])
    return count


def _scan(index):
    @F.arrow_udf("n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = index.value
        for batch in texts:
            counts, spans, items = [], [], []
            for text in batch.to_pylist():
                words = word_hashes((text or b"").lower(), ALPHANUMERIC)
                start, window = windows.find(words)
                hit = np.zeros(len(words) + 1, np.int64)
                np.add.at(hit, start, 1)
                np.add.at(hit, start + windows.lengths[window], -1)
                inside = np.concatenate(([0], np.cumsum(hit) > 0)).astype(np.int8)
                edges = np.flatnonzero(np.diff(inside)).tolist()
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                items.append(sorted({str(windows.item_ids[i]) for i in np.unique(windows.items[window])
                                     if windows.item_ids[i] is not None}))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])
    return scan


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, column: str, *,
                            window_words: int = 10) -> DataFrame:
    """``docs`` with a struct ``column`` that tells which words lie in benchmark passages.

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, with A-Z lower-cased.  Every ``window_words`` consecutive words of an item
    are a window, and an item with fewer is one window.  The struct holds
    ``n_words``, ``spans`` (first and end word of the stretches covered by
    occurring windows, possibly overlapping if the benchmark took several
    passes) and ``items`` (ids of the items with an occurring window, as
    sorted strings).  Null and empty texts have no words.  Items without
    words match nothing; those with a null id mark words but aren't listed.

    The benchmark is sent to the tasks in blocks of about ``BLOCK_BYTES``,
    each looked for in one pass, so its size is not limited by their memory.
    Word counts, which pick the rarest words, cover all documents.
    """
    spark = docs.sparkSession
    runtime.ship_package(spark)
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    text = F.col("text").cast("binary")
    parts = []
    for block in range(blocks):
        texts = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        texts = [(i, bytes(t)) for i, t in texts]
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64)] + [
            word_hashes(t.lower(), ALPHANUMERIC) for _, t in texts]))
        counts = {}
        if len(vocabulary):
            counted = docs.select(text).mapInArrow(_count_words(spark.sparkContext.broadcast(vocabulary)),
                                                   "word long, n long")
            counts = {r[0] % 2 ** 64: r[1] for r in counted.groupBy("word").agg(F.sum("n")).collect()}
        index = spark.sparkContext.broadcast(WindowIndex.build(texts, window_words, counts))
        if block:
            docs = saved(docs, "marked_documents")
        parts.append(unused_name(docs, f"passages_{block}"))
        docs = docs.withColumn(parts[-1], _scan(index)(text))
    merged = F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"),
        F.array_sort(F.flatten(F.array(*(f"{p}.spans" for p in parts)))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(f"{p}.items" for p in parts))))).alias("items"))
    return docs.withColumn(column, merged).drop(*parts)


def covered_words(spans):
    """Number of words in a sorted array of spans that may overlap."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n")),
        lambda s: s["n"])


def document_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages of ten words, and of which items."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    marked = mark_benchmark_passages(docs, spark.read.parquet(table_path(source_dir, "benchmark")), "found")
    return (marked.select("doc_id", "found.n_words", covered_words(F.col("found.spans")).alias("n_hit"),
                          F.size("found.items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10,
                               least_words: int = 4) -> DataFrame:
    """The documents in which no window of a benchmark item occurs.

    Items of fewer than ``least_words`` words don't count, as they occur in documents that have never seen them.
    """
    telling = benchmark.filter(F.regexp_count("text", F.lit(_WORD)) >= least_words)
    column = unused_name(docs, "passages")
    marked = mark_benchmark_passages(docs, telling, column, window_words=window_words)
    return marked.filter(F.size(f"{column}.spans") == 0).drop(column)
