"""Approximate nearest neighbours of many vectors: one pruned graph per shard, searched by all queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.llm.neighbour_graph import beam_search, build_graph
from sentivol.llm.tables import saved
from sentivol.sources.tables import table_path

#: Vectors of one graph, queries searched together, and open vectors of a search.
SHARD_ROWS, QUERY_ROWS, SEARCH_WIDTH = 10_000, 5_000, 96


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null, infinite or undefined components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(r, np.float64) for r in rows])


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("mixed").reset_index(drop=True)
    graph, start = build_graph(_matrix(shard["embedding"]).astype(np.float32))
    return shard.assign(position=np.arange(len(shard)), edges=list(graph), is_start=np.arange(len(shard)) == start)


def _search(k: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "node": [], "score": []}).astype({"query_id": "int64", "node": "int64"})
        index = index.sort_values("position")
        exact = _matrix(index["embedding"])
        vectors, graph = exact.astype(np.float32), np.stack(index["edges"].to_list())
        start = int(np.flatnonzero(index["is_start"])[0])
        nodes, ids, found = index["node"].to_numpy(), queries["query_id"].to_numpy(), []
        for at in range(0, len(queries), 512):
            wanted = _matrix(queries["embedding"].iloc[at:at + 512])
            near, _ = beam_search(vectors, graph, start, wanted.astype(np.float32), max(SEARCH_WIDTH, k))
            distance = np.sqrt(((exact[near] - wanted[:, None]) ** 2).sum(axis=2))
            distance[near < 0] = np.inf
            best = np.argsort(distance, axis=1, kind="stable")[:, :k]
            rows = np.arange(len(wanted))[:, None]
            hit = distance[rows, best] < np.inf
            found.append(pd.DataFrame({"query_id": np.repeat(ids[at:at + 512], hit.sum(axis=1)),
                                       "node": nodes[near[rows, best]][hit], "score": distance[rows, best][hit]}))
        return pd.concat(found)
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each query, by Euclidean distance in double precision.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers).
    Vectors that are null, zero or hold null or non-finite components take no
    part, as queries or as neighbours.  A query is no neighbour of itself, nor
    is any row with its ``vec_id``.  Vectors of another length than the query's are not compared.

    Equal vectors are one node of a graph; of their rows, the ``k`` + 1 with
    the smallest ids stand for all, as no query can return more.  Nodes are dealt by a hash
    into shards of about ``SHARD_ROWS``, so the work of building grows with the rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties by smaller
    ``vec_id``.  An empty table of vectors or queries gives no rows.
    """
    runtime.ship_package(vectors.sparkSession)
    valid = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    same = Window.partitionBy("embedding").orderBy("vec_id")
    copies = saved(valid(vectors).withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
                   .withColumn("node", F.xxhash64("embedding")), "distinct_vectors")
    nodes = copies.filter("copy = 1")
    asked = valid(queries).withColumnRenamed("vec_id", "query_id")
    shards, blocks = nodes.count() // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1

    keyed = nodes.select("node", "embedding", F.size("embedding").alias("length"), F.xxhash64("node").alias("mixed"),
                         F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"))
    # as many tasks as shards, however small the vectors are
    index = saved(keyed.repartition(shards, "length", "shard").groupBy("length", "shard").applyInPandas(
        _index, "node long, embedding array<double>, length int, mixed long, shard long, position long, edges array<long>, "
                "is_start boolean"), "neighbour_graphs")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    to_search = asked.withColumns({"length": F.size("embedding"), "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks))})
    by = ("length", "shard", "block")
    found = (index.withColumn("block", every(blocks)).groupBy(*by)
             .cogroup(to_search.withColumn("shard", every(shards)).groupBy(*by))
             .applyInPandas(_search(k + 1), "query_id long, node long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.join(copies.select("node", "vec_id"), "node").filter("vec_id != query_id")
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest ``embeddings`` of every hundredth vector, among all others."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
