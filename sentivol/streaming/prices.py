"""Price pages as a stream, and scheduled incremental refreshes of the bars table.

Both keep the winning page's ``fetched_at`` and ``page_id`` with every bar,
so merging is order-free: whichever split into batches or arrival order,
the bar of each (asset, day) comes from the latest page, ties to the larger
page id, exactly as in the batch price history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivol import runtime
from sentivol.sources import price_pages as pp
from sentivol.sources.tables import read_table, stream_table
from sentivol.streaming import upsert, versions

STATE_SCHEMA = T.StructType([
    T.StructField("asset_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volumefrom", T.DoubleType()),
    T.StructField("volumeto", T.DoubleType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
])


def streaming_price_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed price pages as a stream into a bars table upserted by asset and date.

    Error and empty pages go to a quarantine table.  Rerunning with the same
    ``output_dir`` restarts from the checkpoints and never loses or doubles
    a bar.  Returns the bars table after the run.
    """
    root = runtime.state_path(spark, "streaming_price_ingest", output_dir)
    parsed = pp.parse_pages(stream_table(spark, source_dir, "price_pages", max_files_per_trigger))
    quarantine = upsert.append_stream(pp.quarantined_pages(parsed), f"{root}/quarantine",
                                      f"{root}/_checkpoints/quarantine")
    bars = pp.latest_bar_per_day(pp.bar_candidates(parsed))
    ingest = upsert.upsert_stream(bars, f"{root}/bars_log", f"{root}/_checkpoints/bars")
    upsert.run_all(quarantine, ingest)
    log = upsert.read_log(spark, f"{root}/bars_log", STATE_SCHEMA)
    return pp.bars_only(upsert.latest_per_key(log, ["asset_id", "date"]))


# ---------------------------------------------------------------- scheduled refresh

#: Partitions of the bars table, by a hash of the asset; fixed when a table is first written.
ASSET_PARTITIONS = 64
PARTITION = "asset_partition"


def merge_bars(state: DataFrame | None, new_pages: DataFrame) -> DataFrame:
    """Merge bars of new pages into a bars state table; the later page wins each day.

    Idempotent: merging the same pages again gives the same table.
    """
    candidates = pp.bar_candidates(pp.parse_pages(new_pages))
    if state is not None:
        candidates = candidates.unionByName(state.select(*candidates.columns))
    return pp.latest_bar_per_day(candidates)


def _bars_of(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Bars of some partitions, given by number and the folder that holds each."""
    if not folders:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*(f"{folder}/{PARTITION}={number}" for number, folder in folders.items()))


def current_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The bars table of the newest committed version, or None before the first refresh."""
    manifest = versions.read_manifest(spark, root)
    return _bars_of(spark, manifest["bars"]) if manifest["version"] else None


def refresh_once(spark: SparkSession, pages: DataFrame, root: str, upto=None) -> int:
    """One scheduled refresh: merge all pages not merged before (fetched up to ``upto``, if given).

    Pages are told apart by ``page_id``, so late pages and pages fetched at the same moment are never missed.
    Only partitions whose assets have new pages are written anew, into a folder of their own; the
    others stay where they are.  The new version of the manifest, which names the folder of each partition
    and the pages merged, is committed last.  So a failed run leaves the last version in force and is simply repeated.
    Returns the version now current.
    """
    manifest = versions.read_manifest(spark, root)
    bars, merged = manifest.get("bars", {}), manifest.get("pages", [])
    partitions = manifest.get("partitions", ASSET_PARTITIONS)
    batch = pages if upto is None else pages.filter(F.col("fetched_at") <= F.lit(upto))
    batch = batch.join(versions.read_runs(spark, merged, "page_id long"), "page_id", "left_anti")
    number = F.pmod(F.xxhash64("asset_id"), F.lit(partitions)).cast("int")
    touched = [str(r[0]) for r in batch.select(number).distinct().collect()]
    if not touched:
        return manifest["version"]
    folder = f"{root}/bars/{uuid.uuid4().hex}"
    old = {n: bars[n] for n in touched if n in bars}
    (merge_bars(_bars_of(spark, old) if old else None, batch).withColumn(PARTITION, number)
     .repartition(PARTITION).write.partitionBy(PARTITION).parquet(folder))
    written = {n.partition("=")[2]: folder for n in versions.children(spark, folder) if n.startswith(f"{PARTITION}=")}
    ids = versions.add_run(root, merged, batch.select("page_id").distinct(), lambda rows: rows.distinct(), sort_by="page_id")
    return versions.commit_manifest(spark, root, manifest | {
        "partitions": partitions, "bars": bars | written, "pages": ids})["version"]


def incremental_price_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              runs: int = 3) -> DataFrame:
    """Build the bars table through ``runs`` scheduled refreshes of newly fetched pages.

    The page stream is cut at ``runs`` fetch-time quantiles (computed by
    Spark, a handful of scalars), each refresh merges the pages not seen
    before, and a final repeat of the last refresh shows it changes nothing.
    """
    root = runtime.state_path(spark, "incremental_price_refresh", output_dir)
    pages = read_table(spark, source_dir, "price_pages")
    probs = [i / runs for i in range(1, runs)]
    cuts = []
    if probs:
        as_seconds = F.unix_micros("fetched_at")
        row = pages.agg(F.percentile_approx(as_seconds, probs, 10000).alias("q")).collect()[0]
        cuts = [] if row["q"] is None else sorted(set(row["q"]))
    for cut in cuts:
        refresh_once(spark, pages, root, upto=F.timestamp_micros(F.lit(cut)))
    refresh_once(spark, pages, root)
    refresh_once(spark, pages, root)
    state = current_state(spark, root)
    if state is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    return pp.bars_only(state)
