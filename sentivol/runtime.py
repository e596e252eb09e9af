"""Session settings and output locations shared by every job.

All timestamps in the data are UTC, so jobs pin the session time zone to UTC
before they parse or truncate times.  Written tables and checkpoints live
under the folder the cluster names in ``spark.checkpoint.dir``; only a local
session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    it gets a fresh scratch folder, registered as the checkpoint folder so
    ``DataFrame.checkpoint`` works too.  A cluster session without it is an
    error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir returns "<root>/<application uuid>"; keep the root.
        return current.rsplit("/", 1)[0]
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="sentivol-")
    sc.setCheckpointDir(configured)
    return configured


def _run_tag() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A fresh folder for one written table: ``output_dir/name/run-<time>-<id>``.

    Every run writes into a new folder, so earlier results are never
    overwritten; without ``output_dir`` the folder is made in the work root.
    """
    if output_dir:
        return f"{output_dir.rstrip('/')}/{name}/run-{_run_tag()}"
    return f"{work_root(spark)}/tables/{name}-{_run_tag()}"


def state_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A folder that lasts across runs (stream checkpoints, logs, resumable results).

    Jobs only add to it (appends, new versions), so a rerun with the same
    ``output_dir`` resumes where the last run stopped.
    """
    if output_dir:
        return f"{output_dir.rstrip('/')}/{name}"
    return f"{work_root(spark)}/state/{name}-{_run_tag()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = (),
                   max_records: int | None = None, compression: str | None = None,
                   sort_within: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back from it."""
    spark = df.sparkSession
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Grouped-map and pandas functions run in executor Python processes; the
    package is zipped on the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-code-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
