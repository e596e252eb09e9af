"""Readers for the landed raw tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentivol import runtime
from sentivol.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema, after checking that the files hold it.

    Column pruning and filters of the caller reach the Parquet scan, so a job
    that needs three columns of the comment dump reads only those three.
    """
    runtime.prepare(spark)
    schema = RAW_TABLES[name]
    path = table_path(source_dir, name)
    held = spark.read.parquet(path)
    # times without a zone are read as UTC
    as_utc = {c for c, t in held.dtypes if t == "timestamp_ntz"}
    require_columns(held, {f.name: "timestamp_ntz" if f.name in as_utc and f.dataType.simpleString() == "timestamp"
                           else f.dataType.simpleString() for f in schema})
    return spark.read.schema(schema).parquet(path)


def require_columns(df: DataFrame, required: dict[str, str]) -> None:
    """Fail early when a column is missing or has the wrong type.

    ``required`` maps column names to Spark simple type strings, e.g.
    ``{"date": "date"}``.
    """
    types = dict(df.dtypes)
    missing = [c for c in required if c not in types]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    wrong = {c: types[c] for c, t in required.items() if types[c] != t}
    if wrong:
        raise TypeError(f"columns with unexpected types: {wrong}; expected {required}")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of Parquet files with its declared schema.

    A table stored as a folder is streamed file by file; a table stored as
    a single file is picked out of its folder by name.
    """
    runtime.prepare(spark)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(source_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))
