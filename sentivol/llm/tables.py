"""Small helpers for tables that the operators write and the columns they add."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sentivol import runtime


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    It is computed once, its lineage ends there, and lost executors don't
    bring its computation back.
    """
    return runtime.write_and_read(df, runtime.output_path(df.sparkSession, name))


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
