"""Writes raw tables from a few rows."""

from __future__ import annotations

from sentivol.schemas import RAW_TABLES


def land(spark, folder: str, table: str, rows: list[dict]) -> None:
    """Add one file of rows; columns that aren't given are null."""
    schema = RAW_TABLES[table]
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
