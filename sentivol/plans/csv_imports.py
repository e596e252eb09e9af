"""Imports of published CSV files: comment dumps and vendor price exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivol import runtime
from sentivol.plans import comments, prices
from sentivol.plans.news import csv_read_options
from sentivol.schemas import RAW_TABLES

_UNFIT = "_unfit_record"


def land_csv(spark: SparkSession, folder: str, table: str, output_dir: str | None = None) -> DataFrame:
    """The records of all CSV files of ``folder``, typed as ``table``.

    Files have a header line, with or without a byte-order mark.  An empty field is null and a
    quoted empty one the empty string.  Records with other columns or types go to a
    quarantine table.  The files are parsed once, into a table that is kept.
    """
    runtime.prepare(spark)
    schema = T.StructType([*RAW_TABLES[table], T.StructField(_UNFIT, T.StringType())])
    options = csv_read_options(mode="PERMISSIVE", columnNameOfCorruptRecord=_UNFIT)
    landed = runtime.write_and_read(spark.read.schema(schema).options(**options).csv(folder),
                                    runtime.output_path(spark, f"{table}_landed", output_dir))
    runtime.write_and_read(landed.filter(F.col(_UNFIT).isNotNull()).select(_UNFIT),
                           runtime.output_path(spark, f"{table}_quarantine", output_dir))
    return landed.filter(F.col(_UNFIT).isNull()).drop(_UNFIT)


def import_comment_dumps(spark: SparkSession, epoch_folder: str, dated_folder: str, output_dir: str | None = None) -> DataFrame:
    """The merged comment corpus from the CSV files of both dumps."""
    rows = comments.epoch_rows(land_csv(spark, epoch_folder, "comments_epoch", output_dir)).unionByName(
        comments.dated_rows(land_csv(spark, dated_folder, "comments_dated", output_dir)))
    return comments.write_merged(comments.merge_dumps(rows), output_dir)


def import_vendor_quotes(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Typed daily bars from a folder of the vendor's CSV exports."""
    return prices.write_vendor_bars(land_csv(spark, folder, "quote_exports", output_dir), output_dir)
