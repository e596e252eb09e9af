"""Forecast error metrics per series and pooled over all series.

``rollup`` computes the per-key rows and the pooled row (keys null) in one
aggregation with partial aggregation, instead of two passes and a union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _r2(sse: Column, y_var_pop: Column, n: Column) -> Column:
    """``1 - SSres / SStot`` with ``SStot = n * var_pop(y)``; null when SStot is 0 or undefined."""
    sst = y_var_pop * n
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def with_empty_row(df: DataFrame) -> DataFrame:
    """``df`` with a column ``_real`` and one more row of nulls, so that a rollup always has a pooled row."""
    empty = df.sparkSession.range(1).select(F.lit(None).cast("boolean").alias("_real"))
    return df.withColumn("_real", F.lit(True)).unionByName(empty, allowMissingColumns=True)


def regression_metrics(df: DataFrame, actual: str, predicted: str, keys: Sequence[str],
                       n_name: str = "n") -> DataFrame:
    """n, RMSE, MAE and R-squared per key plus a pooled row with null keys."""
    e = F.col(actual) - F.col(predicted)
    df = with_empty_row(df)
    grouped = df.rollup(*keys) if keys else df.groupBy()
    out = grouped.agg(
        F.count("_real").alias(n_name),
        F.sum(e * e).alias("_sse"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(actual).alias("_vy"),
        *([F.grouping_id().alias("_gid")] if keys else []),
    )
    if keys:
        # A multi-key rollup also emits partial subtotals; keep full keys and the grand total.
        out = out.filter((F.col("_gid") == 2 ** len(keys) - 1) | (F.col("_gid") == 0) & (F.col(n_name) > 0))
    return out.select(*keys, n_name, F.sqrt("_mse").alias("rmse"), "mae",
                      _r2(F.col("_sse"), F.col("_vy"), F.col(n_name)).alias("r2"))
