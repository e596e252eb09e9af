"""Whether past sentiment explains volatility beyond volatility's own past."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentivol import runtime
from sentivol.plans import panel
from sentivol.sources.tables import read_table

#: Correlation matrices with a smaller eigenvalue have linearly dependent columns.
LEAST_EIGENVALUE = 1e-11
#: Share of the target's variance under which a fit leaves nothing unexplained.
LEAST_RESIDUAL = 1e-13


def f_tail(f: float, d1: int, d2: int) -> float:
    """Probability that an F-distributed value with ``d1`` and ``d2`` degrees of freedom exceeds ``f``."""
    a, b, x = d2 / 2, d1 / 2, d2 / (d2 + d1 * f)
    if x <= 0 or x >= 1:
        return float(x > 0)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(b, a, 1 - x)
    return _beta_share(a, b, x)


def _beta_share(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function by its power series in ``x``."""
    term = total = 1.0
    n = 0
    while term > 1e-17 * total:
        term *= (a + b + n) * x / (a + 1 + n)
        total += term
        n += 1
    log_front = math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return total * math.exp(log_front)


def f_test(n: int, products: np.ndarray, added: int) -> tuple[float | None, float | None]:
    """F statistic and its probability for the last ``added`` predictors of a least-squares fit with intercept.

    ``products`` holds the sums of products of the centred target and predictors, the target first.
    Both are null if there are too few rows, nothing is left to explain, or predictors depend on each other.
    """
    spare = n - len(products)
    scale = np.sqrt(np.diag(products))
    if spare < 1 or not (scale > 0).all():
        return None, None
    correlation = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation[1:, 1:])[0] < LEAST_EIGENVALUE:
        return None, None

    def unexplained(size: int) -> float:
        with_target = correlation[0, 1:size]
        return 1 - with_target @ np.linalg.solve(correlation[1:size, 1:size], with_target)

    short, full = unexplained(len(products) - added), unexplained(len(products))
    if full < LEAST_RESIDUAL:
        return None, None
    f = max(0.0, (short - full) / added / (full / spare))
    return f, round(f_tail(f, added, spare), 6)


@F.pandas_udf(StructType().add("f_stat", "double").add("p_value", "double"))
def _tests(n: pd.Series, products: pd.Series) -> pd.DataFrame:
    size = 1 + 2 * len(panel.LAGS)
    found = [f_test(rows, np.array(p, float).reshape(size, size), len(panel.LAGS)) if rows else (None, None)
             for rows, p in zip(n, products)]
    return pd.DataFrame(found, columns=["f_stat", "p_value"], dtype=float)


def causality_frame(daily_panel: DataFrame) -> DataFrame:
    """F test per asset and sentiment source, from sums of products that Spark gathers.

    A source's sample holds the rows where the target and the lags of volatility and that source are known.
    """
    runtime.ship_package(daily_panel.sparkSession)
    sources = panel.SENTIMENT_SOURCES
    lagged = panel.lagged_frame(panel.known_panel_rows(daily_panel), sources=("realized_vol", *sources.values()))
    samples = []
    for name, column in sources.items():
        needed = ["y", *(f"{c}_lag{k}" for c in ("realized_vol", column) for k in panel.LAGS)]
        samples.append(F.struct(F.lit(name).alias("source"), F.when(panel.all_known(needed), F.array(*needed)).alias("v")))
    size = 1 + 2 * len(panel.LAGS)
    rows = lagged.select("asset_id", F.explode(F.array(*samples)).alias("s")).select(
        "asset_id", "s.source", *(F.col("s.v")[i].alias(f"v{i}") for i in range(size)))
    # distances from the smallest value first: a column that never changes is then exactly zero
    each = Window.partitionBy("asset_id", "source")
    for centre in (F.min, F.avg):
        rows = rows.select("asset_id", "source", *((F.col(f"v{i}") - centre(f"v{i}").over(each)).alias(f"v{i}") for i in range(size)))
    products = [F.sum(F.col(f"v{min(i, j)}") * F.col(f"v{max(i, j)}")) for i in range(size) for j in range(size)]
    sums = rows.groupBy("asset_id", "source").agg(F.count("v0").alias("n_rows"), F.array(*products).alias("products"))
    return (sums.withColumn("test", _tests("n_rows", "products"))
            .select("asset_id", "source", "n_rows", "test.f_stat", "test.p_value"))


def sentiment_causality_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether comments or news of the past days tell more about each asset's volatility than volatility itself does."""
    return causality_frame(read_table(spark, source_dir, "daily_panel"))
