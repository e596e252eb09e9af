"""Per-series window operators: returns, lags, positions, splits, folds and windows.

A series is all rows sharing ``keys``, ordered by ``order``.  Every operator
partitions its window by the series keys, so series are processed in
parallel and one series never affects another.  Daily series are bounded by
the calendar (a few thousand rows per asset), which is what keeps a single
series in one task safe; aggregate raw text to days before calling these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sentivol.functions.numbers import finite_or_null


def series_window(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def whole_series(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys)


def add_returns(df: DataFrame, price: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``prev_<price>``, the price ratio to it, and simple and log returns.

    The previous row is the preceding row of the series however many days
    earlier.  Division by zero and non-positive ratios give null rather than
    an infinite or undefined return.
    """
    w = series_window(keys, order)
    prev = F.lag(price).over(w)
    ratio = finite_or_null(F.try_divide(F.col(price), prev))
    return (df.withColumn("_ratio", ratio)
              .withColumns({
                  "simple_return": F.col("_ratio") - F.lit(1.0),
                  "log_return": F.when(F.col("_ratio") > 0, F.ln(F.col("_ratio"))),
              })
              .drop("_ratio"))


def percentile_bounds(value: Column, lower: float, upper: float, keys: Sequence[str]) -> Column:
    """Exact interpolated percentiles of ``value`` over each whole series, as an array."""
    return F.percentile(value, F.array(F.lit(lower), F.lit(upper))).over(whole_series(keys))


def clip(value: Column, lo: Column, hi: Column) -> Column:
    """Clip to [lo, hi]; a null value stays null."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, lo), hi))


def add_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add the zero-based ``position`` within the series and the series length ``n``."""
    return df.withColumns({
        "position": (F.row_number().over(series_window(keys, order)) - 1).cast("int"),
        "n": F.count(F.lit(1)).over(whole_series(keys)),
    })


def split_label(position: Column, n: Column, train: float = 0.8) -> Column:
    """'train' for the first ``floor(train * n)`` positions, else 'test'."""
    cut = F.floor(F.lit(float(train)) * n)
    return F.when(position < cut, F.lit("train")).otherwise(F.lit("test"))


def expanding_folds(df: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window time-series folds over rows carrying ``position`` and ``n``.

    With ``t = n // (k + 1)``, fold ``f`` tests positions
    ``[n - (k - f) * t, n - (k - f - 1) * t)`` and trains on every earlier
    position.  Each row is copied to the folds it belongs to with a generated
    fold index, not a self-join.
    """
    t = F.floor(F.col("n") / F.lit(k + 1))
    out = df.withColumn("_t", t).filter(F.col("_t") > 0)
    out = out.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    test_start = F.col("n") - (F.lit(k) - F.col("fold")) * F.col("_t")
    test_end = test_start + F.col("_t")
    role = (F.when(F.col("position") < test_start, F.lit("train"))
             .when(F.col("position") < test_end, F.lit("test")))
    return (out.withColumn("role", role).filter(F.col("role").isNotNull())
               .withColumn("fold", F.col("fold").cast("int")).drop("_t"))


def rolling_windows(df: DataFrame, size: int) -> DataFrame:
    """Walk-forward windows over rows carrying ``position`` and ``n``.

    For each target ``j`` in ``[size, n)`` the rows ``j - size .. j - 1`` train
    and row ``j`` tests.  Row ``i`` belongs to windows ``i .. i + size``; they
    are generated with ``sequence`` and ``explode``, so each row is copied at
    most ``size + 1`` times and no self-join is needed.
    """
    win = F.explode(F.sequence(F.col("position"), F.col("position") + F.lit(size)))
    out = df.withColumn("window", win)
    out = out.filter((F.col("window") >= F.lit(size)) & (F.col("window") < F.col("n")))
    role = F.when(F.col("window") == F.col("position"), F.lit("test")).otherwise(F.lit("train"))
    return out.withColumns({"role": role, "window": F.col("window").cast("int")})
