"""Which data sources improve the volatility forecast over past volatility alone.

One boosted model per set of features learns from all assets together, with
Spark's own distributed tree learner, so the training rows never meet in one task.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.plans import panel
from sentivol.plans.forecasting import DEPTH, LEARNING_RATE, SEED, TRAIN_SHARE

BASE_SET = "volatility"
#: Name of each feature set and the panel column whose lags it adds to those of volatility.
ADDED_SOURCES = {"price": "price", "comments": "vader_score", "posts": "post_count", "news": "news_sentiment"}
#: Boosting rounds of every model.  Each round is a few small Spark jobs, so this sets the running time.
ROUNDS = 40


def feature_sets() -> dict[str, list[str]]:
    """Lag columns of each feature set: volatility, volatility with one more source, and all."""
    lags = lambda *columns: [f"{c}_lag{k}" for c in columns for k in panel.LAGS]
    return ({BASE_SET: lags("realized_vol")}
            | {name: lags("realized_vol", column) for name, column in ADDED_SOURCES.items()}
            | {"all": lags(*panel.ALL_SOURCES)})


def first_test_date(design: DataFrame, train_share: float = TRAIN_SHARE) -> datetime.date | None:
    """Date of the row at position ``floor(train_share * rows)`` in date order; null without rows.

    Rows are counted per date first, so only the calendar is put in order.
    """
    days = design.groupBy("date").count()
    so_far = F.sum("count").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("count").over(Window.partitionBy())
    reached = days.select("date", so_far.alias("so_far"), total.alias("total"))
    return reached.filter(F.col("so_far") > F.floor(train_share * F.col("total"))).agg(F.min("date")).first()[0]


def source_forecasts(design: DataFrame, rounds: int = ROUNDS) -> DataFrame | None:
    """Forecasts of every feature set for the test rows, or None if no row lies before the test dates."""
    start = first_test_date(design)
    train, test = design.filter(F.col("date") < F.lit(start)), design.filter(F.col("date") >= F.lit(start))
    if train.isEmpty():
        return None
    parts = []
    for name, features in feature_sets().items():
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        learner = GBTRegressor(labelCol="y", predictionCol="f", maxIter=rounds, maxDepth=DEPTH,
                               stepSize=LEARNING_RATE, seed=SEED, maxBins=64)
        model = learner.fit(assembler.transform(train).select("y", "features"))
        parts.append(model.transform(assembler.transform(test)).select(
            F.lit(name).alias("feature_set"), "asset_id", "date", F.expm1("y").alias("realized_volatility"),
            F.expm1("f").alias("predicted_volatility")))
    return reduce(DataFrame.unionByName, parts)


def compare_sources(forecasts: DataFrame) -> DataFrame:
    """Errors per feature set and asset, and over all assets (``asset_id`` null), against volatility alone."""
    actual = F.col("realized_volatility")
    squared = (actual - F.col("predicted_volatility")) ** 2
    measures = [F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(squared)).alias("rmse"),
                F.when(F.var_pop(actual) > 0, 1 - F.avg(squared) / F.var_pop(actual)).alias("r2")]
    scored = (forecasts.groupBy("feature_set", "asset_id").agg(*measures)
              .unionByName(forecasts.groupBy("feature_set").agg(*measures), allowMissingColumns=True))
    base = F.max(F.when(F.col("feature_set") == BASE_SET, F.col("rmse"))).over(Window.partitionBy("asset_id"))
    return scored.withColumn("base", base).select(
        "feature_set", "asset_id", "n_test", "rmse", "r2",
        F.when(F.col("base") != 0, F.col("rmse") / F.col("base") - 1).alias("rmse_change"))


def feature_source_comparison(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              rounds: int = ROUNDS) -> DataFrame:
    """How much comments, post counts, news or prices improve forecasts over past volatility alone.

    The earliest 80 percent of the design rows train, later dates test.  The
    test forecasts of every feature set are written before they are compared.
    """
    design = runtime.cut_lineage(panel.all_source_design_matrix(spark, source_dir))
    forecasts = source_forecasts(design, rounds)
    if forecasts is None:
        forecasts = spark.createDataFrame([], "feature_set string, asset_id long, date date, "
                                              "realized_volatility double, predicted_volatility double")
        return compare_sources(forecasts).filter("n_test > 0")
    return compare_sources(runtime.write_and_read(
        forecasts, runtime.output_path(spark, "source_forecasts", output_dir)))
