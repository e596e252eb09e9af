"""Landed price API responses: audit, flatten and keep the latest bar per asset and day.

Each page is one JSON response holding up to about two thousand daily bars.
Bodies are parsed once with a declared schema; a body that is not JSON, an
error response or a response without bars contributes no bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentivol.functions.times import epoch_to_timestamp
from sentivol.schemas import BAR_COLUMNS, PRICE_RESPONSE

# Default first day of the price history, and the same day as epoch seconds.
HISTORY_START = "2011-01-01"
HISTORY_START_EPOCH = 1293840000

_BAR_VALUES = ["open", "high", "low", "close", "volumefrom", "volumeto"]


def parse_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``resp``, the parsed response (null fields when the body is not JSON)."""
    return pages.withColumn("resp", F.from_json(F.col(body), PRICE_RESPONSE))


def _bars(resp: str = "resp"):
    return F.col(f"{resp}.Data.Data")


def audit_pages(parsed: DataFrame) -> DataFrame:
    """One row per page: error flag and message, bar count, earliest bar and next cursor."""
    bars = _bars()
    is_error = F.coalesce(F.col("resp.Response") != F.lit("Success"), F.lit(True))
    bar_count = F.when(bars.isNotNull(), F.size(bars)).otherwise(F.lit(0)).cast("int")
    earliest = F.array_min(F.transform(bars, lambda b: b["time"]))
    return parsed.select(
        "page_id", "asset_id",
        is_error.alias("is_error"),
        F.when(is_error, F.col("resp.Message")).alias("message"),
        (~is_error & (bar_count == 0)).alias("is_empty"),
        bar_count.alias("bar_count"),
        earliest.alias("earliest_time"),
        F.coalesce(earliest <= F.lit(HISTORY_START_EPOCH), F.lit(False)).alias("reached_start"),
        (earliest - F.lit(1)).alias("next_to_ts"),
    )


def bar_candidates(parsed: DataFrame, start: str | None = HISTORY_START) -> DataFrame:
    """One row per bar of every successful page, with the page's fetch order.

    Columns: the bar columns plus ``fetched_at`` and ``page_id``, which decide
    which page wins when several pages carry the same day.
    """
    ok = (F.col("resp.Response") == F.lit("Success")) & (F.size(_bars()) > 0)
    exploded = (parsed.filter(ok)
                .select("asset_id", "symbol", "fetched_at", "page_id",
                        F.inline(_bars())))
    dated = exploded.withColumn("date", F.to_date(epoch_to_timestamp(F.col("time"))))
    dated = dated.filter(F.col("date").isNotNull())
    if start:
        dated = dated.filter(F.col("date") >= F.lit(start).cast("date"))
    return dated.select("asset_id", "symbol", "date", *_BAR_VALUES, "fetched_at", "page_id")


def latest_bar_per_day(candidates: DataFrame) -> DataFrame:
    """Keep, per (asset_id, date), the bar of the latest page (fetched_at, then page_id).

    One hash aggregation with partial aggregation before the shuffle, so
    re-fetched pages of a hot asset collapse map-side.  The winner's
    ``fetched_at`` and ``page_id`` are kept so later refreshes can compare.
    """
    payload = F.struct("symbol", *_BAR_VALUES, "fetched_at", "page_id")
    order = F.struct("fetched_at", "page_id")
    best = (candidates.groupBy("asset_id", "date")
            .agg(F.max_by(payload, order).alias("b")))
    return best.select("asset_id", F.col("b.symbol").alias("symbol"), "date",
                       *[F.col(f"b.{c}").alias(c) for c in _BAR_VALUES],
                       F.col("b.fetched_at").alias("fetched_at"),
                       F.col("b.page_id").alias("page_id"))


def bars_only(state: DataFrame) -> DataFrame:
    """The public bar columns of a bars table that also carries page provenance."""
    return state.select(*BAR_COLUMNS)


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Error and empty pages with their message, for inspection."""
    audit = audit_pages(parsed)
    return audit.filter(F.col("is_error") | F.col("is_empty"))
