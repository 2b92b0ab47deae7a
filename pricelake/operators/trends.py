"""Reports on how prices move: trends over calendar days, and single prices that stand out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.gold import DAILY_KEY, daily_snapshot
from pricelake.operators.sequence import neighbours_in_sequence

SERIES = ["asset_id", "currency"]
SERIES_ORDER = ["as_of_timestamp", "pipeline_run_id", "asset_symbol"]


def price_trends(silver: DataFrame) -> DataFrame:
    """Each symbol's daily close with its change over a week and a month, and its 30-day mean, high and low.

    A renamed asset keeps one series, as names are ignored.  The close to
    compare with is the latest one at least 7 (or 30) calendar days old,
    however far back.  Days without quotes get no row and count for nothing.

    All windows are frames over day numbers, so they share one exchange and one
    sort; a symbol has at most one row for each day.
    """
    daily = daily_snapshot(silver.where(F.col("asset_symbol").isNotNull() & F.col("as_of_date").isNotNull()))
    closes = daily.groupBy("asset_symbol", "as_of_date").agg(F.max("closing_price_usd").alias("close"))
    by_day = Window.partitionBy("asset_symbol").orderBy(F.unix_date("as_of_date"))
    month = by_day.rangeBetween(-29, Window.currentRow)

    def change(days: int) -> Column:
        old = F.last("close", ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, -days))
        return F.when(old != F.lit(0.0), (F.col("close") - old) / old * F.lit(100.0))

    return closes.select(
        "asset_symbol",
        "as_of_date",
        "close",
        change(7).alias("change_7d_pct"),
        change(30).alias("change_30d_pct"),
        F.avg("close").over(month).alias("avg_30d"),
        F.max("close").over(month).alias("high_30d"),
        F.min("close").over(month).alias("low_30d"),
    )


def price_spikes(silver: DataFrame, factor: float = 10.0) -> DataFrame:
    """Quotes whose price is over ``factor`` times both neighbours' prices, or under a ``factor``-th of both.

    A series is one asset in one currency in order of quote time.  A lasting
    move to a new level is no spike, and neither end of a series can be one.
    ``sets_close`` tells whether the price is its day's close in gold.

    ``silver`` is read twice, so it should be stored.
    """
    price = F.col("price_usd")
    usable = F.col("asset_id").isNotNull() & F.col("as_of_timestamp").isNotNull() & (price >= F.lit(0.0)) & ~F.isnan(price)
    quotes = silver.where(usable).select(*SERIES, *SERIES_ORDER, "asset_name", "as_of_date", "price_usd")
    near = neighbours_in_sequence(quotes, SERIES, SERIES_ORDER, "price_usd", "previous_price", "next_price")
    high, low = F.greatest("previous_price", "next_price"), F.least("previous_price", "next_price")
    inner = F.col("previous_price").isNotNull() & F.col("next_price").isNotNull()
    spikes = near.where(inner & ((price > high * F.lit(factor)) | (price * F.lit(factor) < low)))
    closes = daily_snapshot(silver).select(*[F.col(c).alias(f"_{c}") for c in DAILY_KEY], "closing_price_usd")
    same_row = F.lit(True)
    for c in DAILY_KEY:
        same_row = same_row & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return spikes.join(closes, same_row, "left").select(
        "asset_symbol",
        "as_of_timestamp",
        "pipeline_run_id",
        "asset_id",
        "currency",
        "price_usd",
        "previous_price",
        "next_price",
        F.coalesce(price == F.col("closing_price_usd"), F.lit(False)).alias("sets_close"),
    )
