"""Queries of the analytical path: bronze items to silver to gold.

Each function takes a SparkSession and the folder holding the landed tables
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import field_text, iso_stamp, price_double, price_exact, quote_fields
from pricelake.functions import normalize_symbol as fn_normalize
from pricelake.functions import parse_quote_time as fn_parse_time
from pricelake.functions import quote_time_fallback as fn_time_fallback
from pricelake.operators import coverage, envelope, gold, silver, trends
from pricelake.session import checkpointed, now_column, prepare_session
from pricelake.sources import tables


def _landed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return tables.bronze_runs(spark, root), tables.bronze_quotes(spark, root)


def explode_quotes(spark: SparkSession, root: str) -> DataFrame:
    runs, quotes = _landed(spark, root)
    return envelope.explode_quotes(runs, quotes)


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed item in silver's columns, before deduplication."""
    runs, quotes = _landed(spark, root)
    return silver.silver_rows(runs, quotes)


def silver_table(spark: SparkSession, root: str, now: dt.datetime | str | Column | None = None) -> DataFrame:
    runs, quotes = _landed(spark, root)
    return silver.build_silver(runs, quotes, now_column(now))


def silver_dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    runs, quotes = _landed(spark, root)
    return silver.dedup_counts(runs, quotes)


def daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_snapshot(silver_table(spark, root))


def previous_close(spark: SparkSession, root: str) -> DataFrame:
    rows = gold.previous_close(daily_snapshot(spark, root))
    return rows.select(*gold.DAILY_KEY, "closing_price_usd", "previous_closing_price_usd")


def gold_change(spark: SparkSession, root: str) -> DataFrame:
    rows = gold.with_gold_change(gold.previous_close(daily_snapshot(spark, root)))
    return rows.select(*gold.DAILY_KEY, "daily_change_abs", "daily_change_pct")


def gold_table(spark: SparkSession, root: str, now: dt.datetime | str | Column | None = None) -> DataFrame:
    """The flagship: daily close per asset and its move from the previous day."""
    ts = now_column(now)
    return gold.build_gold(silver_table(spark, root, ts), ts)


def gold_last_close(spark: SparkSession, root: str, now: dt.datetime | str | Column | None = None) -> DataFrame:
    """Gold with the day's last price as close, and changes from that close."""
    ts = now_column(now)
    return gold.build_gold(silver_table(spark, root, ts), ts, close="last")


def price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly changes of each symbol's daily close, with its 30-day mean, high and low."""
    return trends.price_trends(silver_table(spark, root))


def price_spikes(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Single quotes far off both of their neighbours, and whether they set a day's close."""
    return trends.price_spikes(checkpointed(silver_table(spark, root)), factor)


def asset_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each configured asset was requested and delivered, and since when it is missing."""
    return coverage.asset_coverage(*_landed(spark, root))


def _items(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return envelope.distinct_items(tables.bronze_quotes(spark, root))


def select_assets(spark: SparkSession, root: str, assets: str = "aurelite", currency: str = "usd") -> DataFrame:
    """Items of the configured asset ids whose envelope is in ``currency``."""
    runs, quotes = _landed(spark, root)
    return envelope.select_assets(runs, envelope.distinct_items(quotes), assets, currency)


def normalize_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Each item's symbol upper-cased, white space kept."""
    q = _items(spark, root).withColumn("_q", quote_fields(F.col("item")))
    return q.select("raw_key", "pos", fn_normalize(field_text(F.col("_q.symbol"))).alias("asset_symbol"))


def numeric_casts(spark: SparkSession, root: str) -> DataFrame:
    """Each item's price as silver's double and as exact 12-place decimal text."""
    q = _items(spark, root).withColumn("_q", quote_fields(F.col("item")))
    return q.select(
        "raw_key",
        "pos",
        price_double(F.col("_q.current_price")).alias("price_double"),
        price_exact(F.col("_q.current_price")).cast("string").alias("price_exact"),
    )


def parse_quote_time(spark: SparkSession, root: str) -> DataFrame:
    """Each item's last_updated as a UTC instant and its UTC date."""
    q = _items(spark, root).withColumn("_q", quote_fields(F.col("item")))
    ts = fn_parse_time(field_text(F.col("_q.last_updated")))
    return q.select("raw_key", "pos", ts.alias("as_of_timestamp"), F.to_date(ts).alias("as_of_date"))


def quote_time_fallback(spark: SparkSession, root: str, now: dt.datetime | str | Column | None = None) -> DataFrame:
    """Each item's operational time text, falling back to the processing time."""
    q = _items(spark, root).withColumn("_q", quote_fields(F.col("item")))
    stamp, day = fn_time_fallback(F.col("_q.last_updated"), iso_stamp(now_column(now)))
    return q.select("raw_key", "pos", stamp.alias("as_of_timestamp"), day.alias("as_of_date"))
