"""Landed envelopes: joining headers with their payload items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import field_text, quote_fields, split_asset_list

HEADER_COLUMNS = ["raw_key", "run_id", "ingested_at", "source", "currency"]


def distinct_items(quotes: DataFrame) -> DataFrame:
    """One row per (raw_key, pos): rows delivered twice count once.

    Copies are identical rows, so any survivor is the same item.
    """
    return quotes.dropDuplicates(["raw_key", "pos"])


def explode_quotes(runs: DataFrame, quotes: DataFrame, *, dedup_items: bool = True) -> DataFrame:
    """One row per payload item of every landed file, with its header.

    The items table is already flat (one row per payload position), so the
    explode is a join on ``raw_key``.  The header side is one row per landed
    file; adaptive execution broadcasts it when its measured size allows and
    otherwise shuffles both sides on ``raw_key``.  An empty payload has no item
    rows and therefore yields nothing.
    """
    items = distinct_items(quotes) if dedup_items else quotes
    return runs.select(*HEADER_COLUMNS).join(items, "raw_key", "inner").select(
        *HEADER_COLUMNS, "pos", "item"
    )


def landed_keys(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """File keys of the items that have a header: empty exactly when silver would be."""
    return quotes.select("raw_key").join(runs.select("raw_key"), "raw_key", "left_semi")


def select_assets(runs: DataFrame, items: DataFrame, assets: str, currency: str) -> DataFrame:
    """Items whose id is one of the listed asset ids, in one currency.

    ``assets`` is comma text; entries are trimmed and blanks dropped.  The
    list is small configuration, so it becomes an ``isin`` predicate; the
    currency test runs on the header side before the join.
    """
    ids = [a.strip() for a in assets.split(",") if a.strip()]
    header = runs.where(F.col("currency") == F.lit(currency)).select("raw_key")
    q = header.join(items, "raw_key", "inner").withColumn("_id", field_text(quote_fields(F.col("item"))["id"]))
    return q.where(F.col("_id").isin(ids)).select("raw_key", "pos", F.col("_id").alias("asset_id"))
