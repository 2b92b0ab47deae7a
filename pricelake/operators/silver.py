"""Silver: every landed quote flattened, typed and deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import field_text, normalize_symbol, parse_quote_time, price_double, quote_fields
from pricelake.operators.envelope import HEADER_COLUMNS

SILVER_KEY = ["asset_symbol", "as_of_timestamp", "pipeline_run_id"]

SILVER_COLUMNS = [
    "pipeline_run_id",
    "source",
    "currency",
    "ingested_at",
    "asset_id",
    "asset_symbol",
    "asset_name",
    "price_usd",
    "market_cap",
    "total_volume",
    "as_of_timestamp",
    "as_of_date",
]


QUOTE_COLUMNS = [
    "asset_id",
    "asset_symbol",
    "asset_name",
    "price_usd",
    "market_cap",
    "total_volume",
    "as_of_timestamp",
    "as_of_date",
]


def typed_quotes(items: DataFrame, *keep: str) -> DataFrame:
    """Parse each item's JSON text into silver's typed quote columns.

    Nothing is filtered: missing or junk fields give nulls.  Only the seven
    fields silver needs are extracted, so long unread fields such as notes
    are dropped here, on the scan side, before any shuffle moves the rows.
    """
    q = items.withColumn("_q", quote_fields(F.col("item")))
    ts = parse_quote_time(field_text(F.col("_q.last_updated")))
    return q.select(
        *keep,
        field_text(F.col("_q.id")).alias("asset_id"),
        normalize_symbol(field_text(F.col("_q.symbol"))).alias("asset_symbol"),
        field_text(F.col("_q.name")).alias("asset_name"),
        price_double(F.col("_q.current_price")).alias("price_usd"),
        price_double(F.col("_q.market_cap")).alias("market_cap"),
        price_double(F.col("_q.total_volume")).alias("total_volume"),
        ts.alias("as_of_timestamp"),
        F.to_date(ts).alias("as_of_date"),
    )


def silver_project(exploded: DataFrame) -> DataFrame:
    """Flatten and rename exploded quotes (header plus item) into silver's columns."""
    rows = typed_quotes(exploded, "raw_key", "pos", "run_id", "source", "currency", "ingested_at")
    return rows.withColumnRenamed("run_id", "pipeline_run_id")


def silver_rows(runs: DataFrame, quotes: DataFrame, *, dedup_items: bool = True) -> DataFrame:
    """Every landed item in silver's columns, with its file and position.

    The same rows as ``silver_project(explode_quotes(...))``, planned so that
    the items are parsed before they meet the headers: when the header side
    is too large to broadcast, the join shuffles typed columns, not JSON text.
    Copies of an item row are identical, so dropping them after parsing keeps
    the same rows.
    """
    typed = typed_quotes(quotes, "raw_key", "pos")
    if dedup_items:
        typed = typed.dropDuplicates(["raw_key", "pos"])
    header = runs.select(*HEADER_COLUMNS)
    return header.join(typed, "raw_key", "inner").select(
        "raw_key",
        "pos",
        F.col("run_id").alias("pipeline_run_id"),
        "source",
        "currency",
        "ingested_at",
        *QUOTE_COLUMNS,
    )


def silver_dedup(rows: DataFrame) -> DataFrame:
    """Keep one row per (asset_symbol, as_of_timestamp, pipeline_run_id).

    Nulls compare equal.  The survivor is the lowest payload position (then
    the first file name), so a run landed twice counts once and the result is
    deterministic.  ``row_number() == 1`` is planned as a window group limit,
    which is applied before the shuffle as well as after it.
    """
    w = Window.partitionBy(*SILVER_KEY).orderBy(F.col("pos").asc(), F.col("raw_key").asc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def build_silver(runs: DataFrame, quotes: DataFrame, now: Column) -> DataFrame:
    """The silver table from landed headers and items.

    Item copies need no separate pass: copies share run, symbol and time, so
    the silver key already collapses them.
    """
    rows = silver_rows(runs, quotes, dedup_items=False)
    return silver_dedup(rows).select(*SILVER_COLUMNS, now.alias("processed_at"))


def dedup_counts(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per run id: flattened rows entering deduplication and rows kept.

    Both counts are computed in one aggregation over the flattened rows: a row
    is kept when it is the first of its silver key.
    """
    rows = silver_rows(runs, quotes)
    w = Window.partitionBy(*SILVER_KEY).orderBy(F.col("pos").asc(), F.col("raw_key").asc())
    flagged = rows.withColumn("_first", F.row_number().over(w) == 1)
    per_run = flagged.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("_first"), F.lit(1))).alias("rows_kept"),
    )
    run_ids = runs.select(F.col("run_id").alias("pipeline_run_id")).distinct()
    return run_ids.join(per_run, "pipeline_run_id", "left").select(
        "pipeline_run_id",
        F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"),
    )
