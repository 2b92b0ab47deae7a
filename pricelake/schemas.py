"""Declared schemas of every table, so that no job needs an inference pass."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# Exact price type of the operational path: 12 integer and 12 fraction digits.
PRICE = DecimalType(24, 12)
# Price change type: one more integer digit than PRICE, so a difference fits.
CHANGE = DecimalType(25, 12)
# Threshold type: percent with four decimals; PRICE * THRESHOLD stays exact.
THRESHOLD = DecimalType(9, 4)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Fields of a quote item that any job reads.  Each is kept as a variant, so
# its JSON type survives (a number, numeric text, junk, an explicit null or a
# missing key are all told apart) and typing happens afterwards.  Fields no
# job reads, such as a long ``notes``, are skipped by the parser.
QUOTE_FIELDS = _struct(
    ("id", VariantType()),
    ("symbol", VariantType()),
    ("name", VariantType()),
    ("current_price", VariantType()),
    ("market_cap", VariantType()),
    ("total_volume", VariantType()),
    ("last_updated", VariantType()),
)

BRONZE_RUNS = _struct(
    ("raw_key", StringType()),
    ("run_id", StringType()),
    ("ingested_at", StringType()),
    ("source", StringType()),
    ("currency", StringType()),
    ("assets", ArrayType(StringType())),
    ("landed_at", TimestampType()),
)

BRONZE_QUOTES = _struct(
    ("raw_key", StringType()),
    ("pos", IntegerType()),
    ("item", StringType()),
)

# One envelope document as stored in the bronze folder.  ``data`` is kept as
# JSON text of the untouched payload array.
BRONZE_DOCUMENT = _struct(
    ("run_id", StringType()),
    ("ingested_at", StringType()),
    ("source", StringType()),
    ("currency", StringType()),
    ("assets", ArrayType(StringType())),
    ("data", StringType()),
)

SILVER = _struct(
    ("pipeline_run_id", StringType()),
    ("source", StringType()),
    ("currency", StringType()),
    ("ingested_at", StringType()),
    ("asset_id", StringType()),
    ("asset_symbol", StringType()),
    ("asset_name", StringType()),
    ("price_usd", DoubleType()),
    ("market_cap", DoubleType()),
    ("total_volume", DoubleType()),
    ("as_of_timestamp", TimestampType()),
    ("as_of_date", DateType()),
    ("processed_at", TimestampType()),
)

GOLD = _struct(
    ("asset_symbol", StringType()),
    ("asset_name", StringType()),
    ("as_of_date", DateType()),
    ("latest_timestamp", TimestampType()),
    ("closing_price_usd", DoubleType()),
    ("avg_price_usd", DoubleType()),
    ("market_cap", DoubleType()),
    ("total_volume", DoubleType()),
    ("records_in_day", LongType()),
    ("previous_closing_price_usd", DoubleType()),
    ("daily_change_abs", DoubleType()),
    ("daily_change_pct", DoubleType()),
    ("gold_processed_at", TimestampType()),
)

OPERATIONAL = _struct(
    ("asset_id", StringType()),
    ("asset_symbol", StringType()),
    ("asset_name", StringType()),
    ("price_usd", DoubleType()),
    ("as_of_timestamp", StringType()),
    ("as_of_date", StringType()),
    ("daily_change_abs", DoubleType()),
    ("daily_change_pct", DoubleType()),
    ("source", StringType()),
    ("currency", StringType()),
    ("pipeline_run_id", StringType()),
    ("processed_at", StringType()),
)

PRICE_STATE = _struct(
    ("asset_symbol", StringType()),
    ("asset_id", StringType()),
    ("asset_name", StringType()),
    ("price_usd", StringType()),
    ("last_updated", StringType()),
    ("pipeline_run_id", StringType()),
    ("updated_at", StringType()),
)

RUN_LEDGER = _struct(
    ("run_id", StringType()),
    ("status", StringType()),
    ("raw_s3_key", StringType()),
    ("raw_bucket", StringType()),
    ("record_count", LongType()),
    ("trigger_source", StringType()),
    ("created_at", StringType()),
    ("curated_s3_key", StringType()),
    ("processed_count", LongType()),
    ("processed_at", StringType()),
)

ALERT = _struct(
    ("asset_symbol", StringType()),
    ("asset_name", StringType()),
    ("price_usd", DoubleType()),
    ("daily_change_pct", DoubleType()),
    ("daily_change_abs", DoubleType()),
)

OUTBOX = _struct(
    ("channel", StringType()),
    ("run_id", StringType()),
    ("subject", StringType()),
    ("body", StringType()),
    ("created_at", TimestampType()),
)

FAILURE_EVENTS = _struct(
    ("event_id", LongType()),
    ("failed_at", TimestampType()),
    ("run_id", StringType()),
    ("event", StringType()),
)

# Failure events as they arrive: an event may be delivered more than once.
FAILURE_DELIVERIES = _struct(
    ("delivery_id", LongType()),
    ("arrived_at", TimestampType()),
    ("event_id", LongType()),
    ("failed_at", TimestampType()),
    ("run_id", StringType()),
    ("event", StringType()),
)

API_RESPONSES = _struct(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("trigger_source", StringType()),
    ("ids_param", StringType()),
    ("currency_param", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

__all__ = [
    "ALERT",
    "API_RESPONSES",
    "BRONZE_DOCUMENT",
    "BRONZE_QUOTES",
    "BRONZE_RUNS",
    "CHANGE",
    "FAILURE_DELIVERIES",
    "FAILURE_EVENTS",
    "GOLD",
    "OPERATIONAL",
    "OUTBOX",
    "PRICE",
    "PRICE_STATE",
    "QUOTE_FIELDS",
    "RUN_LEDGER",
    "SILVER",
    "THRESHOLD",
]
