"""Column expressions shared by every job (``Column -> Column``)."""

from pricelake.functions.quotes import (
    alert_line,
    failure_error_json,
    field_text,
    is_text,
    gold_change,
    iso_stamp,
    normalize_symbol,
    operational_change,
    parse_quote_time,
    partition_key,
    price_double,
    price_exact,
    quote_fields,
    quote_time_fallback,
    reaches_threshold,
    reject_reason,
    run_id,
    split_asset_list,
)

__all__ = [
    "alert_line",
    "failure_error_json",
    "field_text",
    "is_text",
    "gold_change",
    "iso_stamp",
    "normalize_symbol",
    "operational_change",
    "parse_quote_time",
    "partition_key",
    "price_double",
    "price_exact",
    "quote_fields",
    "quote_time_fallback",
    "reaches_threshold",
    "reject_reason",
    "run_id",
    "split_asset_list",
]
