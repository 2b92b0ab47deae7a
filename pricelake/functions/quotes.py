"""Scalar expressions over quotes, stamps and messages.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.schemas import CHANGE, PRICE, QUOTE_FIELDS, THRESHOLD


def quote_fields(item: Column) -> Column:
    """Parse a quote item's JSON text into a struct of variant fields.

    A field absent from the item is a SQL null; an explicit JSON null is a
    variant null (``is_variant_null``).  Text that is not a JSON object gives
    a struct of nulls.
    """
    return F.from_json(item, QUOTE_FIELDS)


def field_text(v: Column) -> Column:
    """A variant field as text: a string's value, a number's digits."""
    return F.try_variant_get(v, "$", "string")


def is_text(v: Column) -> Column:
    """True when the field is present and a JSON string (not a number)."""
    return F.coalesce(v.isNotNull() & (F.schema_of_variant(v) == F.lit("STRING")), F.lit(False))


def normalize_symbol(symbol: Column) -> Column:
    """Upper-case by Unicode rules, keeping white space ('aur ' -> 'AUR ')."""
    return F.upper(symbol)


def price_double(v: Column) -> Column:
    """A JSON number or numeric text as a double; anything else is null."""
    return field_text(v).try_cast("double")


def price_exact(v: Column) -> Column:
    """The exact decimal of a price, rounded half up to 12 places.

    A JSON number or numeric text; values of 10^12 or more do not fit and,
    like junk text, give null.
    """
    return field_text(v).try_cast(PRICE)


def parse_quote_time(text: Column) -> Column:
    """ISO-8601 text to a UTC instant: 'Z', offsets and fractions honoured.

    Text without a zone is read in the session zone, which jobs set to UTC.
    Unreadable text such as 'unknown' gives null.
    """
    return F.try_to_timestamp(text)


def run_id(ts: Column) -> Column:
    """Run id of a clock reading: UTC time to the second, e.g. 20260414T060000Z.

    Truncates rather than rounds, and sorts chronologically as text.
    """
    return F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'")


def iso_stamp(ts: Column) -> Column:
    """ISO text of an instant in UTC, ending '+00:00'.

    The fraction is written as six digits only when it is not zero, so an exact
    second gives '2026-04-14T06:00:00+00:00'.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(
        whole,
        F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def partition_key(prefix: str, ts: Column, run: Column) -> Column:
    """Folder of a run: '<prefix>/year=YYYY/month=MM/day=DD/run_id=<id>/'."""
    return F.concat(
        F.lit(prefix),
        F.lit("/year="),
        F.date_format(ts, "yyyy"),
        F.lit("/month="),
        F.date_format(ts, "MM"),
        F.lit("/day="),
        F.date_format(ts, "dd"),
        F.lit("/run_id="),
        run,
        F.lit("/"),
    )


def split_asset_list(text: Column) -> Column:
    """Comma text to an array of trimmed, non-blank entries in order."""
    parts = F.transform(F.split(text, ","), lambda s: F.trim(s))
    return F.filter(parts, lambda s: s != F.lit(""))


def quote_time_fallback(last_updated: Column, now_iso: Column) -> tuple[Column, Column]:
    """Operational time text and date of a quote.

    A missing ``last_updated`` key falls back to the processing time; an
    explicit JSON null stays null.  The date is the first ten characters of
    the text, whatever offset it carries.
    """
    stamp = F.when(last_updated.isNull(), now_iso).otherwise(field_text(last_updated))
    return stamp, F.substring(stamp, 1, 10)


def reject_reason(q: Column) -> Column:
    """First check a quote fails on the operational path, or null.

    Checks in order: symbol, id, price (a number or numeric text below
    10^12), name, and an explicit null ``last_updated`` (an absent key
    passes).  Non-string symbols, ids and names count as missing.
    """
    return (
        F.when(~is_text(q["symbol"]), F.lit("missing_symbol"))
        .when(~is_text(q["id"]), F.lit("missing_id"))
        .when(price_exact(q["current_price"]).isNull(), F.lit("bad_price"))
        .when(~is_text(q["name"]), F.lit("missing_name"))
        .when(F.coalesce(F.is_variant_null(q["last_updated"]), F.lit(False)), F.lit("null_last_updated"))
    )


def reaches_threshold(price: Column, previous: Column, threshold: Column) -> Column:
    """True when |price - previous| * 100 >= threshold * |previous|.

    Tested exactly in decimal, so 3.00 -> 3.15 reaches 5 although the double
    percentage is 4.9999999999999964.  A null or zero previous never alerts.
    """
    usable = previous.isNotNull() & (previous != F.lit(0))
    lhs = F.abs(price - previous) * F.lit(100)
    rhs = threshold.cast(THRESHOLD) * F.abs(previous)
    return F.coalesce(usable & (lhs >= rhs), F.lit(False))


def operational_change(price: Column, previous: Column) -> tuple[Column, Column]:
    """Change of a decimal price from the previous stored price.

    Both results are null when the previous price is null or zero.  The
    absolute change is exact; the percentage divides the doubles, because
    decimal division would keep only a few fraction digits.
    """
    usable = previous.isNotNull() & (previous != F.lit(0))
    diff = (price - previous).cast(CHANGE)
    absolute = F.when(usable, diff)
    pct = F.when(usable, diff.cast("double") / previous.cast("double") * F.lit(100.0))
    return absolute, pct


def gold_change(close: Column, previous: Column) -> tuple[Column, Column]:
    """Day-over-day change in double.

    A zero previous close keeps the absolute change but nulls the percentage;
    the percentage divides before it multiplies by 100.
    """
    diff = close - previous
    pct = F.when(previous != F.lit(0.0), diff / previous * F.lit(100.0))
    return diff, pct


def alert_line(symbol: Column, name: Column, price: Column, pct: Column, absolute: Column) -> Column:
    """Notification line of one alert.

    Example: 'Bitcoin (BTC): price=$105.00, daily_change_pct=5.00%,
    daily_change_abs=5.00'.  ``format_number`` rounds like a correctly
    rounded two-decimal format of the double (2.675 -> '2.67').
    """

    def two(c: Column) -> Column:
        return F.call_function("format_number", c, F.lit("0.00"))

    return F.concat(
        name,
        F.lit(" ("),
        symbol,
        F.lit("): price=$"),
        two(price),
        F.lit(", daily_change_pct="),
        two(pct),
        F.lit("%, daily_change_abs="),
        two(absolute),
    )


def failure_error_json(event_text: Column) -> Column:
    """JSON text of an event's ``error`` member, or of the whole event.

    An object event without ``error`` or a bare string event is reported
    whole; an explicit ``"error": null`` gives 'null'.  Text that is not JSON
    is reported as a JSON string of that text.
    """
    v = F.try_parse_json(event_text)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    err = F.when(is_object, F.try_variant_get(v, "$.error", "variant"))
    # A JSON string of raw text: the single element of a one-element array.
    as_string = F.to_json(F.array(event_text))
    quoted = as_string.substr(F.lit(2), F.length(as_string) - F.lit(2))
    return F.coalesce(F.to_json(err), F.when(v.isNotNull(), F.to_json(v)), quoted)
