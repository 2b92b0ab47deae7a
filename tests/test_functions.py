"""Scalar expressions on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake import functions as fn


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_run_id_truncates_to_the_second(spark):
    ts = dt.datetime(2026, 4, 14, 6, 0, 0, 999999)
    assert one(spark, fn.run_id(F.col("t")), ts, "t timestamp") == "20260414T060000Z"


def test_iso_stamp_omits_zero_fraction(spark):
    assert one(spark, fn.iso_stamp(F.col("t")), dt.datetime(2026, 4, 14, 6), "t timestamp") == "2026-04-14T06:00:00+00:00"
    assert (
        one(spark, fn.iso_stamp(F.col("t")), dt.datetime(2026, 4, 14, 6, 0, 0, 500), "t timestamp")
        == "2026-04-14T06:00:00.000500+00:00"
    )


def test_partition_key_is_zero_padded(spark):
    key = fn.partition_key("bronze", F.col("t"), F.lit("20250701T042000Z"))
    assert one(spark, key, dt.datetime(2025, 7, 1, 4, 20), "t timestamp") == (
        "bronze/year=2025/month=07/day=01/run_id=20250701T042000Z/"
    )


def test_split_asset_list_trims_and_drops_blanks(spark):
    assert one(spark, fn.split_asset_list(F.col("s")), " bitcoin, ,ethereum ,", "s string") == ["bitcoin", "ethereum"]


def parsed(spark, items):
    df = spark.createDataFrame([(i,) for i in items], "item string")
    return df.select(F.col("item"), fn.quote_fields(F.col("item")).alias("q"))


def test_prices_numbers_text_and_junk(spark):
    items = [
        '{"current_price": 6.003646e-05}',
        '{"current_price": "1.5"}',
        '{"current_price": "n/a"}',
        '{"current_price": null}',
        "{}",
        '{"current_price": 1000000000000}',
        '{"current_price": 0}',
        '{"current_price": true}',
    ]
    rows = parsed(spark, items).select(
        fn.price_double(F.col("q.current_price")).alias("d"),
        fn.price_exact(F.col("q.current_price")).cast("string").alias("e"),
    ).collect()
    assert [r["d"] for r in rows] == [6.003646e-05, 1.5, None, None, None, 1e12, 0.0, None]
    assert [r["e"] for r in rows] == ["0.000060036460", "1.500000000000", None, None, None, None, "0.000000000000", None]


def test_quote_time_parse_and_fallback(spark):
    items = [
        '{"last_updated": "2026-04-14T23:30:00-05:00"}',
        '{"last_updated": "2026-04-14T06:00:00.123456Z"}',
        '{"last_updated": "unknown"}',
        '{"last_updated": null}',
        "{}",
    ]
    df = parsed(spark, items)
    ts = fn.parse_quote_time(fn.field_text(F.col("q.last_updated")))
    stamp, day = fn.quote_time_fallback(F.col("q.last_updated"), F.lit("2026-04-15T06:00:00+00:00"))
    rows = df.select(F.to_date(ts).cast("string").alias("d"), stamp.alias("s"), day.alias("sd")).collect()
    assert [r["d"] for r in rows] == ["2026-04-15", "2026-04-14", None, None, None]
    assert [r["s"] for r in rows] == [
        "2026-04-14T23:30:00-05:00",
        "2026-04-14T06:00:00.123456Z",
        "unknown",
        None,
        "2026-04-15T06:00:00+00:00",
    ]
    assert [r["sd"] for r in rows] == ["2026-04-14", "2026-04-14", "unknown", None, "2026-04-15"]


def test_reject_reason_order(spark):
    items = [
        '{"id": "a", "symbol": "a", "name": "A", "current_price": 1}',
        '{"id": "a", "name": "A", "current_price": 1}',
        '{"id": "a", "symbol": 5, "name": "A", "current_price": 1}',
        '{"symbol": "a", "name": "A", "current_price": 1}',
        '{"id": "a", "symbol": "a", "name": "A", "current_price": "n/a"}',
        '{"id": "a", "symbol": "a", "current_price": "1.5"}',
        '{"id": "a", "symbol": "a", "name": "A", "current_price": 1, "last_updated": null}',
        "not json",
    ]
    rows = parsed(spark, items).select(fn.reject_reason(F.col("q")).alias("r")).collect()
    assert [r["r"] for r in rows] == [
        None,
        "missing_symbol",
        "missing_symbol",
        "missing_id",
        "bad_price",
        "missing_name",
        "null_last_updated",
        "missing_symbol",
    ]


def test_threshold_is_exact_inclusive_and_two_sided(spark):
    df = spark.createDataFrame(
        [("3.15", "3.00"), ("2.85", "3.00"), ("3.14", "3.00"), ("5", "0"), ("5", None)], "p string, q string"
    ).select(F.col("p").cast("decimal(24,12)").alias("p"), F.col("q").cast("decimal(24,12)").alias("q"))
    hits = df.select(fn.reaches_threshold(F.col("p"), F.col("q"), F.lit(5.0)).alias("h")).collect()
    assert [r["h"] for r in hits] == [True, True, False, False, False]
    absolute, pct = fn.operational_change(F.col("p"), F.col("q"))
    rows = df.select(absolute.cast("double").alias("a"), pct.alias("c")).collect()
    assert rows[0]["a"] == 0.15
    assert abs(rows[0]["c"] - 4.9999999999999964) < 1e-12
    assert (rows[3]["a"], rows[3]["c"]) == (None, None)


def test_gold_change_keeps_abs_on_zero_previous(spark):
    df = spark.createDataFrame([(2.0, 0.0), (3.15, 3.0), (None, 1.0)], "c double, p double")
    absolute, pct = fn.gold_change(F.col("c"), F.col("p"))
    rows = df.select(absolute.alias("a"), pct.alias("p")).collect()
    assert (rows[0]["a"], rows[0]["p"]) == (2.0, None)
    assert rows[1]["p"] == (3.15 - 3.0) / 3.0 * 100
    assert (rows[2]["a"], rows[2]["p"]) == (None, None)


def test_alert_line_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame(
        [("BTC", "Bitcoin", 105.0, 5.0, 5.0), ("X", "Ünïcode", 2.675, 0.125, -0.001), ("Y", "Y", 1234.5, 0.0, 0.0)],
        "s string, n string, p double, c double, a double",
    )
    lines = [r["l"] for r in df.select(fn.alert_line(F.col("s"), F.col("n"), F.col("p"), F.col("c"), F.col("a")).alias("l")).collect()]
    assert lines == [
        "Bitcoin (BTC): price=$105.00, daily_change_pct=5.00%, daily_change_abs=5.00",
        "Ünïcode (X): price=$2.67, daily_change_pct=0.12%, daily_change_abs=-0.00",
        "Y (Y): price=$1234.50, daily_change_pct=0.00%, daily_change_abs=0.00",
    ]


def test_failure_body_is_error_member_or_whole_event(spark):
    import json

    events = [
        '{"error": {"cause": "boom"}}',
        '{"error": "text"}',
        '{"error": null}',
        '{"other": 1}',
        '"bare string"',
        "not json at all",
    ]
    df = spark.createDataFrame([(e,) for e in events], "e string")
    bodies = [json.loads(r["b"]) for r in df.select(fn.failure_error_json(F.col("e")).alias("b")).collect()]
    assert bodies == [{"cause": "boom"}, "text", None, {"other": 1}, "bare string", "not json at all"]
