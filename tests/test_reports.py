"""Trends, spikes, coverage and alert corrections on small made-up tables, against plain computations."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import changes, coverage, silver, trends
from pricelake.plans import layers
from pricelake.session import now_column

from conftest import landed_tables, quote, state_table

NOW = "2026-07-01T06:00:00Z"
DAY = dt.date(2026, 1, 1)


def silver_of(spark, runs):
    return silver.build_silver(*landed_tables(spark, runs), now_column(NOW))


def daily(spark, closes):
    """Silver with one quote per (symbol, day, price); a third of them under another name."""
    runs = []
    for k, (symbol, day, price) in enumerate(closes):
        stamp = f"{DAY + dt.timedelta(days=day)}T06:00:00Z"
        runs.append((f"20260101T{k // 3600:02}{k // 60 % 60:02}{k % 60:02}Z", [quote(symbol, symbol, f"{symbol}{k % 3}", price, stamp)]))
    return silver_of(spark, runs)


def test_trends_over_calendar_days(spark):
    rng = random.Random(1)
    closes = [(s, d, rng.choice([None, 0, 1.5, 2, 80])) for s in ("a", "b") for d in range(90) if rng.random() < 0.4]
    closes += [("a", 3, 7), ("a", 3, 9), ("c", 50, None)]
    series = {}
    for symbol, day, price in closes:
        days = series.setdefault(symbol.upper(), {})
        days[day] = max((p for p in (days.get(day), price) if p is not None), default=None)
    want = {}
    for symbol, days in series.items():
        for day, close in days.items():
            row = [close]
            for back in (7, 30):
                old = next((days[d] for d in sorted(days, reverse=True) if d <= day - back and days[d] is not None), None)
                row.append((close - old) / old * 100 if close is not None and old else None)
            month = [p for d, p in days.items() if day - 30 < d <= day and p is not None]
            row += [sum(month) / len(month), max(month), min(month)] if month else [None] * 3
            want[symbol, DAY + dt.timedelta(days=day)] = row
    got = {(r[0], r[1]): list(r)[2:] for r in trends.price_trends(daily(spark, closes)).collect()}
    assert got.keys() == want.keys()
    assert all(g == pytest.approx(w) for key, w in want.items() for g in [got[key]] if None not in w)
    assert all([x is None for x in got[key]] == [x is None for x in w] for key, w in want.items())


def test_spikes_and_the_closes_they_set(spark):
    prices = [5, 6, 70, 6, 5, 0, 5, 500, 500, 520, 40]
    runs = [(f"20260101T0600{k:02}Z", [quote("a", "a", "A", p, f"2026-02-01T06:{k:02}:00Z")]) for k, p in enumerate(prices)]
    runs[2][1].append(quote("b", "b", "B", 1000, "2026-02-01T06:02:00Z"))
    runs.append(("20260102T060000Z", [quote("a", "a", "A", -1, "2026-02-01T06:02:30Z"), quote("a", "a", "A", 60, "unknown")]))
    found = trends.price_spikes(silver_of(spark, runs).cache())
    assert sorted((r.price_usd, r.previous_price, r.next_price, r.sets_close) for r in found.collect()) == [(0, 5, 5, False), (70, 6, 6, False)]
    assert [r.sets_close for r in trends.price_spikes(silver_of(spark, runs[:5]).cache()).collect()] == [True]
    assert trends.price_spikes(silver_of(spark, runs).cache(), factor=12).count() == 1


def test_spikes_of_the_odd_tables_equal_a_loop(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = [r for r in layers.silver_table(spark, root, NOW).collect() if r.asset_id and r.as_of_timestamp and r.price_usd is not None and r.price_usd >= 0]
    series = {}
    for r in sorted(rows, key=lambda r: (r.as_of_timestamp, r.pipeline_run_id, r.asset_symbol is not None, r.asset_symbol or "")):
        series.setdefault((r.asset_id, r.currency), []).append(r)
    want = []
    for quotes in series.values():
        for a, b, c in zip(quotes, quotes[1:], quotes[2:]):
            low, high = sorted([a.price_usd, c.price_usd])
            if b.price_usd > 10 * high or b.price_usd * 10 < low:
                want.append((b.asset_id, b.pipeline_run_id, b.price_usd, a.price_usd, c.price_usd))
    got = layers.price_spikes(spark, root).select("asset_id", "pipeline_run_id", "price_usd", "previous_price", "next_price")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_coverage_counts_runs_once(spark):
    runs, items = landed_tables(
        spark,
        [
            ("r1", [quote("a", "a", "A", 1), quote("c", "c", "C", 1)]),
            ("r2", ['{"id": "a"}', quote("a", "a", "A", 1), '{"id": 7}']),
            ("r3", []),
            ("r4", [quote("b", "b", "B", 1)]),
        ],
    )
    asked = {"r1": ["a", "a", "b", " ", None], "r2": ["a", "A", "7"], "r3": ["a", "b", "late"], "r4": ["b"]}
    lists = spark.createDataFrame(list(asked.items()), "run_id string, asked array<string>")
    runs = runs.join(lists, "run_id").withColumn("assets", F.col("asked")).select(*schemas.BRONZE_RUNS.fieldNames())
    again = runs.where("run_id = 'r2'").withColumn("raw_key", F.lit("again"))
    found = coverage.asset_coverage(runs.unionByName(again), items.unionByName(items))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("7", 1, 0, None, "r2"),
        ("A", 1, 0, None, "r2"),
        ("a", 3, 2, "r2", "r3"),
        ("b", 3, 1, "r4", None),
        ("late", 1, 0, None, "r3"),
    ]


def valid_of(spark, runs, order):
    """Valid quotes of runs that landed in ``order``."""
    header, items = landed_tables(spark, runs)
    at = F.element_at(F.create_map(*[x for k, run in enumerate(order) for x in (F.lit(run), F.lit(f"2026-05-01 06:{k:02}:00"))]), F.col("run_id"))
    header = changes.one_landing_per_run(header.withColumn("landed_at", F.to_timestamp(at)))
    return changes.valid_quotes(changes.run_items(header, changes.parsed_quotes(items)))


def test_corrections_of_alerts_after_a_late_run(spark):
    state = state_table(spark, [("A", "100"), ("Z", "0")])
    runs = [
        ("r1", [quote("a", "a", "A", 100), quote("b", "b", "B", 10), quote("z", "z", "Z", 5)]),
        ("r2", [quote("a", "a", "A", 105), quote("b", "b", "B", 10)]),
        ("r3", [quote("a", "a", "A", 105), quote("b", "b", "B", 30)]),
    ]
    assert changes.alert_corrections(valid_of(spark, runs, ["r1", "r2", "r3"]), state).count() == 0
    late = {(*r[:4], round(r[4], 2), round(r[5], 2)) for r in changes.alert_corrections(valid_of(spark, runs, ["r1", "r3", "r2"]), state).collect()}
    assert late == {
        ("r2", 0, "A", "missed", 5.0, 0.0),
        ("r3", 0, "A", "false", 0.0, 5.0),
        ("r2", 1, "B", "false", 0.0, -66.67),
    }
    runs[1] = ("r2", [quote("a", "a", "A", 90)])
    wrong = changes.alert_corrections(valid_of(spark, runs, ["r1", "r3", "r2"]), state).where("issue = 'wrong_change'")
    assert [(r.pipeline_run_id, round(r.right_change_pct, 2), round(r.sent_change_pct, 2)) for r in wrong.orderBy("pipeline_run_id").collect()] == [
        ("r2", -10.0, -14.29),
        ("r3", 16.67, 5.0),
    ]
