"""The operational path: reference cases, edge cases and a brute-force replay."""

import json
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelake.operators import changes
from pricelake.plans import operational
from conftest import landed_tables, quote, state_table

NOW = "2026-04-15T06:00:00Z"


def replay(spark, runs, state, threshold=5.0):
    r, q = landed_tables(spark, runs)
    pending = changes.pending_runs(r, None)
    valid = changes.valid_quotes(changes.run_items(pending, changes.parsed_quotes(q)))
    recs = changes.change_records(changes.run_replay(valid, state_table(spark, state)), F.lit(NOW).cast("timestamp"))
    return pending, recs, changes.threshold_alerts(recs, threshold)


def test_repeated_symbol_compares_with_earlier_quote_of_the_same_run(spark):
    payload = [quote("a", "aaa", "A", "3.00"), quote("a", "AAA", "A", 3.15), quote("z", "zzz", "Z", 0), quote("z", "zzz", "Z", 2)]
    _, recs, hits = replay(spark, [("20260414T060000Z", payload), ("20260415T060000Z", [quote("a", "Aaa", "A", "3.15")])], [])
    rows = {(r["pipeline_run_id"][:8], r["pos"]): r for r in recs.collect()}
    assert rows[("20260414", 0)]["daily_change_abs"] is None
    assert rows[("20260414", 1)]["daily_change_abs"] == pytest.approx(0.15)
    assert rows[("20260414", 3)]["daily_change_pct"] is None  # previous price 0
    assert rows[("20260415", 0)]["daily_change_abs"] == 0.0
    assert {(r["pipeline_run_id"][:8], r["pos"]) for r in hits.collect()} == {("20260414", 1)}


def test_missing_time_falls_back_to_processing_time(spark):
    _, recs, _ = replay(spark, [("20260414T060000Z", [quote("a", "a", "A", 1, last_updated=None)])], [])
    r = recs.first()
    assert (r["as_of_timestamp"], r["as_of_date"]) == ("2026-04-15T06:00:00+00:00", "2026-04-15")


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _exact(v):
    try:
        d = Decimal(str(v)) if not isinstance(v, bool) else None
    except InvalidOperation:
        return None
    if d is None or not d.is_finite():
        return None
    d = d.quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 12 else None


def brute_force_changes(root):
    """The reference loop, run by run in run id order, on plain Python rows."""
    runs = _table(root, "bronze_runs")
    items = _table(root, "bronze_quotes")
    state = {r["asset_symbol"]: _exact(r["price_usd"]) for r in _table(root, "price_state")}
    done = {r["run_id"] for r in _table(root, "run_ledger") if r["status"] == "PROCESSED"}
    first = {}
    for r in sorted(runs, key=lambda r: (r["landed_at"], r["raw_key"])):
        first.setdefault(r["run_id"], r["raw_key"])
    by_key = {}
    for it in items:
        by_key.setdefault(it["raw_key"], {})[it["pos"]] = it["item"]
    out = {}
    for run in sorted(set(first) - done):
        for pos, text in sorted(by_key.get(first[run], {}).items()):
            try:
                q = json.loads(text)
            except ValueError:
                continue
            if not isinstance(q, dict):
                continue
            if not all(isinstance(q.get(k), str) for k in ("symbol", "id")):
                continue
            price = _exact(q.get("current_price")) if q.get("current_price") is not None else None
            if price is None or not isinstance(q.get("name"), str):
                continue
            if "last_updated" in q and q["last_updated"] is None:
                continue
            sym = q["symbol"].upper()
            prev = state.get(sym)
            if prev is None or prev == 0:
                absolute = pct = None
            else:
                absolute = float(price - prev)
                pct = float(price - prev) / float(prev) * 100
            out[(run, pos)] = (sym, float(price), absolute, pct)
            state[sym] = price
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_price_changes_equal_brute_force_replay(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = brute_force_changes(root)
    got = {
        (r["pipeline_run_id"], r["pos"]): (r["asset_symbol"], r["price_usd"], r["daily_change_abs"], r["daily_change_pct"])
        for r in operational.price_changes(spark, root, NOW).collect()
    }
    assert got.keys() == want.keys()
    for k, (sym, price, absolute, pct) in want.items():
        g = got[k]
        assert g[0] == sym and g[1] == price, k
        assert (g[2] is None) == (absolute is None) and (g[3] is None) == (pct is None), k
        if absolute is not None:
            assert g[2] == pytest.approx(absolute, rel=1e-12, abs=1e-12)
            assert g[3] == pytest.approx(pct, rel=1e-9, abs=1e-12)
