"""Queries against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from pricelake.plans import ingest, layers, reference_sql

TABLES = ["bronze_runs", "bronze_quotes", "run_ledger", "api_responses"]

CASES = {
    "daily_snapshot": (layers.daily_snapshot, reference_sql.DAILY_SNAPSHOT),
    "previous_close": (layers.previous_close, reference_sql.PREVIOUS_CLOSE),
    "gold_change": (layers.gold_change, reference_sql.GOLD_CHANGE),
    "silver_dedup": (layers.silver_dedup_counts, reference_sql.SILVER_DEDUP),
    "ledger_reconcile": (ingest.ledger_reconcile, reference_sql.LEDGER_RECONCILE),
    "run_id_format": (ingest.run_id_format, reference_sql.RUN_ID_FORMAT),
    "partition_key": (ingest.partition_key_of_runs, reference_sql.PARTITION_KEY),
    "select_assets": (layers.select_assets, reference_sql.SELECT_ASSETS),
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def key(row):
    return repr(tuple(v for v in row if not isinstance(v, float)))


def rows(seq):
    return sorted((tuple(norm(v) for v in r) for r in seq), key=key)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    query, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = rows(con.execute(sql).fetchall())
    got = rows(query(spark, root).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same(a, b) for a, b in zip(g, w)), (g, w)
