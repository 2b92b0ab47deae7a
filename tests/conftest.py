import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pricelake import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pricelake-test-ckpt-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="pricelake-test-", dir="/tmp")


LANDED = dt.datetime(2026, 4, 14, 6, 0, 30)


def landed_tables(spark, runs):
    """Headers and items from ``[(run_id, [item_json, ...]), ...]``.

    Each run lands once, one file per run, at a time after its run id.
    """
    headers, items = [], []
    for i, (run, payload) in enumerate(runs):
        key = f"bronze/run_id={run}/prices.json"
        ingested = f"{run[0:4]}-{run[4:6]}-{run[6:8]}T{run[9:11]}:{run[11:13]}:{run[13:15]}+00:00"
        headers.append((key, run, ingested, "quotehub", "usd", ["x"], LANDED + dt.timedelta(minutes=i)))
        items.extend((key, pos, item) for pos, item in enumerate(payload))
    return (
        spark.createDataFrame(headers, schemas.BRONZE_RUNS),
        spark.createDataFrame(items, schemas.BRONZE_QUOTES),
    )


def state_table(spark, rows):
    """Price state from ``[(symbol, price_text), ...]``."""
    full = [(s, s.lower(), s.title(), p, "2026-04-13T06:00:00Z", "20260413T060000Z", "2026-04-13T06:00:00+00:00") for s, p in rows]
    return spark.createDataFrame(full, schemas.PRICE_STATE)


def assert_same_gold(got, want):
    """Equal gold rows but for their stamps; means may differ in their last digits, as the order of summing does."""
    columns = [c for c in want.columns if c not in ("gold_processed_at", "avg_price_usd")]
    rows = [sorted(((str([r[c] for c in columns] + [r.avg_price_usd is None]), r.avg_price_usd or 0.0) for r in df.collect()), key=lambda r: r[0]) for df in (got, want)]
    assert [key for key, _ in rows[0]] == [key for key, _ in rows[1]]
    assert [mean for _, mean in rows[0]] == pytest.approx([mean for _, mean in rows[1]], rel=1e-12)


def quote(id_, symbol, name, price, last_updated="2026-04-14T06:00:00Z"):
    import json

    item = {"id": id_, "symbol": symbol, "name": name, "current_price": price}
    if last_updated is not None:
        item["last_updated"] = last_updated
    return json.dumps(item)
