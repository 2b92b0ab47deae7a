"""Readers of the landed tables, each with its declared schema.

A lake folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Only the columns a job selects are read, and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake import schemas

_TABLES = {
    "api_responses": schemas.API_RESPONSES,
    "bronze_runs": schemas.BRONZE_RUNS,
    "bronze_quotes": schemas.BRONZE_QUOTES,
    "price_state": schemas.PRICE_STATE,
    "run_ledger": schemas.RUN_LEDGER,
    "failure_events": schemas.FAILURE_EVENTS,
    "failure_deliveries": schemas.FAILURE_DELIVERIES,
    "outbox_messages": schemas.OUTBOX,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    reader = spark.read
    if name in _TABLES:
        reader = reader.schema(_TABLES[name])
    return reader.parquet(table_path(root, name))


def bronze_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_runs")


def bronze_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_quotes")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def price_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_state")


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_ledger")


def failure_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "failure_events")


def failure_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "failure_deliveries")


def outbox_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outbox_messages")
