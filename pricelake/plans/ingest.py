"""Queries of the ingest step over raw replies (``api_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import LakeConfig
from pricelake.functions import iso_stamp, partition_key, run_id
from pricelake.operators import ingest, ledger
from pricelake.session import prepare_session
from pricelake.sources import tables

DEFAULT = LakeConfig()


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return ingest.payload_parse(tables.api_responses(spark, root))


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Whether each reply body is a JSON array, and its length."""
    return _parsed(spark, root).select("response_id", "is_bad", F.col("quote_count").cast("int").alias("quote_count"))


def record_count(spark: SparkSession, root: str) -> DataFrame:
    """Payload length of each good reply, before any dedup."""
    return _parsed(spark, root).where(~F.col("is_bad")).select(
        "response_id", F.col("quote_count").cast("long").alias("record_count")
    )


def run_id_format(spark: SparkSession, root: str) -> DataFrame:
    """Run id of each reply: fetch time in UTC, truncated to the second."""
    prepare_session(spark)
    return tables.api_responses(spark, root).select("response_id", run_id(F.col("fetched_at")).alias("run_id"))


def audit_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Ingest stamp of each reply as ISO text and as the timestamp itself."""
    prepare_session(spark)
    return tables.api_responses(spark, root).select(
        "response_id", iso_stamp(F.col("fetched_at")).alias("ingested_at"), F.col("fetched_at").alias("ingested_ts")
    )


def bronze_envelope(spark: SparkSession, root: str, source: str = DEFAULT.source) -> DataFrame:
    """One envelope per good reply."""
    env = ingest.bronze_envelope(_parsed(spark, root), source)
    return env.select("response_id", "run_id", "ingested_at", "source", "currency", "assets", "data")


def landed(spark: SparkSession, root: str, source: str = DEFAULT.source, prefix: str = DEFAULT.bronze_prefix) -> DataFrame:
    """The runs ingest lands: one per run id, the latest fetch winning."""
    return ingest.landed_runs(ingest.bronze_envelope(_parsed(spark, root), source), prefix)


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Ingest result per landed run: folder, payload length, currency, assets."""
    return landed(spark, root).select(*ingest.INGEST_COLUMNS)


def run_ledger_insert(spark: SparkSession, root: str, raw_bucket: str = DEFAULT.raw_bucket) -> DataFrame:
    """The run ledger after ingest of every good reply."""
    return ledger.ledger_insert(tables.run_ledger(spark, root), landed(spark, root), raw_bucket, DEFAULT.trigger_source)


def partition_key_of_runs(spark: SparkSession, root: str) -> DataFrame:
    """Bronze folder of each landed envelope, dated by its ingest time."""
    prepare_session(spark)
    runs = tables.bronze_runs(spark, root)
    key = partition_key(DEFAULT.bronze_prefix, F.to_timestamp("ingested_at"), F.col("run_id"))
    return runs.select("raw_key", key.alias("partition_key"))


def ledger_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose ledger row and landed files disagree."""
    prepare_session(spark)
    return ledger.reconcile(tables.bronze_runs(spark, root), tables.bronze_quotes(spark, root), tables.run_ledger(spark, root))
