"""Queries of the operational path over the landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(``bronze_runs``, ``bronze_quotes``, ``price_state``, ``run_ledger``) and
returns a lazy DataFrame.  ``now`` is the processing time (an instant, ISO
text or a column); by default the clock is read once per query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import partition_key
from pricelake.operators import changes, ingest, quarantine
from pricelake.session import now_column, prepare_session
from pricelake.sources import tables

Clock = dt.datetime | str | Column | None


def _pending_items(spark: SparkSession, root: str, *, skip_processed: bool = True) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    runs = tables.bronze_runs(spark, root)
    ledger = tables.run_ledger(spark, root) if skip_processed else None
    pending = changes.pending_runs(runs, ledger)
    return pending, changes.run_items(pending, changes.parsed_quotes(tables.bronze_quotes(spark, root)))


def _all_run_items(spark: SparkSession, root: str) -> DataFrame:
    return _pending_items(spark, root, skip_processed=False)[1]


def required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every item of every run, with the first failing check."""
    return changes.required_fields(_all_run_items(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected quotes of every landed run and rejected replies, counted per run and reason."""
    parsed = _all_run_items(spark, root)
    bad_quotes = parsed.where(F.col("reject_reason").isNotNull())
    bad_replies = ingest.rejected_replies(ingest.payload_parse(tables.api_responses(spark, root)))
    return quarantine.quarantine_report(bad_quotes, bad_replies)


def previous_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored state price of each valid quote's upper-cased symbol."""
    valid = changes.valid_quotes(_all_run_items(spark, root))
    looked = changes.previous_price_lookup(valid, tables.price_state(spark, root))
    return looked.select("pipeline_run_id", "pos", "asset_symbol", F.col("state_price").cast("double").alias("state_price"))


def _replayed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pending, items = _pending_items(spark, root)
    valid = changes.valid_quotes(items)
    return pending, changes.run_replay(valid, tables.price_state(spark, root))


def run_replay(spark: SparkSession, root: str) -> DataFrame:
    """Each valid pending quote with the price of its symbol's previous quote."""
    _, replayed = _replayed(spark, root)
    return replayed.select(
        "pipeline_run_id", "pos", "asset_symbol", F.col("previous_price").cast("double").alias("previous_price")
    )


def change_table(spark: SparkSession, root: str, now: Clock = None) -> tuple[DataFrame, DataFrame]:
    """Pending runs and their change records, exact prices kept."""
    pending, replayed = _replayed(spark, root)
    return pending, changes.change_records(replayed, now_column(now))


def record_table(spark: SparkSession, root: str, now: Clock = None) -> tuple[DataFrame, DataFrame]:
    """Pending runs and their records without changes, so without a replay."""
    pending, items = _pending_items(spark, root)
    return pending, changes.change_records(changes.first_quotes(changes.valid_quotes(items)), now_column(now))


def operational_change(spark: SparkSession, root: str) -> DataFrame:
    """Absolute and percentage change of each valid pending quote."""
    _, recs = change_table(spark, root)
    return recs.select("pipeline_run_id", "pos", "daily_change_abs", "daily_change_pct")


def price_changes(spark: SparkSession, root: str, now: Clock = None) -> DataFrame:
    """The operational records of every pending run, replayed in one pass."""
    _, recs = change_table(spark, root, now)
    return recs.select(*changes.RECORD_COLUMNS)


def threshold_alerts(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Records whose move from the previous price reaches the threshold."""
    _, recs = change_table(spark, root)
    return changes.threshold_alerts(recs, threshold)


def alert_corrections(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Alerts of pending runs that late landings made false, missing or wrong."""
    valid = changes.valid_quotes(_pending_items(spark, root)[1])
    return changes.alert_corrections(valid, tables.price_state(spark, root), threshold)


def latest_price_upsert(spark: SparkSession, root: str, now: Clock = None) -> DataFrame:
    """Price state after replaying every pending run."""
    _, recs = record_table(spark, root, now)
    return changes.latest_state(tables.price_state(spark, root), recs, now_column(now))


def price_state_as_of(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Price state right after run ``run_id`` (default: the latest pending run).

    Replays only pending runs up to ``run_id`` in text order.
    """
    _, recs = record_table(spark, root)
    if run_id is not None:
        recs = recs.where(F.col("pipeline_run_id") <= F.lit(run_id))
    state = changes.latest_state(tables.price_state(spark, root), recs, F.current_timestamp())
    return state.drop("updated_at")


def operational_records(spark: SparkSession, root: str, run_id: str | None = None, now: Clock = None) -> DataFrame:
    """Records of one run compared with the stored state alone.

    ``run_id`` defaults to the latest landed run.  The run's earlier valid
    quotes of a symbol still come first, as in the payload loop.
    """
    prepare_session(spark)
    runs = changes.one_landing_per_run(tables.bronze_runs(spark, root))
    if run_id is None:
        chosen = runs.join(runs.agg(F.max("run_id").alias("run_id")), "run_id", "left_semi")
    else:
        chosen = runs.where(F.col("run_id") == F.lit(run_id))
    items = changes.run_items(chosen, changes.parsed_quotes(tables.bronze_quotes(spark, root)))
    valid = changes.valid_quotes(items)
    replayed = changes.run_replay(valid, tables.price_state(spark, root))
    recs = changes.change_records(replayed, now_column(now))
    return recs.select(*changes.OPERATIONAL_RECORD_COLUMNS)


def run_summary(spark: SparkSession, root: str, now: Clock = None, threshold: float = 5.0) -> DataFrame:
    """Per pending run: output folder, record count, threshold, alert count."""
    pending, recs = change_table(spark, root, now)
    alerts = changes.threshold_alerts(recs, threshold)
    per_run = changes.records_per_run(pending, recs, alerts)
    return per_run.select(
        "run_id",
        partition_key("operational", now_column(now), F.col("run_id")).alias("curated_key"),
        "processed_count",
        F.lit(float(threshold)).alias("threshold_pct"),
        "alert_count",
    )
