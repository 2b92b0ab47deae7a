"""Queries of the notification side: alert text, digests, failures, outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import alerts, changes, ledger
from pricelake.plans import operational
from pricelake.plans.operational import Clock
from pricelake.session import now_column, prepare_session
from pricelake.sources import tables


def _alerts(spark: SparkSession, root: str, threshold: float = 5.0) -> tuple[DataFrame, DataFrame]:
    pending, recs = operational.change_table(spark, root)
    return pending, changes.threshold_alerts(recs, threshold)


def alert_line(spark: SparkSession, root: str) -> DataFrame:
    """Notification line of each alert."""
    return alerts.alert_lines(_alerts(spark, root)[1])


def alert_digest(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Digest result of each pending run."""
    pending, hits = _alerts(spark, root, threshold)
    return alerts.digests(pending, hits)


def send_alert_digests(spark: SparkSession, root: str) -> DataFrame:
    """Alert messages not yet in the outbox, one per run with alerts."""
    _, hits = _alerts(spark, root)
    fresh = alerts.not_in_outbox(alerts.alert_messages(hits), tables.outbox_messages(spark, root))
    return fresh.select(*alerts.OUTBOX_COLUMNS)


def failure_message(spark: SparkSession, root: str) -> DataFrame:
    """Subject and JSON body of each failure event."""
    prepare_session(spark)
    return alerts.failure_notices(tables.failure_events(spark, root))


def notify_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failure messages not yet in the outbox."""
    prepare_session(spark)
    msgs = alerts.failure_messages(tables.failure_events(spark, root))
    fresh = alerts.not_in_outbox(msgs, tables.outbox_messages(spark, root))
    return fresh.select("event_id", "channel", "run_id", "subject", "body")


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The outbox after appending new alert and failure messages."""
    new = send_alert_digests(spark, root).select(*alerts.OUTBOX_COLUMNS).unionByName(
        notify_failures(spark, root).select(*alerts.OUTBOX_COLUMNS)
    )
    return alerts.outbox_after(tables.outbox_messages(spark, root), new)


def run_ledger_update(spark: SparkSession, root: str, now: Clock = None) -> DataFrame:
    """The run ledger after the operational path over every pending run."""
    pending, recs = operational.record_table(spark, root, now)
    per_run = changes.records_per_run(pending, recs, recs.limit(0))
    return ledger.ledger_update(tables.run_ledger(spark, root), per_run, now_column(now))
