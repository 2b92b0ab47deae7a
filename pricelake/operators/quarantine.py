"""Quarantine report: rejected replies and quotes counted per run and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import run_id

REPORT_COLUMNS = ["kind", "run_id", "reject_reason", "rejected"]


def quarantine_report(rejected_quotes: DataFrame, rejected_replies: DataFrame) -> DataFrame:
    """Count of rejects per kind, run and reason.

    ``rejected_quotes`` holds ``pipeline_run_id`` and ``reject_reason``;
    ``rejected_replies`` holds ``fetched_at`` and ``reject_reason``, and its
    run id is the one the reply would have landed under.  Both counts are
    planned as partial aggregates, so each task sends one row per (run,
    reason) it saw to the shuffle however many rows a run holds.
    """
    quotes = rejected_quotes.groupBy(F.col("pipeline_run_id").alias("run_id"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    replies = rejected_replies.groupBy(run_id(F.col("fetched_at")).alias("run_id"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    return (
        quotes.withColumn("kind", F.lit("quote"))
        .unionByName(replies.withColumn("kind", F.lit("reply")))
        .select(*REPORT_COLUMNS)
    )
