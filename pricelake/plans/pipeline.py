"""Jobs that write the lake: ingest, the operational path, and the batch.

A ``Lake`` is one folder holding every layer plus the keyed tables.  The
keyed tables (price state and run ledger) are plain Parquet, so an update
never rewrites a table in place: each job writes a new version folder, and a
version counts only once its ledger version is written, the ledger being
the commit point.  A job that fails before that leaves the previous
versions current, and re-running it starts from them.

Landed input comes from the landed tables of a source folder (headers and
items, as an upstream lander writes them) and from envelopes this library
ingested into the lake's bronze folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.config import LakeConfig
from pricelake.functions import partition_key
from pricelake.operators import alerts, changes, envelope, gold, ingest, ledger, silver
from pricelake.plans.operational import Clock
from pricelake.session import checkpointed, now_column, prepare_session
from pricelake.sources import lake as lk
from pricelake.sources import tables
from pricelake.streaming import incremental

SUMMARY_ALERT = "array<struct<pos:int,asset_symbol:string,asset_name:string,price_usd:double,daily_change_pct:double,daily_change_abs:double>>"


@dataclass(frozen=True)
class Lake:
    """Paths of one lake; ``seed`` is the folder of landed tables."""

    root: str
    seed: str
    config: LakeConfig = LakeConfig()

    def path(self, *parts: str) -> str:
        return lk.join_path(self.root, *parts)

    @property
    def bronze(self) -> str:
        return self.path(self.config.bronze_prefix)

    @property
    def operational(self) -> str:
        return self.path(self.config.operational_prefix)

    @property
    def silver(self) -> str:
        return self.path(self.config.silver_prefix)

    @property
    def gold(self) -> str:
        return self.path(self.config.gold_prefix)

    @property
    def summaries(self) -> str:
        return self.path("state", "run_summaries")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def outbox(self) -> str:
        return self.path("outbox")


# ---------------------------------------------------------------- versions

def current_version(spark: SparkSession, lake: Lake) -> int:
    """Latest version whose ledger is written (0: the seed tables)."""
    done = lk.versions(spark, lake.path("state", "run_ledger"))
    return done[-1] if done else 0


def _keyed(spark: SparkSession, lake: Lake, name: str, schema, version: int) -> DataFrame:
    if version == 0:
        return tables.read_table(spark, lake.seed, name)
    return spark.read.schema(schema).parquet(lake.path("state", name, f"version={version}"))


def price_state(spark: SparkSession, lake: Lake, version: int | None = None) -> DataFrame:
    v = current_version(spark, lake) if version is None else version
    return _keyed(spark, lake, "price_state", schemas.PRICE_STATE, v)


def run_ledger(spark: SparkSession, lake: Lake, version: int | None = None) -> DataFrame:
    v = current_version(spark, lake) if version is None else version
    return _keyed(spark, lake, "run_ledger", schemas.RUN_LEDGER, v)


def _write_version(df: DataFrame, lake: Lake, name: str, version: int) -> None:
    df.write.mode("overwrite").parquet(lake.path("state", name, f"version={version}"))


def _commit(spark: SparkSession, lake: Lake, state: DataFrame | None, led: DataFrame) -> int:
    """Write state (when given) then ledger as the next version."""
    base = current_version(spark, lake)
    nxt = base + 1
    if state is None:
        state = price_state(spark, lake, base)
    _write_version(state.select(*schemas.PRICE_STATE.fieldNames()), lake, "price_state", nxt)
    _write_version(led.select(*schemas.RUN_LEDGER.fieldNames()), lake, "run_ledger", nxt)
    return nxt


# ---------------------------------------------------------------- landed input

def landed(spark: SparkSession, lake: Lake, done: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All landed runs and items: the seed tables plus the lake's bronze.

    Runs in ``done`` are left out of the lake's bronze, whose other run folders alone are read.
    """
    runs = tables.bronze_runs(spark, lake.seed)
    quotes = tables.bronze_quotes(spark, lake.seed)
    stored = lk.read_bronze(spark, lake.bronze) if done is None else lk.read_runs(spark, lake.bronze, done, "left_anti")
    own_runs, own_items = bronze_tables(lake, stored)
    return runs.unionByName(own_runs), quotes.unionByName(own_items)


def bronze_tables(lake: Lake, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and items of stored bronze documents, as the landed tables have them."""
    key = partition_key(lake.config.bronze_prefix, F.to_timestamp("ingested_at"), F.col("run_id"))
    own_runs = stored.select(
        key.alias("raw_key"),
        "run_id",
        "ingested_at",
        "source",
        "currency",
        "assets",
        F.to_timestamp("ingested_at").alias("landed_at"),
    )
    return own_runs, lk.envelope_items(stored.withColumn("raw_key", key), "raw_key")


# ---------------------------------------------------------------- ingest

def ingest_replies(spark: SparkSession, lake: Lake, responses: DataFrame) -> DataFrame:
    """Land good replies as bronze envelopes and record them in the ledger.

    A later fetch of a run replaces its bronze folder and its ledger row; a
    reply that is no newer than what the lake and its ledger hold changes
    nothing.  Bad bodies go to the quarantine with a reason, each reply once.
    Returns the ingest results.
    """
    parsed = ingest.payload_parse(responses)
    runs = checkpointed(ingest.landed_runs(ingest.bronze_envelope(parsed, lake.config.source), lake.config.bronze_prefix))
    led = run_ledger(spark, lake)
    known = checkpointed(runs.select("run_id", "raw_key").join(led.select("run_id", "raw_s3_key"), "run_id"))
    days = lk.days_of(known.select("raw_key").union(known.select("raw_s3_key")))
    held = lk.read_runs(spark, lake.bronze, known, days=days)
    held = held.select("run_id", F.to_timestamp("ingested_at").alias("_held_at"))
    newer = runs.join(held, "run_id", "left").where(F.col("_held_at").isNull() | (F.col("fetched_at") > F.col("_held_at")))
    newer = checkpointed(newer.drop("_held_at"))
    lk.write_bronze(newer.withColumn("data", F.col("payload")), lake.bronze)
    rejected = lake.path("quarantine", "replies")
    bad = ingest.rejected_replies(parsed)
    bad = checkpointed(bad.join(lk.read_table(spark, rejected, bad.schema).select("response_id"), "response_id", "left_anti"))
    bad.write.mode("append").parquet(rejected)
    led = ledger.ledger_insert(led, newer, lake.config.raw_bucket, lake.config.trigger_source)
    _commit(spark, lake, None, checkpointed(led))
    return runs.select(*ingest.INGEST_COLUMNS)


def import_archive(spark: SparkSession, lake: Lake, archive: str, now: Clock = None) -> DataFrame:
    """Bring an archive of JSON documents, one for each run, into the lake.

    Every run lands in bronze with its payload untouched, gets a ledger row or has its
    location and record count corrected, and joins silver and gold.  A
    processed run stays processed.  Runs that bronze already holds are not
    written again, so a repeated import changes nothing and one that was stopped is completed.
    Returns each run's id, ingest time, folder, record count and status.
    """
    prepare_session(spark)
    ts = fixed_clock(now)
    documents = checkpointed(ingest.archived_runs(lk.read_archive(spark, archive)))  # each file is opened once
    held = checkpointed(lk.stored_run_ids(spark, lake.bronze).join(documents.select("run_id"), "run_id", "left_semi"))
    stored = documents.join(held, "run_id", "left_anti")
    lk.write_bronze(stored, lake.bronze)
    if not held.isEmpty():
        stored = stored.unionByName(lk.read_runs(spark, lake.bronze, held).select(*stored.columns))
    found = checkpointed(ingest.archive_index(documents, lake.config.bronze_prefix))
    led = run_ledger(spark, lake)
    corrected = checkpointed(ledger.ledger_import(led, found, lake.config.raw_bucket, lake.config.trigger_source))
    if not corrected.exceptAll(led.select(*ledger.LEDGER_COLUMNS)).isEmpty():
        _commit(spark, lake, None, corrected)
    runs, items = bronze_tables(lake, stored)
    incremental.refresh_layers(spark, lake.silver, lake.gold, checkpointed(runs), items, ts)
    return found.join(corrected.select("run_id", "status"), "run_id")


# ---------------------------------------------------------------- operational

class RejectedQuotes(RuntimeError):
    """Raised in strict mode when a pending run holds an invalid quote."""


@dataclass(frozen=True)
class OperationalResult:
    """What one operational job processed: its records and its run ids."""

    records: DataFrame
    runs: DataFrame


def fixed_clock(now: Clock) -> Column:
    """One clock reading for a whole job, shared by all of its writes.

    ``current_timestamp`` is read again by every action, so a job that writes
    several tables reads the driver clock once instead.
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    return now_column(now)


def process_runs(
    spark: SparkSession,
    lake: Lake,
    now: Clock = None,
    threshold: float | None = None,
    strict: bool = True,
    before_run: str | None = None,
    arrived: tuple[DataFrame, DataFrame] | None = None,
) -> OperationalResult:
    """The operational path over every landed run not yet PROCESSED.

    Validates every quote before any write: by default any reject fails
    the job; with ``strict=False`` rejects go to the quarantine with their reason.  Then
    writes the records per run, the run summaries with their alerts, a new
    price state and, last, the ledger marking the runs PROCESSED.  Runs
    already PROCESSED are skipped, so a rerun changes nothing.
    ``before_run`` limits the job to run ids below it.  ``arrived`` gives the
    landed runs and items to consider (default: everything landed); runs are
    then replayed in arrival order, as a stream sees them.
    """
    prepare_session(spark)
    threshold = lake.config.threshold_pct if threshold is None else threshold
    led = run_ledger(spark, lake)
    runs, quotes = arrived if arrived is not None else landed(spark, lake, led.where("status = 'PROCESSED'").select("run_id"))
    order = ["landed_at", "pipeline_run_id", "pos"] if arrived is not None else None
    pending = changes.pending_runs(runs, led)
    if before_run is not None:
        pending = pending.where(F.col("run_id") < F.lit(before_run))
    pending = checkpointed(pending)
    stopped = stopped_attempt(spark, lake)
    if stopped is None:
        return _process(spark, lake, pending, quotes, fixed_clock(now), threshold, strict, order)
    # Runs of a job that was stopped get its clock reading again, so their folders are replaced, not doubled.
    again = pending.join(stopped, "run_id", "left_semi")
    rest = checkpointed(pending.join(stopped, "run_id", "left_anti"))
    first = _process(spark, lake, checkpointed(again), quotes, now_column(stopped.first().started_at), threshold, strict, order)
    then = _process(spark, lake, rest, quotes, fixed_clock(now), threshold, strict, order)
    return OperationalResult(first.records.unionByName(then.records), first.runs.unionByName(then.runs))


def _attempts(spark: SparkSession, lake: Lake) -> str:
    return lake.path("state", "attempts", f"version={current_version(spark, lake) + 1}")


def stopped_attempt(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """Runs (``run_id``, ``started_at``) of a job that began to write the next version but did not commit it."""
    path = _attempts(spark, lake)
    found = lk.read_table(spark, path, StructType().add("run_id", "string").add("started_at", "timestamp"))
    return None if found.isEmpty() else found


def _process(
    spark: SparkSession, lake: Lake, pending: DataFrame, quotes: DataFrame, ts: Column, threshold: float, strict: bool, order: list[str] | None
) -> OperationalResult:
    """Process the given landings, all with one clock reading, and commit the next version."""
    base = current_version(spark, lake)
    led = run_ledger(spark, lake, base)
    items = lk.only_values(quotes, "raw_key", pending.select("raw_key"))
    parsed = checkpointed(changes.run_items(pending, changes.parsed_quotes(items)))
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("pipeline_run_id", "pos", "item", "reject_reason")
    if strict and not rejects.isEmpty():
        raise RejectedQuotes("pending runs hold invalid quotes; nothing was written")
    run_ids = pending.select("run_id")
    if pending.isEmpty():
        empty = changes.change_records(changes.first_quotes(changes.valid_quotes(parsed)), ts)
        return OperationalResult(empty.select(*changes.RECORD_COLUMNS), run_ids)

    if stopped_attempt(spark, lake) is None:
        pending.select("run_id", ts.alias("started_at")).write.mode("overwrite").parquet(_attempts(spark, lake))
    state = price_state(spark, lake, base)
    recs = checkpointed(changes.change_records(changes.run_replay(changes.valid_quotes(parsed), state, order), ts))
    # Stored together: a folder for each run with a reject would take longer to write than all else.
    rejects.write.mode("overwrite").parquet(lake.path("quarantine", "quotes", f"version={base + 1}"))
    lk.write_operational(recs, lake.operational)

    hits = changes.threshold_alerts(recs, threshold)
    per_run = changes.records_per_run(pending, recs, hits)
    alert_lists = hits.groupBy("pipeline_run_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "asset_symbol", "asset_name", "price_usd", "daily_change_pct", "daily_change_abs"))).alias("alerts")
    )
    summaries = per_run.join(alert_lists, per_run["run_id"] == alert_lists["pipeline_run_id"], "left").select(
        "run_id",
        F.lit(lake.config.curated_bucket).alias("curated_bucket"),
        partition_key(lake.config.operational_prefix, ts, F.col("run_id")).alias("curated_key"),
        "processed_count",
        F.coalesce(F.col("alerts"), F.array().cast(SUMMARY_ALERT)).alias("alerts"),
        F.lit(float(threshold)).alias("threshold_pct"),
    )
    summaries.write.mode("overwrite").parquet(lk.join_path(lake.summaries, f"version={base + 1}"))

    new_state = changes.latest_state(state, recs, ts, stored=True, order=order)
    new_ledger = ledger.ledger_update(led, per_run, ts, lake.config.operational_prefix)
    _commit(spark, lake, new_state, new_ledger)
    return OperationalResult(recs.select(*changes.RECORD_COLUMNS), run_ids)


def run_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """The summary of every processed run; of a run that a stopped job left half done, the latest."""
    schema = "run_id string, curated_bucket string, curated_key string, processed_count bigint, alerts " + SUMMARY_ALERT + ", threshold_pct double"
    if not lk.path_exists(spark, lake.summaries):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema + ", version bigint").parquet(lake.summaries)
    row = F.struct(*[c for c in stored.columns if c != "version"])
    return stored.groupBy("run_id").agg(F.max_by(row, "version").alias("_row")).select("_row.*")


# ---------------------------------------------------------------- layers

def rebuild_layers(spark: SparkSession, lake: Lake, now: Clock = None) -> None:
    """Rebuild silver and gold over every landed file; empty input skips."""
    ts = now_column(now)
    runs, quotes = landed(spark, lake)
    sil = silver.build_silver(runs, quotes, ts)
    if lk.replace_table(sil, lake.silver, "as_of_date", source=envelope.landed_keys(runs, quotes)):
        stored = lk.read_table(spark, lake.silver, schemas.SILVER)
        lk.replace_table(gold.build_gold(stored, ts), lake.gold, "as_of_date", source=stored)


# ---------------------------------------------------------------- outbox

def outbox(spark: SparkSession, lake: Lake) -> DataFrame:
    seed = tables.outbox_messages(spark, lake.seed).select(*alerts.OUTBOX_COLUMNS)
    if not lk.path_exists(spark, lake.outbox):
        return seed
    own = spark.read.schema("channel string, run_id string, subject string, body string").parquet(lake.outbox)
    return seed.unionByName(own)


def append_outbox(spark: SparkSession, lake: Lake, messages: DataFrame) -> DataFrame:
    """Append messages whose (channel, run id) is not in the outbox yet."""
    fresh = checkpointed(alerts.not_in_outbox(messages.select(*alerts.OUTBOX_COLUMNS), outbox(spark, lake)))
    fresh.write.mode("append").parquet(lake.outbox)
    return fresh


def append_failures(
    spark: SparkSession, lake: Lake, events: DataFrame, order: tuple[str, str] = ("failed_at", "event_id")
) -> DataFrame:
    """Append the messages of failure events to the outbox and return the appended ones.

    A run has one message, that of its first event in ``order``.  Events without a run have one each; the outbox
    keeps their event ids, so a repeated call appends nothing.
    """
    fresh = alerts.not_in_outbox(alerts.failure_messages(events, order), outbox(spark, lake))
    if lk.path_exists(spark, lake.outbox):
        sent = spark.read.schema("event_id bigint").parquet(lake.outbox).where("event_id IS NOT NULL")
        fresh = fresh.join(sent, "event_id", "left_anti")
    fresh = checkpointed(fresh.select("event_id", *alerts.OUTBOX_COLUMNS))
    fresh.write.mode("append").parquet(lake.outbox)
    return fresh


def append_deliveries(spark: SparkSession, lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Append the messages of failure events as they are delivered, and return the appended ones.

    Only an event's first delivery counts, also across calls: the ids of all
    delivered events are kept, even of those that gave no message.  They are stored last, so a
    call repeated after a stop finds the same events and appends what is missing.
    """
    path = lake.path("state", "delivered_failures")
    known = lk.read_table(spark, path, StructType().add("event_id", "long"))
    first = checkpointed(alerts.first_deliveries(deliveries).join(known, "event_id", "left_anti"))
    appended = append_failures(spark, lake, first, ("arrived_at", "delivery_id"))
    first.select("event_id").write.mode("append").parquet(path)
    return appended


def failures_sent(spark: SparkSession, lake: Lake) -> DataFrame:
    """Failure messages that this lake's jobs have appended, with their events."""
    schema = StructType().add("event_id", "long")
    for column in alerts.OUTBOX_COLUMNS:
        schema = schema.add(column, "string")
    return lk.read_table(spark, lake.outbox, schema).where("event_id IS NOT NULL")


def summary_alerts(summaries: DataFrame) -> DataFrame:
    """Flat alerts from stored run summaries."""
    return summaries.select(F.col("run_id").alias("pipeline_run_id"), F.explode("alerts").alias("a")).select(
        "pipeline_run_id", "a.*"
    )


def daily_batch(
    spark: SparkSession, lake: Lake, responses: DataFrame, now: Clock = None, threshold: float | None = None
) -> DataFrame:
    """One scheduled batch, stopping at the first failing stage.

    Stages: ingest the replies, run the operational path, rebuild silver and
    gold, and append alert messages to the outbox.  On a failure a message
    goes to the failures channel and the error is raised again, so later
    stages never run.  Returns the digest result of each run processed in
    this batch.
    """
    ts = fixed_clock(now)
    stage = "ingest"
    try:
        ingest_replies(spark, lake, responses)
        stage = "price_changes"
        result = process_runs(spark, lake, ts, threshold, strict=False)
        stage = "build_layers"
        rebuild_layers(spark, lake, ts)
        stage = "send_alerts"
        hits = summary_alerts(run_summaries(spark, lake))
        # Every stored run that has no message yet, also those of a batch that failed after processing them.
        append_outbox(spark, lake, alerts.alert_messages(hits))
        return alerts.digests(result.runs, hits.join(result.runs, F.col("pipeline_run_id") == F.col("run_id"), "left_semi"))
    except Exception as err:
        failure = spark.range(1).select(
            F.lit("failures").alias("channel"),
            F.lit(None).cast("string").alias("run_id"),
            F.lit(alerts.FAILURE_SUBJECT).alias("subject"),
            F.to_json(F.struct(F.lit(stage).alias("stage"), F.lit(str(err)).alias("message"))).alias("body"),
        )
        failure.write.mode("append").parquet(lake.outbox)
        raise


# ---------------------------------------------------------------- queries

def _scratch_lake(spark: SparkSession, root: str) -> Lake:
    from pricelake.session import scratch_folder

    prepare_session(spark)
    return Lake(scratch_folder(spark, "lake"), root)


def daily_batch_report(spark: SparkSession, root: str, now: Clock = None, threshold: float | None = None) -> DataFrame:
    """Run one batch over the replies in ``root`` into a new lake folder."""
    lake = _scratch_lake(spark, root)
    return daily_batch(spark, lake, tables.api_responses(spark, root), now, threshold)


def middle_run_id(spark: SparkSession, root: str) -> str:
    """Run id halfway in time between the first and last landed run; empty text if none has landed."""
    row = tables.bronze_runs(spark, root).agg(F.min("run_id").alias("a"), F.max("run_id").alias("b")).first()
    if row["a"] is None:
        return ""
    fmt = "%Y%m%dT%H%M%SZ"
    a = dt.datetime.strptime(row["a"], fmt)
    b = dt.datetime.strptime(row["b"], fmt)
    return (a + (b - a) / 2).strftime(fmt)


def price_changes_resume(spark: SparkSession, root: str, split: str | None = None, now: Clock = None) -> DataFrame:
    """The operational path in two invocations with a stop between them.

    The first handles pending runs before ``split`` (default: the middle of
    the landed span) and commits; the second starts from the tables the
    first left.  A third invocation finds nothing left to do.  Returns the
    records of both invocations.
    """
    lake = _scratch_lake(spark, root)
    split = middle_run_id(spark, root) if split is None else split
    ts = fixed_clock(now)
    first = process_runs(spark, lake, ts, strict=False, before_run=split)
    second = process_runs(spark, lake, ts, strict=False)
    process_runs(spark, lake, ts, strict=False)
    return first.records.unionByName(second.records)


def notify_failures(spark: SparkSession, root: str) -> DataFrame:
    """Append the failure messages of ``root`` to the outbox of a new lake folder and list them."""
    return append_failures(spark, _scratch_lake(spark, root), tables.failure_events(spark, root))
