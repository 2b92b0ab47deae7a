"""The operational path: validate quotes, replay runs, compute price changes.

The reference behaviour is a loop that, for each quote of a run in payload
order, reads the stored price of its symbol, computes the change and writes
the new price back.  Here any number of runs is replayed in one pass: each
valid quote's previous price is the price of the valid quote of the same
symbol just before it in (run_id, pos) order, or the stored state for a
symbol's first quote.  That is exactly what the loop computes when runs are
processed in run id order, each read seeing the write before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import (
    field_text,
    iso_stamp,
    normalize_symbol,
    operational_change,
    price_exact,
    quote_fields,
    quote_time_fallback,
    reaches_threshold,
    reject_reason,
)
from pricelake.operators.sequence import previous_in_sequence
from pricelake.schemas import PRICE

REPLAY_ORDER = ["pipeline_run_id", "pos"]

RECORD_COLUMNS = [
    "pipeline_run_id",
    "pos",
    "asset_id",
    "asset_symbol",
    "asset_name",
    "price_usd",
    "as_of_timestamp",
    "as_of_date",
    "daily_change_abs",
    "daily_change_pct",
    "source",
    "currency",
    "processed_at",
]

# The twelve fields of a written operational record, in their stored order.
OPERATIONAL_RECORD_COLUMNS = [
    "pos",
    "asset_id",
    "asset_symbol",
    "asset_name",
    "price_usd",
    "as_of_timestamp",
    "as_of_date",
    "daily_change_abs",
    "daily_change_pct",
    "source",
    "currency",
    "pipeline_run_id",
    "processed_at",
]

ALERT_COLUMNS = [
    "pipeline_run_id",
    "pos",
    "asset_symbol",
    "asset_name",
    "price_usd",
    "daily_change_pct",
    "daily_change_abs",
]


def one_landing_per_run(runs: DataFrame) -> DataFrame:
    """One header per run id: the first landing by arrival, then file name.

    Landings of one run carry identical headers and items, so the choice
    only has to be deterministic.  Planned as a window group limit, applied
    before the shuffle as well as after it.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("landed_at").asc(), F.col("raw_key").asc())
    return runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def pending_runs(runs: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Runs the operational path still has to process: not PROCESSED."""
    first = one_landing_per_run(runs)
    if ledger is None:
        return first
    done = ledger.where(F.col("status") == F.lit("PROCESSED")).select("run_id")
    return first.join(done, "run_id", "left_anti")


def parsed_quotes(items: DataFrame) -> DataFrame:
    """Items with their typed fields and the first failing check.

    The text of an item is kept only where it is rejected, so what is shuffled
    after this step are short typed columns.  ``price`` is the exact decimal
    price; ``last_updated`` stays a variant so that a missing key can still
    fall back to the processing time.
    """
    q = items.withColumn("_q", quote_fields(F.col("item")))
    typed = q.select(
        *[F.col(c) for c in items.columns if c != "item"],
        reject_reason(F.col("_q")).alias("reject_reason"),
        field_text(F.col("_q.id")).alias("asset_id"),
        normalize_symbol(field_text(F.col("_q.symbol"))).alias("asset_symbol"),
        field_text(F.col("_q.name")).alias("asset_name"),
        price_exact(F.col("_q.current_price")).alias("price"),
        F.col("_q.last_updated").alias("last_updated"),
        "item",
    )
    return typed.withColumn("item", F.when(F.col("reject_reason").isNotNull(), F.col("item")))


def run_items(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Items of the given landings, one per (run, pos), with the header.

    ``quotes`` holds items as they landed or, better, parsed ones.  Copies of
    an item row are identical, so the dedup keeps any of them; it is planned
    as a partial aggregate, so copies collapse before the shuffle.
    """
    header = runs.select(F.col("run_id").alias("pipeline_run_id"), "raw_key", "source", "currency", "landed_at")
    items = header.join(quotes, "raw_key", "inner").dropDuplicates(["pipeline_run_id", "pos"])
    return items.drop("raw_key")


def required_fields(parsed: DataFrame) -> DataFrame:
    """Each parsed item's validity and, when invalid, the first reason."""
    return parsed.select("pipeline_run_id", "pos", F.col("reject_reason").isNull().alias("valid"), "reject_reason")


def valid_quotes(parsed: DataFrame) -> DataFrame:
    """The parsed quotes that pass every check."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason", "item")


def first_quotes(valid: DataFrame) -> DataFrame:
    """Valid quotes without a previous price, for results that don't need one."""
    return valid.withColumn("previous_price", F.lit(None).cast(PRICE))


def state_prices(state: DataFrame) -> DataFrame:
    """Stored price per symbol as an exact decimal."""
    return state.select("asset_symbol", F.col("price_usd").try_cast(PRICE).alias("state_price"))


def previous_price_lookup(valid: DataFrame, state: DataFrame) -> DataFrame:
    """Each valid quote with the stored price of its exact symbol, or null.

    The state is one row per symbol; adaptive execution broadcasts it when
    its measured size allows, and otherwise splits the skewed partitions of
    the quote side in a sort-merge join.
    """
    return valid.join(state_prices(state), "asset_symbol", "left")


def run_replay(valid: DataFrame, state: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Valid quotes with ``previous_price``: the price of the symbol's quote
    just before, in (run_id, pos) order, else the stored state, else null.

    Uses the range-partitioned sequence scan, so the busiest symbol is spread
    over many tasks instead of one window partition.  ``order`` may put
    arrival time first, for runs replayed in the order they landed.
    """
    return previous_in_sequence(
        valid,
        key="asset_symbol",
        order=order or REPLAY_ORDER,
        value="price",
        out="previous_price",
        initial=state_prices(state),
        initial_value="state_price",
    )


def change_records(replayed: DataFrame, now: Column) -> DataFrame:
    """Operational records of replayed quotes, keeping the exact prices.

    ``price`` and ``previous_price`` stay as decimals for the threshold test;
    the public columns carry doubles, as the records are written.
    """
    now_iso = iso_stamp(now)
    absolute, pct = operational_change(F.col("price"), F.col("previous_price"))
    stamp, day = quote_time_fallback(F.col("last_updated"), now_iso)
    return replayed.select(
        "pipeline_run_id",
        "pos",
        "asset_id",
        "asset_symbol",
        "asset_name",
        F.col("price").cast("double").alias("price_usd"),
        stamp.alias("as_of_timestamp"),
        day.alias("as_of_date"),
        absolute.cast("double").alias("daily_change_abs"),
        pct.alias("daily_change_pct"),
        "source",
        "currency",
        now_iso.alias("processed_at"),
        "price",
        "previous_price",
        "landed_at",
    )


def threshold_alerts(changes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Records whose move reaches the threshold, in either direction."""
    hit = reaches_threshold(F.col("price"), F.col("previous_price"), F.lit(threshold))
    return changes.where(hit).select(*ALERT_COLUMNS)


def alert_corrections(valid: DataFrame, state: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Alerts that would have been other ones, had every run landed in time.

    Each valid quote has two previous prices: the right one, with runs in run
    id order, and the one compared with when runs were taken as they arrived
    (``landed_at``, ties by run id).  Returned are quotes that alert in one
    order only ('missed' or 'false'), or in both from different prices ('wrong_change').

    The second replay runs over the result of the first, so no join brings them together.
    """
    right = run_replay(valid, state).withColumnRenamed("previous_price", "right_price")
    both = run_replay(right, state, ["landed_at", *REPLAY_ORDER]).withColumnRenamed("previous_price", "sent_price")
    due = reaches_threshold(F.col("price"), F.col("right_price"), F.lit(threshold))
    sent = reaches_threshold(F.col("price"), F.col("sent_price"), F.lit(threshold))
    issue = (
        F.when(due & ~sent, F.lit("missed"))
        .when(sent & ~due, F.lit("false"))
        .when(due & sent & (F.col("right_price") != F.col("sent_price")), F.lit("wrong_change"))
    )
    return both.select(
        "pipeline_run_id",
        "pos",
        "asset_symbol",
        issue.alias("issue"),
        operational_change(F.col("price"), F.col("right_price"))[1].alias("right_change_pct"),
        operational_change(F.col("price"), F.col("sent_price"))[1].alias("sent_change_pct"),
    ).where(F.col("issue").isNotNull())


def latest_state(
    state: DataFrame, changes: DataFrame, now: Column, stored: bool = False, order: list[str] | None = None
) -> DataFrame:
    """Price state after the replay: each symbol's last valid arrival wins.

    The last record per symbol is a ``max_by`` over (run_id, pos), a partial
    aggregate, so the busiest symbol is reduced on every map task before the
    shuffle.  Symbols without new quotes keep their stored row.  Prices are
    doubles for reports; ``stored=True`` keeps them as exact decimal text,
    as the state table stores them, so a later replay resumes exactly.
    """
    price = F.col("price").cast("string") if stored else F.col("price_usd")
    newest = changes.groupBy("asset_symbol").agg(
        F.max_by(
            F.struct("asset_id", "asset_name", price.alias("price_usd"), "as_of_timestamp", "pipeline_run_id"),
            F.struct(*(order or REPLAY_ORDER)),
        ).alias("_n")
    ).select(
        "asset_symbol",
        F.col("_n.asset_id").alias("asset_id"),
        F.col("_n.asset_name").alias("asset_name"),
        F.col("_n.price_usd").alias("price_usd"),
        F.col("_n.as_of_timestamp").alias("last_updated"),
        F.col("_n.pipeline_run_id").alias("pipeline_run_id"),
        iso_stamp(now).alias("updated_at"),
    )
    kept_price = F.col("price_usd") if stored else F.col("price_usd").try_cast(PRICE).cast("double")
    kept = state.join(newest.select("asset_symbol"), "asset_symbol", "left_anti").select(
        "asset_symbol",
        "asset_id",
        "asset_name",
        kept_price.alias("price_usd"),
        "last_updated",
        "pipeline_run_id",
        "updated_at",
    )
    return kept.unionByName(newest)


def records_per_run(runs: DataFrame, changes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per processed run: record count and alert count, 0 for an empty run."""
    counts = changes.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("processed_count"))
    alert_counts = alerts.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("alert_count"))
    return (
        runs.select(F.col("run_id").alias("pipeline_run_id"))
        .join(counts, "pipeline_run_id", "left")
        .join(alert_counts, "pipeline_run_id", "left")
        .select(
            F.col("pipeline_run_id").alias("run_id"),
            F.coalesce("processed_count", F.lit(0)).cast("long").alias("processed_count"),
            F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"),
        )
    )
