"""How often requested assets are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import field_text, is_text, quote_fields


def asset_coverage(runs: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per requested asset id: runs that asked for it, runs that got it, and since when it is missing.

    Ids compare exactly; null and blank ones are ignored.  Several landings of
    a run are one run.  An asset is missing since the first run that asked for it in
    vain after the last one that got it, and not at all if the latest request was met.

    Requests and deliveries become distinct (run, asset) pairs, which are unique and so
    carry no skew into their join; the per-asset counts are partial aggregates.
    """
    asked = runs.select("run_id", F.explode("assets").alias("asset_id")).where(F.trim("asset_id") != "").distinct()
    asset = quote_fields(F.col("item"))["id"]
    came = quotes.select("raw_key", F.when(is_text(asset), field_text(asset)).alias("asset_id")).where("asset_id IS NOT NULL").distinct()
    delivered = came.join(runs.select("raw_key", "run_id"), "raw_key").select("run_id", "asset_id", F.lit(True).alias("delivered")).distinct()
    pairs = asked.join(delivered, ["run_id", "asset_id"], "left")
    got = F.when(F.col("delivered"), F.col("run_id"))
    per_asset = pairs.groupBy("asset_id").agg(
        F.count("run_id").alias("runs_requested"), F.count(got).alias("runs_delivered"), F.max(got).alias("last_delivered_run")
    )
    last = per_asset.select(F.col("asset_id").alias("_id"), F.col("last_delivered_run").alias("_last"))
    late = pairs.join(last, F.col("asset_id") == F.col("_id")).where(F.col("_last").isNull() | (F.col("run_id") > F.col("_last")))
    since = late.groupBy("asset_id").agg(F.min("run_id").alias("missing_since"))
    return per_asset.join(since, "asset_id", "left")
