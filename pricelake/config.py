"""Pipeline parameters, gathered in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakeConfig:
    """Settings of one lake.

    ``assets`` is comma-separated text as a scheduler would pass it; blanks and
    stray spaces are tolerated.  Prices are kept in whatever currency the lake
    was configured with, so one lake holds one currency.
    """

    assets: str = "aurelite"
    currency: str = "usd"
    source: str = "quotehub"
    trigger_source: str = "manual"
    threshold_pct: float = 5.0
    bronze_prefix: str = "bronze"
    operational_prefix: str = "operational"
    silver_prefix: str = "silver/prices"
    gold_prefix: str = "gold/daily_summary"
    raw_bucket: str = "quote-lake-raw"
    curated_bucket: str = "quote-lake-curated"
    project: str = "quote-lake"
    environment: str = "dev"
