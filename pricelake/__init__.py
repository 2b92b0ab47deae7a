"""pricelake: a PySpark lake for asset price quotes.

Raw replies are landed as bronze envelopes, flattened and deduplicated into
silver, and rolled up into a gold table of daily summaries.  An operational
path compares each quote with the last stored price of its symbol, keeps a
latest-price table and a run ledger, and turns threshold breaches into
notification messages.  Every step is a DataFrame transform, so any number of
runs and assets is processed in one distributed pass.
"""

from pricelake.config import LakeConfig

__all__ = ["LakeConfig"]
