"""Return on ad spend with the range that chance alone explains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions.money import roi_percent

_CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]
#: Draws per campaign, and the share of them outside each end of the range.
DRAWS, OUTSIDE = 10_000, 0.025
_CELLS = 2_000_000


def revenue_range(amounts: np.ndarray, visitors: np.ndarray) -> tuple[int, int]:
    """Range of the revenue of as many visitors drawn anew, where ``visitors[i]`` of them brought ``amounts[i]``."""
    random, total = np.random.default_rng(11), int(visitors.sum())
    block = max(_CELLS // len(amounts), 1)
    drawn = np.concatenate([random.multinomial(total, visitors / total, min(block, DRAWS - done)) @ amounts
                            for done in range(0, DRAWS, block)])
    low, high = (np.quantile(side, OUTSIDE, method="inverted_cdf") for side in (drawn, -drawn))
    return int(low), -int(high)


def _ranges(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("amount")
    low, high = revenue_range(rows["amount"].to_numpy(), rows["visitors"].to_numpy())
    return rows[_CAMPAIGN].head(1).assign(revenue_low=low, revenue_high=high)


def campaign_roi_confidence(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Visitors, spend, revenue and return per campaign over days with both clicks and spend, with a 95 % range.

    The range is that of the revenue if as many visitors were drawn anew from the campaign's own, with
    replacement.  NULL amounts count as 0; campaigns with a NULL tag match no spend and drop out.

    Plan: visitors are counted per campaign and amount first, so a task gets a campaign's distinct amounts, however
    many visitors it has.
    """
    key = ["day", *_CAMPAIGN]
    spend = ads.groupBy(F.col("campaign_date").alias("day"), *_CAMPAIGN).agg(F.sum("daily_spent").alias("cost"))
    clicks = mart.groupBy(F.to_date("visit_date").alias("day"), *_CAMPAIGN, F.coalesce("amount", F.lit(0)).alias("amount")) \
        .agg(F.count("*").alias("visitors")).join(spend.select(key), key, "left_semi")
    costs = spend.join(clicks.select(key).distinct(), key, "left_semi").groupBy(_CAMPAIGN).agg(F.sum("cost").alias("total_cost"))
    amounts = clicks.groupBy(*_CAMPAIGN, "amount").agg(F.sum("visitors").alias("visitors"))
    ranges = amounts.groupBy(_CAMPAIGN).applyInPandas(
        _ranges, ", ".join(f"{tag} string" for tag in _CAMPAIGN) + ", revenue_low bigint, revenue_high bigint")
    totals = amounts.groupBy(_CAMPAIGN).agg(F.sum("visitors").alias("visitors"), F.sum(F.col("amount") * F.col("visitors")).alias("revenue"))
    return totals.join(costs, _CAMPAIGN).join(ranges, _CAMPAIGN).select(
        *_CAMPAIGN, "visitors", "total_cost", "revenue", "revenue_low", "revenue_high",
        *[roi_percent(f"revenue{end}", "total_cost").alias(f"roi{end}") for end in ("", "_low", "_high")])
