"""The range of a campaign's revenue, against exact probabilities and DuckDB totals."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from paidtrail.operators.confidence import revenue_range

TOTALS = """
with mart as ({mart}), spend as (select * from vk_ads union all select * from ya_ads),
days as (select campaign_date as day, utm_source, utm_medium, utm_campaign, sum(daily_spent) as cost from spend group by all),
clicks as (select visit_date::date as day, utm_source, utm_medium, utm_campaign, count(*) as n, sum(coalesce(amount, 0)) as revenue
           from mart group by all)
select utm_source, utm_medium, utm_campaign, sum(n)::bigint, sum(cost)::bigint, sum(revenue)::bigint
from clicks join days using (day, utm_source, utm_medium, utm_campaign) group by all
"""


@pytest.mark.parametrize(("visitors", "buyers"), [(1, 1), (5, 0), (40, 1), (300, 9), (100_000, 700)])
def test_range_leaves_out_between_one_and_four_percent(visitors, buyers):
    low, high = revenue_range(np.array([0, 50]), np.array([visitors - buyers, buyers]))
    share = buyers / visitors

    def at_most(n: int) -> float:
        if share in (0, 1):
            return float(n >= buyers)
        return sum(math.exp(math.lgamma(visitors + 1) - math.lgamma(k + 1) - math.lgamma(visitors - k + 1)
                            + k * math.log(share) + (visitors - k) * math.log1p(-share)) for k in range(n + 1))

    low, high = low // 50, high // 50
    assert at_most(low - 1) <= 0.04 and at_most(low) >= 0.01
    assert 1 - at_most(high) <= 0.04 and 1 - at_most(high - 1) >= 0.01
