"""Campaign performance: attributed traffic and revenue beside ad spend.

Everything here starts from the last-paid-click mart (one row per visitor).
Attributed revenue lands on the click date, not the lead date.  Joins between
the mart roll-ups and spend are between two small aggregates (campaigns x days),
so AQE broadcasts one side; nothing here touches raw visits again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions import (
    exact_ratio,
    is_purchase,
    iso_week,
    iso_year,
    month_text,
    roi_percent,
)
from paidtrail.functions.predicates import PURCHASE_STATUS
from paidtrail.operators.spend import SPEND_KEY, UTM, spend_by_feed_key

FUNNEL_METRICS = ["visitors_count", "leads_count", "purchases_count", "revenue"]


def _funnel_aggs(purchase_status: int = PURCHASE_STATUS):
    return [
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count_if(F.coalesce(is_purchase("status_id", purchase_status), F.lit(False))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    ]


def campaign_daily_funnel(mart: DataFrame, purchase_status: int = PURCHASE_STATUS) -> DataFrame:
    """Mart rolled up per click date and UTM.

    visitors_count counts rows with a visitor_id, leads_count rows with a lead,
    purchases_count rows with the purchase status, revenue sums amount at any
    status (NULL when no row has one).  NULL keys form their own groups.
    Law: purchases_count <= leads_count <= visitors_count.
    """
    return mart.groupBy(F.to_date("visit_date").alias("visit_date"), *UTM) \
        .agg(*_funnel_aggs(purchase_status))


def campaign_daily_performance(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Every campaign-day of the mart with its spend.

    Each campaign-day takes total_cost from every per-feed spend row with equal
    date and UTM (one output row per match; NULL keys never match), or one row
    with NULL total_cost if none.  Spend without traffic is absent.
    """
    funnel = campaign_daily_funnel(mart)
    spend = spend_by_feed_key(ads).withColumnRenamed("campaign_date", "visit_date")
    joined = funnel.join(spend, ["visit_date", *UTM], "left")
    return joined.select("visit_date", "visitors_count", *UTM, "total_cost",
                         "leads_count", "purchases_count", "revenue")


def top_campaign_performance(mart: DataFrame, ads: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` best campaign-days by attributed revenue, with their spend.

    Order: revenue descending NULLs last, visit_date ascending, visitors_count
    descending, UTM ascending NULLs last, total_cost ascending NULLs last.
    """
    return campaign_daily_performance(mart, ads).orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("visit_date"), F.desc_nulls_last("visitors_count"),
        *[F.asc_nulls_last(c) for c in UTM], F.asc_nulls_last("total_cost")).limit(n)


def matched_pairs(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Campaign-days paired with each per-feed spend row of equal date and UTM.

    Only campaign-days with both attributed traffic and spend survive (inner join).
    """
    funnel = campaign_daily_funnel(mart)
    spend = spend_by_feed_key(ads).withColumnRenamed("campaign_date", "visit_date")
    return funnel.join(spend, ["visit_date", *UTM], "inner")


def _economics(pairs: DataFrame, keys: list[str], with_totals: bool) -> DataFrame:
    agg = pairs.groupBy(*keys).agg(
        F.sum("total_cost").alias("total_cost"),
        F.sum("visitors_count").alias("visitors"),
        F.sum("leads_count").alias("leads"),
        F.sum("purchases_count").alias("purchases"),
        F.sum("revenue").alias("revenue"))
    ratios = [
        exact_ratio("total_cost", "visitors").alias("cpu"),
        exact_ratio("total_cost", "leads").alias("cpl"),
        exact_ratio("total_cost", "purchases").alias("cppu"),
        roi_percent("revenue", "total_cost").alias("roi"),
    ]
    totals = ["total_cost", "visitors", "leads", "purchases", "revenue"] if with_totals else []
    return agg.select(*keys, *totals, *ratios)


def unit_economics_by_source(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Cost per visitor (cpu), lead (cpl) and purchase (cppu) and ROI per source,
    over matched campaign-days only.  Ratios of sums, exact to two places, NULL
    for a zero or NULL divisor."""
    return _economics(matched_pairs(mart, ads), ["utm_source"], with_totals=False)


def unit_economics_by_channel(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Unit economics per (source, medium) over matched campaign-days, with totals."""
    return _economics(matched_pairs(mart, ads), ["utm_source", "utm_medium"], with_totals=True)


def unit_economics_by_campaign(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Unit economics per UTM triple over matched campaign-days, with totals."""
    return _economics(matched_pairs(mart, ads), UTM, with_totals=True)


def daily_unit_economics_by_source(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Unit economics per click date and source over matched campaign-days."""
    return _economics(matched_pairs(mart, ads), ["visit_date", "utm_source"], with_totals=True)


def top_campaigns_by_roi(mart: DataFrame, ads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the highest ROI over matched campaign-days.

    NULL revenue counts as 0; campaigns whose cost is NULL or not above 0 are left
    out.  Ordered by roi descending, then UTM ascending NULLs last; ``rank`` is 1..k.
    """
    per = matched_pairs(mart, ads).groupBy(*UTM).agg(
        F.sum("total_cost").alias("total_cost"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    per = per.where(F.col("total_cost") > 0).withColumn("roi", roi_percent("revenue", "total_cost"))
    order = [F.desc_nulls_last("roi"), *[F.asc_nulls_last(c) for c in UTM]]
    top = per.orderBy(*order).limit(k)
    # A window over at most k rows after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", *UTM, "total_cost", "revenue", "roi")


def _mart_vs_all_spend(mart: DataFrame, ads: DataFrame, mart_keys, spend_keys, names) -> DataFrame:
    """Full outer join of mart roll-ups and all-feed spend on period keys.

    NULL keys are values of their own here, so the join is NULL-safe.
    """
    m = mart.groupBy(*[k.alias(n) for k, n in zip(mart_keys, names)]).agg(*_funnel_aggs())
    s = ads.groupBy(*[k.alias(n) for k, n in zip(spend_keys, names)]) \
        .agg(F.sum("daily_spent").alias("total_cost"))
    m = m.select(*[F.col(n).alias(f"_m_{n}") for n in names], *FUNNEL_METRICS)
    s = s.select(*[F.col(n).alias(f"_s_{n}") for n in names], "total_cost")
    cond = None
    for n in names:
        c = F.col(f"_m_{n}").eqNullSafe(F.col(f"_s_{n}"))
        cond = c if cond is None else cond & c
    j = m.join(s, cond, "full_outer")
    # A side is present when its (never NULL) count or sum-source column is set.
    m_present = F.col("visitors_count").isNotNull()
    keys = [F.when(m_present, F.col(f"_m_{n}")).otherwise(F.col(f"_s_{n}")).alias(n) for n in names]
    return j.select(
        *keys,
        F.coalesce("visitors_count", F.lit(0)).cast("long").alias("visitors_count"),
        F.coalesce("leads_count", F.lit(0)).cast("long").alias("leads_count"),
        F.coalesce("purchases_count", F.lit(0)).cast("long").alias("purchases_count"),
        "revenue", "total_cost")


def weekly_campaign_performance(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Attributed traffic and revenue beside all spend per ISO week and campaign.

    Weeks keep their ISO year, so years never merge (2025-12-29 is week 1 of 2026).
    Spend here is all feeds together.  Missing mart side: 0 counts, NULL revenue.
    """
    out = _mart_vs_all_spend(
        mart, ads,
        [iso_year("visit_date"), iso_week("visit_date").cast("int"), F.col("utm_source"),
         F.col("utm_medium"), F.col("utm_campaign")],
        [iso_year("campaign_date"), iso_week("campaign_date").cast("int"), F.col("utm_source"),
         F.col("utm_medium"), F.col("utm_campaign")],
        ["iso_year", "iso_week", *UTM])
    return out.select(F.col("iso_year").cast("int"), F.col("iso_week").cast("int"), *UTM,
                      *FUNNEL_METRICS, "total_cost")


def monthly_source_performance(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Attributed traffic and revenue beside all spend per month ('yyyy-MM') and source, with ROI."""
    out = _mart_vs_all_spend(
        mart, ads,
        [month_text("visit_date"), F.col("utm_source")],
        [month_text("campaign_date"), F.col("utm_source")],
        ["month", "utm_source"])
    return out.select("month", "utm_source", *FUNNEL_METRICS, "total_cost",
                      roi_percent("revenue", "total_cost").alias("roi"))


def _daily_source_series(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Per (utm_source, date) with spend (all feeds) or mart rows: day cost, revenue, leads."""
    spend = ads.groupBy("utm_source", F.col("campaign_date").alias("date")).agg(
        F.sum("daily_spent").alias("_cost"), F.lit(1).alias("_s"))
    clicks = mart.groupBy("utm_source", F.to_date("visit_date").alias("date")).agg(
        F.sum("amount").alias("_revenue"), F.count("lead_id").alias("_leads"))
    s = spend.select(F.col("utm_source").alias("_s_src"), F.col("date").alias("_s_date"), "_cost", "_s")
    c = clicks.select(F.col("utm_source").alias("_c_src"), F.col("date").alias("_c_date"), "_revenue", "_leads")
    j = s.join(c, F.col("_s_src").eqNullSafe(F.col("_c_src")) & (F.col("_s_date") == F.col("_c_date")),
               "full_outer")
    spend_side = F.col("_s").isNotNull()
    return j.select(
        F.when(spend_side, F.col("_s_src")).otherwise(F.col("_c_src")).alias("utm_source"),
        F.when(spend_side, F.col("_s_date")).otherwise(F.col("_c_date")).alias("date"),
        F.coalesce("_cost", F.lit(0)).cast("long").alias("day_cost"),
        F.coalesce("_revenue", F.lit(0)).cast("long").alias("day_revenue"),
        F.coalesce("_leads", F.lit(0)).cast("long").alias("day_leads"))


def cumulative_cost_revenue_by_source(mart: DataFrame, ads: DataFrame) -> DataFrame:
    """Running totals of spend and attributed revenue per source over calendar dates.

    The window runs over one row per (source, date), already aggregated, so each
    source's partition is as long as its number of dates.
    """
    daily = _daily_source_series(mart, ads)
    w = Window.partitionBy("utm_source").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("utm_source", "date", "day_cost", "day_revenue",
                        F.sum("day_cost").over(w).alias("cum_cost"),
                        F.sum("day_revenue").over(w).alias("cum_revenue"))


def rolling_7day_cost_per_lead(mart: DataFrame, ads: DataFrame, days: int = 7) -> DataFrame:
    """Seven-day rolling spend, attributed leads and cost per lead per source.

    The window covers the ``days`` calendar days ending on each date (a range
    frame over the day number, so missing dates are not counted as rows).
    """
    daily = _daily_source_series(mart, ads).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("utm_source").orderBy("_day").rangeBetween(-(days - 1), 0)
    out = daily.select("utm_source", "date",
                       F.sum("day_cost").over(w).alias("cost_7d"),
                       F.sum("day_leads").over(w).alias("leads_7d"))
    return out.withColumn("cpl_7d", exact_ratio("cost_7d", "leads_7d"))


def revenue_by_lead_date(mart: DataFrame, purchase_status: int = PURCHASE_STATUS) -> DataFrame:
    """Mart leads, purchases and revenue by lead creation date instead of click date."""
    return mart.where(F.col("lead_id").isNotNull()) \
        .groupBy(F.to_date("created_at").alias("lead_date"), *UTM) \
        .agg(F.count(F.lit(1)).alias("leads_count"),
             F.count_if(F.coalesce(is_purchase("status_id", purchase_status), F.lit(False))).alias("purchases_count"),
             F.sum("amount").alias("revenue"))


__all__ = [
    "campaign_daily_funnel", "campaign_daily_performance", "top_campaign_performance",
    "matched_pairs", "unit_economics_by_source", "unit_economics_by_channel",
    "unit_economics_by_campaign", "daily_unit_economics_by_source", "top_campaigns_by_roi",
    "weekly_campaign_performance", "monthly_source_performance",
    "cumulative_cost_revenue_by_source", "rolling_7day_cost_per_lead", "revenue_by_lead_date",
    "SPEND_KEY",
]


def cost_per_lead_by_learning_format(mart: DataFrame, ads: DataFrame, leads_full: DataFrame) -> DataFrame:
    """Leads, purchases, revenue and cost per lead of each learning format.

    Only visitors whose click falls on a day with spend for the same campaign count.  A campaign costs what was
    spent on those days in both feeds, and its leads share that equally; campaigns without leads drop out.
    """
    spent = ads.groupBy(*SPEND_KEY).agg(F.sum("daily_spent").alias("cost")).withColumnRenamed("campaign_date", "click_date")
    days = mart.withColumn("click_date", F.to_date("visit_date")).join(spent, ["click_date", *UTM])
    shares = days.groupBy("click_date", *UTM).agg(F.first("cost").alias("cost"), F.count("lead_id").alias("leads")) \
        .groupBy(*UTM).agg(F.try_divide(F.coalesce(F.sum("cost"), F.lit(0)).cast("double"), F.sum("leads")).alias("share"))
    formats = leads_full.dropDuplicates(["lead_id"]).select("lead_id", "learning_format")
    return days.where("lead_id is not null").join(shares, UTM).join(formats, "lead_id").groupBy("learning_format").agg(
        F.count("*").alias("leads"), F.count_if(is_purchase()).alias("purchases"), F.sum("amount").alias("revenue"),
        F.sum("share").alias("total_cost")).withColumn("cpl", F.col("total_cost") / F.col("leads"))
