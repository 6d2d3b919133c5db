"""Traffic and lead volume reports: distinct visitors and leads per calendar bucket.

"By day" means day of month ('01'..'31'): 1 December and 1 January share a
bucket.  Week numbers are ISO weeks without the year.  Every visit row counts
(organic, NULL medium and repeated rows included); NULL visitor ids are not
counted, so a bucket with only NULL ids shows 0.

Distinct counts are exact.  Spark plans a single ``count_distinct`` as a
two-level aggregate over (bucket, visitor_id): duplicates collapse map-side, so
a crawler cookie on every day contributes one row per map task and bucket.
The ``approx_*`` variants use HyperLogLog++ for dashboards over very large logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import day_of_month_text, iso_week, iso_weekday, weekday_label
from paidtrail.functions.predicates import AD_PLATFORM_SOURCES

# Relative standard deviation of the HyperLogLog++ sketches: 1 % keeps every
# estimate well inside a 5-10 % error budget.
APPROX_RSD = 0.01


def distinct_visitors(sessions: DataFrame, *keys, name: str = "count_visitors") -> DataFrame:
    """Distinct non-NULL visitor_id per group of ``keys`` (columns or named expressions)."""
    return sessions.groupBy(*keys).agg(F.count_distinct("visitor_id").alias(name))


def visitors_by_weekday(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per weekday, Monday first (the order is part of the result)."""
    return distinct_visitors(sessions, weekday_label("visit_date").alias("day_of_week"),
                             iso_weekday("visit_date").alias("_iso_dow")) \
        .orderBy("_iso_dow").select("day_of_week", "count_visitors")


def visitors_by_day(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per day of month, in day order."""
    return distinct_visitors(sessions, day_of_month_text("visit_date").alias("visit_day")) \
        .orderBy("visit_day")


def visitors_by_medium(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per exact medium value; NULL medium is its own row."""
    return distinct_visitors(sessions, "medium")


def visitors_by_medium_day(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per medium and day of month."""
    return distinct_visitors(sessions, "medium", day_of_month_text("visit_date").alias("visit_day"))


def visitors_by_source_medium_day(sessions: DataFrame, sources=AD_PLATFORM_SOURCES) -> DataFrame:
    """Distinct visitors per source, medium and day of month, for the listed sources
    (exact text: 'VK' or 'yandex ' do not qualify)."""
    return distinct_visitors(sessions.where(F.col("source").isin(*sources)),
                             "source", "medium", day_of_month_text("visit_date").alias("visit_day"))


def visitors_by_medium_weekday(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per medium and weekday, ordered Monday first."""
    return distinct_visitors(sessions, "medium", weekday_label("visit_date").alias("day_of_week"),
                             iso_weekday("visit_date").alias("_iso_dow")) \
        .orderBy("_iso_dow").select("medium", "day_of_week", "count_visitors")


def visitors_by_medium_week(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per medium and ISO week number (years merge)."""
    return distinct_visitors(sessions, "medium", iso_week("visit_date").alias("number_of_week"))


def leads_by_weekday(leads: DataFrame) -> DataFrame:
    """Distinct leads per weekday of creation, Monday first."""
    return leads.groupBy(weekday_label("created_at").alias("day_of_week"),
                         iso_weekday("created_at").alias("_iso_dow")) \
        .agg(F.count_distinct("lead_id").alias("leads_count")) \
        .orderBy("_iso_dow").select("day_of_week", "leads_count")


def leads_by_day(leads: DataFrame) -> DataFrame:
    """Distinct leads per day of month of creation."""
    return leads.groupBy(day_of_month_text("created_at").alias("created_date")) \
        .agg(F.count_distinct("lead_id").alias("leads_count"))


def visitors_and_leads_by_day(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct visitors and distinct leads per day of month, side by side.

    Days with leads but no visits are absent; a day without leads shows NULL.
    """
    visitors = visitors_by_day(sessions)
    lead_days = leads.groupBy(day_of_month_text("created_at").alias("visit_day")) \
        .agg(F.count_distinct("lead_id").alias("leads_count"))
    return visitors.join(lead_days, "visit_day", "left") \
        .orderBy("visit_day").select("visit_day", "count_visitors", "leads_count")


def visitors_by_date(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per calendar date of visit."""
    return distinct_visitors(sessions, F.to_date("visit_date").alias("visit_date"))


def approx_visitors_by_day(sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct visitors per day of month (HyperLogLog++), in day order."""
    return sessions.groupBy(day_of_month_text("visit_date").alias("visit_day")) \
        .agg(F.approx_count_distinct("visitor_id", rsd).alias("count_visitors")) \
        .orderBy("visit_day")


def approx_visitors_by_medium_week(sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct visitors per medium and ISO week number."""
    return sessions.groupBy("medium", iso_week("visit_date").alias("number_of_week")) \
        .agg(F.approx_count_distinct("visitor_id", rsd).alias("count_visitors"))


def channel_overlap_visitors(sessions: DataFrame) -> DataFrame:
    """Visitors reached through both of two sources, for every pair of sources.

    Pairs are never formed per visitor.  Each visitor is reduced to the sorted set
    of its sources (bounded by the number of distinct sources), visitors are
    counted per distinct set, and only then are the sets expanded into pairs, so
    the pair expansion runs over a table of distinct source sets.
    """
    per_visitor = sessions.where(F.col("visitor_id").isNotNull() & F.col("source").isNotNull()) \
        .groupBy("visitor_id").agg(F.array_sort(F.collect_set("source")).alias("_sources"))
    per_set = per_visitor.where(F.size("_sources") > 1) \
        .groupBy("_sources").agg(F.count(F.lit(1)).alias("_visitors"))
    a = per_set.select("_sources", "_visitors", F.posexplode("_sources").alias("_i", "source_a"))
    pairs = a.select("_visitors", "source_a", "_i",
                     F.explode(F.slice("_sources", F.col("_i") + 2, F.size("_sources"))).alias("source_b"))
    return pairs.groupBy("source_a", "source_b").agg(F.sum("_visitors").cast("long").alias("shared_visitors"))


def landing_page_performance(sessions_full: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors and later leads per landing page (exact URL text, NULL its own page).

    count_visitors: distinct visitors with a visit to the page; paid_visitors: those
    with a paid visit there; visitors_with_lead: those with a lead created at or
    after some visit to the page; leads_after: distinct leads created at or after a
    visit of the same visitor to the page.  A lead can count for several pages.

    Plan: codes of 96 bits stand for the pages, whose texts are much longer than the rest of a visit, until the
    last join.  Visits collapse to one row per (page, visitor) holding the first visit time (combined map-side).
    Leads are counted against the pages of visitors that have some, without pairing the two: page rows and lead
    rows of a visitor are scanned newest first (a lead before a page at the same instant), and the running
    number of leads at a page row is the number created at or after that page's first visit.  The scan runs
    through :func:`ordered_scan`, so a visitor with a large share of all visits or leads is spread over many tasks.
    """
    from paidtrail.functions import descending_time_key, is_paid
    from paidtrail.operators.attribution import visits_with_leads
    from paidtrail.operators.sequence import ordered_scan

    page = ["_page", "_page_check"]
    coded = sessions_full.withColumns({"_page": F.xxhash64("landing_page"), "_page_check": F.hash("landing_page")})
    visitors = coded.where(F.col("visitor_id").isNotNull()).groupBy(*page, "visitor_id") \
        .agg(F.min("visit_date").alias("_at"), F.max(is_paid("medium")).alias("_paid"))
    counts = visitors.groupBy(*page).agg(
        F.count("*").alias("count_visitors"), F.count_if("_paid").alias("paid_visitors"))

    known_leads = leads.where(F.col("visitor_id").isNotNull())
    lead_rows = known_leads.select("visitor_id", "lead_id", F.col("created_at").alias("_at")).distinct().drop("lead_id")
    events = visits_with_leads(visitors, known_leads).drop("_paid").withColumn("_kind", F.lit(1)) \
        .unionByName(lead_rows.withColumn("_kind", F.lit(0)), allowMissingColumns=True) \
        .withColumn("_newest_first", descending_time_key("_at"))
    scanned = ordered_scan(events, ["visitor_id"], ["_newest_first", "_kind"],
                           sums={"_leads_since": (F.col("_kind") == 0).cast("long")})
    followed = scanned.where("_kind = 1 and _leads_since > 0").groupBy(*page).agg(
        F.count("*").alias("visitors_with_lead"), F.sum("_leads_since").alias("leads_after"))

    # A page seen only without a visitor cookie still has its row.
    texts = coded.select(*page, "landing_page").distinct()
    return texts.join(counts, page, "left").join(followed, page, "left").select("landing_page", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("count_visitors", "paid_visitors", "visitors_with_lead", "leads_after")])


def visitor_cohort_conversion(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Weekly cohorts of new visitors and the share who become leads within 7 and 30 days.

    A visitor's first visit is its least visit_date (all mediums); its cohort is
    the Monday of that ISO week.  leads_7d / leads_30d count cohort visitors with a
    lead created at or after the first visit and less than 7 x 24 h / 30 x 24 h
    after it; rate_7d / rate_30d are 100 * leads / visitors, exact to two places.
    """
    from paidtrail.functions import percent, week_monday

    firsts = sessions.where(F.col("visitor_id").isNotNull()) \
        .groupBy("visitor_id").agg(F.min("visit_date").alias("_first"))
    lead_times = leads.where(F.col("visitor_id").isNotNull()).select("visitor_id", "created_at")
    from paidtrail.functions.calendar import duration, elapsed

    lag = elapsed("_first", "created_at")
    day_us = 24 * 3600 * 1_000_000
    flags = firsts.join(lead_times, "visitor_id", "left").groupBy("visitor_id", "_first").agg(
        F.max((lag >= duration(0)) & (lag < duration(7 * day_us))).alias("_in7"),
        F.max((lag >= duration(0)) & (lag < duration(30 * day_us))).alias("_in30"))
    cohorts = flags.groupBy(week_monday("_first").alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.coalesce("_in7", F.lit(False))).alias("leads_7d"),
        F.count_if(F.coalesce("_in30", F.lit(False))).alias("leads_30d"))
    return cohorts.select("cohort_week", "visitors", "leads_7d", "leads_30d",
                          percent("leads_7d", "visitors").alias("rate_7d"),
                          percent("leads_30d", "visitors").alias("rate_30d"))


def tag_key(c) -> Column:
    """A UTM tag folded for comparison: surrounding spaces removed, lower case."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def normalised_source_traffic(sessions: DataFrame) -> DataFrame:
    """Traffic per source and campaign after folding the tags ('VK', 'yandex ',
    'Python-Start' join 'vk', 'yandex', 'python-start').

    One row per (source_key, campaign_key), NULL campaign its own key.
    source_variants / campaign_variants count the distinct exact spellings folded
    into the key (a value above 1 is attribution the exact-text reports split off);
    visits counts rows, count_visitors distinct non-NULL visitors, paid_visits rows
    with a paid medium.
    """
    from paidtrail.functions import is_paid

    keyed = sessions.select(tag_key("source").alias("source_key"), tag_key("campaign").alias("campaign_key"),
                            "source", "campaign", "visitor_id", "medium")
    return keyed.groupBy("source_key", "campaign_key").agg(
        F.count_distinct("source").alias("source_variants"),
        F.count_distinct("campaign").alias("campaign_variants"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitor_id").alias("count_visitors"),
        F.count_if(is_paid("medium")).alias("paid_visits"))
