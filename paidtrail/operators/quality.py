"""Data hygiene: deduplication, quality profiles and unattributable leads.

The exports are dirty: tracker double fires repeat visit rows, CRM re-exports
repeat lead rows, spend exports repeat ad-day rows, some leads point at
visitors the log never saw.  These operators measure and remove that, always
comparing text exactly (no trimming or case-folding), NULL equal to NULL where
rows are compared whole.

Profiles first collapse repeated rows with a grouped count (combined map-side),
then aggregate the much smaller distinct set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import is_paid

# The utm_source each platform's own ads carry; anything else in a feed is foreign.
FEED_HOME_SOURCE = {"vk_ads": "vk", "ya_ads": "yandex"}


def visits_without_texts(sessions_full: DataFrame) -> DataFrame:
    """The visit log with 64-bit codes in place of landing pages and contents.

    Enough to tell repeated rows apart, and much less to shuffle than the texts."""
    return sessions_full.withColumns({name: F.xxhash64(name) for name in ("landing_page", "content")})


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows.distinct()`` for wide rows of which few are repeated, without shuffling them all.

    Only a 64-bit code of each row is shuffled, to find the codes that occur twice or more.  They are marked in a
    table of bits, which is broadcast: at most 2^20 words of 64 bits, however many rows there are.  Rows whose bit
    is not set have no equal and stay where they are; the others, a few without an equal among them, are compared whole.
    """
    code = F.xxhash64(*rows.columns)
    word, bit = F.shiftrightunsigned(code, 44), (F.shiftrightunsigned(code, 38) % 64).cast("int")
    repeated = rows.select(code.alias("code"), word.alias("_word"), bit.alias("bit")) \
        .groupBy("code", "_word", "bit").agg(F.count("*").alias("copies")).where("copies > 1")
    marks = repeated.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_marks"))
    marked = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word", "left") \
        .withColumn("_repeated", F.coalesce(F.getbit("_marks", "_bit") == 1, F.lit(False)))
    return marked.where(~F.col("_repeated")).select(rows.columns) \
        .unionAll(marked.where("_repeated").select(rows.columns).distinct())


def sessions_deduplicated(sessions_full: DataFrame) -> DataFrame:
    """One row per distinct visit row over all seven columns."""
    return distinct_rows(sessions_full)


def leads_deduplicated(leads_full: DataFrame) -> DataFrame:
    """One row per lead_id; repeated export rows of a lead are equal in all columns."""
    return leads_full.dropDuplicates(["lead_id"])


def first_visit_per_visitor(sessions: DataFrame, name: str = "first_visit_date") -> DataFrame:
    """Least visit_date of every non-NULL visitor over all visits (organic included)."""
    return sessions.where(F.col("visitor_id").isNotNull()) \
        .groupBy("visitor_id").agg(F.min("visit_date").alias(name))


def sessions_quality_report(sessions_full: DataFrame) -> DataFrame:
    """Daily profile of the visit log: volume, missing ids and mediums, repeats."""
    # One shuffle brings a visitor's day together; repeats and visitors are both counted there.
    visits = visits_without_texts(sessions_full).withColumn("_day", F.to_date("visit_date"))
    distinct_rows = visits.repartition("visitor_id", "_day").groupBy(*visits.columns).agg(F.count(F.lit(1)).alias("_copies"))
    visitor_days = distinct_rows.groupBy("visitor_id", "_day").agg(
        F.sum("_copies").alias("_copies"),
        F.sum(F.when(F.col("medium").isNull(), F.col("_copies"))).alias("_null_medium"),
        F.sum(F.when(is_paid("medium"), F.col("_copies"))).alias("_paid"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("_repeated"))
    return visitor_days.groupBy(F.col("_day").alias("visit_date")).agg(
        F.sum("_copies").alias("row_count"),
        F.count("visitor_id").alias("distinct_visitors"),
        F.coalesce(F.sum(F.when(F.col("visitor_id").isNull(), F.col("_copies"))), F.lit(0)).alias("null_visitor_rows"),
        F.coalesce(F.sum("_null_medium"), F.lit(0)).alias("null_medium_rows"),
        F.coalesce(F.sum("_paid"), F.lit(0)).alias("paid_rows"),
        F.sum("_repeated").alias("repeated_rows"))


def leads_quality_report(leads_full: DataFrame, sessions: DataFrame) -> DataFrame:
    """One-row profile of the lead export: repeats, missing links, orphans, amounts.

    early_leads counts leads created before every visit of a visitor who has
    visits; orphan_leads those whose non-NULL visitor never appears in the log.
    """
    distinct_rows = leads_full.groupBy(*leads_full.columns).agg(F.count(F.lit(1)).alias("_copies"))
    firsts = first_visit_per_visitor(sessions, "_first_visit")
    linked = distinct_rows.join(firsts, "visitor_id", "left")

    def leads_where(cond):
        return F.count_distinct(F.when(cond, F.col("lead_id")))

    return linked.agg(
        F.sum("_copies").alias("row_count"),
        F.count_distinct("lead_id").alias("distinct_leads"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        leads_where(F.col("visitor_id").isNull()).alias("null_visitor_leads"),
        leads_where(F.col("visitor_id").isNotNull() & F.col("_first_visit").isNull()).alias("orphan_leads"),
        leads_where(F.col("created_at") < F.col("_first_visit")).alias("early_leads"),
        leads_where(F.col("amount").isNull()).alias("null_amount_leads"),
        leads_where(F.col("amount") == 0).alias("zero_amount_leads"),
        leads_where(F.col("amount") < 0).alias("negative_amount_leads"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in [
        "row_count", "distinct_leads", "repeated_rows", "null_visitor_leads", "orphan_leads",
        "early_leads", "null_amount_leads", "zero_amount_leads", "negative_amount_leads"]])


def ads_quality_report(ads_full: DataFrame, home_source: dict[str, str] | None = None) -> DataFrame:
    """Per-feed profile of spend: repeats, NULL / zero / negative spend, date range,
    total, and rows tagged with another platform's source."""
    home = home_source or FEED_HOME_SOURCE
    distinct_rows = ads_full.groupBy(*ads_full.columns).agg(F.count(F.lit(1)).alias("_copies"))
    expected = F.create_map(*[x for feed, src in home.items() for x in (F.lit(feed), F.lit(src))])
    foreign = F.coalesce(F.col("utm_source") != F.element_at(expected, F.col("feed")), F.lit(True))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).cast("long")

    return distinct_rows.groupBy("feed").agg(
        F.sum("_copies").alias("row_count"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        rows_where(F.col("daily_spent").isNull()).alias("null_spend_rows"),
        rows_where(F.col("daily_spent") == 0).alias("zero_spend_rows"),
        rows_where(F.col("daily_spent") < 0).alias("negative_spend_rows"),
        F.sum(F.col("daily_spent") * F.col("_copies")).alias("total_spend"),
        F.min("campaign_date").alias("first_date"),
        F.max("campaign_date").alias("last_date"),
        rows_where(foreign).alias("foreign_source_rows"))


def orphan_leads(leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Leads whose visitor_id is NULL or never appears in the visit log (exact text)."""
    known = sessions.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    return leads.dropDuplicates(["lead_id"]) \
        .join(known, "visitor_id", "left_anti") \
        .select("lead_id", "visitor_id", "created_at", "amount", "status_id")


def leads_before_first_visit(leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Leads created before their visitor's first recorded visit (any medium)."""
    firsts = first_visit_per_visitor(sessions)
    return leads.dropDuplicates(["lead_id"]).join(firsts, "visitor_id", "inner") \
        .where(F.col("created_at") < F.col("first_visit_date")) \
        .select("lead_id", "visitor_id", "created_at", "first_visit_date")


def lost_leads(leads: DataFrame, sessions: DataFrame, mart: DataFrame) -> DataFrame:
    """Leads that followed some paid visit of their visitor but are not in the mart.

    lost_reason is 'later_click' when the lead precedes the visitor's mart click
    (a newer click displaced it), else 'other_lead' (another lead won the tie).
    """
    first_paid = sessions.where(is_paid("medium") & F.col("visitor_id").isNotNull()) \
        .groupBy("visitor_id").agg(F.min("visit_date").alias("_first_paid"))
    attached = mart.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.col("visit_date").alias("mart_visit_date"), F.col("lead_id").alias("_attached"))
    candidates = leads.where(F.col("visitor_id").isNotNull()).dropDuplicates(["lead_id"]) \
        .join(first_paid, "visitor_id", "inner") \
        .where(F.col("_first_paid") <= F.col("created_at")) \
        .join(attached, "visitor_id", "inner")
    lost = candidates.where(F.col("_attached").isNull() | (F.col("_attached") != F.col("lead_id")))
    return lost.select(
        "lead_id", "visitor_id", "created_at", "amount", "status_id", "mart_visit_date",
        F.when(F.col("created_at") < F.col("mart_visit_date"), F.lit("later_click"))
         .otherwise(F.lit("other_lead")).alias("lost_reason"))


def leads_by_status(leads: DataFrame) -> DataFrame:
    """Distinct leads and their deal value per CRM status and exact closing reason."""
    return leads.dropDuplicates(["lead_id"]).groupBy("status_id", "closing_reason").agg(
        F.count(F.lit(1)).alias("leads_count"), F.sum("amount").alias("total_amount"))
