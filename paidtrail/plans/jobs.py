"""End-to-end jobs: read the marketing tables from a folder and run one report.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``sessions.parquet``, ``leads.parquet``, ``vk_ads.parquet`` and
``ya_ads.parquet``, and returns the report as a DataFrame.  Jobs that publish a
table or a CSV export write it below :func:`paidtrail.session.output_dir`, in a
folder named after the job, with ``overwrite`` semantics: a rerun after a stop
replaces its outputs instead of appending to them.

A job that both publishes and returns rows returns the stored copy read back,
so the returned rows are exactly what was published and the plan that built
them is not run twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.operators import (
    alerts,
    attribution,
    audiences,
    campaigns,
    confidence,
    forecast,
    funnel,
    history,
    intake,
    invalid_clicks,
    journeys,
    paths,
    quality,
    reach,
    revenue,
    search_phrases,
    spend,
    traffic,
)
from paidtrail.session import output_dir
from paidtrail.sources import readers, schemas, sinks


def _sessions(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    return readers.scan_sessions(spark, readers.table_path(tables_dir, "sessions"), full)


def _leads(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    return readers.scan_leads(spark, readers.table_path(tables_dir, "leads"), full)


def _ads(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    feeds = {feed: readers.table_path(tables_dir, feed) for feed in schemas.AD_FEEDS}
    return readers.scan_ads(spark, feeds, full)


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.last_paid_click(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Output folder of ``job`` for the inputs in ``tables_dir``.

    Keyed by the input folder so that runs over different inputs never replace
    each other's outputs, and by job so that one job never replaces another's.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(files.makeQualified(folder).toString().encode("utf-8")).hexdigest()[:12]
    return os.path.join(output_dir(spark), tag, job)


# --- scans -------------------------------------------------------------------

def scan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sessions(spark, tables_dir)


def scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _leads(spark, tables_dir)


def scan_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ads(spark, tables_dir)


# --- attribution marts --------------------------------------------------------

def ranked_paid_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.ranked_paid_clicks(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart and publish it as the ``last_paid_click`` table."""
    path = os.path.join(job_dir(spark, tables_dir, "last_paid_click"), "last_paid_click")
    return sinks.write_table(_mart(spark, tables_dir), path)


def top_last_paid_clicks(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` attributed visitors with the largest amount, exported as CSV."""
    top = attribution.top_last_paid_clicks(_mart(spark, tables_dir), n)
    folder = job_dir(spark, tables_dir, "top_last_paid_clicks")
    return sinks.export_ordered_csv(top, os.path.join(folder, "top_last_paid_clicks.csv"))


def first_paid_click_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.first_paid_click_mart(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def lead_level_last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.lead_level_last_paid_click(_sessions(spark, tables_dir), _leads(spark, tables_dir))


# --- campaign performance ------------------------------------------------------

def campaign_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_daily_funnel(_mart(spark, tables_dir))


def campaign_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.campaign_daily_spend(_ads(spark, tables_dir))


def campaign_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the full campaign-day table and publish it."""
    table = campaigns.campaign_daily_performance(_mart(spark, tables_dir), _ads(spark, tables_dir))
    path = os.path.join(job_dir(spark, tables_dir, "campaign_daily_performance"), "campaign_daily_performance")
    return sinks.write_table(table, path)


def top_campaign_performance(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` best campaign-days by attributed revenue, exported as CSV."""
    top = campaigns.top_campaign_performance(_mart(spark, tables_dir), _ads(spark, tables_dir), n)
    folder = job_dir(spark, tables_dir, "top_campaign_performance")
    return sinks.export_ordered_csv(top, os.path.join(folder, "top_campaign_performance.csv"))


def unit_economics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.unit_economics_by_source(_mart(spark, tables_dir), _ads(spark, tables_dir))


def unit_economics_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.unit_economics_by_channel(_mart(spark, tables_dir), _ads(spark, tables_dir))


def unit_economics_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.unit_economics_by_campaign(_mart(spark, tables_dir), _ads(spark, tables_dir))


def daily_unit_economics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.daily_unit_economics_by_source(_mart(spark, tables_dir), _ads(spark, tables_dir))


def top_campaigns_by_roi(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return campaigns.top_campaigns_by_roi(_mart(spark, tables_dir), _ads(spark, tables_dir), k)


def weekly_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.weekly_campaign_performance(_mart(spark, tables_dir), _ads(spark, tables_dir))


def monthly_source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.monthly_source_performance(_mart(spark, tables_dir), _ads(spark, tables_dir))


def cumulative_cost_revenue_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.cumulative_cost_revenue_by_source(_mart(spark, tables_dir), _ads(spark, tables_dir))


def rolling_7day_cost_per_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.rolling_7day_cost_per_lead(_mart(spark, tables_dir), _ads(spark, tables_dir))


def revenue_by_lead_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.revenue_by_lead_date(_mart(spark, tables_dir))


# --- traffic and leads ---------------------------------------------------------

def visitors_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_weekday(_sessions(spark, tables_dir))


def visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_day(_sessions(spark, tables_dir))


def visitors_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_medium(_sessions(spark, tables_dir))


def visitors_by_medium_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_medium_day(_sessions(spark, tables_dir))


def visitors_by_source_medium_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_source_medium_day(_sessions(spark, tables_dir))


def visitors_by_medium_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_medium_weekday(_sessions(spark, tables_dir))


def visitors_by_medium_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_medium_week(_sessions(spark, tables_dir))


def leads_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.leads_by_weekday(_leads(spark, tables_dir))


def leads_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.leads_by_day(_leads(spark, tables_dir))


def visitors_and_leads_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_and_leads_by_day(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def approx_visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_visitors_by_day(_sessions(spark, tables_dir))


def approx_visitors_by_medium_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_visitors_by_medium_week(_sessions(spark, tables_dir))


def channel_overlap_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.channel_overlap_visitors(_sessions(spark, tables_dir))


# --- funnel and time to lead -----------------------------------------------------

def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_counts(_mart(spark, tables_dir))


def funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_rates(_mart(spark, tables_dir))


def approx_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.approx_funnel_counts(_mart(spark, tables_dir))


def days_to_lead_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.days_to_lead_percentile(_mart(spark, tables_dir))


def approx_days_to_lead_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.approx_days_to_lead_percentile(_mart(spark, tables_dir))


def days_to_lead_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.days_to_lead_histogram(_mart(spark, tables_dir))


def days_to_lead_percentiles_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.days_to_lead_percentiles_by_campaign(_mart(spark, tables_dir))


# --- spend -----------------------------------------------------------------------

def spend_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_channel_day(_ads(spark, tables_dir))


def spend_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_source_day(_ads(spark, tables_dir))


def spend_by_channel_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_channel_weekday(_ads(spark, tables_dir))


def feed_overlap_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.feed_overlap_keys(_ads(spark, tables_dir))


def unmatched_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.unmatched_spend(_ads(spark, tables_dir), _mart(spark, tables_dir))


# --- any-touch revenue -------------------------------------------------------------

def any_touch_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.any_touch_revenue(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def cost_revenue_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.cost_revenue_by_source(_sessions(spark, tables_dir), _leads(spark, tables_dir),
                                          _ads(spark, tables_dir))


def cost_revenue_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.cost_revenue_by_channel_day(_sessions(spark, tables_dir), _leads(spark, tables_dir),
                                               _ads(spark, tables_dir))


# --- data quality ------------------------------------------------------------------

def sessions_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = quality.sessions_deduplicated(_sessions(spark, tables_dir, full=True))
    path = os.path.join(job_dir(spark, tables_dir, "sessions_deduplicated"), "sessions")
    return sinks.write_table(table, path)


def leads_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = quality.leads_deduplicated(_leads(spark, tables_dir, full=True))
    path = os.path.join(job_dir(spark, tables_dir, "leads_deduplicated"), "leads")
    return sinks.write_table(table, path)


def sessions_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sessions_quality_report(_sessions(spark, tables_dir, full=True))


def leads_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.leads_quality_report(_leads(spark, tables_dir, full=True), _sessions(spark, tables_dir))


def ads_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ads_quality_report(_ads(spark, tables_dir, full=True))


def orphan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_leads(_leads(spark, tables_dir), _sessions(spark, tables_dir))


def leads_before_first_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.leads_before_first_visit(_leads(spark, tables_dir), _sessions(spark, tables_dir))


def lost_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions, leads = _sessions(spark, tables_dir), _leads(spark, tables_dir)
    return quality.lost_leads(leads, sessions, attribution.last_paid_click(sessions, leads))


def leads_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.leads_by_status(_leads(spark, tables_dir))


# --- scheduled runs ------------------------------------------------------------------

# The nineteen dashboard reports, each published as its own table.
DASHBOARD_REPORTS = (
    "visitors_by_weekday", "visitors_by_day", "visitors_by_medium", "visitors_by_medium_day",
    "visitors_by_source_medium_day", "visitors_by_medium_weekday", "visitors_by_medium_week",
    "leads_by_weekday", "leads_by_day", "visitors_and_leads_by_day", "funnel_counts", "funnel_rates",
    "spend_by_channel_day", "spend_by_source_day", "spend_by_channel_weekday",
    "unit_economics_by_source", "cost_revenue_by_source", "cost_revenue_by_channel_day",
    "days_to_lead_percentile",
)


def _dashboard_tables(sessions: DataFrame, leads: DataFrame, ads: DataFrame, mart: DataFrame) -> dict[str, DataFrame]:
    """The reports; ``sessions`` are the rows of :func:`daily_visitor_channels`."""
    return {
        "visitors_by_weekday": traffic.visitors_by_weekday(sessions),
        "visitors_by_day": traffic.visitors_by_day(sessions),
        "visitors_by_medium": traffic.visitors_by_medium(sessions),
        "visitors_by_medium_day": traffic.visitors_by_medium_day(sessions),
        "visitors_by_source_medium_day": traffic.visitors_by_source_medium_day(sessions),
        "visitors_by_medium_weekday": traffic.visitors_by_medium_weekday(sessions),
        "visitors_by_medium_week": traffic.visitors_by_medium_week(sessions),
        "leads_by_weekday": traffic.leads_by_weekday(leads),
        "leads_by_day": traffic.leads_by_day(leads),
        "visitors_and_leads_by_day": traffic.visitors_and_leads_by_day(sessions, leads),
        "funnel_counts": funnel.funnel_counts(mart),
        "funnel_rates": funnel.funnel_rates(mart),
        "spend_by_channel_day": spend.spend_by_channel_day(ads),
        "spend_by_source_day": spend.spend_by_source_day(ads),
        "spend_by_channel_weekday": spend.spend_by_channel_weekday(ads),
        "unit_economics_by_source": campaigns.unit_economics_by_source(mart, ads),
        "cost_revenue_by_source": revenue.cost_revenue_by_source(sessions, leads, ads, visits="visits"),
        "cost_revenue_by_channel_day": revenue.cost_revenue_by_channel_day(sessions, leads, ads, visits="visits"),
        "days_to_lead_percentile": funnel.days_to_lead_percentile(mart),
    }


def daily_visitor_channels(sessions: DataFrame) -> DataFrame:
    """Distinct (visitor_id, calendar date, source, medium) rows of the visit log, with their number of visits.

    Every traffic report buckets visits by a function of the calendar date
    (weekday, day of month, ISO week), so distinct visitors per bucket computed
    from these rows equal those computed from the full log.  The reduction is
    combined map-side: a crawler cookie shrinks to one row per day and channel.
    """
    return sessions.groupBy("visitor_id", F.to_date("visit_date").alias("visit_date"), "source", "medium") \
        .agg(F.count("*").alias("visits"))


def publish_dashboard(sessions: DataFrame, leads: DataFrame, ads: DataFrame, mart: DataFrame,
                      folder: str) -> dict[str, str]:
    """Write every dashboard report as its own Parquet table under ``folder``.

    ``mart`` should be a stored table (read back), so the reports built on it
    share one computation of the attribution.  The reports on visits read one kept
    reduction of the visit log (:func:`daily_visitor_channels`) instead of scanning
    the log once each.  It is kept by visitor, so that none of them has to shuffle
    it again to tell visitors apart or to join their leads.  The reports are
    independent jobs and are written a few at a time.  Returns report name -> path.
    """
    daily = daily_visitor_channels(sessions).repartition("visitor_id").persist()
    daily.count()  # Its partitioning is known to the reports' plans once it is there.
    try:
        return sinks.write_tables(_dashboard_tables(daily, leads, ads, mart), folder)
    finally:
        daily.unpersist()


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the nineteen dashboard reports and publish each as a table.

    Returns a listing of the published tables (report name, path, row count),
    read from the stored tables.
    """
    folder = job_dir(spark, tables_dir, "dashboard_refresh")
    sessions, leads, ads = _sessions(spark, tables_dir), _leads(spark, tables_dir), _ads(spark, tables_dir)
    mart = sinks.write_table(attribution.last_paid_click(sessions, leads), os.path.join(folder, "_mart"))
    paths = publish_dashboard(sessions, leads, ads, mart, os.path.join(folder, "reports"))
    return sinks.table_listing(spark, paths)


def nightly_marketing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly end-to-end run over the four inputs.

    Steps: read the inputs with their declared schemas; rebuild and publish the
    attribution mart; export the top attributed visitors and the top campaign-days
    as CSV; publish the full campaign-day table and every dashboard report.  All
    outputs are written in overwrite mode, so a rerun after a stop replaces them.
    Every step after the mart reads the stored mart.  Returns the stored
    campaign-day performance table.
    """
    folder = job_dir(spark, tables_dir, "nightly_marketing_report")
    sessions, leads, ads = _sessions(spark, tables_dir), _leads(spark, tables_dir), _ads(spark, tables_dir)
    mart = sinks.write_table(attribution.last_paid_click(sessions, leads), os.path.join(folder, "last_paid_click"))
    sinks.export_ordered_csv(attribution.top_last_paid_clicks(mart),
                             os.path.join(folder, "exports", "top_last_paid_clicks.csv"))
    performance = sinks.write_table(campaigns.campaign_daily_performance(mart, ads),
                                    os.path.join(folder, "campaign_daily_performance"))
    sinks.export_ordered_csv(campaigns.top_campaign_performance(mart, ads),
                             os.path.join(folder, "exports", "top_campaign_performance.csv"))
    publish_dashboard(sessions, leads, ads, mart, os.path.join(folder, "dashboard"))
    return performance


# --- paths, cohorts and history --------------------------------------------------------

def visit_sessionization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.visit_sessionization(_sessions(spark, tables_dir))


def paid_touches_before_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.paid_touches_before_lead(_sessions(spark, tables_dir, full=True), _leads(spark, tables_dir))


def linear_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.linear_touch_attribution(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def markov_chain_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.markov_chain_attribution(_sessions(spark, tables_dir, full=True), _leads(spark, tables_dir))


def landing_page_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.landing_page_performance(_sessions(spark, tables_dir, full=True), _leads(spark, tables_dir))


def visitor_cohort_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitor_cohort_conversion(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def attributed_revenue_as_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.attributed_revenue_as_of_day(_sessions(spark, tables_dir), _leads(spark, tables_dir))


# --- incremental and streaming ----------------------------------------------------------

def attribution_mart_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver visits and leads month by month (by their own timestamps) and merge
    each month into the stored mart; the result equals a full rebuild."""
    from pyspark.sql import functions as F

    from paidtrail.streaming import jobs as stream_jobs

    root = os.path.join(job_dir(spark, tables_dir, "attribution_mart_incremental_refresh"), "store")
    return stream_jobs.attribution_mart_incremental_refresh(
        spark, _sessions(spark, tables_dir), _leads(spark, tables_dir),
        F.date_format("visit_date", "yyyy-MM"), F.date_format("created_at", "yyyy-MM"), root)


def streaming_last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paidtrail.streaming import jobs as stream_jobs

    return stream_jobs.streaming_last_paid_click(
        spark, readers.table_path(tables_dir, "sessions"), readers.table_path(tables_dir, "leads"),
        job_dir(spark, tables_dir, "streaming_last_paid_click"))


def streaming_campaign_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paidtrail.streaming import jobs as stream_jobs

    return stream_jobs.streaming_campaign_daily_funnel(
        spark, readers.table_path(tables_dir, "sessions"), readers.table_path(tables_dir, "leads"),
        job_dir(spark, tables_dir, "streaming_campaign_daily_funnel"))


def streaming_visitors_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paidtrail.streaming import jobs as stream_jobs

    return stream_jobs.streaming_visitors_by_date(
        spark, readers.table_path(tables_dir, "sessions"),
        os.path.join(job_dir(spark, tables_dir, "streaming_visitors_by_date"), "merged"))


def streaming_campaign_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paidtrail.streaming import jobs as stream_jobs

    return stream_jobs.streaming_campaign_daily_spend(
        spark, stream_jobs.feed_paths(tables_dir),
        os.path.join(job_dir(spark, tables_dir, "streaming_campaign_daily_spend"), "merged"))


def spend_feed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert both spend exports into the stored spend table keyed on feed, ad and date."""
    from paidtrail.streaming import jobs as stream_jobs

    feeds = {feed: readers.scan_ad_feed(spark, readers.table_path(tables_dir, feed), feed, full=True).drop("feed")
             for feed in schemas.AD_FEEDS}
    return stream_jobs.spend_feed_merge(spark, feeds, os.path.join(job_dir(spark, tables_dir, "spend_feed_merge"),
                                                                   "store"))


def visitors_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.visitors_by_date(_sessions(spark, tables_dir))


def purchase_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the purchase scorer on closed leads and score the open ones."""
    from paidtrail.operators import propensity

    features = propensity.lead_features(_sessions(spark, tables_dir, full=True), _leads(spark, tables_dir, full=True))
    path = os.path.join(job_dir(spark, tables_dir, "purchase_propensity_model"), "features")
    stored = sinks.write_table(features, path)
    model = propensity.train_propensity(stored)
    return propensity.score(model, stored.where("label is null"))


def normalised_source_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.normalised_source_traffic(_sessions(spark, tables_dir))


# --- inputs, journeys and budgets ---------------------------------------------

def attribution_ready_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store clean and quarantined rows of all four exports by day, and account for every row."""
    tables = {
        "sessions": _sessions(spark, tables_dir, full=True),
        "leads": _leads(spark, tables_dir, full=True),
        **{feed: readers.scan_ad_feed(spark, readers.table_path(tables_dir, feed), feed, full=True).drop("feed")
           for feed in schemas.AD_FEEDS},
    }
    return intake.prepare_inputs(tables, job_dir(spark, tables_dir, "attribution_ready_inputs"))


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.conversion_paths(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.attribution_model_comparison(_sessions(spark, tables_dir), _leads(spark, tables_dir))


def visitor_journey_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.visitor_journey_lengths(_sessions(spark, tables_dir, full=True), _leads(spark, tables_dir))


def invalid_click_costs(spark: SparkSession, tables_dir: str, daily_limit: int = 20) -> DataFrame:
    """Publish visitors with too many clicks a day, and report what their clicks cost each campaign."""
    folder = job_dir(spark, tables_dir, "invalid_click_costs")
    clicks = sinks.write_table(invalid_clicks.visitor_daily_clicks(_sessions(spark, tables_dir, full=True)),
                               os.path.join(folder, "visitor_daily_clicks"))
    sinks.write_table(invalid_clicks.excessive_visitors(clicks, daily_limit), os.path.join(folder, "invalid_visitors"))
    return invalid_clicks.invalid_click_costs(clicks, _ads(spark, tables_dir), daily_limit)


def campaign_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.campaign_revenue_forecast(_sessions(spark, tables_dir), _leads(spark, tables_dir), _ads(spark, tables_dir))


def spend_by_ad_creative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_ad_creative(_ads(spark, tables_dir, full=True))


def cost_per_lead_by_learning_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.cost_per_lead_by_learning_format(
        _mart(spark, tables_dir), _ads(spark, tables_dir), _leads(spark, tables_dir, full=True))


# --- reach, audiences and alerts ------------------------------------------------

def visitors_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch of each source's visitors per day, and answer every period from these."""
    sketches = sinks.write_table(reach.daily_visitor_sketches(_sessions(spark, tables_dir)).hint("rebalance", "day"),
                                 os.path.join(job_dir(spark, tables_dir, "visitors_any_period"), "daily_visitors"), ["day"])
    return reach.visitors_any_period(sketches)


def spend_and_traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach.spend_and_traffic_cube(_sessions(spark, tables_dir, full=True), _ads(spark, tables_dir))


def ad_audience_export(spark: SparkSession, tables_dir: str, recent_days: int = 30) -> DataFrame:
    """Publish the audience of every visitor, and a list of visitor ids for each audience."""
    folder = job_dir(spark, tables_dir, "ad_audience_export")
    visitors = sinks.write_table(audiences.ad_audiences(_sessions(spark, tables_dir), _leads(spark, tables_dir), recent_days),
                                 os.path.join(folder, "visitors"))
    audiences.export_lists(visitors, os.path.join(folder, "lists"))
    return visitors


def search_phrase_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_phrases.search_phrase_performance(_sessions(spark, tables_dir, full=True), _leads(spark, tables_dir))


def campaign_anomaly_alerts(spark: SparkSession, tables_dir: str, limit: float = 4) -> DataFrame:
    return alerts.campaign_anomaly_alerts(_sessions(spark, tables_dir, full=True), _ads(spark, tables_dir, full=True), limit)


def campaign_roi_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confidence.campaign_roi_confidence(_mart(spark, tables_dir), _ads(spark, tables_dir))
