"""Declared schemas of the four marketing inputs.

``*_CORE`` lists the columns the attribution work needs; ``*_FULL`` the whole
stored record, used by deduplication, quality and landing-page reports.
Every column is nullable: the exports are dirty and NULLs must stay NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SESSIONS_CORE = _struct(
    "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string")
SESSIONS_FULL = _struct(
    "visitor_id string, visit_date timestamp_ntz, landing_page string, source string, "
    "medium string, campaign string, content string")

LEADS_CORE = _struct(
    "visitor_id string, lead_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id int")
LEADS_FULL = _struct(
    "lead_id string, visitor_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id int, learning_format string")

ADS_CORE = _struct(
    "campaign_date date, utm_source string, utm_medium string, utm_campaign string, daily_spent bigint")
ADS_FULL = _struct(
    "ad_id bigint, campaign_id bigint, campaign_name string, utm_source string, utm_medium string, "
    "utm_campaign string, utm_content string, campaign_date date, daily_spent bigint")

# Attribution mart (last or first paid click): one row per visitor.
MART = _struct(
    "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, "
    "utm_campaign string, lead_id string, created_at timestamp_ntz, amount bigint, "
    "closing_reason string, status_id int")

# The spend feeds by table name; the name is recorded in the ``feed`` column.
AD_FEEDS = ("vk_ads", "ya_ads")

UTM = ("utm_source", "utm_medium", "utm_campaign")
