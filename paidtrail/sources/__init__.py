"""Schemas, validated readers and sinks for the marketing tables."""

from paidtrail.sources.readers import (
    SchemaMismatch,
    conform,
    marketing_tables,
    scan_ad_feed,
    scan_ads,
    scan_leads,
    scan_sessions,
    table_path,
)
from paidtrail.sources.sinks import CSV_OPTIONS, export_csv, read_csv_export, write_table

__all__ = [
    "CSV_OPTIONS", "SchemaMismatch", "conform", "export_csv", "marketing_tables",
    "read_csv_export", "scan_ad_feed", "scan_ads", "scan_leads", "scan_sessions",
    "table_path", "write_table",
]
