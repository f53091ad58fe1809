"""Readers and writers: Parquet tables, CSV files, JSON records and JDBC."""

from adrank.sources.tables import (
    LogTables,
    read_advertiser_ids,
    read_ads_views,
    read_logs,
    read_product_views,
    read_stored_model,
    read_table,
    table_path,
)

__all__ = [
    "LogTables",
    "read_advertiser_ids",
    "read_ads_views",
    "read_logs",
    "read_product_views",
    "read_stored_model",
    "read_table",
    "table_path",
]
