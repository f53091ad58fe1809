"""Which log rows the rankings use.

A ranking uses a row when its advertiser and product are non-null (and, for
ad events, its type), and its date is valid year-month-day text. The parsed
date replaces the text. Repeated rows are separate events and all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from adrank.functions import parse_event_date


def event_date(rows: DataFrame) -> Column:
    """The date of log rows, parsed from text in raw logs.

    Ingested logs hold it as a partition column already; it is used as it is, so
    that a filter on it reads only the folders of the wanted dates.
    """
    return F.col("date") if isinstance(rows.schema["date"].dataType, DateType) else parse_event_date("date")


def usable_ad_rows(ads_views: DataFrame, require_type: bool = True) -> DataFrame:
    """Ad events with non-null ids (and type) and a valid date, date parsed."""
    rows = ads_views.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())
    if require_type:
        rows = rows.where(F.col("type").isNotNull())
    return rows.withColumn("date", event_date(rows)).where(F.col("date").isNotNull())


def usable_view_rows(product_views: DataFrame) -> DataFrame:
    """Product views with non-null ids and a valid date, date parsed."""
    rows = product_views.where(F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull())
    return rows.withColumn("date", event_date(rows)).where(F.col("date").isNotNull())
