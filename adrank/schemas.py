"""Declared schemas and the job's default parameters.

Every input is read with one of these schemas instead of inferring one, so an
all-digit product id such as ``004711`` or an exponent-like one such as
``12e345`` always stays text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default parameters of the daily job.
TOP_K = 20  # products kept per advertiser and date
RETENTION_DAYS = 7  # stored dates kept: as_of - 7 .. as_of - 1
LOOKBACK_DAYS = 8  # history window: as_of - 8 .. as_of - 1
FLOOR = dt.date(2024, 4, 1)  # exclusive load mark of an empty store
OVERLAP_DENOMINATOR = 20  # fixed list length behind the overlap share
RUN_HOUR = 16  # the daily run for date d starts at 16:00 on d + 1 day

# Event types counted by the CTR model, matched exactly.
CLICK = "click"
IMPRESSION = "impression"

# Model names, which are also the names of their stores.
TOP_CTR = "top_ctr"
TOP_PRODUCT = "top_product"
MODELS = (TOP_CTR, TOP_PRODUCT)

ADVERTISER_IDS = StructType([StructField("advertiser_id", StringType())])

ADS_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("date", StringType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

PRODUCT_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date", StringType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

# Logs after ingest: the date parsed.
TYPED_ADS_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("date", DateType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

TYPED_PRODUCT_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date", DateType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

TOP_CTR_ROWS = StructType(
    [
        StructField("date", DateType()),
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("click", LongType()),
        StructField("impression", LongType()),
        StructField("ctr", DoubleType()),
    ]
)

TOP_PRODUCT_ROWS = StructType(
    [
        StructField("date", DateType()),
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("count", LongType()),
    ]
)

MODEL_SCHEMAS = {TOP_CTR: TOP_CTR_ROWS, TOP_PRODUCT: TOP_PRODUCT_ROWS}

# Score column of each model, best first when sorted descending.
MODEL_SCORES = {TOP_CTR: "ctr", TOP_PRODUCT: "count"}

# Both stores as one table: the other model's columns are null.
STORED_ROWS = StructType(
    [
        StructField("model", StringType()),
        StructField("date", DateType()),
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("click", LongType()),
        StructField("impression", LongType()),
        StructField("ctr", DoubleType()),
        StructField("count", LongType()),
    ]
)

# Keys of a ranking row and of a ranked list.
PRODUCT_KEY = ("date", "advertiser_id", "product_id")
LIST_KEY = ("date", "advertiser_id")
