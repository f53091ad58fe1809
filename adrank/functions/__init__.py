"""Column expressions shared by the jobs: date parsing, scores and formats."""

from adrank.functions.dates import (
    days_before,
    format_date,
    parse_event_date,
    run_instant,
    to_date_column,
)
from adrank.functions.scores import ctr, overlap_share_text

__all__ = [
    "ctr",
    "days_before",
    "format_date",
    "overlap_share_text",
    "parse_event_date",
    "run_instant",
    "to_date_column",
]
