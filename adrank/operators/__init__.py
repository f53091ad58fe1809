"""Operators the jobs are built from."""

from adrank.operators.allowlist import ActiveAdvertisers
from adrank.operators.rows import event_date, usable_ad_rows, usable_view_rows
from adrank.operators.topk import rank_within, top_k_per_group

__all__ = [
    "ActiveAdvertisers",
    "event_date",
    "rank_within",
    "top_k_per_group",
    "usable_ad_rows",
    "usable_view_rows",
]
