"""Scores of the two models and the overlap share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ctr(click: Column | str, impression: Column | str) -> Column:
    """Click-through rate: clicks over impressions, with no smoothing.

    A product clicked on a day without impressions scores +Infinity and so
    ranks first; with neither clicks nor impressions the rate is null, which
    ranks last. Plain division would fail on a zero denominator under ANSI
    mode, and ``try_divide`` would turn +Infinity into null.
    """
    click = F.col(click) if isinstance(click, str) else click
    impression = F.col(impression) if isinstance(impression, str) else impression
    return (
        F.when(impression > 0, click.cast("double") / impression.cast("double"))
        .when(click > 0, F.lit(float("inf")))
        .cast("double")
    )


def overlap_share_text(shared: Column | str, denominator: int) -> Column:
    """``shared / denominator`` rounded half away from zero to two decimals, as text.

    Decimal arithmetic keeps the rounding exact; the text has exactly two
    decimals and a leading zero, so 3 of 20 gives ``0.15`` and 20 gives ``1.00``.
    """
    shared = F.col(shared) if isinstance(shared, str) else shared
    share = F.round(shared.cast("decimal(20,0)") / F.lit(denominator).cast("decimal(20,0)"), 2)
    return share.cast("decimal(22,2)").cast("string")
