"""Top-k rows per group.

Ranking uses ``row_number`` so each list is cut at exactly k rows; ties are
broken by ``product_id`` ascending in byte order, so the cut is deterministic.
Filtering ``row_number <= k`` with a literal k lets Catalyst insert a partial
group limit before the shuffle: each map task sends at most k rows per group,
so a hot group cannot flood a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add the 1-based position of each row within its group."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; smaller groups are kept whole."""
    ranked = rank_within(df, group_cols, order, "_position")
    return ranked.where(F.col("_position") <= F.lit(int(k))).drop("_position")
