"""Keep only the events of advertisers on the allow-list.

An event is kept when its ``advertiser_id`` equals a listed value exactly:
case and spaces count and null never matches. A value listed several times
keeps each matching event once, because the join is a semi join against the
distinct listed values.

The allow-list grows with the traffic (about one advertiser per eleven
thousand ad events), so it is broadcast only after a bounded count proves it
small. Beyond the bound the filter becomes a shuffle join. Raw events are then
never shuffled on ``advertiser_id``, a key where one advertiser can hold a
third of all rows: jobs that aggregate anyway aggregate first (with map-side
partial aggregation) and join the much smaller result, and row-level filters
rely on adaptive execution to split skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest allow-list that is broadcast: 2 million ids of about 20 characters
# are some 100 MB on every executor.
BROADCAST_LIMIT = 2_000_000
# Share of all rows from which an advertiser counts as hot. At most
# 1 / HOT_SHARE advertisers can reach it, so the hot set is always small.
HOT_SHARE = 0.001
# Join keys a hot advertiser's rows are spread over.
SALTS = 64


class ActiveAdvertisers:
    """The distinct listed advertiser ids and how to join them."""

    def __init__(
        self, advertiser_ids: DataFrame, broadcast_limit: int = BROADCAST_LIMIT, hot_share: float = HOT_SHARE
    ):
        self.ids = (
            advertiser_ids.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct()
        )
        self.broadcast_limit = broadcast_limit
        self.hot_share = hot_share
        self._small: bool | None = None

    @classmethod
    def of(cls, advertisers: DataFrame | ActiveAdvertisers) -> ActiveAdvertisers:
        """The filter for a table of listed ids; a filter is returned as it is."""
        return advertisers if isinstance(advertisers, cls) else cls(advertisers)

    @property
    def small(self) -> bool:
        """Whether the list is proven small enough to broadcast.

        Counts at most ``broadcast_limit + 1`` ids, so the check costs no more
        than the bound however large the list is.
        """
        if self._small is None:
            self._small = self.ids.limit(self.broadcast_limit + 1).count() <= self.broadcast_limit
        return self._small

    def keep(self, events: DataFrame) -> DataFrame:
        """Events of listed advertisers, each kept once.

        With a list too large to broadcast the filter is a shuffle join, salted
        for hot advertisers: rows per advertiser are counted (one column,
        combined map-side), advertisers with at least ``hot_share`` of all rows
        form a set of at most ``1 / hot_share`` ids, their rows are spread over
        ``SALTS`` join keys by a hash of the whole row, and only their listed
        ids are replicated once per salt. The log is joined in one pass and no
        join partition holds more than a ``1 / SALTS`` slice of a hot
        advertiser's rows.
        """
        if self.small:
            return events.join(F.broadcast(self.ids), "advertiser_id", "left_semi")
        per_advertiser = events.where(F.col("advertiser_id").isNotNull()).groupBy("advertiser_id").agg(
            F.count(F.lit(1)).alias("rows")
        )
        total = events.select(F.count(F.lit(1))).scalar()
        hot = (
            per_advertiser.where(F.col("rows") >= F.lit(self.hot_share) * total)
            .select("advertiser_id", F.lit(True).alias("_hot"))
        )
        salted = events.join(F.broadcast(hot), "advertiser_id", "left").withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(SALTS)))
            .otherwise(F.lit(0))
            .cast("long"),
        )
        keys = self.ids.join(F.broadcast(hot), "advertiser_id", "left").select(
            "advertiser_id",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
            ).alias("_salt"),
        ).withColumn("_salt", F.col("_salt").cast("long"))
        return salted.join(keys, ["advertiser_id", "_salt"], "left_semi").select(*events.columns)

    def keep_before_aggregate(self, events: DataFrame) -> DataFrame:
        """Filter raw events before an aggregation, when the list is broadcast.

        A broadcast semi join runs inside the scan stage and drops inactive
        traffic before the shuffle; with a large list the rows pass unchanged
        and :meth:`keep_after_aggregate` filters the aggregated rows instead.
        """
        if self.small:
            return events.join(F.broadcast(self.ids), "advertiser_id", "left_semi")
        return events

    def keep_after_aggregate(self, grouped: DataFrame) -> DataFrame:
        """Filter rows aggregated by a key that includes ``advertiser_id``.

        An inner join with the distinct ids equals a semi join, and unlike a
        semi join it is not pushed back below the aggregation, so the shuffle
        carries aggregated rows rather than raw events.
        """
        if self.small:
            return grouped
        return grouped.join(self.ids, "advertiser_id", "inner").select(*grouped.columns)

    def listed(self, events: DataFrame, column: str = "listed") -> DataFrame:
        """Events with a boolean column telling whether the advertiser is listed."""
        flags = self.ids.withColumn(column, F.lit(True))
        if self.small:
            flags = F.broadcast(flags)
        joined = events.join(flags, "advertiser_id", "left")
        return joined.select(*events.columns, F.coalesce(F.col(column), F.lit(False)).alias(column))
