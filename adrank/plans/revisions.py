"""Rankings that follow every delivery of log rows, late ones included.

Each day's delivery is counted once, per event date and product, and only these counts
are kept. A ranking after a delivery is that of the counts delivered so far, so events
that arrive days late still change the list of their date, and no log is read twice.
The changes between one delivery's lists and the next let serving copies follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from adrank import schemas
from adrank.functions import ctr
from adrank.operators import ActiveAdvertisers, top_k_per_group, usable_ad_rows, usable_view_rows
from adrank.plans import models
from adrank.plans.store import ModelStore
from adrank.sources.tables import empty, with_columns_of

COUNTS = {schemas.TOP_CTR: ("click", "impression"), schemas.TOP_PRODUCT: ("count",)}
# Stored counts that a task ranks at once; each is ranked again at every later delivery to its list.
ROWS_PER_TASK = 200_000
REVISIONS = StructType(
    [
        StructField("model", StringType()),
        StructField("delivered", DateType()),
        *[f for f in schemas.STORED_ROWS.fields if f.name in schemas.PRODUCT_KEY],
        StructField("change", StringType()),
        *[f for f in schemas.STORED_ROWS.fields if f.name not in ("model", *schemas.PRODUCT_KEY)],
    ]
)


class DeliveredCounts:
    """One model's counts per delivery and product, kept in a folder."""

    def __init__(self, spark: SparkSession, path: str, model: str):
        self.spark, self.model, self.counts = spark, model, COUNTS[model]
        fields = [StructField("date", DateType()), StructField("event_date", DateType())]
        fields += [StructField(name, StringType()) for name in ("advertiser_id", "product_id")]
        fields += [StructField(name, LongType()) for name in self.counts]
        # The store's dates are the days of delivery.
        self.store = ModelStore(spark, path, model, StructType(fields))

    def _count(self, log: DataFrame, active: ActiveAdvertisers) -> DataFrame:
        usable = usable_ad_rows if self.model == schemas.TOP_CTR else usable_view_rows
        rows = active.keep_before_aggregate(usable(log.withColumn("delivered", F.to_date("logged_at"))))
        if self.model == schemas.TOP_CTR:
            counts = [F.count_if(F.col("type") == F.lit(kind)).alias(kind) for kind in self.counts]
        else:
            counts = [F.count(F.lit(1)).alias("count")]
        counted = active.keep_after_aggregate(rows.groupBy("delivered", *schemas.PRODUCT_KEY).agg(*counts))
        return counted.withColumnRenamed("date", "event_date").withColumnRenamed("delivered", "date")

    def fold(self, log: DataFrame, advertiser_ids: DataFrame | ActiveAdvertisers, k: int = schemas.TOP_K) -> DataFrame:
        """Add the deliveries in ``log`` and return how each changed the rankings.

        Deliveries come whole and in day order. One that was added before is left out,
        so a repeated fold changes nothing. Rows without an arrival time belong to none.
        """
        known = self.store.stored_dates()
        new = log.where(F.col("logged_at").isNotNull())
        if known:
            new = new.where(F.to_date("logged_at") > F.lit(known[-1]))
        added = self.store.put(self._count(new, ActiveAdvertisers.of(advertiser_ids)))
        if not added:
            return empty(self.spark, REVISIONS)
        return self._revisions(added[0], k)

    def _revisions(self, first: object, k: int) -> DataFrame:
        """The changes of all deliveries from ``first`` on."""
        counts = self.store.rows().withColumnRenamed("date", "delivered").withColumnRenamed("event_date", "date")
        # Of the deliveries before the first, only their last state matters.
        counts = counts.withColumn("delivered", F.greatest("delivered", F.date_sub(F.lit(first), 1)))
        # A product's totals hold from one of its deliveries to its next, and count at every delivery that touched its list.
        touches = counts.groupBy(*schemas.LIST_KEY).agg(F.sort_array(F.collect_set("delivered")).alias("touches"))
        own = Window.partitionBy(*schemas.PRODUCT_KEY).orderBy("delivered")
        sums = [F.sum(name).over(own).alias(name) for name in self.counts]
        tasks = -(-counts.count() // ROWS_PER_TASK) or 1
        grown = counts.join(touches, list(schemas.LIST_KEY)).repartition(tasks, *schemas.PRODUCT_KEY)
        grown = grown.select(*schemas.PRODUCT_KEY, "touches", "delivered", F.lead("delivered").over(own).alias("until"), *sums)
        valid = F.filter("touches", lambda at: (at >= F.col("delivered")) & (F.col("until").isNull() | (at < F.col("until"))))
        following = F.get("touches", F.array_position("touches", F.col("at")).cast("int")).alias("following")
        totals = grown.withColumn("at", F.explode(valid)).select(*schemas.PRODUCT_KEY, "at", following, *self.counts)
        totals = totals.where((F.col("at") >= F.lit(first)) | F.col("following").isNotNull())
        order = models.count_order()
        if self.model == schemas.TOP_CTR:
            totals, order = totals.withColumn("ctr", ctr("click", "impression")), models.ctr_order()
        lists = top_k_per_group(totals, ["at", *schemas.LIST_KEY], order, k)

        # Every list row counts for its own delivery and as the state before the following one.
        values = F.struct(*[name for name in lists.columns if name not in (*schemas.PRODUCT_KEY, "at", "following")])
        states = F.array(
            F.struct(F.col("at").alias("delivered"), values.alias("now"), F.lit(None).alias("before")),
            F.struct(F.col("following").alias("delivered"), F.lit(None).alias("now"), values.alias("before")),
        )
        sides = lists.select(*schemas.PRODUCT_KEY, F.explode(states).alias("state")).select(*schemas.PRODUCT_KEY, "state.*")
        sides = sides.where(F.col("delivered") >= F.lit(first))
        compared = sides.groupBy("delivered", *schemas.PRODUCT_KEY).agg(
            F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before")
        )
        change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
        changed = compared.where(~F.col("now").eqNullSafe(F.col("before"))).withColumn("change", change)
        return with_columns_of(changed.select("*", "now.*").withColumn("model", F.lit(self.model)), REVISIONS)
