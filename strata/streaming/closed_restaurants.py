"""Orders placed while their restaurant said it takes none, kept from the order and update streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import utf8_text
from strata.plans import food
from strata.sources.keyed import KeyedTable
from strata.sources.tables import TableStore

ORDER = ("order_id", "restaurant_id", "order_timestamp")
UPDATE = ("restaurant_id", "update_timestamp", "is_accepting_orders")


def last_update_before(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """``orders`` with the time of their restaurant's newest update not after them, and whether it
    ``is_accepting_orders``: true if any update of that time says so.  Both are null before the first update.

    A restaurant's days are ordered apart from one another, each with what was said last before it, so one
    with very many orders is spread over as many tasks as it has days."""
    said = F.struct("update_timestamp", "is_accepting_orders")
    events = (updates.select("restaurant_id", F.col("update_timestamp").alias("at"), said.alias("said"))
              .unionByName(orders.select("restaurant_id", F.col("order_timestamp").alias("at"), "order_id"),
                           allowMissingColumns=True).withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("restaurant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("restaurant_id", "day").agg(F.max("said").alias("said"))
            .select("restaurant_id", "day", F.max("said").over(earlier).alias("said_before")))
    today = F.max("said").over(Window.partitionBy("restaurant_id", "day").orderBy("at"))  # equal times included
    return (events.withColumn("said_today", today).where(F.col("order_id").isNotNull())
            .join(days, ["restaurant_id", "day"])
            .withColumn("last", F.coalesce("said_today", "said_before"))
            .select("order_id", "restaurant_id", F.col("at").alias("order_timestamp"), "last.*"))


class ClosedRestaurantOrders:
    """Every order with the last update before it, in tables of ``store`` that each batch brings up to date.

    A late update changes the orders placed since its time, so nothing is dropped for being late.
    A repeated batch changes nothing."""

    def __init__(self, store: TableStore, buckets: int = 32):
        self.spark = store.spark
        self.orders: KeyedTable = store.keyed("silver.orders_last_update", ORDER, buckets)
        self.updates: KeyedTable = store.keyed("silver.restaurant_openings", UPDATE, buckets)

    def take(self, messages: DataFrame, run: int = 0) -> None:
        """Add the orders and restaurant updates among ``messages`` (topic, value)."""
        def texts(topic: str) -> DataFrame:
            return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
                    .select(utf8_text("value").alias("value")))

        updates = food.restaurant_updates_silver(texts("restaurant-updates")).select(*UPDATE).dropna().distinct().persist()
        due = food.orders_silver(texts("orders")).select(*ORDER).dropna()
        if self.orders.exists():
            since = updates.groupBy("restaurant_id").agg(F.min("update_timestamp").alias("since"))
            due = due.union(self.orders.read().join(since, "restaurant_id")
                            .where("order_timestamp >= since").select(*ORDER))
        due = due.distinct().persist()
        try:
            self.updates.merge(updates, run=run)
            known = self.updates.read() if self.updates.exists() else updates
            known = known.join(due.select("restaurant_id").distinct(), "restaurant_id", "left_semi")
            self.orders.merge(last_update_before(due, known), run=run)
        finally:
            due.unpersist()
            updates.unpersist()

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take all messages that have arrived; a restart goes on where the last batch ended."""
        return (stream.where(F.col("topic").isin("orders", "restaurant-updates")).select("topic", "value").writeStream
                .foreachBatch(lambda batch, batch_id: self.take(batch, batch_id))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        """Orders placed at a closed restaurant, with the time of the update that closed it."""
        columns = (*ORDER, "update_timestamp")
        if not self.orders.exists():
            return self.spark.createDataFrame(
                [], "order_id string, restaurant_id string, order_timestamp timestamp, update_timestamp timestamp")
        return self.orders.read().where("not is_accepting_orders").select(*columns)
