"""Orders not delivered by the time promised when they were placed, kept from the status stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import utf8_text
from strata.plans import food
from strata.sources.tables import TableStore


def order_progress(status: DataFrame) -> DataFrame:
    """What is known of each order's delivery, one row per order: its earliest promise, all times it was
    reported delivered, and its newest event.

    Aggregates that grow with an order's own events only; late and repeated events fit in anywhere."""
    rows = status.where(F.col("order_id").isNotNull() & F.col("status_timestamp").isNotNull())
    placed = F.when((F.col("status") == "PLACED") & F.col("estimated_delivery_minutes").isNotNull(),
                    F.struct("status_timestamp", "estimated_delivery_minutes"))
    return rows.groupBy("order_id").agg(
        F.min(placed).alias("promise"),
        F.collect_set(F.when(F.col("status") == "DELIVERED", F.col("status_timestamp"))).alias("delivered"),
        F.max("status_timestamp").alias("last_event"))


def late_orders(progress: DataFrame) -> DataFrame:
    """Orders whose promised time has passed in the stream without a delivery by then.

    ``delivered_at`` is the first delivery not before the order was placed.  An order leaves the result
    when a late event shows that it came in time."""
    placed = F.col("promise.status_timestamp")
    delivered = F.array_min(F.filter("delivered", lambda t: t >= placed))
    now = progress.agg(F.max("last_event")).scalar()
    return (progress.where(F.col("promise").isNotNull())
            .select("order_id", F.timestamp_add("MINUTE", F.col("promise.estimated_delivery_minutes"), placed).alias("promised_at"),
                    delivered.alias("delivered_at"))
            .where((F.col("promised_at") < now)
                   & (F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("promised_at")))))


def keep_order_progress(stream: DataFrame, store: TableStore, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` (:func:`order_progress`, one row per order) current; read it through :func:`late_orders`.

    The aggregation's state and the read position lie in ``checkpoint``, so a restart goes on where the
    last batch ended.  Each batch merges only the orders it changed."""
    text = (stream.where((F.col("topic") == "delivery_status") & F.col("value").isNotNull())
            .select(utf8_text("value").alias("value")))
    target = store.keyed(table, ["order_id"])
    return (order_progress(food.delivery_status_silver(text)).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: target.merge(batch, run=batch_id) and None)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
