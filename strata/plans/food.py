"""Meal-ordering pipeline: four message topics -> raw text -> typed silver -> gold star schema.

Every table is fully rebuilt on each run.  Silver is parsed once from the
landed text and stored; every gold model and report reads stored silver, so
the JSON is never parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.json import parse_json
from strata.functions.numbers import exact_sum
from strata.functions.text import utf8_text
from strata.functions.time import parse_iso_local
from strata.operators.dedup import latest_per_key
from strata.operators.nested import expand_struct, explode_items, flatten_struct
from strata.operators.orders import order_totals
from strata.plans.parallel import each
from strata.schemas import (
    DELIVERY_STATUS_ORDER, FOOD_MAIN_IDS, FOOD_PAYLOADS, FOOD_RAW_TABLES,
)
from strata.session import new_run_dir, use_utc
from strata.sources.tables import TableStore, read_source, with_counts
from strata.sources.topics import (
    land_topics, landed_text, publish, to_messages, unreadable_reason,
)

MESSAGES_TABLE = "food_messages"
APPROX_RSD = 0.01

# -- silver: parse landed text -------------------------------------------------

ORDER_COLUMNS = ("order_id", "customer_id", "restaurant_id", "restaurant_name", "cuisine_type",
                 "city", "items", "subtotal", "delivery_fee", "taxes", "total_amount",
                 "payment_method")


def _parsed(raw: DataFrame, topic: str) -> DataFrame:
    return expand_struct(raw.select(parse_json("value", FOOD_PAYLOADS[topic]).alias("m")), "m")


def orders_silver(raw: DataFrame) -> DataFrame:
    """Typed orders: parsed time and its UTC date, the delivery address
    flattened, lines kept nested.  One row per landed text, junk included."""
    m = _parsed(raw, "orders")
    ts = parse_iso_local("timestamp")
    df = m.select(*ORDER_COLUMNS, ts.alias("order_timestamp"), "delivery_address")
    df = df.withColumn("order_date", F.to_date("order_timestamp"))
    df = flatten_struct(df, "delivery_address", {"street": "delivery_street",
                                                 "city": "delivery_city", "zip": "delivery_zip"})
    return df.select(*ORDER_COLUMNS, "order_timestamp", "order_date", "delivery_street",
                     "delivery_city", "delivery_zip")


def order_items_silver(orders: DataFrame) -> DataFrame:
    """One row per order line with order and restaurant context; empty or
    NULL item arrays give no row."""
    return explode_items(
        orders, "items",
        ["order_id", "order_timestamp", "order_date", "restaurant_id", "restaurant_name",
         "cuisine_type", "city"],
        {"item_id": "item_id", "name": "item_name", "quantity": "quantity", "price": "price",
         "total": "item_total"})


def delivery_status_silver(raw: DataFrame) -> DataFrame:
    """Typed status events with the position flattened; every event kept."""
    m = _parsed(raw, "delivery_status")
    return m.select("order_id", "delivery_partner_id", "delivery_partner_name", "status",
                    "estimated_delivery_minutes",
                    parse_iso_local("timestamp").alias("status_timestamp"),
                    F.col("location.latitude").alias("latitude"),
                    F.col("location.longitude").alias("longitude"))


def restaurant_updates_silver(raw: DataFrame) -> DataFrame:
    """Typed restaurant updates."""
    m = _parsed(raw, "restaurant-updates")
    return m.select("restaurant_id", "restaurant_name", "update_type", "is_accepting_orders",
                    "average_prep_time_minutes", "rating", "total_reviews",
                    parse_iso_local("timestamp").alias("update_timestamp"))


def customer_actions_silver(raw: DataFrame) -> DataFrame:
    """Typed sparse actions: fields a message leaves out are NULL."""
    m = _parsed(raw, "customer-actions")
    return m.select("order_id", "customer_id", "action_type", "food_rating", "delivery_rating",
                    "complaint_category", "cancellation_reason",
                    parse_iso_local("timestamp").alias("action_timestamp"))


# -- gold models ----------------------------------------------------------------

DIM_RESTAURANT_COLUMNS = ("restaurant_id", "restaurant_name", "average_prep_time_minutes",
                          "rating", "total_reviews", "is_accepting_orders", "update_type",
                          "update_timestamp")


def dim_customers(orders: DataFrame) -> DataFrame:
    """Distinct (customer, delivery city, postcode); NULLs compare equal.
    A customer with two addresses has two rows."""
    return orders.select("customer_id", "delivery_city", "delivery_zip").distinct()


def dim_restaurant(updates: DataFrame) -> DataFrame:
    """Newest update per restaurant (NULL ids form one group); ties go to the
    row greatest on the other columns in output order."""
    df = updates.select(*DIM_RESTAURANT_COLUMNS)
    return latest_per_key(df, ["restaurant_id"], "update_timestamp")


def fact_orders(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id", "restaurant_id", "city", "cuisine_type",
                         "total_amount", "subtotal", "taxes", "delivery_fee", "order_timestamp",
                         "payment_method")


def fact_order_items(orders: DataFrame) -> DataFrame:
    """Lines exploded again from silver orders, with the line amount as ``total``."""
    return explode_items(orders, "items", ["order_id", "order_timestamp"],
                         {"item_id": "item_id", "name": "item_name", "price": "price",
                          "quantity": "quantity", "total": "total"}) \
        .select("order_id", "item_id", "item_name", "price", "quantity", "total",
                "order_timestamp")


def fact_delivery_status(status: DataFrame) -> DataFrame:
    return status.select("order_id", "delivery_partner_id", "delivery_partner_name", "status",
                         "status_timestamp", "latitude", "longitude",
                         "estimated_delivery_minutes")


def fact_customer_actions(actions: DataFrame) -> DataFrame:
    return actions.select("order_id", "customer_id", "action_type", "action_timestamp",
                          "food_rating", "delivery_rating", "complaint_category",
                          "cancellation_reason")


# -- reports --------------------------------------------------------------------

def daily_orders_by_city(fact: DataFrame) -> DataFrame:
    """Orders and revenue per UTC order date and order city; redelivered
    copies (identical rows) count once."""
    rows = fact.distinct().where(F.col("order_id").isNotNull()
                                 & F.col("order_timestamp").isNotNull())
    return (rows.groupBy(F.to_date("order_timestamp").alias("order_date"), F.col("city"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 exact_sum("total_amount").alias("revenue")))


def delivery_status_funnel(fact: DataFrame) -> DataFrame:
    """Orders that reached each status, and events per status."""
    rows = fact.where(F.col("order_id").isNotNull() & F.col("status").isNotNull())
    return rows.groupBy("status").agg(F.count_distinct("order_id").alias("orders"),
                                      F.count(F.lit(1)).alias("events"))


def complaints_by_category(fact: DataFrame) -> DataFrame:
    """Complaints by category and cancellations by reason."""
    reason = (F.when(F.col("action_type") == "COMPLAINT", F.col("complaint_category"))
              .otherwise(F.col("cancellation_reason")))
    rows = fact.where(F.col("action_type").isin("COMPLAINT", "CANCELLATION"))
    return (rows.groupBy("action_type", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.count_distinct("order_id").alias("orders")))


def recomputed_totals(orders: DataFrame) -> DataFrame:
    """Money of each order recomputed from its lines (see
    :func:`strata.operators.orders.order_totals`)."""
    return order_totals(orders.where(F.col("order_id").isNotNull()))


def order_totals_report(orders: DataFrame) -> DataFrame:
    return recomputed_totals(orders).select(
        "order_id", "line_count", F.col("computed_subtotal").alias("subtotal"),
        F.col("computed_taxes").alias("taxes"), F.col("computed_total").alias("total_amount"),
        "first_item_id")


def _differs(stated: str, computed: str) -> Column:
    """Whether a stated amount is missing or more than half a cent off; one too large for an
    exact comparison is."""
    s = F.col(stated).try_cast("decimal(30,6)")
    c = F.col(computed).cast("decimal(30,6)")
    return c.isNotNull() & (s.isNull() | (F.abs(s - c) > F.lit(0.005).cast("decimal(30,6)")))


def order_total_mismatch(orders: DataFrame) -> DataFrame:
    """Orders whose stated subtotal, taxes or total disagree with the amounts
    recomputed from their lines by more than half a cent."""
    t = recomputed_totals(orders).where(F.col("computed_subtotal").isNotNull())
    bad = t.where(_differs("subtotal", "computed_subtotal") | _differs("taxes", "computed_taxes")
                  | _differs("total_amount", "computed_total"))
    out = bad.select("order_id", F.col("total_amount").alias("stated_total"),
                     F.col("computed_total"), F.col("taxes").alias("stated_taxes"),
                     F.col("computed_taxes"))
    return latest_per_key(out, ["order_id"], "stated_total")


def orders_missing_lines(orders: DataFrame) -> DataFrame:
    """Orders that produce no line rows: ``items`` NULL or empty."""
    state = (F.when(F.col("items").isNull(), F.lit("null"))
             .when(F.size("items") == 0, F.lit("empty")))
    rows = orders.where(F.col("order_id").isNotNull()).withColumn("items_state", state) \
        .where(F.col("items_state").isNotNull())
    return rows.groupBy("order_id", "items_state").agg(
        F.max("order_timestamp").alias("order_timestamp"))


def status_rank(status: str | Column = "status") -> Column:
    """Position of a status in the delivery sequence; unknown and NULL are 0."""
    s = F.col(status) if isinstance(status, str) else status
    seq = F.array(*[F.lit(x) for x in DELIVERY_STATUS_ORDER])
    return F.coalesce(F.array_position(seq, s), F.lit(0))


def order_latest_delivery_status(status: DataFrame) -> DataFrame:
    """Newest status per order: latest time (NULL lowest), then the later
    status in the delivery sequence, then the greatest partner id."""
    rows = status.where(F.col("order_id").isNotNull()).select(
        "order_id", "status", "status_timestamp", "delivery_partner_id",
        status_rank().alias("__rank"))
    best = latest_per_key(rows, ["order_id"], ["status_timestamp", "__rank",
                                                "delivery_partner_id"], tie_break=["status"])
    return best.drop("__rank")


def order_event_timeline(status: DataFrame, actions: DataFrame) -> DataFrame:
    """Status events and customer actions stacked into one list per order."""
    s = status.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("status_timestamp").alias("event_time"),
        F.lit("delivery_status").alias("source"), F.col("status").alias("event"))
    a = actions.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("action_timestamp").alias("event_time"),
        F.lit("customer_action").alias("source"), F.col("action_type").alias("event"))
    return s.unionByName(a)


OPEN_RESTAURANTS_SQL = """
SELECT restaurant_id, restaurant_name, average_prep_time_minutes, rating, update_timestamp
FROM {dim}
WHERE is_accepting_orders = true
"""


def unparseable_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read, with the first reason that applies."""
    return (messages.withColumn("reason", unreadable_reason("value"))
            .where(F.col("reason").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "reason"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with the same topic and value bytes.

    A first pass shuffles only a 16-byte digest per message to find candidate
    groups; only messages in those groups are shuffled with their full bytes,
    and the final grouping is on the exact bytes.
    """
    m = messages.where(F.col("value").isNotNull()) \
        .select("topic", "value", "kafka_ts", F.md5("value").alias("value_md5"))
    candidates = (m.groupBy("topic", "value_md5").agg(F.count(F.lit(1)).alias("__n"))
                  .where(F.col("__n") > 1).select("topic", "value_md5"))
    dup = m.join(candidates, ["topic", "value_md5"], "left_semi")
    groups = (dup.groupBy("topic", "value")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("first_offset_ts"),
                   F.first("value_md5").alias("value_md5"))
              .where(F.col("copies") > 1))
    return groups.select("topic", "value_md5", "copies", "first_offset_ts")


def _topic_fields(messages: DataFrame) -> DataFrame:
    """Main id and time text of every readable message, from one parse of the fields
    that any topic needs."""
    names = [*dict.fromkeys(FOOD_MAIN_IDS.values()), "timestamp"]
    parsed = parse_json(utf8_text("value"), StructType([StructField(n, StringType()) for n in names]))
    messages = messages.withColumn("__m", parsed)
    main_id = F.coalesce(*(F.when(F.col("topic") == topic, F.col("__m")[name])
                           for topic, name in FOOD_MAIN_IDS.items()))
    ts = F.when(F.col("topic").isin(*FOOD_MAIN_IDS), F.col("__m")["timestamp"])
    return messages.select("topic", "value", unreadable_reason("value").alias("reason"),
                           main_id.alias("main_id"), ts.alias("time_text"))


def topic_quality_report(messages: DataFrame) -> DataFrame:
    """Per topic: messages, NULL values, unreadable text (invalid UTF-8
    included), redelivered copies, readable messages missing their main id,
    and readable messages whose time does not parse."""
    f = _topic_fields(messages)
    readable = F.col("reason").isNull()
    per_topic = f.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") == "null_value").alias("null_values"),
        F.count_if(F.col("reason").isin("invalid_utf8", "not_json")).alias("not_json"),
        F.count_if(readable & F.col("main_id").isNull()).alias("missing_id"),
        F.count_if(readable & parse_iso_local("time_text").isNull()).alias("bad_time"))
    redelivered = (duplicate_messages(messages).groupBy("topic")
                   .agg(F.sum(F.col("copies") - 1).alias("redelivered")))
    return (per_topic.join(redelivered, "topic", "left")
            .select("topic", "messages", "null_values", "not_json",
                    F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
                    "missing_id", "bad_time"))


def topic_key_estimates(messages: DataFrame) -> DataFrame:
    """Per topic: message count and estimated distinct main ids (HyperLogLog++)."""
    parsed = messages.select(
        "topic", F.when(F.col("value").isNotNull(), F.col("value")).alias("value"))
    f = _topic_fields(parsed)
    return f.groupBy(F.col("topic").alias("source")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(F.col("main_id"), APPROX_RSD).alias("approx_keys"))


def restaurant_update_latency(messages: DataFrame) -> DataFrame:
    """How late restaurant updates reach the broker, per restaurant.

    For each readable update with a restaurant id and a parsed event time:
    the delay in seconds from the event time to the broker time.  Reports
    updates, late updates (over one hour), the median and 95th percentile
    delay (approximate percentiles, a fixed-size sketch per restaurant) and
    the largest delay -- the figures that size a late-data allowance.
    """
    updates = messages.where((F.col("topic") == "restaurant-updates")
                             & F.col("value").isNotNull())
    parsed = updates.select(
        "kafka_ts", parse_json(utf8_text("value"), FOOD_PAYLOADS["restaurant-updates"])
        .alias("m"))
    delay = (F.col("kafka_ts").cast("double")
             - parse_iso_local("m.timestamp").cast("double"))
    rows = parsed.select(F.col("m.restaurant_id").alias("restaurant_id"),
                         delay.alias("delay_seconds")) \
        .where(F.col("restaurant_id").isNotNull() & F.col("delay_seconds").isNotNull())
    return rows.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("delay_seconds") > 3600).alias("late_updates"),
        F.percentile_approx("delay_seconds", 0.5).alias("median_delay_seconds"),
        F.percentile_approx("delay_seconds", 0.95).alias("p95_delay_seconds"),
        F.max("delay_seconds").alias("max_delay_seconds"))


def daily_active_customers_approx(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("order_timestamp").isNotNull())
    return rows.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.approx_count_distinct("customer_id", APPROX_RSD).alias("approx_customers"))


# -- the pipeline ---------------------------------------------------------------

SILVER = {
    "orders": ("orders", orders_silver),
    "delivery_status": ("delivery_status", delivery_status_silver),
    "restaurant_updates": ("restaurant-updates", restaurant_updates_silver),
    "customer_actions": ("customer-actions", customer_actions_silver),
}

GOLD = {
    "dim_customers": ("orders", dim_customers),
    "dim_restaurant": ("restaurant_updates", dim_restaurant),
    "fact_orders": ("orders", fact_orders),
    "fact_order_items": ("orders", fact_order_items),
    "fact_delivery_status": ("delivery_status", fact_delivery_status),
    "fact_customer_actions": ("customer_actions", fact_customer_actions),
}


class FoodPipeline:
    """One run of the food pipeline over a message table, writing into ``store``.

    Tables are built on first use and stored; later steps read the stored
    copy.  ``silver(name)``, ``gold(name)`` and ``land()`` return stored tables.
    """

    def __init__(self, spark: SparkSession, messages: DataFrame, store: TableStore):
        self.spark = use_utc(spark)
        self.messages = messages
        self.store = store
        self._built: set[str] = set()
        self.counts: dict[str, int] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str, job: str) -> "FoodPipeline":
        use_utc(spark)
        store = TableStore(spark, new_run_dir(spark, job))
        return cls(spark, read_source(spark, source_dir, MESSAGES_TABLE), store)

    def land(self) -> dict[str, int]:
        """Land the four topics as raw text tables (kept when a topic is empty)."""
        counts = land_topics(self.messages, self.store,
                             {t: f"bronze.{n}" for t, n in FOOD_RAW_TABLES.items()})
        self._built.add("landed")
        for table, n in counts.items():
            self.counts[table.split(".")[1]] = n
        return counts

    def raw(self, topic: str) -> DataFrame:
        table = f"bronze.{FOOD_RAW_TABLES[topic]}"
        if "landed" in self._built and self.store.exists(table):
            return self.store.read(table)
        return landed_text(self.messages, topic)

    def _build(self, name: str, df_fn) -> DataFrame:
        if name not in self._built:
            stored, rows = self.store.overwrite_counted(df_fn(), name)
            self.counts[name.split(".")[1]] = rows
            self._built.add(name)
            # Views defined over `<layer>_<name>` follow every rebuild.
            self.store.view(name, stored)
        return self.store.read(name)

    def silver(self, name: str) -> DataFrame:
        if name == "order_items":
            return self._build("silver.order_items",
                               lambda: order_items_silver(self.silver("orders")))
        topic, fn = SILVER[name]
        return self._build(f"silver.{name}", lambda: fn(self.raw(topic)))

    def gold(self, name: str) -> DataFrame:
        source, fn = GOLD[name]
        return self._build(f"gold.{name}", lambda: fn(self.silver(source)))

    def open_restaurants(self) -> DataFrame:
        """Replace the view of restaurants accepting orders over the stored
        dimension; the view follows later rebuilds of the dimension."""
        dim_view = "gold_dim_restaurant"
        self.gold("dim_restaurant")
        self.spark.sql("CREATE OR REPLACE TEMP VIEW open_restaurants AS "
                       + OPEN_RESTAURANTS_SQL.format(dim=dim_view))
        return self.spark.table("open_restaurants")

    def refresh(self) -> DataFrame:
        """Land, rebuild all silver and gold tables, and report row counts."""
        self.land()
        each(self.silver, ["orders", "delivery_status", "restaurant_updates",
                           "customer_actions"])
        each(lambda name: self.silver(name) if name == "order_items" else self.gold(name),
             ["order_items", *GOLD])
        order = [*FOOD_RAW_TABLES.values(), "orders", "order_items", "delivery_status",
                 "restaurant_updates", "customer_actions", *GOLD]
        return with_counts(self.spark, [(n, self.counts[n]) for n in order], "table_name",
                           "rows")


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------------

def run_topic_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    p = FoodPipeline.from_folder(spark, source_dir, "food_topic_landing")
    p.land()
    parts = [p.store.read(f"bronze.{t}").select(F.lit(t).alias("raw_table"), "value")
             for t in FOOD_RAW_TABLES.values() if p.store.exists(f"bronze.{t}")]
    out = spark.createDataFrame([], "raw_table string, value string")
    for part in parts:
        out = out.unionByName(part)
    return out


def _silver_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return FoodPipeline.from_folder(spark, source_dir, f"food_{name}").silver(name)
    job.__name__ = f"run_{name}_silver"
    job.__doc__ = f"Build and store silver {name} from the message table."
    return job


def _gold_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return FoodPipeline.from_folder(spark, source_dir, f"food_{name}").gold(name)
    job.__name__ = f"run_{name}"
    job.__doc__ = f"Build and store gold {name} from the message table."
    return job


run_orders_silver = _silver_job("orders")
run_order_items_silver = _silver_job("order_items")
run_delivery_status_silver = _silver_job("delivery_status")
run_restaurant_updates_silver = _silver_job("restaurant_updates")
run_customer_actions_silver = _silver_job("customer_actions")
run_dim_customers = _gold_job("dim_customers")
run_dim_restaurant = _gold_job("dim_restaurant")
run_fact_orders = _gold_job("fact_orders")
run_fact_order_items = _gold_job("fact_order_items")
run_fact_delivery_status = _gold_job("fact_delivery_status")
run_fact_customer_actions = _gold_job("fact_customer_actions")


def run_batch_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the topics and rebuild every food table; one row count per table."""
    return FoodPipeline.from_folder(spark, source_dir, "food_batch_refresh").refresh()


def run_daily_orders_by_city(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_daily_orders_by_city")
    return daily_orders_by_city(p.gold("fact_orders"))


def run_delivery_status_funnel(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_delivery_status_funnel")
    return delivery_status_funnel(p.gold("fact_delivery_status"))


def run_complaints_by_category(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_complaints_by_category")
    return complaints_by_category(p.gold("fact_customer_actions"))


def run_order_totals(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_order_totals")
    return order_totals_report(p.silver("orders"))


def run_order_total_mismatch(spark, source_dir):
    """Write orders whose stated money disagrees with their lines to a quality table."""
    p = FoodPipeline.from_folder(spark, source_dir, "food_order_total_mismatch")
    return p.store.overwrite(order_total_mismatch(p.silver("orders")),
                             "quality.order_total_mismatch")


def run_orders_missing_lines(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_orders_missing_lines")
    return orders_missing_lines(p.silver("orders"))


def run_order_latest_delivery_status(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_order_latest_delivery_status")
    return order_latest_delivery_status(p.silver("delivery_status"))


def run_order_event_timeline(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_order_event_timeline")
    return order_event_timeline(p.silver("delivery_status"), p.silver("customer_actions"))


def run_open_restaurants_view(spark, source_dir):
    return FoodPipeline.from_folder(spark, source_dir, "food_open_restaurants").open_restaurants()


def restaurant_messages(dim: DataFrame) -> DataFrame:
    """One keyless JSON message per dimension row, with its restaurant id."""
    return to_messages(dim, DIM_RESTAURANT_COLUMNS, carry=["restaurant_id"]) \
        .select("restaurant_id", "key", "value")


def run_restaurant_update_publish(spark, source_dir):
    """Publish each restaurant's current state to this run's restaurant-updates
    topic folder; returns the sent messages (the count is in ``last_sent``)."""
    p = FoodPipeline.from_folder(spark, source_dir, "food_restaurant_update_publish")
    stored = p.store.overwrite(restaurant_messages(p.gold("dim_restaurant")),
                               "outbox.restaurant_updates")
    run_restaurant_update_publish.last_sent = publish(
        stored.select("key", "value"), "restaurant-updates",
        path=p.store.location("topics.restaurant_updates"))
    return stored


def run_unparseable_messages(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_unparseable_messages")
    return p.store.overwrite(unparseable_messages(p.messages), "quality.unparseable_messages")


def run_duplicate_messages(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_duplicate_messages")
    return duplicate_messages(p.messages)


def run_topic_quality_report(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_topic_quality_report")
    return topic_quality_report(p.messages)


def run_restaurant_update_latency(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_restaurant_update_latency")
    return restaurant_update_latency(p.messages)


def run_daily_active_customers_approx(spark, source_dir):
    p = FoodPipeline.from_folder(spark, source_dir, "food_daily_active_customers")
    return daily_active_customers_approx(p.gold("fact_orders"))
