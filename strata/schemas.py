"""Declared schemas of the ride feeds and the food message payloads."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()
TS, DATE, B = TimestampType(), DateType(), BooleanType()

# Ride feeds as landed in bronze: one change row per entity version.  The
# first column is the key, last_updated_timestamp the change time.
RIDE_FEEDS: dict[str, StructType] = {
    "customers": _struct(("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
                         ("phone_number", S), ("city", S), ("signup_date", DATE),
                         ("last_updated_timestamp", TS)),
    "drivers": _struct(("driver_id", L), ("first_name", S), ("last_name", S),
                       ("phone_number", S), ("vehicle_id", L), ("driver_rating", D), ("city", S),
                       ("last_updated_timestamp", TS)),
    "vehicles": _struct(("vehicle_id", L), ("license_plate", S), ("model", S), ("make", S),
                        ("year", I), ("vehicle_type", S), ("last_updated_timestamp", TS)),
    "locations": _struct(("location_id", L), ("city", S), ("state", S), ("country", S),
                         ("latitude", D), ("longitude", D), ("last_updated_timestamp", TS)),
    "trips": _struct(("trip_id", L), ("driver_id", L), ("customer_id", L), ("vehicle_id", L),
                     ("trip_start_time", TS), ("trip_end_time", TS), ("start_location", S),
                     ("end_location", S), ("distance_km", D), ("fare_amount", D),
                     ("payment_method", S), ("trip_status", S), ("last_updated_timestamp", TS)),
    "payments": _struct(("payment_id", L), ("trip_id", L), ("customer_id", L),
                        ("payment_method", S), ("payment_status", S), ("amount", D),
                        ("last_updated_timestamp", TS)),
}

# Source log table of each feed.
RIDE_LOG_TABLES = {
    "customers": "ride_customer_log",
    "drivers": "ride_driver_log",
    "vehicles": "ride_vehicle_log",
    "locations": "ride_location_log",
    "trips": "ride_trip_log",
    "payments": "ride_payment_log",
}

CDC = "last_updated_timestamp"

ORDER_ITEM = _struct(("item_id", S), ("name", S), ("quantity", I), ("price", D), ("total", D))

# Payload fields of each food topic, as producers declare them.
FOOD_PAYLOADS: dict[str, StructType] = {
    "orders": _struct(
        ("order_id", S), ("customer_id", S), ("restaurant_id", S), ("restaurant_name", S),
        ("cuisine_type", S), ("city", S), ("timestamp", S), ("items", ArrayType(ORDER_ITEM, True)),
        ("subtotal", D), ("delivery_fee", D), ("taxes", D), ("total_amount", D),
        ("delivery_address", _struct(("street", S), ("city", S), ("zip", S))),
        ("payment_method", S)),
    "delivery_status": _struct(
        ("order_id", S), ("delivery_partner_id", S), ("delivery_partner_name", S), ("status", S),
        ("timestamp", S), ("location", _struct(("latitude", D), ("longitude", D))),
        ("estimated_delivery_minutes", I)),
    "restaurant-updates": _struct(
        ("restaurant_id", S), ("restaurant_name", S), ("timestamp", S), ("update_type", S),
        ("is_accepting_orders", B), ("average_prep_time_minutes", I), ("rating", D),
        ("total_reviews", I)),
    "customer-actions": _struct(
        ("order_id", S), ("customer_id", S), ("timestamp", S), ("action_type", S),
        ("food_rating", I), ("delivery_rating", I), ("complaint_category", S),
        ("cancellation_reason", S)),
}

# Topic -> raw landing table.
FOOD_RAW_TABLES = {
    "orders": "raw_orders",
    "delivery_status": "raw_delivery_status",
    "restaurant-updates": "raw_restaurant_updates",
    "customer-actions": "raw_customer_actions",
}

# Main id of each topic's payload.
FOOD_MAIN_IDS = {
    "orders": "order_id",
    "delivery_status": "order_id",
    "restaurant-updates": "restaurant_id",
    "customer-actions": "order_id",
}

# Delivery statuses in the order an order moves through them.
DELIVERY_STATUS_ORDER = (
    "PLACED", "CONFIRMED", "PREPARING", "READY_FOR_PICKUP", "PICKED_UP", "OUT_FOR_DELIVERY",
    "DELIVERED",
)
