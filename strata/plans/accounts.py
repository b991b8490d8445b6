"""Ride customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import digits_only
from strata.operators.components import components
from strata.plans.ride import feed_log

#: Shorter numbers, such as extensions, do not tell people apart.
LEAST_DIGITS = 7
WHITE_SPACE = " \t\r\n\v\f"


def accounts_by_person(customers: DataFrame, least_digits: int = LEAST_DIGITS) -> DataFrame:
    """``customer_id, person_id, accounts``: accounts tied by a shared e-mail address or phone number.

    ``customers`` holds every version of every account, so an address given up long ago still ties.
    Addresses are compared in lower case without white space around them, phone numbers by
    their digits.  Ties carry on over any number of accounts; ``person_id`` is the smallest id among them
    and ``accounts`` their number.

    Each address ties its accounts to the smallest of them, so one shared by very many makes as many
    links as it has accounts, not one for each pair."""
    known = customers.where(F.col("customer_id").isNotNull())
    email, phone = F.lower(F.btrim("email", F.lit(WHITE_SPACE))), digits_only("phone_number")
    contact = F.explode(F.array_compact(F.array(
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.when(F.length(phone) >= least_digits, F.concat(F.lit("phone "), phone)))))
    used = known.select("customer_id", contact.alias("contact")).distinct()
    smallest = used.groupBy("contact").agg(F.min("customer_id").alias("b"))
    links = used.join(smallest, "contact").where("customer_id != b").select(F.col("customer_id").alias("a"), "b")
    people = (known.select("customer_id").distinct()
              .join(components(links).withColumnRenamed("id", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "accounts")


def run_accounts_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts_by_person(feed_log(spark, source_dir, "customers"))
