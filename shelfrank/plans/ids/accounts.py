"""Batch processing of logins and signups from the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.conversions import parse_integer
from shelfrank.functions.validity import has_key
from shelfrank.operators.dictionaries import assign_new_ids
from shelfrank.operators.joins import skew_join_nullable
from shelfrank.operators.ranking import first_per_key
from shelfrank.operators.visits import get_route_requests
from shelfrank.plans.ids.dictionaries import write_max_user_id
from shelfrank.sources.store import StoreAddress, open_source, open_target


def check_logins(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Validate each login's user number against ``users``: 'ok', 'unknown', or 'invalid' if it is not an integer."""
    source_store = open_source(spark, source)
    logins = get_route_requests(
        source_store.read("site_requests"), "login", "user_name"
    )
    attempts = logins.select(
        "request_id", parse_integer(F.col("user_name")).alias("num")
    )
    joined_df = skew_join_nullable(
        attempts,
        source_store.read("users").withColumn("known", F.lit(True)),
        "num",
        "request_id",
    )
    status = (
        F.when(F.col("num").isNull(), "invalid")
        .when(F.col("known"), "ok")
        .otherwise("unknown")
    )
    return joined_df.select("request_id", status.alias("status"), "num", "user_id")


def register_signups(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Assign each available user name to its earliest request, append it to ``users`` and update ``stats``.

    Each new entry stores its ``request_id``, so reruns are idempotent: they add no users and return the same result.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    users_table = target_store.versioned("users", extra_columns="request_id BIGINT")
    users_table.start_from(source_store.read("users"))

    signups = get_route_requests(
        source_store.read("site_requests"), "signup", "user_name", "requested_at"
    )
    first_signups = first_per_key(
        signups.filter(has_key("user_name")),
        ["user_name"],
        ["requested_at", "request_id"],
    )
    first_signups = first_signups.select(
        F.col("user_name").alias("user_id"), "request_id"
    )
    users_table.append(assign_new_ids(first_signups, users_table.read(), "user_id"))
    users = users_table.read()
    write_max_user_id(target_store, users)

    registered_users = users.withColumnRenamed("user_id", "user_name")
    status = (
        F.when(~has_key("user_name"), "invalid")
        .when(F.col("num").isNull(), "taken")
        .otherwise("created")
    )
    joined_df = signups.join(registered_users, ["request_id", "user_name"], "left")
    return joined_df.select("request_id", "user_name", status.alias("status"), "num")
