"""Streaming ingestion of reviews, latest ratings and new user IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.validity import has_key, is_valid_rating
from shelfrank.operators.dictionaries import distinct_keys, assign_new_ids, get_next_id
from shelfrank.operators.lines import parse_reviews, select_rejected_lines
from shelfrank.plans.ingest.reviews import append_unseen
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.streaming.runner import run_stream

_REVIEW_DEDUP_KEYS = ["user_id", "parent_asin", "rating", "reviewed_at"]


def stream_load_reviews(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Parse and deduplicate incoming ``review_lines`` and append them to ``reviews``.

    Training reads the same table. Invalid lines go to ``arrived_quarantine``. The stream is stateless: it
    deduplicates against the table itself, so reviews written by other jobs are also skipped.
    """
    target_store = open_target(spark, target)
    reviews_table = target_store.versioned("reviews")
    quarantine_table = target_store.versioned("arrived_quarantine")

    def write_batch(batch: DataFrame, label: str) -> None:
        quarantine_table.append(select_rejected_lines(batch), label)
        append_unseen(reviews_table, batch, _REVIEW_DEDUP_KEYS, label)

    parsed = parse_reviews(
        open_source(spark, source).stream("review_lines", files_per_batch)
    )
    run_stream(parsed, "load_reviews", target_store, write_batch, poll_seconds)
    return reviews_table.read().select(*_REVIEW_DEDUP_KEYS)


def stream_latest_ratings(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest rating per user and product into ``latest_ratings``.

    An older review that arrives late only increments the review count.
    """
    target_store = open_target(spark, target)
    ratings_table = target_store.versioned("latest_ratings")
    latest_ratings = (
        open_source(spark, source)
        .stream("reviews", files_per_batch)
        .filter(is_valid_rating() & has_key("user_id") & has_key("parent_asin"))
        .groupBy("user_id", "parent_asin")
        .agg(
            F.max(F.struct("reviewed_at", "review_id", "rating")).alias("last"),
            F.count("*").alias("review_count"),
        )
        .select(
            "user_id",
            "parent_asin",
            "last.review_id",
            "last.rating",
            "last.reviewed_at",
            "review_count",
        )
    )
    run_stream(
        latest_ratings,
        "latest_ratings",
        target_store,
        ratings_table.upsert,
        poll_seconds,
    )
    return ratings_table.read()


def stream_extend_user_dictionary(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Assign an ID in ``users`` to each new reviewer when their first review arrives.

    Each batch continues from the highest stored ID, so restarts leave no gaps. Return the added entries.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    users_table = target_store.versioned("users")
    users_table.start_from(source_store.read("users"))
    first_new_id = get_next_id(source_store.read("users"))

    def append_new_users(batch: DataFrame, label: str) -> None:
        users_table.append(
            assign_new_ids(
                distinct_keys(batch, "user_id"), users_table.read(), "user_id"
            ),
            label,
        )

    run_stream(
        source_store.stream("reviews", files_per_batch).select("user_id"),
        "new_users",
        target_store,
        append_new_users,
        poll_seconds,
    )
    return users_table.read().filter(F.col("num") >= first_new_id)
