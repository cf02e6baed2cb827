"""Top-rated and trending product rankings, updated incrementally from incoming reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.validity import has_key, is_valid_rating
from shelfrank.operators.catalog import MINIMUM_RATINGS, get_top_rated
from shelfrank.operators.ranking import LIST_LENGTH, top_k_per_group
from shelfrank.operators.ratings import exact_rating_sum
from shelfrank.session import estimate_partition_count
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.streaming.runner import run_stream


def stream_top_products(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    minimum: int = MINIMUM_RATINGS,
    length: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain rating counts and means in ``product_ratings`` and the top-rated products in ``live_top_products``."""
    target_store = open_target(spark, target)
    stats_table = target_store.versioned("product_ratings")
    top_products_table = target_store.versioned("live_top_products")
    rated_reviews = _filter_rated_reviews(
        open_source(spark, source).stream("reviews", files_per_batch)
    )
    product_stats = rated_reviews.groupBy("parent_asin").agg(
        (exact_rating_sum().cast("double") / F.count("*")).alias("average_rating"),
        F.count("*").alias("rating_number"),
    )

    def update_rankings(batch: DataFrame, label: str) -> None:
        stats_table.upsert(batch, label)
        top_products_table.replace(
            get_top_rated(stats_table.read(), minimum, length), label
        )

    run_stream(
        product_stats, "top_products", target_store, update_rankings, poll_seconds
    )
    return top_products_table.read()


def stream_trending_products(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    days: int = 7,
    length: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a daily ranking of the most reviewed products over the trailing ``days`` in ``trending_products``.

    The stream aggregates by product and day. Only windows containing an updated day are recomputed, which
    also corrects past rankings when reviews arrive late.
    """
    target_store = open_target(spark, target)
    daily_table = target_store.versioned("daily_ratings")
    trending_table = target_store.versioned("trending_products")
    rated_reviews = _filter_rated_reviews(
        open_source(spark, source).stream("reviews", files_per_batch)
    ).dropna(subset="reviewed_at")
    daily_stats = rated_reviews.groupBy(
        F.col("reviewed_at").cast("date").alias("day"), "parent_asin"
    ).agg(F.count("*").alias("reviews"), exact_rating_sum().alias("stars"))

    def update_rankings(batch: DataFrame, label: str) -> None:
        daily_table.upsert(batch, label)
        totals = _compute_affected_window_totals(
            batch.select("day").distinct(), daily_table.read(), days
        )
        top_products = top_k_per_group(
            totals, ["last_day"], [F.desc("review_count"), "parent_asin"], length
        )
        trending_table.upsert(
            top_products.select(
                "last_day", "rank", "parent_asin", "review_count", "mean_rating"
            ),
            label,
        )

    run_stream(
        daily_stats, "trending_products", target_store, update_rankings, poll_seconds
    )
    return trending_table.read()


def _filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(is_valid_rating() & has_key("parent_asin"))


def _compute_affected_window_totals(
    changed_days: DataFrame, daily_stats: DataFrame, days: int
) -> DataFrame:
    """Aggregate by product for each sliding window of ``days`` that contains a changed day, keyed by ``last_day``.

    Dates have low cardinality, so the sets of days are broadcast. For the same reason, a product's daily rows fit
    in one partition before being exploded into windows. The partition count is based on the exploded row count.
    """
    window_end = _explode_day_offsets(0, days - 1).alias("last_day")
    required_days = changed_days.select(
        _explode_day_offsets(1 - days, days - 1).alias("day")
    ).distinct()
    required_stats = daily_stats.join(F.broadcast(required_days), "day", "left_semi")
    return (
        required_stats.repartition(
            estimate_partition_count(
                daily_stats.sparkSession, required_stats.count() * days
            ),
            "parent_asin",
        )
        .select("*", window_end)
        .join(
            F.broadcast(changed_days.select(window_end).distinct()),
            "last_day",
            "left_semi",
        )
        .groupBy("last_day", "parent_asin")
        .agg(
            F.sum("reviews").alias("review_count"),
            (F.sum("stars").cast("double") / F.sum("reviews")).alias("mean_rating"),
        )
    )


def _explode_day_offsets(min_offset: int, max_offset: int) -> Column:
    return F.explode(
        F.array(
            *[F.date_add("day", offset) for offset in range(min_offset, max_offset + 1)]
        )
    )
