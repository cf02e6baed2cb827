"""Ingest review exports and ratings submitted through the site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import utc_now
from shelfrank.functions.validity import is_valid_form_rating, has_key, is_valid_rating
from shelfrank.operators.dictionaries import attach_user_keys, get_next_id
from shelfrank.operators.joins import anti_join
from shelfrank.operators.lines import (
    LOADED,
    is_loaded,
    parse_reviews,
    select_rejected_lines,
)
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.ranking import first_per_key
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.sources.versioned import VersionedTable
from shelfrank.staging import stage

REVIEW_FIELDS = (
    "user_id",
    "parent_asin",
    "asin",
    "rating",
    "review_text",
    "reviewed_at",
)


def load_reviews(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Load ``review_lines`` into ``reviews`` and write invalid lines to ``review_quarantine``.

    Both tables are overwritten, so retries do not create duplicates. Each review's id is its line number.
    Returns the status of every line, with the review fields for loaded lines.
    """
    target_store = open_target(spark, target)
    parsed = stage(parse_reviews(open_source(spark, source).read("review_lines")))
    quarantined = target_store.replace(
        "review_quarantine", select_rejected_lines(parsed)
    )
    reviews = target_store.replace(
        "reviews",
        _to_review_records(
            parsed.filter(is_loaded()).withColumnRenamed("line_id", "review_id")
        ),
    )
    loaded = reviews.select(
        F.col("review_id").alias("line_id"),
        F.lit(LOADED).alias("status"),
        *REVIEW_FIELDS
    )
    return loaded.unionByName(
        quarantined.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
    )


def append_new_reviews(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Append the exported reviews that are not already stored, and return the full table.

    Reviews are deduplicated by user, product and timestamp, so reprocessing an export adds nothing. Appended
    reviews get new ids and retain their source ``line_id``.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    target_table = target_store.versioned("reviews", extra_columns="line_id BIGINT")
    target_table.start_from(source_store.read("reviews"))
    parsed = stage(parse_reviews(source_store.read("review_lines")))
    target_store.replace("review_quarantine", select_rejected_lines(parsed))
    append_unseen(target_table, parsed, ["user_id", "parent_asin", "reviewed_at"])
    return target_table.read().select(
        F.when(F.col("line_id").isNull(), "stored").otherwise("added").alias("origin"),
        F.coalesce("line_id", "review_id").alias("source_id"),
        "user_id",
        "parent_asin",
        "rating",
        "reviewed_at",
    )


def append_unseen(
    target_table: VersionedTable,
    parsed: DataFrame,
    key_columns: list[str],
    label: str = "",
) -> None:
    """Deduplicate valid lines by ``key_columns`` and append those not yet stored, using the next available ids."""
    # Wrap the key in a struct so that null timestamps compare as equal.
    dedup_key = F.struct(*key_columns).alias("identity")
    sort_columns = ["line_id", "identity", "asin", "review_text"]
    new_reviews = first_per_key(
        parsed.filter(is_loaded()).select("*", dedup_key), ["identity"], sort_columns
    )
    first_id = 0
    if target_table.exists():
        # Duplicates can only fall within the batch's time range, so the scan can skip most stored files.
        reviews = target_table.read()
        reviewed_at = F.col("reviewed_at")
        time_range = (
            F.lit(bound).cast("timestamp_ntz") for bound in _get_time_range(parsed)
        )
        in_range = reviews.filter(
            reviewed_at.between(*time_range) | reviewed_at.isNull()
        )
        new_reviews = anti_join(new_reviews, in_range.select(dedup_key), "identity")
        first_id = get_next_id(reviews, "review_id")
    target_table.append(
        _to_review_records(
            number_rows(new_reviews, sort_columns[:2], "review_id", first_id), "line_id"
        ),
        label,
    )


def merge_submitted_ratings(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Upsert rating form submissions into ``current_ratings``, keeping the latest rating per user and product.

    Reviews and submissions are ranked together by timestamp. Only ratings that supersede the stored one are
    written, so replaying the same log or an older one changes nothing.
    """
    source_store = open_source(spark, source)
    key_columns = ["user_id", "parent_asin"]
    review_ratings = (
        source_store.read("reviews")
        .filter(is_valid_rating())
        .selectExpr(
            *key_columns,
            "rating",
            "reviewed_at AS rated_at",
            "'review' AS origin",
            "review_id AS source_id"
        )
    )
    submissions = source_store.read("site_requests").filter(
        (F.col("route") == "rate") & is_valid_form_rating()
    )
    site_ratings = attach_user_keys(
        submissions, source_store.read("users"), "user_num"
    ).selectExpr(
        *key_columns,
        "double(stars) AS rating",
        "requested_at AS rated_at",
        "'site' AS origin",
        "request_id AS source_id"
    )
    incoming = review_ratings.union(site_ratings).filter(
        has_key("user_id") & has_key("parent_asin")
    )

    target_table = open_target(spark, target).versioned("current_ratings")
    candidates = incoming.withColumn("is_new", F.lit(True))
    if target_table.exists():
        candidates = candidates.unionByName(
            target_table.read().withColumn("is_new", F.lit(False))
        )
    latest_first = [
        F.desc("rated_at"),
        F.desc(F.col("origin") == "site"),
        F.desc("source_id"),
        "is_new",
    ]
    target_table.upsert(
        first_per_key(candidates, key_columns, latest_first)
        .filter("is_new")
        .drop("is_new")
    )
    return target_table.read().drop("source_id")


def _get_time_range(df: DataFrame) -> tuple[str | None, str | None]:
    return tuple(
        df.agg(
            *(agg_func("reviewed_at").cast("string") for agg_func in (F.min, F.max))
        ).first()
    )


def _to_review_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "review_id", *REVIEW_FIELDS, utc_now().alias("loaded_at"), *extra_columns
    )
