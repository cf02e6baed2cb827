"""The (user, product, rating) triples used to train every model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.validity import is_valid_rating
from shelfrank.operators.dictionaries import attach_ids

SEED = 42
TRAIN_SHARE = 0.8
MIN_POSITIVE_RATING = 4.0
PRODUCT_KEYS = ("parent_asin", "asin")

# Review columns required to build a rating triple.
RATING_COLUMNS = ("review_id", "user_id", "parent_asin", "rating")


def build_rating_triples(
    reviews: DataFrame, users: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return valid ratings with integer ids, keeping repeated ratings and dropping unknown users and products."""
    valid_ratings = reviews.filter(is_valid_rating()).select(
        *RATING_COLUMNS, *extra_cols
    )
    with_product_ids = attach_ids(
        valid_ratings, "parent_asin", products, "parent_asin", "num_product"
    )
    with_user_ids = attach_ids(with_product_ids, "user_id", users, "user_id", "num_id")
    return with_user_ids.select(
        "review_id", "num_id", "num_product", "rating", *extra_cols
    )


def with_product_join_key(reviews: DataFrame, product_key: str) -> DataFrame:
    """Set ``parent_asin``, the join key to the product dictionary, to either the parent or the variant ASIN."""
    if product_key not in PRODUCT_KEYS:
        raise ValueError(f"product_key must be one of {', '.join(PRODUCT_KEYS)}")
    return reviews.withColumn("parent_asin", F.col(product_key))


def get_positive_pairs(triples: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs with at least one positive rating."""
    return (
        triples.filter(F.col("rating") >= MIN_POSITIVE_RATING)
        .select("num_id", "num_product")
        .distinct()
    )


def pair_hash_fraction(seed: int = SEED) -> Column:
    """Hash each user-product pair to a uniform value in [0, 1).

    Unlike ``randomSplit``, this is independent of partitioning and assigns all ratings of a pair
    to the same split.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "num_id", "num_product"), 11
    ) / float(2**53)


def with_train_test_split(
    triples: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column that assigns each row to 'train' or 'test'."""
    return triples.withColumn(
        "side",
        F.when(pair_hash_fraction(seed) < train_fraction, "train").otherwise("test"),
    )


def exact_rating_sum() -> Column:
    """Sum a group's ratings as decimals, so the result is exact and independent of row order."""
    return F.sum(F.col("rating").cast("decimal(28, 16)"))


def rmse() -> Column:
    """Return the root mean squared error over a group's scored rows, or null if it has none."""
    return F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))
