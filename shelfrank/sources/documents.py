"""Id assignment for document database collections, which are keyed by ``_id`` and may lack numeric ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.numbering import number_rows

DOCUMENT_ID_SCHEMA = "_id STRING"


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Fill each null ``review_id`` with a hash of ``_id`` and the user and product keys, stable across runs."""
    hashed_id = F.xxhash64("_id", "user_id", "parent_asin")
    return reviews.withColumn("review_id", F.coalesce("review_id", hashed_id)).drop(
        "_id"
    )


def with_meta_ids(meta: DataFrame) -> DataFrame:
    """Renumber all catalog documents if any ``meta_id`` is null.

    Documents are ordered by existing ``meta_id``, then by ``_id``, because a lookup returns the lowest id.
    """
    if meta.filter(F.isnull("meta_id")).isEmpty():
        return meta.drop("_id")
    sort_keys = [
        F.asc_nulls_last("meta_id"),
        "_id",
        F.xxhash64(F.to_json(F.struct(*meta.columns))),
    ]
    return (
        number_rows(meta, sort_keys, "place")
        .withColumn("meta_id", F.col("place"))
        .drop("_id", "place")
    )


COLLECTION_ID_ASSIGNERS = {"reviews": with_review_ids, "meta": with_meta_ids}
