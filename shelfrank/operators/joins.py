"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with skewed keys to a dimension table with few rows per key.

    Spark broadcasts the dimension if its measured size is small. Otherwise it splits skewed partitions across
    tasks, but only if both sides come directly from a shuffle and no downstream step relies on the join's
    partitioning. A dimension that was just grouped by the key, or an aggregation after the join, would
    silently send a hot key to a single task. Masking the keys' partitioning from the planner prevents both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _mask_partitioning(
        _mask_partitioning(facts, keys).join(
            _mask_partitioning(dimension, keys), keys, how
        ),
        keys,
    )


def skew_join_nullable(
    facts: DataFrame, dimension: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Left ``skew_join`` on a key that is often null. Rows with a null key are distributed by row id and never match."""
    join_key = F.coalesce(key, F.col(row_id_col).cast(facts.schema[key].dataType))
    right = _mask_partitioning(dimension, [key]).withColumnRenamed(key, "_key")
    return facts.join(
        right, (join_key == F.col("_key")) & F.col(key).isNotNull(), "left"
    ).drop("_key")


def semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``, without duplicating them."""
    return skew_join(df, lookup_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``, which may be far larger. Expects distinct keys in ``df``.

    ``lookup_df`` is first filtered to the keys in ``df``, so it is only scanned, not shuffled, when ``df`` is small.
    """
    matched_keys = skew_join(
        lookup_df.select(key), df.select(key), key, "left_semi"
    ).distinct()
    return df.join(matched_keys, key, "left_anti")


def flag_known_key(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``lookup_df``."""
    known_keys = lookup_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(df, known_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _mask_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Wrap the keys in a no-op expression that the planner cannot match to an existing partitioning."""
    return df.withColumns({key: F.greatest(key, key) for key in keys})
