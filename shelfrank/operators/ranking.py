"""Global and per-group top-k ranking, and conversion between ranked rows and arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIST_LENGTH = 10

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each partition is limited to ``k`` rows before ranking."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``rank``.

    Spark limits every group to ``k`` rows per partition before the shuffle, so a skewed group costs no more than any
    other. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_k_per_group(df, keys, order_by, 1).drop("rank")


def ordered_list(position_col: str, *fields: Column | str) -> Column:
    """Aggregate a group of bounded size into an array of structs, sorted by ``position_col``."""
    entries = F.collect_list(
        F.struct(F.col(position_col).alias("place"), F.struct(*fields).alias("entry"))
    )
    return F.array_sort(
        entries, lambda a, b: F.signum(a["place"] - b["place"]).cast("int")
    )["entry"]


def unnest(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode an array into one row per element with its 1-based position. Null and empty arrays produce no rows."""
    other_cols = [name for name in df.columns if name != array_col]
    return df.select(
        *other_cols, F.posexplode(array_col).alias(position_col, element_col)
    ).withColumn(position_col, F.col(position_col) + 1)
