"""A bias-only baseline for benchmarking factor models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.dictionaries import union_by_entity
from shelfrank.operators.joins import skew_join
from shelfrank.plans.inputs import read_rating_triples
from shelfrank.sources.store import StoreAddress, open_source
from shelfrank.staging import RollingStage, stage_with_metrics

# Iterations within a query plan reuse the two ratings shuffles. Checkpointing between plans truncates the lineage.
_ITERATIONS_PER_CHECKPOINT = 4


def rating_bias_baseline(
    spark: SparkSession, source: StoreAddress, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Model ratings as the global mean plus a product bias plus a user bias.

    Each iteration updates product biases, then user biases. ``damping`` shrinks biases with few ratings towards 0.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed to get biases")
    triples = read_rating_triples(open_source(spark, source)).drop("review_id")
    ratings, metrics = stage_with_metrics(triples, mean=F.avg("rating"))
    global_mean = F.lit(metrics["mean"]).cast("double")

    def compute_biases(id_column: str, df: DataFrame) -> DataFrame:
        residual_sum = F.sum(F.col("rating") - global_mean - F.col("bias"))
        return df.groupBy(F.col(id_column).alias("id")).agg(
            F.count("*").alias("rating_count"),
            global_mean.alias("global_mean"),
            (residual_sum / (F.count("*") + damping)).alias("bias"),
        )

    def join_biases(id_column: str, biases: DataFrame) -> DataFrame:
        return skew_join(
            ratings, biases.select(F.col("id").alias(id_column), "bias"), id_column
        )

    checkpoint = RollingStage(spark)
    with_user_bias = ratings.withColumn("bias", F.lit(0.0))
    for iteration in range(1, sweeps + 1):
        product_biases = compute_biases("num_product", with_user_bias)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == sweeps:
            product_biases = checkpoint.advance(product_biases)
        user_biases = compute_biases(
            "num_id", join_biases("num_product", product_biases)
        )
        with_user_bias = join_biases("num_id", user_biases)
    return union_by_entity(user_biases, product_biases)
