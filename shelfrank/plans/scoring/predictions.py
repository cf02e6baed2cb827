"""Rating predictions and prediction error metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.dictionaries import attach_ids
from shelfrank.operators.lines import parse_exported_entries, parse_ratings
from shelfrank.operators.ratings import with_product_join_key, build_rating_triples
from shelfrank.plans.inputs import read_model, read_rating_triples
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.staging import stage

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def batch_score_review_files(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    product_key: str = "asin",
) -> DataFrame:
    """Predict ratings for a JSON review export using ids from a CSV export, and overwrite ``predictions``.

    Each input can have its own path: ``review_lines=text:PATH`` for the JSON Lines files,
    ``id_lines=text:PATH`` for the CSV files with headers, and ``model=ADDRESS``. Lines that cannot be
    parsed or scored are dropped. Joining on ``asin`` drops reviews of product variants; see ``variant_key_loss``.
    """
    source_store = open_source(spark, source)
    reviews = with_product_join_key(
        source_store.table("review_lines").read_parsed(parse_ratings), product_key
    )
    id_mappings = stage(parse_exported_entries(source_store.read("id_lines")))
    reviews = attach_ids(
        reviews,
        "parent_asin",
        id_mappings.filter("entity = 'product'"),
        "id_key",
        "num_product",
    )
    reviews = attach_ids(
        reviews, "user_id", id_mappings.filter("entity = 'user'"), "id_key", "num_id"
    )
    pairs = reviews.selectExpr(
        "line_id AS review_id", "num_id", "num_product", "rating"
    )
    predictions = open_target(spark, target).replace(
        "predictions", read_model(source_store).predict(pairs)
    )
    return predictions.withColumnRenamed("review_id", "line_id")


def refresh_predictions(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    product_key: str = "parent_asin",
) -> DataFrame:
    """Overwrite ``predictions`` with the saved model's predicted rating for every stored review it can score."""
    source_store = open_source(spark, source)
    triples = build_rating_triples(
        with_product_join_key(source_store.read("reviews"), product_key),
        source_store.read("users"),
        source_store.read("products"),
    )
    return open_target(spark, target).replace(
        "predictions", read_model(source_store).predict(triples)
    )


def saved_model_rmse(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Compute the saved model's RMSE, MAE and cold-start counts, per star level and overall (segment 'all')."""
    source_store = open_source(spark, source)
    error = F.col("prediction") - F.col("rating")
    agg_exprs = {
        "triple_count": F.count("*"),
        "scored_count": F.count("prediction"),
        "cold_user_count": F.count_if(F.isnull("user_vector")),
        "cold_product_count": F.count_if(F.isnull("product_vector")),
        "squared": F.sum(error * error),
        "absolute": F.sum(F.abs(error)),
    }
    scored = read_model(source_store).with_vectors(read_rating_triples(source_store))
    star_totals = scored.groupBy(F.floor("rating").alias("stars")).agg(
        *[agg_exprs[name].alias(name) for name in agg_exprs]
    )
    # Unlike a rollup, this re-aggregates only the five star levels and yields an 'all' row even for empty input.
    segments = star_totals.withColumn(
        "segment", F.explode(F.array(F.lit("all"), F.col("stars").cast("string")))
    )
    default_row = spark.range(1).select(F.lit("all").alias("segment"))
    totals = (
        segments.unionByName(default_row, allowMissingColumns=True)
        .fillna(0, list(agg_exprs))
        .groupBy("segment")
    )
    totals = totals.agg(*[F.sum(name).alias(name) for name in agg_exprs])
    error_metrics = {
        "rmse": F.sqrt(F.try_divide("squared", "scored_count")),
        "mae": F.try_divide("absolute", "scored_count"),
    }
    return totals.withColumns(error_metrics).drop("squared", "absolute")


def approx_error_quantiles(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Estimate the saved model's p50, p90 and p99 absolute error per product using mergeable quantile sketches."""
    source_store = open_source(spark, source)
    abs_error = F.abs(F.col("prediction") - F.col("rating"))
    quantiles = F.percentile_approx(
        abs_error, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_model(source_store)
        .predict(read_rating_triples(source_store))
        .groupBy("num_product")
        .agg(
            F.count("*").alias("scored_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)]
        )
    )
