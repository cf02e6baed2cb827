"""Score incoming reviews with the saved model and track its prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import HOUR, period_start, interval_seconds
from shelfrank.operators.joins import anti_join
from shelfrank.operators.ratings import RATING_COLUMNS, build_rating_triples
from shelfrank.plans.inputs import read_model
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.streaming.runner import run_stream

REFRESH_PERIOD = 12 * HOUR


def stream_score_reviews(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append the predicted rating for each incoming review to ``predictions``.

    The model and ID dictionaries are reloaded for every batch, so a running stream picks up a new model. Reviews
    that already have a prediction, such as those scored by a batch job, are skipped.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    predictions_table = target_store.versioned("predictions")

    def score_batch(batch: DataFrame, label: str) -> None:
        if predictions_table.exists():
            id_range = batch.agg(F.min("review_id"), F.max("review_id")).first()
            batch = anti_join(
                batch,
                predictions_table.read().filter(F.col("review_id").between(*id_range)),
                "review_id",
            )
        predictions_table.append(
            read_model(source_store).predict(
                build_rating_triples(
                    batch, source_store.read("users"), source_store.read("products")
                )
            ),
            label,
        )

    run_stream(
        source_store.stream("reviews", files_per_batch).select(*RATING_COLUMNS),
        "scores",
        target_store,
        score_batch,
        poll_seconds,
    )
    return predictions_table.read()


def stream_model_error(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track the saved model's RMSE and coverage per 12-hour period in ``model_error``.

    The table stores running sums, so a late review is added to its event-time period without rereading older reviews.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    metrics_table = target_store.versioned("model_error")
    timestamp_cols = ("reviewed_at", "loaded_at")
    agg_exprs = {
        "triple_count": F.count("*"),
        "late_count": F.count_if(
            F.col("loaded_at") > F.col("reviewed_at") + interval_seconds(REFRESH_PERIOD)
        ),
        "scored_count": F.count("prediction"),
        "squared_error": F.sum(F.pow(F.col("prediction") - F.col("rating"), 2)),
    }

    def update_metrics(batch: DataFrame, label: str) -> None:
        triples = build_rating_triples(
            batch,
            source_store.read("users"),
            source_store.read("products"),
            *timestamp_cols
        )
        metrics = (
            read_model(source_store)
            .predict(triples, keep_unknown=True)
            .groupBy(
                period_start(F.col("reviewed_at"), REFRESH_PERIOD).alias("period_start")
            )
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        )
        if metrics_table.exists():
            combined = metrics.unionByName(metrics_table.read().drop("rmse"))
            metrics = combined.groupBy("period_start").agg(
                *[F.sum(name).alias(name) for name in agg_exprs]
            )
        metrics_table.replace(
            metrics.withColumn(
                "rmse", F.sqrt(F.try_divide("squared_error", "scored_count"))
            ),
            label,
        )

    reviews = (
        source_store.stream("reviews", files_per_batch)
        .dropna(subset="reviewed_at")
        .select(*RATING_COLUMNS, *timestamp_cols)
    )
    run_stream(reviews, "model_error", target_store, update_metrics, poll_seconds)
    return metrics_table.read().drop("squared_error")
