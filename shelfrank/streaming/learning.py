"""Online updates to factor vectors and recommendations between full training runs."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.validity import is_valid_form_rating, has_key
from shelfrank.functions.vectors import aggregate_elementwise, zeros
from shelfrank.operators.als import AlsSettings
from shelfrank.operators.dictionaries import min_num_per_key
from shelfrank.operators.joins import skew_join, semi_join
from shelfrank.operators.least_squares import adjust_vectors, observations
from shelfrank.operators.model import FactorModel
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.ratings import RATING_COLUMNS, build_rating_triples
from shelfrank.operators.vector_search import ranked_rows, top_matches
from shelfrank.plans.inputs import get_model_version, read_model
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.staging import stage
from shelfrank.streaming.runner import run_stream


def stream_user_recommendations(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    length: int = LIST_LENGTH,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Refresh a user's recommendations in ``live_recommendations`` whenever they submit a rating.

    The user's vector is refitted to their latest rating of each product, stored in ``submitted_ratings``,
    with the saved vector as the prior. Product vectors are held fixed.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    ratings_table = target_store.versioned("submitted_ratings")
    recommendations_table = target_store.versioned("live_recommendations")
    is_valid = F.isnotnull("user_num") & has_key("parent_asin") & is_valid_form_rating()
    latest_ratings = (
        source_store.stream("site_requests", files_per_batch)
        .filter((F.col("route") == "rate") & is_valid)
        .groupBy(F.col("user_num").alias("num_id"), "parent_asin")
        .agg(
            F.max(F.struct("requested_at", "request_id", "stars"))["stars"]
            .cast("double")
            .alias("rating")
        )
    )

    def refresh_recommendations(batch: DataFrame, label: str) -> None:
        ratings_table.upsert(batch, label)
        model = read_model(source_store)
        ratings = semi_join(ratings_table.read(), batch, "num_id")
        ratings = skew_join(
            ratings, min_num_per_key(source_store.read("products")), "parent_asin"
        )
        observed = observations(ratings, "num_id", "num", model.products)
        priors = _lookup_vectors(batch, "num_id", model.users, zeros(model.width))
        vectors = stage(
            adjust_vectors(
                observed, priors, model.width, reg_param=AlsSettings.reg_param
            )
        )
        recommendations_table.upsert(
            ranked_rows(
                top_matches(vectors, model.products, length), "num_id", "num_product"
            ),
            label,
        )

    run_stream(
        latest_ratings,
        "user_recommendations",
        target_store,
        refresh_recommendations,
        poll_seconds,
    )
    return recommendations_table.read()


def stream_online_factors(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    inertia: float = 10.0,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the target's ``model`` from incoming reviews, starting from the source's saved model.

    Each batch updates its user vectors and then its product vectors, balancing fit to the batch against distance
    from their previous values. ``inertia`` weights the distance penalty, so one rating has a small effect and
    many have a large one. Unseen IDs start at the mean user or product vector. Learning restarts whenever the
    source has a newly trained model; ``model_origin`` records that model's version and mean vectors.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    model_table = target_store.versioned("model")
    origin_table = target_store.versioned("model_origin")

    def sync_source_model() -> Row:
        """Copy the source model to the target if its version has changed, and return its metadata."""
        version = get_model_version(source_store)
        if (
            origin_table.exists()
            and (stored_metadata := origin_table.read().first()).origin == version
        ):
            return stored_metadata
        source_model = read_model(source_store)
        if model_table.origin() != version:
            model_table.replace(source_model.as_table())
        if model_table.origin() == get_model_version(source_store):
            # Source and target share the table, so this copy is not a newly trained model.
            version = model_table.origin()
        means = (
            _mean_vector(vectors, source_model.width)
            for vectors in (source_model.users, source_model.products)
        )
        new_metadata = (
            spark.range(1)
            .select(F.lit(version), *means)
            .toDF("origin", "mean_user", "mean_product")
        )
        return origin_table.replace(new_metadata).first()

    def update_factors(batch: DataFrame, label: str) -> None:
        metadata = sync_source_model()
        model = FactorModel.from_table(model_table.read())
        triples = stage(
            build_rating_triples(
                batch, source_store.read("users"), source_store.read("products")
            )
        )
        users = _lookup_vectors(
            triples, "num_id", model.users, F.lit(metadata.mean_user)
        )
        products = _lookup_vectors(
            triples, "num_product", model.products, F.lit(metadata.mean_product)
        )
        observed = observations(triples, "num_id", "num_product", products)
        users = stage(adjust_vectors(observed, users, model.width, inertia=inertia))
        observed = observations(triples, "num_product", "num_id", users)
        products = adjust_vectors(observed, products, model.width, inertia=inertia)
        model_table.upsert(FactorModel(users, products).as_table(), label)

    run_stream(
        source_store.stream("reviews", files_per_batch).select(*RATING_COLUMNS),
        "factors",
        target_store,
        update_factors,
        poll_seconds,
    )
    return model_table.read()


def _lookup_vectors(
    df: DataFrame, id_col: str, vectors: DataFrame, default: Column
) -> DataFrame:
    """Look up the vector for each distinct ID in ``id_col``, falling back to ``default``."""
    joined = df.select(F.col(id_col).alias("id")).distinct().join(vectors, "id", "left")
    return stage(joined.withColumn("features", F.coalesce("features", default)))


def _mean_vector(vectors: DataFrame, dim: int) -> Column:
    return vectors.agg(
        aggregate_elementwise(
            lambda component: F.coalesce(F.avg(component), F.lit(0.0)), "features", dim
        )
    ).scalar()
