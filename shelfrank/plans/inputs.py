"""Shared helpers for reading job inputs from a store and saving models."""

from pyspark.sql import DataFrame

from shelfrank.operators.model import FactorModel
from shelfrank.operators.ratings import build_rating_triples
from shelfrank.sources.store import Store


def read_rating_triples(store: Store, *extra_columns: str) -> DataFrame:
    """Return (user, product, rating) triples with any requested extra review columns."""
    return build_rating_triples(
        store.read("reviews"),
        store.read("users"),
        store.read("products"),
        *extra_columns
    )


def read_served_recommendations(store: Store) -> DataFrame:
    """Read the served user recommendations, deduplicated in case a list was written twice."""
    return store.read("served_recommendations").distinct()


def read_model(store: Store) -> FactorModel:
    """Load the model saved by a training job, falling back to the supplied factor tables."""
    if store.has("model"):
        return FactorModel.from_table(store.read("model"))
    return FactorModel(store.read("user_factors"), store.read("item_factors"))


def get_model_version(store: Store) -> str:
    """Return a version identifier that changes when a newly trained model replaces the saved one."""
    return store.table("model" if store.has("model") else "item_factors").origin()


def read_product_vectors(store: Store) -> DataFrame:
    """Read the saved model's product vectors, for jobs that do not need user vectors."""
    return (
        read_model(store).products if store.has("model") else store.read("item_factors")
    )


def save_model(store: Store, model: FactorModel) -> FactorModel:
    """Overwrite the store's model and return the reloaded copy."""
    return FactorModel.from_table(store.replace("model", model.as_table()))
