"""A latent-factor model backed by two DataFrames of factor vectors."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot
from shelfrank.operators.dictionaries import union_by_entity
from shelfrank.operators.joins import skew_join


class FactorModel:
    """User and product factors (``id``, ``features``) whose dot product predicts a rating."""

    def __init__(self, users: DataFrame, products: DataFrame):
        self.users = users
        self.products = products

    @classmethod
    def from_table(cls, factors_df: DataFrame) -> FactorModel:
        users, products = (
            factors_df.filter(F.col("entity") == entity)
            for entity in ("user", "product")
        )
        return cls(users.select("id", "features"), products.select("id", "features"))

    @classmethod
    def from_spark_ml(cls, als_model: ALSModel) -> FactorModel:
        bigint_id = F.col("id").cast("bigint")
        model = cls(
            als_model.userFactors.withColumn("id", bigint_id),
            als_model.itemFactors.withColumn("id", bigint_id),
        )
        model.width = als_model.rank
        return model

    def as_table(self) -> DataFrame:
        """Union the user and product factors so the model can be saved in a single write."""
        factors_df = union_by_entity(self.users, self.products)
        return factors_df.select(
            "entity", F.col("id").cast("bigint"), F.col("features").cast("array<float>")
        )

    @cached_property
    def width(self) -> int:
        """The dimension of the factor vectors, or 0 for an empty model."""
        return vector_width(self.products) or vector_width(self.users)

    def with_vectors(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Add ``user_vector``, ``product_vector`` and their unclipped ``prediction`` to user-product pairs."""
        products = self.products.select(
            F.col("id").alias("num_product"), F.col("features").alias("product_vector")
        )
        users = self.users.select(
            F.col("id").alias("num_id"), F.col("features").alias("user_vector")
        )
        # Join users first: if only products can be broadcast, this avoids shuffling pairs with vectors attached.
        joined_df = skew_join(
            skew_join(pairs, users, "num_id", how), products, "num_product", how
        )
        return joined_df.withColumn(
            "prediction", dot("user_vector", "product_vector", self.width)
        )

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``prediction``. Pairs with an unknown user or product are dropped, or get null with ``keep_unknown``."""
        return self.with_vectors(pairs, "left" if keep_unknown else "inner").select(
            *pairs.columns, "prediction"
        )


def vector_width(vectors: DataFrame) -> int:
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else 0
