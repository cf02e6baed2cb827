"""Build the rating triples, split them for training, and profile the rating matrix and graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.dictionaries import union_dictionaries, union_by_entity
from shelfrank.operators.graphs import connected_components
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ratings import SEED, TRAIN_SHARE, with_train_test_split
from shelfrank.plans.inputs import read_rating_triples
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.staging import stage


def rating_triples(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Overwrite ``ratings`` with a (user, product, rating) triple for every valid review, using integer ids."""
    return open_target(spark, target).replace(
        "ratings", read_rating_triples(open_source(spark, source))
    )


def train_test_split(
    spark: SparkSession,
    source: StoreAddress,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each triple to the 'train' or 'test' split. A user-product pair never appears in both."""
    return with_train_test_split(
        read_rating_triples(open_source(spark, source)), train_share, seed
    )


def rating_matrix_profile(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Profile matrix sparsity and skew by binning users and products by rating count (0, 1, 2, 4, 8, ...)."""
    source_store = open_source(spark, source)
    pair_stats = (
        read_rating_triples(source_store)
        .groupBy("num_id", "num_product")
        .agg(F.count("*").alias("triples"), F.sum("rating").alias("stars"))
    )
    id_stats = (
        pair_stats.selectExpr(
            "stack(2, 'user', num_id, 'product', num_product) AS (entity, num)",
            "triples",
            "stars",
        )
        .groupBy("entity", "num")
        .agg(
            F.sum("triples").alias("triples"),
            F.count("*").alias("pairs"),
            F.sum("stars").alias("stars"),
        )
    )
    ids = union_dictionaries(source_store.read("users"), source_store.read("products"))
    all_id_stats = ids.join(id_stats, ["entity", "num"], "left").fillna(
        0, ["triples", "pairs"]
    )
    highest_bit = F.expr("triples & shiftleft(1L, length(bin(triples)) - 1)")
    return all_id_stats.groupBy("entity", highest_bit.alias("band")).agg(
        F.count("*").alias("id_count"),
        F.sum("triples").alias("triple_count"),
        F.sum("pairs").alias("pair_count"),
        F.try_divide(F.sum("stars"), F.sum("triples")).alias("mean_rating"),
    )


def rating_graph_components(spark: SparkSession, source: StoreAddress) -> DataFrame:
    """Find the connected components of the rating graph. Factor model scores are meaningless across components.

    Each user is first replaced by edges from their rated products to the one with the lowest id, which yields
    a much smaller product-only graph with the same components.
    """
    pairs = stage(
        read_rating_triples(open_source(spark, source)).select("num_id", "num_product")
    )
    min_products = stage(pairs.groupBy("num_id").agg(F.min("num_product").alias("low")))
    roots = connected_components(
        skew_join(pairs, min_products, "num_id").withColumnRenamed(
            "num_product", "high"
        )
    )
    nodes = union_by_entity(
        min_products.selectExpr("num_id AS id", "low AS node"),
        pairs.select("num_product")
        .distinct()
        .selectExpr("num_product AS id", "num_product AS node"),
    )
    assignments = stage(
        skew_join(nodes, roots, "node", "left").select(
            "entity", "id", F.coalesce("root", "node").alias("component_id")
        )
    )
    sizes = assignments.groupBy("component_id").agg(
        *[
            F.count_if(F.col("entity") == entity).alias(f"{entity}_count")
            for entity in ("user", "product")
        ]
    )
    return skew_join(assignments, sizes, "component_id").select(
        *assignments.columns, "user_count", "product_count"
    )
