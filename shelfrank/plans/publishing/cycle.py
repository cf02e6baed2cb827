"""The 12-hour refresh cycle: train a model and publish it with all derived tables as a single release."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.als import AlsSettings, TrainingSet
from shelfrank.operators.catalog import get_top_rated
from shelfrank.operators.enrichment import nest_recommendations
from shelfrank.operators.lists import as_served, product_lists, user_lists
from shelfrank.operators.model import FactorModel
from shelfrank.operators.ranking import LIST_LENGTH
from shelfrank.operators.ratings import RATING_COLUMNS, build_rating_triples
from shelfrank.operators.tuning import tune, winning_settings
from shelfrank.operators.vector_search import EXACT
from shelfrank.sources.releases import Releases
from shelfrank.sources.store import StoreAddress, Store, open_source, open_target

SOURCE_TABLES = ("reviews", "users", "products", "meta")

PUBLISHED_TABLES = (
    "user_factors",
    "item_factors",
    "predictions",
    "user_recommendations",
    "updated_user_recommendations",
    "product_recommendations",
    "top_products",
)

_NO_RATINGS_MESSAGE = "no review has a rating, a known user and a known product; the published results stay as they are"


def full_refresh_cycle(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    ranks: Sequence[int] = (AlsSettings.rank,),
    reg_params: Sequence[float] = (AlsSettings.reg_param,),
    length: int = LIST_LENGTH,
    recall: float = EXACT,
) -> DataFrame:
    """Train a model and publish it with all five result tables. Returns the entry count of each table.

    Readers use the address ``release:<target>``, which switches to the new tables only once all are written.
    A rerun with the same inputs and settings resumes the unfinished release and skips completed tables; any
    other run starts a new one. A run with no valid ratings fails rather than superseding an earlier release.
    Given multiple ``ranks`` or ``reg_params``, the job tunes them first and adds a ``tuning_report``.
    """
    source_store = open_source(spark, source)
    source_store.check(*SOURCE_TABLES)
    releases = Releases(open_target(spark, target).folder)
    reviews, users, products, meta = map(source_store.read, SOURCE_TABLES)
    checksums = _compute_checksums(
        reviews.select(*RATING_COLUMNS), users, products, meta
    )
    draft = releases.draft(
        repr([checksums, list(ranks), list(reg_params), length, recall])
    )
    draft_store = Store(spark, str(draft))

    def read_or_build(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return (
            draft_store.read(name)
            if draft_store.has(name)
            else draft_store.replace(name, build())
        )

    ratings = read_or_build(
        "ratings", lambda: build_rating_triples(reviews, users, products)
    )
    if releases.has_current() and ratings.isEmpty():
        raise ValueError(_NO_RATINGS_MESSAGE)
    get_training_set, settings = cache(lambda: TrainingSet(ratings)), AlsSettings(
        ranks[0], reg_params[0]
    )
    if len(ranks) > 1 or len(reg_params) > 1:
        settings = winning_settings(
            read_or_build(
                "tuning_report", lambda: tune(get_training_set(), ranks, reg_params)
            )
        )
    model = FactorModel.from_table(
        read_or_build("model", lambda: get_training_set().fit(settings).as_table())
    )
    read_or_build("user_factors", lambda: model.users)
    read_or_build("item_factors", lambda: model.products)
    read_or_build("predictions", lambda: model.predict(ratings))
    user_recs = read_or_build(
        "user_recommendations", lambda: user_lists(model, users, length, recall)
    )
    read_or_build(
        "updated_user_recommendations",
        lambda: nest_recommendations(as_served(user_recs), products, meta),
    )
    read_or_build(
        "product_recommendations", lambda: product_lists(model.products, length, recall)
    )
    read_or_build("top_products", lambda: get_top_rated(meta, length=length))
    releases.publish(draft)
    return count_entries({name: draft_store.read(name) for name in PUBLISHED_TABLES})


def copy_tables(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    names: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Overwrite tables in the target store with those from the source, e.g. to seed or back up a database.

    The target format defaults to JSON. Returns the entry count of each table, read back from the target.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, default_format="json")
    return count_entries(
        {name: target_store.replace(name, source_store.read(name)) for name in names}
    )


def sync_document_store(
    spark: SparkSession,
    source: StoreAddress,
    target: StoreAddress | None = None,
    ranks: Sequence[int] = (AlsSettings.rank,),
    reg_params: Sequence[float] = (AlsSettings.reg_param,),
    length: int = LIST_LENGTH,
    recall: float = EXACT,
) -> DataFrame:
    """Run the refresh cycle on a document database's collections and overwrite its result collections.

    The release is fully staged in the ``target`` folder first, so a failure during computation leaves the database
    unchanged. The job also fails without modifying the database if a field is missing, or if there are no valid
    ratings and earlier results exist. Returns the entry count of each collection, read back from the database.
    """
    database = open_source(spark, source)
    staging_store = open_target(spark, target)
    full_refresh_cycle(
        spark, database, staging_store, ranks, reg_params, length, recall
    )
    release = Store(spark, f"release:{staging_store.folder}")
    if release.read("ratings").isEmpty() and database.has("user_recommendations"):
        raise ValueError(_NO_RATINGS_MESSAGE)
    return copy_tables(spark, release, database, PUBLISHED_TABLES)


def count_entries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, or the array elements for tables with a ``recommendations`` column."""

    def count_table_entries(name: str, df: DataFrame) -> DataFrame:
        entries = (
            F.array_size("recommendations")
            if "recommendations" in df.columns
            else F.lit(1)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum(entries), F.lit(0)).alias("entry_count"),
        )

    return reduce(
        DataFrame.union, [count_table_entries(name, df) for name, df in tables.items()]
    )


def _compute_checksums(*tables: DataFrame) -> list[tuple]:
    """Sum the row hashes of each table to detect changes regardless of storage format."""
    row_hash = (
        F.xxhash64(F.struct("*").cast("string"))
        .cast("decimal(28, 0)")
        .alias("row_hash")
    )
    hashes = reduce(
        DataFrame.union,
        [
            table.select(F.lit(i).alias("at"), row_hash)
            for i, table in enumerate(tables)
        ],
    )
    return sorted(map(tuple, hashes.groupBy("at").sum("row_hash").collect()))
