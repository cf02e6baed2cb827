"""Tests for the shuffle, memory and disk usage of jobs. All ratings and vectors are synthetic."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfrank import session
from shelfrank.operators.audiences import find_overlap_candidates
from shelfrank.operators.batches import from_matrix
from shelfrank.operators.enrichment import nest_recommendations
from shelfrank.operators.vector_search import SearchLimits, top_matches
from shelfrank.plans.lists.from_likes import neighbour_based_recommendations
from shelfrank.sources.store import Store
from shelfrank.streaming import popularity
from tests.brute_force import solve_ridge
from tests.support import get_executed_plan, rows

SMALL_REGION_LIMITS = SearchLimits(region_bytes=256 * 8 * 9)


def make_ratings_df(spark, num_rows=3000, num_users=100, num_products=40):
    return spark.range(0, num_rows, 1, 3).selectExpr(
        f"pmod(xxhash64(id, 1), {num_users}) AS num_id",
        f"pmod(xxhash64(id, 2), {num_products}) AS num_product",
        "double(pmod(xxhash64(id, 3), 5) + 1) AS rating",
    )


def make_vectors_table(num_rows, seed, dim=8):
    features = (
        np.random.default_rng(seed).normal(size=(num_rows, dim)).astype(np.float32)
    )
    return pa.table({"id": np.arange(num_rows), "features": from_matrix(features)})


def make_store(ratings, **tables):
    key_exprs = {
        "users": "string(num_id) AS user_id",
        "products": "string(num_product) AS parent_asin",
    }
    tables["reviews"] = ratings.selectExpr(
        "xxhash64(*) AS review_id", *key_exprs.values(), "rating"
    )
    for (name, key_expr), id_col in zip(key_exprs.items(), ratings.columns):
        tables[name] = ratings.selectExpr(f"{id_col} AS num", key_expr).distinct()
    return Store(ratings.sparkSession, tables=tables)


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts its rows each time Spark computes them."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def count_review_scans(spark, job) -> float:
    source = make_store(make_ratings_df(spark, 3000))
    reviews, row_counter = with_row_counter(source.read("reviews"))
    job(
        spark,
        Store(
            spark,
            tables={
                "reviews": reviews,
                **{name: source.read(name) for name in ("users", "products")},
            },
        ),
    )
    return row_counter.value / 3000


def list_shuffle_files(spark) -> set[Path]:
    folders = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")
    }


def count_new_shuffle_bytes(spark, existing_files: set[Path]) -> int:
    return sum(
        file.stat().st_size for file in list_shuffle_files(spark) - existing_files
    )


def test_excluded_pairs_are_computed_once_across_regions(spark):
    excluded_pairs, row_counter = with_row_counter(
        spark.range(50).selectExpr("id", "id AS match")
    )
    queries, candidates = (
        spark.createDataFrame(make_vectors_table(count, count)) for count in (50, 400)
    )
    matches = top_matches(
        queries, candidates, 3, excluded_pairs, limits=SMALL_REGION_LIMITS
    )
    assert len(matches.collect()) == row_counter.value == 50


def test_large_audiences_sharing_one_user_are_not_candidates(spark):
    users_a = set(range(1, 20))
    users_b = set(range(21, 40))
    audiences = {
        1: users_a | {0},
        2: users_b | {0},
        3: users_a | {50},
        4: users_a | {51},
        5: users_b | {52},
        6: users_b | {53},
    }
    members = [
        (user, product, len(users))
        for product, users in audiences.items()
        for user in users
    ]
    actual = find_overlap_candidates(
        spark.createDataFrame(members, "num_id long, num_product long, audience long"),
        0.3,
    )
    assert rows(actual) == [(1, 3), (1, 4), (2, 5), (2, 6), (3, 4), (5, 6)]


def test_weekly_totals_have_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(session, "_TASK_ROWS", 1000, raising=False)
    daily = spark.range(2000).selectExpr(
        "date'2024-01-01' AS day", "string(id) AS parent_asin", "1 reviews", "4 stars"
    )
    totals = popularity._compute_affected_window_totals(
        daily.select("day").distinct(), daily, 7
    )
    partition_sizes = [
        size for _, size in rows(totals.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 14_000 and max(partition_sizes) < 1500


def test_votes_are_aggregated_after_repartitioning_to_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "_TASK_ROWS", 100, raising=False)
    likes = spark.range(300).selectExpr(
        "id AS num_id", "id % 7 AS num_product", "5D AS rating"
    )
    neighbours = spark.range(7).selectExpr(
        "id AS product1", "sequence(id + 1, id + 4) AS recommendations"
    )
    actual = neighbour_based_recommendations(
        spark, make_store(likes, served_neighbours=neighbours)
    )
    post_shuffle, *pre_shuffle = re.split(
        r"Exchange hashpartitioning\(num_id#\w+, num_product#\w+, 12\)",
        get_executed_plan(actual),
    )
    assert pre_shuffle and "partial_count" in post_shuffle
    assert actual.count() == 1200


def test_metadata_join_does_not_shuffle_nested_pages(spark, small_shop, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    products, meta = (
        Store(spark, small_shop).read(name) for name in ("products", "meta")
    )
    entries = spark.range(200).selectExpr(
        "id AS num_id", "1 AS slot", "id % 4 - 1 AS num_product", "id / 7 AS rating"
    )
    pages = nest_recommendations(entries, products, meta, page_size=20)
    assert "Exchange" not in get_executed_plan(pages).split("partial_collect_list")[0]
    sizes = rows(pages.select("num_product", "page", F.size("recommendations")))
    assert sizes == [
        (product, page, size)
        for product in range(-1, 3)
        for page, size in enumerate((20, 20, 10), 1)
    ]
