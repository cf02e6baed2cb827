import numpy as np
import pyarrow as pa
import pytest
from shelfrank.operators.vector_search import (
    SearchLimits,
    most_similar,
    ranked_rows,
    top_matches,
)
from shelfrank.plans.scoring.recommendations import approx_user_recommendations
from shelfrank.plans.scoring.similarity import (
    approx_similar_products,
    product_taste_clusters,
)
from tests import brute_force
from tests.support import read_table, rows, read_saved_vectors

# Disable broadcasting and make tasks small enough that each region is partitioned by both candidates and queries.
SHUFFLED_LIMITS = SearchLimits(
    broadcast_bytes=0, region_bytes=40 * 8 * 5, tree_sample=100
)
parametrize_search_strategies = pytest.mark.parametrize(
    "limits", [SearchLimits(), SHUFFLED_LIMITS], ids=["broadcast", "shuffled"]
)


def make_edge_case_vectors(count: int, seed: int) -> dict[int, np.ndarray]:
    """Generate vectors where about a third are identical and some are zero, parallel, or so small their scores tie."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0.3, 1, (count, 4))
    vectors[::3] = vectors[0]
    vectors[1::17] = 0
    vectors[2::19] = 2 * vectors[0]
    vectors[4::23] *= 1e-8
    return dict(zip((rng.permutation(count) * 2**33 - 5).tolist(), vectors))


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        [(n, v.tolist()) for n, v in vectors.items()],
        "id BIGINT, features ARRAY<DOUBLE>",
    )


@parametrize_search_strategies
def test_top_matches_equals_brute_force(spark, limits):
    queries = make_edge_case_vectors(300, 1)
    candidates = make_edge_case_vectors(700, 2)
    matches_df = top_matches(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        7,
        limits=limits,
    )
    assert rows(ranked_rows(matches_df, "query", "match")) == brute_force.top_k_matches(
        queries, candidates, 7
    )


@parametrize_search_strategies
def test_top_matches_returns_k_results_when_enough_candidates_remain_after_exclusions(
    spark, limits
):
    queries = make_edge_case_vectors(60, 3)
    candidates = make_edge_case_vectors(400, 4)
    no_matches_id, few_matches_id = list(queries)[:2]
    excluded = {
        (query, match)
        for query, _, match, _ in brute_force.top_k_matches(queries, candidates, 12)[
            ::2
        ]
    }
    excluded |= {(no_matches_id, match) for match in candidates} | {
        (few_matches_id, match) for match in list(candidates)[3:]
    }
    excluded |= {(few_matches_id, 123), (456, next(iter(candidates)))}
    excluded_df = spark.createDataFrame(
        [*excluded, *excluded], "id BIGINT, match BIGINT"
    )
    matches_df = top_matches(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        5,
        excluded_df,
        limits=limits,
    )
    assert rows(ranked_rows(matches_df, "query", "match")) == brute_force.top_k_matches(
        queries, candidates, 5, excluded
    )


@parametrize_search_strategies
@pytest.mark.parametrize("count", [1, 6, 500])
def test_most_similar_equals_brute_force(spark, limits, count):
    vectors = make_edge_case_vectors(count, 5)
    matches_df = most_similar(make_vectors_df(spark, vectors), 10, limits=limits)
    assert rows(
        ranked_rows(matches_df, "query", "match")
    ) == brute_force.nearest_neighbours(vectors, 10)


def assert_high_recall(
    approx: list[tuple], exact: list[tuple], queries: dict, candidates: dict
) -> None:
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert approx == sorted(approx, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(query, match) for query, _, match, _ in approx}) == len(approx)
    assert all(
        abs(queries[query] @ candidates[match] - score) < 1e-6
        for query, _, match, score in approx
    )
    kth_score = {query: score for query, _, _, score in exact}
    assert sum(
        score >= kth_score[query] for query, _, _, score in approx
    ) >= 0.93 * len(exact)


@pytest.mark.parametrize("tables", ["shop", "odd", "empty"])
def test_approximate_search_returns_full_top_k_with_exact_scores_and_high_recall(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    users, products = read_saved_vectors(folder)
    exact = brute_force.top_k_matches(users, products, 10)
    assert_high_recall(
        rows(approx_user_recommendations(spark, folder)), exact, users, products
    )
    unit_vectors = brute_force.normalize_vectors(products)
    exact = brute_force.nearest_neighbours(products, 10)
    assert_high_recall(
        rows(approx_similar_products(spark, folder)), exact, unit_vectors, unit_vectors
    )


@parametrize_search_strategies
def test_approximate_search_has_high_recall_regardless_of_partitioning(spark, limits):
    vectors = dict(enumerate(np.random.default_rng(6).normal(size=(900, 5))))
    input_dfs = make_vectors_df(spark, vectors), make_vectors_df(
        spark, vectors
    ).repartition(7)
    first, second = (
        rows(ranked_rows(most_similar(df, 10, 0.96, limits), "query", "match"))
        for df in input_dfs
    )
    exact = brute_force.nearest_neighbours(vectors, 10)
    unit_vectors = brute_force.normalize_vectors(vectors)
    assert first == second != exact
    assert_high_recall(first, exact, unit_vectors, unit_vectors)


def test_broadcasting_does_not_change_approximate_results(spark, shop):
    vectors_df = spark.read.parquet(f"{shop}/item_factors.parquet")
    broadcast, shuffled = (
        rows(most_similar(vectors_df, 10, 0.9, SearchLimits(size)))
        for size in (2**30, 0)
    )
    assert broadcast == shuffled != rows(most_similar(vectors_df, 10))


@pytest.mark.parametrize("tables", ["shop", "odd"])
def test_taste_clusters_are_compact_with_correct_ids_sizes_and_distances(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    unit_vectors = brute_force.normalize_vectors(read_saved_vectors(folder)[1])
    actual = rows(product_taste_clusters(spark, folder))
    assert [row[0] for row in actual] == sorted(unit_vectors)
    clusters = {
        cluster: [row[0] for row in actual if row[1] == cluster]
        for _, cluster, _, _ in actual
    }
    centroids = {
        cluster: np.mean([unit_vectors[n] for n in members], axis=0)
        for cluster, members in clusters.items()
    }
    assert len(clusters) <= 20
    converged_count = 0
    for product, cluster, size, distance in actual:
        assert (cluster, size) == (min(clusters[cluster]), len(clusters[cluster]))
        assert distance == pytest.approx(
            np.linalg.norm(unit_vectors[product] - centroids[cluster]), abs=1e-9
        )
        converged_count += (
            distance
            <= min(
                np.linalg.norm(unit_vectors[product] - c) for c in centroids.values()
            )
            + 1e-9
        )
    assert converged_count >= 0.95 * len(actual)
    assert (
        sum(row[3] ** 2 for row in actual)
        <= 0.55 * len(unit_vectors) * np.var(list(unit_vectors.values()), axis=0).sum()
    )
