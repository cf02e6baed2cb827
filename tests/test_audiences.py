import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfrank.operators import audiences
from shelfrank.operators.audiences import (
    top_k_by_audience_overlap,
    find_overlap_candidates,
    find_similar_audiences,
)
from shelfrank.plans.ratings.audiences import (
    approx_category_audience,
    approx_most_reviewed,
    approx_shared_audience_pairs,
)
from shelfrank.plans.scoring.predictions import approx_error_quantiles
from shelfrank.sources.store import Store
from shelfrank.staging import stage
from tests import brute_force
from tests.support import read_table, rows, run_reference_sql

parametrize_datasets = pytest.mark.parametrize("tables", ["shop", "odd", "empty"])
PAIRS_SCHEMA = "num_id BIGINT, num_product BIGINT"


@pytest.mark.parametrize("heavy_from", [0, 6, 100, 1000])
def test_top_k_overlap_is_independent_of_heavy_user_threshold(
    spark, monkeypatch, heavy_from
):
    monkeypatch.setattr(audiences, "HEAVY_BLOCK_PRODUCTS", 70)
    monkeypatch.setattr(audiences, "MAX_HEAVY_USERS", 150)
    rng = random.Random(3)
    sizes = [300, 280, 150, 40, 20] + [rng.randint(1, 8) for _ in range(200)]
    pairs = [
        (user, product)
        for user, size in enumerate(sizes)
        for product in rng.sample(range(300), size)
    ]
    pairs += [(user, 0) for user in range(0, 200, 2)]
    users_by_product = brute_force.group_users_by_product(pairs)
    expected = []
    for product, users in sorted(users_by_product.items()):
        overlaps = [
            (len(users & other) / len(users | other), len(users & other), -n)
            for n, other in users_by_product.items()
        ]
        top_k = sorted(
            (o for o in overlaps if o[1] >= 2 and -o[2] != product), reverse=True
        )[:5]
        expected += [
            (product, rank, -n, shared, jaccard)
            for rank, (jaccard, shared, n) in enumerate(top_k, 1)
        ]
    assert (
        rows(
            top_k_by_audience_overlap(
                spark.createDataFrame(pairs, PAIRS_SCHEMA), 5, heavy_from=heavy_from
            )
        )
        == expected
    )


def test_staged_rows_per_product_are_bounded_for_heavy_users(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(
        audiences, "stage", lambda df: staged.append(stage(df)) or staged[-1]
    )
    pairs = (
        spark.range(16 * 2400)
        .filter("xxhash64(id) > 0")
        .selectExpr("id % 16 AS num_id", "id div 16 AS num_product")
    )
    assert top_k_by_audience_overlap(pairs, 10).count() > 23_900
    assert sum(df.count() for df in staged) < 20 * 2400


def test_users_who_review_all_products_add_no_candidates(spark):
    regular_pairs = spark.range(6000).selectExpr(
        "if(id < 3, id + 6, id) AS num_id", "id div 6 AS num_product"
    )
    heavy_user_pairs = spark.range(2000).selectExpr("-1 - id % 2", "id div 2")
    members = regular_pairs.union(heavy_user_pairs).selectExpr("*", "8L AS audience")
    assert rows(find_overlap_candidates(members, 0.27)) == [(0, 1)]


@parametrize_datasets
def test_approx_shared_audience_pairs_include_high_jaccard_pairs(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    members = brute_force.group_users_by_product(
        rows(run_reference_sql(folder, "rating_triples"), "num_id", "num_product")
    )
    eligible = sorted(product for product, users in members.items() if len(users) >= 5)
    exact = {
        (a, b): len(members[a] & members[b]) / len(members[a] | members[b])
        for a, b in combinations(eligible, 2)
    }
    actual = rows(approx_shared_audience_pairs(spark, folder))
    for a, b, size_a, size_b, jaccard in actual:
        assert (size_a, size_b, jaccard) == (
            len(members[a]),
            len(members[b]),
            pytest.approx(exact[a, b]),
        )
        assert jaccard >= 0.2
    expected_pairs = {pair for pair, jaccard in exact.items() if jaccard >= 0.3}
    assert expected_pairs <= {row[:2] for row in actual}


def test_jaccard_estimate_is_accurate_when_audiences_exceed_sketch_capacity(spark):
    spans = {1: (0, 60_000), 2: (20_000, 80_000), 3: (75_000, 140_000)}
    first, second, third = (
        spark.range(*span).selectExpr("id", f"{n}L") for n, span in spans.items()
    )
    pairs = first.union(second).union(third).toDF("num_id", "num_product")
    assert rows(find_similar_audiences(pairs, 0.3, 5)) == [
        (1, 2, 60_000, 60_000, pytest.approx(0.5, abs=0.03))
    ]


@parametrize_datasets
def test_approx_category_audience_is_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = rows(run_reference_sql(folder, "exact_category_audience"))
    actual = rows(approx_category_audience(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(actual, expected)
    )


def assert_frequent_keys(actual: list[tuple], keys: list) -> None:
    counts = Counter(key for key in keys if key)
    total = counts.total()
    assert {key for key, count in counts.items() if count >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for key, estimate, reported_total in actual:
        assert reported_total == total
        assert abs(estimate - counts[key]) <= 0.0005 * total <= counts[key]


@parametrize_datasets
def test_approx_most_reviewed_finds_all_frequent_products(spark, request, tables):
    folder = request.getfixturevalue(tables)
    keys = read_table(folder, "reviews")["parent_asin"].to_pylist()
    assert_frequent_keys(rows(approx_most_reviewed(spark, folder)), keys)


def test_finds_frequent_products_when_long_tail_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 9 = 1 THEN concat('warm', id % 110) ELSE string(id) END"
    reviews = spark.range(0, 300_000, 1, 7).selectExpr(f"{key_expr} AS parent_asin")
    actual = rows(
        approx_most_reviewed(spark, Store(spark, tables={"reviews": reviews}))
    )
    assert len(actual) == 111
    assert_frequent_keys(actual, reviews.toArrow()["parent_asin"].to_pylist())


@parametrize_datasets
def test_approx_error_quantiles_have_rank_error_within_one_percent(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    errors = defaultdict(list)
    for _, _, product, rating, prediction in rows(
        run_reference_sql(folder, "refresh_predictions")
    ):
        errors[product].append(abs(rating - prediction))
    actual = rows(approx_error_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (product, len(values)) for product, values in errors.items()
    )
    for product, count, *estimates in actual:
        sorted_errors = sorted(errors[product])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(1, math.floor((quantile - 0.01) * count))
            high = min(count, math.ceil((quantile + 0.01) * count))
            assert (
                sorted_errors[low - 1] - 1e-9
                <= estimate
                <= sorted_errors[high - 1] + 1e-9
            )
