import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from shelfrank.plans.training.behaviour import (
    hybrid_reranker,
    implicit_feedback_recommendations,
)
from shelfrank.sources.store import Store
from tests.support import rows, run_sql, write_table

VIEWED_PAIRS_SQL = """
    SELECT DISTINCT user_num, num FROM site_requests JOIN products USING (parent_asin)
    WHERE route = 'product' AND user_num IS NOT NULL AND parent_asin <> ''
"""
SERVED_ENTRIES_SQL = "SELECT DISTINCT num_id, num_product, slot FROM served_recommendations WHERE num_product IS NOT NULL"


def assert_ranked_by_score(entries: list[tuple]) -> None:
    for _, user_entries in groupby(entries, key=lambda entry: entry[0]):
        _, ranks, scores = zip(*user_entries)
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize("tables", ["shop", "odd", "empty"])
def test_implicit_feedback_recalls_more_views_than_popularity_baseline(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    viewed = set(rows(run_sql(folder, VIEWED_PAIRS_SQL)))
    viewer_counts = Counter(product for _, product in viewed)
    actual = implicit_feedback_recommendations(spark, folder).toArrow()
    recommended = set(rows(actual, "num_id", "num_product"))
    assert Counter(user for user, _ in recommended) == {
        user: min(10, len(viewer_counts)) for user, _ in viewed
    }
    assert {product for _, product in recommended} <= viewer_counts.keys()
    assert_ranked_by_score(rows(actual, "num_id", "rank", "score"))
    assert not viewed or len(recommended & viewed) > sum(
        count for _, count in viewer_counts.most_common(10)
    )


@pytest.mark.parametrize("tables", ["shop", "odd", "empty"])
def test_reranker_preserves_all_served_entries(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = hybrid_reranker(spark, folder).toArrow()
    assert rows(actual, "num_id", "num_product", "slot") == rows(
        run_sql(folder, SERVED_ENTRIES_SQL)
    )
    assert_ranked_by_score(rows(actual, "num_id", "rank", "score"))
    assert all(0 <= score <= 1 for score in actual["score"].to_pylist())


def test_reranker_improves_mrr_for_held_out_users(spark, tmp_path):
    """Recommendations are served in random order, and users click the product that the saved model scores highest."""
    rng = random.Random(1)
    noon = datetime(2025, 1, 1, 12)
    user_factors, item_factors = (
        [[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(count)]
        for count in (400, 60)
    )
    served, requests = [], []
    for user, (x, y) in enumerate(user_factors):
        recommended = rng.sample(range(60), 10)
        clicked = max(
            recommended,
            key=lambda product: x * item_factors[product][0]
            + y * item_factors[product][1],
        )
        served += [
            (user, slot, product, None) for slot, product in enumerate(recommended, 1)
        ]
        requests.append((2 * user, noon, "index", user))
        requests.append(
            (
                2 * user + 1,
                noon + timedelta(minutes=1),
                "product",
                user,
                None,
                f"P{clicked}",
            )
        )
    tables = {
        "served_recommendations": served,
        "site_requests": requests,
        "user_factors": list(enumerate(user_factors)),
        "item_factors": list(enumerate(item_factors)),
        "products": [(f"P{product}", product) for product in range(60)],
        "meta": [],
    }
    for name, records in tables.items():
        write_table(tmp_path, name, records)
    hybrid_reranker(spark, tmp_path, tmp_path)
    report = Store(spark, tmp_path).read("reranker_report").first()
    assert 50 < report.opens < 110
    assert report.served_mrr < 0.4 < 0.7 < report.reranked_mrr
