"""Tests for streaming jobs with out-of-order input, mid-batch failures and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.jobs import JOBS
from shelfrank.sources import versioned
from shelfrank.sources.store import Store
from shelfrank.streaming.ingest import (
    stream_extend_user_dictionary,
    stream_load_reviews,
)
from shelfrank.streaming.learning import (
    stream_online_factors,
    stream_user_recommendations,
)
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    split_vectors_by_entity,
    read_table,
    rows,
    run_sql,
    read_saved_vectors,
    run_reference_sql,
    write_table,
)

SUBMITTED_RATINGS_SQL = """
    SELECT user_num, num, first(stars ORDER BY requested_at DESC, request_id DESC)::DOUBLE
    FROM site_requests JOIN (SELECT parent_asin, min(num) AS num FROM products GROUP BY ALL) USING (parent_asin)
    WHERE route = 'rate' AND user_num IS NOT NULL AND parent_asin <> '' AND stars IN ('1', '2', '3', '4', '5')
    GROUP BY ALL
"""
UNKNOWN_REVIEWERS_SQL = (
    "SELECT user_id FROM reviews WHERE user_id <> '' EXCEPT SELECT user_id FROM users"
)


@pytest.fixture
def bumpy_run(spark, tmp_path, stop):
    """Run a job on one input file, interrupt it right after a write for the second, and restart it with a third."""

    def run_with_restart(job, folder: str, table_name: str):
        table = read_table(folder, table_name)
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        source = Store(spark, folder, {table_name: f"{tmp_path}/{table_name}.parquet"})
        write_table(tmp_path, table_name, table.take(shuffled_indices[0::3]), part=0)
        job(spark, source, tmp_path / "out")
        write_table(tmp_path, table_name, table.take(shuffled_indices[1::3]), part=1)
        with stop(after_markers=1, before_next=False), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, source, tmp_path / "out")
        write_table(tmp_path, table_name, table.take(shuffled_indices[2::3]), part=2)
        return job(spark, source, tmp_path / "out", files_per_batch=1)

    return run_with_restart


@pytest.mark.parametrize(
    ("name", "tables", "streamed"),
    [
        ("stream_load_reviews", "odd", "review_lines"),
        ("stream_latest_ratings", "odd", "reviews"),
        ("stream_top_products", "shop", "reviews"),
        ("stream_trending_products", "small_shop", "reviews"),
        ("stream_score_reviews", "odd", "reviews"),
        ("stream_model_error", "odd", "reviews"),
        ("stream_recommendation_clicks", "odd", "site_requests"),
        ("stream_recommendation_clicks", "shop", "site_requests"),
    ],
)
def test_result_is_independent_of_arrival_order_and_restarts(
    request, bumpy_run, name, tables, streamed
):
    folder = request.getfixturevalue(tables)
    assert_tables_equal(
        bumpy_run(JOBS[name], folder, streamed), run_reference_sql(folder, name)
    )


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_latest_ratings", "reviews"),
        ("stream_recommendation_clicks", "site_requests"),
    ],
)
def test_running_stream_processes_new_files_across_compactions(
    spark, odd, tmp_path, monkeypatch, name, streamed
):
    monkeypatch.setattr(versioned, "MAX_LIVE_CHANGES", 2)
    table = read_table(odd, streamed)
    input_folder = tmp_path / "inbox"
    input_folder.mkdir()
    source = Store(spark, odd, {streamed: str(input_folder)})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS[name], spark, source, tmp_path / "out", poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for part in range(5):
                write_table(
                    tmp_path,
                    streamed,
                    table.take(list(range(part, len(table), 5))),
                    part,
                )
                part_file = (
                    tmp_path / f"{streamed}.parquet" / f"part-{part:03d}.parquet"
                )
                (input_folder / part_file.name).hardlink_to(part_file)
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_tables_equal(future.result(), run_reference_sql(odd, name))


def test_new_reviewers_get_consecutive_ids_across_restarts(
    spark, shop, bumpy_run, tmp_path
):
    new_users = rows(bumpy_run(stream_extend_user_dictionary, shop, "reviews"))
    existing_users = rows(read_table(shop, "users"), "user_id", "num")
    first_new_id = max(num for _, num in existing_users) + 1
    assert [(key,) for key, _ in new_users] == rows(
        run_sql(shop, UNKNOWN_REVIEWERS_SQL)
    )
    assert sorted(num for _, num in new_users) == list(
        range(first_new_id, first_new_id + len(new_users))
    )
    assert set(rows(Store(spark, tmp_path / "out").read("users"))) == {
        *existing_users,
        *new_users,
    }


def expected_live_recommendations(folder: str) -> list[tuple]:
    users, products = read_saved_vectors(folder)
    updated_users = brute_force.solve_ridge(
        rows(run_sql(folder, SUBMITTED_RATINGS_SQL)), products, priors=users
    )
    return brute_force.top_k_matches(updated_users, products, 10)


def test_live_recommendations_reflect_latest_user_ratings(
    spark, shop, odd, empty, bumpy_run
):
    assert rows(
        stream_user_recommendations(spark, shop)
    ) == expected_live_recommendations(shop)
    assert rows(stream_user_recommendations(spark, empty)) == []
    assert rows(
        bumpy_run(stream_user_recommendations, odd, "site_requests")
    ) == expected_live_recommendations(odd)


def test_online_factors_outperform_saved_factors_on_holdout_reviews(
    spark, shop, tmp_path
):
    reviews = read_table(shop, "reviews")
    cutoff = np.quantile(reviews["review_id"], 0.8)
    train = reviews.filter(pc.field("review_id") < cutoff)
    for part in range(3):
        write_table(
            tmp_path,
            "reviews",
            train.slice(part * len(train) // 3, len(train) // 3),
            part,
        )
    source = Store(spark, shop, {"reviews": f"{tmp_path}/reviews.parquet"})
    online = split_vectors_by_entity(
        stream_online_factors(spark, source, files_per_batch=1)
    )
    saved = read_saved_vectors(shop)

    holdout = [
        row[1:]
        for row in rows(run_reference_sql(shop, "rating_triples"))
        if row[0] >= cutoff
    ]
    warm_holdout = [row for row in holdout if row[0] in saved[0] and row[1] in saved[1]]
    assert all(online[entity].keys() > saved[entity].keys() for entity in (0, 1))
    assert brute_force.rmse(warm_holdout, *online) < brute_force.rmse(
        warm_holdout, *saved
    )
    assert brute_force.rmse(holdout, *online) < np.std([row[2] for row in holdout])


def test_online_learning_is_idempotent_on_batch_replay(spark, odd, tmp_path, stop):
    with stop(after_markers=3, before_next=False), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stream_online_factors(spark, odd, tmp_path)
    assert_tables_equal(
        stream_online_factors(spark, odd, tmp_path), stream_online_factors(spark, odd)
    )


def test_stream_loads_text_files_and_quarantines_all_malformed_lines(
    spark, tmp_path: Path
):
    input_folder = tmp_path / "inbox"
    output_folder = tmp_path / "out"
    input_folder.mkdir()
    source = Store(spark, tables={"review_lines": f"text:{input_folder}"})
    assert rows(stream_load_reviews(spark, source, output_folder)) == []

    # The malformed line is a synthetic example of a truncated record.
    line = '{"user_id": "ann", "parent_asin": "A", "rating": 5, "text": "fine"}'
    bad_line = '{"user_id": "an'
    for name, text in {
        "a": f"{line}\n{bad_line}\n{bad_line}\n",
        "b": f"{line.replace('5', '5.0')}\n{bad_line}\n",
    }.items():
        (input_folder / f"{name}.jsonl").write_text(text)
        assert rows(stream_load_reviews(spark, source, output_folder)) == [
            ("ann", "A", 5.0, None)
        ]
    assert rows(Store(spark, output_folder).read("reviews"), "review_text") == [
        ("fine",)
    ]
    assert (
        rows(
            Store(spark, output_folder).read("arrived_quarantine"), "raw_line", "reason"
        )
        == [(bad_line, "malformed")] * 3
    )


def test_stream_skips_reviews_already_scored_by_batch_job(spark, odd, tmp_path):
    subset_df = Store(spark, odd).read("reviews").filter("review_id % 2 = 0")
    JOBS["refresh_predictions"](
        spark, Store(spark, odd, {"reviews": subset_df}), tmp_path
    )
    assert_tables_equal(
        JOBS["stream_score_reviews"](spark, odd, tmp_path),
        run_reference_sql(odd, "stream_score_reviews"),
    )


@pytest.mark.parametrize("target", ["shop", "elsewhere"])
def test_online_learning_switches_to_retrained_model(spark, tmp_path, target):
    folder = tmp_path / "shop"
    model_sql = (
        "SELECT explode(array('user', 'product')) AS entity, 0L AS id, {} AS features"
    )
    write_table(folder, "users", [("ann", 0), ("bob", 1), ("eve", 2)])
    write_table(folder, "products", [("A", 0)])
    factor_dimensions = []
    for part, (user_id, features_sql) in enumerate(
        [("bob", "array(1f)"), ("eve", None), ("eve", "array(1f, 1f)")]
    ):
        if features_sql:
            Store(spark, folder).replace(
                "model", spark.sql(model_sql.format(features_sql))
            )
        write_table(folder, "reviews", [(part, user_id, "A", "A", 5.0)], part)
        users, _ = split_vectors_by_entity(
            stream_online_factors(spark, folder, tmp_path / target)
        )
        factor_dimensions.append({user: len(vector) for user, vector in users.items()})
    assert factor_dimensions == [{0: 1, 1: 1}, {0: 1, 1: 1, 2: 1}, {0: 2, 2: 2}]
