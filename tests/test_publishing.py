"""Tests that publishing never overwrites valid results with invalid ones and supports document database collections."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfrank.plans.catalog.top_lists import refresh_top_products, top_products_feed
from shelfrank.plans.lists.renewal import refresh_served_lists
from shelfrank.plans.publishing.cycle import (
    PUBLISHED_TABLES,
    SOURCE_TABLES,
    copy_tables,
    full_refresh_cycle,
    sync_document_store,
)
from shelfrank.sources.store import Store
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    read_table,
    rows,
    run_reference_sql,
    vectors_by_id,
)


def list_result_files(folder: Path) -> set[Path]:
    return {path for name in PUBLISHED_TABLES for path in folder.glob(f"{name}.json/*")}


def test_sync_preserves_published_collections_on_renamed_field_or_invalid_ratings(
    spark, odd, tmp_path
):
    source = Store(spark, odd)
    database = Store(spark, f"json:{tmp_path}")
    copy_tables(spark, source, database)
    for name in SOURCE_TABLES:
        assert_tables_equal(database.read(name), source.read(name))
    assert_tables_equal(
        sync_document_store(spark, database),
        run_reference_sql(odd, "full_refresh_cycle"),
    )
    published_files = list_result_files(tmp_path)

    database.replace(
        "reviews", source.read("reviews").withColumnRenamed("rating", "stars")
    )
    with pytest.raises(ValueError, match="reviews.rating is in none"):
        sync_document_store(spark, database)
    database.replace(
        "reviews", source.read("reviews").withColumn("rating", F.lit(80.0))
    )
    with pytest.raises(ValueError, match="no review has a rating"):
        sync_document_store(spark, database)
    assert list_result_files(tmp_path) == published_files


def test_sync_tunes_model_on_documents_with_only_database_ids(
    spark, small_shop, tmp_path
):
    collections = defaultdict(list)
    for _, name, document in rows(
        read_table(small_shop, "store_documents"), "entry_id", "collection", "document"
    ):
        collections[name].append(document)
    for name, documents in collections.items():
        (tmp_path / f"{name}.json").write_text("\n".join(documents), encoding="utf-8")
    database = Store(spark, f"json:{tmp_path}", options={"mode": "PERMISSIVE"})
    sync_document_store(spark, database, tmp_path / "work", ranks=[2, 3], length=4)

    report_df = Store(spark, f"release:{tmp_path}/work").read("tuning_report")
    users, products = (
        vectors_by_id(database.read(name)) for name in ("user_factors", "item_factors")
    )
    assert {len(vector) for vector in products.values()} == {
        report_df.filter("is_best").first().factor_rank
    }
    user_recs = rows(database.read("user_recommendations"), "num_id", "recommendations")
    actual = [
        (user, rank, *entry.values())
        for user, entries in user_recs
        for rank, entry in enumerate(entries, 1)
    ]
    assert actual == brute_force.top_k_matches(users, products, 4)

    docs = sorted(
        map(json.loads, collections["meta"]), key=lambda document: document["_id"]
    )
    assert rows(database.read("meta"), "meta_id", "parent_asin") == [
        *enumerate(d.get("parent_asin") for d in docs)
    ]
    assert database.read("reviews").select("review_id").distinct().count() == len(
        collections["reviews"]
    )


def test_full_refresh_recovers_after_input_fix_and_keeps_last_valid_release(
    spark, small_shop, tmp_path
):
    invalid_source = Store(
        spark,
        small_shop,
        {"reviews": Store(spark, small_shop).read("reviews").limit(0)},
    )
    with pytest.raises(ValueError, match="cannot tune"):
        full_refresh_cycle(spark, invalid_source, tmp_path, ranks=[2, 3])
    expected = run_reference_sql(small_shop, "full_refresh_cycle")
    assert_tables_equal(
        full_refresh_cycle(spark, small_shop, tmp_path, ranks=[2, 3]), expected
    )
    with pytest.raises(ValueError, match="no review has a rating"):
        full_refresh_cycle(spark, invalid_source, tmp_path)
    assert (
        Store(spark, f"release:{tmp_path}").read("user_factors").count()
        == dict(rows(expected))["user_factors"]
    )


def test_both_served_tables_use_saved_model_over_stale_recommendations(
    spark, odd, tmp_path
):
    stale_df = spark.sql(
        "SELECT 1L num_id, 'ann' user_id, array(struct(2L num_product, 3d rating)) recommendations"
    )
    served_df = refresh_served_lists(
        spark, Store(spark, odd, {"user_recommendations": stale_df}), tmp_path
    )
    assert_tables_equal(served_df, run_reference_sql(odd, "refresh_served_lists"))


def test_top_products_feed_can_use_stored_list(spark, shop, tmp_path):
    stored_df = refresh_top_products(spark, shop, tmp_path, minimum=500)
    source = Store(spark, shop, {"top_products": f"versioned:{tmp_path}/top_products"})
    feed = rows(
        top_products_feed(spark, source, stored_list=True), "rank", "parent_asin"
    )
    assert (
        feed
        == rows(stored_df, "rank", "parent_asin")
        != rows(top_products_feed(spark, source), "rank", "parent_asin")
    )
