"""Tests for the tables that jobs write to their targets, beyond the DataFrames they return."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfrank.plans.ids.accounts import register_signups
from shelfrank.plans.ids.dictionaries import (
    build_id_dictionaries,
    extend_product_dictionary,
    refresh_id_stats,
)
from shelfrank.plans.ingest.catalog import load_catalog, merge_catalog_delivery
from shelfrank.plans.ingest.dictionaries import load_id_dictionaries
from shelfrank.plans.ingest.reviews import (
    append_new_reviews,
    load_reviews,
    merge_submitted_ratings,
)
from shelfrank.plans.publishing.enrichment import enrich_recommendations
from shelfrank.plans.scoring.predictions import batch_score_review_files
from shelfrank.sources.store import Store
from shelfrank.sql import load_statement
from tests.support import (
    assert_tables_equal,
    read_table,
    rows,
    run_sql,
    run_reference_sql,
    write_table,
)


@pytest.fixture
def exports(spark, shop, tmp_path, settings) -> Store:
    """Return the shop dataset with its three exports as text files, each read by Spark in multiple splits."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    for name in ("review_lines", "meta_lines", "id_lines"):
        files: list[list[str]] = []
        for line_id, line in rows(read_table(shop, name), "line_id", "raw_line"):
            if (
                (line or "").endswith(",num")
                if name == "id_lines"
                else line_id % 700 == 0
            ):
                files.append([])
            files[-1].append(f"{line or ''}\n")
        (tmp_path / name).mkdir()
        for part, lines in enumerate(files):
            (tmp_path / name / f"part-{part:03d}").write_text(
                "".join(lines), encoding="utf-8"
            )
    return Store(
        spark, shop, {folder.name: f"text:{folder}" for folder in tmp_path.iterdir()}
    )


@pytest.mark.parametrize(
    "job", [load_reviews, load_catalog, load_id_dictionaries, batch_score_review_files]
)
def test_text_files_give_same_result_as_raw_lines_table(spark, shop, exports, job):
    assert_tables_equal(job(spark, exports), run_reference_sql(shop, job.__name__))


def test_missing_dictionary_header_error_includes_file_name(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("ann,1\n")
    with pytest.raises(Exception, match="no dictionary header in .*ids.csv"):
        load_id_dictionaries(
            spark, Store(spark, tables={"id_lines": f"text:{tmp_path}"})
        )


def test_scoring_supports_parent_asin_as_join_key(spark, odd):
    expected = run_sql(
        odd,
        load_statement("batch_score_review_files").replace(
            "= r.asin", "= r.parent_asin"
        ),
    )
    assert_tables_equal(
        batch_score_review_files(spark, odd, product_key="parent_asin"), expected
    )


@pytest.mark.parametrize(
    ("job", "lines", "table", "id_column", "quarantine"),
    [
        (load_reviews, "review_lines", "reviews", "review_id", "review_quarantine"),
        (load_catalog, "meta_lines", "meta", "meta_id", "catalog_quarantine"),
    ],
)
def test_every_line_is_loaded_or_quarantined_verbatim(
    spark, odd, tmp_path, job, lines, table, id_column, quarantine
):
    job(spark, odd, tmp_path)
    target = Store(spark, tmp_path)
    target.check(table)
    loaded_ids = {line_id for (line_id,) in rows(target.read(table), id_column)}
    rejected_lines = [
        line for line in rows(read_table(odd, lines)) if line[0] not in loaded_ids
    ]
    assert rows(target.read(quarantine), "line_id", "raw_line") == rejected_lines
    assert target.read(quarantine).filter("reason IS NULL").isEmpty()


def test_duplicate_json_fields_and_detail_keys_keep_last_value(spark):
    line = '{"parent_asin": "old", "parent_asin": "A", "details": {"k": "1", "K": "2", "k": "3"}}'
    source = Store(
        spark,
        tables={
            "meta_lines": spark.createDataFrame([(0, line)], ["line_id", "raw_line"])
        },
    )
    details = [{"key": "K", "value": "2"}, {"key": "k", "value": "3"}]
    assert rows(load_catalog(spark, source), "parent_asin", "details") == [
        ("A", details)
    ]


def test_loaded_dictionaries_are_one_to_one(spark, odd, tmp_path):
    result_df = load_id_dictionaries(spark, odd, tmp_path)
    target = Store(spark, tmp_path)
    dictionaries = [rows(target.read(table)) for table in ("users", "products")]
    for entries in dictionaries:
        assert (
            len(entries)
            == len({key for key, _ in entries})
            == len({num for _, num in entries})
            > 0
        )
    assert (
        sum(map(len, dictionaries)) + target.read("id_quarantine").count()
        == result_df.count()
    )


def test_built_dictionaries_round_trip_through_csv_loader(spark, shop, tmp_path: Path):
    built_df = build_id_dictionaries(spark, shop, tmp_path)
    headers = {
        part.read_text(encoding="utf-8").split("\n")[0]
        for part in tmp_path.glob("*.csv/part-*")
    }
    assert headers == {"user_id,num", "parent_asin,num"}
    loaded_df = load_id_dictionaries(
        spark, Store(spark, tables={"id_lines": f"text:{tmp_path}/*.csv"})
    )
    assert rows(loaded_df.filter("status = 'loaded'"), *built_df.columns) == rows(
        built_df
    )


def test_appended_reviews_keep_their_text_and_get_unused_ids(spark, odd, tmp_path):
    added_df = append_new_reviews(spark, odd, tmp_path).filter("origin = 'added'")
    line_ids = {line_id for (line_id,) in rows(added_df, "source_id")}
    max_id = max(read_table(odd, "reviews")["review_id"].to_pylist())
    stored_df = (
        Store(spark, tmp_path).read("reviews").filter(F.col("review_id") > max_id)
    )
    texts = [
        row[1:]
        for row in rows(
            run_reference_sql(odd, "load_reviews"), "line_id", "asin", "review_text"
        )
        if row[0] in line_ids
    ]
    assert rows(stored_df, "review_id", "asin", "review_text") == [
        (n, *t) for n, t in enumerate(texts, max_id + 1)
    ]


def test_catalog_merge_replaces_whole_documents(spark, odd, tmp_path):
    merge_catalog_delivery(spark, odd, tmp_path)
    stored_df = Store(spark, tmp_path).read("meta")
    documents = rows(
        stored_df.selectExpr(
            "parent_asin", "price", "images.large", "sort_array(map_entries(details))"
        )
    )
    incoming = rows(
        run_reference_sql(odd, "load_catalog"),
        "line_id",
        "parent_asin",
        "price",
        "image_urls",
        "details",
    )
    assert all(
        latest in documents for latest in {row[1]: row[1:] for row in incoming}.values()
    )
    assert len(set(rows(stored_df, "meta_id"))) == len(documents)


def test_late_arriving_log_does_not_overwrite_newer_rating(spark, tmp_path):
    for day, stars in [(2, "5"), (1, "1"), (3, "4"), (2, "5")]:
        source = tmp_path / f"day{day}"
        write_table(
            source,
            "site_requests",
            [(day, datetime(2025, 1, day), "rate", 0, None, "A", stars)],
        )
        write_table(source, "users", [("ann", 0)])
        write_table(source, "reviews", [])
        merged_df = merge_submitted_ratings(spark, source, tmp_path / "out")
    assert rows(merged_df) == [("ann", "A", 4.0, datetime(2025, 1, 3), "site")]


def test_signups_extend_dictionary_and_update_max_id(spark, odd, tmp_path):
    target = Store(spark, tmp_path)
    existing_users = rows(read_table(odd, "users"))
    refresh_id_stats(spark, odd, tmp_path)
    assert rows(target.read("stats")) == [(2**62,)]
    new_users = rows(
        register_signups(spark, odd, tmp_path).filter("status = 'created'"),
        "user_name",
        "num",
    )
    assert set(rows(target.read("users"))) == {*existing_users, *new_users}
    assert rows(target.read("stats")) == [(2**62 + len(new_users),)]


def test_in_place_update_does_not_copy_existing_rows(spark, tmp_path):
    write_table(tmp_path, "products", [("A", 5)])
    write_table(tmp_path, "meta", [(0, "C"), (1, "B")])
    write_table(tmp_path, "reviews", [])
    extended_df = extend_product_dictionary(spark, tmp_path, tmp_path)
    assert rows(extended_df) == [(5, "A", False), (6, "B", True), (7, "C", True)]
    assert (
        rows(extend_product_dictionary(spark, tmp_path, tmp_path), "is_new")
        == [(False,)] * 3
    )
    assert spark.read.parquet(f"{tmp_path}/products/0*").count() == 2


@pytest.mark.parametrize(
    ("nest_by", "key"), [("product", "num_product"), ("user", "num_id")]
)
def test_long_recommendation_lists_are_paginated_in_order(
    spark, odd, tmp_path, nest_by, key
):
    enriched_df = enrich_recommendations(spark, odd, tmp_path, nest_by, page_size=4)
    assert_tables_equal(
        enriched_df.drop("position"),
        run_reference_sql(odd, "enrich_recommendations").drop_columns("position"),
    )
    nested_df = Store(spark, tmp_path).read("updated_user_recommendations")
    pages = rows(nested_df.selectExpr(key, "page", "recommendations.position"))
    assert max(page for _, page, _ in pages) > 1
    assert all(
        positions == list(range(4 * page - 3, 4 * page + 1))[: len(positions)]
        for _, page, positions in pages
    )
    assert "images:array<struct<large:string>>" in nested_df.schema.simpleString()
    assert "details:map<string,string>" in nested_df.schema.simpleString()
