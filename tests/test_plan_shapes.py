"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from shelfrank.jobs import JOBS
from shelfrank.operators.catalog import get_top_rated, deduplicate_catalog
from shelfrank.operators.joins import skew_join, skew_join_nullable
from shelfrank.operators.lines import is_loaded, parse_reviews
from shelfrank.plans.inputs import read_rating_triples
from shelfrank.session import DEFAULT_SETTINGS
from shelfrank.sources.store import Store
from tests.support import get_executed_plan, rows


def test_top_rated_prunes_columns_and_avoids_global_sort(spark, shop, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(get_top_rated(Store(spark, shop).read("meta")))
    assert (
        "ReadSchema: struct<parent_asin:string,average_rating:double,rating_number:bigint>"
        in plan
    )
    assert "GreaterThanOrEqual(rating_number,50)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_rating_triples_prune_review_text_and_push_down_filters(spark, shop, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(read_rating_triples(Store(spark, shop)))
    assert "review_text" not in plan
    assert "LessThanOrEqual(rating,5.0)" in plan


def test_catalog_is_partially_deduplicated_before_shuffle(spark, shop):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(deduplicate_catalog(Store(spark, shop).read("meta"))),
    )


def test_filter_does_not_duplicate_review_json_parsing(spark, shop):
    parsed = parse_reviews(Store(spark, shop).read("review_lines"))
    plan = get_executed_plan(parsed.filter(is_loaded()))
    assert plan.count("from_json(StructField(_values") == 1
    assert plan.count("from_json") == get_executed_plan(parsed).count("from_json")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    dimension = (
        spark.range(2000)
        .groupBy((F.col("id") % 900).alias("key"))
        .count()
        .filter("count > 1")
    )
    baseline, skew_aware = (
        joined.groupBy("key").agg(*map(F.max, joined.columns))
        for joined in (
            facts.join(dimension, "key", how),
            skew_join(facts, dimension, "key", how),
        )
    )
    assert "skew=true" not in get_executed_plan(baseline)
    assert "skew=true" in get_executed_plan(skew_aware)


def test_job_called_from_python_uses_skew_join_on_product_key(spark, shop, settings):
    for name in DEFAULT_SETTINGS:
        spark.conf.unset(name)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    source = Store(
        spark, shop, {"reviews": Store(spark, shop).read("reviews").repartition(8)}
    )
    assert re.search(
        r"Join\(skew=true\) \[parent_asin",
        get_executed_plan(JOBS["saved_model_rmse"](spark, source)),
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [("similar_products_feed", 8), ("user_feed", 5), ("review_reject_audit", 5)],
)
def test_joins_on_unique_keys_add_no_extra_shuffles(spark, shop, settings, name, most):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = JOBS[name](spark, shop)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= most


def test_null_join_keys_are_spread_across_partitions_and_never_match(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    facts = spark.range(900).selectExpr("id", "if(id = 5, 7L, null) AS key")
    joined = skew_join_nullable(
        facts, spark.range(900).selectExpr("id AS key", "id AS found"), "key", "id"
    )
    assert rows(joined.dropna(subset="found")) == [(5, 7, 7)]
    assert all(
        count < 400 for _, count in rows(joined.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize(
    "name",
    [
        "home_feed_with_fallback",
        "recommend_unrated_products",
        "explain_recommendations",
        "co_rated_products",
    ],
)
def test_many_to_many_jobs_avoid_cross_joins_and_row_udfs(spark, small_shop, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_executed_plan(JOBS[name](spark, small_shop)),
    )
