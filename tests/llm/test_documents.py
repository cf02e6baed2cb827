import platform
import re
from pathlib import Path

import numpy as np

from shelfrank.llm import documents as helpers
from shelfrank.llm.documents import (
    bounded_sample,
    select_keyed_texts,
    most_frequent_condition,
    split_by_bloom_filter,
    sum_batches,
    without,
)
from tests.support import rows


def make_numbered_documents(spark, num_docs):
    return spark.range(0, num_docs, 1, 3).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id % 7) AS text"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    texts_df = select_keyed_texts(make_numbered_documents(spark, 5_000))
    keys_df = texts_df.filter("doc_id IS NULL OR doc_id % 10 = 0")
    candidates, non_matches = map(rows, split_by_bloom_filter(texts_df, keys_df))
    assert set(rows(keys_df)) <= set(candidates) and len(candidates) < 510
    assert (
        len({*candidates, *non_matches}) == len(candidates) + len(non_matches) == 5_000
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(helpers, "_SIEVE_CELL_BITS", 1)
    docs_df = make_numbered_documents(spark, 500)
    assert rows(
        without(docs_df, select_keyed_texts(docs_df.filter("text = '0'")))
    ) == rows(docs_df.filter("text != '0'"))


def test_most_frequent_condition_respects_row_limit(spark):
    counts_df = spark.range(1, 1_000).selectExpr("100000 div id AS count")
    assert (
        90
        <= counts_df.filter(most_frequent_condition(counts_df, "count", 100)).count()
        <= 100
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(
            make_numbered_documents(spark, 3_000).repartition(num_partitions),
            50,
            "doc_id",
        ).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50


def test_arrays_are_summed_over_all_batches(spark):
    assert sum_batches(
        make_numbered_documents(spark, 100),
        lambda batch: np.array([len(batch), 0]),
        (2,),
    ).tolist() == [100, 0]


def test_worker_releases_memory_freed_by_earlier_task(spark):
    def get_rss_mb(batch):
        return {
            "mb": [
                int(
                    re.search(
                        r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text()
                    )[1]
                )
                // 1024
            ]
        }

    def fragment_heap(batch):
        buffers = [bytearray(b"x" * 50_000) for _ in range(8000)]
        # A few buffers outlive the task, like cache entries, and prevent the heap below them from shrinking.
        platform.leftovers = buffers[99::100]
        return get_rss_mb(batch)

    def measure_max_rss_mb(batch_fn, num_tasks):
        return max(
            rows(
                helpers.map_batches(
                    spark.range(0, num_tasks, 1, num_tasks), batch_fn, "mb long"
                )
            )
        )[0]

    peak_mb = measure_max_rss_mb(fragment_heap, 1)
    assert measure_max_rss_mb(get_rss_mb, 40) < peak_mb - 150
