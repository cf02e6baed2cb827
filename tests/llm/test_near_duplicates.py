import random
from itertools import combinations

import pytest

from shelfrank.llm import prefix_join
from shelfrank.llm.near_duplicates import (
    drop_near_duplicates,
    find_components,
    find_pairs,
)
from shelfrank.llm.queries import near_duplicate_components
from shelfrank.sql import load_statement
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_records,
    generate_text,
    split_words,
)
from tests.support import assert_tables_equal, rows, run_sql


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width, 0) + 1)
        if words
    )


def find_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            yield left_id, right_id, len(a & b) / len(a | b)


def generate_near_duplicates(seed):
    """Generate near-duplicates by chaining small edits. The vocabulary is small, so unrelated texts also overlap."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + i, rng.choice([1, 2, 4, 11, 12, 30, 60, 90]), 25).split()
        for i in range(25)
    ]
    for i in range(350):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(2)] = rng.choices(
            ["wb", "WC", f"new{i}"], k=rng.randrange(2)
        )
        texts.append(words)
    return list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 75)])
def test_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(prefix_join, "BLOCK_MEMBERS", 2)
    records = sorted(generate_near_duplicates(width))
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in records}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, _ in find_similar_pairs(shingle_sets, percent):
        merged_roots = {component_ids[left_id], component_ids[right_id]}
        component_ids = {
            doc_id: min(merged_roots) if root in merged_roots else root
            for doc_id, root in component_ids.items()
        }
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    expected = [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            canonical_ids.get(shingle_set, doc_id),
        )
        for doc_id, shingle_set in shingle_sets.items()
    ]
    assert (
        rows(find_components(make_documents_df(spark, records), width, percent / 100))
        == expected
    )


def test_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_join, "BLOCK_MEMBERS", 2)
    records = sorted(generate_near_duplicates(7))
    canonical_ids = {shingles(text, 3): doc_id for doc_id, text in reversed(records)}
    expected = list(
        find_similar_pairs(
            dict(
                sorted(
                    (doc_id, shingle_set)
                    for shingle_set, doc_id in canonical_ids.items()
                )
            ),
            80,
        )
    )
    assert rows(find_pairs(make_documents_df(spark, records), 3, 0.8)) == expected
    assert any(similarity == 0.8 for _, _, similarity in expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_map_batches = prefix_join.map_batches

    def count_comparisons(pairs_df, *args):
        comparison_counts.append(
            pairs_df.selectExpr("sum(size(members) * size(other_members))").first()[0]
            or 0
        )
        return original_map_batches(pairs_df, *args)

    monkeypatch.setattr(prefix_join, "map_batches", count_comparisons)
    words = generate_text(0, 150).split()
    edited = (
        [*words[: n % 150], f"edit{n // 300}", *words[n % 150 + 1 :], f"end{n}"]
        for n in range(3_000)
    )
    records = list(enumerate(map(" ".join, edited)))
    assert set(
        rows(find_components(make_documents_df(spark, records)), "component_id")
    ) == {(0,)}
    assert sum(comparison_counts) < 20 * len(records)


def test_handles_edge_case_rows(spark):
    duplicates = [
        (9100, EDGE_CASE_ROWS[3][1].upper() + " and more"),
        (9101, "A row without  an id"),
        (9102, "one ID"),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    component_ids = {9100: 9004, 9102: 9007}
    expected = [
        (
            doc_id,
            len(shingles(text, 5)),
            9101 if doc_id is None and text else component_ids.get(doc_id, doc_id),
        )
        for doc_id, text in EDGE_CASE_ROWS + duplicates
    ]
    assert sort_records(rows(find_components(docs_df).drop("copy_of"))) == sort_records(
        expected
    )
    deduplicated = {*EDGE_CASE_ROWS, duplicates[1]} - {(None, "a row without an id")}
    assert rows(drop_near_duplicates(docs_df)) == rows(
        make_documents_df(spark, list(deduplicated))
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_components(make_documents_df(spark, []))) == []


def test_near_duplicate_components_match_reference_sql(spark, shop):
    sql = load_statement("near_duplicate_components").replace(
        "FROM documents", f"FROM '{shop}/documents.parquet'"
    )
    assert_tables_equal(near_duplicate_components(spark, shop), run_sql(shop, sql))
