import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import decontamination
from shelfrank.llm.decontamination import (
    find_closest_match,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from shelfrank.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_records,
    generate_text,
    sample,
)
from tests.support import rows


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != text_symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_words", [150, 1_000_000])
def test_leaks_match_brute_force(spark, block_words):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, length, 12))
        for item_id, length in enumerate([4, 5, 9, 10, 15, 24, 70, 130])
    ]
    records = []
    for doc_id in range(160):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(len(words) // 3 + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        padding = [
            generate_text(1_000 * side + doc_id, rng.randrange(20), 12)
            for side in (1, 2)
        ]
        records.append((doc_id, " ".join([padding[0], *words, padding[1]])))
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in records
        for item_id, item_text in items
        if (edits := reference_best_match(item_text.split(), text.split())[0])
        <= len(item_text.split()) // 5
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, records),
        make_benchmark_df(spark, items),
        block_words=block_words,
    )
    assert rows(leaks_df.groupBy("doc_id", "item_id").min("edits")) == expected
    assert 80 < len(expected) < 160


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = "Which planet is closest to the sun, and how far is it?"
    items = [
        (7, question),
        (3, question),
        (3, question),
        (4, None),
        (5, ""),
        (6, "same"),
        (None, "今天天气很好"),
    ]
    contaminated = [
        (1, "Quiz: WHICH planet | is nearest to the Sun -- and how far is it"),
        (2, "他说今天天气很好。"),
    ]
    docs_df = make_documents_df(
        spark, [*contaminated, contaminated[0], *EDGE_CASE_ROWS]
    )
    expected_clean = [
        (doc_id, False, 0, None, None, None) for doc_id, _ in EDGE_CASE_ROWS
    ]
    expected_flagged = [
        (1, True, 2, 3, 1, 13),
        (1, True, 2, 3, 1, 13),
        (2, True, 1, None, 0, 8),
    ]
    assert sort_records(
        rows(flag_contaminated(docs_df, make_benchmark_df(spark, items)))
    ) == sort_records(expected_flagged + expected_clean)
    assert rows(drop_contaminated(docs_df, make_benchmark_df(spark, items))) == rows(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_repetitive_text_is_verified_once(spark):
    leaks_df = find_leaks(
        make_documents_df(spark, [(1, "la " * 30_000)]),
        make_benchmark_df(spark, [(1, "la " * 40)]),
    )
    assert rows(leaks_df, "edits", "end_word") == [(0, 40)]


def test_handles_empty_inputs(spark):
    records = [(1, "one two three four five")]
    assert (
        rows(
            flag_contaminated(
                make_documents_df(spark, []), make_benchmark_df(spark, records)
            )
        )
        == []
    )
    assert rows(
        flag_contaminated(
            make_documents_df(spark, records), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_benchmark_leaks_flags_exactly_the_contaminated_documents(spark, shop):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for (text,) in sample("benchmark", "text")]
    records = [
        (doc_id, normalize(text))
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in records
    ]
    assert rows(benchmark_leaks(spark, shop), "doc_id", "contaminated") == expected


def test_repeated_phrase_shared_by_many_items_uses_bounded_memory():
    prefix = "which of the following is"
    items = pa.record_batch(
        {
            "item_id": range(200),
            "text": [f"{prefix} {generate_text(n, 18)}" for n in range(200)],
        }
    )
    index = decontamination._SegmentIndex(
        pa.table(decontamination._segment_items(items, 0.2))
    )
    words = decontamination._tokenize_normalized(pa.array([f"{prefix} " * 2_000]))
    tracemalloc.start()
    windows = sorted(index.windows(words))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert windows == [(0, item, 0, 10_000) for item in range(200)]
    assert peak_bytes < 5_000_000
