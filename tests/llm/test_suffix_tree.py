import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import suffix_tree, trunk
from shelfrank.llm.queries import language_model_scores
from shelfrank.llm.suffix_tree import DISCOUNT
from shelfrank.llm.token_blocks import TokenChunk, TokenLayout
from shelfrank.llm.words import hash_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    sample,
    split_words,
)
from tests.support import rows
from tests.test_footprint import (
    with_row_counter,
    list_shuffle_files,
    count_new_shuffle_bytes,
)


def tokens_of(text):
    return [*split_words(ascii_lower(text)), None]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation that processes one token at a time."""

    def __init__(self, texts, max_depth=3, min_divergence=0.05):
        self.max_depth = max_depth
        self.seen = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for pos, token in enumerate(tokens):
                for depth in range(min(max_depth, pos) + 1):
                    self.seen[tuple(tokens[pos - depth : pos])][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.seen.items()}
        )
        candidates = [
            context for context, total in self.totals.items() if context and total >= 2
        ]
        selected = [
            context
            for context in candidates
            if self.divergence(context) >= min_divergence
        ]
        self.states = {
            (),
            *(context[start:] for context in selected for start in range(len(context))),
        }

    def probability(self, context, token, held_out_count=0):
        count = self.seen[context][token] - held_out_count
        total = self.totals[context] - held_out_count
        num_distinct = len(self.seen[context]) - (held_out_count and not count)
        if not context:
            return (count + 0.1) / (total + 0.1 * (num_distinct + 1))
        return (
            max(count - DISCOUNT, 0)
            + DISCOUNT
            * num_distinct
            * self.probability(context[1:], token, held_out_count)
        ) / total

    def divergence(self, context):
        return (
            sum(
                count
                * math.log(
                    self.probability(context, token, 1)
                    / self.probability(context[1:], token, 1)
                )
                for token, count in self.seen[context].items()
            )
            / self.totals[context]
        )

    def scores(self, text):
        tokens, base_score, score = tokens_of(text), 0, 0
        for pos, token in enumerate(tokens):
            context = tuple(tokens[max(0, pos - self.max_depth) : pos])
            while context not in self.states:
                context = context[1:]
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(context, token))
        return (
            len(tokens),
            sum(token in self.seen[()] for token in tokens),
            base_score,
            score,
        )


def assert_scores(result, records, reference):
    def sort_key(row):
        return repr(row[:3])

    expected = sorted(
        ((doc_id, *reference.scores(text)) for doc_id, text in records), key=sort_key
    )
    actual = sorted(
        rows(result, "doc_id", "n_tokens", "n_known", "base_score", "score"),
        key=sort_key,
    )
    assert actual == [
        (*row[:3], *(pytest.approx(x, rel=1e-9, abs=1e-9) for x in row[3:]))
        for row in expected
    ]


@pytest.fixture(scope="module")
def phrases():
    """Generate synthetic texts in which the word after 'a b' depends on the word before it."""
    rng = random.Random(0)
    fragments = ["x a b c", "y a b d", "z A b e", "b f", *generate_text(0, 30).split()]
    return [(doc_id, " ".join(rng.choices(fragments, k=60))) for doc_id in range(150)]


@pytest.fixture(scope="module")
def tree(spark, phrases):
    return suffix_tree.train(
        make_documents_df(spark, phrases[:120] + EDGE_CASE_ROWS[4:]),
        broadcast_share=1e-3,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 40, 1_000_000])
def test_scores_match_reference_for_any_broadcast_size(
    spark, phrases, tree, broadcast_rows
):
    reference = ReferenceSuffixTree(
        [text for _, text in phrases[:120] + EDGE_CASE_ROWS[4:]]
    )
    assert tree.states_per_depth() == Counter(map(len, reference.states))
    assert ("x", "a", "b") in reference.states and ("b", "c") not in reference.states
    records = phrases + EDGE_CASE_ROWS
    assert_scores(
        suffix_tree.score(make_documents_df(spark, records), tree, broadcast_rows),
        records,
        reference,
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_share": 1.0}])
def test_learns_context_seen_only_twice_in_large_corpus(spark, options):
    records = [
        *enumerate(
            [
                generate_text(2, 40_000, 50),
                *["one rare phrase ends", "another rare phrase goes on"] * 2,
            ]
        )
    ]
    docs_df = make_documents_df(spark, records)
    reference = ReferenceSuffixTree([text for _, text in records])
    assert ("one", "rare", "phrase") in reference.states
    assert_scores(
        suffix_tree.score(docs_df, suffix_tree.train(docs_df, **options)),
        records,
        reference,
    )


def test_training_tokenizes_once_and_bounds_shuffle_bytes_per_token(spark, settings):
    settings({"spark.sql.classic.shuffleDependency.fileCleanup.enabled": False})
    docs_df, row_counter = with_row_counter(
        make_documents_df(
            spark, [(doc_id, generate_text(doc_id, 2000, 300)) for doc_id in range(50)]
        )
    )
    shuffle_files_before = list_shuffle_files(spark)
    tree = suffix_tree.train(docs_df, broadcast_share=0.1)
    assert count_new_shuffle_bytes(spark, shuffle_files_before) < 15 * tree.tokens
    assert row_counter.value == 50


def test_scoring_looks_up_anchors_once_per_token(spark, phrases, monkeypatch):
    lookup_counter = spark.sparkContext.accumulator(0)
    original_anchors = trunk.Trunk.anchors

    class CountingTrunk(trunk.Trunk):
        def anchors(self, tokens):
            result = original_anchors(self, tokens)
            lookup_counter.add(len(result))
            return result

    docs_df = make_documents_df(spark, phrases)
    tree = suffix_tree.train(docs_df, broadcast_share=0.01)
    monkeypatch.setattr(tree.trunk, "__class__", CountingTrunk)
    suffix_tree.score(docs_df, tree)
    assert lookup_counter.value == tree.tokens


def test_divergence_intermediate_row_count_is_independent_of_bucket_count(
    spark, phrases, monkeypatch
):
    chunk = TokenChunk.split(pa.array([text for _, text in phrases]))
    chunks_df = spark.createDataFrame([(chunk.pack(),)], "tokens binary")
    states = trunk.find_trunk(chunks_df, len(chunk.codes), 3, 1e-3)
    few_buckets_df, many_buckets_df = (
        trunk.count_next_words(
            chunks_df, states, replace(TokenLayout.of(spark, 0), buckets=n)
        )
        for n in (3, 60)
    )
    row_counter = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(chunks_df).mapInArrow

    def map_in_arrow_with_counter(df, func, schema):
        def count_output_rows(batches):
            for batch in func(batches):
                row_counter.add(len(batch))
                yield batch

        return original_map_in_arrow(df, count_output_rows, schema)

    monkeypatch.setattr(type(chunks_df), "mapInArrow", map_in_arrow_with_counter)
    expected = trunk.compute_divergences(few_buckets_df.coalesce(1), states)
    baseline_row_count = row_counter.value
    assert trunk.compute_divergences(
        many_buckets_df.coalesce(1), states
    ) == pytest.approx(expected, abs=1e-8)
    assert row_counter.value == 2 * baseline_row_count > 0


def test_branches_of_skewed_word_are_balanced_across_passes(spark):
    # Synthetic texts in which every other word is the same.
    text = " ".join(f"word{i} the" for i in range(2000))
    tree = suffix_tree.train(
        make_documents_df(spark, [(doc_id, text) for doc_id in range(3)]),
        broadcast_share=0.1,
    )
    state_counts = [
        sum(sum(states) for (states,) in rows(part, "states")) for part in tree.grown
    ]
    assert max(state_counts) < 1.2 * np.mean(state_counts)


def test_word_hashes_match_only_for_identical_bytes():
    # Synthetic words that differ in one byte, in length, or in the order of their 8-byte chunks.
    words = [
        "a" * size + suffix
        for size in range(26)
        for suffix in ("a", "b", "\0", "\x08", "\x0e", "\xa0")
    ]
    words += [
        "abcdefgh12345678",
        "12345678abcdefgh",
        "x" * 5000 + "y" + "x" * 5000,
        "x" * 10_001,
    ]
    texts = [" ".join(words), "", " \t\n", "\x0b\x0c\r".join(reversed(words)), "a", "a"]
    hashes, counts = hash_words(pa.array(["left out", *texts])[1:])
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(split_words(" ".join(texts)), hashes.tolist(), strict=True))
    assert len(pairs) == len(set(hashes)) == len(set(words))


@pytest.mark.parametrize("max_depth", [0, 1, 5])
def test_scores_match_reference_for_any_max_depth(spark, phrases, max_depth):
    records = phrases[:40] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, records)
    reference = ReferenceSuffixTree([text for _, text in records], max_depth)
    tree = suffix_tree.train(docs_df, max_depth, broadcast_share=0.01)
    assert_scores(
        suffix_tree.score(docs_df, tree, broadcast_rows=40), records, reference
    )


def test_token_layout_round_trips_common_and_rare_words(spark):
    words = np.random.default_rng(0).integers(-(2**63), 2**63, 70_000)
    layout = TokenLayout.of(spark, len(words)).with_common(words)
    previous_words = np.append(0, words[:-1])
    blocks = pa.table(
        layout.deal(words, [words, previous_words], np.arange(len(words)))
    )
    decoded, positions = layout.receive(blocks, 2, "i8")
    assert len(positions) == len(words) and np.array_equal(
        decoded, [words[positions], previous_words[positions]]
    )


def test_probabilities_sum_to_one_for_every_state(phrases):
    reference = ReferenceSuffixTree([text for _, text in phrases])
    for state in reference.states:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.seen[()], "unknown"]
        ) == pytest.approx(1)


def test_handles_empty_inputs(spark, tree):
    assert rows(suffix_tree.score(make_documents_df(spark, []), tree)) == []
    empty_tree = suffix_tree.train(make_documents_df(spark, []))
    assert rows(
        suffix_tree.score(make_documents_df(spark, [(1, "a b")]), empty_tree)
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_language_model_uses_training_fold_and_beats_unigram_baseline(spark, shop):
    records = sample("documents", "doc_id", "text")
    reference = ReferenceSuffixTree(
        [text for doc_id, text in records if crc32(str(doc_id).encode()) % 10]
    )
    result = language_model_scores(spark, shop).toArrow()
    assert_scores(result, records, reference)
    assert set(rows(result, "train_tokens")) == {(reference.totals[()],)}
    assert (
        sum(
            score - base_score
            for held_out, base_score, score in rows(
                result, "held_out", "base_score", "score"
            )
            if held_out
        )
        > 0
    )
