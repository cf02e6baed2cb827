import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import quality_classifier
from shelfrank.llm.isolation_forest import anomaly_score
from shelfrank.llm.quality_rules import apply_rules
from shelfrank.llm.queries import quality_scores, quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_records,
    generate_text,
    sample,
    split_words,
)
from tests.support import rows

EDGE_CASE_LABELS = [
    (9001, 0),
    (9004, 1),
    (9004, 1),
    (9005, None),
    (9006, 0),
    (9006, 1),
    (9007, 7),
    (None, 1),
    (404, 0),
]


def labels(spark, records):
    return spark.createDataFrame(records, "doc_id long, quality int").withColumn(
        "label", F.lit("extra")
    )


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_rule_metrics_match_reference(spark, tmp_path):
    synthetic_records = [
        (-1, "a <b>\n \n \na <b>\na <b>\r\n\nA <b>"),
        (-2, "a b c d e " * 2 + generate_text(0, 40)),
        (-3, "a " * 6),
    ]
    records = [
        *sample("documents", "doc_id", "text"),
        *synthetic_records,
        *EDGE_CASE_ROWS,
    ]
    make_documents_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    labels(spark, EDGE_CASE_LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    result = quality_verdicts(spark, str(tmp_path)).toArrow()
    assert sort_records(rows(result, *result.column_names[:7])) == sort_records(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in records
    )
    assert (True, True) not in rows(result, "base_failed", "kept")


def test_isolation_forest_detects_outliers_regardless_of_partitioning(spark):
    points = np.random.default_rng(0).normal(size=(2_000, 3))
    points[:5] += 8
    features_df = spark.createDataFrame(
        [*enumerate(points.tolist())], "number long, features array<double>"
    )
    scores, repartitioned_scores = (
        rows(df.select("number", anomaly_score(df, ["number"])))
        for df in (features_df, features_df.repartition(7))
    )
    assert scores == repartitioned_scores
    assert {
        point_id for point_id, _ in sorted(scores, key=lambda row: row[1])[-5:]
    } == set(range(5))


def test_calibrated_threshold_generalizes_to_held_out_labels(spark, shop):
    calibration_df = read_table(spark, shop, "labels").filter("doc_id < 500")
    verdicts_df = apply_rules(read_table(spark, shop, "documents"), calibration_df)
    kept_by_id = dict(
        rows(verdicts_df.filter("not base_failed and doc_id >= 500"), "doc_id", "kept")
    )
    outcomes = [
        (kept_by_id[doc_id], quality)
        for doc_id, quality in sample("labels", "doc_id", "quality")
        if doc_id in kept_by_id
    ]
    assert mean(is_kept for is_kept, quality in outcomes if quality) > 0.95
    assert mean(is_kept for is_kept, quality in outcomes if not quality) < 0.25


@pytest.mark.parametrize(
    "records", [[], [(1, generate_text(0, 20))], [(1, generate_text(0, 20))] * 3]
)
def test_rules_keep_plain_text_without_any_labels(spark, records):
    assert rows(
        apply_rules(make_documents_df(spark, records), labels(spark, [])), "kept"
    ) == [(True,)] * len(records)


def test_knn_scores_match_brute_force(spark):
    records = [(doc_id, generate_text(doc_id, 30, 40)) for doc_id in range(60)] + [
        (60, generate_text(0, 30, 40))
    ]
    docs_df = make_documents_df(spark, records)
    label_values = np.arange(61) % 7 % 2
    model = quality_classifier.train(
        docs_df, labels(spark, [*enumerate(label_values.tolist())]), dimensions=8
    )
    expected = []
    for similarities in (model.vectors @ model.vectors.T).round(12):
        nearest_mask = similarities >= sorted(similarities)[-5]
        expected.append(
            np.average(label_values[nearest_mask], weights=similarities[nearest_mask])
        )
    scores = [
        score for _, score in rows(quality_classifier.classify(docs_df, model, k=5))
    ]
    assert scores == pytest.approx(expected, abs=1e-6)
    large_labels_df = labels(spark, [(doc_id, 1) for doc_id in range(900)])
    assert (
        len(quality_classifier.train(docs_df, large_labels_df, max_examples=20).labels)
        == 20
    )


def test_classifier_distinguishes_many_rare_words(spark):
    words = sorted(set(generate_text(0, 2_000).split()))[:100]
    docs_df = make_documents_df(spark, [*enumerate(words)])
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(len(words))]
    model = quality_classifier.train(
        docs_df, labels(spark, label_rows), dimensions=len(words)
    )
    assert rows(quality_classifier.classify(docs_df, model, k=1)) == label_rows


def test_classifier_scores_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = quality_classifier.train(docs_df, labels(spark, EDGE_CASE_LABELS))
    scores = rows(quality_classifier.classify(docs_df, model))
    assert model.labels.tolist() == [0, 1, 0.5]
    assert sort_records(doc_id for doc_id, _ in scores) == sort_records(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= score <= 1 for _, score in scores) and (9002, 0.5) in scores


def test_classifier_handles_empty_inputs(spark):
    model = quality_classifier.train(make_documents_df(spark, []), labels(spark, []))
    assert rows(
        quality_classifier.classify(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, 0.5)]
    assert rows(quality_classifier.classify(make_documents_df(spark, []), model)) == []


def test_classifier_predicts_held_out_labels_without_leakage(spark, shop, tmp_path):
    result = quality_scores(spark, shop).toArrow()
    predicted = {
        doc_id: label for doc_id, held_out, _, label in rows(result) if held_out
    }
    label_rows = sample("labels", "doc_id", "quality")
    for target_label in 0, 1:
        assert (
            mean(
                predicted[doc_id] == label
                for doc_id, label in label_rows
                if doc_id in predicted and label == target_label
            )
            > 0.85
        )
    flipped_labels = [
        (doc_id, 1 - label if doc_id in predicted else label)
        for doc_id, label in label_rows
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{shop}/documents.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == rows(result)
