"""Document quality filtering on text statistics: two heuristic rules, plus an isolation forest for other outliers."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import (
    KEY,
    KEY_SCHEMA,
    batch_key,
    keeps_only_result,
    select_keyed_texts,
    map_batches,
    aggregate_quality_labels,
)
from shelfrank.llm.isolation_forest import anomaly_score
from shelfrank.llm.words import Words, string_bytes
from shelfrank.staging import stage

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letter_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5


@keeps_only_result
def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    trees: int = 100,
    default_threshold: float = 0.65,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept``, ``anomaly`` and ``threshold`` per input row.

    The statistics count words (split on ASCII whitespace), their code points, the symbols ``#*$%&|<>``, non-blank
    lines that duplicate an earlier line, words in repeated 5-grams, non-blank lines, uppercase words and
    alphabetic words.

    A document fails the base rules if it is too short (including null and empty texts) or too repetitive. Otherwise
    it is kept unless its anomaly score exceeds the threshold that minimizes classification errors on ``labels``
    (``doc_id``, ``quality`` 0 or 1). Ties go to the highest threshold, and ``default_threshold`` is used if either
    class is missing. Duplicate rows get identical results, long texts are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    schema = ", ".join([KEY_SCHEMA, *(f"{name} long" for name in STATISTICS)])
    stats_df = stage(
        map_batches(select_keyed_texts(docs), _compute_batch_statistics, schema)
    ).withColumn("features", _features())
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    anomaly = F.round(anomaly_score(stats_df, KEY, trees), 4)
    scored_df = stage(
        stats_df.select(
            "doc_id", *STATISTICS, failed.alias("base_failed"), anomaly.alias("anomaly")
        )
    )
    threshold = _calibrate_threshold(
        scored_df.where("not base_failed").join(
            aggregate_quality_labels(labels), "doc_id"
        ),
        default_threshold,
    )
    is_kept = ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    return scored_df.withColumns({"kept": is_kept, "threshold": F.lit(threshold)})


def _features() -> Column:
    def safe_ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    per_word_cols = (
        "word_chars",
        "n_symbols",
        "n_repeat_words",
        "n_capital_words",
        "n_letter_words",
    )
    return F.array(
        F.log1p("n_words"),
        safe_ratio("n_dup_lines", "n_lines"),
        *(safe_ratio(name, "n_words") for name in per_word_cols),
    )


def _calibrate_threshold(labelled_df: DataFrame, default: float) -> float:
    """Return the threshold with the fewest errors. Scores have four decimals, so at most 10,001 rows are collected."""
    counts = (
        labelled_df.groupBy("anomaly")
        .agg(F.sum("label"), F.sum(1 - F.col("label")))
        .toArrow()
        .sort_by("anomaly")
    )
    scores, positives, negatives = map(np.asarray, counts.columns)
    if not positives.any() or not negatives.any():
        return default
    error_deltas = np.cumsum(negatives - positives).round(6)
    best_idx = np.flatnonzero(error_deltas == error_deltas.min())[-1]
    return float(np.append(scores, 1.0)[best_idx : best_idx + 2].mean())


def _compute_batch_statistics(batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    data, offsets = string_bytes(words.distinct)
    symbol_counts = np.diff(
        np.append(0, np.cumsum(np.isin(data, list(_SYMBOLS))))[offsets]
    )
    distinct_word_stats = {
        "word_chars": pc.utf8_length(words.distinct),
        "n_symbols": symbol_counts,
        "n_capital_words": pc.utf8_is_upper(words.distinct),
        "n_letter_words": pc.utf8_is_alpha(words.distinct),
    }
    sums = {
        name: words.sum_per_text(np.asarray(values)[words.codes])
        for name, values in distinct_word_stats.items()
    }
    counts = {
        "n_words": words.counts,
        "n_repeat_words": words.sum_per_text(_in_repeated_window(words)),
    }
    return batch_key(batch) | counts | sums | _count_lines(batch["text"])


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = words.windows(_REPEAT_WINDOW)
    starts = starts[
        pd.Index(
            words.run_hashes(starts, _REPEAT_WINDOW) ^ words.rows[starts]
        ).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def _count_lines(texts: pa.Array) -> dict:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines))) > 0
    rows = np.asarray(pc.list_parent_indices(lines_per_text))[has_word]
    is_duplicate = pd.Index(
        rows * len(lines) + np.asarray(pc.dictionary_encode(lines).indices)[has_word]
    ).duplicated()
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(rows[is_duplicate], minlength=len(texts)),
    }
