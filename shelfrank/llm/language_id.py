"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary (OOV) word backs
off to the highest order at which any of its n-grams is known. Log frequencies are stored as gains over a smoothing
floor that represents "not seen in this language", so only observed words and n-grams need a row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.documents import (
    KEY,
    KEY_SCHEMA,
    batch_key,
    join_by_key,
    keeps_only_result,
    select_keyed_texts,
    map_batches,
    most_frequent_condition,
    explode_copies,
    sanitized_text,
    without,
)
from shelfrank.llm.words import Words, concat_ranges
from shelfrank.operators.batches import from_matrix, to_lists
from shelfrank.operators.joins import skew_join
from shelfrank.session import releasing_shuffles
from shelfrank.staging import stage, stage_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Words are runs of letters and combining marks. Longer runs, as in scripts without spaces, are split at this length.
_MAX_WORD_LENGTH = 40
_NORMALIZATION_RULES = (
    (r"^\P{L}+|[^\p{L}\p{M}]\P{L}*", " "),
    (f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 "),
)

# Pseudocount for unseen words and n-grams, relative to the largest language's total.
_SMOOTHING_COUNT = 0.1
_WHOLE_WORD_ORDER = 0


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages``, sorted by descending word count, and the ``counts`` per ``word`` and ``language`` index.

    ``totals[n]`` holds each language's total n-gram count, and ``totals[0]`` its total word count.
    """

    languages: list[str]
    totals: list[list[int]]
    counts: DataFrame

    def gains(self, order: int) -> DataFrame:
        """Return the per-language ``count`` and ``gain`` of each ``word`` (order 0) or ``gram`` of the given order."""
        counts = self.counts
        if order != _WHOLE_WORD_ORDER:
            counts = (
                _explode_ngrams(counts, order)
                .groupBy("gram", "language")
                .agg(F.sum("count").alias("count"))
            )
        totals = self.totals[order]
        frequency = (
            F.col("count") / F.lit(totals).cast("array<double>")[F.col("language")]
        )
        return counts.withColumn(
            "gain", F.log10(frequency * (max(totals, default=1) / _SMOOTHING_COUNT))
        )


def train(docs: DataFrame, max_order: int = 5) -> LanguageModel:
    """Train a model by counting the words of rows with a non-null ``lang``. Languages with no words are omitted."""
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    with releasing_shuffles(docs.sparkSession):
        counts = map_batches(
            labelled, _count_words, "word string, lang string, count long"
        )
        counts = counts.groupBy("word", "lang").agg(F.sum("count").alias("count"))
        counts = stage(
            counts.withColumn(
                "overall", F.sum("count").over(Window.partitionBy("word"))
            )
        )
    ngrams_per_word = [F.lit(1), *map(_ngram_count, range(1, max_order + 1))]
    lang_totals = counts.groupBy("lang").agg(
        F.array(*(F.sum(F.col("count") * n) for n in ngrams_per_word)).alias("totals")
    )
    lang_totals = sorted(
        lang_totals.take(MAX_LANGUAGES + 1),
        key=lambda row: (-row.totals[_WHOLE_WORD_ORDER], row.lang),
    )
    if len(lang_totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = [row.lang for row in lang_totals]
    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    totals = [
        [row.totals[order] for row in lang_totals] for order in range(max_order + 1)
    ]
    return LanguageModel(
        languages,
        totals,
        counts.select("word", lang_idx.alias("language"), "count", "overall"),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, broadcast_rows: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``n_words`` per input row, predicting from the text alone.

    The score is the predicted language's per-word likelihood, normalized across languages. It is near 1 for ordinary
    text and lower for mixed or unknown languages. Ties, as with an unknown script, resolve to the largest language.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows get identical results, long texts are not truncated, other columns are ignored, and empty input
    gives an empty result.

    The most frequent words are broadcast, up to ``broadcast_rows`` (word, language) pairs. Rarer words are joined,
    so the vocabulary can be any size and frequent words do not skew the join.
    """
    return _predict_languages(docs, model, broadcast_rows).drop("text_hash")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop documents with no letters or a language score below ``min_score``, preserving all columns.

    If the model has no languages, only documents with no letters are dropped.
    """
    is_low_confidence = (F.col("score") < min_score) & F.lit(bool(model.languages))
    return without(
        docs,
        _predict_languages(docs, model).where(
            (F.col("n_words") == 0) | is_low_confidence
        ),
    )


@keeps_only_result
def _predict_languages(
    docs: DataFrame, model: LanguageModel, broadcast_rows: int = 500_000
) -> DataFrame:
    word_gains = model.gains(_WHOLE_WORD_ORDER)
    is_frequent = most_frequent_condition(word_gains, "overall", broadcast_rows)
    head = _FrequentWords(
        word_gains.where(is_frequent).select("word", "language", "gain").toArrow(),
        len(model.languages),
    )
    schema = f"{KEY_SCHEMA}, n_words long, gains array<double>, rest array<string>"
    partial_scores = stage(
        map_batches(select_keyed_texts(docs), _add_frequent_gains, schema, head)
    )

    rare_gains = skew_join(
        partial_scores.select(*KEY, F.explode("rest").alias("word")),
        word_gains.where(~is_frequent),
        "word",
        "left",
    )
    oov_word = F.when(F.col("language").isNull(), F.col("word")).alias("word")
    rare_gains = rare_gains.groupBy(*KEY, "language", oov_word).agg(
        F.sum("gain").alias("gain"), F.count("*").alias("times")
    )
    rare_gains = stage(rare_gains)
    oov_counts = rare_gains.where(F.col("language").isNull()).select(
        *KEY, "word", "times"
    )
    gain_dfs = [
        partial_scores.select(*KEY, F.posexplode("gains").alias("language", "gain")),
        rare_gains.select(*KEY, "language", "gain"),
    ]
    if backoff_dfs := list(
        _compute_backoff_gains(oov_counts.select("word").distinct(), model)
    ):
        oov_gains = skew_join(oov_counts, reduce(DataFrame.union, backoff_dfs), "word")
        gain_dfs.append(
            oov_gains.select(*KEY, "language", F.col("gain") * F.col("times"))
        )
    return _select_best_language(
        partial_scores,
        reduce(DataFrame.union, gain_dfs).where(F.col("gain") > 0),
        model.languages,
    )


def _compute_backoff_gains(
    words: DataFrame, model: LanguageModel
) -> Iterator[DataFrame]:
    """Yield each word's mean n-gram gain per language, at the highest order where any of its n-grams is known."""
    for order in range(len(model.totals) - 1, 0, -1):
        words, metrics = stage_with_metrics(words, words=F.count("*"))
        if not metrics["words"]:
            return
        matched_ngrams = skew_join(
            _explode_ngrams(words, order), model.gains(order).drop("count"), "gram"
        )
        gains = stage(
            matched_ngrams.groupBy("word", "language").agg(
                F.sum(F.col("gain") / _ngram_count(order)).alias("gain")
            )
        )
        yield gains
        words = words.join(gains, "word", "left_anti")


def _select_best_language(
    docs: DataFrame, gains: DataFrame, languages: list[str]
) -> DataFrame:
    total_gains = gains.groupBy(*KEY, "language").agg(
        F.round(F.sum("gain"), 6).alias("gain")
    )
    candidate = F.struct("gain", (-F.col("language")).alias("precedence"))
    doc_candidates = total_gains.groupBy(KEY).agg(
        F.collect_list(candidate).alias("ballots")
    )
    doc_stats = docs.groupBy(KEY).agg(
        F.max("n_words").alias("n_words"), F.count("*").alias("copies")
    )

    def likelihood(gain: Column) -> Column:
        return F.pow(10, gain / (F.col("n_words") * F.col("copies")))

    candidates = F.coalesce(
        "ballots",
        F.array(F.struct(F.lit(0.0).alias("gain"), F.lit(0).alias("precedence"))),
    )
    num_unscored = (len(languages) - F.size(candidates)).cast("double")
    best = F.array_max(candidates)
    total = F.aggregate(
        candidates, num_unscored, lambda acc, x: acc + likelihood(x["gain"])
    )
    is_scorable = (F.col("n_words") > 0) & F.lit(bool(languages))
    best_lang = F.get(F.lit(languages).cast("array<string>"), -best["precedence"])
    predictions = join_by_key(doc_stats, doc_candidates, "left").select(
        *KEY,
        F.when(is_scorable, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(is_scorable, F.round(likelihood(best["gain"]) / total, 6))
        .otherwise(0.0)
        .alias("score"),
        "n_words",
        "copies",
    )
    return explode_copies(predictions)


def _ngram_count(order: int) -> Column:
    return F.greatest(F.length(_padded_word(order)) + 1 - order, F.lit(0))


def _padded_word(order: int) -> Column:
    """Pad the word with spaces for orders above 1, so that n-grams capture word boundaries."""
    return F.concat(F.lit(" "), "word", F.lit(" ")) if order > 1 else F.col("word")


def _explode_ngrams(words: DataFrame, order: int) -> DataFrame:
    """Explode each word into one row per character n-gram."""
    count = _ngram_count(order)
    positions = words.where(count > 0).withColumn(
        "place", F.explode(F.sequence(F.lit(1), count))
    )
    return positions.withColumn(
        "gram", F.substring(_padded_word(order), F.col("place"), order)
    ).drop("place")


class _FrequentWords:
    """A broadcast lookup table of per-language gains for frequent words, stored contiguously by word."""

    def __init__(self, gains: pa.Table, num_languages: int):
        gains = gains.sort_by("word")
        words = Words.split(gains["word"].combine_chunks())
        self.hashes = pd.Index(words.distinct_hashes)
        self.sizes = np.bincount(words.codes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.language = gains["language"].to_numpy()
        self.gain = gains["gain"].to_numpy()
        self.languages = num_languages


def _tokenize_alphabetic(texts: pa.Array) -> Words:
    def is_valid_word(words: pa.Array) -> pa.Array:
        return pc.and_(
            pc.utf8_is_alpha(words),
            pc.less_equal(pc.binary_length(words), _MAX_WORD_LENGTH),
        )

    return Words.split(texts).normalized(is_valid_word, _NORMALIZATION_RULES)


def _count_words(batch: pa.RecordBatch) -> dict:
    words = _tokenize_alphabetic(batch["text"])
    langs = pc.dictionary_encode(batch["lang"])
    pairs = (
        words.codes.astype(np.int64) * len(langs.dictionary)
        + np.asarray(langs.indices)[words.rows]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    word, lang = np.divmod(pairs, len(langs.dictionary))
    return {
        "word": words.distinct.take(word),
        "lang": langs.dictionary.take(lang),
        "count": counts,
    }


def _add_frequent_gains(batch: pa.RecordBatch, head: _FrequentWords) -> dict:
    words = _tokenize_alphabetic(batch["text"])
    head_idx = head.hashes.get_indexer(words.distinct_hashes)[words.codes]
    is_rare = head_idx < 0
    matched = head_idx[head_idx >= 0]
    entries = concat_ranges(head.starts[matched], head.sizes[matched])
    rows = np.repeat(words.rows[~is_rare], head.sizes[matched])
    gains = np.bincount(
        rows * head.languages + head.language[entries],
        head.gain[entries],
        len(batch) * head.languages,
    )
    return batch_key(batch) | {
        "n_words": words.counts,
        "gains": from_matrix(gains.astype(float).reshape(len(batch), head.languages)),
        "rest": to_lists(
            words.distinct.take(words.codes[is_rare]), words.sum_per_text(is_rare)
        ),
    }
