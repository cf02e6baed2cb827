"""One report query per operator, over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Reports on trained models hold out one fold of the documents, so the models can be evaluated from the output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import bpe, language_id, quality_classifier, suffix_tree
from shelfrank.llm.decontamination import flag_contaminated
from shelfrank.llm.license_templates import COMMON_NAMES, TEMPLATES
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.near_duplicates import find_components
from shelfrank.llm.personal_data import SEED_RULES, find_personal_data
from shelfrank.llm.quality_rules import apply_rules
from shelfrank.llm.sharding import shard_of, write_shards
from shelfrank.staging import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def with_token_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add a token count, and replace the packed ids and decoded text with their SHA-256 digests."""
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    counted_df = round_trip_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
    return counted_df.withColumns(digests).drop("packed_ids", "decoded")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for verifying both steps."""
    digests_df = with_token_digests(
        bpe.round_trip(
            read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
        )
    )
    return digests_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_merged_words"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree trained on a 90% split, alongside a unigram baseline."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_holdout = _in_holdout_fold(10, 0)
    tree = suffix_tree.train(docs.filter(~is_holdout))
    train_tokens = F.lit(tree.tokens).cast("long").alias("train_tokens")
    scores_df = suffix_tree.score(docs, tree)
    return scores_df.select(
        "doc_id", is_holdout, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item with at most 20% of the item's words edited."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes. The base columns cover the three most common names."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    common_template_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES)
    return scanned_df.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(common_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share at least 90% of their three-word shingles."""
    return find_components(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    ).drop("copy_of")


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    num_shards: int = 24,
) -> DataFrame:
    """Write the documents as shards and return a manifest, including each row's shard if one more were added.

    Record size is the text size plus eight bytes for the id. ``output_path`` defaults to a scratch directory.
    """
    sharded_df = write_shards(
        read_table(spark, data_dir, "documents"),
        output_path or str(new_scratch_path(spark)),
        num_shards,
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", num_shards + 1).alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the calibrated isolation forest."""
    results_df = apply_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality with a nearest-neighbour classifier trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_holdout_fold(3, 1)
    model = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality_classifier.classify(docs, model).select(
        "doc_id", is_holdout, "score", predicted
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document. The counts and digest cover only ``SEED_RULES`` matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_RULES
        ),
        F.sha2(format_spans(filter_spans(*SEED_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a word-based model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    is_holdout = _in_holdout_fold(5, 0)
    model = language_id.train(docs.filter(~is_holdout))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_holdout, "lang_pred", "score"
    )


def _in_holdout_fold(num_folds: int, holdout_fold: int) -> Column:
    """Whether the checksum of the id puts a row in the held-out fold. A row without an id is never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )
