"""Pipeline that cleans and tokenizes raw documents for language model training.

Each stage consumes the previous stage's output. Results are written as Parquet to the session's checkpoint directory
and read back, so executor loss never recomputes an earlier stage. The first stage drops null and empty texts, but the
other stages accept them. Duplicate rows are treated identically, except that the second stage keeps only one. Rows
with a null id or language are evaluated by their text, and long texts are never truncated. Empty input yields empty
output, and extra columns, regardless of name, are preserved until the last stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import bpe, language_id
from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.personal_data import mask_personal_data
from shelfrank.llm.queries import load_vocabulary, read_table, with_token_digests
from shelfrank.session import releasing_shuffles
from shelfrank.session import start_session
from shelfrank.staging import RollingStage, staging_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts with no letters or no identifiable language."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (80% five-word shingle similarity), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` if the column is present."""
    masked_df = mask_personal_data(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return with_token_digests(bpe.round_trip(docs, load_vocabulary())).drop(
        "n_merged_words"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingStage(spark)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the token ids")
    args = parser.parse_args()
    with start_session("corpus pipeline") as spark, staging_scope(spark):
        run(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
