"""Small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder, read_table, rows

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "text_hash row other_id count word words score set size spans label shard slot held_out features value position"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "w" + "".join(ascii_lowercase[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


# Null, empty, whitespace-only, very long and duplicate texts, plus null and duplicate IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, generate_text(1, 60_000)),
    (9005, "x" * 50_000),
    (9006, "The same row comes twice, with the same id and all of the same words."),
    (9006, "The same row comes twice, with the same id and all of the same words."),
    (9007, "One id"),
    (9007, "for two different texts"),
    (None, "a row without an id"),
    (None, None),
    (-9008, "İstanbul K ÉCOLE école 漢字かな 🙂 é   a\x00b ﻿ \x1c"),
]


def make_documents_df(
    spark: SparkSession, records: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra string columns and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64()}
        | {name: pa.string() for name in ("text", *extra_columns)}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def sample(table_name: str, *columns: str) -> list[tuple]:
    return rows(read_table(data_folder("sf0.01"), table_name), *columns)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_records(records) -> list[tuple]:
    return sorted(records, key=repr)
