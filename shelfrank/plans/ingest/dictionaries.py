"""Ingest CSV exports of the id dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_join
from shelfrank.operators.lines import (
    LOADED,
    is_loaded,
    parse_dictionary_entries,
    select_rejected_lines,
)
from shelfrank.schemas import DICTIONARIES
from shelfrank.sources.store import StoreAddress, open_source, open_target
from shelfrank.staging import stage


def load_id_dictionaries(
    spark: SparkSession, source: StoreAddress, target: StoreAddress | None = None
) -> DataFrame:
    """Load ``id_lines`` into ``users`` and ``products`` as one-to-one mappings from keys to numeric ids.

    Invalid lines, duplicates and all lines involved in a conflict go to ``id_quarantine``. All three tables
    are overwritten, so retries are idempotent. Returns the status of every line.
    """
    target_store = open_target(spark, target)
    parsed = stage(
        parse_dictionary_entries(open_source(spark, source).read("id_lines"))
    )
    flagged = stage(_flag_duplicates_and_conflicts(parsed))
    target_store.replace("id_quarantine", select_rejected_lines(flagged, "entity"))
    for entity, (table, key) in DICTIONARIES.items():
        entries = flagged.filter(is_loaded() & (F.col("entity") == entity))
        target_store.replace(table, entries.select(F.col("id_key").alias(key), "num"))
    return flagged.select("line_id", "entity", "status", "id_key", "num")


def _flag_duplicates_and_conflicts(parsed: DataFrame) -> DataFrame:
    """Update the status of successfully parsed lines that duplicate or conflict with another line."""
    entries = (
        parsed.filter(is_loaded())
        .groupBy("entity", "id_key", "num")
        .agg(F.min("line_id").alias("line_id"))
    )
    with_counts = entries
    for column in ("id_key", "num"):
        counts = entries.groupBy("entity", column).agg(
            F.count("line_id").alias(f"{column}_uses")
        )
        with_counts = skew_join(
            with_counts,
            counts.filter(F.col(f"{column}_uses") > 1),
            ["entity", column],
            "left",
        )
    entry_status = F.when(
        F.coalesce("id_key_uses", "num_uses").isNull(), LOADED
    ).otherwise("conflict")
    flagged = parsed.join(
        with_counts.select("line_id", entry_status.alias("verdict")), "line_id", "left"
    )
    status = F.when(is_loaded(), F.coalesce("verdict", F.lit("repeat"))).otherwise(
        F.col("status")
    )
    return flagged.withColumn("status", status).drop("verdict")
