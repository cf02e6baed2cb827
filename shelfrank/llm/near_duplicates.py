"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set of ``width``-word
shingles, stored as 64-bit hashes. Shorter texts form one shingle; texts with no words have none and never match.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import prefix_join
from shelfrank.llm.documents import (
    KEY,
    KEY_SCHEMA,
    batch_key,
    join_by_key,
    keeps_only_result,
    select_keyed_rows,
    select_keyed_texts,
    map_batches,
    split_by_bloom_filter,
    without,
)
from shelfrank.llm.prefix_join import JaccardThreshold
from shelfrank.llm.words import Words, concat_ranges
from shelfrank.operators.batches import run_starts, to_lists
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ranking import first_per_key
from shelfrank.staging import stage


def find_components(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each input row.

    Pairs that meet ``similarity`` form a graph. ``component_id`` is the lowest id in the row's connected component,
    and ``copy_of`` is the lowest id with an identical shingle set. Null ids sort last. Null and empty texts form
    singleton components with their own id. Long texts are not truncated, duplicate rows get identical results,
    other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, width, similarity).select(
        "doc_id", "n_shingles", "component_id", "copy_of"
    )


@keeps_only_result
def find_pairs(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as ``doc_id``, ``other_id`` and ``similarity``.

    Each set is identified by its lowest document id (``copy_of`` in ``find_components``). A cluster of n
    near-duplicates produces up to n*n/2 pairs, so prefer ``find_components`` unless you need the pairs.
    """
    sets = _deduplicate_sets(_compute_fingerprints(docs, width, similarity))
    pairs = prefix_join.find_similar_pairs(
        _filter_candidate_sets(docs, sets, width, similarity),
        JaccardThreshold(similarity),
    )
    for side in "low", "high":
        pairs = skew_join(
            pairs,
            sets.select(F.col("set").alias(side), F.col("doc_id").alias(f"{side}_id")),
            side,
        )
    ids = F.array_sort(F.array("low_id", "high_id"))
    return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row per component, the one with the lowest id, with all columns. Texts with no words are all kept."""
    key_counts = (
        _assign_components(docs, width, similarity)
        .filter(F.col("n_shingles") > 0)
        .groupBy(*KEY, "leads")
        .count()
    )
    duplicate_keys = stage(key_counts.filter(~F.col("leads") | (F.col("count") > 1)))
    repeated_leaders = duplicate_keys.filter("leads").select(KEY)
    if repeated_leaders.isEmpty():
        return without(docs, duplicate_keys)
    deduplicated = first_per_key(
        join_by_key(select_keyed_rows(docs), repeated_leaders, "left_semi"),
        KEY,
        [F.col("row").cast("string")],
    )
    return without(docs, duplicate_keys).union(deduplicated.select("row.*"))


@keeps_only_result
def _assign_components(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    fingerprints = _compute_fingerprints(docs, width, similarity)
    sets = _deduplicate_sets(fingerprints)
    components = prefix_join.find_connected_sets(
        _filter_candidate_sets(docs, sets, width, similarity),
        JaccardThreshold(similarity),
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("comes_last"), *KEY)
    sets = stage(
        sets.select("set", "digest", sort_key.alias("first")).join(
            components, "set", "left"
        )
    )
    connected = sets.filter(F.col("component").isNotNull())
    with_leaders = skew_join(
        connected,
        connected.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    singletons = sets.filter(F.col("component").isNull()).withColumn(
        "leader", F.col("first")
    )
    assignments = skew_join(
        fingerprints,
        with_leaders.unionByName(singletons).select("digest", "first", "leader"),
        "digest",
        "left",
    )
    first_copy = F.coalesce("first", sort_key)
    leader = F.coalesce("leader", sort_key)
    return assignments.select(
        *KEY,
        F.col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        first_copy["doc_id"].alias("copy_of"),
        (leader == sort_key).alias("leads"),
    )


def _compute_fingerprints(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Compute each row's shingle set ``size``, ``digest`` and ``probe`` (its shingles within a fixed hash range)."""
    probe_fraction = min(1.0, 2 * (1 - similarity))
    schema = f"{KEY_SCHEMA}, size long, digest binary, probe array<long>"
    fingerprints = map_batches(
        select_keyed_texts(docs), _fingerprint_batch, schema, width, probe_fraction
    )
    return stage(fingerprints.withColumn("set", F.monotonically_increasing_id()))


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    order_by = [F.asc_nulls_last("doc_id"), "text_hash", "set"]
    return first_per_key(fingerprints.filter(F.col("size") > 0), ["digest"], order_by)


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, width: int, similarity: float
) -> DataFrame:
    """Prune sets that cannot match any other set and return the ``elements`` of the rest.

    A set cannot match if enough shingles are unique to it to fill its prefix. For most documents the probe alone
    contains that many, which avoids counting the frequencies of their remaining shingles.
    """
    probe_shingles = sets.select("set", F.explode("probe").alias("shingle"))
    frequencies = probe_shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("set").alias("set")
    )
    unique_counts = (
        frequencies.filter(F.col("count") == 1)
        .groupBy("set")
        .agg(F.count("*").alias("own"))
    )
    sets = sets.select(*KEY, "set", "size").join(unique_counts, "set", "left")
    candidates = stage(
        sets.filter(
            F.coalesce("own", F.lit(0))
            < JaccardThreshold(similarity).prefix_length(F.col("size"))
        )
    )
    texts, _ = split_by_bloom_filter(select_keyed_texts(docs), candidates)
    texts = join_by_key(texts, candidates).select("set", "text").dropDuplicates(["set"])
    return stage(
        map_batches(texts, _element_batch, "set long, elements array<long>", width)
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts))
    shingle_widths = np.clip(words.counts, 1, width)
    shingle_counts = words.counts - shingle_widths + 1
    hashes = words.run_hashes(
        concat_ranges(words.starts, shingle_counts),
        np.repeat(shingle_widths, shingle_counts),
    )
    sorted_shingles = map(np.sort, np.split(hashes, np.cumsum(shingle_counts)[:-1]))
    return [
        shingles[run_starts(shingles)] if len(shingles) else shingles
        for shingles in sorted_shingles
    ]


def _as_lists(sets: list[np.ndarray]) -> pa.ListArray:
    return to_lists(
        np.concatenate(sets), np.array([len(shingles) for shingles in sets])
    )


def _fingerprint_batch(batch: pa.RecordBatch, width: int, share: float) -> dict:
    sets = _shingle_sets(batch["text"], width)
    hash_cutoff = min(int((share - 0.5) * 2**64), 2**63 - 1)
    return batch_key(batch) | {
        "size": [len(shingles) for shingles in sets],
        "digest": [blake2b(shingles, digest_size=16).digest() for shingles in sets],
        "probe": _as_lists(
            [shingles[: shingles.searchsorted(hash_cutoff)] for shingles in sets]
        ),
    }


def _element_batch(batch: pa.RecordBatch, width: int) -> dict:
    return {
        "set": batch["set"],
        "elements": _as_lists(_shingle_sets(batch["text"], width)),
    }
