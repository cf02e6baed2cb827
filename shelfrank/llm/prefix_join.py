"""Exact Jaccard set similarity self-join using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With elements sorted by ascending frequency, two sets can only be similar if their short prefixes overlap. Sets with
the same size and prefix form a group. Candidate pairs are filtered at the group level first, then the members of
the remaining pairs are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import map_batches
from shelfrank.operators.graphs import connected_components
from shelfrank.operators.joins import skew_join
from shelfrank.staging import stage, stage_with_metrics

# Approximate block size limits. Large groups are split by whichever limit gives smaller blocks.
BLOCK_MEMBERS = 256
BLOCK_ELEMENTS = 50_000

_UNLINKED = -1


class JaccardThreshold:
    """Minimum Jaccard similarity, stored as an integer ratio so that comparisons are exact."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self._part, self._whole = (
            Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def reached(
        self, overlap: Column | np.ndarray, summed_sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        return overlap * self._whole >= (summed_sizes - overlap) * self._part

    def prefix_length(self, size: Column) -> Column:
        """Return one plus the maximum number of a set's elements that can be missing from a similar set."""
        return (
            F.call_function(
                "div", size * (self._whole - self._part), F.lit(self._whole)
            )
            + 1
        )


def find_similar_pairs(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return ``low``, ``high`` and ``similarity`` for each similar pair of staged sets (``set`` id, ``elements``)."""
    members = _compute_prefixes(sets, threshold).withColumn(
        "component", F.lit(_UNLINKED)
    )
    groups, blocks = _build_groups(members)
    pairs = _expand_to_block_pairs(
        _find_candidate_group_pairs(groups, threshold), blocks
    )
    return map_batches(
        pairs, _find_all_edges, "low long, high long, similarity double", threshold
    ).distinct()


def find_connected_sets(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the connected ``component`` of each staged ``set`` that is similar to at least one other.

    The first pass compares each group with only a few centre sets, which takes linear time and connects most of each
    near-duplicate cluster. The second pass runs the complete join, skipping pairs that are already connected.
    """
    members = _compute_prefixes(sets, threshold)
    groups, blocks = _build_groups(members.withColumn("component", F.lit(_UNLINKED)))
    centres = members.select(
        F.col("set").alias("centre"), F.array(_member_struct()).alias("other_members")
    )
    pairs = skew_join(
        skew_join(_select_centres(groups, threshold), centres, "centre"),
        blocks,
        "group",
    )
    components = _connected_components(
        map_batches(pairs, _find_spanning_edges, "high long, low long", threshold)
    )

    groups, blocks = _build_groups(
        members.join(components, "set", "left").fillna({"component": _UNLINKED})
    )
    pairs = _expand_to_block_pairs(
        _find_candidate_group_pairs(groups, threshold), blocks
    )
    edges = map_batches(pairs, _find_spanning_edges, "high long, low long", threshold)
    edges, metrics = stage_with_metrics(edges, links=F.count("*"))
    return (
        _connected_components(edges.union(components.select("set", "component")))
        if metrics["links"]
        else components
    )


def _compute_prefixes(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Compute each set's ``size``, its ``shared`` elements by ascending frequency, and the subset in its ``prefix``.

    Elements unique to one set are only counted, so near-duplicates that differ only in those have the same prefix.
    """
    set_elements = sets.select("set", F.explode("elements").alias("element"))
    frequencies = set_elements.groupBy("element").count().where(F.col("count") > 1)
    sorted_elements = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ].alias("shared")
    shared = (
        skew_join(set_elements, frequencies, "element")
        .repartition("set")
        .groupBy("set")
        .agg(sorted_elements)
    )
    members = shared.join(
        sets.select("set", F.size("elements").cast("long").alias("size")), "set"
    )
    prefix_length = (
        threshold.prefix_length(F.col("size")) - F.col("size") + F.size("shared")
    )
    return stage(
        members.where(prefix_length > 0).withColumn(
            "prefix", F.slice("shared", 1, prefix_length.cast("int"))
        )
    )


def _member_struct() -> Column:
    return F.struct("set", "size", "shared")


def _build_groups(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group sets by known component, size and prefix. Return the groups and their members in numbered blocks."""
    group_keys = "component", "size", "prefix"
    members = members.withColumn("group", F.xxhash64(*group_keys))
    groups = stage(
        members.groupBy("group", *group_keys, F.size("shared").alias("n_shared")).agg(
            F.count("*").alias("n_members"), F.min("set").alias("leader")
        )
    )
    member_weight = F.greatest(
        F.lit(1 / BLOCK_MEMBERS), F.col("n_shared") / BLOCK_ELEMENTS
    )
    block_counts = groups.groupBy("group").agg(
        F.ceil(F.sum(F.col("n_members") * member_weight)).alias("n_blocks")
    )
    members = skew_join(
        members.drop("prefix"),
        block_counts.where(F.col("n_blocks") > 1),
        "group",
        "left",
    )
    block_id = F.coalesce(F.pmod(F.xxhash64("set"), "n_blocks"), F.lit(0)).alias(
        "block"
    )
    return groups, members.groupBy("group", block_id).agg(
        F.collect_list(_member_struct()).alias("members")
    )


def _build_postings(groups: DataFrame) -> DataFrame:
    """Return one row per group and prefix element, with the number of elements ``remaining`` from that position."""
    postings = groups.select("*", F.posexplode("prefix").alias("place", "element"))
    remaining = (F.col("n_shared") - F.col("place")).cast("long").alias("remaining")
    return postings.select("element", "component", "group", "leader", "size", remaining)


def _add_other_prefix(rows: DataFrame, *join_keys: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name not in join_keys}
    )


def _may_be_similar(threshold: JaccardThreshold) -> Column:
    """Build the positional filter, which also acts as a length filter.

    The overlap of two sets cannot exceed the elements remaining in either, starting at their first common element.
    """
    return threshold.reached(
        F.least("remaining", "other_remaining"), F.col("size") + F.col("other_size")
    )


def _select_centres(groups: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Select centres per ``group``: its leader and, for each prefix element, the set with the fewest rarer elements."""
    postings = _build_postings(groups)
    n_rarer = (F.col("size") - F.col("remaining")).alias("rarer")
    centres = postings.groupBy("element").agg(
        F.min(F.struct(n_rarer, "leader", "size", "remaining")).alias("centre")
    )
    candidates = skew_join(
        postings,
        _add_other_prefix(centres.select("element", "centre.*"), "element"),
        "element",
    )
    candidates = candidates.where(
        _may_be_similar(threshold) & (F.col("leader") != F.col("other_leader"))
    )
    group_leaders = groups.where(F.col("n_members") > 1).select(
        "group", F.col("leader").alias("centre")
    )
    return group_leaders.union(candidates.select("group", "other_leader")).distinct()


def _find_candidate_group_pairs(
    groups: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Find group pairs, including self-pairs, that may contain similar sets not yet known to be connected.

    Groups are first joined to one summary per component and element, so a single comparison rules out a group's
    own component.
    """
    postings = _build_postings(groups).drop("leader")
    smaller_set_postings = postings.where(
        threshold.reached(F.col("remaining"), 2 * F.col("size"))
    )
    summaries = postings.groupBy("element", "component").agg(
        F.min("size").alias("size"), F.max("remaining").alias("remaining")
    )
    is_unconnected = (F.col("component") != F.col("other_component")) | (
        F.col("component") == _UNLINKED
    )
    candidates = skew_join(
        smaller_set_postings, _add_other_prefix(summaries, "element"), "element"
    ).where(is_unconnected & _may_be_similar(threshold))
    candidates = candidates.drop("other_size", "other_remaining")
    pairs = skew_join(
        candidates,
        _add_other_prefix(postings, "element"),
        ["element", "other_component"],
    )
    pairs = pairs.where(
        (F.col("size") <= F.col("other_size")) & _may_be_similar(threshold)
    )
    sorted_pair = F.least("group", "other_group").alias("group"), F.greatest(
        "group", "other_group"
    ).alias("other_group")
    return pairs.select(*sorted_pair).distinct()


def _expand_to_block_pairs(group_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand group pairs to block pairs, pairing block ids first so that members are joined per block."""
    block_ids = blocks.select("group", "block")
    pairs = skew_join(
        skew_join(group_pairs, block_ids, "group"),
        _add_other_prefix(block_ids),
        "other_group",
    )
    pairs = pairs.where(
        (F.col("group") != F.col("other_group"))
        | (F.col("block") <= F.col("other_block"))
    )
    pairs = skew_join(
        skew_join(pairs, blocks, ["group", "block"]),
        _add_other_prefix(blocks),
        ["other_group", "other_block"],
    )
    return pairs.select("members", "other_members")


def _connected_components(links: DataFrame) -> DataFrame:
    roots = connected_components(links).toDF("set", "component")
    return roots.union(roots.select("component", "component").distinct())


def _compare_blocks(
    batch: pa.RecordBatch, threshold: JaccardThreshold
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block pair, yield both set ids and the similarity of all member pairs that meet the threshold."""
    for blocks in zip(batch["members"], batch["other_members"]):
        (set_ids, sizes, shared), (other_set_ids, other_sizes, other_shared) = (
            block.values.flatten() for block in blocks
        )
        elements = pd.Index(np.asarray(other_shared.flatten())).unique()
        overlap = (
            _incidence_matrix(shared, elements)
            @ _incidence_matrix(other_shared, elements).T
        ).astype(np.int64)
        summed_sizes = np.add.outer(np.asarray(sizes), np.asarray(other_sizes))
        set_ids = np.asarray(set_ids)
        other_set_ids = np.asarray(other_set_ids)
        idx = np.nonzero(
            threshold.reached(overlap, summed_sizes)
            & (set_ids[:, None] != other_set_ids)
        )
        yield set_ids[idx[0]], other_set_ids[idx[1]], overlap[idx] / (
            summed_sizes[idx] - overlap[idx]
        )


def _incidence_matrix(lists: pa.ListArray, elements: pd.Index) -> np.ndarray:
    """Build a binary list-by-element membership matrix. Counts in float32 are exact up to 2**24."""
    matrix = np.zeros(
        (len(lists), len(elements) + 1),
        np.float32 if len(elements) < 2**24 else np.float64,
    )
    matrix[
        np.asarray(pc.list_parent_indices(lists)),
        elements.get_indexer(np.asarray(lists.flatten())),
    ] = 1
    return matrix[:, :-1]


def _find_all_edges(batch: pa.RecordBatch, threshold: JaccardThreshold) -> dict:
    src, dst, similarity = map(np.concatenate, zip(*_compare_blocks(batch, threshold)))
    return {
        "low": np.minimum(src, dst),
        "high": np.maximum(src, dst),
        "similarity": similarity,
    }


def _find_spanning_edges(batch: pa.RecordBatch, threshold: JaccardThreshold) -> dict:
    """Reduce each block pair's edges to at most one per set, pointing to the lowest set id in its local component."""
    edges = []
    for src, dst, _ in _compare_blocks(batch, threshold):
        set_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
        roots = np.arange(len(set_ids))
        neighbours = np.roll(endpoints, len(src))
        while np.any(roots[endpoints] != roots[neighbours]):
            np.minimum.at(roots, endpoints, roots[neighbours])
            roots = roots[roots]
        edges.append(np.stack([set_ids, set_ids[roots]])[:, set_ids != set_ids[roots]])
    return dict(zip(("high", "low"), np.concatenate(edges, axis=1)))
