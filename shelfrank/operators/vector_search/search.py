"""Vector search entry points, which choose between a broadcast and a shuffle strategy."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import is_nonzero, l2_normalize
from shelfrank.operators.batches import to_matrix
from shelfrank.operators.ranking import top_k_per_group, unnest
from shelfrank.operators.vector_search.block import MATCHES, CandidateBlock
from shelfrank.operators.vector_search.cells import Axes, Ellipsoid
from shelfrank.operators.vector_search.shuffled import (
    ShellIndex,
    ShuffledIndex,
    barred_lists,
)
from shelfrank.session import get_compute_parallelism
from shelfrank.staging import stage

EXACT = 1.0
DEFAULT_RECALL = 0.97

# Factors tried by approximate search. They interpolate between a node's mean score (0) and its exact upper bound (1).
_PRUNING_SAFETY_FACTORS = (
    0.2,
    0.25,
    0.3,
    0.35,
    0.4,
    0.45,
    0.5,
    0.55,
    0.6,
    0.7,
    0.8,
    1.0,
)

# Use a shell index when the average query would scan less than this fraction of the candidates.
_SHELL_INDEX_THRESHOLD = 0.5


@dataclass(frozen=True)
class SearchLimits:
    """Size limits that bound memory use. None affects exact results, and ``broadcast_bytes`` affects no results."""

    broadcast_bytes: int = 32 * 2**20
    region_bytes: int = 32 * 2**20
    tree_sample: int = 131_072
    query_sample: int = 400


_DEFAULT_LIMITS = SearchLimits()


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclusions: DataFrame | None = None,
    recall: float = EXACT,
    limits: SearchLimits = _DEFAULT_LIMITS,
) -> DataFrame:
    """Return the ``matches`` for each query ``id``: up to ``k`` candidates with their scores, best first.

    Both inputs have a unique ``id`` and ``features``. Scores are rounded before ranking, and ties go to the
    lower id. ``exclusions`` holds (``id``, ``match``) pairs to omit. With ``recall`` below 1, the upper bounds
    are reduced as far as possible while a sample of the queries still reaches that recall.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "the list length must be at least 1, and the recall above 0 and at most 1"
        )
    queries, candidates = (
        df.select(F.col("id").cast("bigint"), "features")
        for df in (queries, candidates)
    )
    count = candidates.count()
    # Sample zero vectors last, since they carry no information about the axes or the recall.
    sample_order = [~is_nonzero(F.col("features")), F.xxhash64("id")]
    sample = (
        queries.orderBy(sample_order)
        .limit(limits.query_sample)
        .select("features")
        .toArrow()
    )
    if not count or not len(sample):
        return queries.sparkSession.createDataFrame([], MATCHES)
    # Without exclusions, only the k lowest ids among duplicate vectors can appear in a result.
    eligible_df = (
        top_k_per_group(candidates, ["features"], ["id"], k).drop("rank")
        if exclusions is None
        else candidates
    )
    index = _build_index(
        candidates, eligible_df, count, to_matrix(sample["features"]), k, limits
    )
    safety_factor = (
        1.0
        if recall == EXACT
        else _tune_safety_factor(
            index, queries.sparkSession.createDataFrame(sample), k, recall
        )
    )
    return index.search(
        queries.withColumn("caution", F.lit(safety_factor)), k, exclusions
    )


def most_similar(
    vectors: DataFrame,
    k: int,
    recall: float = EXACT,
    limits: SearchLimits = _DEFAULT_LIMITS,
) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours by cosine. Zero vectors have no direction and are excluded."""
    normalized_df = unit_vectors(vectors)
    results = top_matches(
        normalized_df, normalized_df, k + 1, recall=recall, limits=limits
    )
    non_self_matches = F.slice(
        F.filter("matches", lambda entry: entry["match"] != F.col("id")), 1, k
    )
    return results.withColumn("matches", non_self_matches).filter(F.size("matches") > 0)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Drop zero vectors and L2-normalize the rest."""
    features = F.col("features")
    return vectors.filter(is_nonzero(features)).select(
        "id", l2_normalize(features).alias("features")
    )


def ranked_rows(
    results: DataFrame, query_col: str, match_col: str, score_col: str = "score"
) -> DataFrame:
    """Explode search results into one row per match with its ``rank``, using the given column names."""
    entries = unnest(results, "matches", "rank", "entry").select(
        "id", "rank", "entry.match", "entry.score"
    )
    return entries.toDF(query_col, "rank", match_col, score_col)


class _BroadcastIndex:
    """A single-region index that broadcasts its candidates to the executors."""

    def __init__(self, candidates: DataFrame, axes: Axes):
        self._shared = candidates.sparkSession.sparkContext.broadcast(
            candidates.toArrow()
        )
        self._axes = axes

    def search(
        self, queries: DataFrame, k: int, exclusions: DataFrame | None = None
    ) -> DataFrame:
        spark = queries.sparkSession
        broadcast_candidates = self._shared
        axes = self._axes
        if exclusions is not None:
            exclusion_lists = barred_lists(
                exclusions,
                spark.createDataFrame(broadcast_candidates.value.select(["id"])),
            )
            queries = queries.join(exclusion_lists, "id", "left")

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = CandidateBlock(broadcast_candidates.value, axes)
            for batch in batches:
                yield from block.search(batch, k)

        return queries.repartition(get_compute_parallelism(spark), "id").mapInArrow(
            search_partition, MATCHES
        )


_Index = _BroadcastIndex | ShellIndex | ShuffledIndex


def _build_index(
    candidates: DataFrame,
    eligible_df: DataFrame,
    count: int,
    queries: np.ndarray,
    k: int,
    limits: SearchLimits,
) -> _Index:
    """Index ``eligible_df``, choosing the index type from the total candidate count and a query sample."""
    axes = Axes.of(queries)
    row_bytes = 8 * (queries.shape[1] + 1)
    if count * row_bytes <= min(limits.region_bytes, limits.broadcast_bytes):
        return _BroadcastIndex(eligible_df, axes)
    region_rows = max(1, limits.region_bytes // row_bytes)
    if count > region_rows and len(
        sample := _sample_candidates(candidates, count, limits.tree_sample)
    ):
        vectors = to_matrix(sample["features"])
        ellipsoid = Ellipsoid.of(queries, vectors)
        if (
            _estimate_scan_fraction(
                ellipsoid, queries, vectors, math.ceil(k * len(vectors) / count)
            )
            < _SHELL_INDEX_THRESHOLD
        ):
            num_shells = min(math.ceil(count / region_rows), len(vectors))
            boundaries = np.quantile(
                ellipsoid.radii(vectors), np.arange(1, num_shells) / num_shells
            )
            return ShellIndex(
                eligible_df,
                ellipsoid,
                boundaries,
                region_rows,
                limits.region_bytes <= limits.broadcast_bytes,
            )
    candidates = stage(eligible_df)
    sample = _sample_candidates(candidates, candidates.count(), limits.tree_sample)
    # Cap the depth so that each region has enough sampled vectors to determine its split points.
    depth = math.ceil(math.log2(max(1, min(count / region_rows, len(sample) / 16))))
    return ShuffledIndex(
        candidates, axes, to_matrix(sample["features"]), depth, region_rows
    )


def _sample_candidates(candidates: DataFrame, count: int, sample_size: int) -> pa.Table:
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(count))
    return (
        candidates.filter(hash_bucket < sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
        .toArrow()
    )


def _estimate_scan_fraction(
    ellipsoid: Ellipsoid, queries: np.ndarray, candidates: np.ndarray, k: int
) -> float:
    """Estimate the mean fraction of candidates that a top-``k`` query must scan after pruning by radius alone."""
    k = min(k, len(candidates))
    kth_scores = np.array(
        [np.partition(candidates @ query, -k)[-k] for query in queries]
    )
    pruned_counts = np.sort(ellipsoid.radii(candidates)).searchsorted(
        ellipsoid.least_radii(queries, kth_scores, 1.0)
    )
    return 1 - pruned_counts.mean() / len(candidates)


def _tune_safety_factor(
    index: _Index, sample: DataFrame, k: int, recall: float
) -> float:
    """Evaluate all safety factors on a query sample in one search, and return the lowest that reaches ``recall``."""
    num_factors = len(_PRUNING_SAFETY_FACTORS)
    trials = sample.distinct().select(
        "features",
        F.posexplode(F.lit(list(_PRUNING_SAFETY_FACTORS))).alias("step", "caution"),
    )
    trial_id = F.shiftrightunsigned(
        F.xxhash64("features"), num_factors.bit_length() + 1
    ) * num_factors + F.col("step")
    results = index.search(
        trials.select(trial_id.alias("id"), "features", "caution"), k
    )
    scores = to_matrix(
        results.select("id", "matches.score").toArrow().sort_by("id")["score"]
    )
    scores = scores.reshape(-1, num_factors, scores.shape[1])
    recalls = (scores >= scores[:, -1:, -1:]).mean(axis=(0, 2))
    return _PRUNING_SAFETY_FACTORS[(recalls >= recall).argmax()]
