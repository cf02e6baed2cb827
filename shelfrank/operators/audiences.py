"""Product similarity by audience overlap. A product's audience is the set of users who rated it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.batches import iter_slices
from shelfrank.operators.joins import skew_join
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.session import get_compute_parallelism
from shelfrank.staging import stage

# Enumerating product pairs is too expensive for users with more than HEAVY_USER_PRODUCTS products. At most
# MAX_HEAVY_USERS users are treated as heavy, which bounds the size of each product's heavy-user array.
HEAVY_USER_PRODUCTS = 1000
MAX_HEAVY_USERS = 2048

# Approximate number of products per side when a task compares products by their heavy users.
HEAVY_BLOCK_PRODUCTS = 8192

_PAIR_CHUNK_SIZE = 128
_SKETCH_CHUNK_SIZE = 50_000
_AUDIENCE_SIZE_ORDER = ("audience", "num_product")
_PAIR_SCHEMA = "product1 BIGINT, product2 BIGINT, shared BIGINT, jaccard DOUBLE"


def top_k_by_audience_overlap(
    ratings: DataFrame,
    k: int,
    min_shared: int = 2,
    heavy_from: int = HEAVY_USER_PRODUCTS,
) -> DataFrame:
    """Return each product's top ``k`` neighbours by the exact Jaccard similarity of their audiences.

    Pairs are enumerated directly for light users, at a cost of at most ``heavy_from`` per rating regardless of
    product popularity. Heavy users would pair up most of the catalog, so they only add to the counts of those
    pairs. For pairs that share only heavy users, at most ``k`` rows per product and block are materialized.
    """
    members = stage(ratings.select("num_id", "num_product").distinct())
    most_active = (
        members.groupBy("num_id")
        .count()
        .filter(F.col("count") > heavy_from)
        .orderBy(F.desc("count"), "num_id")
    )
    heavy_users = stage(
        most_active.limit(MAX_HEAVY_USERS).select(
            "num_id", F.col("num_id").alias("heavy_id")
        )
    )
    members = members.join(F.broadcast(heavy_users), "num_id", "left")
    audience_sizes = members.groupBy("num_product").agg(F.count("*").alias("audience"))
    heavy_lists = (
        members.dropna(subset="heavy_id")
        .groupBy("num_product")
        .agg(F.collect_list("num_id").alias("heavy"))
    )
    products = stage(audience_sizes.join(heavy_lists, "num_product", "left"))

    light_pairs = _count_shared_groups(
        members.filter(F.isnull("heavy_id")).drop("heavy_id"), "num_id", "num_product"
    )
    shared = F.col("shared") + F.coalesce(
        F.array_size(F.array_intersect("heavy1", "heavy2")), F.lit(0)
    )
    pairs = (
        _join_both_products(light_pairs, products)
        .withColumn("shared", shared)
        .filter(F.col("shared") >= min_shared)
    )
    top_pairs = _top_k_pairs(
        _symmetrize_pairs(pairs.withColumn("jaccard", _jaccard(F.col("shared")))), k
    )
    if not heavy_users.isEmpty():
        # A pair that also shares light users appears twice. Deduplicate with max: the higher values cover all users.
        top_pairs = stage(top_pairs)
        combined = (
            top_pairs.drop("rank")
            .union(_find_heavy_user_pairs(products, top_pairs, k, min_shared))
            .groupBy("product1", "product2")
        )
        top_pairs = _top_k_pairs(
            combined.agg(
                F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard")
            ),
            k,
        )
    return top_pairs.select(
        "product1", "rank", "product2", F.col("shared").alias("shared_users"), "jaccard"
    )


def find_similar_audiences(
    ratings: DataFrame, min_jaccard: float, min_audience: int
) -> DataFrame:
    """Return product pairs whose audience similarity, estimated with fixed-size sketches, is at least ``min_jaccard``.

    Candidate generation has no false negatives, and theta sketches are exact up to a few thousand users.
    """
    members = ratings.select("num_id", "num_product").distinct()
    audience_sizes = members.groupBy("num_product").agg(F.count("*").alias("audience"))
    members = stage(
        skew_join(
            members,
            audience_sizes.filter(F.col("audience") >= min_audience),
            "num_product",
        )
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch1", "sketch2")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("sketch1", "sketch2"))
    scored_pairs = _join_both_products(
        find_overlap_candidates(members, min_jaccard), stage(_build_sketches(members))
    ).select(
        "product1",
        "product2",
        "audience1",
        "audience2",
        F.least(intersection_size / union_size, F.lit(1.0)).alias("jaccard"),
    )
    return scored_pairs.filter(F.col("jaccard") >= min_jaccard)


def find_overlap_candidates(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Return product pairs that may reach ``min_jaccard``, given distinct (user, product) rows with ``audience`` sizes.

    Uses prefix filtering, with each audience ordered by ascending user activity. From a common user onward, the overlap
    is bounded by the users remaining in either audience. This prunes mismatched sizes and leaves very active users outside
    the prefix. Over a fifth of the required overlap must fall in the prefixes, which filters out chance co-occurrences.
    """
    members = skew_join(
        members, members.groupBy("num_id").agg(F.count("*").alias("activity")), "num_id"
    )
    members = members.filter(F.col("activity") > 1)
    remaining_users = F.sum("count").over(
        Window.partitionBy("num_product").orderBy(F.desc("activity"))
    )
    activity_levels = members.groupBy("num_product", "activity").count()
    activity_levels = activity_levels.select(
        "num_product", "activity", remaining_users.alias("remaining")
    )
    postings = skew_join(members, activity_levels, ["num_product", "activity"])
    in_prefix = F.col("remaining") >= _min_remaining_users(
        _ceil_with_tolerance(min_jaccard * F.col("audience"))
    )
    postings = stage(postings.filter(in_prefix).drop("activity"))

    overlap_ratio = min_jaccard / (1 + min_jaccard)
    smaller, larger = (
        _add_side_suffix(postings, side).withColumnRenamed(f"num_id{side}", "num_id")
        for side in "12"
    )
    smaller = smaller.filter(
        F.col("remaining1")
        >= _min_remaining_users(
            _ceil_with_tolerance(overlap_ratio * 2 * F.col("audience1"))
        )
    )
    is_ordered = F.expr(
        "audience1 < audience2 OR audience1 = audience2 AND product1 < product2"
    )
    min_overlap = _ceil_with_tolerance(
        overlap_ratio * (F.col("audience1") + F.col("audience2"))
    )
    is_feasible = (F.col("audience1") >= min_overlap) & (
        F.least("remaining1", "remaining2") >= _min_remaining_users(min_overlap)
    )
    pair_cols = F.least("product1", "product2").alias("product1"), F.greatest(
        "product1", "product2"
    ).alias("product2")
    cooccurrences = skew_join(larger, smaller, "num_id").filter(
        is_ordered & is_feasible
    )
    pair_counts = cooccurrences.groupBy(
        *pair_cols, (min_overlap - _min_remaining_users(min_overlap)).alias("too_few")
    ).count()
    return pair_counts.filter("count > too_few").select("product1", "product2")


def _ceil_with_tolerance(users: Column) -> Column:
    """Round a user count up, ignoring floating-point error."""
    return F.ceil(users * (1 - 1e-12))


def _min_remaining_users(min_overlap: Column) -> Column:
    """Return the prefix cutoff: over a fifth of ``min_overlap`` shared users occur while both audiences have this many left."""
    return min_overlap - F.floor(min_overlap / 5)


def _build_sketches(members: DataFrame) -> DataFrame:
    """Build a theta sketch per product. Ratings are far smaller than sketches, so shuffle them first, salting hot products."""
    salt = F.pmod(F.xxhash64("num_id"), F.ceil(F.col("audience") / _SKETCH_CHUNK_SIZE))
    salted = members.withColumn("chunk", salt).repartition("num_product", "chunk")
    partial_sketches = salted.groupBy("num_product", "audience", "chunk").agg(
        F.theta_sketch_agg("num_id").alias("sketch")
    )
    return partial_sketches.groupBy("num_product", "audience").agg(
        F.theta_union_agg("sketch").alias("sketch")
    )


def _jaccard(shared: Column) -> Column:
    return shared / (F.col("audience1") + F.col("audience2") - shared)


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, ["product1"], [F.desc("jaccard"), F.desc("shared"), "product2"], k
    )


def _assign_chunks(
    members: DataFrame, group_col: str, member_col: str, size: int
) -> DataFrame:
    """Hash groups into chunks of about ``size`` rows, adding ``chunk`` (index) and ``chunks`` (count). Drop single-row groups."""
    group_sizes = members.groupBy(group_col).count().filter("count > 1")
    chunked = skew_join(
        members,
        group_sizes.select(group_col, F.ceil(F.col("count") / size).alias("chunks")),
        group_col,
    )
    return chunked.withColumn("chunk", F.pmod(F.xxhash64(member_col), "chunks"))


def _count_shared_groups(
    members: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Count the groups shared by each pair of members, returning ``product1`` < ``product2`` and ``shared``.

    Groups are split into small chunks and each chunk pair is a unit of work, so no task has to hold a whole group.
    """
    chunked = _assign_chunks(members, group_col, member_col, _PAIR_CHUNK_SIZE)
    chunks = chunked.groupBy(group_col, "chunks", "chunk").agg(
        F.collect_list(member_col).alias("ids")
    )
    left = chunks.select(
        group_col,
        F.col("chunk").alias("own_chunk"),
        F.col("ids").alias("own_ids"),
        F.explode(F.sequence("chunk", F.col("chunks") - 1)).alias("chunk"),
    )
    chunk_pairs = left.join(chunks, [group_col, "chunk"])
    member_pairs = (
        chunk_pairs.repartition(
            get_compute_parallelism(members.sparkSession),
            group_col,
            "own_chunk",
            "chunk",
        )
        .withColumn("a", F.explode("own_ids"))
        .withColumn("b", F.explode("ids"))
        .filter("own_chunk < chunk OR a < b")
    )
    pair_cols = F.least("a", "b").alias("product1"), F.greatest("a", "b").alias(
        "product2"
    )
    return member_pairs.groupBy(*pair_cols).agg(F.count("*").alias("shared"))


def _find_heavy_user_pairs(
    products: DataFrame, top_pairs: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return each product's top ``k`` per block using only heavy users, skipping blocks that cannot improve its list."""
    eligible = products.filter(F.array_size("heavy") >= min_shared)
    # Products with the same heavy users differ only in audience size and id, so only k + 1 of them can reach a top k.
    pruned = top_k_per_group(
        eligible.withColumn("heavy", F.sort_array("heavy")),
        ["heavy"],
        _AUDIENCE_SIZE_ORDER,
        k + 1,
    )
    candidates = number_rows(pruned.drop("rank"), _AUDIENCE_SIZE_ORDER, "block")
    candidates = candidates.withColumn(
        "block", F.expr(f"block div {HEAVY_BLOCK_PRODUCTS}")
    )

    # A product's overlap with any candidate in a block is bounded by how many of its users appear in that block.
    block_users = candidates.select(
        "block", "audience", F.explode("heavy").alias("num_id")
    )
    block_users = block_users.groupBy("block", "num_id").agg(
        F.min("audience").alias("audience2")
    )
    product_users = eligible.select(
        "num_product",
        F.col("audience").alias("audience1"),
        F.explode("heavy").alias("num_id"),
    )
    bounds = (
        skew_join(product_users, block_users, "num_id")
        .groupBy("num_product", "audience1", "block")
        .agg(
            F.count("*").alias("shared"),
            F.greatest(F.min("audience2"), F.count("*")).alias("audience2"),
        )
    )
    thresholds = top_pairs.filter(F.col("rank") == k).selectExpr(
        "product1 AS num_product", "jaccard AS floor"
    )
    may_improve = (F.col("shared") >= min_shared) & (
        _jaccard(F.col("shared")) >= F.coalesce("floor", F.lit(0.0))
    )
    probes = stage(
        bounds.join(thresholds, "num_product", "left")
        .filter(may_improve)
        .select("num_product", "block")
    )

    salt_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / HEAVY_BLOCK_PRODUCTS).alias("lanes")
    )
    queries = skew_join(probes.join(eligible, "num_product"), salt_counts, "block")
    queries = queries.withColumn("lane", F.pmod(F.xxhash64("num_product"), "lanes") + 1)
    candidates = candidates.join(salt_counts, "block").withColumn(
        "lane", F.explode(F.sequence(F.lit(1), "lanes"))
    )
    group_keys = ["block", "lane"]
    num_partitions = get_compute_parallelism(products.sparkSession)
    left, right = (
        df.toDF(*df.columns)
        .repartition(num_partitions, *group_keys)
        .groupBy(group_keys)
        for df in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(
        lambda query_batch, block: _top_k_in_block(query_batch, block, k, min_shared),
        _PAIR_SCHEMA,
    )


def _top_k_in_block(
    queries: pa.Table, candidates: pa.Table, k: int, min_shared: int
) -> pa.Table:
    if not len(queries):
        return pa.table({})
    users = pc.unique(pc.list_flatten(candidates["heavy"]))

    def build_incidence_matrix(products: pa.Table) -> np.ndarray:
        heavy_lists = products["heavy"].combine_chunks()
        matrix = np.zeros((len(products), len(users) + 1), np.float32)
        user_indices = pc.index_in(heavy_lists.flatten(), users).fill_null(-1)
        matrix[
            np.asarray(pc.list_parent_indices(heavy_lists)), np.asarray(user_indices)
        ] = 1
        return matrix[:, :-1]

    candidate_matrix = build_incidence_matrix(candidates).T
    candidate_ids = candidates["num_product"].to_numpy()
    results = []
    for batch in iter_slices(queries, len(candidates)):
        query_ids = batch["num_product"].to_numpy()
        shared = (build_incidence_matrix(batch) @ candidate_matrix).astype(np.int64)
        shared[(shared < min_shared) | (query_ids[:, None] == candidate_ids)] = 0
        jaccard = shared / (
            batch["audience"].to_numpy()[:, None]
            + candidates["audience"].to_numpy()
            - shared
        )
        row, column = np.nonzero(
            (shared > 0) & (jaccard >= np.sort(jaccard)[:, -k:][:, :1])
        )
        order = np.lexsort(
            (candidate_ids[column], -shared[row, column], -jaccard[row, column], row)
        )
        row, column = (
            indices[order][np.arange(len(row)) - row.searchsorted(row) < k]
            for indices in (row, column)
        )
        metrics = {"shared": shared[row, column], "jaccard": jaccard[row, column]}
        results.append(
            pa.table(
                {
                    "product1": query_ids[row],
                    "product2": candidate_ids[column],
                    **metrics,
                }
            )
        )
    return pa.concat_tables(results)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = F.struct("product1", "product2")
    backward = F.struct(
        F.col("product2").alias("product1"), F.col("product1").alias("product2")
    )
    return pairs.select(F.inline(F.array(forward, backward)), "shared", "jaccard")


def _join_both_products(pairs: DataFrame, product_df: DataFrame) -> DataFrame:
    """Join a per-product table to both sides of each pair, with suffix 1 for ``product1`` and 2 for ``product2``."""
    for side in "12":
        pairs = skew_join(pairs, _add_side_suffix(product_df, side), f"product{side}")
    return pairs


def _add_side_suffix(product_df: DataFrame, side: str) -> DataFrame:
    renamed = product_df.withColumnRenamed("num_product", "product")
    return renamed.toDF(*[name + side for name in renamed.columns])
