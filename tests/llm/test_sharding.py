from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from shelfrank.llm.queries import shard_manifest
from shelfrank.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sample
from tests.support import rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(result):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(result, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 2, 24, 100_000])
def test_vectorized_jump_hash_matches_reference(shards):
    keys = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_shards_are_balanced_and_adding_one_moves_minimal_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, 240_000, np.uint64)
    before = jump_hash(keys, 24)
    after = jump_hash(keys, 25)
    assert np.bincount(before) == pytest.approx(10_000, rel=0.04)
    assert set(after[before != after]) == {24} and np.mean(
        before != after
    ) == pytest.approx(1 / 25, rel=0.04)


def test_sharding_preserves_edge_case_rows_and_is_independent_of_partitioning(
    spark, settings, tmp_path
):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *((doc_id, "equal") for doc_id in range(300))]
    )
    written = write_shards(docs_df, str(tmp_path / "shards"), 3).toArrow()
    assert rows(written.drop_columns(["shard", "slot"])) == rows(
        docs_df.drop("shard", "slot")
    )
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert_contiguous_slots(written)
    settings({"spark.sql.shuffle.partitions": 17})
    assert rows(
        assign_shards(docs_df.repartition(5), 3), *written.column_names
    ) == rows(written)


def test_handles_empty_input_and_rejects_invalid_shard_count(spark, tmp_path):
    assert (
        rows(write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 4))
        == []
    )
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents_df(spark, []), 0)


def test_manifest_describes_every_document(spark, shop):
    result = shard_manifest(spark, shop).toArrow()
    contents = [
        (doc_id, text.encode())
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    assert rows(result, "doc_id", "size", "text_crc32") == [
        (doc_id, len(data) + 8, crc32(data)) for doc_id, data in contents
    ]
    reassignments = Counter(
        new_shard
        for shard, new_shard in rows(result, "shard", "grown_shard")
        if new_shard != shard
    )
    assert reassignments.keys() == {24} and set(rows(result, "shard")) == {
        (shard,) for shard in range(24)
    }
    assert_contiguous_slots(result)
