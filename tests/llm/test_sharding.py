import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.sharding import Sharder, rebalance_slots, add_shard_positions
from tests.llm.support import make_documents, write_corpus
from tests.plain import group_by
from tests.support import assert_same_rows, read_rows, collect_rows


def shard_bytes(sharded_df) -> list[int]:
    return [
        row[1]
        for row in collect_rows(
            sharded_df.groupBy("shard").agg(F.sum(F.octet_length("text") + 1))
        )
    ]


def test_sample_shards_are_balanced_with_contiguous_positions(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(data_dir, "documents")
    }
    rows = jobs.document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes), "bytes")
        for doc_id, text_bytes in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    shards = group_by(rows, lambda row: row.shard)
    assert sorted(shards) == list(range(8))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in rows) / 8, rel=0.01
        )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_handles_null_empty_large_and_duplicate_documents(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "é" * 1_000_000), (4, "a"), (4, "a"), (None, "a")]
    result = jobs.document_shards(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(1, 1), (2, 1), (3, 2_000_001), (4, 2), (4, 2), (None, 2)],
    )
    for shard_rows in group_by(result, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_rebalance_updates_slot_map_incrementally_and_retains_versions(spark, tmp_path):
    docs_df = make_documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(20_000)]
    )
    initial_map = Sharder(spark, tmp_path).rebalance(docs_df, 4)
    assert Sharder(spark, tmp_path).rebalance(docs_df, 4) == initial_map

    sharder = Sharder(spark, tmp_path, slot_count=7)
    scaled_up_map = sharder.rebalance(docs_df, 5)
    moves_by_target = Counter(
        new
        for old, new in zip(initial_map.shard_of_slot, scaled_up_map.shard_of_slot)
        if old != new
    )
    assert (
        scaled_up_map.version == 2
        and list(moves_by_target) == [4]
        and moves_by_target[4] <= 4_096 / 5
    )
    sizes = shard_bytes(sharder.assign(docs_df))
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.01)
    assert (
        sharder.slot_map(1) == initial_map
        and len(shard_bytes(sharder.assign(docs_df, version=1))) == 4
    )

    scaled_down_map = sharder.rebalance(docs_df, 4)
    assert {
        old
        for old, new in zip(scaled_up_map.shard_of_slot, scaled_down_map.shard_of_slot)
        if old != new
    } == {4}


def test_spreads_hot_slot_across_shards_and_replaces_conflicting_columns(
    spark, tmp_path
):
    docs_df = make_documents(
        spark, [(doc_id, f"text {doc_id % 3 and doc_id:5}") for doc_id in range(9_000)]
    )
    sharder = Sharder(spark, tmp_path)
    assert len(sharder.rebalance(docs_df, 8).scattered) == 1
    sharded_df = add_shard_positions(sharder.assign(docs_df), 8)
    assert sorted(sharded_df.columns) == sorted([*docs_df.columns, "virtual_slot"])
    assert shard_bytes(sharded_df) == pytest.approx([9_000 * 11 / 8] * 8, rel=0.01)
    assert sharded_df.select("shard", "position").distinct().count() == 9_000


def test_oversized_slot_does_not_block_rebalancing():
    assert Counter(
        rebalance_slots([100] + [1] * 20, [0] + [1] * 20, 3, tolerance=0.01)
    ) == {0: 1, 1: 10, 2: 10}


def test_assign_raises_without_slot_map(spark, tmp_path):
    with pytest.raises(LookupError, match="rebalance first"):
        Sharder(spark, tmp_path).assign(make_documents(spark, []))
