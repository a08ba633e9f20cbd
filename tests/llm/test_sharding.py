from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from regionmart.llm.queries import sharding
from regionmart.llm.sharding import assign_shards, shard_of, write_shards
from regionmart.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, get_sample_dir


def shards(spark, *weight_lists) -> list[tuple]:
    return (
        spark.range(20_000)
        .select(*(shard_of(col("id"), w) for w in weight_lists))
        .collect()
    )


def assert_slots_are_contiguous(rows) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(shard for (shard,) in shards(spark, [1, 0, 3, 4]))
    assert [counts[shard] for shard in range(4)] == pytest.approx(
        [2500, 0, 7500, 10_000], rel=0.06
    )


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    rows = shards(spark, [1, 1, 1], [1, 1, 1, 1], [1, 0, 1], [1, 1, 2])
    assert {after_add for before, after_add, _, _ in rows if after_add != before} == {3}
    assert sum(row[0] != row[1] for row in rows) == pytest.approx(5000, rel=0.06)
    assert {before for before, _, after_drain, _ in rows if after_drain != before} == {
        1
    }
    assert {
        after_reweight
        for before, _, _, after_reweight in rows
        if after_reweight != before
    } == {2}


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)] * 9),
        *[(None, "x"), (7, "y")] * 30,
    ]

    def collect_assignments(num_partitions: int) -> list:
        docs = with_conflicting_columns(
            documents(spark, rows, num_partitions), "shard slot bucket bucket_start"
        )
        assigned_df = assign_shards(docs, [2, 1, 1], ties=["text"])
        assert "Python" not in get_physical_plan(assigned_df)
        return sorted(assigned_df.collect(), key=lambda row: (row.shard, row.slot))

    assignments = collect_assignments(1)
    assert len(assignments) == len(rows) and assignments[0].bucket == "clash"
    assert_slots_are_contiguous(assignments)
    assert assignments == collect_assignments(5)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(doc_id, "x") for doc_id in range(300)])
    write_shards(assign_shards(docs, [1, 1]), str(tmp_path / "shards"))
    files_by_shard = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in (0, 1)
    ]
    slots = [
        sum((pq.read_table(f)["slot"].to_pylist() for f in files), [])
        for files in files_by_shard
    ]
    assert slots == [list(range(len(slots[0]))), list(range(300 - len(slots[0])))]


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_of(col("id"), weights)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), [1, 1]).collect() == []


def test_manifest_covers_every_document_in_sample_data(spark):
    docs = collect_by_id(
        read_corpus_table(spark, get_sample_dir("sf0.01"), "documents")
    )
    rows = sharding(spark, get_sample_dir("sf0.01")).collect()
    texts = {doc_id: row.text.encode() for doc_id, row in docs.items()}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_slots_are_contiguous(rows)
