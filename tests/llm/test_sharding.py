from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, collect_columns
from tollcast.llm.sharding import assign_shards, write_shards


def assert_balanced(docs, num_shards, **options):
    rows = collect_columns(
        assign_shards(docs, num_shards, **options),
        "doc_id",
        "text",
        "size",
        "shard",
        "slot",
    )
    assert Counter(row[:2] for row in rows) == Counter(
        collect_columns(docs, "doc_id", "text")
    )
    assert all(size == len((text or "").encode()) + 1 for _, text, size, _, _ in rows)
    mean_shard_size = sum(row[2] for row in rows) / num_shards
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row[3] == shard]
        assert sorted(row[4] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[2] for row in shard_rows) - mean_shard_size) <= max(
            0.02 * mean_shard_size, *(row[2] for row in rows)
        )
    assert {row[3] for row in rows} <= set(range(num_shards))
    return rows


def test_shard_assignment_is_independent_of_partitioning(sample_docs):
    assert sorted(assert_balanced(sample_docs, 8)) == sorted(
        assert_balanced(sample_docs.repartition(7), 8)
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_shards_are_balanced_on_edge_cases(odd_docs, shards):
    assert_balanced(odd_docs, shards)


def test_small_groups_are_colocated_and_hot_group_is_split(documents):
    hot_text = generate_text("hot", 12)
    shards_by_text = defaultdict(set)
    for _, text, _, shard, _ in assert_balanced(
        documents([generate_text(n // 3, 12) for n in range(6000)] + [hot_text] * 3000),
        8,
    ):
        shards_by_text[text].add(shard)
    assert len(shards_by_text.pop(hot_text)) >= 3
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_shards_are_balanced_with_heavily_duplicated_row(documents):
    assert_balanced(
        documents(
            [(n, generate_text(n, 12)) for n in range(2000)]
            + [(None, "the same row")] * 6000
        ),
        8,
    )


def test_supports_custom_grouping_key(sample_docs):
    rows = assert_balanced(
        sample_docs.withColumn("text", F.lit("x")),
        2,
        group=F.floor(F.col("doc_id") / 4),
    )
    assert (
        len({(doc_id // 4, shard) for doc_id, _, _, shard, _ in rows}) == len(rows) // 4
    )


def test_shard_files_are_written_in_slot_order(sample_docs, tmp_path):
    written_df = write_shards(
        assign_shards(sample_docs, 3, part_bytes=200_000), f"{tmp_path}/shards"
    )
    assert written_df.count() == sample_docs.count()
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))
