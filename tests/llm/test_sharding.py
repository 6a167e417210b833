"""Tests for sharding with weighted rendezvous hashing."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import queries
from tapewatch.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tapewatch.sources.storage import session_settings
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, create_df, make_edge_case_documents


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_document_shards(spark, corpus):
    rows = queries.document_shards(spark, corpus.path).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in corpus.documents]
    expected = (
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(
        row.shard in range(16) and row.grown_shard in (row.shard, 16) for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)


def test_shards_and_slots_match_reference(spark, corpus):
    def sort_key(row):
        content = (row[1] or "").encode()
        return brute_force.shard_sort_key(row[0]), len(content), zlib.crc32(content)

    expected, shard_sizes = [], Counter()
    for row in sorted(corpus.documents, key=sort_key):
        shard, grown_shard = (
            brute_force.rendezvous_shard(row[0], [1] * n_shards)
            for n_shards in (16, 17)
        )
        expected.append(
            (row[0], sort_key(row)[2], shard, shard_sizes[shard], grown_shard)
        )
        shard_sizes[shard] += 1
    actual_df = queries.document_shards(spark, corpus.path).select(
        "doc_id", "text_crc32", "shard", "slot", "grown_shard"
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_distribution_follows_weights_and_resharding_moves_minimal_keys(spark):
    weight_configs = ([1, 2, 5], [1, 2, 5, 2], [1, 0, 5])
    assignments = (
        spark.range(40_000)
        .select(*(rendezvous_shard(F.col("id"), weights) for weights in weight_configs))
        .collect()
    )
    for weights, shards in zip(weight_configs, zip(*assignments)):
        fractions = [shards.count(shard) / len(shards) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
        assert list(shards[:500]) == [
            brute_force.rendezvous_shard(key, weights) for key in range(500)
        ]
    assert all(
        after_add in (shard, 3) and (after_remove == shard or shard == 1)
        for shard, after_add, after_remove in assignments
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), weights)


def test_slots_are_independent_of_partitioning_with_hot_key(spark):
    def collect_assignments(n_partitions):
        keys_df = spark.range(3000, numPartitions=n_partitions).select(
            F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
        )
        conf = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.adaptive.enabled": "false",
        }
        with session_settings(spark, conf):
            return assign_shards(keys_df, "key", [1] * 4).collect()

    rows = collect_assignments(23)
    assert_contiguous_slots(rows)
    assert to_multiset(rows) == to_multiset(collect_assignments(1))


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = create_df(spark, make_edge_case_documents())
    write_shards(docs_df, "doc_id", [1, 1, 1], str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    expected_df = assign_shards(docs_df, "doc_id", [1, 1, 1]).select(
        "doc_id", "text", "shard"
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == to_multiset(expected_df.collect())


@pytest.mark.parametrize(
    "rows", [[], [(1, "long " * 2_000_000, "stale")]], ids=["empty", "very long"]
)
def test_write_shards_overwrites_existing_shard_column(spark, tmp_path, rows):
    path = str(tmp_path / "shards")
    write_shards(
        create_df(spark, rows, "doc_id bigint, text string, shard string"),
        "doc_id",
        [0, 1],
        path,
    )
    written_df = spark.read.schema("doc_id bigint, text string, shard int").parquet(
        path
    )
    assert to_multiset(written_df.collect()) == to_multiset(
        (doc_id, text, 1) for doc_id, text, _ in rows
    )
