"""Tests that shards balance bytes, tokens and rows, keep groups together and use contiguous slots."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    create_documents_df,
    collect_and_assert_preserved,
    create_edge_case_documents,
    random_sentence,
    split_words,
)
from tests.support.rows import collect_sorted_rows
from transitloom.llm.queries import NUM_SHARDS, balanced_shards
from transitloom.llm.sharding import choose_shards, pack_shards, write_shards


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return list(shards.values())


def load_imbalance(shards, load_fn):
    totals = [sum(map(load_fn, shard_rows)) for shard_rows in shards]
    return max(totals) / min(totals) - 1


def size(row):
    return len(row.text.encode()) + 16


def test_choose_shards_maximizes_dot_product_with_remaining_capacity():
    remaining_capacity = np.array([[0.5, 0.9, 0.1], [0.5, 0.1, 0.9], [0.05, 1.0, 1.0]])
    loads = np.array([[0.1, 0.0, 0.3], [0.1, 0.3, 0.0]])
    assert choose_shards(loads, remaining_capacity).tolist() == [1, 0]


def test_balances_bytes_tokens_and_rows_for_large_input(spark):
    rng = random.Random(1)
    texts = [
        f"{i % 5000} " + ("x" * (2 + i % 2 * 30) + " ") * (1 + i % 5000 % 97)
        for i in rng.sample(range(6000), 6000)
    ]
    rows = pack_shards(create_documents_df(spark, enumerate(texts)), 5).collect()
    shards = group_by_shard(rows)
    assert len(shards) == 5
    assert load_imbalance(shards, size) < 0.005
    assert load_imbalance(shards, lambda row: len(split_words(row.text))) < 0.02
    assert load_imbalance(shards, lambda row: 1) < 0.02
    assert len({(row.text, row.shard) for row in rows}) == len(set(texts))


def test_splits_oversized_group_across_shards(spark):
    texts = [random_sentence(i if i % 3 else 0, 20) for i in range(1500)]
    rows = pack_shards(create_documents_df(spark, enumerate(texts)), 8).collect()
    assert load_imbalance(group_by_shard(rows), size) < 0.02


def test_result_is_independent_of_input_partitioning(spark):
    docs = create_documents_df(
        spark,
        ((doc_id, random_sentence(doc_id, 1 + doc_id % 9)) for doc_id in range(3000)),
    )
    original, repartitioned = (
        collect_sorted_rows(pack_shards(df, 3)) for df in (docs, docs.repartition(7))
    )
    assert original == repartitioned


def test_packs_and_writes_shards_with_custom_group_and_token_columns(spark, tmp_path):
    docs = create_documents_df(spark, ((doc_id, "x") for doc_id in range(120)))
    packed = pack_shards(docs, 4, group=col("doc_id") % 12, tokens=col("doc_id"))
    assert len({(row.doc_id % 12, row.shard) for row in packed.collect()}) == 12
    write_shards(packed, f"{tmp_path}/out")
    files = sorted((tmp_path / "out" / "shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(30))


def test_assigns_slots_to_edge_case_rows(spark):
    docs = create_edge_case_documents(spark).withColumn("shard", lit("old"))
    group_by_shard(collect_and_assert_preserved(pack_shards(docs, 3)))
    assert pack_shards(docs.limit(0), 3).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        pack_shards(docs, 0)


def test_sample_shards_are_balanced(spark, sample, sample_docs):
    rows = balanced_shards(spark, sample).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc.doc_id, size(doc), zlib.crc32(doc.text.encode()))
        for doc in sample_docs.values()
    )
    assert {row.shard for row in rows} == set(range(NUM_SHARDS))
    assert load_imbalance(group_by_shard(rows), lambda row: row["size"]) < 0.01
