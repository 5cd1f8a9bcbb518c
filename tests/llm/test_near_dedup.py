"""Tests that tensored MinHash finds the same connected components as an all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    LONG_ID,
    create_documents_df,
    replace_random_words,
    collect_and_assert_preserved,
    lower_ascii,
    create_edge_case_documents,
    random_sentence,
    split_words,
)
from tests.support import brute_force
from tests.support.rows import assert_same_rows, collect_sorted_rows
from transitloom.llm import near_dedup
from transitloom.llm.minhash import TensoredMinHash, table_keys
from transitloom.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from transitloom.llm.queries import near_duplicates

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_groups(rows, shingle_length, percent):
    def build_shingles(text):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_length + 1, bool(words)))
        return {" ".join(words[start : start + shingle_length]) for start in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    shingles_by_id = {doc_id: build_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles_by_id, 2)
        if is_similar(shingles_by_id[a], shingles_by_id[b])
    ]
    component_ids = {
        node: min(component)
        for node, component in brute_force.find_connected_components(
            shingles_by_id, edges
        ).items()
    }
    return [
        (
            node,
            len(shingles_by_id[node]),
            component_ids[node],
            node == component_ids[node],
        )
        for node in shingles_by_id
    ]


@pytest.mark.parametrize(("length", "percent"), [(3, 85), (5, 80)])
def test_variants_chains_and_quotations_near_threshold_match_brute_force(
    spark, length, percent
):
    base_text = random_sentence(1, 150)
    shared_passage = random_sentence(2, 100)
    texts = [replace_random_words(base_text, seed, seed % 7) for seed in range(150)]
    texts += [
        f"{shared_passage} {random_sentence(seed, 2 + seed % 40)}"
        for seed in range(100, 220)
    ]
    chain_words = random_sentence(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += ["A b", "a  B", "a", "a b c", "É", "é"]
    rows = list(enumerate(reversed(texts)))
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), TensoredMinHash(length, percent)
    )
    assert_same_rows(
        collect_sorted_rows(groups_df, *RESULT_COLUMNS),
        brute_force_groups(rows, length, percent),
    )


def test_similarity_threshold_is_inclusive(spark):
    def generate_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    rows = enumerate(
        [
            generate_text("a", 100),
            generate_text("a", 85),
            generate_text("b", 100),
            generate_text("b", 84),
        ]
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), TensoredMinHash(3, 85)
    )
    assert collect_sorted_rows(groups_df, "component_id") == [(0,), (0,), (2,), (3,)]


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    original_verify = near_dedup._verified
    pair_counts = []

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return pair_counts


def test_large_groups_require_few_comparisons(spark, comparisons):
    texts = [random_sentence(0, 50)] * 600 + [
        replace_random_words(random_sentence(1, 200), seed, 1) for seed in range(600)
    ]
    texts += [
        f"{random_sentence(2, 100)} {random_sentence(seed, 30)}"
        for seed in range(10, 610)
    ]
    assert (
        drop_near_duplicates(create_documents_df(spark, enumerate(texts))).count()
        == 602
    )
    assert sum(comparisons) < 5 * len(texts)


def test_variants_with_overlapping_edits_require_few_comparisons(spark, comparisons):
    def generate_variant(seed):
        words = replace_random_words(random_sentence(1, 150), seed, seed % 12).split()
        return " ".join("the" if word.startswith("e") else word for word in words)

    rows = [(seed, generate_variant(seed)) for seed in range(900)]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), TensoredMinHash(3, 85)
    )
    assert_same_rows(
        collect_sorted_rows(groups_df, *RESULT_COLUMNS), brute_force_groups(rows, 3, 85)
    )
    assert sum(comparisons) < 40 * len(rows)


def test_generates_one_table_key_per_pair_of_collections(spark):
    minhash = TensoredMinHash()
    sketches_df = create_documents_df(spark, [(1, random_sentence(1, 20))]).select(
        minhash.sketch().alias("sketch")
    )
    [(keys,)] = sketches_df.select(table_keys(col("sketch.half_keys"))).collect()
    assert (minhash.collections, len(set(keys))) == (24, 24 * 23 // 2)


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark).withColumn("kept", lit("old"))
    result_rows = [
        tuple(row[name] for name in RESULT_COLUMNS)
        for row in collect_and_assert_preserved(near_duplicate_groups(docs))
    ]
    singletons = [(1, 0), (2, 0), (3, 0), (4, 1), (6, 36), (6, 36), (-8, 2), (None, 0)]
    singletons.append((LONG_ID, 59_996))
    duplicates = [(5, 36, 5, True), (5, 36, 5, False), (None, 36, 5, False)]
    assert_same_rows(
        result_rows,
        [(doc_id, num_shingles, doc_id, True) for doc_id, num_shingles in singletons]
        + duplicates,
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_sample_matches_brute_force(spark, sample, sample_docs):
    rows = [(doc.doc_id, doc.text) for doc in sample_docs.values()]
    assert_same_rows(
        collect_sorted_rows(near_duplicates(spark, sample)),
        brute_force_groups(rows, 3, 85),
    )
