"""Tests for suffix array decontamination against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    LONG_ID,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_and_assert_preserved,
    lower_ascii,
    create_edge_case_documents,
    random_sentence,
)
from tests.support.rows import create_df, collect_sorted_rows
from transitloom.llm import batches
from transitloom.llm.decontamination import drop_contaminated, find_contamination
from transitloom.llm.queries import benchmark_overlap, read_table
from transitloom.llm.suffix_array import SEPARATOR, SuffixArray

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def build_sliding_window_matcher(items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))

    def find_matches(text):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(words), sorted(hit_positions), sorted(map(str, matched_ids))

    return find_matches


def extract_match_summary(row):
    return (
        row.n_words,
        row.hit_words,
        sorted({str(match.item_id) for match in row.matches}),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(SEPARATOR, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, SEPARATOR]
    sort_keys = [
        i - len(text) if symbol == SEPARATOR else symbol
        for i, symbol in enumerate(text)
    ]
    starts = [i for i, symbol in enumerate(text) if symbol != SEPARATOR]
    expected = sorted(starts, key=lambda i: sort_keys[i:])
    assert SuffixArray(np.array(text)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_dense_random_texts_match_brute_force_across_shards_and_blocks(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(batches, "PIECE_BYTES", 1000)
    rng = random.Random(1)

    def generate_text(length):
        return "".join(rng.choices(["a ", "A_", "b\n", "é, ", "B\x7f"], k=length))

    items = [(i, generate_text(4 + i)) for i in range(20)] + [
        (20, "a " * 30),
        (21, "?!"),
    ]
    rows = [(i, generate_text(i % 40)) for i in range(300)] + [(300, "a " * 100)]
    find_matches = build_sliding_window_matcher(items, window=6)
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    result_rows = find_contamination(
        create_documents_df(spark, rows), benchmark_df, 6, block_bytes
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert extract_match_summary(row) == find_matches(row.text)
        doc_words = tokenize_words(row.text)
        for item_id, length, doc_offset, item_offset in row.matches:
            item_words = tokenize_words(items[int(item_id)][1])
            assert (-length, doc_offset, item_offset) == min(
                (-len(commonprefix([doc_words[i:], item_words[j:]])), i, j)
                for i in range(len(doc_words))
                for j in range(len(item_words))
            )


def test_match_requires_ten_words_within_one_document(spark):
    words = random_sentence(1, 30).split()
    excerpts = [words[3:13], words[3:12], words[15:20], words[20:25]]
    docs = create_documents_df(spark, enumerate(map(" ".join, excerpts))).coalesce(1)
    benchmark_df = create_df(spark, [(1, " ".join(words))], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    docs = create_edge_case_documents(spark).withColumn("matches", lit("old"))
    long_doc_suffix = dict(EDGE_CASE_ROWS)[LONG_ID][-300:]
    items = [
        (1, None),
        (2, ""),
        (3, "ONE"),
        (3, "ONE"),
        (None, random_sentence(5, 12)),
        (4, long_doc_suffix),
    ]
    find_matches = build_sliding_window_matcher(items)
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    rows = collect_and_assert_preserved(find_contamination(docs, benchmark_df))
    assert [extract_match_summary(row) for row in rows] == [
        find_matches(row.text) for row in rows
    ]
    assert {row.doc_id for row in rows if row.contaminated} == {4, 5, None, LONG_ID}
    assert {
        row.matches
        for row in collect_and_assert_preserved(
            drop_contaminated(docs, benchmark_df.limit(0))
        )
    } == {"old"}
    assert find_contamination(docs.limit(0), benchmark_df).collect() == []


def test_sample_matches_sliding_window_reference(spark, sample, sample_docs):
    find_matches = build_sliding_window_matcher(
        read_table(spark, sample, "benchmark").collect()
    )
    rows = benchmark_overlap(spark, sample).collect()
    assert len(rows) == len(sample_docs)
    for row in rows:
        num_words, hit_positions, item_ids = find_matches(sample_docs[row.doc_id].text)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:6] == (
            num_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
