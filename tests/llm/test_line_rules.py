"""Tests for line cleaning rules, document filtering after cleaning, and text metrics."""

import random
from collections import Counter

from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    create_documents_df,
    collect_and_assert_preserved,
    create_edge_case_documents,
    random_sentence,
    split_words,
)
from tests.support.rows import collect_sorted_rows
from transitloom.llm.line_rules import TEXT_METRICS, LineRules, clean_lines
from transitloom.llm.queries import line_cleaning, read_table

# Synthetic lines, some deliberately low quality.
EXPECTED_RULE_BY_LINE = {
    "An ordinary sentence.": None,
    'She asked: "Why not?"': None,
    "A sentence. Then a number 555": None,
    "これは文です。": None,
    "If a > b and b > c, as we showed in the last chapter, then it follows.": None,
    " \t": None,
    "Our privacy policy was discussed at length. " * 5: None,
    "© 2024 Example. ALL RIGHTS RESERVED.": "boilerplate",
    "Home | About us | Contact.": "navigation",
    "News » World » Europe": "navigation",
    "Read more...": "navigation",
    "a heading without an end": "punctuation",
    "see www.example.org": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "free### money$$$ here.": "punctuation",
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def extract_metrics(row):
    return tuple(row[name] for name in (*TEXT_METRICS, "base_failed"))


def test_reports_expected_rule_violation_per_line(spark):
    lines_df = create_documents_df(spark, enumerate(EXPECTED_RULE_BY_LINE))
    assert (
        dict(lines_df.select("text", LineRules().broken_rule(col("text"))).collect())
        == EXPECTED_RULE_BY_LINE
    )


def test_rejects_document_when_more_than_half_is_removed(spark):
    valid_line = random_sentence(1, 20)
    rows = [
        (extra_chars, f"{valid_line}\n\n{'x' * (len(valid_line) + extra_chars)}")
        for extra_chars in (0, 1)
    ]
    cleaned_df = clean_lines(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept", "n_punctuation_lines", "clean_text"
    ) == [
        (0, True, 1, f"{valid_line}\n"),
        (1, False, 1, f"{valid_line}\n"),
    ]


def test_computes_metrics_for_repetitive_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b\t", "b\n", "#é\n", "\r\n", "🚏 | "]
    rows = [(size, "".join(rng.choices(parts, k=size % 60))) for size in range(400)]
    for row in clean_lines(create_documents_df(spark, rows)).collect():
        assert extract_metrics(row) == compute_expected_metrics(row.text)


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark).withColumn("n_words", lit("old"))
    for row in collect_and_assert_preserved(clean_lines(docs)):
        assert extract_metrics(row) == compute_expected_metrics(row.text)
        assert row.kept == (row.n_words >= 10)
    assert clean_lines(docs.limit(0)).collect() == []


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, sample, sample_docs
):
    result_df = line_cleaning(spark, sample)
    for row in result_df.collect():
        assert extract_metrics(row) == compute_expected_metrics(
            sample_docs[row.doc_id].text
        )
    labelled_df = result_df.where("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] > 0.99
    assert retention_by_label[0] < 0.05
