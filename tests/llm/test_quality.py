"""Tests for the additive quality model: shape functions, interactions and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    create_documents_df,
    collect_and_assert_preserved,
    create_edge_case_documents,
    random_sentence,
)
from tests.support.rows import create_df, collect_sorted_rows
from transitloom.llm.additive_model import fit_additive_model
from transitloom.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from transitloom.llm.queries import quality_scores, read_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def fit_and_evaluate(label_fn, **options):
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    labels = label_fn(*features.T).astype(int)
    model = fit_additive_model(features[:3000], labels[:3000], np.ones(3000), **options)
    return model, np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])


def test_learns_non_monotonic_shape_function():
    assert fit_and_evaluate(lambda x, *_: np.abs(x) < 0.4, pairs=0)[1] > 0.95


def test_selects_pairwise_term_required_for_interaction():
    def have_opposite_signs(_, x1, __, x3):
        return x1 * x3 < 0

    model, accuracy = fit_and_evaluate(have_opposite_signs, pairs=1)
    assert (1, 3) in model.tables
    assert accuracy > 0.95
    assert fit_and_evaluate(have_opposite_signs, pairs=0)[1] < 0.6


def test_features_are_computed_independently_per_text():
    texts = ["a b c d", "", "GO go!\nGO go!\nab ab", "a b c d a b c d"]
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(pa.array(texts)).T.tolist(),
            strict=True,
        )
    )
    assert features["words"] == [4, 0, 6, 8]
    assert features["upper_case"] == [0, 0, 4 / 19, 0]
    assert features["repeated_words"] == [0, 0, 3 / 6, 4 / 8]
    assert features["doubled_words"] == [0, 0, 1 / 6, 0]
    assert features["repeated_phrases"] == [0, 0, 0, 1 / 8]
    assert features["repeated_lines"] == [0, 0, 1 / 3, 0]
    for text, batched_features in zip(
        texts, extract_text_features(pa.array(texts)), strict=True
    ):
        assert extract_text_features(pa.array([text]))[0] == pytest.approx(
            batched_features
        )


def test_drops_low_quality_documents_despite_invalid_and_duplicate_labels(spark):
    # Every third text is deliberately corrupted.
    rows = [
        (n, random_sentence(n, 30).replace(" ", " " if n % 3 else "### "))
        for n in range(300)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] * 2 + [
        (1, None),
        (2, 7),
        (None, 0),
        (-1, 0),
    ]
    docs = create_documents_df(spark, rows)
    model = fit_quality_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), rows_per_label=40
    )
    assert collect_sorted_rows(drop_low_quality(docs, model)) == [
        row for row in rows if row[0] % 3
    ]


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark).withColumn("score", lit("old"))
    labels_df = create_df(
        spark, [(1, 0), (4, 0), (5, 1), (6, 1), (6, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs, labels_df)
    rows = collect_and_assert_preserved(score_quality(docs, model))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    score_by_text = {row.text or "": row.score for row in rows}
    assert all(row.score == score_by_text[row.text or ""] for row in rows)
    assert score_quality(docs.limit(0), model).collect() == []
    untrained_model = fit_quality_model(docs, labels_df.limit(0))
    assert set(collect_sorted_rows(score_quality(docs, untrained_model), "score")) == {
        (0.5,)
    }


def test_held_out_accuracy_on_sample(spark, sample):
    labels_df = read_table(spark, sample, "labels")
    rows = quality_scores(spark, sample).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )
