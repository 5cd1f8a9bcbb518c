"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    collect_and_assert_preserved,
    create_edge_case_documents,
)
from tests.support.rows import create_df, collect_sorted_rows
from transitloom.llm.language import fit_language_model, identify_languages
from transitloom.llm.queries import document_languages

# Synthetic languages; "aa" is written in two scripts.
ALPHABETS = [("aa", "aeioukl"), ("aa", "абвгдеж"), ("bb", "rstwxyz")]


def random_text(alphabet, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(60))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, random_text(alphabet, doc_id), language)
        for doc_id, (language, alphabet) in enumerate(ALPHABETS * 80)
    ]
    invalid_rows = [(-1, None, "cc"), (-2, "123", "cc"), (-3, "unlabelled", None)]
    return create_df(
        spark, rows + invalid_rows, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, clustered_rows=50)


def test_fits_centroids_per_script_and_rejects_unknown_language(spark, model):
    texts = [random_text(alphabet, 999).upper() for _, alphabet in ALPHABETS]
    texts.append(random_text("αβγδεζrs", 999))
    rows = sorted(
        identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    assert [row.nearest_lang for row in rows] == ["aa", "aa", "bb", "bb"]
    assert [row.lang_pred for row in rows] == ["aa", "aa", "bb", "und"]
    assert min(row.score for row in rows[:3]) > 0.8
    assert set(model.languages) == {"aa", "bb"}
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_idf_is_independent_of_clustering_sample_size(labelled, model):
    assert np.array_equal(fit_language_model(labelled, clustered_rows=2).idf, model.idf)


def test_long_text_is_not_truncated(spark, model):
    text = "1 " * 500_000 + random_text("rstwxyz", 1)
    assert (
        identify_languages(create_documents_df(spark, [(1, text)]), model)
        .first()
        .nearest_lang
        == "bb"
    )


def test_handles_edge_case_rows(spark, model):
    docs = create_edge_case_documents(spark)
    for row in collect_and_assert_preserved(identify_languages(docs, model)):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.nearest_lang != "und") == has_letter
        assert 0 <= row.score <= has_letter
    assert identify_languages(docs.limit(0), model).collect() == []


def test_predicts_undetermined_without_labels(spark):
    docs = create_edge_case_documents(spark)
    result_df = identify_languages(docs, fit_language_model(docs))
    assert set(collect_sorted_rows(result_df, "lang_pred", "score")) == {("und", 0.0)}


def test_held_out_accuracy_on_sample(spark, sample, sample_docs):
    rows = document_languages(spark, sample).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id in sorted(sample_docs)
    ]
    is_correct = [
        row.lang_pred == sample_docs[row.doc_id].lang for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.03
