"""Tests that fitted sampling rates meet each domain's token target in expectation."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    collect_and_assert_preserved,
    create_edge_case_documents,
    split_words,
)
from tests.support.rows import create_df, collect_sorted_rows
from transitloom.llm.documents import label_counts, training_sample
from transitloom.llm.domains import fit_domain_model
from transitloom.llm.mixing import Mixture, resample_documents, mixing_rates
from transitloom.llm.queries import domain_mixture

DOMAINS = ("code", "law", "web")


@pytest.fixture(scope="module")
def docs(spark):
    """Create a synthetic corpus skewed towards web. Unlabelled texts are half web, half law."""
    rng = random.Random(1)

    def generate_text(*domains):
        length = rng.randrange(5, 30)
        return " ".join(f"{name}{rng.randrange(20)}" for name in domains * length)

    labels = ["web"] * 1200 + ["code"] * 300 + ["law"] * 200
    rows = [(generate_text(label), label) for label in labels]
    rows += [(generate_text("web", "law"), None) for _ in range(300)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_df(
        spark, rows_with_ids, "doc_id bigint, text string, domain string"
    ).coalesce(3)


@pytest.fixture(scope="module")
def model(docs):
    return fit_domain_model(docs, "domain", rows_per_domain=150)


def domain_token_contributions(rows):
    return np.array(
        [[row.n_tokens * row.posterior[name] for name in DOMAINS] for row in rows]
    )


def test_expected_and_sampled_token_counts_meet_targets(docs, model):
    mixture = Mixture({"code": 3, "law": 3, "web": 4, "absent": 5}, total_tokens=30_000)
    rows = mixing_rates(docs, model, mixture).collect()
    rates, copies = np.array([(row.rate, row.copies) for row in rows]).T
    assert rates @ domain_token_contributions(rows) == pytest.approx(
        [9000, 9000, 12_000], rel=2e-3
    )
    assert copies @ domain_token_contributions(rows) == pytest.approx(
        [9000, 9000, 12_000], rel=0.08
    )
    assert np.all(np.abs(copies - rates) < 1)
    assert all(row.posterior[row.domain] > 0.99 for row in rows if row.domain)
    assert (
        0.05
        < np.median([row.posterior["law"] for row in rows if not row.domain])
        < 0.95
    )

    resampled_df = resample_documents(docs.repartition(5), model, mixture)
    assert resampled_df.columns == docs.columns
    expected = sorted((row.doc_id, row.copies) for row in rows if row.copies)
    assert collect_sorted_rows(resampled_df.groupBy("doc_id").count()) == expected


def test_rates_converge_to_constrained_optimum_for_infeasible_targets(docs, model):
    mixture = Mixture({"law": 1}, total_tokens=9000, max_rate=2.0)
    rows = mixing_rates(docs, model, mixture).collect()
    rates = np.array([row.rate for row in rows])
    tokens = domain_token_contributions(rows)
    residuals = ([0, 9000, 0] - rates @ tokens) / tokens.sum(axis=0)
    descent_step = tokens @ residuals / tokens.sum(axis=1)
    assert (rates.min(), rates.max()) == (0, 2)
    assert np.abs(np.clip(rates + descent_step, 0, 2) - rates).max() < 0.02


def test_handles_edge_case_rows(spark, model):
    docs = create_edge_case_documents(spark).withColumn("rate", lit("old"))
    rows = collect_and_assert_preserved(mixing_rates(docs, model))
    for row in rows:
        assert row.n_tokens == len(split_words(row.text))
        assert sum(row.posterior.values()) == pytest.approx(1)
        assert row.n_tokens or row.posterior["web"] == pytest.approx(1200 / 1700)
    duplicate_row_posterior, _, unique_row_posterior = (
        row.posterior for row in rows if row.doc_id in (5, None) and row.text
    )
    assert duplicate_row_posterior == pytest.approx(unique_row_posterior)
    assert resample_documents(docs.limit(0), model).collect() == []


def test_samples_every_row_once_without_labels(spark):
    docs = create_edge_case_documents(spark)
    collect_and_assert_preserved(
        resample_documents(docs, fit_domain_model(docs, "lang"))
    )


def test_training_sample_is_capped_per_label(docs):
    labels_df = docs.select("doc_id", col("domain").alias("label"))
    sample_df = training_sample(
        docs.union(docs), labels_df, label_counts(labels_df, "label"), 250
    )
    assert label_counts(sample_df, "label") == {"code": 250, "law": 200, "web": 250}
    with pytest.raises(ValueError, match="different labels"):
        label_counts(docs, "doc_id")


def test_sample_domain_distribution_is_smoothed(spark, sample, sample_docs):
    result_pdf = domain_mixture(spark, sample).toPandas()
    assert (
        np.mean(
            result_pdf.domain
            == [sample_docs[doc_id].lang for doc_id in result_pdf.doc_id]
        )
        > 0.98
    )
    target_weights = result_pdf.n_tokens.groupby(result_pdf.domain).sum() ** 0.7
    weighted_tokens = (
        (result_pdf.n_tokens * result_pdf.rate).groupby(result_pdf.domain).sum()
    )
    assert np.allclose(
        weighted_tokens / weighted_tokens.sum(),
        target_weights / target_weights.sum(),
        atol=0.005,
    )
