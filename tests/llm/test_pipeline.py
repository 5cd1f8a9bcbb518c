"""Tests that each pipeline stage removes only the injected document that targets it."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_edge_case_documents,
)
from transitloom.llm.queries import NUM_SHARDS, read_table
from transitloom.sources.scratch import materialize


def collect_doc_ids(docs):
    return [row.doc_id for row in docs.select("doc_id").collect()]


def test_each_stage_removes_its_injected_document(spark, sample, sample_docs):
    high_quality_ids = sorted(
        collect_doc_ids(read_table(spark, sample, "labels").where("quality = 1"))
    )
    first_text, second_text = [
        sample_docs[doc_id].text
        for doc_id in high_quality_ids
        if sample_docs[doc_id].n_chars > 3000
    ][:2]
    # Synthetic variants: reversing word order preserves quality without creating near-duplicates.
    clean_text, other_text = (
        " ".join(reversed(text.split(" "))) for text in (first_text, second_text)
    )
    benchmark_text = read_table(spark, sample, "benchmark").first().text
    injected_docs = {
        5001: clean_text,
        5002: clean_text.replace(" ", "### "),
        5003: replace_random_words(clean_text, 1, 2),
        5004: f"{other_text} {benchmark_text}",
    }
    docs = read_table(spark, sample, "documents")
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_docs.items()
    ]
    docs, columns = docs.union(spark.createDataFrame(rows, docs.schema)), docs.columns

    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        ids_per_stage.append(collect_doc_ids(docs))
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        ids_per_stage
    )
    assert injected_docs.keys() & filtered_ids == {5001, 5003, 5004}
    assert len(set(high_quality_ids) - set(filtered_ids)) <= 1
    assert injected_docs.keys() & deduplicated_ids == {5001, 5004}
    assert injected_docs.keys() & decontaminated_ids == {5001}
    assert set(mixed_ids) < set(decontaminated_ids)
    assert len(set(mixed_ids)) == len(mixed_ids) > len(decontaminated_ids) / 2
    assert sorted(sharded_ids) == sorted(mixed_ids)
    assert docs.select("shard").distinct().count() == NUM_SHARDS


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, is_empty):
    tables = {
        "documents": create_edge_case_documents(spark).where(lit(not is_empty)),
        "labels": spark.createDataFrame([(5, 1)], "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame([(1, "one")], "item_id bigint, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [] if is_empty else ["-8", "1", "1000", "2", "3", "5", "6", "6", "None"]
    assert sorted(str(row.doc_id) for row in rows) == expected
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
