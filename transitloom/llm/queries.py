"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns per-document results.

``data_dir`` contains ``documents.parquet``, and for some jobs ``labels.parquet`` or
``benchmark.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    crc32,
    lit,
    map_keys,
    map_values,
    sha2,
    size,
    sort_array,
    to_json,
)

from transitloom.llm.columns import text_or_empty
from transitloom.llm.decontamination import find_contamination
from transitloom.llm.domains import fit_domain_model
from transitloom.llm.language import fit_language_model, identify_languages
from transitloom.llm.line_dedup import remove_repeated_lines
from transitloom.llm.line_rules import RULES, TEXT_METRICS, clean_lines
from transitloom.llm.minhash import TensoredMinHash
from transitloom.llm.mixing import mixing_rates
from transitloom.llm.near_dedup import near_duplicate_groups
from transitloom.llm.quality import fit_quality_model, score_quality
from transitloom.llm.sharding import pack_shards, stored_size
from transitloom.sources.storage import join_path

NUM_SHARDS = 40
DOMAIN_LABEL = "lang"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and text checksum.

    ``law`` names the balancing strategy: equal bytes per shard. Packing does not guarantee stable
    assignments when a shard is added, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"size": stored_size(), "text_crc32": crc32(text_or_empty())}
    )
    return pack_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines that share 80% of their words with an earlier line."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed", to_json("removed").alias("removed")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    method = TensoredMinHash(shingle_words=3, percent=85)
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), method)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, line removal statistics and ``kept`` flag."""
    rule_count_columns = [f"n_{rule}_lines" for rule in RULES]
    cleaned = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        "kept",
        *rule_count_columns,
        "lost_share",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``.

    A text too far from its nearest language keeps that prediction but is flagged as ``rejected``.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap (spans of ten or more words) and matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that upweight low-resource languages.

    ``domain`` is the text's most likely language, and ``membership`` is its posterior probability.
    """
    docs = read_table(spark, data_dir, "documents")
    rates = mixing_rates(docs, fit_domain_model(docs, DOMAIN_LABEL))
    domain_probs = arrays_zip(
        map_values("posterior").alias("share"), map_keys("posterior").alias("domain")
    )
    top_domain = array_max(domain_probs)
    return rates.select(
        "doc_id",
        "n_tokens",
        top_domain["domain"].alias("domain"),
        top_domain["share"].alias("membership"),
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
