"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession

from transitloom.llm.decontamination import drop_contaminated
from transitloom.llm.domains import fit_domain_model
from transitloom.llm.mixing import Mixture, resample_documents
from transitloom.llm.near_dedup import drop_near_duplicates
from transitloom.llm.quality import drop_low_quality, fit_quality_model
from transitloom.llm.queries import DOMAIN_LABEL, NUM_SHARDS, read_table
from transitloom.llm.sharding import pack_shards
from transitloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, fit_quality_model(*training_tables))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by downsampling large domains without replacement."""
    return resample_documents(
        docs, fit_domain_model(docs, DOMAIN_LABEL), Mixture(max_rate=1.0)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each document."""
    return pack_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each to storage.

    Null text is treated as empty and at most one copy of a duplicate row is kept. Extra columns
    are preserved; only ``shard`` and ``slot`` are overwritten. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
