"""A naive Bayes classifier that estimates domain probabilities for each document.

Fitting and scoring use only DataFrame functions. Words are hashed into a fixed number of buckets,
which bounds the size of the weight table regardless of vocabulary size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    posexplode_outer,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from transitloom.llm.columns import let, text_or_empty, split_on_whitespace
from transitloom.llm.documents import (
    DOCUMENT_KEY,
    select_with_document_key,
    label_counts,
    training_sample,
)
from transitloom.sources.scratch import materialize

_NUM_BUCKETS = 1 << 15
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """A fitted model. ``weights`` holds one log-likelihood per domain for each word ``bucket``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


def fit_domain_model(
    labelled: DataFrame, label_col: str, rows_per_domain: int = 2000
) -> DomainModel:
    """Fit a classifier on rows with a ``doc_id``, a ``text`` and a domain in ``label_col``.

    The priors come from all rows, and the word weights from at most ``rows_per_domain`` rows per
    domain. Rows with a null label are ignored; if no rows remain, the model has no domains.
    """
    labels = labelled.select("doc_id", col(label_col).cast("string").alias("label"))
    doc_counts = label_counts(labels, "label")
    per_domain = array(*(count_if(col("label") == domain) for domain in doc_counts))
    bucket_counts = materialize(
        training_sample(labelled, labels, doc_counts, rows_per_domain)
        .select("label", explode(split_on_whitespace(col("text"))).alias("word"))
        .groupBy(_word_bucket().alias("bucket"))
        .agg(per_domain.cast("array<bigint>").alias("counts"))
    )
    count_columns = [col("counts")[i] for i in range(len(doc_counts))]
    totals = bucket_counts.agg(F.count("*"), *map(F.sum, count_columns)).first()[1:]
    weights = (
        log((count + _SMOOTHING) / ((total or 0) + _SMOOTHING * _NUM_BUCKETS))
        for count, total in zip(count_columns, totals, strict=True)
    )
    log_priors = tuple(
        math.log(count / sum(doc_counts.values())) for count in doc_counts.values()
    )
    table = bucket_counts.select(
        "bucket", array(*weights).cast("array<double>").alias("weights")
    )
    return DomainModel(tuple(doc_counts), log_priors, table)


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``rows`` (row count), ``n_tokens`` (word count) and ``posterior`` per document key.

    The posterior is an array in the order of the model's domains. Naive Bayes assumes that words
    are independent, which makes it overconfident, so the log-likelihood is divided by the square
    root of the word count. A text with no known words gets the priors.
    """
    words = posexplode_outer(split_on_whitespace(text_or_empty())).alias(
        "position", "word"
    )
    weights = (col("weights")[i] for i in range(len(model.domains)))
    log_likelihoods = array(*(coalesce(F.sum(weight), lit(0.0)) for weight in weights))
    totals = (
        select_with_document_key(docs, "text")
        .select(*DOCUMENT_KEY, words)
        .withColumn("bucket", when(col("word").isNotNull(), _word_bucket()))
        .join(broadcast(model.weights), "bucket", "left")
        .groupBy(DOCUMENT_KEY)
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("rows"),
            coalesce(F.max("position") + 1, lit(0)).cast("long").alias("n_tokens"),
            log_likelihoods.cast("array<double>").alias("evidence"),
        )
    )
    temperature = col("rows") * sqrt(greatest("n_tokens", lit(1)))
    log_priors = lit(list(model.log_priors)).cast("array<double>")
    logits = zip_with(
        log_priors, "evidence", lambda prior, loglik: prior + loglik / temperature
    )
    return totals.select(
        *DOCUMENT_KEY, "rows", "n_tokens", let(logits, _softmax).alias("posterior")
    )


def _word_bucket() -> Column:
    return pmod(xxhash64("word"), lit(_NUM_BUCKETS))


def _softmax(logits: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    exps = let(
        array_max(logits), lambda x_max: transform(logits, lambda x: exp(x - x_max))
    )
    return let(exps, normalize)
