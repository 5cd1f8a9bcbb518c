"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` is expected to contribute
``r * t * p[d]`` tokens to domain ``d``. Projected gradient descent fits the rates to minimize the
squared errors between these totals and their targets, each divided by the domain's available
tokens. Measured per token, the objective's curvature is at most 1, so a step size of 1 always
converges.

Rates are never collected to the driver. Each step is a single aggregation that returns one value
per domain. Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    zip_with,
)

from transitloom.llm.columns import deterministic_uniform
from transitloom.llm.documents import DOCUMENT_KEY, Annotated
from transitloom.llm.domains import DomainModel, domain_posteriors
from transitloom.sources.scratch import materialize, materialize_job

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Mixture:
    """Target domain mixture and solver settings.

    ``weights`` are relative token shares by domain; omitted domains get 0. If unset, each domain's
    weight is its available token count to the power ``flattening``, which upweights small domains.
    Sampling rates are capped at ``max_rate``. ``total_tokens`` defaults to the corpus size, or less
    if the scarcest domain cannot fill its share at that rate. Fitting stops when no domain's total
    changes by more than ``tolerance`` times the overall target, or after ``max_steps``.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.7
    total_tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_rate <= 0 or any(
            weight < 0 for weight in (self.weights or {}).values()
        ):
            raise ValueError(
                "The rate limit must be positive, and weights cannot be negative."
            )

    def targets(self, available_tokens: Mapping[str, float]) -> list[float]:
        """Return each domain's target token count. Empty domains get a weight and target of 0."""
        weights = {
            domain: (
                tokens**self.flattening
                if self.weights is None
                else self.weights.get(domain, 0)
            )
            for domain, tokens in available_tokens.items()
            if tokens > 0
        }
        shares = {
            domain: w / sum(weights.values()) for domain, w in weights.items() if w > 0
        }
        limits = (
            self.max_rate * available_tokens[domain] / share
            for domain, share in shares.items()
        )
        total = self.total_tokens
        if total is None:
            total = min([sum(available_tokens.values()), *limits])
        return [total * shares.get(domain, 0.0) for domain in available_tokens]


def mixing_rates(
    docs: DataFrame, model: DomainModel, mixture: Mixture | None = None
) -> DataFrame:
    """Add ``n_tokens``, ``posterior`` (a map by domain), the sampling ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a document hash, so it equals the rate in
    expectation. Infeasible targets produce the closest feasible mixture. Null or blank text has no
    tokens and uses the priors as its posterior. Duplicate rows each count towards the totals and
    get identical results, even without an id. Texts are classified without truncation. If the model
    has no domains or the corpus has no tokens, every rate is ``min(1, max_rate)``. Empty input
    produces empty output.
    """
    annotated = _annotate(docs, model, mixture or Mixture())
    domains = lit(list(model.domains)).cast("array<string>")
    posterior = map_from_arrays(domains, annotated["posterior"])
    return annotated.with_columns("n_tokens", "rate", "copies", posterior=posterior)


def resample_documents(
    docs: DataFrame, model: DomainModel, mixture: Mixture | None = None
) -> DataFrame:
    """Repeat each row ``copies`` times (see ``mixing_rates``), preserving the input schema."""
    annotated = _annotate(docs, model, mixture or Mixture())
    return annotated.repeated(annotated["copies"])


def _annotate(docs: DataFrame, model: DomainModel, mixture: Mixture) -> Annotated:
    def fit() -> DataFrame:
        rates = _fit_rates(
            materialize(domain_posteriors(docs, model)), model.domains, mixture
        )
        copies = floor(
            col("rate") + deterministic_uniform(f"mixing {mixture.seed}", *DOCUMENT_KEY)
        )
        return rates.withColumn("copies", copies.cast("int")).drop("rows")

    return Annotated.by_table(docs, materialize_job(docs.sparkSession, fit))


def _fit_rates(
    posteriors: DataFrame, domains: Sequence[str], mixture: Mixture
) -> DataFrame:
    def clip_rate(rate: Column) -> Column:
        return least(greatest(rate, lit(0.0)), lit(float(mixture.max_rate)))

    available_tokens = _expected_tokens(
        posteriors.withColumn("rate", lit(1.0)), len(domains)
    )
    if not any(available_tokens):
        return posteriors.withColumn("rate", clip_rate(lit(1.0)))

    targets = mixture.targets(dict(zip(domains, available_tokens, strict=True)))
    initial_rate = round(min(sum(targets) / sum(available_tokens), mixture.max_rate), 9)
    rates = posteriors.withColumn("rate", lit(float(initial_rate)))
    expected = [initial_rate * tokens for tokens in available_tokens]
    for step in range(1, mixture.max_steps + 1):
        # Round so that floating-point summation order does not affect the result.
        residuals = [
            round((target - tokens) / available, 9) if available else 0.0
            for target, tokens, available in zip(
                targets, expected, available_tokens, strict=True
            )
        ]
        deltas = zip_with(
            "posterior", lit(residuals), lambda prob, residual: prob * residual
        )
        updated_rate = aggregate(deltas, col("rate"), lambda acc, delta: acc + delta)
        rates = rates.withColumn("rate", clip_rate(updated_rate))
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)

        previous, expected = expected, _expected_tokens(rates, len(domains))
        max_change = max(
            abs(new - old) for new, old in zip(expected, previous, strict=True)
        )
        if max_change <= mixture.tolerance * sum(targets):
            break
    return rates


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    sampled_tokens = col("rate") * col("rows") * col("n_tokens")
    totals = (F.sum(sampled_tokens * col("posterior")[i]) for i in range(n_domains))
    return [total or 0.0 for total in rates.agg(count("*"), *totals).first()[1:]]
