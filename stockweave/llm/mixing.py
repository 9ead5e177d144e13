"""Resample a corpus so that its token distribution matches target domain weights.

Documents need no domain label and may partly belong to several domains. A naive Bayes classifier,
trained on a labelled table, computes each document's posterior over the domains. Projected gradient
descent then fits a non-negative sampling rate per document, minimizing the squared error between
the expected and target tokens per domain. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from stockweave.llm.corpus import (
    join_doc_details,
    text_or_empty,
    select_versioned_texts,
    split_words,
)
from stockweave.sources.scratch import materialize_with_cleanup, materialize

_NUM_HASH_BUCKETS = 1 << 16
_SMOOTHING = 0.5
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain ``weights`` for a mixture with ``size`` times the corpus's token count.

    ``max_rate`` caps the expected number of times a document is sampled.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(*self.weights.values(), self.size, 0) < 0 or self.max_rate <= 0:
            raise ValueError(
                "weights and size cannot be negative, and max_rate must be positive"
            )
        if not any(self.weights.values()):
            raise ValueError("some domain must have a weight")


class DomainClassifier(NamedTuple):
    """Naive Bayes model: log-priors and log-``likelihoods`` per hash bucket (at most 2**16 rows)."""

    domains: list[str]
    log_priors: list[float]
    buckets: DataFrame


def train_domain_classifier(
    labelled_df: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Train on ``text`` and ``domain`` columns, ignoring rows with a null or unlisted domain."""
    training_df = labelled_df.filter(col("domain").isin(*domains))
    tokens_df = training_df.select(
        "domain", posexplode(split_words(text_or_empty())).alias("at", "word")
    )

    def count_per_domain(condition: Column) -> Column:
        return array(
            *(count_if(condition & (col("domain") == name)) for name in domains)
        )

    counts_df = materialize(
        tokens_df.groupBy(_word_bucket().alias("bucket")).agg(
            count_per_domain(lit(True)).alias("words"),
            count_per_domain(col("at") == 0).alias("texts"),
        )
    )
    domain_indices = range(len(domains))
    totals = _sum_columns(
        counts_df, [col(name)[i] for name in ("words", "texts") for i in domain_indices]
    )
    n_words = totals[: len(domains)]
    n_texts = totals[len(domains) :]
    likelihoods = [
        (col("words")[i] + _SMOOTHING) / (n_words[i] + _SMOOTHING * _NUM_HASH_BUCKETS)
        for i in domain_indices
    ]
    return DomainClassifier(
        list(domains),
        [log(count + _SMOOTHING) for count in n_texts],
        counts_df.select(
            "bucket", array(*map(F.log, likelihoods)).alias("likelihoods")
        ),
    )


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens`` (word count), most likely ``domain``,
    ``posteriors``, sampling ``rate`` and number of ``copies`` (the rate, stochastically rounded).

    Infeasible targets are approximated as closely as possible. A null or empty text has no tokens
    and its posteriors equal the priors; long texts are not truncated. Rows with the same id and
    text count as one document with their combined weight, and a null id is treated like any other.
    Ties between domains resolve to the first. Other columns are ignored.
    """
    return _build_sampling_plan(docs, classifier, config).drop("version")


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Repeat each row of ``docs``, with all columns, by its ``copies`` from :func:`plan_mixture`."""
    plan_df = _build_sampling_plan(docs, classifier, config).select(
        "doc_id", "version", "copies"
    )
    joined_df, plan_col = join_doc_details(docs, plan_df)
    copies = explode(array_repeat(lit(0), col(plan_col)["copies"].cast("int")))
    return joined_df.withColumn(plan_col, copies).drop(plan_col)


def _build_sampling_plan(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    if unknown_domains := config.weights.keys() - set(classifier.domains):
        raise ValueError(
            f"the classifier does not know the domains {sorted(unknown_domains)}"
        )
    posteriors_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_domain_posteriors(docs, classifier)
    )
    weights = [config.weights.get(name, 0.0) for name in classifier.domains]
    top_domain_pos = array_position("posteriors", array_max("posteriors")).cast("int")
    doc_hash = xxhash64(lit(config.seed), "doc_id", "version")
    uniform_sample = shiftrightunsigned(doc_hash, 11) / 2.0**53
    return posteriors_df.withColumn(
        "rate", _fit_sampling_rates(posteriors_df, weights, config)
    ).select(
        "doc_id",
        "version",
        "n_tokens",
        element_at(lit(classifier.domains), top_domain_pos).alias("domain"),
        "posteriors",
        "rate",
        floor(col("rate") + uniform_sample).alias("copies"),
    )


def _word_bucket() -> Column:
    return pmod(F.hash("word"), _NUM_HASH_BUCKETS)


def _sum_columns(df: DataFrame, columns: Sequence[Column]) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, columns)).first()]


def _compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Compute domain posteriors. Map-side aggregation means one row per document is shuffled."""
    tokens_df = select_versioned_texts(docs).select(
        "doc_id",
        "version",
        posexplode_outer(split_words(col("text"))).alias("at", "word"),
    )
    scored_df = tokens_df.join(
        broadcast(classifier.buckets), _word_bucket() == col("bucket"), "left"
    )
    n_rows = count_if(coalesce("at", lit(0)) == 0)
    n_tokens = (F.count("word") / n_rows).cast("long")
    # Words are not independent, so damp the log-likelihood to grow only as sqrt(word count).
    damping = n_rows * sqrt(greatest(n_tokens, lit(1)))
    logits = [
        log_prior + coalesce(F.sum(col("likelihoods")[i]), lit(0.0)) / damping
        for i, log_prior in enumerate(classifier.log_priors)
    ]
    aggregated_df = scored_df.groupBy("doc_id", "version").agg(
        n_rows.alias("rows"),
        n_tokens.alias("n_tokens"),
        array(*logits).alias("evidence"),
    )
    exp_logits = [
        exp(col("evidence")[i] - array_max("evidence")) for i in range(len(logits))
    ]
    posteriors = array(*(exp_logit / sum(exp_logits) for exp_logit in exp_logits))
    return aggregated_df.withColumn("posteriors", posteriors).drop("evidence")


def _fit_sampling_rates(
    posteriors_df: DataFrame, weights: Sequence[float], config: MixtureConfig
) -> Column:
    """Fit sampling rates by projected gradient descent, running one aggregation per iteration.

    A document's per-token gradient is the dot product of its posteriors and the domain errors, so
    its rate can be recomputed from the error history and need not be stored between iterations.
    Errors are normalized by each domain's token count, so a step size of 1 always reduces the loss.
    """
    posteriors = [col("posteriors")[i] for i in range(len(weights))]
    domain_tokens = [
        col("rows") * col("n_tokens") * posterior for posterior in posteriors
    ]
    domain_totals = _sum_columns(posteriors_df, domain_tokens)
    targets = [
        config.size * sum(domain_totals) * weight / sum(weights) for weight in weights
    ]
    scales = [
        max(total, target / config.max_rate, 1.0)
        for total, target in zip(domain_totals, targets)
    ]

    def apply_gradient_step(rate: Column, errors: Column) -> Column:
        updated_rate = rate - sum(
            posterior * errors[i] for i, posterior in enumerate(posteriors)
        )
        return greatest(least(updated_rate, lit(float(config.max_rate))), lit(0.0))

    initial_rate = float(min(config.size, config.max_rate))
    rate, expected, error_history = (
        lit(initial_rate),
        [initial_rate * total for total in domain_totals],
        [],
    )
    for _ in range(_MAX_ITERATIONS):
        errors = [
            (current - target) / scale
            for current, target, scale in zip(expected, targets, scales)
        ]
        error_history.append(errors)
        rate = aggregate(lit(error_history), lit(initial_rate), apply_gradient_step)
        rates_df = posteriors_df.withColumn("rate", rate)
        prev_expected, expected = expected, _sum_columns(
            rates_df, [col("rate") * tokens for tokens in domain_tokens]
        )
        if all(
            abs(current - previous) <= _TOLERANCE * sum(targets)
            for current, previous in zip(expected, prev_expected)
        ):
            break
    return rate
