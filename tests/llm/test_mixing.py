import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from stockweave.llm.corpus import read_documents, read_labels
from stockweave.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mixture,
    train_domain_classifier,
)
from stockweave.llm.queries import LANGUAGE_WEIGHTS, domain_mixing
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents, with_extra_columns


def random_domain_text(rng, domains, length):
    return " ".join(f"{rng.choice(domains)}{rng.randrange(9)}" for _ in range(length))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    texts = [random_domain_text(rng, "abx"[n % 3], 30) for n in range(30)] + [None, ""]
    labelled = make_documents(spark, enumerate(texts)).withColumn(
        "domain", substring("text", 1, 1)
    )
    return train_domain_classifier(labelled, ["a", "b"])


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    doc_domains = rng.choices(["a", "b", "ab"], [7, 1, 2], k=1_500)
    return make_documents(
        spark,
        enumerate(
            random_domain_text(rng, domains, rng.randrange(1, 20))
            for domains in doc_domains
        ),
    )


def tokens_per_domain(plan, weight_col):
    return sum(
        n_tokens * weight * np.array(probs)
        for n_tokens, weight, probs in collect_sorted_rows(
            plan, "n_tokens", weight_col, "posteriors"
        )
    )


def test_expected_tokens_meet_targets_with_soft_assignments(corpus, classifier):
    plan = plan_mixture(corpus, classifier, MixtureConfig({"a": 2, "b": 3}, size=0.9))
    targets = (
        sum(n_tokens for n_tokens, in collect_sorted_rows(plan, "n_tokens"))
        * 0.9
        * np.array([0.4, 0.6])
    )
    assert tokens_per_domain(plan, "rate") == pytest.approx(targets, rel=1e-3)
    assert tokens_per_domain(plan, "copies") == pytest.approx(targets, rel=0.08)
    domain_a_probs, rates = zip(
        *(
            (probs[0], rate)
            for probs, rate in collect_sorted_rows(plan, "posteriors", "rate")
        )
    )
    assert any(0.2 < prob < 0.8 for prob in domain_a_probs)
    assert min(rates) >= 0 and np.all(np.diff(rates) <= 1e-9)


def test_unreachable_target_is_sampled_at_max_rate(corpus, classifier):
    plan = plan_mixture(corpus, classifier, MixtureConfig({"b": 1}, max_rate=1))
    domain_copies = {
        (round(probs[1]), copies)
        for probs, copies in collect_sorted_rows(plan, "posteriors", "copies")
        if max(probs) > 0.9999
    }
    assert domain_copies == {(0, 0), (1, 1)}


def test_handles_edge_cases_and_column_name_collisions(spark, classifier):
    rows = [
        (None, "a1 " * 50_000),
        (1, "b1 " * 25_000),
        (1, "b1 " * 25_000),
        (2, None),
        (3, ""),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows), "copies", "version", "word", "_details_0"
    )
    config = MixtureConfig({"a": 1, "b": 1}, size=2)
    plan = collect_sorted_rows(
        plan_mixture(docs, classifier, config), "doc_id", "n_tokens", "domain", "copies"
    )
    assert plan == [
        (None, 50_000, "a", 2),
        (1, 25_000, "b", 2),
        (2, 0, "a", 2),
        (3, 0, "a", 2),
    ]
    assert Counter(
        collect_sorted_rows(mix_documents(docs, classifier, config))
    ) == Counter(collect_sorted_rows(docs) * 2)
    assert collect_sorted_rows(mix_documents(docs.limit(0), classifier, config)) == []


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"c": 1}])
def test_rejects_invalid_weights(corpus, classifier, weights):
    with pytest.raises(ValueError):
        plan_mixture(corpus, classifier, MixtureConfig(weights))


def test_sample_mixture_matches_target_language_weights(spark, sample):
    folder = sample("sf0.01")
    plan = domain_mixing(spark, folder).join(read_documents(spark, folder), "doc_id")
    held_out = collect_sorted_rows(
        plan.join(read_labels(spark, folder), "doc_id", "left_anti"), "domain", "lang"
    )
    assert np.mean([predicted == actual for predicted, actual in held_out]) > 0.95
    tokens_by_lang = dict(
        plan.groupBy("lang").agg(F.sum(col("rate") * col("n_tokens"))).collect()
    )
    shares = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.02)
