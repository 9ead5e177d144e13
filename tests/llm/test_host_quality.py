import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from stockweave.llm.corpus import read_labels
from stockweave.llm.host_quality import fit_beta_prior, extract_host, evaluate_documents
from stockweave.llm.queries import host_quality
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, split, with_extra_columns

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GOOD_TEXT = " ".join(f"word{n}" for n in range(30))


def brute_force(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "#\t", "\U0001f600 ", "\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    docs = with_extra_columns(
        make_documents(spark, enumerate(texts)), "host", "kept", *METRIC_COLUMNS
    )
    result = collect_sorted_rows(
        evaluate_documents(docs, col("host")), "doc_id", *METRIC_COLUMNS
    )
    assert result == [(n, *brute_force(text)) for n, text in enumerate(texts)]


def test_rejects_low_quality_host_only_with_enough_documents(cluster):
    page_counts = {f"fine{n}": (36 + n % 4, 4) for n in range(30)} | {
        "spam": (10, 90),
        "new": (1, 2),
    }
    rows = [
        (None, text, f"https://www.{host.upper()}.example/page")
        for host, (num_good, num_bad) in page_counts.items()
        for text in [GOOD_TEXT] * num_good + [None] * num_bad
    ]
    rows += [(1, GOOD_TEXT, "no url"), *[(2, "", None)] * 200]
    docs = cluster.createDataFrame(rows, "doc_id long, text string, url string")
    evaluated = evaluate_documents(docs, extract_host(col("url")))
    retained_counts = Counter(
        host for host, in collect_sorted_rows(evaluated.where("kept"), "host")
    )
    assert evaluated.count() == len(rows)
    assert set(collect_sorted_rows(evaluated.where("host_rejected"), "host")) == {
        ("spam.example",)
    }
    assert [
        retained_counts[f"{host}.example"] for host in ("spam", "new", "fine0")
    ] == [0, 1, 36]
    assert retained_counts[None] == 1


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 5_000)
    hosts = pd.DataFrame(
        {
            "documents": doc_counts,
            "failures": rng.binomial(doc_counts, rng.beta(2, 8, 5_000)),
        }
    )
    assert fit_beta_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (0.2, 10), rel=0.12
    )


def test_handles_empty_corpus(spark):
    assert (
        collect_sorted_rows(evaluate_documents(make_documents(spark, []), lit("a")))
        == []
    )


def test_filter_decisions_agree_with_sample_labels(spark, sample):
    folder = sample("sf0.01")
    evaluated = host_quality(spark, folder).join(read_labels(spark, folder), "doc_id")
    outcomes = Counter(collect_sorted_rows(evaluated, "base_failed", "quality", "kept"))
    assert not outcomes[True, 0, True] + outcomes[True, 1, True]
    assert outcomes[False, 1, False] <= 0.01 * outcomes[False, 1, True]
    assert outcomes[False, 0, True] < outcomes[False, 0, False]
