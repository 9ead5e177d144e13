"""Rule-based quality filtering of documents and their source hosts.

A host is rejected entirely if its failure rate is too high. The rate is first shrunk toward the
mean across hosts using a fitted beta prior (empirical Bayes), so that a small host is not rejected
because of a few bad pages. Only Spark's built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from stockweave.llm.corpus import has_word, bind_once, text_or_empty, split_words
from stockweave.operators.joins import left_join
from stockweave.sources.scratch import materialize

_NGRAM_SIZE = 8
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, given by its mean and its strength in pseudo-documents."""

    mean: float
    strength: float

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


def default_rules() -> dict[str, Column]:
    """Return failure conditions by rule name, over the columns of :func:`compute_text_metrics`."""
    n_words = col("n_words")
    return {
        "too_short": n_words < 20,
        "repetitive": 100 * col("n_repeat_words") > 30 * n_words,
        "symbol_heavy": 4 * col("n_symbols") > n_words,
        "odd_word_lengths": ~col("word_chars").between(2 * n_words, 20 * n_words),
        "repeated_lines": 2 * col("n_dup_lines") > col("n_lines"),
    }


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_documents(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.6,
) -> DataFrame:
    """Apply the quality rules to each document and its host.

    Returns ``doc_id``, ``host``, the text metrics, ``failed_rules``, the smoothed
    ``host_failure_rate``, ``host_rejected``, and ``kept`` (true if document and host both pass).

    Null or empty text has no words and so fails as too short. Long texts are not truncated. Rows
    without a host are evaluated on the document rules alone. Duplicate rows are counted separately,
    a rate equal to ``max_failure_rate`` passes, and other input columns are ignored.
    """
    rule_failures = [
        when(condition, name) for name, condition in (rules or default_rules()).items()
    ]
    metrics_df = materialize(
        docs.select(
            "doc_id",
            host.alias("host"),
            inline(array(compute_text_metrics(text_or_empty()))),
        ).withColumn("failed_rules", array_compact(array(*rule_failures)))
    )
    host_results_df = evaluate_hosts(metrics_df, max_failure_rate)
    joined_df = left_join(metrics_df, host_results_df, "host").fillna(
        {"host_rejected": False}
    )
    is_kept = (size("failed_rules") == 0) & ~col("host_rejected")
    return joined_df.select(
        *metrics_df.columns, "host_failure_rate", "host_rejected", is_kept.alias("kept")
    )


def evaluate_hosts(metrics_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's document and failure counts, smoothed failure rate and rejection flag."""
    host_counts_df = materialize(
        metrics_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    rate = fit_beta_prior(host_counts_df).shrink(col("failures"), col("documents"))
    return host_counts_df.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(host_counts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to the host failure rates by the method of moments.

    Hosts are weighted equally so that a very large one does not dominate. Sampling variance, which
    is higher for small hosts, is subtracted to estimate the true variance between hosts.
    """
    rate = col("failures") / col("documents")
    moments_df = host_counts_df.agg(avg(rate), var_pop(rate), avg(1 / col("documents")))
    mean, variance, mean_inverse_count = moments_df.first()
    if not variance or mean_inverse_count == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    strength = 1 / max(correlation, 1 / (1 + _STRONGEST_PRIOR)) - 1
    return BetaPrior(mean, max(strength, _WEAKEST_PRIOR))


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of the text metrics used by the quality rules.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by any 8-gram that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                _hash_ngrams(words), _count_repeated_ngram_words
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), has_word)
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _hash_ngrams(words: Column) -> Column:
    """Compute a 64-bit hash of each word 8-gram by doubling the n-gram width three times."""

    def double_width(hashes: Column, width: int) -> Column:
        count = greatest(size(hashes) - width, lit(0))
        right_hashes = F.slice(hashes, width + 1, count)
        return transform(
            right_hashes, lambda right_hash, i: xxhash64(get(hashes, i), right_hash)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for width in (1, 2, 4):
        hashes = bind_once(hashes, lambda prev_hashes: double_width(prev_hashes, width))
    return hashes


def _count_repeated_ngram_words(windows: Column) -> Column:
    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def start_if_repeated(ngram: Column, i: Column) -> Column:
            adjacent_hashes = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return when(ngram["hash"].isin(*adjacent_hashes), ngram["start"])

        return sort_array(array_compact(transform(sorted_ngrams, start_if_repeated)))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        windows,
        lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    starts = bind_once(sort_array(indexed_ngrams), find_repeated_starts)
    return when(has_repeats, bind_once(starts, count_covered_words)).otherwise(0)
