"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import col, expr, lit

from stockweave.llm.secret_scan import (
    classify_findings,
    find_secret_candidates,
    train_secret_filter,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    with_extra_columns,
)

WORDS = "open close window value store table reader signal garden before report".split()
# Kinds 0 and 1 are secrets. Each other kind is a false positive that differs in one respect.
NUM_DOC_KINDS = 5
PATH_EXPR = f"if(doc_id % {NUM_DOC_KINDS} = 4, 'tests/fixtures/a.py', 'src/a.py')"
IS_SECRET_EXPR = f"doc_id % {NUM_DOC_KINDS} < 2"


def make_corpus(spark, seed):
    rng = random.Random(seed)

    def make_text(kind):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        identifier = "".join(word.title() for word in rng.choices(WORDS, k=5))
        snippets = [
            f'token = "{key}"',
            f"password: {key}",
            f"token: {identifier}",
            f"commit {key}",
            f"token: {key}",
        ]
        return " ".join(
            [*rng.choices(WORDS, k=5), snippets[kind], *rng.choices(WORDS, k=5)]
        )

    return make_documents(
        spark, [(n, make_text(n % NUM_DOC_KINDS)) for n in range(500)]
    )


@pytest.fixture(scope="module")
def model(spark):
    findings = find_secret_candidates(make_corpus(spark, 0), expr(PATH_EXPR))
    return train_secret_filter(
        findings.withColumn("is_secret", expr(IS_SECRET_EXPR)), trees=10
    )


def test_random_forest_filters_false_positives_on_held_out_findings(spark, model):
    classified = classify_findings(
        find_secret_candidates(make_corpus(spark, 1), expr(PATH_EXPR)), model
    )
    correct_flags = collect_sorted_rows(
        classified.select(col("is_secret") == expr(IS_SECRET_EXPR))
    )
    assert len(correct_flags) == 500 and correct_flags.count((True,)) >= 490


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    key = "q7Zp0LxV9mKd2RwT5bNc8HyJ"
    short_text = f"\U0001f600 token={key}"
    long_text = f'{LONG_TEXT} secret = "{key}"'
    rows = [
        (None, short_text),
        (None, short_text),
        *enumerate(EDGE_CASE_TEXTS),
        (99, long_text),
    ]
    docs = with_extra_columns(make_documents(spark, rows), "path", "candidate", "start")
    findings = find_secret_candidates(docs, lit(None))
    classified = classify_findings(
        with_extra_columns(findings, "features", "probability", "score"), model
    )
    assert collect_sorted_rows(
        classified, "doc_id", "start", "end", "candidate", "is_secret", "features"
    ) == [
        (None, 8, 32, key, True, "mine"),
        (None, 8, 32, key, True, "mine"),
        (99, len(long_text) - 25, len(long_text) - 1, key, True, "mine"),
    ]
    assert (
        collect_sorted_rows(
            classify_findings(
                find_secret_candidates(docs.limit(0), expr(PATH_EXPR)), model
            )
        )
        == []
    )


def test_keeps_all_findings_when_training_data_lacks_a_class(spark):
    findings = find_secret_candidates(
        make_documents(spark, [(1, "pwd=letmein")]), expr(PATH_EXPR)
    )
    for examples in (findings, findings.limit(0)):
        fallback_model = train_secret_filter(
            examples.withColumn("is_secret", lit(False))
        )
        assert collect_sorted_rows(
            classify_findings(findings, fallback_model), "score", "is_secret"
        ) == [(1.0, True)]
