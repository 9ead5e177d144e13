import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from stockweave.llm.corpus import read_documents, read_labels
from stockweave.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_extra_columns


def collect_doc_ids(docs):
    return {doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")}


@pytest.fixture(scope="module")
def steps(spark, sample):
    """Return the input and each stage's output for the sample plus edge cases and duplicates."""
    words = [f"planted{n}" for n in range(60)]
    duplicate_texts = [
        " ".join(words),
        " ".join(words),
        "\n".join(words),
        f"own line\n{' '.join(words[2:])}",
    ]
    extra_rows = [
        *enumerate(duplicate_texts, 5_000),
        *enumerate(EDGE_CASE_TEXTS, 6_000),
        (None, "x"),
        (6_003, "one"),
    ]
    sample_docs = read_documents(spark, sample("sf0.01"))
    docs = sample_docs.unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    results = [
        with_extra_columns(
            docs, "score", "n_removed_lines", "component_id", "copies", "length"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample("sf0.01"))))
    return results


def test_stages_preserve_columns_and_filter_previous_output(steps):
    for before, after in zip(steps, steps[1:-1]):
        assert after.dtypes == before.dtypes and collect_doc_ids(
            after
        ) < collect_doc_ids(before)
        assert set(collect_sorted_rows(after, *before.columns[5:-1])) == {("mine",) * 5}
    assert collect_doc_ids(steps[-1]) == collect_doc_ids(steps[-2])


def test_removes_toxic_documents_and_keeps_clean_ones(spark, sample, steps):
    labels = read_labels(spark, sample("sf0.01"))
    retained_ids = collect_doc_ids(steps[1])
    toxic_ids = collect_doc_ids(labels.filter("toxic = 1"))
    clean_ids = collect_doc_ids(labels.filter("toxic = 0"))
    assert len(toxic_ids & retained_ids) <= 0.15 * len(toxic_ids) and len(
        clean_ids & retained_ids
    ) >= 0.98 * len(clean_ids)


def test_removes_duplicate_lines_then_near_duplicate_documents(steps):
    is_injected = col("doc_id").between(5_000, 5_003)
    assert collect_doc_ids(steps[2].filter(is_injected)) == {5_000, 5_002, 5_003}
    assert collect_sorted_rows(steps[2].filter("doc_id = 5003"), "text", "n_chars") == [
        ("own line", 8)
    ]
    assert collect_doc_ids(steps[3].filter(is_injected)) == {5_000, 5_003}
    assert len(collect_doc_ids(steps[4])) == steps[4].count()


def test_handles_empty_corpus(spark, sample, tmp_path):
    for table, reader in (("documents", read_documents), ("labels", read_labels)):
        reader(spark, sample("sf0.001")).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_id"
        )
        == []
    )
