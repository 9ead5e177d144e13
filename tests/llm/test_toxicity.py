"""Tests for the toxicity classifier. The insults used here are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from stockweave.llm.corpus import read_documents, read_labels
from stockweave.llm.queries import toxicity_scores
from stockweave.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where only the unigram "grumble" and the skip-gram "you <word> turnip" are toxic."""
    rng = random.Random(0)
    phrases = ["grumble", "you {} turnip", *["turnip {} you", "you", "turnip"] * 2]
    texts = [
        " ".join(
            [
                *random_words(rng, 20),
                phrases[n % 8].format(f"x{n}"),
                *random_words(rng, rng.randrange(90)),
            ]
        )
        for n in range(800)
    ]
    docs = with_extra_columns(
        make_documents(spark, [*enumerate(texts), (0, texts[0]), (None, None)]), "toxic"
    )
    toxic_label = when(col("id") != 9, (col("id") % 8 < 2).cast("int"))
    labels = spark.range(900).select(
        col("id").alias("doc_id"), toxic_label.alias("toxic")
    )
    return train_toxicity(docs, labels.union(labels), examples_per_task=500)


def test_sparse_model_detects_unigrams_and_skip_grams_at_any_position(spark, model):
    toxic_texts = ["«GRUMBLE!»", "well, you big turnip", f"{LONG_TEXT} grumble"]
    rows = [
        (None, "a turnip for you"),
        (None, "a turnip for you"),
        *enumerate(EDGE_CASE_TEXTS + toxic_texts),
    ]
    docs = with_extra_columns(make_documents(spark, rows), "score", "_score_0")
    assert collect_sorted_rows(drop_toxic(docs, model, 0.7)) == [
        (*row, *["mine"] * 3) for row in rows[:-3]
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs, model), "doc_id", "score"
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[2] == scores[3]
    assert len(model.weights) < 100
    assert collect_sorted_rows(score_toxicity(docs.limit(0), model)) == []


def test_empty_training_set_gives_neutral_score(spark):
    docs = make_documents(spark, [(1, "a b")])
    untrained_model = train_toxicity(docs.limit(0), docs.withColumn("toxic", lit(1)))
    assert collect_sorted_rows(score_toxicity(docs, untrained_model), "score") == [
        (0.5,)
    ]


def test_held_out_accuracy(spark, sample):
    scored_df = toxicity_scores(spark, sample("sf0.1")).filter("held_out")
    labeled_df = scored_df.join(read_labels(spark, sample("sf0.1")), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labeled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    data_dir = sample("sf0.001")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3 == 1).cast("int")
    flipped_labels = read_labels(spark, data_dir).withColumn(
        "toxic", col("toxic").bitwiseXOR(is_held_out)
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(toxicity_scores(spark, data_dir))
