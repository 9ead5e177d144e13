"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the corpus and
labels used to train the models. Every stage except the last preserves its input columns, including
extra ones. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from stockweave.llm import queries
from stockweave.llm.corpus import has_word, read_documents, unique_column_name
from stockweave.llm.line_dedup import dedup_lines
from stockweave.llm.mixing import MixtureConfig, mix_documents
from stockweave.llm.packing import pack_pieces
from stockweave.llm.shingle_join import drop_near_duplicates
from stockweave.llm.toxicity import drop_toxic
from stockweave.sources.scratch import materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Mixing runs right after deduplication, so it only downsamples and never repeats a document.
LANGUAGE_MIXTURE = MixtureConfig(queries.LANGUAGE_WEIGHTS, size=0.65, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model classifies as toxic.

    Each row is scored on its text alone, regardless of its id. Null text is treated as empty.
    """
    return drop_toxic(
        docs, queries.build_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, update ``n_chars``, and drop documents that become blank.

    The first occurrence of a line is kept, with null ids ordered last. Null and blank texts pass
    through unchanged, and duplicate rows get the same result.
    """
    removed_count_col = unique_column_name(docs, "removed")
    is_changed = col(removed_count_col) > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return (
        dedup_lines(docs, count_column=removed_count_col)
        .filter(~is_changed | has_word(col("text")))
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and deduplicate identical rows.

    Null and blank texts are not clustered. Null ids are ordered last within a cluster.
    """
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus so that its token shares match the ``LANGUAGE_MIXTURE`` weights.

    Language is detected from the text, so ``lang`` may be null. Null and blank texts are sampled
    at an average rate, and duplicate rows are kept or dropped together.
    """
    return mix_documents(
        docs, queries.build_language_classifier(spark, sf_dir), LANGUAGE_MIXTURE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token chunks into sequences of at most 4096 tokens.

    Every row is packed, even with a null or duplicate id. Null or empty text yields only the
    end-of-document token.
    """
    return pack_pieces(queries.tokenize_with_checksums(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("domain_mixing", mix_languages),
    ("pattern_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]] = STAGES
) -> DataFrame:
    """Apply the stages in order to the documents in ``sf_dir``.

    Each stage reads the materialized output of the previous one, which is deleted once consumed.
    """
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (_, last_stage) = stages
    return materialize_with_cleanup(
        spark, lambda: last_stage(spark, run(spark, sf_dir, upstream_stages), sf_dir)
    )
