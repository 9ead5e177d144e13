"""Queries that run each operator with its production parameters on the corpus tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stockweave.llm.corpus import (
    sample_labeled_docs,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from stockweave.llm.host_quality import evaluate_documents
from stockweave.llm.line_dedup import dedup_lines
from stockweave.llm.mixing import (
    DomainClassifier,
    MixtureConfig,
    plan_mixture,
    train_domain_classifier,
)
from stockweave.llm.packing import pack_pieces
from stockweave.llm.pii import BASE_KINDS, find_pii
from stockweave.llm.shingle_join import compute_similarity_classes
from stockweave.llm.spot_signatures import find_originals
from stockweave.llm.token_counts import count_tokens, load_piece_scores
from stockweave.llm.tokenizing import tokenize_into_pieces
from stockweave.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

TOXICITY_THRESHOLD = 0.7
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a SHA-256 digest of those
    spans, and all of its PII spans formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    evaluated_df = evaluate_documents(read_documents(spark, folder), col("source"))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        *base_cols,
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return dedup_lines(docs)


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a 32,000-piece unigram model."""
    scores = load_piece_scores(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )
    return count_tokens(read_documents(spark, folder), scores).select(
        "doc_id", "n_tokens"
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using word 5-grams and a Jaccard threshold of 0.8."""
    return compute_similarity_classes(read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    scored_df = score_toxicity(
        read_documents(spark, folder), build_toxicity_model(spark, folder)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def pattern_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, without token IDs."""
    pieces = tokenize_with_checksums(read_documents(spark, folder), tokenizers)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def spot_originals(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first one with a spot signature similarity of at least 0.8."""
    return find_originals(read_documents(spark, folder))


def domain_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sample counts to match ``LANGUAGE_WEIGHTS`` at the same corpus size."""
    classifier = build_language_classifier(spark, folder)
    return plan_mixture(
        read_documents(spark, folder), classifier, MixtureConfig(LANGUAGE_WEIGHTS)
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_labels(spark, folder).filter(~_is_held_out())
    return train_toxicity(read_documents(spark, folder), labels)


def build_language_classifier(
    spark: SparkSession, folder: str, max_examples: int = 20_000
) -> DomainClassifier:
    """Train a ``lang`` classifier on up to ``max_examples`` documents from the labeled set."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", col("lang").alias("domain")
    )
    labeled_df = sample_labeled_docs(
        docs, read_labels(spark, folder).select("doc_id"), max_examples
    )
    return train_domain_classifier(labeled_df, list(LANGUAGE_WEIGHTS))


def tokenize_with_checksums(
    docs: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces and add a checksum of each piece's IDs as ``ids_crc32``."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
