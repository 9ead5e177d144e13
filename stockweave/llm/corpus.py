"""Corpus table readers, and helpers shared by several operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    split,
    struct,
    transform,
    xxhash64,
)

from stockweave.operators.joins import semi_join

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_FILTER_WORDS = 1 << 19
_OVERSAMPLE_ROWS = 100


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels table: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Join ``docs`` with at most ``max_examples`` rows of ``labels``, sampled by id hash.

    The limit allows the labels to be broadcast, which avoids shuffling the texts.
    """
    return docs.join(broadcast(sample_by_hash(labels, max_examples)), "doc_id")


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``doc_id`` hashes.

    A plain top-N would collect ``max_rows`` rows from every partition. Hashes are uniformly
    distributed, so a threshold filter first reduces the input to about twice ``max_rows`` in total.
    """
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(id_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(id_hash)
        .limit(max_rows)
    )


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_checksum() -> Column:
    """Return a checksum that distinguishes different texts sharing a ``doc_id``."""
    return F.hash(text_or_empty())


def null_safe_id(doc_id: Column) -> Column:
    """Build a null-safe join key by replacing null ids with a sentinel value."""
    return coalesce(doc_id, lit(-(2**63)))


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` (the text checksum) and ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_checksum().alias("version"),
        text_or_empty().alias("text"),
    )


def join_doc_details(
    docs: DataFrame, details: DataFrame, doc_id: Column | None = None
) -> tuple[DataFrame, str]:
    """Left join ``details`` on ``doc_id`` and ``version`` as a single struct column.

    Returns the joined DataFrame and the struct's name, which does not collide with any column of
    ``docs``. The struct is null for unmatched rows.
    """
    struct_name = unique_column_name(docs, "details")
    doc_id = col("doc_id") if doc_id is None else doc_id
    id_matches = null_safe_id(doc_id) == null_safe_id(col(struct_name)["doc_id"])
    join_condition = id_matches & (text_checksum() == col(struct_name)["version"])
    return (
        docs.join(
            details.select(struct("*").alias(struct_name)), join_condition, "left"
        ),
        struct_name,
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: list[str]) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``. Intended for selective joins on large, wide tables.

    A Bloom filter of at most 2**19 words is broadcast first, so few non-matching rows are shuffled.
    If the filter saturates, the exact join that follows just has more false positives to remove.
    """
    word_index = pmod(xxhash64(*on), _FILTER_WORDS)
    key_bits = expr(
        " | ".join(f"shiftleft(1L, hash({n}, {', '.join(on)}))" for n in range(3))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_bits).alias("_mask")
    )
    might_contain = (word_index == col("_word")) & (
        col("_mask").bitwiseAND(key_bits) == key_bits
    )
    return semi_join(
        df.join(broadcast(bloom_df), might_contain, "left_semi"), keys_df, on
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a column name that does not already exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{base_name}_{n}") not in existing_names
    )


def split_words(text: Column) -> Column:
    """Split ``text`` on whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")


def has_word(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer may otherwise inline a column into an array lambda and recompute it per element.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]
