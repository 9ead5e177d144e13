"""Detect credentials in text.

High-recall regexes generate candidates, most of which are false positives such as hashes,
identifiers and placeholders. A random forest trained on reviewed findings filters these out using
the candidate's length, character transitions, dictionary word coverage, document path and
surrounding words.
"""

from __future__ import annotations

import re
import string
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import log2
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    lower,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockweave.llm.corpus import text_or_empty
from stockweave.sources.scratch import materialize, materialize_counted, scratch_scope

# Keywords that indicate a credential, a harmless hash or number, or a placeholder value.
_CREDENTIAL_WORDS = (
    "key token secret password passwd pwd auth authorization bearer credential api"
)
_HASH_WORDS = (
    "commit hash sha md checksum digest revision uuid id etag build order serial"
)
_PLACEHOLDER_WORDS = (
    "example sample dummy fake your here change changeme replace insert redacted"
)
# Directory names and extensions that indicate test, documentation and configuration files.
_PATH_WORDS = (
    "test tests spec fixture fixtures mock",
    "doc docs readme md example examples tutorial",
    "env config settings deploy yaml yml ini",
)
_WORD_GROUPS = [
    set(group.split()) for group in (_CREDENTIAL_WORDS, _HASH_WORDS, _PLACEHOLDER_WORDS)
]

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?i:key|token|secret|passw(?:or)?d|pwd|auth|credential)["']? {0,3}[:=] {0,3}["']?"""
    r"""([^\s"']{6,}+)"""
)
_BARE_TOKEN_PATTERN = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}+(?!\w)={0,2}")
# Text that does not match this pattern cannot contain a candidate.
_PREFILTER_PATTERN = r"[0-9:=+/_-]|[a-z][A-Z]"
_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CONTEXT_CHARS = 60
_CONTEXT_HASH_BUCKETS = 16
_FINDING_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "candidate": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
)
_EVIDENCE_COLUMNS = ["candidate", "before", "after", "path"]


class SecretModel(NamedTuple):
    """Random forest (``None`` unless both classes were seen) and its feature dictionary."""

    forest: RandomForestRegressionModel | None
    dictionary: list[str]


def find_secret_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Return one finding per value assigned to a credential-like name and per long non-word token.

    Each finding has ``doc_id``, ``path``, ``start`` and ``end`` (code points, end exclusive), the
    ``candidate`` and its ``before`` and ``after`` context. Rows are scanned in full and
    independently, regardless of ID. Null text or paths count as empty; other columns are ignored.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = []
            prefilter_mask = pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
            for row_index in pc.indices_nonzero(prefilter_mask).to_pylist():
                doc_id, doc_path, text = (
                    column[row_index].as_py() for column in batch.columns
                )
                findings += [
                    (doc_id, doc_path, *span, *_extract_with_context(text, *span))
                    for span in _find_candidate_spans(text)
                ]
            if findings:
                yield pa.record_batch(list(zip(*findings)), schema=_FINDING_SCHEMA)

    columns = col("doc_id").cast("long"), coalesce(path, lit("")), text_or_empty()
    texts_df = docs.select(*columns).toDF("doc_id", "path", "text")
    return texts_df.mapInArrow(scan_batches, from_arrow_schema(_FINDING_SCHEMA))


def train_secret_filter(
    findings: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 40,
    dictionary_size: int = 5_000,
) -> SecretModel:
    """Train a false-positive filter on findings with a boolean ``is_secret``, ignoring null labels.

    At most ``max_examples`` findings are sampled by hash. Their most frequent context words form
    the dictionary. Unless both classes are present, the model treats every finding as a secret.
    """
    evidence_cols = [coalesce(name, lit("")).alias(name) for name in _EVIDENCE_COLUMNS]
    labeled_df = findings.select(
        *evidence_cols, col("is_secret").cast("double").alias("label")
    ).dropna()
    with scratch_scope(findings.sparkSession):
        examples_df, has_both_classes = materialize_counted(
            labeled_df.orderBy(xxhash64(*labeled_df.columns)).limit(max_examples),
            F.max("label") - F.min("label"),
        )
        if not has_both_classes:
            return SecretModel(None, [])
        context_words = split(lower(concat_ws(" ", "before", "after")), r"\P{L}+")
        word_counts_df = (
            examples_df.select(explode(context_words).alias("word"))
            .groupBy("word")
            .count()
        )
        ranked_words_df = word_counts_df.where(F.length("word") > 2).orderBy(
            desc("count"), "word"
        )
        dictionary = [row.word for row in ranked_words_df.take(dictionary_size)]
        # With 0/1 labels, variance gives the same splits as Gini and leaves are probabilities.
        regressor = RandomForestRegressor(numTrees=trees, maxDepth=10, seed=0)
        train_df = materialize(
            examples_df.select(
                "label", _build_feature_vector(dictionary).alias("features")
            )
        )
        return SecretModel(regressor.fit(train_df), dictionary)


def classify_findings(
    findings: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``score`` (0 to 1) and ``is_secret`` (``score >= threshold``).

    Null evidence columns count as empty, and duplicate findings get the same score. Existing
    ``score`` and ``is_secret`` columns are overwritten; all other columns pass through.
    """
    if model.forest is None:
        return findings.withColumns({"score": lit(1.0), "is_secret": lit(True)})
    features_df = findings.select(
        struct("*").alias("row"),
        _build_feature_vector(model.dictionary).alias("features"),
    )
    score = col("prediction")
    scored_row = (
        col("row").withField("score", score).withField("is_secret", score >= threshold)
    )
    return (
        model.forest.transform(features_df)
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    assignment_spans = [match.span(1) for match in _ASSIGNMENT_PATTERN.finditer(text)]
    bare_spans = []
    for match in _BARE_TOKEN_PATTERN.finditer(text):
        prev_index = bisect_left(assignment_spans, (match.end(),)) - 1
        if re.search(_PREFILTER_PATTERN, match[0]) and (
            prev_index < 0 or assignment_spans[prev_index][1] <= match.start()
        ):
            bare_spans.append(match.span())
    return sorted(assignment_spans + bare_spans)


def _extract_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    return text[start:end], before, after


def _build_feature_vector(dictionary: Sequence[str]) -> Column:
    @arrow_udf("array<double>")
    def extract_features(findings: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in set(dictionary).union(*_WORD_GROUPS):
            automaton.add_word(word)
        automaton.make_automaton()
        known_bigrams = {bigram for word in automaton for bigram in pairwise(word)}
        vectors = [
            [
                *_extract_candidate_features(candidate, automaton, known_bigrams),
                *_extract_context_features(before, after, path),
            ]
            for candidate, before, after, path in map(dict.values, findings.to_pylist())
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    evidence = struct(
        *(coalesce(name, lit("")).alias(name) for name in _EVIDENCE_COLUMNS)
    )
    return array_to_vector(extract_features(evidence))


def _extract_candidate_features(
    candidate: str, automaton: ahocorasick.Automaton, known_bigrams: set
) -> list[float]:
    """Compute length, entropy, character class, transition and dictionary coverage features."""
    length = max(len(candidate), 1)
    lowercased = candidate.lower()
    char_classes = [
        next((i for i, charset in enumerate(_CHARACTER_CLASSES) if char in charset), 3)
        for char in candidate
    ]
    covered_positions = {
        end - offset
        for end, size in automaton.iter(lowercased)
        for offset in range(size)
    }
    counts = [
        sum(-count * log2(count / length) for count in Counter(candidate).values()),
        *map(char_classes.count, range(4)),
        sum(a != b for a, b in pairwise(char_classes)),
        sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(lowercased)),
        sum(bigram in known_bigrams for bigram in pairwise(lowercased)),
        len(covered_positions),
    ]
    return [len(candidate), *(count / length for count in counts)]


def _extract_context_features(before: str, after: str, path: str) -> list[float]:
    """Compute path category, assignment, nearby keyword and hashed preceding-word features."""
    words_before, words_after, path_words = (
        re.findall(r"[^\W\d_]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", text).lower())
        for text in (before, after, path)
    )
    buckets = {
        zlib.crc32(word.encode()) % _CONTEXT_HASH_BUCKETS for word in words_before[-2:]
    }
    windows = words_before[-1:], words_before[-4:], words_after[:3]
    return [
        *(len(set(path_words).intersection(group.split())) for group in _PATH_WORDS),
        float(bool(re.search(r"""[:=] *["']?$""", before))),
        *(
            len(group.intersection(window))
            for group in _WORD_GROUPS
            for window in windows
        ),
        *(float(bucket in buckets) for bucket in range(_CONTEXT_HASH_BUCKETS)),
    ]
