import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from stockweave.llm.shingle_join import drop_near_duplicates, compute_similarity_classes
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    lowercase_words,
    random_words,
    with_extra_columns,
)


def brute_force(rows, width, similarity):
    shingles = {}
    threshold = Fraction(str(similarity))
    for doc_id, text in rows:
        words = lowercase_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    labels, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_texts(seed):
    """Generate near-duplicate clusters, a sliding-window chain and texts sharing only a prefix."""
    rng = random.Random(seed)
    originals = [random_words(rng, length) for length in (3, 5, 9, 14, 30, 60, 60, 200)]
    texts = [
        apply_random_edits(rng, words, rng.randrange(6))
        for words in rng.choices(originals, k=300)
    ]
    chain_words = random_words(rng, 400)
    shared_prefix = random_words(rng, 80)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [shared_prefix + random_words(rng, rng.randrange(40)) for _ in range(40)]
    return list(zip(rng.sample(range(-500, 10**12), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "similarity", "tuning"),
    [
        (5, 0.8, {}),
        (5, 0.8, {"family_size": 4, "slice_size": 5}),
        (2, 0.6, {"family_size": 1}),
    ],
)
def test_matches_brute_force_regardless_of_tuning(cluster, width, similarity, tuning):
    rows = make_near_duplicate_texts(len(tuning)) + list(
        enumerate([*EDGE_CASE_TEXTS * 2, EDGE_CASE_TEXTS[-1][99:]], -900)
    )
    result = compute_similarity_classes(
        make_documents(cluster, rows), width, similarity, **tuning
    )
    assert collect_sorted_rows(result) == brute_force(rows, width, similarity)


def test_handles_skew_from_heavily_duplicated_text(spark):
    rng = random.Random(1)
    duplicate_text = " ".join(random_words(rng, 60))
    texts = [
        [duplicate_text, f"{duplicate_text} v{n}", " ".join(random_words(rng, 60))][
            n % 3
        ]
        for n in range(3_000)
    ]
    result = collect_sorted_rows(
        compute_similarity_classes(make_documents(spark, enumerate(texts)))
    )
    expected = [(n, 0) if n % 3 == 2 else (0, 1_999) for n in range(3_000)]
    assert [row[2:] for row in result] == expected


def test_handles_edge_cases_and_column_name_collisions(spark):
    base_text = "a b c d e f g h"
    extended_text = "a b c d e f g h i"
    rows = [
        (None, base_text),
        (1, base_text),
        (1, "x"),
        (2, base_text),
        (2, base_text),
        (3, extended_text),
        (4, None),
        (5, ""),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows), "version", "component_id", "_details_0"
    )
    assert collect_sorted_rows(compute_similarity_classes(docs)) == [
        (None, 4, 1, 3),
        (1, 1, 1, 0),
        (1, 4, 1, 3),
        (2, 4, 1, 3),
        (3, 5, 1, 3),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == [
        (*row, *["mine"] * 4) for row in [*rows[1:3], *rows[6:]]
    ]


def test_preserves_edges_with_null_and_duplicate_ids(cluster):
    def make_window(prefix, start):
        return " ".join(f"{prefix}{n}" for n in range(start, start + 24))

    # Windows offset by two words meet the similarity threshold; those offset by four do not.
    chains = {
        "a": [1, None, 2],
        "b": [3, 9, 4],
        "c": [9, 9, 9],
        "d": [None, None, None],
    }
    rows = [
        (doc_id, make_window(prefix, 2 * n))
        for prefix, ids in chains.items()
        for n, doc_id in enumerate(ids)
    ]
    docs = make_documents(cluster, rows)
    expected = [
        (doc_id, 20, ids[0], 1 + n % 2)
        for ids in chains.values()
        for n, doc_id in enumerate(ids)
    ]
    assert Counter(collect_sorted_rows(compute_similarity_classes(docs))) == Counter(
        expected
    )
    deduplicated = [
        (doc_id, text[0])
        for doc_id, text in collect_sorted_rows(drop_near_duplicates(docs))
    ]
    assert deduplicated == [(None, "d"), (1, "a"), (3, "b"), (9, "c")]


def test_handles_empty_corpus(spark):
    assert (
        collect_sorted_rows(compute_similarity_classes(make_documents(spark, []))) == []
    )
