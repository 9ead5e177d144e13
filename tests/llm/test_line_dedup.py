import random
from fractions import Fraction

import pytest

from stockweave.llm import line_dedup
from stockweave.llm.line_dedup import dedup_lines
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    lowercase_words,
    random_words,
    with_extra_columns,
)


def brute_force(rows, similarity):
    seen_word_sets = []
    result = []
    threshold = Fraction(str(similarity))
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            word_set = set(lowercase_words(line))
            if not (
                word_set
                and any(
                    len(word_set & other) >= threshold * len(word_set | other)
                    for other in seen_word_sets
                )
            ):
                retained_lines.append(line)
            seen_word_sets.append(word_set)
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def make_varied_lines(seed):
    rng = random.Random(seed)
    lengths = [1, 2, 3, 4, 5, 6, 8, 9, 12, 20, 40, 90, 100, 110, 280, 320, 900]
    originals = [random_words(rng, length) for length in lengths]
    lines = [
        " ".join(
            apply_random_edits(rng, original, rng.randrange(2 + len(original) // 3))
        )
        for original in rng.choices(originals, k=700)
    ]
    return [(1_000 - 7 * n, "\n".join(lines[5 * n : 5 * n + 5])) for n in range(140)]


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [(0.8, {}), (0.8, {"slice_size": 6, "counter_bits": 5}), (0.55, {})],
)
def test_matches_brute_force_regardless_of_tuning(cluster, similarity, tuning):
    rows = make_varied_lines(len(tuning)) + list(enumerate(EDGE_CASE_TEXTS * 2, 2_000))
    result = dedup_lines(make_documents(cluster, rows), similarity, **tuning)
    assert collect_sorted_rows(result) == brute_force(rows, similarity)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (None, "a b c d\nv w\nw v"),
        (-1, "a b c d\n\nA B C D e\nb c d e\nc d e"),
        (2, "p q"),
        (2, "p q"),
        (3, "q p"),
        (4, "r s\np q"),
        (4, "t u"),
        (5, None),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows), "version", "lines", "_details_0", "n_removed_lines"
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed_lines") == [
        (None, "v w", 2),
        (-1, "a b c d\n\nc d e", 2),
        (2, "p q", 0),
        (2, "p q", 0),
        (3, "", 1),
        (4, "r s", 1),
        (4, "t u", 0),
        (5, None, 0),
    ]
    assert set(collect_sorted_rows(result, "version", "lines", "_details_0")) == {
        ("mine",) * 3
    }


def test_deduplicates_across_rows_with_null_ids(spark):
    rows = [(None, f"own{n}\na b c d e f g h v{n}") for n in range(20)]
    result = collect_sorted_rows(
        dedup_lines(make_documents(spark, rows)), "n_removed_lines", "text"
    )
    assert [num_removed for num_removed, _ in result] == [0] + [1] * 19
    assert {text.split()[0] for _, text in result} == {f"own{n}" for n in range(20)}


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert collect_sorted_rows(dedup_lines(make_documents(spark, rows))) == [
        (*row, 0) for row in rows
    ]


def test_borderline_duplicates_do_not_cause_quadratic_join(spark, monkeypatch):
    rng = random.Random(5)
    join_row_counts = []
    original_join = line_dedup.skew_join

    def make_near_duplicate(doc_id):
        edit_positions = rng.sample(range(60), 4)
        return " ".join(
            f"own{doc_id}x{pos}" if pos in edit_positions else f"word{pos}"
            for pos in range(60)
        )

    def spy_join(*args):
        result = original_join(*args)
        join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(line_dedup, "skew_join", spy_join)
    rows = [(doc_id, make_near_duplicate(doc_id)) for doc_id in range(400)]
    expected = brute_force(rows, 0.8)
    assert 0 < sum(num_removed for *_, num_removed in expected) < len(rows) - 1
    assert collect_sorted_rows(dedup_lines(make_documents(spark, rows))) == expected
    assert max(join_row_counts) <= len(rows)
