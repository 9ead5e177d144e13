import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockweave.llm.corpus import read_documents, resolve_tokenizer_path
from stockweave.llm.packing import assemble_sequences, pack_pieces
from stockweave.llm.packing_plan import (
    fit_pattern_counts,
    enumerate_patterns,
    plan_slots,
)
from stockweave.llm.queries import pattern_packing
from stockweave.llm.tokenizing import tokenize_into_pieces
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_extra_columns


def expected_pieces(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()


def count_sequences(placements, capacity):
    """Count sequences in (sequence, offset, length) rows; assert no gaps, overlaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def plan_placements(lengths, capacity):
    return [
        (
            slot.first_sequence + sequence_index,
            slot.offset + position * slot.length,
            slot.length,
        )
        for slot in plan_slots(
            np.bincount(np.array(lengths, int), minlength=capacity + 1)
        )
        for sequence_index, position in (
            divmod(n, slot.per_sequence) for n in range(slot.pieces)
        )
    ]


@given(st.lists(st.integers(1, 24), max_size=80))
@settings(deadline=None, max_examples=60)
def test_plan_places_every_piece_exactly_once(lengths):
    placements = plan_placements(lengths, 24)
    count_sequences(placements, 24)
    assert sorted(length for *_, length in placements) == sorted(lengths)


def test_pattern_packing_beats_best_fit_decreasing():
    # Best-fit decreasing needs 1,100 sequences for these lengths.
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1_200
    histogram = np.bincount(lengths, minlength=101)
    patterns = enumerate_patterns(histogram)
    assert (
        patterns.tolist() == [[51, 26, 23]]
        and fit_pattern_counts(patterns, histogram) >= 600
    )
    assert count_sequences(plan_placements(lengths, 100), 100) <= 950


def test_large_plan_has_minimal_padding():
    rng = random.Random(0)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(50_000)]
    assert (
        count_sequences(plan_placements(lengths, 4096), 4096)
        <= 1.002 * sum(lengths) / 4096
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_and_assemble_into_sequences(cluster, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "a ^ b^ <|endoftext|>c It's ΟΔΟΣ é ́ 12,5"]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    docs = with_extra_columns(make_documents(cluster, rows), "piece", "ids", "length")
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(vocabulary), 64, 1)
    packed = pack_pieces(
        with_extra_columns(pieces, "offset", "row", "rank", "group"), 64, group_rows=9
    )
    assert collect_sorted_rows(packed, *pieces.columns) == list(
        expected_pieces(rows, vocabulary, 64)
    )
    assert set(collect_sorted_rows(packed, "row", "rank", "group", "`a.b`")) == {
        ("mine",) * 4
    }
    count_sequences(collect_sorted_rows(packed, "sequence_id", "offset", "length"), 64)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packs_sample_with_minimal_padding(spark, sample):
    folder = sample("sf0.01")
    packed = pattern_packing(spark, folder)
    rows = collect_sorted_rows(read_documents(spark, folder))
    pieces = list(expected_pieces([row[:2] for row in rows], "word_bpe_49k.json", 4096))
    assert [row[:5] for row in collect_sorted_rows(packed)] == [
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    ]
    num_sequences = count_sequences(
        collect_sorted_rows(packed, "sequence_id", "offset", "length"), 4096
    )
    assert num_sequences <= 1.01 * sum(piece[3] for piece in pieces) / 4096


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces = tokenize_into_pieces(
        make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 8, 1
    )
    assert collect_sorted_rows(pack_pieces(pieces, 8)) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.sql("VALUES (1, 0, 9), (2, 0, null) t(doc_id, piece, length)"), 8
        )
