"""Count the tokens of each text under a unigram language model.

The best segmentation of a prefix does not depend on what follows it, so each task inserts its
distinct pre-tokens into a trie, computes the forward (Viterbi) score once per node, and reads the
token count from each terminal node. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from stockweave.llm.arrays import segment_sums
from stockweave.llm.corpus import text_or_empty
from stockweave.llm.word_hashes import split_batches

WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0
_TEXT_BYTES_PER_TRIE = 16 << 20


def load_piece_scores(model_file: str) -> dict[str, float]:
    """Load the log-probability of each non-special piece in a SentencePiece vocabulary.

    Unigram models store these directly. BPE models only store ranks, so their log-probabilities are
    estimated with Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    total = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -log(rank * total) for rank, piece in enumerate(scores, 1)}


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_tokens``, the length of the text's most likely segmentation into pieces.

    A pre-token is a word prefixed with ``WORD_START``. An out-of-vocabulary character falls back to
    one token per UTF-8 byte, and ties between segmentations go to the shortest. Rows are counted
    independently and without truncation; a null, empty or blank text has no tokens. An existing
    ``n_tokens`` column is replaced.
    """
    scores_broadcast = docs.sparkSession.sparkContext.broadcast(dict(piece_scores))

    @arrow_udf("long")
    def unigram_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = None
        for texts in batches:
            matcher = matcher or _PieceMatcher(scores_broadcast.value)
            chunks = split_batches(
                [pa.record_batch({"text": texts})], _TEXT_BYTES_PER_TRIE
            )
            counts = [
                _count_tokens_per_text(chunk["text"], matcher) for chunk in chunks
            ]
            yield pa.chunked_array(counts, pa.int64()).combine_chunks()

    return docs.withColumn("n_tokens", unigram_tokens(text_or_empty()))


class _AutomatonState(dict):
    """An automaton state that maps each character to the next state, caching transitions.

    ``text`` is the longest suffix of the input that is a prefix of some piece. ``endings`` lists
    the length, score and token count of each piece that ends at this state.
    """

    def __init__(
        self, text: str, endings: list[tuple[int, float, int]], matcher: _PieceMatcher
    ) -> None:
        self.text = text
        self.endings = endings
        self._matcher = matcher

    def __missing__(self, character: str) -> _AutomatonState:
        self[character] = next_state = self._matcher.state_after(self.text + character)
        return next_state


class _PieceMatcher:
    """A lazily built Aho-Corasick automaton over the vocabulary pieces."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[: n + 1] for piece in scores for n in range(len(piece))
        }
        self._states: dict[str, _AutomatonState] = {}
        self.start = _AutomatonState("", [], self)

    def state_after(self, text: str) -> _AutomatonState:
        while len(text) > 1 and text not in self._beginnings:
            text = text[1:]
        if text not in self._states:
            suffixes = [text[-n:] for n in range(1, len(text) + 1)]
            endings = [
                (len(suffix), self._scores[suffix], 1)
                for suffix in suffixes
                if suffix in self._scores
            ]
            if text[-1] not in self._scores:
                endings.append((1, self._unknown, len(text[-1].encode())))
            self._states[text] = _AutomatonState(text, endings, self)
        return self._states[text]


def _count_tokens_per_text(texts: pa.Array, matcher: _PieceMatcher) -> np.ndarray:
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.values.dictionary_encode()
    order = pc.sort_indices(dict_encoded.dictionary)
    counts = np.zeros(len(order), np.int64)
    counts[order.to_numpy()] = [
        *_iter_word_token_counts(
            dict_encoded.dictionary.take(order).to_pylist(), matcher
        )
    ]
    return segment_sums(
        counts[dict_encoded.indices.to_numpy()], word_lists.offsets.to_numpy()
    )


def _iter_word_token_counts(
    sorted_words: Iterable[str], matcher: _PieceMatcher
) -> Iterator[int]:
    """Insert the words into a trie and yield the token count at each word's terminal node.

    Each node stores the forward score and token count of its prefix. Sorted input never revisits a
    branch, so only the path to the most recent terminal node is kept.
    """
    path, previous = [(0.0, 0, matcher.start)], ""
    for word in sorted_words:
        pre_token = word and WORD_START + word
        prefix_length = 0
        for character, previous_character in zip(pre_token, previous):
            if character != previous_character:
                break
            prefix_length += 1
        del path[prefix_length + 1 :]
        state = path[-1][2]
        for character in pre_token[prefix_length:]:
            state = state[character]
            best_score = -inf
            best_tokens = 0
            for length, piece_score, piece_tokens in state.endings:
                score, tokens, _ = path[-length]
                score = score + piece_score
                tokens = tokens + piece_tokens
                if score > best_score or (score == best_score and tokens < best_tokens):
                    best_score, best_tokens = score, tokens
            path.append((best_score, best_tokens, state))
        previous = pre_token
        yield path[-1][1]
