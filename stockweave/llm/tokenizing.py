"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockweave.llm import arrays
from stockweave.llm.corpus import select_versioned_texts
from stockweave.llm.word_hashes import split_batches

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 1_000_000
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?)"#$%&*'
_PROBE_TEXT = " A probe,  isn't\tit?\n\nÉté \u0301x 12 3.5\r\n\x0b(end)\x0c. "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each piece of each row.

    Each document is encoded with the given ``tokenizers`` file, and ``end_id`` is appended. Only
    documents longer than ``max_length`` tokens are split, into pieces of that length plus a
    remainder. ``start`` is the piece's token offset within the document, and ``ids`` holds
    little-endian unsigned 32-bit integers.

    A null or empty text yields only ``end_id``. Every row is tokenized, even if its id is null or
    duplicated. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, 16 << 20):
            encoder = encoder or _CachingEncoder(tokenizer_broadcast.value)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            lengths = np.diff(bounds) + 1
            piece_counts = -(-lengths // max_length)
            row_idx = arrays.segment_ids(piece_counts)
            piece_idx = arrays.concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                lengths[row_idx] - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": piece_lengths,
                    "ids": arrays.to_blobs(
                        ids, arrays.lengths_to_bounds(piece_lengths)
                    ),
                }
            )

    return (
        select_versioned_texts(docs)
        .drop("version")
        .mapInArrow(tokenize_batches, _PIECES_SCHEMA)
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word.

    Caching applies only if the tokenizer encodes words independently and ignores whitespace. If it
    is also case-insensitive and splits off punctuation, an alphabetic word is reduced to its stem
    (lowercased, without trailing punctuation) and passed directly to the tokenizer's model. Both
    properties are detected with probe inputs.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._word_by_word = self._ids(_PROBE_TEXT) == [
            *chain(*map(self._ids, _PROBE_TEXT.split()))
        ]
        self._spelling = self._spell_letters() if self._word_by_word else {}
        self._words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if not self._word_by_word:
            return arrays.from_blobs(self._through_tokenizer(texts), _TOKEN_ID_DTYPE)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.values.dictionary_encode()
        words = dict_encoded.dictionary
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = self._are_plain(stems)
        prefixes = pc.if_else(is_plain, pc.utf8_lower(stems), words)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        part_ids = self._recall(pa.concat_arrays([prefixes, suffixes]))
        ids_per_word = pc.binary_join_element_wise(
            part_ids[: len(words)], part_ids[len(words) :], b""
        )
        ids, bounds = arrays.from_blobs(
            ids_per_word.take(dict_encoded.indices), _TOKEN_ID_DTYPE
        )
        return ids, bounds[word_lists.offsets.to_numpy()]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            retained = slice(_WORD_CACHE_SIZE // 2)
            self._words, self._known_ids = (
                self._words[retained],
                self._known_ids[retained],
            )
        # Dictionary encoding preserves first-appearance order, so cached words keep their indices.
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        is_plain = self._are_plain(new_words)
        id_groups = [
            self._through_model(new_words.filter(is_plain)),
            self._through_tokenizer(new_words.filter(~is_plain)),
        ]
        new_ids = pa.concat_arrays(id_groups).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )
        self._words = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_alphabetic = pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        return is_alphabetic.to_numpy(zero_copy_only=False) & bool(self._spelling)

    def _spell_letters(self) -> dict[int, str]:
        """Build a translation table from each lowercase letter to its normalized form.

        The table is empty if stems cannot be encoded independently.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        has_plain_token = not all(
            token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        if normalizer is None or pre_tokenizer is None or has_plain_token:
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS.lower()
        }
        stem = _LETTERS.lower().translate(char_map)
        is_valid = all(
            pre_tokenize(_LETTERS + suffix) == [stem, *pre_tokenize(suffix)]
            for suffix in ["", *_PUNCTUATION]
        )
        return char_map if is_valid else {}

    def _through_model(self, stems: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        normalized = (
            stem.translate(self._spelling)
            for stem in stems.to_numpy(zero_copy_only=False)
        )
        return _encodings_to_blobs(
            [token.id for token in tokenize(stem)] for stem in normalized
        )

    def _through_tokenizer(self, texts: pa.Array) -> pa.Array:
        return _encodings_to_blobs(map(self._ids, texts.to_pylist()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _encodings_to_blobs(encodings: Iterable[list[int]]) -> pa.Array:
    ids, bounds = array("I"), [0]
    for encoding in encodings:
        ids.fromlist(encoding)
        bounds.append(len(ids))
    return arrays.to_blobs(np.array(ids, _TOKEN_ID_DTYPE), np.array(bounds))
