"""Vectorized 64-bit word hashing for text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockweave.llm.arrays import from_blobs, mix64, chunk_by_weight

_SPACE, _LINE_FEED = b" \n"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Word hashes in document order, with the offsets of each text and line into that array."""

    hashes: np.ndarray
    text_bounds: np.ndarray
    line_bounds: np.ndarray
    lines_per_text: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the byte size of ``text`` to bound memory per task."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for chunk in chunk_by_weight(sizes, target_bytes):
            yield batch[chunk]


def hash_words(texts: pa.Array, separators: str = string.whitespace) -> HashedWords:
    """Lowercase ASCII letters, tokenize on line feeds and ASCII ``separators``, and hash words."""
    inline_separators = separators.replace("\n", "")
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + inline_separators).encode(),
        (string.ascii_lowercase + " " * len(inline_separators)).encode(),
    )
    newline_args = [pa.scalar(text, texts.type) for text in ("", "\n")]
    raw, text_starts = from_blobs(
        pc.binary_join_element_wise(texts, *newline_args), np.uint8
    )
    normalized = raw.tobytes().translate(translation_table) + b" " * 8
    data = np.frombuffer(normalized, np.uint8)

    is_line_feed = data == _LINE_FEED
    boundaries = np.flatnonzero(np.diff(is_line_feed | (data == _SPACE), prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    line_ends = np.flatnonzero(is_line_feed)
    return HashedWords(
        hashes=_hash_spans(normalized, starts, ends - starts),
        text_bounds=np.searchsorted(starts, text_starts),
        line_bounds=np.append(0, np.searchsorted(starts, line_ends)),
        lines_per_text=np.diff(np.searchsorted(line_ends, text_starts)),
    )


def hash_grams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram of words at ``offsets`` from each position, zero-padding past the end."""
    padded = np.append(hashes, np.zeros(max(offsets), np.uint64))
    grams = np.full(
        len(hashes), sum(1 << offset % 63 for offset in offsets) % 2**64, np.uint64
    )
    for offset in offsets:
        grams *= _GOLDEN_RATIO
        grams += padded[offset : offset + len(hashes)]
    return mix64(grams)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all spans in vectorized 8-byte blocks; the few long spans are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    first_blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * _GOLDEN_RATIO)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
