"""Vectorized tokenization of text batches into byte spans, and 64-bit word and shingle hashing."""

from typing import NamedTuple

import numpy as np
import xxhash

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTER_OR_DIGIT = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """Byte spans of words. The slice ``first[i]:first[i + 1]`` selects the spans of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(is_word_byte: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the maximal runs of word bytes within each text delimited by ``offsets``."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_lanes: int
) -> np.ndarray:
    """Pack the leading bytes of each span into ``n_lanes`` zero-padded uint64 values."""
    lane_offsets = 8 * np.arange(n_lanes)
    lanes = sliding_uint64_windows(data)[
        np.minimum(starts[:, None] + lane_offsets, len(data))
    ]
    return lanes & _LOW_BYTE_MASKS[(lengths[:, None] - lane_offsets).clip(0, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's bytes."""
    lanes = sliding_uint64_windows(data)
    lengths = ends - starts
    hashes = splitmix64_finalize(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER
        ^ lanes[starts] & _LOW_BYTE_MASKS[lengths.clip(0, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        lane = lanes[starts[pending] + offset] & _LOW_BYTE_MASKS[remaining.clip(0, 8)]
        hashes[pending] = splitmix64_finalize(hashes[pending] ^ lane)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def hash_shingles(
    hashes: np.ndarray, word_offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Hash each text's ``width``-word shingles. A shorter, non-empty text yields one shingle."""
    counts = np.diff(word_offsets)
    padded = np.zeros(len(hashes) + (width - 1) * (len(counts) + 1), np.uint64)
    shifts = np.arange(len(counts)) * (width - 1)
    padded[np.arange(len(hashes)) + np.repeat(shifts, counts)] = hashes
    n_windows = len(padded) - width + 1
    shingles = padded[:n_windows]
    for step in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + padded[step : step + n_windows]
    shingles = splitmix64_finalize(shingles)
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return [
        shingles[i : i + n]
        for i, n in zip((word_offsets[:-1] + shifts).tolist(), n_shingles.tolist())
    ]


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each value in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
