"""Gap-weighted subsequence kernels over characters and words, with Nystroem approximation.

Word similarity is based on shared four-character subsequences, including word boundary markers.
Each skipped character decays a subsequence's weight, so the kernel is robust to character
insertions. Sentence similarity is computed the same way from two- and three-word subsequences.
See Lodhi et al., "Text Classification using String Kernels" (2002), and Cancedda et al.,
"Word-Sequence Kernels" (2003).
"""

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from wickline.llm.words import concat_ranges, splitmix64_finalize

ORDER, MOST_SKIPPED, DECAY = 4, 3, 0.7
_BOUNDARY_CHAR = ord(" ")
_CHUNK_WORDS = 2048
_CHUNK_SENTENCES = 1024
_PATTERNS = np.array(
    [(0, *rest) for rest in combinations(range(1, ORDER + MOST_SKIPPED), ORDER - 1)]
)

# A chunk of strings: their indices, then their sparse feature vectors as ``(row, code, value)``.
Chunk = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Spans(NamedTuple):
    """Words stored as start and end offsets into a shared byte array."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(words: list[bytes]) -> "Spans":
        offsets = np.cumsum([0, *map(len, words)])
        return Spans(
            np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:]
        )

    def pick(self, selection: np.ndarray) -> "Spans":
        return Spans(self.data, self.starts[selection], self.ends[selection])

    def listed(self) -> list[bytes]:
        return [
            self.data[a:b].tobytes()
            for a, b in zip(self.starts.tolist(), self.ends.tolist())
        ]


class Landmarks:
    """Nystroem basis that maps strings to features whose dot products approximate the kernel.

    Each landmark sums the feature vectors of the strings assigned to it by ``landmark_ids``, so any
    number of strings can contribute to a fixed-size basis.
    """

    def __init__(self, chunks: Iterable[Chunk], landmark_ids: np.ndarray) -> None:
        triplets = [
            (landmark_ids[indices[row]], code, value)
            for indices, row, code, value in chunks
        ]
        landmark_idx, codes, values = map(np.concatenate, zip(*triplets))
        self.codes, column = np.unique(codes, return_inverse=True)
        order = np.argsort(column, kind="stable")
        self._column = column[order]
        self._owner = landmark_idx[order]
        self._values = values[order]
        self._firsts = np.searchsorted(self._column, np.arange(len(self.codes) + 1))
        self._size = int(landmark_ids.max()) + 1
        groups = np.split(
            np.argsort(landmark_idx), np.bincount(landmark_idx).cumsum()[:-1]
        )
        landmark_chunks = (
            (landmark_idx[idx[:1]], 0 * idx, codes[idx], values[idx])
            for idx in groups
            if len(idx)
        )
        eigvals, eigvecs = np.linalg.eigh(
            self.kernel(landmark_chunks, self._size).astype(np.float64)
        )
        above_tol = eigvals > 1e-4
        self._whitening = (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])).astype(
            np.float32
        )

    def kernel(self, chunks: Iterable[Chunk], n_strings: int) -> np.ndarray:
        """Compute the kernel matrix between ``n_strings`` strings and the landmarks."""
        result = np.zeros((n_strings, self._size), np.float32)
        for indices, row, code, value in chunks:
            is_known, column = _lookup_codes(self.codes, code)
            counts = np.diff(self._firsts)[column]
            entry_idx = np.repeat(self._firsts[column], counts) + concat_ranges(counts)
            flat_idx = (
                np.repeat(row[is_known], counts) * self._size + self._owner[entry_idx]
            )
            products = np.repeat(value[is_known], counts) * self._values[entry_idx]
            result[indices] = np.bincount(
                flat_idx, products, len(indices) * self._size
            ).reshape(len(indices), -1)
        return result

    def coordinates(self, chunks: Iterable[Chunk], n_strings: int) -> np.ndarray:
        """Compute the Nystroem features of ``n_strings`` strings."""
        return self.kernel(chunks, n_strings) @ self._whitening

    def subsequence_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert linear weights on Nystroem features to weights on the subsequence ``codes``."""
        return np.bincount(
            self._column, self._values * (self._whitening @ weights)[self._owner]
        )


def score_strings(
    chunks: Iterable[Chunk], n_strings: int, codes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each string's dot product with ``weights`` over the sorted subsequence ``codes``."""
    scores = np.zeros(n_strings)
    for indices, row, code, value in chunks if len(codes) else ():
        is_known, column = _lookup_codes(codes, code)
        scores[indices] = np.bincount(
            row[is_known], value[is_known] * weights[column], len(indices)
        )
    return scores


def _lookup_codes(
    codes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``codes``, and their indices there."""
    positions = codes.searchsorted(queries)
    is_known = np.append(codes, -1)[positions] == queries
    return is_known, positions[is_known]


def _subsequence_positions(length: int) -> np.ndarray:
    """Return the positions of every subsequence that skips at most ``MOST_SKIPPED`` characters."""
    positions = (np.arange(length)[:, None, None] + _PATTERNS).reshape(-1, ORDER)
    return positions[positions[:, -1] < length]


def word_subsequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[Chunk]:
    """Yield sparse vectors for sentences given as spans of word hashes. Codes may repeat."""
    for offset in range(0, len(starts), _CHUNK_SENTENCES):
        indices = np.arange(offset, min(offset + _CHUNK_SENTENCES, len(starts)))
        sizes = ends[indices] - starts[indices]
        row = np.repeat(indices - offset, sizes)
        triplets = []
        positions = np.repeat(starts[indices], sizes) + concat_ranges(sizes)
        stops = np.repeat(ends[indices], sizes)
        for n_extra_words in (1, 2):
            for steps in combinations(
                range(1, n_extra_words + MOST_SKIPPED + 1), n_extra_words
            ):
                in_bounds = positions + steps[-1] < stops
                code = hashes[positions[in_bounds]]
                for step in steps:
                    code = (
                        splitmix64_finalize(code) + hashes[positions[in_bounds] + step]
                    )
                value = np.full(len(code), DECAY ** (steps[-1] - n_extra_words))
                triplets.append(
                    (row[in_bounds], (code >> np.uint64(1)).view(np.int64), value)
                )
        yield indices, *map(np.concatenate, zip(*triplets))


def character_subsequences(words: Spans) -> Iterator[Chunk]:
    """Yield L2-normalized sparse vectors of each word's character subsequences."""
    lengths = words.ends - words.starts
    for length in np.unique(lengths).tolist():
        word_idx = np.flatnonzero(lengths == length)
        positions = _subsequence_positions(max(length + 2, ORDER))
        n_skipped = positions[:, -1] - positions[:, 0] + 1 - ORDER
        for offset in range(0, len(word_idx), _CHUNK_WORDS):
            indices = word_idx[offset : offset + _CHUNK_WORDS]
            chars = np.full(
                (len(indices), max(length + 2, ORDER)), _BOUNDARY_CHAR, np.uint8
            )
            chars[:, 1 : length + 1] = words.data[
                words.starts[indices, None] + np.arange(length)
            ]
            codes = chars.take(positions, axis=1).view("<u4")[..., 0].astype(np.int64)
            packed = np.sort(codes << 8 | n_skipped, axis=1)
            is_run_start = np.diff(packed >> 8, prepend=-1) != 0
            run_starts = np.flatnonzero(is_run_start)
            packed = packed.ravel()
            values = np.add.reduceat(
                (DECAY ** np.arange(MOST_SKIPPED + 1))[packed & 0xFF], run_starts
            )
            row = run_starts // len(positions)
            yield (
                indices,
                row,
                packed[run_starts] >> 8,
                values / np.sqrt(np.bincount(row, values**2))[row],
            )
