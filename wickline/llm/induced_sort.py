"""Suffix array and LCP (longest common prefix) array construction by external induced sorting.

Suffixes pass through disk-spilling priority queues as tuples of key, position, tag and preceding
symbol. The tag holds the name of the suffix's equivalence class during substring naming, and its
LCP with the preceding suffix in the final pass. See Nong, Zhang and Chan, "Two Efficient
Algorithms for Linear Time Suffix Array Construction" (2011), and Bingmann, Fischer and Osipov,
"Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *S-type* if it is smaller than the next suffix, and *L-type* otherwise. An *LMS*
(leftmost S-type) suffix is an S-type suffix that follows an L-type one. Every array that grows with
the text spills to disk once it exceeds ``memory`` rows, and is read in chunks or memory-mapped.
"""

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np

KEY, POSITION, TAG, BEFORE = range(4)
MEMORY_ROWS = 1 << 19
_CHUNK_ROWS = 32_768
_COMPARED_PAIRS, _COMPARED_SYMBOLS = 2048, 256
_BLOCKS, _BLOCK_ROWS = 512, 4096


def sorted_suffixes(
    text: np.ndarray, max_lcp: int, memory: int = MEMORY_ROWS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, lcps)`` chunks in descending suffix order.

    ``text`` must have a small alphabet and end with a unique zero sentinel. Each LCP is relative to
    the previous suffix in the output and is capped at ``max_lcp``.
    """
    sorted_lms = _sort_lms_suffixes(text, memory)
    seeds = (
        _make_seed_tuples(
            text,
            sorted_lms[i : i + memory],
            _compute_adjacent_lcp(text, sorted_lms, i, memory, max_lcp),
        )
        for i in range(0, len(sorted_lms), memory)
    )
    for rows in _induce(text, seeds, lambda: _LcpTagger(text, max_lcp), memory):
        yield rows[:, POSITION], rows[:, TAG]


class SpillableArray:
    """An append-only array that spills to disk once it exceeds ``memory`` rows."""

    def __init__(self, dtype: type, memory: int, columns: tuple[int, ...] = ()) -> None:
        self._dtype = dtype
        self._memory = memory
        self._columns = columns
        self._chunks = [np.empty((0, *columns), dtype)]
        self._file: BinaryIO | None = None
        self.size = 0

    def append(self, rows: np.ndarray) -> None:
        self._chunks.append(np.ascontiguousarray(rows, self._dtype))
        self.size += len(rows)
        if self.size > self._memory:
            self._file = self._file or _open_spill_file()
            self._file.writelines(chunk.tobytes() for chunk in self._chunks)
            self._chunks.clear()

    def finish(self) -> np.ndarray:
        """Return all rows as one array, memory-mapped if they were spilled."""
        if self._file is None:
            return np.concatenate(self._chunks)
        with self._file:
            self._file.flush()
            return np.asarray(
                np.memmap(self._file, self._dtype, shape=(self.size, *self._columns))
            )


class SpillingQueue:
    """A monotone priority queue of tuples, with FIFO order among equal keys.

    ``bounds`` range-partition the keys into blocks. Tuples are buffered unsorted per block, spilled
    to disk if needed, and popped one block at a time. Single-key blocks of any size are streamed.
    """

    def __init__(self, bounds: np.ndarray, memory: int) -> None:
        self._bounds, self._memory = bounds, memory
        # Use a key-to-block lookup table when it is small, as it is faster than binary search.
        sizes = np.diff(bounds) if bounds[-1] <= 4 * memory else []
        block_ids = np.arange(len(sizes), dtype=np.min_scalar_type(len(bounds)))
        self._block_of = np.repeat(block_ids, np.array(sizes, int))
        self._blocks: list[list] = [[] for _ in bounds[1:]]
        self._unfiled: list[np.ndarray] = []
        self._file: BinaryIO | None = None
        self._held = 0

    def push(self, rows: np.ndarray) -> None:
        self._unfiled.append(rows)
        self._held += len(rows)
        if self._held > self._memory:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield batches in ascending key order, each with the minimum key that may still be pushed."""
        for chunks, (low, high) in zip(self._blocks, pairwise(self._bounds.tolist())):
            self._file_away()
            while chunks:
                is_single_key = high == low + 1
                count = (
                    1 if is_single_key and isinstance(chunks[0], tuple) else len(chunks)
                )
                rows = _concat_chunks([self._load(chunk) for chunk in chunks[:count]])
                del chunks[:count]
                if is_single_key:
                    for offset in range(0, len(rows), _CHUNK_ROWS):
                        yield rows[offset : offset + _CHUNK_ROWS], low
                else:
                    yield rows.take(_stable_argsort(rows[:, KEY]), axis=0), high
                self._file_away()
        if self._file:
            self._file.close()

    def _file_away(self) -> None:
        if self._unfiled:
            rows, self._unfiled = _concat_chunks(self._unfiled), []
            if len(self._block_of):
                block_ids = self._block_of.take(rows[:, KEY])
            else:
                block_ids = (
                    self._bounds.searchsorted(rows[:, KEY], "right") - 1
                ).astype(np.int16)
            rows = rows.take(np.argsort(block_ids, kind="stable"), axis=0)
            counts = np.bincount(block_ids)
            non_empty = np.flatnonzero(counts)
            spans = np.column_stack(
                [non_empty, counts.cumsum()[non_empty], counts[non_empty]]
            )
            for block_id, end, count in spans.tolist():
                self._blocks[block_id].append(rows[end - count : end].copy())

    def _spill(self) -> None:
        self._file_away()
        self._file = self._file or _open_spill_file()
        self._file.seek(0, os.SEEK_END)
        for chunks in self._blocks:
            buffered = [chunk for chunk in chunks if isinstance(chunk, np.ndarray)]
            if buffered:
                data = np.concatenate(buffered).tobytes()
                chunks[-len(buffered) :] = [(self._file.tell(), len(data))]
                self._file.write(data)
        self._held = 0

    def _load(self, chunk: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(chunk, np.ndarray):
            self._held -= len(chunk)
            return chunk
        self._file.seek(chunk[0])
        data = bytearray(self._file.read(chunk[1]))
        return np.frombuffer(data, self._bounds.dtype).reshape(-1, 4)


class _NoOpTagger:
    """Base tagger for scans that only sort and do not use tags."""

    by_single_keys = False

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Return ascending ranks for sorted rows, with ties only where order does not matter."""
        return np.arange(len(rows))

    def step(
        self, rows: np.ndarray, source_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Finalize the tags of popped ``rows`` in place and return tags for the induced tuples."""
        return keys

    def reverse(self, tags: np.ndarray, next_tags: np.ndarray) -> np.ndarray:
        """Return the tags for the reverse scan. ``next_tags`` holds the tag of each next row."""
        return tags


class _NameTagger(_NoOpTagger):
    """Assigns the same name to suffixes that have the same key and the same successor name."""

    def __init__(self) -> None:
        self._last, self._name = (-1, -1), 0

    def places(self, rows: np.ndarray) -> np.ndarray:
        return np.append(0, self._differ(rows).cumsum())

    def _differ(self, rows: np.ndarray) -> np.ndarray:
        return (rows[1:, KEY] != rows[:-1, KEY]) | (rows[1:, TAG] != rows[:-1, TAG])

    def step(
        self, rows: np.ndarray, source_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        is_new = np.append(
            (rows[0, KEY], rows[0, TAG]) != self._last, self._differ(rows)
        )
        self._last = (rows[-1, KEY], rows[-1, TAG])
        rows[:, TAG] = self._name + is_new.cumsum()
        self._name = rows[-1, TAG]
        return rows[:, TAG].take(source_indices)


class _LcpTagger(_NoOpTagger):
    """Tags each suffix with its LCP.

    The LCP of two suffixes induced into the same bucket is one plus the range minimum of the LCPs
    between the suffixes that induced them.
    """

    by_single_keys = True

    def __init__(self, text: np.ndarray, max_lcp: int) -> None:
        self._text, self._longest = text, max_lcp
        self._least_since = np.zeros(2 * int(text.max()) + 2, np.int64)
        self._last_key = -1
        self._last_position = len(text) - 1

    def step(
        self, rows: np.ndarray, source_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        # A key's first tuple has no induced LCP with its predecessor, so compare them directly.
        if rows[0, KEY] != self._last_key:
            previous = np.array([self._last_position])
            rows[:1, TAG] = common_prefix_lengths(
                self._text, rows[:1, POSITION], previous, self._longest
            )
        self._last_key, self._last_position = rows[-1, KEY], rows[-1, POSITION]

        lcps = np.full(
            len(rows) + 1, self._longest, np.min_scalar_type(self._longest + 1)
        )
        lcps[:-1] = rows[:, TAG]
        running_min = np.minimum(self._least_since, lcps.min())
        tags = np.empty(len(keys), lcps.dtype)
        keys_int16 = keys.astype(np.int16)
        order = np.argsort(keys_int16, kind="stable")
        sorted_keys = keys_int16.take(order)
        bounds = np.append(0, source_indices.take(order) + 1)
        group_starts = (
            np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
        ).tolist()
        for start, end in pairwise([0, *group_starts, len(keys)]) if len(keys) else ():
            key, bounds[start] = sorted_keys[start], 0
            range_min = np.minimum.reduceat(lcps, bounds[start : end + 1])
            range_min[0] = min(range_min[0], self._least_since[key])
            tags[order[start:end]], running_min[key] = range_min[:-1], range_min[-1]
        self._least_since = running_min
        return np.minimum(tags + 1, self._longest)

    def reverse(self, tags: np.ndarray, next_tags: np.ndarray) -> np.ndarray:
        return next_tags


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Compute the LCP of each suffix pair by direct comparison, capped at ``max_lcp``."""
    lengths = np.zeros(len(left), np.int64)
    # Use batches that fit the CPU cache. Most pairs either differ early or match up to the cap.
    for start in range(0, len(left), _COMPARED_PAIRS):
        active, offset = np.arange(start, min(start + _COMPARED_PAIRS, len(left))), 0
        while len(active) and offset < max_lcp:
            step = min(_COMPARED_SYMBOLS if offset else 32, max_lcp - offset)
            lhs, rhs = (
                _extract_windows(text, side[active] + offset, step)
                for side in (left, right)
            )
            matches = lhs == rhs
            first_mismatch = matches.argmin(axis=1)
            is_full_match = matches[:, 0] & (first_mismatch == 0)
            lengths[active] += np.where(is_full_match, step, first_mismatch)
            active, offset = active[is_full_match], offset + step
    return lengths


def _extract_windows(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return ``size`` symbols from each start, padded with the sentinel past the end of the text."""
    if starts.max() + size > len(text):
        needs_padding = starts + size > len(text)
        windows = np.empty((len(starts), size), text.dtype)
        windows[needs_padding] = text.take(
            starts[needs_padding, None] + np.arange(size), mode="clip"
        )
        if not needs_padding.all():
            windows[~needs_padding] = _extract_windows(
                text, starts[~needs_padding], size
            )
        return windows
    # View each window as one void-dtype item so that it is copied in a single operation.
    window_dtype = f"V{size * text.itemsize}"
    window_view = np.ndarray(
        len(text) - size + 1, window_dtype, text, strides=text.strides
    )
    return window_view[starts].view(text.dtype).reshape(len(starts), size)


def _compute_adjacent_lcp(
    text: np.ndarray, order: np.ndarray, start: int, count: int, max_lcp: int
) -> np.ndarray:
    """Compute each suffix's LCP with its predecessor, for ``order[start : start + count]``."""
    positions = order[start : start + count]
    return common_prefix_lengths(
        text, positions, np.append(order[start - 1], positions[:-1]), max_lcp
    )


def _open_spill_file() -> BinaryIO:
    """Open an anonymous temp file in the executor's spill directory. Task retries get their own."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)


def _concat_chunks(chunks: list[np.ndarray]) -> np.ndarray:
    return chunks[0] if len(chunks) == 1 else np.concatenate(chunks)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    Sorting keys with the row index packed into their low bits is faster than an indirect sort.
    """
    shift = len(keys).bit_length()
    packed = np.left_shift(keys, shift, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << shift) - 1
    return packed


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each key's zero-based dense rank and the number of distinct keys."""
    can_pack = int(keys.max()).bit_length() + len(keys).bit_length() < 64
    order = _stable_argsort(keys) if can_pack else np.argsort(keys)
    sorted_keys = keys.take(order)
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = (sorted_keys[1:] != sorted_keys[:-1]).cumsum()
    return ranks, int(ranks[order[-1]]) + 1


def _index_dtype(text: np.ndarray) -> type:
    return np.int32 if len(text) < 1 << 29 else np.int64


def _make_seed_tuples(
    text: np.ndarray, positions: np.ndarray, tags: np.ndarray | int
) -> np.ndarray:
    """Build seeds for an ascending scan. Odd keys sort them after their bucket's induced tuples."""
    rows = np.empty((len(positions), 4), _index_dtype(text))
    rows[:, KEY], rows[:, POSITION], rows[:, TAG] = (
        text.take(positions),
        positions,
        tags,
    )
    rows[:, KEY] += rows[:, KEY] + 1
    rows[:, BEFORE] = text.take(positions - 1)
    return rows


def _scan(
    text: np.ndarray,
    seeds: Iterable[np.ndarray],
    tagger: _NoOpTagger,
    descending: bool,
    memory: int,
) -> Iterator[np.ndarray]:
    """Yield the seeds and all tuples they induce, in order. Induced tuples have even keys."""
    max_symbol = int(text.max())
    index_dtype = _index_dtype(text)

    def to_keys(symbols: np.ndarray) -> np.ndarray:
        return 2 * (max_symbol - symbols if descending else symbols)

    def induce(
        rows: np.ndarray, low: np.ndarray | int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce suffixes with keys in ``[low, high)``; return source row indices and new tuples."""
        keys = to_keys(rows[:, BEFORE])
        # The first suffix's predecessor wraps to the sentinel, whose key is outside every range.
        source_indices = (
            (keys >= low) & (keys < min(high, 2 * max_symbol + (not descending)))
        ).nonzero()[0]
        induced = rows.take(source_indices, axis=0)
        positions = np.subtract(induced[:, POSITION], 1, dtype=np.intp)
        induced[:, KEY], induced[:, POSITION] = keys.take(source_indices), positions
        induced[:, BEFORE] = text.take(positions - 1)
        return source_indices, induced

    sample = to_keys(
        text[:: max(len(text) // _BLOCKS, min(memory, _BLOCK_ROWS))].astype(index_dtype)
    )
    sampled_keys, counts = np.unique(sample, return_counts=True)
    hot_keys = (
        np.arange(2 * max_symbol + 1)
        if tagger.by_single_keys
        else sampled_keys[counts > 1]
    )
    bounds = np.unique(
        np.concatenate(
            [[0, 2 * max_symbol + 2], sampled_keys, hot_keys + 1, hot_keys + 2]
        )
    )
    queue = SpillingQueue(bounds.astype(index_dtype), memory)
    for rows in seeds:
        queue.push(rows)
    for rows, end in queue.drain():
        if rows[0, KEY] < end:
            rows = _induce_within_block(
                rows, lambda level: induce(level, level[:, KEY], end), tagger
            )
        source_indices, induced = induce(rows, end, 2 * max_symbol + 2)
        induced[:, TAG] = tagger.step(rows, source_indices, induced[:, KEY])
        queue.push(induced)
        yield rows


def _induce_within_block(
    rows: np.ndarray, induce: Callable, tagger: _NoOpTagger
) -> np.ndarray:
    """Merge a sorted block with the tuples it induces within its own key range.

    Induced tuples sort after popped tuples with the same key, in the order of their successors.
    That order is computed for all of them at once by pointer doubling along the induction chains.
    """
    levels = [rows]
    successors = [np.arange(len(rows))]
    offset = 0
    while len((result := induce(levels[-1]))[0]):
        successors.append(offset + result[0])
        offset += len(levels[-1])
        levels.append(result[1])
    if len(levels) == 1:
        return rows
    block = np.concatenate(levels)
    successor = np.concatenate(successors)
    initial_ranks = np.append(
        tagger.places(rows), np.full(len(block) - len(rows), len(rows))
    )
    ranks, n_ranks = _dense_ranks(
        block[:, KEY].astype(np.int64) * len(block) + initial_ranks
    )
    for _ in range((len(levels) - 1).bit_length()):
        prev_n_ranks = n_ranks
        ranks, n_ranks = _dense_ranks(ranks * len(block) + ranks.take(successor))
        if n_ranks in (prev_n_ranks, len(block)):
            break
        successor = successor.take(successor)
    block[:, TAG] = ranks
    return block.take(_stable_argsort(ranks), axis=0)


def _induce(
    text: np.ndarray,
    lms_seeds: Iterable[np.ndarray],
    make_tagger: Callable[[], _NoOpTagger],
    memory: int,
) -> Iterator[np.ndarray]:
    """Induce L-type suffixes from LMS seeds in ascending order, then all in descending order.

    The sentinel, which is the smallest suffix, is excluded.
    """
    tagger, l_suffixes = make_tagger(), SpillableArray(_index_dtype(text), memory, (4,))
    for rows in _scan(text, lms_seeds, tagger, False, memory):
        l_suffixes.append(rows.compress(rows[:, KEY] & 1 == 0, axis=0))
    l_suffixes, max_symbol = l_suffixes.finish(), int(text.max())

    def iter_reversed_seeds() -> Iterator[np.ndarray]:
        for end in range(len(l_suffixes), 0, -memory):
            rows = l_suffixes[max(end - memory, 0) : end].copy()
            next_tags = np.append(
                rows[1:, TAG], l_suffixes[min(end, len(l_suffixes) - 1), TAG]
            )
            rows[:, KEY] = 2 * max_symbol - rows[:, KEY] + 1
            rows[:, TAG] = tagger.reverse(rows[:, TAG], next_tags)
            yield rows[::-1]

    return _scan(text, iter_reversed_seeds(), make_tagger(), True, memory)


def _find_lms_positions(text: np.ndarray, memory: int) -> np.ndarray:
    """Return the LMS positions in text order."""
    positions = SpillableArray(np.int64, memory)
    last_run_start = np.array([0])
    last_is_descent = np.array([False])
    for offset in range(0, len(text) - 1, memory):
        chunk = text[offset : offset + memory + 1]
        run_ends = np.flatnonzero(chunk[1:] != chunk[:-1])
        run_starts = np.append(last_run_start, run_ends + offset + 1)
        is_descent = np.append(last_is_descent, chunk[run_ends + 1] < chunk[run_ends])
        positions.append(run_starts[:-1][is_descent[:-1] & ~is_descent[1:]])
        last_run_start = run_starts[-1:]
        last_is_descent = is_descent[-1:]
    positions.append(np.array([len(text) - 1]))
    return positions.finish()


def _sort_lms_suffixes(text: np.ndarray, memory: int) -> np.ndarray:
    """Sort LMS suffixes by naming their substrings and recursing until the names are unique."""
    lms_positions = _find_lms_positions(text, memory)
    chunks = [
        slice(offset, offset + memory)
        for offset in range(0, len(lms_positions), memory)
    ]

    # LMS positions are at least two apart, so position // 2 is a unique slot. Names are assigned
    # in descending substring order, ending with the sentinel.
    name_table = SpillableArray(np.int64, memory)
    for offset in range(0, len(text) // 2 + 1, memory):
        name_table.append(np.zeros(min(memory, len(text) // 2 + 1 - offset)))
    name_table = name_table.finish()
    sorted_lms = SpillableArray(np.int64, memory)
    n_names = 0
    last_tag = -1
    max_symbol = int(text.max())
    for rows in _induce(
        text,
        (_make_seed_tuples(text, lms_positions[c], 0) for c in chunks),
        _NameTagger,
        memory,
    ):
        is_lms = (rows[:, KEY] & 1 == 0) & (
            2 * (max_symbol - rows[:, BEFORE]) < rows[:, KEY]
        )
        if len(rows := rows.compress(is_lms, axis=0)):
            names = n_names + (np.diff(rows[:, TAG], prepend=last_tag) != 0).cumsum()
            name_table[rows[:, POSITION] // 2] = names
            sorted_lms.append(rows[:, POSITION])
            n_names, last_tag = names[-1], rows[-1, TAG]
    name_table[lms_positions[-1] // 2] = n_names + 1

    if n_names + 1 < len(lms_positions):
        reduced_text, sorted_lms = SpillableArray(
            _index_dtype(text), memory
        ), SpillableArray(np.int64, memory)
        for chunk in chunks:
            reduced_text.append(n_names + 1 - name_table[lms_positions[chunk] // 2])
        del name_table
        reduced_text = reduced_text.finish()
        reduced_lms = _sort_lms_suffixes(reduced_text, memory)
        seeds = (_make_seed_tuples(reduced_text, reduced_lms[c], 0) for c in chunks)
        for rows in _induce(reduced_text, seeds, _NoOpTagger, memory):
            sorted_lms.append(lms_positions[rows[:, POSITION]])
    sorted_lms.append(lms_positions[-1:])
    return sorted_lms.finish()[::-1]
