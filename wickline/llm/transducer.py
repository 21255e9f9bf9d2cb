"""Count byte-level BPE tokens with a deterministic finite-state transducer.

The transducer consumes one byte per step and emits the change in the running token count: 1 for a
new token, or 0 or less when the byte completes merges. It relies on the fact that a token sequence
is the BPE encoding of its text if and only if every adjacent pair encodes to itself. The last token
of a prefix is therefore determined by a bounded lookback, which serves as the state. See Berglund,
Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).

Texts are split into chunks that are processed in parallel. Each chunk maps its possible entry
states to an exit state and a count, and a parallel prefix scan composes these maps. Transitions are
compiled lazily, since a corpus uses only a small fraction of the full transducer.
"""

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from wickline.llm import corpus, tokens

CHUNK_BYTES = 128
_MOST_STATES = 250_000
_FEW_TOKENS = 24
_START, _ANY, _UNCOMPILED = 0, -1, 0
_LETTER, _NUMBER, _OTHER, _BLANK = 1, 2, 3, 4
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

# A partial match of the last token: (prefix bytes, previous token, tokens emitted since).
Attempt = tuple[bytes, int, int]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, UTF-8 size ``n_bytes`` and token count ``n_tokens`` for each document.

    ``tokenizer_path`` must point to a byte-level BPE tokenizer in the tokenizers library's JSON
    format; other types are rejected. No tokens are added to a text, a special token's string counts
    as one token, and null or empty text counts as zero. ``chunk_bytes`` does not affect the counts.
    """
    definition = tokens.read_definition(docs.sparkSession, tokenizer_path)
    _validate_byte_level_tokenizer(json.loads(definition))
    get_counter = corpus.cache_per_worker(docs.sparkSession, TokenCounter, definition)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(corpus.flatten(batch["text"])[1]),
                    "n_tokens": get_counter().count(batch["text"], chunk_bytes),
                }
            )

    texts_df = tokens.with_valid_text(corpus.select_texts(docs))
    return texts_df.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Counts tokens by splitting text into words and resetting the transducer at each word."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._machine = Transducer(config["model"])
        special_tokens = sorted(
            (t["content"].encode() for t in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._kinds = np.zeros(0x110000, np.uint8)

    def count(self, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
        """Return the number of tokens in each text."""
        splits = [
            self._special.split(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        segments = [segment for text_segments in splits for segment in text_segments]
        data = b"".join(segments)
        offsets = np.cumsum([0, *map(len, segments)])
        resets = self._word_starts(data, offsets)
        data = np.frombuffer(data, np.uint8)

        totals = np.zeros(len(data) + 1, np.int64)
        state = _START
        for start in range(0, len(data), 2 * corpus.SLICE_BYTES):
            block = slice(start, start + 2 * corpus.SLICE_BYTES)
            state = self._machine.trim(state)
            counts, state = _scan(
                self._machine, state, data[block], resets[block], chunk_bytes
            )
            totals[1:][block] = totals[start] + counts
        n_segments = np.array([*map(len, splits)])
        return (
            np.diff(totals[offsets[np.append(0, n_segments.cumsum())]]) + n_segments - 1
        )

    def _word_starts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return a byte mask of word starts, emulating the split regex from adjacent characters."""
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        chars = np.frombuffer((data.decode() + "  ").encode("utf-32-le"), "<u4")
        classes = self._kinds_of(chars)
        n_chars = len(char_offsets)
        is_boundary = np.zeros(n_chars + 3, bool)
        is_boundary[char_offsets.searchsorted(offsets)] = True

        # A word is a run of one character class with an optional leading space. The last character
        # of a whitespace run is split off so that it can prefix the next word.
        starts = is_boundary.copy()
        is_space = classes == _BLANK
        starts[1 : n_chars + 2] |= (classes[1:] != classes[:-1]) & (
            chars[:-1] != ord(" ")
        )
        starts[: n_chars + 1] |= (
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : n_chars + 2]
        )
        apostrophes = np.flatnonzero((chars == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS if len(apostrophes) else ():
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (chars[matches + i] == ord(letter)) & ~is_boundary[matches + i]
                ]
            starts[matches + 1], starts[matches + len(suffix) + 1] = False, True
        resets = np.zeros(len(data), bool)
        resets[char_offsets] = starts[:n_chars]
        return resets

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes come from the tokenizers library, to match its Unicode version, and are cached.
        """
        classes = self._kinds[code_points]
        if classes.all():
            return classes
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == 0]).tolist():
            probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matching_classes = (
                kind
                for kind, probe in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _BLANK)
        return self._kinds[code_points]


class Transducer:
    """A lazily compiled transducer for one vocabulary. Each state is a tuple of active attempts.

    Each transition table entry packs the next state and the emitted count. A byte is assigned a
    table column when first seen.
    """

    def __init__(self, model: dict) -> None:
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        remapped = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(b): b for b in printable} | {
            chr(256 + n): b for n, b in enumerate(remapped)
        }
        token_bytes = {
            token: bytes(map(char_to_byte.get, token)) for token in char_to_byte
        }
        self._ids = {bytes([byte]): byte for byte in range(256)}
        self._halves: list[tuple[int, int]] = [(-1, -1)] * 256
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token_bytes[left + right] = token_bytes[left] + token_bytes[right]
            self._ids[token_bytes[left + right]] = len(self._halves)
            self._halves.append(
                (self._ids[token_bytes[left]], self._ids[token_bytes[right]])
            )
        # Token IDs are assigned in merge order, so an ID is also a merge rank.
        self._merged = {pair: token for token, pair in enumerate(self._halves)}
        self._longer: dict[bytes, list[int]] = {}
        for text, token in self._ids.items():
            for prefix_len in range(1, len(text)):
                self._longer.setdefault(text[:prefix_len], []).append(token)
        self._columns, self._bytes = np.full(256, -1), []
        self._clear()

    def trim(self, state: int) -> int:
        """Clear the state cache if it has reached its limit, and return ``state``'s current ID."""
        if len(self._states) < _MOST_STATES:
            return state
        attempts = self._states[state]
        self._clear()
        return self._number(attempts)

    def columns(self, data: np.ndarray) -> np.ndarray:
        """Return the transition table column for each byte, adding columns for unseen bytes."""
        for byte in np.flatnonzero(
            (np.bincount(data, minlength=256) > 0) & (self._columns < 0)
        ):
            self._columns[byte] = len(self._bytes)
            self._bytes.append(bytes([byte]))
        if (n_missing := len(self._bytes) - self._table.shape[1]) > 0:
            self._table = np.pad(self._table, ((0, 0), (0, n_missing + 8)))
        return self._columns.astype(np.uint8)[data]

    def step(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance a batch of states by one byte and return the next states and emitted counts."""
        flat_indices = states * self._table.shape[1] + columns
        entries = self._table.take(flat_indices)
        if not entries.all():
            for flat_index in np.unique(flat_indices[entries == _UNCOMPILED]).tolist():
                state, column = divmod(flat_index, self._table.shape[1])
                attempts, emitted = self._compile(
                    self._states[state], self._bytes[column]
                )
                entry = self._number(attempts) << 8 | 2 - emitted
                self._table[state, column] = entry
            entries = self._table.take(flat_indices)
        return entries >> 8, 2 - (entries & 0xFF)

    def _clear(self) -> None:
        self._states: list[tuple[Attempt, ...]] = []
        self._numbers: dict[tuple[Attempt, ...], int] = {}
        self._shared: dict[Attempt, Attempt | None] = {}
        self._table = np.zeros((1024, len(self._bytes)), np.int32)
        self._number(((b"", _ANY, 0),))

    def _number(self, attempts: tuple[Attempt, ...]) -> int:
        if attempts not in self._numbers:
            self._numbers[attempts] = len(self._states)
            self._states.append(attempts)
            if len(self._states) > len(self._table):
                self._table = np.pad(self._table, ((0, len(self._table) // 2), (0, 0)))
        return self._numbers[attempts]

    def _compile(
        self, attempts: tuple[Attempt, ...], byte: bytes
    ) -> tuple[tuple[Attempt, ...], int]:
        """Compute the next state and emitted count for one transition.

        Exactly one attempt completes a token that is compatible with its previous token.
        """
        extended = [
            (prefix + byte, prev_token, count) for prefix, prev_token, count in attempts
        ]
        for prefix, prev_token, count in extended:
            if (token := self._ids.get(prefix)) is not None and self._may_follow(
                prev_token, token
            ):
                emitted = 1 - count
                break
        active = (
            self._reduced((prefix, prev_token, count + emitted))
            for prefix, prev_token, count in extended
            if prefix in self._longer
        )
        return (*filter(None, active), (b"", token, 0)), emitted

    def _reduced(self, attempt: Attempt) -> Attempt | None:
        """Prune an infeasible attempt or drop its irrelevant previous token, to limit states."""
        if attempt not in self._shared:
            prefix, prev_token, count = self._shared[attempt] = attempt
            if len(completions := self._longer[prefix]) <= _FEW_TOKENS:
                allowed = [self._may_follow(prev_token, token) for token in completions]
                if all(allowed) or not any(allowed):
                    self._shared[attempt] = (
                        (prefix, _ANY, count) if allowed[0] else None
                    )
        return self._shared[attempt]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether a token pair encodes to itself: no cross-boundary merge applies first."""
        if left == _ANY:
            return True
        next_rank = len(self._halves)
        while self._merged.get((left, right), next_rank) >= next_rank:
            if left < 256 and right < 256:
                return True
            if left > right:
                next_rank, left = left, self._halves[left][1]
            else:
                next_rank = right + 1
                right = self._halves[right][0]
        return False


def _scan(
    transducer: Transducer,
    initial_state: int,
    data: np.ndarray,
    resets: np.ndarray,
    width: int,
) -> tuple[np.ndarray, int]:
    """Return the cumulative token count after each byte, and the final state."""
    n_chunks = -(-len(data) // width)
    padding = (0, n_chunks * width - len(data))
    columns = np.pad(transducer.columns(data), padding).reshape(-1, width).T.copy()
    resets = np.pad(resets, padding).reshape(-1, width).T.copy()
    sizes = np.minimum(len(data) - width * np.arange(n_chunks), width)

    # Only a chunk's head, the bytes before its first reset, depends on the entry state.
    head_sizes = np.where(resets.any(axis=0), resets.argmax(axis=0), sizes)
    all_chunks = np.arange(n_chunks)
    tail_counts, tail_exits = _run_transducer(
        transducer,
        np.full(n_chunks, _START),
        all_chunks,
        head_sizes,
        sizes,
        columns,
        resets,
    )

    # Each possible exit state of a chunk is an entry state of the next. Only long words need
    # more than one iteration.
    chunks = all_chunks
    states = np.append(initial_state, tail_exits[:-1])
    visited, results = np.empty(0, np.int64), []
    while len(chunks):
        head_counts, head_exits = _run_transducer(
            transducer,
            states,
            chunks,
            np.zeros_like(chunks),
            head_sizes[chunks],
            columns,
            resets,
        )
        results.append(
            (
                head_counts,
                np.where(
                    head_sizes[chunks] < sizes[chunks], tail_exits[chunks], head_exits
                ),
            )
        )
        visited = np.append(visited, chunks << 32 | states)
        successors = (chunks + 1 << 32 | results[-1][1])[chunks + 1 < n_chunks]
        chunks, states = np.divmod(np.setdiff1d(successors, visited), 1 << 32)
    head_counts, exits = (np.concatenate(arrays, axis=-1) for arrays in zip(*results))

    # Link each (chunk, entry state) pair to its successor and compose the maps by pointer doubling.
    order = np.argsort(visited)
    jump = order.take(
        visited[order].searchsorted((visited >> 32) + 1 << 32 | exits), mode="clip"
    )
    path = np.zeros(1, np.int64)
    while len(path) < n_chunks:
        path = np.append(path, jump[path])
        jump = jump[jump]
    path = path[:n_chunks]
    counts = (
        (tail_counts + head_counts[:, path])
        .T.ravel()[: len(data)]
        .cumsum(dtype=np.int64)
    )
    return counts, int(exits[path[-1]])


def _run_transducer(
    transducer: Transducer,
    states: np.ndarray,
    chunks: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    columns: np.ndarray,
    resets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a byte range of each chunk in lockstep; return per-step counts and final states."""
    states = states.astype(np.int64)
    emitted = np.zeros((len(columns), len(chunks)), np.int8)
    for pos in range(ends.max()):
        active = np.flatnonzero((starts <= pos) & (pos < ends))
        current = np.where(resets[pos, chunks[active]], _START, states[active])
        states[active], emitted[pos, active] = transducer.step(
            current, columns[pos, chunks[active]]
        )
    return emitted, states


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or model["type"] != "BPE"
        or any(model.get(option) for option in unsupported)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in definition["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
