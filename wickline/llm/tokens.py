"""Batch tokenization with the ``tokenizers`` library, using a word cache to avoid repeated work."""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wickline.llm import corpus, words
from wickline.support import files

# The word cache uses 44 MB per worker, regardless of corpus size.
_CACHE_SLOTS = 1 << 20
_CACHED_IDS = 1 << 22
_KEY_BYTES = 24
_BLOCK_BYTES = corpus.SLICE_BYTES * 5 // 4
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_SEPARATORS = " \n.,;:!?*#$%&"
_IS_SEPARATOR = np.array([chr(byte) in _SEPARATORS for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return files.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON on the driver, so executors do not need access to the file."""
    return files.read_text(spark, path)


def with_valid_text(rows: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, since tokenizers require valid UTF-8."""
    return rows.withColumn("text", F.make_valid_utf8("text"))


def encoder(spark: SparkSession, path: str, end_id: int) -> Callable[[], "Encoder"]:
    """Return a function that tasks call to get their worker's cached ``Encoder``."""
    return corpus.cache_per_worker(
        spark, lambda text: Encoder(text, end_id), read_definition(spark, path)
    )


class Encoder:
    """Encodes texts as ``tokenizers`` does, adding no special tokens except a trailing ``end_id``.

    If the tokenizer never merges a word with the following space or punctuation, texts are split at
    those boundaries and token IDs are cached per word. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_spaces(json.loads(definition))
        self._spelling = {
            ord(c): self._spelled(c) for c in f" {_LETTERS}" if self._by_words
        }
        self._end_id = end_id
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._places = np.zeros(_CACHE_SLOTS, np.uint32)
        self._ids = np.zeros(_CACHED_IDS, np.uint32)
        self._n_ids = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and the ``len(texts) + 1`` offsets delimiting the texts."""
        data, offsets = corpus.flatten(texts)
        ids = [np.empty(0, np.uint32)]
        token_offsets = np.zeros(len(offsets), np.int64)
        for boundaries in (
            _iter_word_boundaries(data, offsets)
            if self._by_words
            else [np.unique(offsets)]
        ):
            block_ids, counts = self._encode_words(data, boundaries)
            ids.append(block_ids)
            token_offsets += np.append(0, counts.cumsum()).take(
                boundaries.searchsorted(offsets), mode="clip"
            )
        ids = np.concatenate(ids)
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _encode_words(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words between ``boundaries``; return concatenated IDs and per-word counts."""
        word_array = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        keys, slots = _compute_cache_keys_and_slots(word_array.dictionary)
        starts, counts = np.divmod(self._places[slots].astype(np.int64), 256)
        misses = np.flatnonzero(
            (self._keys[slots] != keys).any(axis=1) | (keys[:, -1] == 0)
        )
        counts[misses] = 0
        cached_ids = _gather_ranges(self._ids, starts, counts)
        starts = counts.cumsum() - counts
        new_ids, counts[misses] = self._tokenize(word_array.dictionary.take(misses))
        starts[misses] = len(cached_ids) + counts[misses].cumsum() - counts[misses]
        self._remember(keys[misses], slots[misses], new_ids, counts[misses])
        word_idx = word_array.indices.to_numpy()
        return (
            _gather_ranges(
                np.append(cached_ids, new_ids), starts[word_idx], counts[word_idx]
            ),
            counts[word_idx],
        )

    def _tokenize(self, uncached_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and counts for cache misses. Plain words go directly to the model."""
        full_encode = self._tokenizer.encode
        model = self._tokenizer.model
        char_map = self._spelling
        ids = [
            (
                [token.id for token in model.tokenize(word.translate(char_map))]
                if char_map and _PLAIN_WORD.fullmatch(word)
                else full_encode(word, add_special_tokens=False).ids
            )
            for word in uncached_words.to_numpy(zero_copy_only=False)
        ]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts

    def _spelled(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return "".join(part for part, _ in parts)

    def _remember(
        self, keys: np.ndarray, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        """Cache words, overwriting their slots. Clear the cache first if the IDs would not fit."""
        cacheable_idx = np.flatnonzero((keys[:, -1] != 0) & (counts < 256))
        slots, first_idx = np.unique(slots[cacheable_idx], return_index=True)
        insert_idx = cacheable_idx[first_idx]
        starts = (counts.cumsum() - counts)[insert_idx]
        counts = counts[insert_idx]
        ids = _gather_ranges(ids, starts, counts)
        if self._n_ids + len(ids) > len(self._ids):
            self._keys[:], self._n_ids = 0, 0
        if len(ids) <= len(self._ids):
            self._keys[slots] = keys[insert_idx]
            self._places[slots] = (
                256 * (self._n_ids + counts.cumsum() - counts) + counts
            )
            self._ids[self._n_ids : self._n_ids + len(ids)] = ids
            self._n_ids += len(ids)


def _gather_ranges(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Concatenate the slices of ``values`` with the given start offsets and lengths."""
    return values[
        np.repeat(starts + counts - counts.cumsum(), counts) + np.arange(counts.sum())
    ]


def _compute_cache_keys_and_slots(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key (packed bytes and length, or zeros if too long) and slot."""
    data, offsets = corpus.flatten(distinct)
    starts, lengths = offsets[:-1], np.diff(offsets)
    keys = words.pack_span_prefixes(data, starts, lengths, _KEY_BYTES // 8)
    keys[:, -1] |= lengths.astype(np.uint64) << np.uint64(56)
    keys[lengths >= _KEY_BYTES] = 0
    hashes = reduce(
        lambda acc, lane: words.splitmix64_finalize(acc ^ lane), keys.T, np.uint64(0)
    )
    return keys, (hashes % np.uint64(_CACHE_SLOTS)).view(np.int64)


def _iter_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield word boundaries one block of bytes at a time to bound memory use on long texts."""
    last_boundary = 0
    for block_start in range(0, len(data), _BLOCK_BYTES):
        start = max(block_start - 2, 0)
        stop = min(block_start + _BLOCK_BYTES, len(data))
        text_offsets = offsets[(offsets >= start) & (offsets <= stop)]
        boundaries = start + _find_word_boundaries(
            data[start:stop], text_offsets - start
        )
        if (
            len(
                boundaries := np.append(
                    last_boundary, boundaries[boundaries > last_boundary]
                )
            )
            > 1
        ):
            last_boundary = boundaries[-1]
            yield boundaries


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and separators that never merge with the prior character."""
    separator_idx = np.flatnonzero(_IS_SEPARATOR[data[2:]]) + 2
    prev_byte = data[separator_idx - 1]
    lead_byte = data[separator_idx - 2]
    is_whitespace = data[separator_idx] <= ord(" ")
    follows_alnum = _IS_ALPHANUMERIC[prev_byte] | (lead_byte == 0xC3) & (
        prev_byte != 0x97
    ) & (prev_byte != 0xB7)
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separator_idx[follows_alnum | is_whitespace & follows_visible]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether words are known to encode independently, with one pre-token per plain word."""

    def get_steps(component: dict | None) -> list[dict]:
        nested = component and (
            component.get("normalizers") or component.get("pretokenizers")
        )
        return nested or ([component] if component else [])

    def is_per_word_normalizer(step: dict) -> bool:
        if step["type"] == "Replace":
            return (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
        return step["type"] in ("NFC", "Lowercase")

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "Split":
            return (
                step["pattern"] == {"Regex": _WORD_PATTERN}
                and step["invert"]
                and step["behavior"] == "Removed"
            )
        return (
            step["type"] == "ByteLevel"
            and step["use_regex"]
            and not step["add_prefix_space"]
        )

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        has_safe_content = (
            set(token["content"]).isdisjoint(_SEPARATORS)
            and not token["content"].isalpha()
        )
        return has_safe_content and not is_context_sensitive

    pre_tokenizers = get_steps(definition["pre_tokenizer"])
    return (
        all(map(is_per_word_normalizer, get_steps(definition["normalizer"])))
        and bool(pre_tokenizers and is_word_splitter(pre_tokenizers[0]))
        and all(
            s["type"] == "ByteLevel" and not s["add_prefix_space"]
            for s in pre_tokenizers[1:]
        )
        and not definition["model"].get("dropout")
        and all(map(is_split_safe, definition["added_tokens"]))
    )
