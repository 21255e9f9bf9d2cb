"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

A notice is a small part of its document, so matching uses a sliding window of each template's size.
A *passage* is such a window, trimmed to the first and last bigram it shares with the template.
Bigrams are counted as a multiset, so set size equals sequence length. Dice can reach a threshold
``t`` only if a passage shares at least ``t / (2 - t)`` of the template's bigrams. This bound prunes
the candidate templates for each text, and most texts have no candidates.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickline.llm import corpus, words
from wickline.llm.licence_texts import TEMPLATES

# Spelling variants found in licence texts, and words that negate a notice ("t" comes from "isn't").
_CANONICAL_SPELLINGS = {
    b"licence": b"license",
    b"licenced": b"licensed",
    b"https": b"http",
    b"v": b"version",
}
_NEGATIONS = frozenset([b"not", b"never", b"neither", b"nor", b"longer", b"t"])
_NEGATION_WINDOW = 3
_WORD = re.compile(rb"[0-9a-z]+")
_CLAUSE_END = re.compile(rb"[\n.,;:!?]")
_VERSION_SUFFIX = re.compile(rb"(?<=[0-9])\.0*[1-9]")
_IS_WORD_BYTE = words.LETTER_OR_DIGIT & (np.arange(256) < 0x80)
_TOLERANCE = 1e-9
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Match(NamedTuple):
    """A passage that matches a template, as a half-open span of UTF-8 bytes."""

    licence: str
    dice: float
    start: int
    end: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and ``matches`` (``licence``, ``dice``, ``start``, ``end``) per document.

    ``templates`` holds (licence name, template text) pairs. Documents and templates are normalised
    to lowercase ASCII words with canonical spellings. A template with phrases in square brackets is
    a notice: a passage must contain those phrases verbatim, including the full version number, and
    must not be negated. When passages that reach ``threshold`` overlap, the one with the highest
    count of shared minus differing bigrams is kept, with ties broken by position and then name.
    Matches are sorted by position. A null or empty text has no matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be within (0, 1]")
    get_matcher = corpus.cache_per_worker(
        docs.sparkSession,
        lambda template_list: Matcher(template_list, threshold),
        list(templates),
    )

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "matches": pa.array(
                        get_matcher().scan(batch["text"]), _MATCHES_TYPE
                    ),
                }
            )

    return corpus.select_texts(docs).mapInArrow(
        scan_batches,
        "doc_id long, matches array<struct<licence: string, dice: double, start: long, end: long>>",
    )


def normalised(text: bytes) -> list[bytes]:
    """Tokenise a text into lowercase ASCII words with canonical spellings."""
    return [
        _CANONICAL_SPELLINGS.get(word, word) for word in _WORD.findall(text.lower())
    ]


def is_affirmative_match(
    text: bytes, start: int, end: int, template_text: bytes
) -> bool:
    """Check that a passage contains the template's bracketed phrases and adds no negation."""
    if not (required_phrases := re.findall(rb"\[([^]]*)\]", template_text)):
        return True
    word_matches = list(_WORD.finditer(text[start:end].lower()))
    tokens = [_CANONICAL_SPELLINGS.get(word[0], word[0]) for word in word_matches]
    prefix = normalised(_CLAUSE_END.split(text[max(start - 80, 0) : start])[-1])[
        -_NEGATION_WINDOW:
    ]
    if _NEGATIONS.intersection(prefix + tokens).difference(normalised(template_text)):
        return False
    return all(
        any(
            tokens[stop - len(phrase) : stop] == phrase
            and not _VERSION_SUFFIX.match(text, start + word_matches[stop - 1].end())
            for stop in range(len(phrase), len(tokens) + 1)
        )
        for phrase in map(normalised, required_phrases)
    )


class Matcher:
    """Match texts against per-template bigram counts. Bigrams are identified by 64-bit hashes."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        self._templates = [(name, text.encode()) for name, text in templates]
        self._threshold = threshold - _TOLERANCE
        hashes, spans = _hash_bigrams(
            pa.array([text for _, text in self._templates], pa.binary())
        )
        template_hashes = [
            hashes[start:stop][:-1] for start, stop in pairwise(spans.first)
        ]
        self._known = np.unique(np.concatenate([hashes[:0], *template_hashes]))
        self._counts = [
            Counter(self._known.searchsorted(h).tolist()) for h in template_hashes
        ]
        self._sizes = np.array([len(h) for h in template_hashes], np.int64)
        self._needed = np.maximum(
            self._sizes * self._threshold / (2 - self._threshold), 1
        )
        self._holders = defaultdict(list)
        for template, counts in enumerate(self._counts):
            for bigram in counts:
                self._holders[bigram].append(template)

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        """Return the best non-overlapping matches for each text."""
        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        if not len(self._known):
            return matches
        (hashes, spans), offsets = _hash_bigrams(texts), corpus.flatten(texts)[1]
        bigram_ids = pc.index_in(hashes, pa.array(self._known)).fill_null(-1).to_numpy()
        hits = np.flatnonzero(bigram_ids >= 0)
        bounds = hits.searchsorted(spans.first)
        for i in np.flatnonzero(np.diff(bounds) >= self._needed.min()).tolist():
            positions = hits[bounds[i] : bounds[i + 1]]
            passages = [
                (-score, int(spans.starts[first] - offsets[i]), name)
                + (int(spans.ends[last + 1] - offsets[i]), dice, template_text)
                for template in self._candidates(bigram_ids[positions])
                for name, template_text in [self._templates[template]]
                for first, last, score, dice in self._passages(
                    template, positions, bigram_ids[positions]
                )
            ]
            if passages:
                matches[i] = _select_non_overlapping(
                    texts[i].as_buffer().to_pybytes(), sorted(passages)
                )
        return matches

    def matches(self, text: bytes) -> list[Match]:
        """Return the matches for a single text."""
        return self.scan(pa.array([text], pa.binary()))[0]

    def _candidates(self, bigrams: np.ndarray) -> list[int]:
        """Return the templates that share enough bigrams with the whole text to possibly match."""
        overlap = Counter()
        for bigram, count in Counter(bigrams.tolist()).items():
            for template in self._holders[bigram]:
                overlap[template] += min(count, self._counts[template][bigram])
        return [
            template
            for template, count in overlap.items()
            if count >= self._needed[template]
        ]

    def _passages(
        self, template: int, positions: np.ndarray, bigrams: np.ndarray
    ) -> set[tuple]:
        """Return (first bigram, last bigram, score, Dice) for each passage reaching the threshold.

        A bigram occurrence counts towards the overlap of every window that contains it, unless the
        window already has as many earlier occurrences as the template has in total. These windows
        form a contiguous range, so all overlaps are computed in one cumulative count.
        """
        counts = self._counts[template]
        size = self._sizes[template]
        limits = np.array([counts[bigram] for bigram in bigrams.tolist()])
        positions, bigrams, limits = (
            values[limits > 0] for values in (positions, bigrams, limits)
        )
        order = np.argsort(bigrams, kind="stable")
        lag_index = np.arange(len(order)) - limits[order]
        prior = order[np.maximum(lag_index, 0)]
        has_prior = (lag_index >= 0) & (bigrams[prior] == bigrams[order])
        min_starts = (
            np.maximum(
                positions[order] - size, np.where(has_prior, positions[prior], -size)
            )
            + 1
        )

        starts = np.union1d(positions - size + 1, positions[:-1] + 1)
        first = positions.searchsorted(starts)
        last = positions.searchsorted(starts + size) - 1
        overlap = np.sort(min_starts).searchsorted(starts, "right") - first
        total = size + np.maximum(positions[last] - positions[first] + 1, 1)
        columns = (
            positions[first],
            positions[last],
            3 * overlap - total,
            2 * overlap / total,
        )
        meets_threshold = 2 * overlap >= self._threshold * total
        return set(zip(*(column[meets_threshold].tolist() for column in columns)))


def _select_non_overlapping(text: bytes, ranked_passages: list[tuple]) -> list[Match]:
    selected, covered = [], bytearray(len(text))
    for _, start, name, end, dice, template_text in ranked_passages:
        if covered.find(1, start, end) < 0 and is_affirmative_match(
            text, start, end, template_text
        ):
            covered[start:end] = b"\1" * (end - start)
            selected.append(Match(name, dice, start, end))
    return sorted(selected, key=lambda match: match.start)


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, words.WordSpans]:
    """Return the bigram hash at each word (0 for the last word of a text) and the word spans."""

    def hash_words(strings: pa.Array) -> tuple[np.ndarray, words.WordSpans]:
        data, offsets = corpus.flatten(strings)
        spans = words.find_words(_IS_WORD_BYTE[data], offsets)
        return (
            words.hash_spans(words.ASCII_LOWER[data], spans.starts, spans.ends),
            spans,
        )

    hashes, spans = hash_words(texts)
    for variant, canonical in hash_words(
        pa.array(map(b" ".join, _CANONICAL_SPELLINGS.items()))
    )[0].reshape(-1, 2):
        hashes[hashes == variant] = canonical
    bigram_hashes = words.splitmix64_finalize(hashes) + np.roll(hashes, -1)
    bigram_hashes[spans.first[spans.first > 0] - 1] = 0
    return bigram_hashes, spans
