"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages with one label per bag. The model encodes every passage, weights
the encodings with gated attention, and scores their weighted sum. A junk table therefore affects
the score of even a long document, and a clean footer does not offset junk content. See Ilse,
Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import classifiers, corpus, words
from wickline.llm.classifiers import sigmoid

PASSAGE_BYTES = 256
_WINDOW_PASSAGES = 2048
_REST_OF_WORD = re.compile(rb"\S*")
_KINDS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    string.punctuation,
]
_KIND = np.array(
    [
        next((k for k, chars in enumerate(_KINDS) if chr(b) in chars), len(_KINDS))
        for b in range(256)
    ],
    np.uint8,
)
_MARK = np.array(
    [string.punctuation.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)
_N_KINDS = len(_KINDS) + 1
_N_MARKS = len(string.punctuation) + 1
_N_LENGTHS = 14
_N_FEATURES = _N_KINDS**2 + _N_MARKS + _N_LENGTHS + 4
_HIDDEN, _ATTENTION = 32, 16

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters and network weights."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def score(self) -> Column:
        """Return the probability that the ``text`` column is high quality. Never null."""
        return classifiers.score_column(self.score_texts)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts within a task."""
        features, bag_sizes = extract_passage_features(texts)
        features -= self.centre
        features /= self.scale
        return _ForwardPass(self.weights, features, bag_sizes).probability


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 16 << 20,
    steps: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Train a model on documents joined on ``doc_id`` to a ``label`` (1 for good, 0 for bad).

    Executors extract features from a sample of whole texts, capped at ``sample_rows`` rows and
    ``sample_bytes`` in total. The network is then trained on it for ``steps`` steps. A null text is
    treated as one empty passage. If there are no usable labels, every score is 0.5.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            features, bag_sizes = extract_passage_features(batch["text"])
            bags = [
                bag.tobytes() for bag in np.split(features, bag_sizes.cumsum()[:-1])
            ]
            yield pa.record_batch({"bag": bags, "label": batch["label"]})

    sample = classifiers.sample_labelled_documents(
        docs, labels, sample_rows, sample_bytes
    )
    examples = sorted(sample.mapInArrow(featurize, "bag binary, label int").collect())
    rng = np.random.default_rng(seed)
    weights = _init_weights(rng)
    if not examples:
        return QualityModel(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), weights)
    bags = [
        np.frombuffer(bag, np.float32).reshape(-1, _N_FEATURES) for bag, _ in examples
    ]
    n_passages = sum(map(len, bags))
    mean = sum(bag.sum(axis=0) for bag in bags) / n_passages
    variance = sum(((bag - mean) ** 2).sum(axis=0) for bag in bags) / n_passages
    model = QualityModel(mean, np.sqrt(variance) + 0.05, weights)
    _train(
        model, bags, np.array([label for _, label in examples], np.float32), steps, rng
    )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per document. Null and empty texts get the same score."""
    return corpus.select_texts(docs).select("doc_id", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score at least ``threshold``."""
    return docs.filter(model.score() >= F.lit(threshold))


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of up to ``PASSAGE_BYTES``. The features are
    language-independent: character-class bigrams, punctuation, word lengths and repetition. They
    are computed one window of passages at a time, keeping only one hash per word across windows.
    """
    data, offsets = corpus.flatten(texts)
    lengths = np.diff(offsets)
    sizes = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    doc_idx = np.repeat(np.arange(len(sizes)), sizes)
    bounds = np.append(
        offsets[doc_idx]
        + words.concat_ranges(sizes) * lengths[doc_idx] // sizes[doc_idx],
        len(data),
    )
    window_starts = range(0, len(doc_idx), _WINDOW_PASSAGES)
    windows = [bounds[start : start + _WINDOW_PASSAGES + 1] for start in window_starts]
    features = np.empty((len(doc_idx), _N_FEATURES), np.float32)
    n_words = np.zeros_like(doc_idx)
    bigram_hashes = []
    last_doc_idx = -1
    last_hash = np.uint64(0)
    for start, window, window_words in zip(
        window_starts, windows, _words_by_window(data, offsets, windows)
    ):
        (starts, ends, hashes), rows = window_words, slice(
            start, start + _WINDOW_PASSAGES
        )
        n_words[rows] = counts = np.diff(starts.searchsorted(window))
        passage_idx = np.repeat(np.arange(len(counts)), counts)
        word_doc_idx = doc_idx[rows][passage_idx]
        prev_hashes = np.append(last_hash, hashes)[:-1] * (
            np.diff(word_doc_idx, prepend=last_doc_idx) == 0
        )
        (is_duplicate,) = _flag_duplicate_hashes([_scope_hashes(passage_idx, hashes)])
        features[rows, :-2] = np.column_stack(
            [
                *_character_frequencies(data, offsets, window),
                _sqrt_frequencies(
                    np.minimum(ends - starts, _N_LENGTHS) - 1, _N_LENGTHS, counts
                ),
                *(
                    _sqrt_frequencies(mask, 2, counts)[:, 1]
                    for mask in (hashes == prev_hashes, is_duplicate)
                ),
            ]
        )
        bigram_hashes.append(
            _scope_hashes(word_doc_idx, words.splitmix64_finalize(prev_hashes) + hashes)
        )
        if len(hashes):
            last_doc_idx = word_doc_idx[-1]
            last_hash = hashes[-1]

    for start, is_duplicate in zip(
        window_starts, _flag_duplicate_hashes(bigram_hashes)
    ):
        rows = slice(start, start + _WINDOW_PASSAGES)
        features[rows, -2] = _sqrt_frequencies(is_duplicate, 2, n_words[rows])[:, 1]
    features[:, -1] = np.log1p(np.diff(bounds)) / np.log1p(PASSAGE_BYTES)
    return features, sizes


def _sqrt_frequencies(
    values: np.ndarray, n_bins: int, counts: np.ndarray
) -> np.ndarray:
    """Return the square root of each value's relative frequency in each passage.

    ``counts`` gives the number of consecutive ``values`` that belong to each passage.
    """
    flat_idx = np.repeat(np.arange(len(counts)) * n_bins, counts) + values
    histogram = np.bincount(flat_idx, minlength=len(counts) * n_bins).reshape(
        -1, n_bins
    )
    return np.sqrt(histogram / np.maximum(counts, 1)[:, None])


def _character_frequencies(
    data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Compute character-class bigram and punctuation features for the passages in ``bounds``."""
    start = bounds[0]
    end = bounds[-1]
    n_bytes = np.diff(bounds)
    classes = _KIND[data[start:end]]
    prev_classes = np.append(_KIND[data[start - 1] if start else 0], classes)[:-1]
    prev_classes[offsets[(offsets >= start) & (offsets < end)] - start] = _KIND[
        ord("\n")
    ]
    return [
        _sqrt_frequencies(prev_classes * _N_KINDS + classes, _N_KINDS**2, n_bytes),
        _sqrt_frequencies(_MARK[data[start:end]], _N_MARKS, n_bytes),
    ]


def _words_by_window(
    data: np.ndarray, offsets: np.ndarray, windows: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word starts, ends and hashes per window. A word belongs to the window it starts in."""
    start = 0
    for bounds in windows:
        end = max(bounds[-1], start)
        text_end = offsets[offsets.searchsorted(end)]
        if end < text_end and words.NON_WHITESPACE[data[end - 1]]:
            end = _REST_OF_WORD.match(data, end, text_end).end()
        block = data[start:end]
        block_offsets = offsets[(offsets >= start) & (offsets <= end)]
        starts, ends, _ = words.find_words(
            words.NON_WHITESPACE[block], block_offsets - start
        )
        yield start + starts, start + ends, words.hash_spans(block, starts, ends)
        start = end


def _scope_hashes(scopes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their scope ids so that they only match within the same scope."""
    return hashes ^ words.splitmix64_finalize(scopes.astype(np.uint64))


def _flag_duplicate_hashes(blocks: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield a mask per block marking the hashes that occur more than once across all blocks."""
    sorted_hashes = np.concatenate([np.empty(0, np.uint64), *blocks])
    sorted_hashes.sort()
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    for block in blocks:
        if len(duplicates):
            yield duplicates.take(duplicates.searchsorted(block), mode="clip") == block
        else:
            yield np.zeros(len(block), bool)


class _ForwardPass:
    """Forward pass over bags of ``sizes`` passages that caches activations for backpropagation."""

    def __init__(
        self, weights: Weights, features: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._weights, self._features = weights, features
        self._firsts = sizes.cumsum() - sizes
        self._bag = np.repeat(np.arange(len(sizes)), sizes)
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        energy = (self._content * self._gate) @ weights["energy"]
        attention = np.exp(
            energy - np.maximum.reduceat(energy, self._firsts)[self._bag]
        )
        self._attention = attention / self._per_bag(attention)[self._bag]
        self._pooled = self._per_bag(self._attention[:, None] * self._encoded)
        self.probability = sigmoid(
            self._pooled @ weights["output"] + weights["output_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss with respect to the weights."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = (self.probability - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["output"])[self._bag]
        d_attention = (encoded * d_pooled).sum(axis=1)
        mean = self._per_bag(self._attention * d_attention)[self._bag]
        d_energy = self._attention * (d_attention - mean)
        d_gated = np.outer(d_energy, weights["energy"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = self._attention[:, None] * d_pooled
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_input = d_encoded * (1 - encoded**2)
        return {
            "encoder": self._features.T @ d_input,
            "encoder_bias": d_input.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "energy": (content * gate).T @ d_energy,
            "output": self._pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _per_bag(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._firsts)


def _init_weights(rng: np.random.Generator) -> Weights:
    random_init = {
        "encoder": (_N_FEATURES, _HIDDEN),
        "content": (_HIDDEN, _ATTENTION),
        "gate": (_HIDDEN, _ATTENTION),
        "energy": (_ATTENTION,),
    }
    zero_init = {"encoder_bias": _HIDDEN, "output": _HIDDEN, "output_bias": 1}
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape)
        for name, shape in random_init.items()
    }
    weights |= {name: np.zeros(size) for name, size in zero_init.items()}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _train(
    model: QualityModel,
    bags: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on mini-batches of 48 bags.

    Uses light L2 regularization and a learning rate that decays linearly to zero.
    """
    weights = model.weights
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(bags), size=48)
        batch = [bags[i] for i in batch_idx]
        features = (np.concatenate(batch) - model.centre) / model.scale
        forward = _ForwardPass(weights, features, np.array([*map(len, batch)]))
        lr = (
            0.01 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(labels[batch_idx]).items():
            gradient = gradient + 2e-4 * weights[name]
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
            weights[name] -= (
                lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
