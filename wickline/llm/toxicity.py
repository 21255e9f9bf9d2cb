"""Toxicity classification using string-kernel SVMs with the Nystroem approximation.

The SVMs are trained on sentence labels derived from document labels. Every sentence of a clean
document is clean; in a toxic document, the sentences with the most predictive words or phrases are
toxic. There are two SVMs.

The character-level SVM scores a sentence by its highest-scoring word. Every word of a clean
sentence must therefore be classified as clean, and one word of a toxic sentence, its *indicator
word*, as toxic. The kernel makes ``idxiot`` similar to ``idiot``, and obfuscated words such as
``i.d.i.o.t`` or ``i d i o t`` are also scored with the separators removed. The word-level SVM uses
whole sentences as examples and landmarks. It learns insults made of individually harmless words,
and detects them even when other words are inserted.

Logistic regression over a text's highest word and sentence margins produces the final score.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import classifiers, corpus, string_kernel, words
from wickline.llm.string_kernel import Chunk, Landmarks, Spans, character_subsequences

_MAX_WORD_LENGTH = 24
_N_TOP_SCORES = 3
_LOWEST_MARGIN, _TOLERANCE = -1.0, 0.01
_SENTENCE_WORDS = 64
_OVERLAP_WORDS = string_kernel.MOST_SKIPPED + 2
_ACCUMULATION_BATCH_SIZE = 5000
_CACHE_SLOTS = _PHRASE_CELLS = 1 << 22

# Maps example indices to their feature vectors.
Examples = Callable[[np.ndarray], Iterable[Chunk]]


class SvmModel(NamedTuple):
    """A fitted SVM, stored as subsequence weights and a bias."""

    codes: np.ndarray = np.empty(0, np.int64)
    weights: np.ndarray = np.empty(0)
    bias: float = _LOWEST_MARGIN

    def margins(self, chunks: Iterable[Chunk], n_strings: int) -> np.ndarray:
        """Return the margin of each string. Positive margins indicate toxicity."""
        return (
            string_kernel.score_strings(chunks, n_strings, self.codes, self.weights)
            + self.bias
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The character-level and word-level SVMs, and the logistic regression coefficients."""

    of_characters: SvmModel
    of_words: SvmModel
    curve: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return a non-null column with the probability, from 0 to 1, that ``text`` is toxic."""
        get_cache = corpus.cache_per_worker(spark, _empty_cache, _CACHE_SLOTS)

        def score_texts(texts: pa.Array) -> np.ndarray:
            tokenized, (cached_hashes, cached_margins) = _tokenize(texts), get_cache()
            slots = (tokenized.hashes % np.uint64(_CACHE_SLOTS)).view(np.int64)
            margins = cached_margins[slots]
            misses = np.flatnonzero(cached_hashes[slots] != tokenized.hashes)
            _, first_idx, inverse_idx = np.unique(
                tokenized.hashes[misses], return_index=True, return_inverse=True
            )
            uncached_chunks = character_subsequences(
                tokenized.spans.pick(misses[first_idx])
            )
            margins[misses] = self.of_characters.margins(
                uncached_chunks, len(first_idx)
            )[inverse_idx]
            cached_hashes[slots[misses]], cached_margins[slots[misses]] = (
                tokenized.hashes[misses],
                margins[misses],
            )
            features = _pooled(tokenized, margins, self.of_words, len(texts))
            return classifiers.sigmoid(features @ self.curve)

        return classifiers.score_column(score_texts)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
    n_landmarks: int = 768,
) -> ToxicityModel:
    """Fit a model on sentences or documents with a ``label`` of 1 for toxic and 0 for clean.

    Labels are joined on ``doc_id``. Each class contributes at most ``sample_rows`` whole texts and
    ``sample_bytes`` in total, and the logistic regression is reweighted to the true class
    proportions. Every word and sentence in the sample is used. If no word or phrase predicts
    toxicity, every score is the fraction of toxic labels, or 0 if there are none.
    """
    label_counts = dict(
        labels.dropna(subset="doc_id")
        .groupBy(F.col("label").cast("int"))
        .count()
        .collect()
    )
    texts_by_label = [
        sorted(
            row[0]
            for row in classifiers.sample_labelled_documents(
                docs, class_df, sample_rows, sample_bytes
            )
            .select(F.make_valid_utf8("text"))
            .collect()
        )
        for class_df in (
            labels.filter(F.col("label").cast("int") == label) for label in (0, 1)
        )
    ]
    return _fit_sample(texts_by_label, label_counts, n_landmarks)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per document. Null or empty text scores like a clean word."""
    return corpus.select_texts(docs).select(
        "doc_id", model.score(docs.sparkSession).alias("score")
    )


def _fit_sample(
    texts_by_label: list[list[str]], label_counts: dict[int, int], n_landmarks: int
) -> ToxicityModel:
    """Fit a model on sampled clean and toxic texts, given the full dataset's ``label_counts``."""
    is_toxic = np.repeat([False, True], [*map(len, texts_by_label)])
    sample = _tokenize(
        pa.array(texts_by_label[0] + texts_by_label[1], pa.large_string())
    )
    _, first_idx, word_ids = np.unique(
        sample.hashes, return_index=True, return_inverse=True
    )
    vocabulary = sample.spans.pick(first_idx)

    text_word_pairs = np.unique(
        sample.owner.astype(np.int64) * len(first_idx) + word_ids
    )
    pair_text_ids, pair_word_ids = np.divmod(text_word_pairs, len(first_idx))
    scorer = _AssociationScorer(
        (np.count_nonzero(is_toxic[pair_text_ids]) + 1) / (len(pair_text_ids) + 2)
    )
    vocab_scores = scorer.of(
        *(
            np.bincount(pair_word_ids, w, len(first_idx))
            for w in (is_toxic[pair_text_ids], None)
        )
    )
    phrases = _find_predictive_phrases(sample, vocab_scores[word_ids], is_toxic, scorer)
    has_toxic_phrase = (
        _contains_any_phrase(sample, phrases) & is_toxic[sample.passage_owner]
    )
    is_toxic_without_phrase = is_toxic.copy()
    is_toxic_without_phrase[sample.passage_owner[has_toxic_phrase]] = False
    indicator_ids = word_ids[
        _find_indicator_words(
            sample, vocab_scores[word_ids], is_toxic, is_toxic_without_phrase
        )
    ]
    if not len(indicator_ids) and not len(phrases):
        toxic_rate = np.clip(
            label_counts.get(1, 0)
            / max(label_counts.get(0, 0) + label_counts.get(1, 0), 1),
            1e-9,
            1 - 1e-9,
        )
        coefficients = np.append(
            np.zeros(_N_TOP_SCORES + 2), np.log(toxic_rate / (1 - toxic_rate))
        )
        return ToxicityModel(SvmModel(), SvmModel(), coefficients)

    toxic_counts = np.bincount(indicator_ids, minlength=len(first_idx))
    clean_counts = np.bincount(
        word_ids[~is_toxic[sample.owner]], minlength=len(first_idx)
    )
    char_svm = _fit_character_svm(vocabulary, toxic_counts, clean_counts, n_landmarks)
    word_svm = _fit_word_svm(
        sample, has_toxic_phrase, ~is_toxic[sample.passage_owner], n_landmarks
    )
    margins = char_svm.margins(character_subsequences(vocabulary), len(first_idx))[
        word_ids
    ]
    class_weights = np.array(
        [
            label_counts.get(label, 0) / max(len(texts_by_label[label]), 1)
            for label in (0, 1)
        ]
    )
    sample_weights = class_weights[is_toxic.astype(int)]
    features = _pooled(sample, margins, word_svm, len(is_toxic))
    coefficients = _fit_logistic_regression(
        features, is_toxic, sample_weights / sample_weights.mean()
    )
    return ToxicityModel(char_svm, word_svm, coefficients)


class _TokenizedTexts(NamedTuple):
    """The words in a batch of texts, each with its hash, text index and sentence index.

    ``passages`` holds sentences as word spans, with long sentences split into overlapping windows.
    """

    spans: Spans
    hashes: np.ndarray
    owner: np.ndarray
    sentence: np.ndarray
    passages: Spans

    @property
    def passage_owner(self) -> np.ndarray:
        return self.owner[self.passages.starts]


class _AssociationScorer(NamedTuple):
    """Scores words and phrases against ``chance``, the base rate of occurring in a toxic text."""

    chance: float

    def of(self, n_toxic: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of a term being predictive of toxicity versus neutral."""
        # Assume predictive terms occur in clean texts 1/20 as often as other terms.
        predictive_rate = self.chance / (self.chance + (1 - self.chance) / 20)
        clean_log_ratio = np.log((1 - predictive_rate) / (1 - self.chance))
        return (
            n_toxic * np.log(predictive_rate / self.chance)
            + (n_texts - n_toxic) * clean_log_ratio
        )


def _empty_cache(n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(n_slots, np.uint64), np.zeros(n_slots, np.float32)


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Split texts into lowercase words.

    Words broken up by separators are also emitted rejoined. Long words become overlapping windows.
    """
    data, offsets = corpus.flatten(pc.utf8_lower(texts))
    starts, ends, word_offsets = words.find_words(words.LETTER_OR_DIGIT[data], offsets)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(word_offsets))
    is_same_text = np.diff(text_ids) == 0
    next_byte = data.take(ends[:-1], mode="clip")
    lengths = ends - starts
    ends_sentence = np.isin(next_byte, list(b".!?")) & (starts[1:] > ends[:-1] + 1) | (
        next_byte == ord("\n")
    )
    sentence_ids = np.append(0, (ends_sentence | ~is_same_text).cumsum(dtype=np.int32))[
        : len(starts)
    ]

    is_letter_pair = (lengths[:-1] == 1) & (lengths[1:] == 1)
    joins_next = (
        is_same_text
        & (starts[1:] == ends[:-1] + 1)
        & (words.NON_WHITESPACE[next_byte] | is_letter_pair)
    )
    join_runs = words.find_words(joins_next, np.array([0]))
    n_parts = join_runs.ends - join_runs.starts + 1
    part_idx = np.repeat(join_runs.starts, n_parts) + words.concat_ranges(n_parts)
    rejoined = data[
        np.repeat(starts[part_idx], lengths[part_idx])
        + words.concat_ranges(lengths[part_idx])
    ]
    rejoined_offsets = (
        len(data)
        + np.append(0, lengths[part_idx].cumsum())[np.append(0, n_parts.cumsum())]
    )
    data = np.append(data, rejoined)
    starts = np.append(starts, rejoined_offsets[:-1])
    ends = np.append(ends, rejoined_offsets[1:])

    stride = _MAX_WORD_LENGTH // 2
    long_word_idx = np.flatnonzero(ends - starts > _MAX_WORD_LENGTH)
    n_extra_windows = (
        ends[long_word_idx] - starts[long_word_idx] - stride - 1
    ) // stride
    window_word_idx = np.repeat(long_word_idx, n_extra_windows)
    starts = np.append(
        starts,
        starts[window_word_idx] + stride * (words.concat_ranges(n_extra_windows) + 1),
    )
    ends = np.minimum(np.append(ends, ends[window_word_idx]), starts + _MAX_WORD_LENGTH)

    def extend_to_derived_words(values: np.ndarray) -> np.ndarray:
        values = np.append(values, values[join_runs.starts])
        return np.append(values, values[window_word_idx])

    hashes = words.hash_spans(data, starts, ends)
    passages = Spans(hashes, *_split_into_passages(np.bincount(sentence_ids)))
    spans = Spans(data, starts, ends)
    return _TokenizedTexts(
        spans,
        hashes,
        extend_to_derived_words(text_ids),
        extend_to_derived_words(sentence_ids),
        passages,
    )


def _split_into_passages(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return passage starts and ends for consecutive sentences, overlapping to keep subsequences."""
    stride = _SENTENCE_WORDS - _OVERLAP_WORDS
    n_passages = np.maximum(-(-(lengths - _OVERLAP_WORDS) // stride), 1)
    starts = np.repeat(
        lengths.cumsum() - lengths, n_passages
    ) + stride * words.concat_ranges(n_passages)
    return starts, np.minimum(
        starts + _SENTENCE_WORDS, np.repeat(lengths.cumsum(), n_passages)
    )


def _pooled(
    tokenized: _TokenizedTexts, margins: np.ndarray, word_svm: SvmModel, n_texts: int
) -> np.ndarray:
    """Build per-text features: top word margins, max sentence margin, log length and intercept."""
    passage_chunks = string_kernel.word_subsequences(*tokenized.passages)
    passage_scores = (
        word_svm.margins(passage_chunks, len(tokenized.passages.starts))
        - _LOWEST_MARGIN
    )
    max_passage_scores = np.zeros(n_texts)
    np.maximum.at(
        max_passage_scores, tokenized.passage_owner, np.minimum(passage_scores, 1)
    )
    text_ids = tokenized.owner
    candidate_idx = np.flatnonzero(margins > _LOWEST_MARGIN)
    candidate_idx = candidate_idx[
        np.lexsort((-margins[candidate_idx], text_ids[candidate_idx]))
    ]
    rank = words.concat_ranges(np.bincount(text_ids[candidate_idx], minlength=n_texts))
    top_scores = np.zeros((n_texts, _N_TOP_SCORES))
    is_top = rank < _N_TOP_SCORES
    top_scores[text_ids[candidate_idx][is_top], rank[is_top]] = (
        margins[candidate_idx][is_top] - _LOWEST_MARGIN
    )
    log_length = np.log1p(np.bincount(text_ids, minlength=n_texts)) / 5
    return np.column_stack(
        [top_scores, 2 * max_passage_scores, log_length, np.ones(n_texts)]
    )


def _significance_threshold(sample: _TokenizedTexts) -> float:
    """Return an association score that no sampled word or phrase is likely to reach by chance."""
    return float(np.log1p(len(sample.hashes)))


def _find_predictive_phrases(
    sample: _TokenizedTexts,
    word_scores: np.ndarray,
    is_toxic: np.ndarray,
    scorer: _AssociationScorer,
) -> np.ndarray:
    """Return sorted codes of word subsequences that predict toxicity where no single word does.

    Hash bucket counts are upper bounds on phrase counts, so only a few phrases need exact counts.
    """
    has_significant_word = np.zeros(len(is_toxic), bool)
    has_significant_word[
        sample.owner[word_scores > _significance_threshold(sample)]
    ] = True

    def iter_occurrences(
        text_mask: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        passage_idx = np.flatnonzero(text_mask[sample.passage_owner])
        text_ids = sample.passage_owner[passage_idx]
        for span_idx, row_idx, chunk_codes, _ in string_kernel.word_subsequences(
            *sample.passages.pick(passage_idx)
        ):
            yield chunk_codes, text_ids[span_idx[row_idx]]

    bucket_counts = np.zeros(_PHRASE_CELLS, np.int32)
    for chunk_codes, _ in iter_occurrences(is_toxic & ~has_significant_word):
        np.add.at(bucket_counts, chunk_codes % _PHRASE_CELLS, np.int32(1))
    is_candidate = bucket_counts > _significance_threshold(sample) / scorer.of(1, 1)
    if not is_candidate.any():
        return np.empty(0, np.int64)
    code_text_pairs = np.concatenate(
        [
            np.column_stack(batch)[is_candidate[batch[0] % _PHRASE_CELLS]]
            for batch in iter_occurrences(~has_significant_word)
        ]
    )
    codes, phrase_ids = np.unique(code_text_pairs[:, 0], return_inverse=True)
    pair_text_ids, pair_phrase_ids = np.divmod(
        np.unique(code_text_pairs[:, 1] * len(codes) + phrase_ids), len(codes)
    )
    counts = np.bincount(pair_phrase_ids, is_toxic[pair_text_ids]), np.bincount(
        pair_phrase_ids
    )
    return codes[scorer.of(*counts) > _significance_threshold(sample)]


def _contains_any_phrase(sample: _TokenizedTexts, phrases: np.ndarray) -> np.ndarray:
    """Return a mask of the passages that contain at least one of ``phrases``."""
    passage_chunks = string_kernel.word_subsequences(*sample.passages)
    n_passages = len(sample.passage_owner)
    return (
        string_kernel.score_strings(
            passage_chunks, n_passages, phrases, np.ones(len(phrases))
        )
        > 0
    )


def _find_indicator_words(
    sample: _TokenizedTexts,
    word_scores: np.ndarray,
    is_toxic: np.ndarray,
    is_toxic_without_phrase: np.ndarray,
) -> np.ndarray:
    """Return the index of the top-scoring word in each sentence labelled toxic by its words.

    Within toxic texts, this covers every sentence with a significant word, plus the top-scoring
    sentence of each text that has no predictive phrase.
    """
    candidate_idx = np.flatnonzero(is_toxic[sample.owner] & (word_scores > 0))
    candidate_idx = candidate_idx[
        np.argsort(-word_scores[candidate_idx], kind="stable")
    ]
    top_word_idx = candidate_idx[
        np.sort(np.unique(sample.sentence[candidate_idx], return_index=True)[1])
    ]
    text_ids, first_idx = np.unique(sample.owner[top_word_idx], return_index=True)
    is_significant = word_scores[top_word_idx] > _significance_threshold(sample)
    return np.union1d(
        top_word_idx[is_significant],
        top_word_idx[first_idx[is_toxic_without_phrase[text_ids]]],
    )


def _fit_character_svm(
    vocabulary: Spans,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    n_landmarks: int,
) -> SvmModel:
    """Fit a character-level SVM that separates indicator words from words in clean sentences."""
    if not len(toxic_idx := np.flatnonzero(toxic_counts)):
        return SvmModel()
    toxic_idx = toxic_idx[np.argsort(-toxic_counts[toxic_idx], kind="stable")]
    toxic_words = vocabulary.pick(toxic_idx).listed()
    clean_idx = np.flatnonzero(clean_counts)
    # Augment each indicator word with variants that insert a placeholder at each interior position.
    variants = [
        [w[:pos] + b"\0" + w[pos:] for pos in range(1, len(w))] for w in toxic_words
    ]
    n_variants = np.array([*map(len, variants)])
    toxic_costs = toxic_counts[toxic_idx] ** 0.75
    strings = Spans.of(
        [
            *toxic_words,
            *chain.from_iterable(variants),
            *vocabulary.pick(clean_idx).listed(),
        ]
    )
    variant_costs = np.repeat(toxic_costs / np.maximum(n_variants, 1) / 2, n_variants)
    costs = [toxic_costs, variant_costs, -clean_counts[clean_idx] ** 0.75]

    def featurize(indices: np.ndarray) -> Iterator[Chunk]:
        return character_subsequences(strings.pick(indices))

    return _fit_kernel_svm(
        featurize, np.concatenate(costs), len(toxic_words), n_landmarks
    )


def _fit_word_svm(
    sample: _TokenizedTexts,
    is_toxic: np.ndarray,
    is_clean: np.ndarray,
    n_landmarks: int,
) -> SvmModel:
    """Fit an SVM on word subsequences that separates toxic passages from clean ones."""
    if not is_toxic.any():
        return SvmModel()
    toxic_idx = np.flatnonzero(is_toxic)
    clean_idx = np.flatnonzero(is_clean)
    passages = sample.passages.pick(np.append(toxic_idx, clean_idx))

    def featurize(indices: np.ndarray) -> Iterator[Chunk]:
        return string_kernel.word_subsequences(*passages.pick(indices))

    costs = np.repeat([1.0, -1.0], [len(toxic_idx), len(clean_idx)])
    return _fit_kernel_svm(featurize, costs, len(toxic_idx), n_landmarks)


def _fit_kernel_svm(
    featurize: Examples, costs: np.ndarray, n_toxic: int, n_landmarks: int
) -> SvmModel:
    """Fit a kernel SVM. ``costs`` are positive for toxic examples and negative for clean ones.

    The first ``n_toxic`` examples share half of the landmarks; the rest are the clean examples
    that score highest in an initial fit. Only margin violations affect the solution, so just a
    working set is kept in memory, and hard negatives are added until none remain outside it.
    """
    toxic_idx = np.flatnonzero(costs > 0)
    clean_idx = np.flatnonzero(costs < 0)
    landmark_examples = np.arange(n_toxic)
    landmark_ids = np.arange(n_toxic) % (n_landmarks // 2)
    initial_negatives = clean_idx[
        np.argsort(costs[clean_idx], kind="stable")[:_ACCUMULATION_BATCH_SIZE]
    ]

    def fit(
        features: np.ndarray, working_set: np.ndarray
    ) -> tuple[SvmModel, np.ndarray]:
        """Return the fitted SVM and its hard negatives, largest margin violation first."""
        weights, bias = _fit_linear_svm(
            features, np.sign(costs[working_set]), np.abs(costs[working_set])
        )
        svm = SvmModel(basis.codes, basis.subsequence_weights(weights), bias)
        margins = svm.margins(featurize(clean_idx), len(clean_idx))
        n_violations = np.count_nonzero(margins > _LOWEST_MARGIN + _TOLERANCE)
        return svm, clean_idx[np.argsort(-margins, kind="stable")[:n_violations]]

    basis, working_set = Landmarks(
        featurize(landmark_examples), landmark_ids
    ), np.append(toxic_idx, initial_negatives)
    _, hard_negatives = fit(
        basis.coordinates(featurize(working_set), len(working_set)), working_set
    )
    clean_landmarks = hard_negatives[: n_landmarks - landmark_ids.max() - 1]
    landmark_ids = np.append(
        landmark_ids, landmark_ids.max() + 1 + np.arange(len(clean_landmarks))
    )
    basis = Landmarks(
        featurize(np.append(landmark_examples, clean_landmarks)), landmark_ids
    )
    working_set = np.union1d(working_set, hard_negatives[:_ACCUMULATION_BATCH_SIZE])
    features = basis.coordinates(featurize(working_set), len(working_set))
    while True:
        svm, hard_negatives = fit(features, working_set)
        if not len(
            new_idx := hard_negatives[~np.isin(hard_negatives, working_set)][
                :_ACCUMULATION_BATCH_SIZE
            ]
        ):
            return svm
        working_set = np.append(working_set, new_idx)
        features = np.concatenate(
            [features, basis.coordinates(featurize(new_idx), len(new_idx))]
        )


def _fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss, using Newton steps on the margin violations.

    The bias is regularized towards -1, so a word that resembles no landmark is classified as clean.
    """
    features = np.column_stack([features, np.ones(len(signs), np.float32)])
    targets = signs + 1
    solution = np.zeros(features.shape[1])
    is_active = np.ones(len(signs), bool)
    for _ in range(20):
        scaled = (
            features[is_active] * np.sqrt(costs[is_active], dtype=np.float32)[:, None]
        )
        hessian = scaled.T @ scaled + np.eye(len(solution))
        solution = np.linalg.solve(
            hessian, scaled.T @ (np.sqrt(costs) * targets)[is_active].astype(np.float32)
        )
        was_active = is_active
        is_active = signs * (features @ solution.astype(np.float32) - 1) < 1
        if np.count_nonzero(was_active != is_active) <= len(signs) // 1000:
            break
    return solution[:-1], float(solution[-1] - 1)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with a small L2 penalty, using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    penalty = np.append(np.full(len(coefficients) - 1, 0.5), 0.01)
    for _ in range(50):
        predicted = classifiers.sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (predicted - labels))
            + penalty * coefficients
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        coefficients -= 0.5 * np.linalg.solve(hessian + np.diag(penalty), gradient)
    return coefficients
