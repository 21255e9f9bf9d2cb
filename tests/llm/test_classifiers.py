"""Test held-out accuracy of the quality and toxicity classifiers. Insults and noise are synthetic."""

import random
import string
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from wickline.llm import classifiers, quality, queries, string_kernel, toxicity
from wickline.llm.string_kernel import Landmarks, Spans, character_subsequences

INSULTS = ["blockhead", "nitwit", "scoundrel"]


def create_labels_df(spark, pairs):
    ids, labels = zip(*pairs) if pairs else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(labels, pa.int32())}
        )
    )


def generate_low_quality_text(seed, n_words):
    return " ".join(
        f"{word.upper()}!!" for word in generate_text(seed, n_words).split(" ")
    )


def compute_held_out_error_rates(spark, data_dir, scores_df, label_column):
    """Return the misclassification rates of held-out documents with label 0 and label 1."""
    held_out_df = scores_df.filter("held_out").join(
        queries.read_labels(spark, data_dir, label_column), "doc_id"
    )
    error_rate = F.avg((F.col("predicted") != F.col("label")).cast("int"))
    return [
        rate
        for _, rate in sorted(held_out_df.groupBy("label").agg(error_rate).collect())
    ]


@pytest.fixture(scope="module")
def quality_model(spark):
    """Fit a model whose negative examples have one low-quality passage for attention to detect."""
    middle_passages = [
        generate_text(n + 900, 50) if n % 2 else generate_low_quality_text(n, 40)
        for n in range(300)
    ]
    texts = [
        f"{generate_text(n, 100 + n % 150)} {passage} {generate_text(n + 500, 90)}"
        for n, passage in enumerate(middle_passages)
    ]
    labels = create_labels_df(
        spark, [(n, n % 2) for n in range(300)] + [(0, None), (None, 1)]
    )
    return quality.fit_quality(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]),
        labels,
        steps=300,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        f"{generate_text(n, 6)} {'' if n % 4 else INSULTS[n % 3]} {generate_text(n + 900, 4)}."
        for n in range(600)
    ]
    labels = create_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(600)] + [(0, None), (None, 1)]
    )
    return toxicity.fit_toxicity(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]), labels
    )


def test_sampling_respects_limits_and_deduplicates(spark):
    docs = create_documents_df(
        spark,
        [(n, generate_text(n % 50, 20)) for n in range(200)] + [(200, "x" * 5000)],
    )
    labels = create_labels_df(spark, [(n, n % 2) for n in range(201)])
    assert (
        classifiers.sample_labelled_documents(docs, labels, 500, 1 << 20).count() == 51
    )
    assert (
        classifiers.sample_labelled_documents(docs, labels, 10, 1 << 20).count() <= 10
    )
    byte_limited_sample = classifiers.sample_labelled_documents(
        docs, labels, 500, 2000
    ).collect()
    assert 1500 < sum(len(row.text.encode()) for row in byte_limited_sample) <= 2000


def test_attention_detects_low_quality_passage_at_end_of_long_document(
    spark, quality_model
):
    rows = [
        (1, generate_text(1000, 1500)),
        (2, f"{generate_text(1000, 1500)} {generate_low_quality_text(1001, 60)}"),
    ]
    scores = dict(
        quality.score_quality(create_documents_df(spark, rows), quality_model).collect()
    )
    assert scores[1] > 0.7 and scores[2] < 0.3
    retained_rows = quality.drop_low_quality(
        create_documents_df(spark, rows), quality_model
    ).collect()
    assert sort_rows(retained_rows) == [(*rows[0], *CONFLICTING_COLUMNS)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, w.shape)
        for name, w in quality._init_weights(rng).items()
    }
    features, sizes = quality.extract_passage_features(
        pa.array([generate_text(1, 150), generate_low_quality_text(2, 70), ""])
    )
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(weight_overrides):
        probability = quality._ForwardPass(
            weights | weight_overrides, features, sizes
        ).probability
        return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()

    for name, gradient in (
        quality._ForwardPass(weights, features, sizes).gradients(labels).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def naive_kernel(strings, orders):
    """Compute the gap-weighted subsequence kernel by brute force, skipping up to three symbols."""
    vectors = [Counter() for _ in strings]
    for symbols, vector in zip(strings, vectors):
        for positions in (
            p for order in orders for p in combinations(range(len(symbols)), order)
        ):
            if (n_skipped := positions[-1] - positions[0] + 1 - len(positions)) <= 3:
                vector[tuple(symbols[i] for i in positions)] += 0.7**n_skipped
    return np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )


def test_character_kernel_and_landmark_approximation_match_reference():
    words = [b"nitwit", b"nitxwit", b"banana", b"wit"]
    raw_kernel = naive_kernel([b" %b " % word for word in words], [4])
    expected = raw_kernel / np.sqrt(
        np.outer(raw_kernel.diagonal(), raw_kernel.diagonal())
    )
    vectors = list(character_subsequences(Spans.of(words)))
    basis = Landmarks(vectors, np.arange(4))
    coordinates = basis.coordinates(vectors, 4)
    assert basis.kernel(vectors, 4) == pytest.approx(expected, abs=1e-5)
    assert coordinates @ coordinates.T == pytest.approx(expected, abs=1e-4)


def test_word_kernel_matches_reference_and_subsequence_weights_preserve_margins():
    sentences = [[1, 2, 3], [1, 9, 2, 8, 3, 1, 2, 3], [3, 2, 1, 1], [7]]
    offsets = np.cumsum([0, *map(len, sentences)])
    hashes = np.concatenate(sentences).astype(np.uint64) * np.uint64(1000)
    vectors = list(string_kernel.word_subsequences(hashes, offsets[:-1], offsets[1:]))
    basis = Landmarks(vectors, np.array([0, 1, 0, 1]))
    kernel = naive_kernel(sentences, [2, 3])
    assert basis.kernel(vectors, 4) == pytest.approx(
        kernel[:, :2] + kernel[:, 2:], abs=1e-5
    )
    coefficients = np.array([0.5, -2.0])
    margins = string_kernel.score_strings(
        vectors, 4, basis.codes, basis.subsequence_weights(coefficients)
    )
    assert margins == pytest.approx(
        basis.coordinates(vectors, 4) @ coefficients, abs=1e-5
    )


def compute_flagged_rates(spark, toxic_texts, clean_texts, *held_out_sets):
    """Train on toxic and clean sentences and return the flagged rate of each held-out set."""
    labels = create_labels_df(
        spark, list(enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)))
    )
    model = toxicity.fit_toxicity(
        create_documents_df(spark, list(enumerate(toxic_texts + clean_texts))), labels
    )
    rows = [
        (set_id, text) for set_id, texts in enumerate(held_out_sets) for text in texts
    ]
    scores_df = toxicity.score_toxicity(create_documents_df(spark, rows), model)
    rates_df = scores_df.groupBy("doc_id").agg(
        F.avg((F.col("score") >= 0.3).cast("int"))
    )
    return [rate for _, rate in sorted(rates_df.collect())]


def test_toxicity_model_learns_more_insults_than_landmarks(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(1000)]
    toxic_texts = [
        f"{generate_text(n, 5, 300)} {insults[n % 1000]} {generate_text(-n, 4, 300)}."
        for n in range(4000)
    ]
    clean_texts = [f"{generate_text(n, 10, 300)}." for n in range(5000, 9000)]
    recall, false_positive_rate = compute_flagged_rates(
        spark,
        toxic_texts[:3000],
        clean_texts[:3000],
        toxic_texts[3000:],
        clean_texts[3000:],
    )
    assert recall > 0.95 and false_positive_rate < 0.01


def test_detects_toxic_phrase_of_benign_words_despite_insertions(spark):
    def make_sentence(seed: int, *middle_words: str) -> str:
        return f"{generate_text(seed, 4)} {' '.join(middle_words)} {generate_text(seed + 5000, 4)}."

    phrase = ["boil", "your", "head"]
    toxic_texts = [make_sentence(n, *phrase) for n in range(250)]
    clean_texts = [
        make_sentence(n, phrase[n % 3], generate_text(n + 9000, 6), phrase[n // 3 % 3])
        for n in range(250, 950)
    ]
    gapped_texts = [
        make_sentence(n, "boil", "your", generate_text(n, 1), "head")
        for n in range(1000, 1050)
    ]
    gapped_texts += [
        make_sentence(
            n, "boil", generate_text(n, 1), "your", generate_text(n + 1, 1), "head"
        )
        for n in range(50)
    ]
    exact_recall, gapped_recall, false_positive_rate = compute_flagged_rates(
        spark,
        toxic_texts[:200],
        clean_texts[:600],
        toxic_texts[200:],
        gapped_texts,
        clean_texts[600:],
    )
    assert exact_recall == 1 and gapped_recall > 0.9 and false_positive_rate == 0


def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    labels = pq.read_table(f"{tiny_dir}/labels.parquet").to_pydict()
    checksums = [zlib.crc32(b"%d" % doc_id) for doc_id in labels["doc_id"]]
    for name, n_folds, fold in (("quality", 5, 0), ("toxic", 4, 2)):
        pairs = zip(labels[name], checksums)
        labels[name] = [
            int(not label) if crc % n_folds == fold else label for label, crc in pairs
        ]
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    for query in (queries.quality_scores, queries.toxicity_scores):
        assert sort_rows(query(spark, str(tmp_path)).collect()) == sort_rows(
            query(spark, tiny_dir).collect()
        )


def test_quality_scores_match_unvectorized_reference(quality_model):
    texts = [
        generate_text(1, 150),
        generate_low_quality_text(2, 70) + generate_text(3, 40),
        "",
    ]
    weights = quality_model.weights
    for text, score in zip(texts, quality_model.score_texts(pa.array(texts))):
        pooled, total_attention = 0.0, 0.0
        for passage in quality.extract_passage_features(pa.array([text]))[0]:
            scaled = (passage - quality_model.centre) / quality_model.scale
            encoded = np.tanh(scaled @ weights["encoder"] + weights["encoder_bias"])
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            attention = np.exp(gated @ weights["energy"])
            pooled = pooled + attention * encoded
            total_attention = total_attention + attention
        logit = pooled / total_attention @ weights["output"] + weights["output_bias"][0]
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


@pytest.mark.parametrize("window", [1, 3, 50])
def test_window_size_does_not_affect_features(monkeypatch, window):
    repetitive_texts = [
        "",
        "so " * 900,
        f"{generate_text(1, 70)} {'x' * 2000} {generate_text(1, 70)}",
        " " * 700,
        "",
    ]
    texts = pa.array(
        [
            *repetitive_texts,
            *((text or "")[:20_000] for _, text in make_edge_case_rows()),
        ]
    )
    expected = quality.extract_passage_features(texts)[0]
    monkeypatch.setattr(quality, "_WINDOW_PASSAGES", window)
    assert np.array_equal(quality.extract_passage_features(texts)[0], expected)


def test_scoring_long_text_has_bounded_peak_memory(quality_model):
    text = pa.array(
        [
            " ".join(
                random.Random(0).choices(generate_text(0, 5000).split(), k=2_000_000)
            )
        ]
    )
    tracemalloc.start()
    try:
        (score,), peak_bytes = (
            quality_model.score_texts(text),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()
    assert score > 0.5 and peak_bytes < 6 * text.nbytes


def test_detects_obfuscated_insults_at_any_position(spark, toxicity_model):
    obfuscated_insults = [
        "NITWIT",
        "nit7wit",
        "blockxhead",
        "s.c.o.u.n.d.r.e.l",
        "n i t w i t",
        "scoun*drel",
    ]
    texts = [
        f"{generate_text(2000, 5)} {word}, {generate_text(2001, 5)}"
        for word in obfuscated_insults
    ]
    texts += [
        f"{generate_text(2002, 3000)} blockhead",
        generate_text(2003, 10),
        generate_text(2004, 3000),
        "a block of wit",
    ]
    scores = dict(
        toxicity.score_toxicity(
            create_documents_df(spark, [*enumerate(texts)]), toxicity_model
        ).collect()
    )
    assert [scores[n] >= 0.3 for n in range(len(texts))] == [True] * 7 + [False] * 3


def test_scores_every_edge_case_row(spark, quality_model, toxicity_model):
    docs = create_documents_df(spark, make_edge_case_rows())
    empty_df = create_documents_df(spark, [])
    for score_fn, model in (
        (quality.score_quality, quality_model),
        (toxicity.score_toxicity, toxicity_model),
    ):
        rows = score_fn(docs, model).collect()
        assert sort_rows([row.doc_id] for row in rows) == sort_rows(
            [doc_id] for doc_id, _ in make_edge_case_rows()
        )
        assert all(0 <= row.score <= 1 for row in rows)
        assert dict(rows)[9000] == pytest.approx(dict(rows)[9001], abs=1e-6)
        assert score_fn(empty_df, model).collect() == []


def test_empty_labels_give_neutral_quality_and_zero_toxicity(spark):
    docs = create_documents_df(spark, [(1, "some text"), (2, None)])
    labels = create_labels_df(spark, [])
    quality_df = quality.score_quality(docs, quality.fit_quality(docs, labels))
    toxicity_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert [row.score for row in quality_df.collect()] == [0.5, 0.5]
    assert [row.score for row in toxicity_df.collect()] == pytest.approx(
        [0, 0], abs=1e-6
    )


def test_single_class_training_predicts_that_class(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, 8)) for n in range(20)])
    labels = create_labels_df(spark, [(n, 1) for n in range(20)])
    quality_df = quality.score_quality(
        docs, quality.fit_quality(docs, labels, steps=100)
    )
    toxicity_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert all(row.score > 0.7 for row in quality_df.union(toxicity_df).collect())


def test_held_out_quality_error_rates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    false_positive_rate, false_negative_rate = compute_held_out_error_rates(
        spark, data_dir, queries.quality_scores(spark, data_dir), "quality"
    )
    assert false_positive_rate < 0.05 and false_negative_rate < 0.01


def test_held_out_toxicity_error_rates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    false_positive_rate, false_negative_rate = compute_held_out_error_rates(
        spark, data_dir, queries.toxicity_scores(spark, data_dir), "toxic"
    )
    assert false_positive_rate < 0.01 and false_negative_rate < 0.1
