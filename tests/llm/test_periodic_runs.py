import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from wickline.llm import lyndon
from wickline.llm.periodic_runs import detect_runs, strip_runs, most_repeated_run

TEXTS_STRATEGY = st.lists(
    st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=3
)


def naive_runs(words: list, min_repeats: int = 4, min_words: int = 6) -> list[tuple]:
    """Return each run's ``(start, length, period)`` by trying every period at every word."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(len(words) // min_repeats, 0, -1):
        matches = np.concatenate([[0], codes[period:] == codes[:-period], [0]])
        for start, stop in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if stop + period - start >= max(min_words, min_repeats * period):
                min_periods[start, stop + period - start] = period
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=by_start
    )


def by_start(run: tuple) -> tuple:
    return run[0], run[2]


def naive_collapse_runs(words: list[bytes], runs: list[tuple]) -> bytes:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped)


def concatenate_texts(texts: list[list[int]]) -> tuple[np.ndarray, list[int]]:
    symbols, offsets = [-1], []
    for index, text in enumerate(texts):
        offsets.append(len(symbols))
        symbols += [*text, -2 - index]
    return np.array(symbols, np.int32), offsets


def make_fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@settings(max_examples=200, deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_lyndon_array_finds_longest_words_and_groups_equal_words(texts, is_reversed):
    symbols, offsets = concatenate_texts(texts)
    ends, groups = lyndon.lyndon_array(symbols, is_reversed)
    for text, offset in zip(texts, offsets):
        text = [-symbol if is_reversed else symbol for symbol in text]
        indices = range(len(text))
        longest = [
            text[
                i : next(j for j in range(i + 1, len(text) + 1) if text[j:] < text[i:])
            ]
            for i in indices
        ]
        assert [text[i : ends[offset + i] - offset] for i in indices] == longest
        for i in indices:
            same_group = [
                j
                for j in indices
                if i == j or groups[offset + i] == groups[offset + j] != 0
            ]
            assert same_group == [j for j in indices if longest[j] == longest[i]]


@settings(max_examples=300, deadline=None)
@given(TEXTS_STRATEGY, st.integers(2, 4), st.integers(1, 7))
def test_find_runs_matches_brute_force(texts, min_repeats, min_length):
    symbols, offsets = concatenate_texts(texts)
    assert lyndon.find_runs(symbols, min_repeats, min_length).tolist() == [
        [offset + start, period, length]
        for text, offset in zip(texts, offsets)
        for start, length, period in naive_runs(text, min_repeats, min_length)
    ]


@pytest.mark.parametrize("period", [1, 7, 60_000])
def test_long_periodic_text_yields_single_run(period):
    symbols, _ = concatenate_texts([[i % period for i in range(300_000)]])
    assert lyndon.find_runs(symbols, 4, 6).tolist() == [[1, period, 300_000]]


@pytest.mark.parametrize("min_repeats", [2, 4])
def test_detect_runs_matches_brute_force(spark, min_repeats):
    rng = random.Random(0)
    texts = [
        " ".join(make_fibonacci_word(700)),
        f"{generate_text(1, 30)} {(generate_text(2, 5) + ' ') * 9}{generate_text(3, 9)}",
        "no no no no no no\tno\n\nstop " * 5,
        "five five five five five Five a a a a a a",
        *(" ".join(rng.choices(["ü", "u", "\0"], [6, 2, 1], k=200)) for _ in range(20)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = naive_runs(words, min_repeats)
        best = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
        expected.append(
            (doc_id, len(words), runs, naive_collapse_runs(words, runs).decode(), best)
        )
    result_df = detect_runs(create_documents_df(spark, rows), min_repeats).withColumn(
        "best", most_repeated_run("runs")
    )
    assert sort_rows(
        (doc_id, n_words, [*map(tuple, runs)], collapsed, best and tuple(best))
        for doc_id, n_words, runs, collapsed, best in result_df.collect()
    ) == sort_rows(expected)


def test_strip_runs_matches_brute_force_and_preserves_whitespace(spark):
    formatted_text = "  Title\n\nbuy now\tbuy now buy\nnow buy now buy\n\n  the  end\n"
    texts = [
        formatted_text,
        " ".join(make_fibonacci_word(700)),
        "ü ü ü ü ü ü\tü\n\nstop " * 5,
    ]
    rows = strip_runs(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]), 3
    ).collect()
    stripped = [
        row.text for row in sorted(row for row in rows if row.doc_id in range(3))
    ]
    assert stripped[0] == "  Title\n\nbuy now\n\n  the  end\n"
    for text, actual in zip(texts, stripped):
        words = text.encode().split()
        assert (
            actual.encode().split()
            == naive_collapse_runs(words, naive_runs(words, 3)).split()
        )
    unchanged_rows = (row for row in rows if row.doc_id not in range(3))
    assert sort_rows(unchanged_rows) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()
    )
    assert strip_runs(create_documents_df(spark, [])).collect() == []


def test_detect_runs_handles_empty_input_and_rejects_min_repeats_below_two(spark):
    assert detect_runs(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        detect_runs(create_documents_df(spark, []), min_repeats=1)
