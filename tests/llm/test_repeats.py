import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from wickline.llm import queries, repeats
from wickline.llm.induced_sort import sorted_suffixes


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def collect_sorted_rows(df):
    return sort_rows(
        (r.doc_id, r.n_bytes, [*map(tuple, r.spans)], bytes(r.kept))
        for r in df.collect()
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.integers(1, 4), max_size=40),
    st.integers(1, 6),
    st.sampled_from([3, 16, 4096]),
)
def test_induced_sort_matches_naive_sort_at_any_memory_limit(
    symbols, n_repeats, memory
):
    text = [*symbols * n_repeats, 0]
    chunks = list(sorted_suffixes(np.array(text, np.uint16), 12, memory))
    order = sorted(range(len(text) - 1), key=lambda i: text[i:], reverse=True)
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert [i for positions, _ in chunks for i in positions] == order
    assert [n for _, lengths in chunks for n in lengths][1:] == [
        min(n, 12) for n in lcp_lengths
    ]


@pytest.mark.parametrize(("length", "shard_bytes"), [(200, 1 << 20), (40, 600)])
def test_remove_repeats_matches_brute_force(spark, length, shard_bytes):
    texts = [
        replace_random_words(generate_text(seed % 3, 300), seed, seed % 5)
        for seed in range(20)
    ]
    texts += [
        f"{generate_text(n, 20)} {generate_text(50, 40)} {generate_text(n + 100, 20)}"
        for n in range(200, 240)
    ]
    texts += [
        generate_text(60, 50) * 2,
        "ab" * 101,
        "c" * 200,
        "d" * 201,
        generate_text(77, 40_000)[130_900:131_300],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = repeats.remove_repeats(
        create_documents_df(spark, rows), length, shard_bytes
    )
    assert collect_sorted_rows(result_df) == sort_rows(brute_force(rows, length))


def test_shard_exceeding_memory_limit_is_sorted_on_disk(spark):
    rows = [
        (n, replace_random_words(generate_text(n % 3, 600), n, n % 7))
        for n in range(15)
    ]
    result_df = repeats.remove_repeats(create_documents_df(spark, rows), memory=512)
    assert collect_sorted_rows(result_df) == sort_rows(brute_force(rows, 200))


def test_removes_nothing_when_suffix_sort_returns_no_repeats(spark, monkeypatch):
    empty_df = spark.createDataFrame([], "key long, start long, end long")
    monkeypatch.setattr(repeats, "_sorted_repeats", lambda *_: empty_df)
    result_df = repeats.remove_repeats(
        create_documents_df(spark, [(n, generate_text(0, 100)) for n in range(5)])
    )
    assert [row.spans for row in result_df.collect()] == [[]] * 5


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(f"{n:03d} " for n in range(75))
    rows = [(1, text[:150]), (2, text[150:]), (3, text)]
    assert [
        row.spans
        for row in repeats.remove_repeats(create_documents_df(spark, rows)).collect()
    ] == [[]] * 3


def test_strip_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = generate_text(1, 50)
    rows = [(1, f"aé{shared}é"), (2, f"bĩ{shared}è"), (3, shared), (4, None), (5, "")]
    actual = repeats.strip_repeats(create_documents_df(spark, rows)).collect()
    expected = [(1, "a"), (2, "b"), (4, None), (5, "")]
    assert sort_rows(actual) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_remove_repeats_handles_empty_input(spark):
    assert repeats.remove_repeats(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            read_rows(spark, tiny_dir), 200
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, tiny_dir).collect()) == sort_rows(
        expected
    )
