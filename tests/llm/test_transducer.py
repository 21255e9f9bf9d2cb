from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from wickline.llm import queries, tokens, transducer

PATH = tokens.tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
WHITESPACE = [" ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c"]
FRAGMENTS = [
    *WHITESPACE,
    "a",
    "aaaaaaa",
    "the",
    "É",
    "'",
    "'s",
    "'ll",
    "l",
    "000",
    "=====",
    "😀",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), st.text(max_size=20)
)


@cache
def library():
    return Tokenizer.from_file(PATH)


@cache
def counter():
    return transducer.TokenCounter(Path(PATH).read_text(encoding="utf-8"))


def expected(rows):
    for doc_id, text in rows:
        ids = library().encode(text or "", add_special_tokens=False).ids
        yield doc_id, len((text or "").encode()), len(ids)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5), st.sampled_from([1, 3, 8, 128]))
def test_counts_match_reference_tokenizer_at_any_chunk_size(texts, chunk_bytes):
    counts = counter().count(pa.array(texts, pa.string()), chunk_bytes)
    assert counts.tolist() == [
        n_tokens for _, _, n_tokens in expected(enumerate(texts))
    ]


def test_counts_are_correct_after_state_cache_eviction(monkeypatch):
    monkeypatch.setattr(transducer, "_MOST_STATES", 10)
    monkeypatch.setattr(transducer.corpus, "SLICE_BYTES", 50)
    texts = [generate_text(1, 200), generate_text(2, 200).replace(" ", ""), "=" * 1001]
    counts = counter().count(pa.array(texts), 16)
    assert counts.tolist() == [
        n_tokens for _, _, n_tokens in expected(enumerate(texts))
    ]


def test_count_tokens_handles_edge_cases_and_empty_input(spark):
    result_df = transducer.count_tokens(
        create_documents_df(spark, make_edge_case_rows()), PATH
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected(make_edge_case_rows()))
    assert transducer.count_tokens(create_documents_df(spark, []), PATH).collect() == []


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        transducer.count_tokens(
            create_documents_df(spark, []),
            tokens.tokenizer_path(queries.WORD_LEVEL_TOKENIZER),
        )


def test_token_counts_query_matches_reference_tokenizer(spark, small_dir):
    rows = [(*row, row[-1] > 512) for row in expected(read_rows(spark, small_dir))]
    assert sort_rows(queries.token_counts(spark, small_dir).collect()) == sort_rows(
        rows
    )
