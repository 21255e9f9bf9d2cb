"""Test tokenization, sequence packing and the binary store against the tokenizers library."""

import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from wickline.llm import packing, queries, token_store, tokens

BYTE_LEVEL = tokens.tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
WORD_LEVEL = tokens.tokenizer_path(queries.WORD_LEVEL_TOKENIZER)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x85",
    "a",
    "É",
    "é",
    "́",
    "'s",
    "'",
    "1",
    "!",
    ".",
    "×",
    "Σ",
    "字",
    "<|endoftext|>",
]


@cache
def library(path):
    return Tokenizer.from_file(path)


@cache
def encoder(path):
    return tokens.Encoder(Path(path).read_text(encoding="utf-8"), 7)


def id_bytes(path, text, end_id):
    ids = library(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        data = id_bytes(BYTE_LEVEL, text, 0)
        ends = range(len(data) // 4, 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, data[4 * start : 4 * end]


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(path, texts):
    ids, bounds = encoder(path).encode(pa.array(texts, pa.string()))
    actual = [doc_tokens.tobytes() for doc_tokens in np.split(ids, bounds[1:-1])]
    assert actual == [id_bytes(path, text, 7) for text in texts]


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL])
def test_small_cache_and_block_sizes_do_not_change_token_ids(path, monkeypatch):
    for name, size in (
        ("_CACHE_SLOTS", 16),
        ("_CACHED_IDS", 200),
        ("_BLOCK_BYTES", 101),
    ):
        monkeypatch.setattr(tokens, name, size)
    texts = [
        generate_text(1, 900, 50),
        "",
        "x" * 500,
        " ".join(map(chr, range(32, 400))),
        "a\0 a\0\0 ÀßÿÞ",
    ]
    ids, bounds = tokens.Encoder(Path(path).read_text(encoding="utf-8"), 7).encode(
        pa.array(texts)
    )
    actual = [doc_tokens.tobytes() for doc_tokens in np.split(ids, bounds[1:-1])]
    assert actual == [id_bytes(path, text, 7) for text in texts]


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    bin_loads, expected_offsets = [], []
    for size in sizes:
        best_load = max((load for load in bin_loads if load + size <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
        expected_offsets.append(best_load)
    _, offsets, actual_loads = packing.best_fit(sizes, 20)
    assert offsets == expected_offsets and sorted(filter(None, actual_loads)) == sorted(
        bin_loads
    )


def test_packing_leaves_no_mergeable_sequences(spark):
    chunks_df = spark.createDataFrame(pa.table({"length": [70] * 2000 + [50, 45]}))
    packed_rows = packing.pack_pieces(chunks_df, 100, group_items=100).collect()
    assert count_sequences(packed_rows, 100) == 2001


def test_only_first_chunk_of_document_can_be_below_capacity(spark):
    rows = [
        (1, "a" + " a" * 62),
        (2, "a" + " a" * 63),
        (3, "a" + " a" * 126),
        *make_edge_case_rows(),
    ]
    actual = packing.chunk_documents(
        create_documents_df(spark, rows), BYTE_LEVEL, end_id=0, capacity=64
    ).collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in actual) == sort_rows(
        expected_pieces(rows, 64)
    )


def test_best_fit_selects_tightest_bin():
    assert packing.best_fit([7, 6, 4, 3, 2], 10) == (
        [0, 1, 1, 0, 4],
        [0, 0, 6, 7, 0],
        [10, 10, 0, 0, 2],
    )


def test_multilevel_packing_reduces_padding_from_small_groups(spark):
    lengths = np.random.default_rng(0).integers(1, 60, 3000)
    chunks_df = spark.createDataFrame(
        pa.table({"length": lengths, "item": lengths, "offset": lengths})
    )
    padding = []
    # With full_share=0, every bin is finalized immediately, so packing uses a single level.
    for full_share in (0, 0.98):
        packed_rows = packing.pack_pieces(
            chunks_df, 100, full_share, group_items=20
        ).collect()
        assert sorted(row.item for row in packed_rows) == sorted(lengths)
        padding.append(100 * count_sequences(packed_rows, 100) - lengths.sum())
    assert padding[1] < padding[0] / 2


def test_packing_rejects_oversized_chunk(spark):
    with pytest.raises(Exception, match="length must be from 1 to 10"):
        packing.pack_pieces(spark.range(9, 12).toDF("length"), capacity=10)


def test_assemble_sequences_concatenates_chunks_in_offset_order(spark):
    rows = [(1, "one two three"), (2, None), (3, "four")]
    chunks_df = packing.chunk_documents(
        create_documents_df(spark, rows), BYTE_LEVEL, end_id=0, capacity=8
    )
    (sequence,) = packing.assemble_sequences(
        packing.pack_pieces(chunks_df, capacity=8)
    ).collect()
    assert (sequence.doc_ids, sequence.offsets) == ([1, 3, 2], [0, 4, 6])
    assert sequence.ids == b"".join(
        id_bytes(BYTE_LEVEL, rows[i][1], 0) for i in (0, 2, 1)
    )


def test_packed_sequences_query_matches_reference_and_is_near_optimal(spark, small_dir):
    packed_rows = queries.packed_sequences(spark, small_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(read_rows(spark, small_dir), 2048)
    ]
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    assert (
        count_sequences(packed_rows, 2048)
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )


def test_token_store_round_trips_all_rows_in_id_order(spark, tmp_path):
    rows = [(n, generate_text(n, n % 30)) for n in range(300)] + make_edge_case_rows()
    store_path = str(tmp_path / "a store")
    token_store.write_tokens(
        create_documents_df(spark, rows),
        store_path,
        WORD_LEVEL,
        end_id=2,
        dictionary_bytes=4096,
    )
    actual = token_store.read_tokens(spark, store_path).orderBy("start").collect()
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in actual) == sort_rows(
        (doc_id, id_bytes(WORD_LEVEL, text, 2)) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    filtered_rows = (
        token_store.read_tokens(spark, store_path, [5, 7, 250])
        .orderBy("start")
        .collect()
    )
    assert filtered_rows == [actual[5], actual[7], actual[250]]
    with pytest.raises(FileExistsError):
        token_store.write_tokens(
            create_documents_df(spark, rows), store_path, WORD_LEVEL, end_id=2
        )


def test_trained_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 25, vocabulary=200)) for n in range(1500)]
    )
    sizes = []
    for name, sample_rows in (("trained", 1000), ("untrained", 0)):
        token_store.write_tokens(
            docs_df, str(tmp_path / name), WORD_LEVEL, 2, 8192, sample_rows
        )
        sizes.append(
            spark.read.parquet(str(tmp_path / name / "index"))
            .agg(F.sum("size"))
            .first()[0]
        )
    assert sizes[0] < 0.8 * sizes[1]


def test_read_tokens_rejects_shard_with_mismatched_dictionary(spark, tmp_path):
    token_store.write_tokens(
        create_documents_df(spark, [(1, "a b")]), str(tmp_path / "store"), WORD_LEVEL, 2
    )
    (shard,) = (tmp_path / "store" / "shards").glob("*.bin")
    # Deliberately corrupt the dictionary hash.
    shard.write_bytes(bytes(32) + shard.read_bytes()[32:])
    with pytest.raises(Exception, match="another dictionary"):
        token_store.read_tokens(spark, str(tmp_path / "store")).collect()


def test_packing_and_token_store_handle_empty_input(spark, tmp_path):
    docs_df = create_documents_df(spark, [])
    assert (
        packing.pack_pieces(
            packing.chunk_documents(docs_df, BYTE_LEVEL, end_id=0)
        ).collect()
        == []
    )
    token_store.write_tokens(docs_df, str(tmp_path / "store"), WORD_LEVEL, end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path / "store")).collect() == []


def test_stored_token_ids_query_matches_reference_tokenizer(spark, tiny_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(spark, tiny_dir)):
        data = id_bytes(WORD_LEVEL, text, 2)
        expected.append((doc_id, start, len(data) // 4, zlib.crc32(data)))
        start += len(data) // 4
    assert sort_rows(queries.stored_token_ids(spark, tiny_dir).collect()) == sort_rows(
        expected
    )
