import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import sort_rows
from wickline.llm import queries, vector_codes
from wickline.support.skew import GROUP_ROWS_SETTING

SCHEMA = (
    "vec_id long, embedding array<float>, label int, code string, row int, count int"
)


def naive_nearest(
    subvectors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((subvectors[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def naive_codes(rows: list[tuple], n_entries: int) -> tuple[list[tuple], list]:
    """Run product quantization using brute-force nearest-neighbor search.

    Return each valid row's ID, code, error and per-label total error, along with the codebooks.
    """
    rows = [
        r for r in rows if r[1] is not None and all(math.isfinite(x or 0) for x in r[1])
    ]
    rows = sorted(
        (r for r in rows if None not in r[1]), key=lambda r: (r[0] is None, *r[:2])
    )
    padded_dim = 4 * math.ceil(max(len(row[1]) for row in rows) / 4)
    scaled_vectors = [
        [math.floor(1024 * x) for x in row[1]] + [0] * (padded_dim - len(row[1]))
        for row in rows
    ]
    codes, errors, codebooks = [], 0, []
    for subvectors in np.hsplit(np.array(scaled_vectors, np.int64), 4):
        codebook = subvectors[:n_entries].copy()
        for _ in range(4):
            nearest, _ = naive_nearest(subvectors, codebook)
            for entry in set(nearest):
                codebook[entry] = (
                    subvectors[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        nearest, distances = naive_nearest(subvectors, codebook)
        codes.append(nearest.tolist())
        codebooks.append(codebook.tolist())
        errors = errors + distances
    label_errors = Counter()
    for row, error in zip(rows, errors.tolist()):
        label_errors[row[2]] += error
    encoded = zip(rows, zip(*codes), errors.tolist())
    return [
        (row[0], bytes(code), error, label_errors[row[2]])
        for row, code, error in encoded
    ], codebooks


def assert_equals_naive(spark, rows: list[tuple], n_entries: int) -> None:
    vectors_df = spark.createDataFrame(
        [(*row, "clash", 0, 0) for row in rows], SCHEMA
    ).repartition(3)
    codebooks = vector_codes.fit_codebooks(vectors_df, n_entries=n_entries)
    encoded_df = vector_codes.encode_vectors(vectors_df, codebooks)
    encoded_df = vector_codes.with_group_error(encoded_df, "label", "sum")
    expected, entries = naive_codes(
        [tuple(row) for row in vectors_df.collect()], n_entries
    )
    assert codebooks.entries.tolist() == entries
    assert sort_rows(
        encoded_df.select("vec_id", "code", "error", "sum").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("size", [1, 2, 8, 32])
def test_walsh_hadamard_transform_is_orthogonal_and_sequency_ordered(size):
    basis = vector_codes.walsh_hadamard_transform(np.eye(size, dtype=np.int64)).T
    assert (basis @ basis.T == size * np.eye(size)).all()
    assert (np.diff(basis) != 0).sum(axis=1).tolist() == list(range(size))


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 20),
    st.integers(1, 40),
    st.sampled_from([1, 500, 2**28]),
    st.integers(0, 99),
)
def test_pruned_search_finds_first_nearest_entry(dim, n_entries, max_abs, seed):
    rng = np.random.default_rng(seed)
    subvectors, entries = (
        rng.integers(-max_abs, max_abs + 1, (n, dim)) for n in (50, n_entries)
    )
    actual = vector_codes.nearest_entries(subvectors, entries)
    assert np.array_equal(actual, naive_nearest(subvectors, entries))


def test_embedding_codes_query_matches_brute_force(spark, small_dir):
    rows = [
        tuple(row)
        for row in queries.read_table(spark, small_dir, "embeddings").collect()
    ]
    expected, entries = naive_codes(rows, 256)
    digest = hashlib.sha256(",".join(map(str, np.ravel(entries))).encode()).hexdigest()
    assert sort_rows(queries.embedding_codes(spark, small_dir).collect()) == sort_rows(
        (vec_id, code.hex(), *errors, digest) for vec_id, code, *errors in expected
    )


def test_handles_edge_case_vectors_ties_and_skewed_labels(spark, configure):
    configure({GROUP_ROWS_SETTING: 10})
    rng = np.random.default_rng(0)
    rows = [
        (n, (rng.integers(-2, 2, 10) / 700).tolist(), [None, 1][n % 2])
        for n in range(9, 90)
    ]
    rows += [
        (0, None, 1),
        (1, [0.5, None], 1),
        (2, [math.nan], 2),
        (3, [1.0, -math.inf], 2),
    ]
    rows += [
        (4, [], 2),
        (5, [-1e-9, 3e4], 3),
        rows[0],
        (rows[0][0], [-1.0], 3),
        (None, [0.3], 3),
    ]
    assert_equals_naive(spark, rows, n_entries=7)


@pytest.mark.parametrize("vector", [[], [0.1, -0.2, 0.3, 0.4]])
def test_handles_fewer_vectors_than_codebook_entries(spark, vector):
    assert_equals_naive(spark, [(1, vector, None), (2, vector, 1)], n_entries=256)


def test_decode_reconstructs_vector_from_codebook_entries(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.5, -0.25, 1.0, 0.0], 0, "", 0, 0)], SCHEMA
    )
    codebooks = vector_codes.fit_codebooks(vectors_df, n_parts=2, rounds=0)
    code = vector_codes.encode_vectors(vectors_df, codebooks).first().code
    assert codebooks.decode(code).tolist() == [0.5, -0.25, 1.0, 0.0]


def test_saved_codebooks_reconstruct_vectors_with_reported_error(spark, tmp_path):
    originals = np.random.default_rng(1).normal(size=(60, 8)).astype(np.float32)
    rows = [(n, vector.tolist(), 0, "", 0, 0) for n, vector in enumerate(originals)]
    vectors_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    path = f"{tmp_path}/codebooks.json"
    fitted_codebooks = vector_codes.fit_codebooks(vectors_df, n_entries=9, rounds=1)
    fitted_codebooks.save(spark, path)
    with pytest.raises(OSError):
        fitted_codebooks.save(spark, path)

    loaded_codebooks = vector_codes.Codebooks.load(spark, path)
    encoded_df = vector_codes.encode_vectors(vectors_df, fitted_codebooks)
    encoded_df = encoded_df.selectExpr(
        "vec_id", "if(vec_id % 7 = 0, NULL, code) AS code", "error"
    )
    decoded = vector_codes.decode_vectors(encoded_df, loaded_codebooks).collect()
    assert {row.vec_id for row in decoded if row.embedding is None} == set(
        range(0, 60, 7)
    )
    for vec_id, _, error, embedding in (row for row in decoded if row.code):
        residual = np.floor(1024 * originals[vec_id]) - 1024 * np.array(embedding)
        assert (residual**2).sum() == error
    with pytest.raises(Exception, match="each below 9"):
        vector_codes.decode_vectors(
            spark.sql("SELECT X'00000009' AS code"), loaded_codebooks
        ).collect()


def test_handles_empty_input_and_rejects_out_of_range_values(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        vector_codes.encode_vectors(
            empty_df, vector_codes.fit_codebooks(empty_df)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="smaller scale"):
        vector_codes.fit_codebooks(
            spark.createDataFrame([(1, [1e30], 0, "", 0, 0)], SCHEMA)
        )
