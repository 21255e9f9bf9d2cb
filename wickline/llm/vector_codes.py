"""Integer product quantization with nearest-centroid search in the Walsh-Hadamard domain.

Each vector is split into subvectors (parts), which are encoded as the index of their nearest
centroid (codebook entry). Transforming subvectors padded to ``size`` components scales every
squared distance by exactly ``size`` and, for smooth subvectors, concentrates it in the low-sequency
coefficients. Squared differences are accumulated in sequency order, and a centroid is pruned once
its partial distance exceeds the best known distance. See Lu, Pan and Sun, "Efficient Codeword
Search Algorithm Based on Hadamard Transform" (2000).

All arithmetic after the initial rounding is integer, so codes do not depend on partitioning. Each
training round scans the data once and shuffles only the per-centroid sums.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numeric import is_finite
from wickline.llm import corpus, words
from wickline.support import files
from wickline.support.skew import salted_join

_BLOCK_ROWS = 512
_MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (n_parts, n_entries, width).

    A component x is quantized as ``floor(scale * x)``.
    """

    entries: np.ndarray
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct a vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file. Fails if the file exists, since stored codes depend on it."""
        components = self.entries.ravel().tolist()
        payload = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "components": components,
        }
        files.write_text_atomically(
            spark, files.qualify_path(spark, path), json.dumps(payload)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by ``save``."""
        payload = json.loads(files.read_text(spark, path))
        entries = np.array(payload["components"], np.int64).reshape(payload["shape"])
        return cls(entries, payload["scale"])


def fit_codebooks(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit k-means codebooks to every valid ``embedding``, seeded from the smallest ``vec_id``s.

    Each round moves a centroid to the floored mean of its assigned subvectors; a centroid with none
    is unchanged. Null vectors and vectors with a null or non-finite component are ignored. Shorter
    and empty vectors are zero-padded to the maximum length, rounded up to a multiple of
    ``n_parts``. Duplicate rows are all counted. When seeding, ID ties are broken by embedding and
    null IDs sort last. With fewer than ``n_entries`` vectors, each codebook has one centroid per
    vector. Components large enough for a squared distance to overflow 64 bits are rejected.
    """
    if not 1 <= n_entries <= _MAX_CODEBOOK_ENTRIES or n_parts < 1:
        raise ValueError(
            f"there must be a part or more, and from 1 to {_MAX_CODEBOOK_ENTRIES} entries"
        )
    valid_df = vectors.filter(_is_valid_embedding()).select("vec_id", "embedding")
    row_max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    max_dim, max_abs = valid_df.agg(
        F.max(F.size("embedding")), F.max(row_max_abs)
    ).first()
    width = math.ceil((max_dim or 0) / n_parts)
    if 2 * (scale * (max_abs or 0) + 1) * math.sqrt(n_parts * width) >= math.sqrt(
        2**63
    ):
        raise ValueError(
            f"components of up to {max_abs} need a smaller scale than {scale}"
        )

    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    centroids = _parts(seeds["embedding"].combine_chunks(), n_parts, width, scale)
    for _ in range(rounds if centroids.size else 0):
        centroids = _update_centroids(valid_df, Codebooks(centroids, scale))
    return Codebooks(centroids, scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace ``embedding`` with its ``code`` and quantization ``error``, dropping invalid rows.

    The code has one byte per subvector: the index of its nearest centroid, or the lowest index on
    a tie. ``error`` is the sum of the squared distances to those centroids. Existing ``code`` and
    ``error`` columns are overwritten.
    """

    @F.arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes, errors = [], []
        for _, assignments, distances in _assign_nearest_centroids(
            embeddings, codebooks
        ):
            codes += map(bytes, assignments.T.tolist())
            errors += distances.sum(axis=0).tolist()
        columns = [pa.array(codes, pa.binary()), pa.array(errors, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    encoded_df = vectors.filter(_is_valid_embedding()).withColumn(
        "embedding", encode("embedding")
    )
    fields = {name: F.col("embedding")[name] for name in ("code", "error")}
    return encoded_df.withColumns(fields).drop("embedding")


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add an ``embedding`` column reconstructed from ``code``, including any padding.

    A null code decodes to null. A code that is invalid for these codebooks fails the job.
    """
    n_parts, n_entries, width = codebooks.entries.shape

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes, code_offsets = corpus.flatten(codes.drop_null())
        if (np.diff(code_offsets) != n_parts).any() or (
            indexes.astype(int) >= n_entries
        ).any():
            raise ValueError(
                f"a code must have {n_parts} bytes, each below {n_entries}"
            )
        centroids = codebooks.entries[np.arange(n_parts), indexes.reshape(-1, n_parts)]
        offsets = np.append(0, np.cumsum(codes.is_valid())).astype(np.int32) * (
            n_parts * width
        )
        return pa.ListArray.from_arrays(
            offsets, centroids.ravel() / codebooks.scale, mask=codes.is_null()
        )

    return encoded_df.withColumn("embedding", decode("code"))


def with_group_error(
    encoded_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the total ``error`` per ``group_col`` value. Nulls form one group."""
    keyed_df = encoded_df.select(
        F.array(group_col).alias("group"), F.struct("*").alias("row")
    )
    totals_df = keyed_df.groupBy("group").agg(F.sum("row.error").alias("total"))
    joined_df = salted_join(keyed_df, totals_df, ["group"])
    return joined_df.select(
        F.col("row").withField(output_col, F.col("total")).alias("row")
    ).select("row.*")


def walsh_hadamard_transform(parts: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power of two and return its unscaled transform in sequency order."""
    n_rows, width = parts.shape
    size = 1 << max(width - 1, 0).bit_length()
    values = np.zeros((n_rows, size, 1), parts.dtype)
    values[:, :width, 0] = parts
    while values.shape[1] > 1:
        left = values[:, 0::2]
        right = values[:, 1::2].copy()
        # Odd-sequency Walsh functions end at -1, so negate the right half to avoid a sign change.
        right[..., 1::2] *= -1
        values = np.stack([left + right, left - right], axis=-1)
        values = values.reshape(n_rows, left.shape[1], 2 * left.shape[2])
    return values[:, 0]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index (lowest on a tie) and squared distance.

    Partial distances over the first half of the coefficients are computed for all centroids. The
    full distance to the best of these is an upper bound, and candidates that exceed it are pruned
    after each additional eighth of the coefficients.
    """
    max_abs = max(int(np.abs(values).max(initial=0)) for values in (parts, entries))
    max_distance = 2 * (2 * parts.shape[1] * max_abs) ** 2
    dtype = (
        np.int32
        if max_distance < 2**31
        else np.int64 if max_distance < 2**63 else object
    )
    coefficients = walsh_hadamard_transform(
        np.concatenate([parts, entries]).astype(dtype)
    ).T.copy()
    part_coefs, entry_coefs = np.hsplit(coefficients, [len(parts)])
    size = len(coefficients)

    n_initial = max(size // 2, 1)
    step = max(size // 8, 1)
    dists, squares = (np.zeros((len(parts), len(entries)), dtype) for _ in range(2))
    for k in range(n_initial):
        np.subtract(part_coefs[k, :, None], entry_coefs[k], out=squares)
        dists += np.square(squares, out=squares)
    bound = ((part_coefs - entry_coefs[:, dists.argmin(axis=1)]) ** 2).sum(
        axis=0, dtype=dtype
    )
    active = np.flatnonzero(dists <= bound[:, None])
    part_idx = active // len(entries)
    dists = dists.take(active)
    entry_idx = active - part_idx * len(entries)
    for start in range(n_initial, size, step):
        for k in range(start, start + step):
            dists += (
                part_coefs[k].take(part_idx) - entry_coefs[k].take(entry_idx)
            ) ** 2
        active = np.flatnonzero(dists <= bound.take(part_idx))
        part_idx = part_idx.take(active)
        entry_idx = entry_idx.take(active)
        dists = dists.take(active)

    all_parts = np.arange(len(parts))
    min_dists = np.minimum.reduceat(dists, part_idx.searchsorted(all_parts))
    ties = np.flatnonzero(dists == min_dists[part_idx])
    return entry_idx[ties[part_idx[ties].searchsorted(all_parts)]], (
        min_dists // size
    ).astype(np.int64)


def _is_valid_embedding() -> Column:
    return F.forall("embedding", is_finite)


def _parts(embeddings: pa.Array, n_parts: int, width: int, scale: int) -> np.ndarray:
    """Split embeddings into zero-padded integer subvectors of shape (n_parts, n_vectors, width)."""
    lengths = embeddings.value_lengths().to_numpy()
    if lengths.max(initial=0) > n_parts * width:
        raise ValueError(
            f"the codebooks cover {n_parts * width} components, not {lengths.max()}"
        )
    quantized = np.floor(embeddings.flatten().to_numpy().astype(np.float64) * scale)
    padded = np.zeros((len(lengths), n_parts * width), np.int64)
    padded[
        np.repeat(np.arange(len(lengths)), lengths), words.concat_ranges(lengths)
    ] = (pa.array(quantized).cast(pa.int64()).to_numpy())
    return padded.reshape(len(lengths), n_parts, width).swapaxes(0, 1).copy()


def _assign_nearest_centroids(
    embeddings: pa.Array, codebooks: Codebooks
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield subvectors, centroid assignments and distances per block, indexed by part first."""
    n_parts, _, width = codebooks.entries.shape
    for start in range(0, len(embeddings), _BLOCK_ROWS):
        parts = _parts(
            embeddings.slice(start, _BLOCK_ROWS), n_parts, width, codebooks.scale
        )
        assignments, distances = zip(*map(nearest_entries, parts, codebooks.entries))
        yield parts, np.array(assignments), np.array(distances)


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Run one k-means iteration over all vectors and return the updated centroids."""
    n_parts, n_entries, width = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width), np.int64)
        counts = np.zeros(len(sums), np.int64)
        for batch in batches:
            for parts, assignments, _ in _assign_nearest_centroids(
                batch["embedding"], codebooks
            ):
                cells = (assignments + n_entries * np.arange(n_parts)[:, None]).ravel()
                np.add.at(sums, cells, parts.reshape(-1, width))
                counts += np.bincount(cells, minlength=len(counts))
        if len(nonempty := np.flatnonzero(counts)):
            totals = corpus.to_list_array(sums[nonempty])
            yield pa.record_batch(
                {"cell": nonempty, "count": counts[nonempty], "sums": totals}
            )

    partials_df = vectors.select("embedding").mapInArrow(
        aggregate_partition, "cell long, count long, sums array<long>"
    )
    totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(width)))
    centroids = codebooks.entries.reshape(-1, width).copy()
    for cell, count, sums in (
        partials_df.groupBy("cell").agg(F.sum("count"), totals).collect()
    ):
        centroids[cell] = [total // count for total in sums]
    return centroids.reshape(codebooks.entries.shape)
