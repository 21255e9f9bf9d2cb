"""Binary token ID storage, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and block compression prevents random access. A
dictionary trained on serialized ID arrays solves both problems: frames stay small, and each can be
fetched with a single range read. A store is a directory containing:

- ``shards/*.bin``: the dictionary's SHA-256, then one frame per document, ordered by document ID.
  Each frame holds little-endian unsigned token IDs, whose width depends on the vocabulary.
- ``index/``: Parquet with each document's shard file, byte offset and size, and token range.
- ``header/``: one Parquet row with the dictionary, its hash and the ID width. It is written last.

Each task attempt writes to a unique shard name and readers only follow the committed index, so
files orphaned by failed or retried tasks are never read. Executors access shards via ``task_files``.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm import corpus, task_files, tokens
from wickline.support import files
from wickline.support.scratch import Workspace
from wickline.support.skew import broadcast_if_small, shuffle_partitions

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, size long"
)
_HEADER_SCHEMA = "dictionary binary, dictionary_sha256 string, id_bytes int"
_COMPRESSION_LEVEL = 3
_MIN_TRAINING_SAMPLES = 8


class _Codec(NamedTuple):
    dictionary: bytes
    id_bytes: int

    @property
    def digest(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def options(self) -> dict:
        return (
            {"dict_data": zstandard.ZstdCompressionDict(self.dictionary)}
            if self.dictionary
            else {}
        )

    def serialize(self, ids: np.ndarray, token_offsets: np.ndarray) -> list[bytes]:
        packed_ids = ids.astype(f"<u{self.id_bytes}")
        return [
            packed_ids[start:end].tobytes()
            for start, end in pairwise(token_offsets.tolist())
        ]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 110 << 10,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
) -> None:
    """Write each document's token IDs, followed by ``end_id``, to a new store at ``path``.

    The dictionary is trained on a sample capped at ``sample_rows`` texts and ``sample_bytes`` in
    total. If the sample fits in the dictionary or has fewer than eight texts, it is used as a
    raw-content dictionary instead. Training errors propagate. Null or empty text encodes to just
    ``end_id``. Rows with the same document ID are stored contiguously, with null IDs last.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} exists; a token store is written to a new folder"
        )
    keyed_df = tokens.with_valid_text(
        corpus.add_row_keys(docs).select("key", "doc_id", "text")
    )
    get_encoder = tokens.encoder(spark, tokenizer_path, end_id)
    base_codec = _Codec(
        b"", _get_id_width(tokens.read_definition(spark, tokenizer_path), end_id)
    )

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            yield pa.record_batch(
                {"ids": base_codec.serialize(*get_encoder().encode(batch["text"]))}
            )

    sample_df = corpus.bounded_sample(
        keyed_df.select("text"), sample_rows, sample_bytes
    )
    samples = sorted(
        bytes(row.ids)
        for row in sample_df.mapInArrow(serialize_batches, "ids binary").collect()
    )
    codec = base_codec._replace(dictionary=_train_dictionary(samples, dictionary_bytes))
    shards_uri = files.qualify_path(spark, files.join(path, "shards"))
    storage = task_files.resolve_storage(spark, shards_uri)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = corpus.slice_batches(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        filesystem, shards_dir = storage.locate(shards_uri)
        filesystem.create_dir(shards_dir)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, write_checksum=True, **codec.options()
        )
        with filesystem.open_output_stream(f"{shards_dir}/{shard_name}") as shard:
            n_bytes, n_tokens = shard.write(codec.digest), 0
            for batch in chain([first_batch], sliced_batches):
                ids, token_offsets = get_encoder().encode(batch["text"])
                frames = [
                    compressor.compress(payload)
                    for payload in codec.serialize(ids, token_offsets)
                ]
                frame_offsets = np.cumsum([n_bytes, *map(len, frames)])
                shard.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": n_tokens + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "file": pa.repeat(shard_name, batch.num_rows),
                        "offset": frame_offsets[:-1],
                        "size": np.diff(frame_offsets),
                    }
                )
                n_bytes, n_tokens = frame_offsets[-1], n_tokens + len(ids)

    sorted_df = keyed_df.repartitionByRange(
        shuffle_partitions(spark), "key"
    ).sortWithinPartitions("key")
    with Workspace(spark, "token-index") as workspace:
        shard_index_df = workspace.save(
            sorted_df.mapInArrow(write_shard, _INDEX_SCHEMA)
        )
        # One row per shard, so the unpartitioned window is bounded by the number of write tasks.
        shard_totals_df = shard_index_df.groupBy("file").agg(
            F.sum("n_tokens").alias("total")
        )
        base_offset = F.sum("total").over(Window.orderBy("file")) - F.col("total")
        offsets_df = broadcast_if_small(
            workspace.save(shard_totals_df.select("file", base_offset.alias("base")))
        )
        index_df = shard_index_df.join(offsets_df, "file").withColumn(
            "start", F.col("base") + F.col("start")
        )
        index_df.select(*shard_index_df.columns).write.parquet(
            files.join(path, "index")
        )
    header_df = spark.range(1, numPartitions=1).select(
        F.lit(codec.dictionary).alias("dictionary"),
        F.lit(codec.digest.hex()).alias("dictionary_sha256"),
        F.lit(codec.id_bytes).alias("id_bytes"),
    )
    header_df.write.parquet(files.join(path, "header"))


def read_tokens(
    spark: SparkSession, path: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only ``doc_ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. Only the requested frames are read. The job fails if a frame is corrupt or a shard was
    written with a different dictionary.
    """
    header = (
        spark.read.schema(_HEADER_SCHEMA).parquet(files.join(path, "header")).first()
    )
    codec = _Codec(bytes(header.dictionary), header.id_bytes)
    if codec.digest.hex() != header.dictionary_sha256:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    shards_uri = files.qualify_path(spark, files.join(path, "shards"))
    storage = task_files.resolve_storage(spark, shards_uri)

    def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, shards_dir = storage.locate(shards_uri)
        decompressor = zstandard.ZstdDecompressor(**codec.options())
        for entries in chain.from_iterable(map(_coalesce_reads, batches)):
            shard_name = entries["file"][0].as_py()
            file_offsets = entries["offset"].to_numpy()
            frame_offsets = np.append(0, entries["size"].to_numpy().cumsum())
            with filesystem.open_input_file(f"{shards_dir}/{shard_name}") as shard:
                if shard.read_at(len(codec.digest), 0) != codec.digest:
                    raise ValueError(
                        f"{shard_name} was written with another dictionary"
                    )
                data = shard.read_at(frame_offsets[-1], file_offsets[0])
            payloads = [
                decompressor.decompress(data[start:end])
                for start, end in pairwise(frame_offsets.tolist())
            ]
            ids = [
                np.frombuffer(payload, f"<u{codec.id_bytes}").astype("<u4").tobytes()
                for payload in payloads
            ]
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": entries["start"],
                    "n_tokens": [len(packed_ids) // 4 for packed_ids in ids],
                    "ids": ids,
                }
            )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(files.join(path, "index"))
    if doc_ids is not None:
        index_df = index_df.filter(F.col("doc_id").isin(doc_ids))
    # Index rows are much smaller than their frames, so repartition to parallelize the reads.
    partitioned_index_df = index_df.repartitionByRange(
        shuffle_partitions(spark), "start"
    ).sortWithinPartitions("start")
    return partitioned_index_df.mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield groups of index rows whose contiguous frames fit in one size-bounded range read."""
    frame_locations = zip(
        *(entries[column].to_pylist() for column in ("file", "offset", "size"))
    )
    group_keys, cumulative_bytes = [], 0
    for shard_name, offset, size in frame_locations:
        group_keys.append(
            (shard_name, offset - cumulative_bytes, offset // corpus.SLICE_BYTES)
        )
        cumulative_bytes += size
    start_row = 0
    for _, group in groupby(group_keys):
        n_rows = len(list(group))
        yield entries.slice(start_row, n_rows)
        start_row += n_rows


def _get_id_width(definition: str, end_id: int) -> int:
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    ids = vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary)]
    return (
        2
        if max(end_id, *ids, *(t["id"] for t in config["added_tokens"])) < 1 << 16
        else 4
    )


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there is too little training data."""
    if len(samples) < _MIN_TRAINING_SAMPLES or sum(map(len, samples)) <= max_bytes:
        return b"".join(samples)[:max_bytes]
    return zstandard.train_dictionary(
        max_bytes, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()
