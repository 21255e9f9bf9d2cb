"""Write web pages to WARC archives and recover records from possibly corrupt archives.

Each record is a separate gzip member, so corruption affects only the records it overlaps. The
reader skips to the next valid record and reports the skipped bytes as a gap.

Archives use Spark's built-in writers and readers, so they work on every file system the session
supports, and failed or retried tasks leave no orphaned archives. Large archives are split into byte
ranges and read in parallel. Each task finds its first record with the same search that is used to
resynchronize after corruption.
"""

import base64
import gzip
import hashlib
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.llm import corpus, task_files, warc_records
from wickline.llm.warc_records import Archive, Gap, Record
from wickline.support import files
from wickline.support.scratch import Workspace
from wickline.support.skew import broadcast_if_small, salted_join, spread

log = logging.getLogger(__name__)

SPLIT_BYTES = 64 << 20
GAP_BYTES = 16 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_DEFAULT_URL = "about:blank"
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


class SalvageResult(NamedTuple):
    """Valid records recovered from archives, and the quarantined gaps."""

    records: DataFrame
    quarantine: DataFrame


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest ID becomes the
    ``response`` and the rest become ``revisit`` records with no payload. Null IDs rank lowest, and
    duplicate rows produce only one response. Null HTML is written as empty, a null or empty URL
    becomes ``about:blank``, and invalid URI characters are percent-encoded. Other columns are
    ignored. Each archive holds up to roughly ``archive_bytes``. Empty input produces no records.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunk_bytes = min(archive_bytes, corpus.SLICE_BYTES)

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = bytearray()
        for batch in corpus.slice_batches(batches):
            for page in batch.to_pylist():
                chunk += gzip.compress(
                    _serialize_page(page, warc_date), compresslevel=6, mtime=0
                )
                if len(chunk) >= chunk_bytes:
                    yield _to_text_writer_batch(bytes(chunk))
                    chunk.clear()
        if chunk:
            yield _to_text_writer_batch(bytes(chunk))

    df = corpus.add_row_keys(
        pages.select("page_id", "html", "url").toDF("doc_id", "text", "url")
    )
    df = df.select(
        "key",
        F.col("doc_id").alias("page_id"),
        F.col("row.url").cast("string").cast("binary").alias("url"),
        F.col("text").cast("binary").alias("text"),
    )
    with Workspace(spark, "warc") as workspace:
        revisits = broadcast_if_small(
            workspace.save(_find_revisits(workspace, df, revisit_bytes))
        )
        lines = df.join(revisits, "key", "left").mapInArrow(
            serialize_partition, "line binary"
        )
        writer = lines.select(F.col("line").cast("string")).write
        writer.option("maxRecordsPerFile", archive_bytes // chunk_bytes).text(
            path, "none", "\0"
        )
    for name in files.list_child_names(spark, path):
        if name.endswith(".txt"):
            archive_name = f"{name.removesuffix('.txt')}.warc.gz"
            files.move(spark, files.join(path, name), files.join(path, archive_name))


def scan_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return one row per record or gap in the ``.warc`` and ``.warc.gz`` files under ``path``.

    ``archive``, ``start`` and ``end`` identify each row's source byte range. For gaps, ``damage``
    names the failed check and ``payload`` holds the raw bytes, split into rows of at most
    ``GAP_BYTES``. For records, ``damage`` is null, and ``payload_bytes`` and the hex SHA-1
    ``payload_digest`` describe the full payload, even for revisits. If ``payloads`` is false, the
    ``payload`` column is null.

    Archives larger than ``split_bytes`` are read in splits of that size, which gives the same
    result with only one gzip member in memory at a time. On file systems that PyArrow does not
    support, each archive is loaded into memory in full.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                data = content.as_py()
                yield from _to_record_batches(
                    archive, data, warc_records.salvage_records(data), payloads
                )

    def scan_whole_files(df: DataFrame) -> DataFrame:
        return df.select("path", "content").mapInArrow(
            scan_partition, from_arrow_schema(_SCAN_SCHEMA)
        )

    reader = spark.read.format("binaryFile")
    is_large = F.col("length") > split_bytes
    archives = reader.load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    large_archives = archives.where(is_large).select(
        F.col("path").alias("archive"), "length"
    )
    storage = task_files.resolve_storage(spark, files.qualify_path(spark, path))
    if not storage.is_reachable or large_archives.isEmpty():
        return scan_whole_files(archives)
    split_scan_df = _scan_ranges(large_archives, storage, split_bytes, payloads)
    return scan_whole_files(archives.where(~is_large)).unionByName(split_scan_df)


def salvage_archives(
    spark: SparkSession,
    path: str,
    output_path: str,
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> SalvageResult:
    """Scan archives once and write records and gaps as partitions of a new Parquet dataset."""
    scanned_df = scan_archives(spark, path, payloads, split_bytes)
    outcome = F.when(F.col("damage").isNull(), "record").otherwise("quarantine")
    scanned_df = scanned_df.withColumn("outcome", outcome)
    scanned_df.write.partitionBy("outcome").parquet(output_path)
    stored_df = spark.read.schema(scanned_df.schema).parquet(output_path)
    gaps = stored_df.where("outcome = 'quarantine'").select(
        "archive", "start", "end", "damage", F.col("payload").alias("bytes")
    )
    n_gaps, n_bytes = gaps.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start"))
    ).first()
    if n_gaps:
        log.warning(
            "%s: %d bytes in %d gaps are quarantined in %s",
            path,
            n_bytes,
            n_gaps,
            output_path,
        )
    return SalvageResult(
        stored_df.where("outcome = 'record'").drop("outcome", "damage"), gaps
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from its original response, or null if that is missing."""
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    referenced_ids = broadcast_if_small(revisits.select("refers_to_record").distinct())
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    originals = originals.join(referenced_ids, "refers_to_record", "left_semi")
    resolved_df = salted_join(
        revisits,
        originals.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    return non_revisits.unionByName(resolved_df)


def _scan_ranges(
    archives: DataFrame, storage: task_files.Storage, split_bytes: int, payloads: bool
) -> DataFrame:
    """Scan large archives in independent splits of ``split_bytes``.

    A split that starts mid-record may mistake a record embedded in the payload for a real one. Rows
    that start before the furthest offset read by earlier splits are therefore dropped. Computing
    that offset needs only one row per split.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            filesystem, file_path = storage.locate(archive)
            with filesystem.open_input_file(file_path) as file:
                data = task_files.RangedBytes(file)
                items = warc_records.salvage_records(data, start, start + split_bytes)
                for rows in _to_record_batches(archive, data, items, payloads):
                    yield rows.append_column("first", pa.repeat(start, rows.num_rows))

    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = spread(archives.select("archive", F.explode(split_starts).alias("first")))
    with Workspace(archives.sparkSession, "warc-ranges") as workspace:
        rows = workspace.keep(
            splits.mapInArrow(
                scan_partition, from_arrow_schema(_SCAN_SCHEMA).add("first", "long")
            )
        )
        split_ends = rows.groupBy("archive", "first").agg(F.max("end").alias("end"))
        window = Window.partitionBy("archive").orderBy("first")
        prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        offsets = workspace.keep(
            split_ends.select("archive", "first", prev_end.alias("read_to"))
        )
    joined_df = rows.join(broadcast_if_small(offsets), ["archive", "first"])
    return joined_df.where("start >= coalesce(read_to, 0)").select(*_SCAN_SCHEMA.names)


def _to_record_batches(
    archive: str, data: Archive, items: Iterable[Record | Gap], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for item in items:
        for row in (
            _gap_to_rows(item, data)
            if isinstance(item, Gap)
            else [_record_to_row(item)]
        ):
            batch_bytes += len(row["payload"]) + 512
            rows.append(
                row
                | {"archive": archive, "payload": row["payload"] if payloads else None}
            )
            if batch_bytes >= corpus.SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _find_revisits(workspace: Workspace, pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``key`` with the page ID and key of its ``original``.

    Payloads are compared by digest to avoid shuffling them.
    """
    candidates = pages.where(F.octet_length("text") >= min_bytes)
    digest = F.unhex(F.sha2("text", 256))
    digests = workspace.save(
        candidates.select("key", "page_id", digest.alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "key")).alias("original"), F.count("*").alias("count")
    )
    groups = workspace.save(groups.where("count > 1"))
    duplicates = salted_join(digests, groups, ["digest"], sizes=groups)
    return duplicates.where("key != original.key").select("key", "original")


def _serialize_page(page: dict, warc_date: str) -> bytes:
    payload, original = page["text"], page["original"]
    digest = warc_records.compute_warc_digest(payload)

    def make_record_id(key: int) -> str:
        """Return a deterministic ID, so a revisit can reference a record from any other task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {key} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["key"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or _DEFAULT_URL, _URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original["key"])
        fields["Refers-To-Page-ID"] = original["page_id"]
    block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
    return warc_records.serialize_record(fields, block)


def _to_text_writer_batch(members: bytes) -> pa.RecordBatch:
    """Wrap gzip members in a batch, omitting the final zero byte that the text writer appends.

    The writer's line separator restores that byte, the most significant one of the gzip size field.
    It can be nonzero for a member of 16 MiB or more, in which case an empty member is appended.
    """
    zero_terminated = members + _EMPTY_GZIP_MEMBER if members[-1] else members
    return pa.record_batch({"line": [zero_terminated[:-1]]})


def _gap_to_rows(gap: Gap, data: Archive) -> Iterator[dict]:
    for start in range(gap.start, gap.end, GAP_BYTES):
        end = min(start + GAP_BYTES, gap.end)
        yield {
            "start": start,
            "end": end,
            "damage": gap.reason,
            "payload": data[start:end],
        }


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    size = len(record.payload)
    digest = hashlib.sha1(record.payload).hexdigest()
    if fields["warc-type"] == "revisit":
        size_match = re.search(
            rb"(?i)\ncontent-length: *([0-9]{1,18})\b", record.http_head
        )
        sha1_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
        )
        size = size_match and int(size_match[1])
        digest = sha1_match and base64.b32decode(sha1_match[1]).hex()
    return {
        "start": record.start,
        "end": record.end,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
        "payload": record.payload,
    }


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and int(text) >> 63 in (0, -1)
        else None
    )
