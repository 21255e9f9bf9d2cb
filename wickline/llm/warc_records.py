"""Serialize WARC 1.1 records and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from wickline.llm.task_files import RangedBytes

# Spark values must be under 2 GiB, and a small gzip member can decompress to far more.
MAX_MEMBER_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w.-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
_READ_CHUNK_BYTES = 1 << 14
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_USUAL_HEADER, _LARGEST_HEADER = 1 << 10, 1 << 26
_MAX_START_MARKERS_IN_HEADER = 8

Archive = bytes | RangedBytes


class Record(NamedTuple):
    """A valid record located within the archive byte range [``start``, ``end``).

    Field names are lowercase. ``http_head`` is empty unless the block is an HTTP message.
    """

    start: int
    end: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """An unreadable byte range of an archive, with the first validation check it failed."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed record with its block digest and length, omitting null fields."""
    headers = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _BLANK_LINE])


def salvage_records(
    data: Archive,
    range_start: int = 0,
    range_end: int | None = None,
    is_member: bool = False,
) -> Iterator[Record | Gap]:
    """Yield an archive's records and gaps in order. Together they cover every byte.

    After a validation failure, the reader resynchronizes by scanning from the next byte for a gzip
    member or version line that passes all checks. A corrupt record's declared length is never used
    to skip it, so an intact record embedded in a corrupt one is treated as a real record.

    The same search finds the first record in the byte range [``range_start``, ``range_end``). The
    output then contains the records that start in that range and the complete gaps following them.
    """
    range_end = len(data) if range_end is None else range_end
    offset = range_start
    gap_start = None
    reason = ""
    is_seeking_first = range_start > 0
    while offset < len(data):
        try:
            is_gzip = (
                data[offset : offset + len(_GZIP_MAGIC)] == _GZIP_MAGIC
                and not is_member
            )
            end, items = (
                _read_gzip_member(data, offset)
                if is_gzip
                else _parse_record(data, offset)
            )
        except _CorruptRecordError as error:
            if gap_start is None and not is_seeking_first:
                gap_start, reason = offset, str(error)
            offset = _find_next_record_start(
                data, offset + 1, range_end if is_seeking_first else len(data)
            )
            continue
        if gap_start is not None:
            yield Gap(gap_start, offset, reason)
        if offset >= range_end:
            return
        yield from items
        offset = end
        gap_start = None
        is_seeking_first = False
    if gap_start is not None:
        yield Gap(gap_start, len(data), reason)


def _find_next_record_start(data: Archive, start: int, end: int) -> int:
    """Return the offset of the first gzip member or version line in a range, or ``len(data)``."""
    for offset in range(start, end, _READ_CHUNK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            data[offset : offset + _READ_CHUNK_BYTES + _MAX_START_MARKER_BYTES]
        ):
            return offset + match.start() if offset + match.start() < end else len(data)
    return len(data)


def _read_header_bytes(data: Archive, start: int) -> bytes:
    """Read enough bytes to contain the record header at ``start``, if there is one.

    Reading stops after a few more version lines, so input with many of them takes linear time.
    """
    size = _USUAL_HEADER
    while len(buffer := data[start : start + size]) == size < _LARGEST_HEADER:
        if _BLANK_LINE in buffer or not buffer.startswith(b"WARC/"):
            break
        if len(_RECORD_START_PATTERN.findall(buffer)) > _MAX_START_MARKERS_IN_HEADER:
            break
        size *= 4
    return buffer


def _read_gzip_member(data: Archive, start: int) -> tuple[int, Iterator[Record | Gap]]:
    """Decompress a gzip member and return its end offset and its records and gaps.

    Each item is assigned the byte range of the whole member.
    """
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    size = 0
    offset = start
    while not decompressor.eof:
        if not (compressed := data[offset : offset + _READ_CHUNK_BYTES]):
            raise _CorruptRecordError("truncated")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptRecordError("gzip") from error
        offset = offset + len(compressed)
        size = size + len(chunks[-1])
        if size > MAX_MEMBER_BYTES:
            raise _CorruptRecordError("oversized")
    end = offset - len(decompressor.unused_data)

    def parse_member(content: bytes) -> Iterator[Record | Gap]:
        has_gap = False
        for item in salvage_records(content, is_member=True):
            if isinstance(item, Record) or not has_gap:
                yield item._replace(start=start, end=end)
            has_gap |= isinstance(item, Gap)

    return end, parse_member(b"".join(chunks))


def _parse_record(data: Archive, start: int) -> tuple[int, list[Record]]:
    """Parse and validate an uncompressed record, returning its end offset and the record."""
    if not (header := _HEADER_PATTERN.match(_read_header_bytes(data, start))):
        raise _CorruptRecordError("header")
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    field_pairs = [line.split(":", 1) for line in lines]
    fields = {name.lower(): value.strip(" \t") for name, value in field_pairs}
    if not fields.keys() >= _REQUIRED_FIELDS or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("header")
    # A header truncated mid-value merges with the next header, which produces duplicate fields.
    if len(field_pairs) > len(fields) and _RECORD_START_PATTERN.search(header[1]):
        if sum(name.lower() in _REQUIRED_FIELDS for name, _ in field_pairs) > len(
            _REQUIRED_FIELDS
        ):
            raise _CorruptRecordError("header")

    block_end = start + header.end() + int(fields["content-length"])
    if data[block_end : block_end + len(_BLANK_LINE)] != _BLANK_LINE:
        raise _CorruptRecordError(
            "truncated" if block_end + len(_BLANK_LINE) > len(data) else "length"
        )
    http_head = b""
    payload = data[start + header.end() : block_end]
    if not _digest_matches(fields.get("warc-block-digest", ""), payload):
        raise _CorruptRecordError("block_digest")
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
    # Writers disagree on what the payload digest covers, so check it only without a block digest.
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    if has_full_payload and "warc-block-digest" not in fields:
        if not _digest_matches(fields.get("warc-payload-digest", ""), payload):
            raise _CorruptRecordError("payload_digest")
    end = block_end + len(_BLANK_LINE)
    return end, [Record(start, end, fields, http_head, payload)]


def _digest_matches(expected_digest: str, data: bytes) -> bool:
    """Return whether a base32 or hex digest matches ``data``. Unknown algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") in (digest.hex(), base32_digest)
