"""Test WARC reading, writing and recovery with synthetic pages and simulated corruption."""

import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import sort_rows, generate_text
from wickline.llm import queries, warc
from wickline.llm.task_files import RangedBytes
from wickline.llm.warc_records import (
    Gap,
    Record,
    compute_warc_digest,
    serialize_record,
    salvage_records,
)
from wickline.support.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING

SCHEMA = (
    "page_id long, url string, html string, text string, key string, original string"
)
PAYLOADS = [
    b"%d \x1f\x8b\x08 WARC/1.1\r\n\r\n " % n + generate_text(n, 30).encode()
    for n in range(6)
]
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
UNCOMPRESSED_RECORDS = [serialize_record(FIELDS, payload) for payload in PAYLOADS]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]
NESTED_RECORD = serialize_record(
    FIELDS,
    UNCOMPRESSED_RECORDS[0] + b"between" + GZIPPED_RECORDS[1] + UNCOMPRESSED_RECORDS[2],
)
ARCHIVE_PARTS = [
    *UNCOMPRESSED_RECORDS[:2],
    *GZIPPED_RECORDS[:2],
    NESTED_RECORD,
    gzip.compress(NESTED_RECORD, 0),
    GZIPPED_RECORDS[2][:50],
    bytes(700),
]


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "a", "b", "c") for row in rows], SCHEMA
    ).repartition(3)


def outcomes(data: bytes) -> list:
    """Assert that records and gaps cover the archive exactly; return payloads and gap reasons."""
    items = list(salvage_records(data))
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(data),
    ]
    return [item.payload if isinstance(item, Record) else item.reason for item in items]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (GZIPPED_RECORDS[1][:-8] + b"\0\0\0\0" + GZIPPED_RECORDS[1][-4:], "gzip"),
        (b"\0" * 5 + GZIPPED_RECORDS[1][5:], "header"),
        (gzip.compress(b"no record"), "header"),
        (UNCOMPRESSED_RECORDS[1].replace(b"WARC-Date", b"WARC-Data"), "header"),
        (UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: -"), "header"),
        (UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: 99999"), "truncated"),
        (UNCOMPRESSED_RECORDS[1][:-30], "length"),
        (
            UNCOMPRESSED_RECORDS[1][:-9] + b"#" + UNCOMPRESSED_RECORDS[1][-8:],
            "block_digest",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Block", b"Payload")[:-9]
            + b"#"
            + UNCOMPRESSED_RECORDS[1][-8:],
            "payload_digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_skips_only_corrupt_record(damaged, reason):
    archive = (
        GZIPPED_RECORDS[0] + damaged + UNCOMPRESSED_RECORDS[2] + GZIPPED_RECORDS[3]
    )
    assert outcomes(archive) == [PAYLOADS[0], reason, *PAYLOADS[2:4]]


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIPPED_RECORDS]),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=60),
)
def test_recovers_all_intact_records_after_arbitrary_corruption(
    members, relative_offset, n_deleted, noise
):
    data = b"".join(members)
    offset = int(relative_offset * len(data))
    results = outcomes(data[:offset] + noise + data[offset + n_deleted :])
    recovered = [item for item in results if isinstance(item, bytes)]
    start = 0
    assert recovered == [payload for payload in PAYLOADS if payload in recovered]
    for member, payload in zip(members, PAYLOADS):
        assert payload in recovered or offset - len(member) < start < offset + n_deleted
        start += len(member)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(ARCHIVE_PARTS), max_size=8), st.integers(7, 2000))
def test_range_reads_match_full_scan_at_any_split_size(parts, split_bytes):
    data, actual = b"".join(parts), []
    for start in range(0, len(data), split_bytes):
        previous_end = actual[-1].end if actual else 0
        items = salvage_records(
            RangedBytes(pa.BufferReader(data)), start, start + split_bytes
        )
        actual += [item for item in items if item.start >= previous_end]
    assert actual == list(salvage_records(data))


def test_truncated_header_yields_gap_without_leaking_fields_into_next_record():
    revisit = serialize_record(FIELDS | {"WARC-Refers-To": "<urn:y>"}, b"")
    (valid_record,) = salvage_records(UNCOMPRESSED_RECORDS[0])
    for size in range(1, revisit.index(b"\r\n\r\n")):
        shifted_record = valid_record._replace(start=size, end=size + valid_record.end)
        assert list(salvage_records(revisit[:size] + UNCOMPRESSED_RECORDS[0])) == [
            Gap(0, size, "header"),
            shifted_record,
        ]


def test_header_value_can_end_with_warc_version():
    record = serialize_record(
        FIELDS | {"WARC-Target-URI": "http://example.org/WARC/1.1"}, b"ok"
    )
    assert outcomes(record) == [b"ok"]


@pytest.mark.parametrize("line", [b"WARC/1.1\r\n", b"Note: WARC/1.0\r\n"])
def test_bytes_read_scale_linearly_with_repeated_version_lines(line):
    class ReadCountingBytes(bytes):
        n_read = 0

        def __getitem__(self, span: slice) -> bytes:
            self.n_read += len(chunk := super().__getitem__(span))
            return chunk

    small, large = (
        ReadCountingBytes(line * count + b"\0" + GZIPPED_RECORDS[0])
        for count in (5_000, 20_000)
    )
    assert outcomes(small) == outcomes(large) == ["header", PAYLOADS[0]]
    assert large.n_read < 5 * small.n_read


def test_split_scan_of_large_archives_matches_full_scan(spark, tmp_path):
    long_header = serialize_record(FIELDS | {"Note": "n" * 70_000}, b"payload")
    parts = [
        b"junk",
        *random.Random(1).choices(ARCHIVE_PARTS, k=200),
        long_header,
        bytes(50_000),
        UNCOMPRESSED_RECORDS[0],
    ]
    (tmp_path / "large é%20.warc").write_bytes(b"".join(parts))
    (tmp_path / "small.warc.gz").write_bytes(GZIPPED_RECORDS[0])
    expected = warc.scan_archives(spark, str(tmp_path)).collect()
    actual = warc.scan_archives(spark, str(tmp_path), split_bytes=600).collect()
    assert sorted(actual, key=lambda row: row[:3]) == sorted(
        expected, key=lambda row: row[:3]
    )
    assert sum(row.end - row.start for row in actual) == sum(map(len, parts)) + len(
        GZIPPED_RECORDS[0]
    )
    assert b"payload" in [row.payload for row in actual]


def test_large_gap_is_quarantined_in_chunks(spark, tmp_path):
    (tmp_path / "holed.warc.gz").write_bytes(
        GZIPPED_RECORDS[0] + bytes(warc.GAP_BYTES + 5) + GZIPPED_RECORDS[1]
    )
    result_df = warc.scan_archives(spark, str(tmp_path), split_bytes=1 << 20).orderBy(
        "start"
    )
    assert result_df.selectExpr("damage", "octet_length(payload)").collect() == [
        (None, len(PAYLOADS[0])),
        ("header", warc.GAP_BYTES),
        ("header", 5),
        (None, len(PAYLOADS[1])),
    ]


def test_recovers_records_from_single_member_gzip_archive():
    data = gzip.compress(
        UNCOMPRESSED_RECORDS[0]
        + UNCOMPRESSED_RECORDS[1][:40]
        + UNCOMPRESSED_RECORDS[2]
        + b"junk"
        + UNCOMPRESSED_RECORDS[3]
    )
    items = list(salvage_records(data))
    assert [item for item in items if isinstance(item, Gap)] == [
        Gap(0, len(data), "header")
    ]
    assert [item.payload for item in items if isinstance(item, Record)] == [
        PAYLOADS[n] for n in (0, 2, 3)
    ]


def test_parses_records_from_third_party_writers():
    record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <urn:y>\r\nWARC-Date: 2020\r\n"
        b"Note: folded\r\n\tline\r\nWARC-Block-Digest: SHA256:%b\r\n"
        b"Content-Length:2\r\n\r\nok\r\n\r\n"
    ) % hashlib.sha256(b"ok").hexdigest().encode()
    (parsed,) = salvage_records(record)
    assert (parsed.payload, parsed.fields["note"]) == (b"ok", "folded line")


def test_edge_case_pages_round_trip(spark, configure, tmp_path):
    configure({GROUP_ROWS_SETTING: 5, BROADCAST_ROWS_SETTING: 5})
    skewed_html = generate_text(1, 300)
    duplicate_html = generate_text(2, 300)
    threshold_html = "é" * 500
    rows = [(n, f"http://a.test/{n}", skewed_html) for n in range(30)] + [
        (None, "", skewed_html)
    ]
    rows += [
        (40, None, None),
        (41, "http://a.test/ü x\r\nPage-ID: 7", ""),
        (-(2**63), "u", "\0\r\n"),
    ]
    rows += [(50, "u", duplicate_html)] * 2 + [
        (n, "u", threshold_html[: 500 - n % 2]) for n in range(60, 64)
    ]
    rows += [(70, "u", "x" * (17 << 20))]
    warc.write_archives(create_pages_df(spark, rows), f"{tmp_path}/w")
    records_df, gaps_df = warc.salvage_archives(
        spark, f"{tmp_path}/w", f"{tmp_path}/out"
    )
    assert gaps_df.count() == 0
    revisits_df = records_df.filter(
        "record_type = 'revisit' AND octet_length(payload) = 0"
    )
    assert sort_rows(revisits_df.select("page_id", "refers_to").collect()) == sort_rows(
        [*((n, 29) for n in [None, *range(29)]), (50, 50), (60, 62)]
    )
    restored = warc.resolve_revisits(records_df).collect()
    assert sort_rows(
        (row.page_id, row.payload.decode()) for row in restored
    ) == sort_rows((page_id, html or "") for page_id, _, html in rows)
    for row in restored:
        assert row.payload_digest == hashlib.sha1(row.payload).hexdigest()
        assert row.payload_bytes == len(row.payload)
    urls = {row.page_id: row.url for row in restored}
    assert (urls[40], urls[41]) == (
        "about:blank",
        "http://a.test/%C3%BC%20x%0D%0APage-ID:%207",
    )
    assert len({row.record_id for row in restored}) == len(rows)


def test_salvage_archives_quarantines_only_corrupt_records(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", generate_text(n, 200)) for n in range(120)]
    warc.write_archives(
        create_pages_df(spark, rows), f"{tmp_path}/w", archive_bytes=20_000
    )
    valid_records = warc.scan_archives(spark, f"{tmp_path}/w").collect()
    archives = sorted(tmp_path.glob("w/*.warc.gz"))
    expected_gaps = {}
    rng = random.Random(0)
    assert len(archives) > 3
    (tmp_path / "damaged").mkdir()
    for archive in archives:
        data = bytearray(archive.read_bytes())
        archive_records = [
            row for row in valid_records if Path(row.archive).name == archive.name
        ]
        assert gzip.decompress(data).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) == len(archive_records)
        target = rng.choice(archive_records)
        assert compute_warc_digest(target.payload).encode() in gzip.decompress(data)
        data[(target.start + target.end) // 2] ^= 0xFF
        expected_gaps[target.page_id] = (
            target.start,
            target.end,
            bytes(data[target.start : target.end]),
        )
        (tmp_path / "damaged" / archive.name).write_bytes(data)
    records_df, gaps_df = warc.salvage_archives(
        spark, f"{tmp_path}/damaged", f"{tmp_path}/out"
    )
    assert sort_rows(gaps_df.select("start", "end", "bytes").collect()) == sort_rows(
        expected_gaps.values()
    )
    assert sort_rows(
        records_df.select("page_id", "url", "payload").collect()
    ) == sort_rows(
        (page_id, url, html.encode())
        for page_id, url, html in rows
        if page_id not in expected_gaps
    )


def test_empty_input_yields_no_records(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), f"{tmp_path}/w")
    result_dfs = warc.salvage_archives(spark, f"{tmp_path}/w", f"{tmp_path}/out")
    assert [df.count() for df in result_dfs] == [0, 0]


def test_archived_pages_query_returns_metadata_for_every_page(spark, small_dir):
    pages = queries.read_table(spark, small_dir, "pages").orderBy("page_id").collect()
    last_id_by_html = {page.html: page.page_id for page in pages}
    expected = []
    for page in pages:
        payload = (page.html or "").encode()
        is_revisit = len(payload) >= 1000 and last_id_by_html[page.html] != page.page_id
        type_and_reference = (
            ("revisit", last_id_by_html[page.html])
            if is_revisit
            else ("response", None)
        )
        expected.append(
            (
                page.page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert sort_rows(queries.archived_pages(spark, small_dir).collect()) == sort_rows(
        expected
    )
