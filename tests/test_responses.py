"""Test validation and decoding of saved API responses. The malformed bodies are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows
from wickline import schemas
from wickline.sources import candle_feed, observation_feed, responses
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.saved_files import read_saved_bodies

VALID_BAR = samples.bar(0, 10.5)


def make_bars_with_value(index: int, value) -> list[list]:
    return [VALID_BAR, [*VALID_BAR[:index], value, *VALID_BAR[index + 1 :]]]


CANDLE_CASES = [
    ([VALID_BAR, VALID_BAR], "ok", 2),
    ([VALID_BAR[:8]], "ok", 1),
    ([[*VALID_BAR, "spot", None]], "ok", 1),
    (make_bars_with_value(4, "-1.5E+3"), "ok", 2),
    (make_bars_with_value(4, ".5"), "ok", 2),
    (make_bars_with_value(4, 10.5), "ok", 2),
    (
        f' {{ "note" : [1], "code" : "0",\n "data" : [ {json.dumps(VALID_BAR)} ] }}\n',
        "ok",
        1,
    ),
    ([], "empty", 0),
    ('{"code": "0"}', "empty", 0),
    ('{"code": "0", "data": null}', "empty", 0),
    (None, "json", None),
    ("", "json", None),
    ("null", "json", None),
    ("<html>busy</html>", "json", None),
    ('[{"code": "0"}]', "json", None),
    ("{'code': '0'}", "json", None),
    ('{"code": "0", "data": [["1"', "json", None),
    ('{"code": "0"} trailing', "json", None),
    ('{"code": "0"},{"code": "0"}', "json", None),
    ('{"code": "1", "data": {}}', "json", None),
    ('{"code": "0", "data": ""}', "json", None),
    ([VALID_BAR, None], "json", None),
    ([VALID_BAR, "text"], "json", None),
    ("{}", "code", None),
    ('{"code": 0, "data": []}', "code", None),
    ('{"code": "51001", "data": [["1"]]}', "code", None),
    ([*make_bars_with_value(1, "x"), VALID_BAR[:7]], "short", None),
    ([[]], "short", None),
    *(
        (make_bars_with_value(4, text), "number", None)
        for text in (None, "", "NaN", "1d", "1,5", " 1", "1\n", "1 1", "0x1")
    ),
    *(
        (make_bars_with_value(0, text), "number", None)
        for text in ("1.0", "1e3", "9" * 25, "9" * 18)
    ),
    *(
        (make_bars_with_value(8, text), "number", None)
        for text in (None, "yes", "1.0", "9" * 12)
    ),
    ([[*VALID_BAR[:7], "1 1"]], "number", None),
]

OBSERVATION_CASES = [
    ([(0, "1.5"), (0, "-2e1"), (1, "."), (2, None)], "ok", (2, 2, 0)),
    (
        '{"observations": [{"value": "1"}, {"date": "2024-02-30", "value": "1"}, {}]}',
        "ok",
        (0, 1, 2),
    ),
    (
        '{"observations": [{"date": "2024-1-5", "value": "1"}, {"date": 7, "value": "."}]}',
        "ok",
        (0, 1, 1),
    ),
    ([], "empty", (0, 0, 0)),
    ('{"count": 0}', "empty", (0, 0, 0)),
    ('{"observations": null}', "empty", (0, 0, 0)),
    *(
        (body, "json", None)
        for body in (
            None,
            "",
            "[]",
            '{"observations": [1]}',
            '{"observations": [null]}',
        )
    ),
    *(
        ([(0, "1"), (1, value)], "number", None)
        for value in ("", "n/a", "..", "Infinity", 1.5, True, [])
    ),
]


def candle_payloads(spark, *rows):
    return samples.create_df(spark, rows, schemas.CANDLE_PAYLOADS)


def observation_payloads(spark, *rows):
    return samples.create_df(spark, rows, schemas.OBSERVATION_PAYLOADS)


@pytest.mark.parametrize("ansi", [True, False])
def test_candle_payload_validation(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = (
        samples.make_candle_response(payload_id, "A", case[0])
        for payload_id, case in enumerate(CANDLE_CASES)
    )
    inspected = candle_feed.inspect(candle_payloads(spark, *rows))
    audit = candle_feed.audit(inspected).orderBy("payload_id")
    result = [
        (case[0], row.verdict, row.n_candles)
        for case, row in zip(CANDLE_CASES, audit.collect())
    ]
    assert result == CANDLE_CASES


def test_observation_payload_validation_and_counts(spark):
    rows = (
        samples.make_observation_response(payload_id, "S", case[0])
        for payload_id, case in enumerate(OBSERVATION_CASES)
    )
    audit = observation_feed.audit(
        observation_feed.inspect(observation_payloads(spark, *rows))
    )
    result = [
        (
            case[0],
            row.verdict,
            (
                None
                if row.n_usable is None
                else (row.n_usable, row.n_missing, row.n_undated)
            ),
        )
        for case, row in zip(OBSERVATION_CASES, audit.orderBy("payload_id").collect())
    ]
    assert result == OBSERVATION_CASES


def test_http_error_takes_precedence_over_valid_body(spark):
    statuses = {None: "http", 400: "http", 503: "http", 399: "ok"}
    rows = (
        samples.make_candle_response(1, "A", [VALID_BAR], http_status=status)
        for status in statuses
    )
    inspected = candle_feed.inspect(candle_payloads(spark, *rows))
    assert dict(inspected.select("http_status", "verdict").collect()) == statuses


def test_bars_use_utc_dates_and_default_to_confirmed(spark):
    bars = [
        samples.bar(4, 110, confirm="0"),
        samples.bar(4, 100, ms=-1)[:8],
        ["-1", *VALID_BAR[1:]],
    ]
    decoded = CANDLE_FEED.decode(
        candle_payloads(spark, samples.make_candle_response(1, "A", bars))
    )
    assert to_sorted_rows(decoded.select("pos", "dt", "close", "confirm")) == [
        (0, date(2024, 1, 5), 110.0, 0),
        (1, date(2024, 1, 4), 100.0, 1),
        (2, date(1969, 12, 31), 10.5, 1),
    ]


def test_decoding_preserves_positions_and_undated_observations(spark):
    observations = [
        {
            "date": "2024-01-04",
            "value": "14.0",
            "realtime_start": "a",
            "realtime_end": "b",
        },
        {"date": "2024-01-05", "value": "."},
        {"value": "13"},
    ]
    response = samples.make_observation_response(
        1, "S", json.dumps({"observations": observations})
    )
    decoded = OBSERVATION_FEED.decode(observation_payloads(spark, response))
    assert to_sorted_rows(decoded.select("pos", *schemas.OBSERVATIONS.names)) == [
        (0, 14.0, "a", "b", "S", date(2024, 1, 4)),
        (2, 13.0, None, None, "S", None),
    ]


def test_strict_decoding_fails_even_if_no_value_is_read(spark):
    valid = samples.make_candle_response(1, "A", [VALID_BAR])
    invalid = samples.make_candle_response(2, "A", '{"code": "1", "data": []}')
    assert CANDLE_FEED.decode(candle_payloads(spark, valid), strict=True).count() == 1
    with pytest.raises(PySparkException, match="response 2 is unsound: code"):
        CANDLE_FEED.decode(candle_payloads(spark, valid, invalid), strict=True).count()
    with pytest.raises(PySparkException, match="response 3 is unsound: number"):
        blank = samples.make_observation_response(3, "S", [(0, "")])
        OBSERVATION_FEED.decode(observation_payloads(spark, blank), strict=True).count()


def test_deduplication_orders_by_fetch_time_then_payload_id_then_position(spark):
    decoded = CANDLE_FEED.decode(
        candle_payloads(
            spark,
            samples.make_candle_response(
                9, "A", [samples.bar(0, 1), samples.bar(1, 1)], hour=1
            ),
            samples.make_candle_response(2, "A", [samples.bar(0, 2)], hour=5),
            samples.make_candle_response(
                3, "A", [samples.bar(0, 4), samples.bar(0, 3)], hour=5
            ),
        )
    )
    keys = ["inst_id", "dt"]
    latest_df = responses.newest_response(decoded, keys)
    assert to_sorted_rows(latest_df.select("close")) == [(1.0,), (3.0,), (4.0,)]
    assert to_sorted_rows(responses.newest_row(decoded, keys).select("close")) == [
        (1.0,),
        (3.0,),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4 * 10**12),
            *[st.floats(allow_nan=False, allow_infinity=False)] * 7,
        ),
        min_size=20,
    )
)
def test_numeric_values_round_trip_exactly(spark, bars):
    response = samples.make_candle_response(
        1, "A", [[repr(value) for value in bar] for bar in bars]
    )
    decoded = CANDLE_FEED.decode(candle_payloads(spark, response)).orderBy("pos")
    assert [
        tuple(row) for row in decoded.select(*candle_feed.BAR_FIELDS[:8]).collect()
    ] == bars


def test_reads_saved_response_files_as_payloads(spark, tmp_path):
    bodies = {
        "007": json.dumps({"code": "0", "data": [VALID_BAR]}, indent=2),
        "B": "<html>busy</html>",
    }
    for inst_id, body in bodies.items():
        partition_dir = tmp_path / f"inst_id={inst_id}" / "bar=1D"
        partition_dir.mkdir(parents=True)
        (partition_dir / "response.json").write_text(body)
    payloads = read_saved_bodies(spark, CANDLE_FEED, str(tmp_path))
    assert payloads.columns == schemas.CANDLE_PAYLOADS.names
    audit = candle_feed.audit(candle_feed.inspect(payloads))
    assert_same_rows(
        audit.drop("payload_id"), [("007", "1D", "ok", 1), ("B", "1D", "json", None)]
    )
