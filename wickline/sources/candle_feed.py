"""Parse and validate candle API responses: ``{"code": "0", "data": [[ts, open, ...], ...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline import schemas
from wickline.functions.dates import MIN_EPOCH_MS, MAX_EPOCH_MS, utc_date
from wickline.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    element_or_default,
    is_json_string,
    matches,
)
from wickline.sources import responses

# The API's success code, and the fields of a bar in the order the API returns them.
SUCCESS_CODE = "0"
BAR_FIELDS = ("ts", *schemas.PRICE_COLUMNS, *schemas.VOLUME_COLUMNS, "confirm")
DEFAULT_CONFIRM = "1"

_CONFIRM_INDEX = BAR_FIELDS.index("confirm")
_NUMERIC_BAR_PATTERN = rf"{INTEGER_PATTERN}(?: {DECIMAL_PATTERN}){{{_CONFIRM_INDEX - 1}}} {INTEGER_PATTERN}"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each body into a ``document`` struct of ``code`` and ``data``, ignoring other fields."""
    return responses.parse_bodies(payloads, "code VARIANT, data ARRAY<ARRAY<STRING>>")


def reports_success() -> Column:
    """Check whether a parsed response has the success code as a JSON string."""
    code = F.col("document.code")
    return is_json_string(code) & code.try_cast("string").eqNullSafe(SUCCESS_CODE)


def inspect(payloads: DataFrame) -> DataFrame:
    """Validate each response and assign the first matching verdict. Never raises on a bad response.

    The verdicts are ``http``, ``json``, ``code``, ``short``, ``number``, ``empty`` and ``ok``.
    """
    bars = F.col("document.data")
    error_verdict = (
        F.when(responses.request_failed(), "http")
        .when(responses.is_malformed(bars), "json")
        .when(~reports_success(), "code")
        .when(F.exists(bars, lambda bar: F.array_size(bar) < _CONFIRM_INDEX), "short")
        .when(F.exists(bars, lambda bar: ~_is_numeric(bar)), "number")
    )
    return responses.with_verdict(parse_payloads(payloads), error_verdict, bars)


def bar_columns(bar: Column) -> dict[str, Column]:
    """Cast a validated array of strings to typed candle columns."""
    raw_values = [bar[index] for index in range(_CONFIRM_INDEX)] + [_confirm_text(bar)]
    return {
        name: value.cast(schemas.CANDLES[name].dataType)
        for name, value in zip(BAR_FIELDS, raw_values)
    }


def candles(inspected: DataFrame) -> DataFrame:
    """Explode valid responses into one typed row per bar, with ``dt`` as its UTC start date."""
    return (
        responses.explode_records(inspected)
        .withColumns(bar_columns(F.col("record")))
        .withColumn("dt", utc_date("ts"))
        .drop("record")
    )


def audit(inspected: DataFrame) -> DataFrame:
    """Return one row per response with its verdict and, if it is valid, its bar count."""
    return inspected.select(
        "payload_id",
        "inst_id",
        "bar",
        "verdict",
        responses.record_count().alias("n_candles"),
    )


def filter_by_bar_width(payloads: DataFrame, bar_width: str) -> DataFrame:
    """Keep only the responses to requests for ``bar_width``."""
    return payloads.filter(F.col("bar") == bar_width)


def _confirm_text(bar: Column) -> Column:
    return element_or_default(bar, _CONFIRM_INDEX, F.lit(DEFAULT_CONFIRM))


def _is_numeric(bar: Column) -> Column:
    """Check that a bar's values are numeric and its integer fields are in range.

    Runs one regex match per bar rather than one per value.
    """
    padded_bar = F.slice(F.array_append(bar, DEFAULT_CONFIRM), 1, len(BAR_FIELDS))
    return (
        matches(F.array_join(padded_bar, " ", "null"), _NUMERIC_BAR_PATTERN)
        & F.coalesce(
            bar[0].try_cast("long").between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.lit(False)
        )
        & _confirm_text(bar).try_cast("int").isNotNull()
    )


CANDLE_FEED = responses.Feed(
    name="candles",
    key="inst_id",
    payload_schema=schemas.CANDLE_PAYLOADS,
    row_schema=schemas.CANDLES,
    row_order=("inst_id", "ts"),
    inspect=inspect,
    rows=candles,
)
