"""Parse macro service responses: ``{"observations": [{"date": ..., "value": ...}, ...]}``."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline import schemas
from wickline.functions.parsing import (
    DECIMAL_PATTERN,
    is_json_string,
    matches,
    parse_date,
)
from wickline.sources import responses

# Placeholder the service sends for a date with no value.
MISSING_VALUE_MARKER = "."

_RESPONSE_DDL = (
    "observations ARRAY<STRUCT<"
    "date STRING, value VARIANT, realtime_start STRING, realtime_end STRING>>"
)


def inspect(payloads: DataFrame) -> DataFrame:
    """Validate each response and assign the first matching verdict. Invalid responses never raise.

    Verdicts are checked in this order: ``http``, ``json``, ``number``, then ``empty`` or ``ok``.
    """
    records = F.col("document.observations")
    error_cases = (
        F.when(responses.request_failed(), "http")
        .when(responses.is_malformed(records), "json")
        .when(F.exists(records, _has_invalid_value), "number")
    )
    return responses.with_verdict(
        responses.parse_bodies(payloads, _RESPONSE_DDL), error_cases, records
    )


def entries(inspected: DataFrame) -> DataFrame:
    """Return one typed row per record in each valid response.

    ``value`` is null if the service has no value. ``dt`` is null if the date is missing or invalid.
    """
    record = F.col("record")
    return (
        responses.explode_records(inspected)
        .withColumns(
            {
                "value": _parse_value(record),
                "realtime_start": record["realtime_start"],
                "realtime_end": record["realtime_end"],
                "dt": parse_date(record["date"]),
            }
        )
        .drop("record")
    )


def observations(inspected: DataFrame) -> DataFrame:
    """Return the entries with a non-null value, including those with a null date."""
    return entries(inspected).filter(F.col("value").isNotNull())


def audit(inspected: DataFrame) -> DataFrame:
    """Return each response's verdict and, if valid, its usable, missing and undated counts."""

    def count_where(predicate) -> Column:
        return F.coalesce(F.array_size(F.filter("records", predicate)), F.lit(0)).cast(
            "long"
        )

    n_missing = count_where(lambda record: _parse_value(record).isNull())
    n_undated = count_where(
        lambda record: _parse_value(record).isNotNull()
        & parse_date(record["date"]).isNull()
    )
    counts_df = inspected.withColumns(
        {
            "n_missing": F.when(responses.is_valid_response(), n_missing),
            "n_undated": F.when(responses.is_valid_response(), n_undated),
        }
    )
    n_usable = responses.record_count() - F.col("n_missing") - F.col("n_undated")
    return counts_df.select(
        "payload_id",
        "series_id",
        "verdict",
        n_usable.alias("n_usable"),
        "n_missing",
        "n_undated",
    )


def _value_text(record: Column) -> Column:
    return record["value"].try_cast("string")


def _parse_value(record: Column) -> Column:
    # In a valid response, MISSING_VALUE_MARKER is the only non-numeric string.
    return _value_text(record).try_cast("double")


def _has_invalid_value(record: Column) -> Column:
    text = _value_text(record)
    is_allowed = is_json_string(record["value"]) & matches(
        text, f"{DECIMAL_PATTERN}|{re.escape(MISSING_VALUE_MARKER)}"
    )
    return text.isNotNull() & ~is_allowed


OBSERVATION_FEED = responses.Feed(
    name="observations",
    key="series_id",
    payload_schema=schemas.OBSERVATION_PAYLOADS,
    row_schema=schemas.OBSERVATIONS,
    row_order=("series_id", "dt"),
    inspect=inspect,
    rows=observations,
)
