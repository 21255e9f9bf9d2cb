"""Parsing, validation and deduplication of saved responses, shared by both feeds.

Responses are validated as a whole, so one invalid value rejects every row in the response.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VALID_VERDICTS = ("ok", "empty")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


@dataclass(frozen=True)
class Feed:
    """A response type and its target table.

    ``inspect`` adds ``verdict`` and, for an ``ok`` response, the ``records`` array. ``rows``
    converts inspected responses to typed rows that retain ``payload_id``, ``fetched_at`` and
    ``pos``, the record's index in that array.
    """

    name: str
    key: str
    payload_schema: StructType
    row_schema: StructType
    row_order: tuple[str, ...]
    inspect: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]

    def decode(self, payloads_df: DataFrame, *, strict: bool = False) -> DataFrame:
        """Decode valid responses into rows. With ``strict``, an invalid response fails the job."""
        inspected_df = self.inspect(payloads_df)
        return self.rows(
            require_valid_responses(inspected_df) if strict else inspected_df
        )


def parse_bodies(payloads_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse ``body`` into ``document``, null unless it is one JSON object matching ``fields_ddl``.

    ``from_json`` ignores content after the first value, so the body is wrapped in an envelope
    that only closes if there is no trailing content. The document is emitted by a generator
    expression to stop the optimizer from inlining the parse into every filter that references it.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"documents":['), "body", F.lit('],"closed":true}')),
        f"documents ARRAY<STRUCT<{fields_ddl}>>, closed BOOLEAN, fault STRING",
        _STRICT_JSON_OPTIONS,
    )
    documents = F.col("_envelope.documents")
    is_well_formed = (
        F.col("_envelope.closed")
        & F.col("_envelope.fault").isNull()
        & (F.array_size(documents) == 1)
    )
    return (
        payloads_df.withColumn("_envelope", envelope)
        .withColumn("document", F.explode_outer(F.when(is_well_formed, documents)))
        .drop("_envelope")
    )


def request_failed() -> Column:
    """Check whether the request timed out or returned an HTTP error status."""
    return F.coalesce(F.col("http_status") >= 400, F.lit(True))


def is_malformed(records: Column) -> Column:
    """Check whether the document failed to parse or ``records`` contains a null element."""
    return F.col("document").isNull() | F.exists(
        records, lambda record: record.isNull()
    )


def with_verdict(
    parsed_df: DataFrame, error_cases: Column, records: Column
) -> DataFrame:
    """Add ``verdict`` and ``records``, given a ``when`` chain that assigns the error verdicts."""
    verdict = error_cases.when(F.array_size(records) > 0, "ok").otherwise("empty")
    return (
        parsed_df.withColumn("verdict", verdict)
        .withColumn("records", F.when(F.col("verdict") == "ok", records))
        .drop("document")
    )


def is_valid_response() -> Column:
    """Check whether an inspected response passed validation."""
    return F.col("verdict").isin(*VALID_VERDICTS)


def record_count() -> Column:
    """Return the number of records in a valid response, or null for an invalid one."""
    return F.when(
        is_valid_response(), F.coalesce(F.array_size("records"), F.lit(0)).cast("long")
    )


def require_valid_responses(inspected_df: DataFrame) -> DataFrame:
    """Make ``records`` raise an error when evaluated for an invalid response.

    The check is embedded in that column because a separate, unused check would be optimized away.
    """
    message = F.format_string("response %d is unsound: %s", "payload_id", "verdict")
    return inspected_df.withColumn(
        "records",
        F.when(is_valid_response(), F.col("records")).otherwise(F.raise_error(message)),
    )


def explode_records(inspected_df: DataFrame) -> DataFrame:
    """Return one row per ``record`` with its index ``pos``, skipping invalid or empty responses."""
    # With a non-outer explode, the optimizer infers a filter that would validate each body twice.
    return (
        inspected_df.select("*", F.posexplode_outer("records").alias("pos", "record"))
        .filter(F.col("pos").isNotNull())
        .drop("records", "verdict", "body", "http_status")
    )


def newest_response(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows for each key from the latest response containing that key."""
    return _get_latest_by_rank(rows, keys, F.rank(), ["fetched_at", "payload_id"])


def newest_row(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row from the latest response containing that key."""
    return _get_latest_by_rank(
        rows, keys, F.row_number(), ["fetched_at", "payload_id", "pos"]
    )


def _get_latest_by_rank(
    rows: DataFrame, keys: Sequence[str], rank_expr: Column, order_cols: Sequence[str]
) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, reducing skew from often-fetched keys.
    window = Window.partitionBy(*keys).orderBy(*(F.desc(name) for name in order_cols))
    return (
        rows.withColumn("_rank", rank_expr.over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )
