"""Ingestion of saved responses into the raw tables. All jobs in this module are idempotent."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.operators.selection import with_keys
from wickline.plans.store import Store
from wickline.sources import catalog, responses
from wickline.sources.candle_feed import CANDLE_FEED, filter_by_bar_width
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.responses import Feed
from wickline.sources.tables import OutcomeCounts, Table
from wickline.support.parallel import meanwhile
from wickline.support.scratch import cached, materialize, staged

log = logging.getLogger(__name__)

LatestRecordSelector = Callable[[DataFrame, Sequence[str]], DataFrame]


class InvalidResponsesError(ValueError):
    """Raised in strict mode when a batch contains invalid responses. Nothing is written."""


class IngestStats(NamedTuple):
    """Response counts for a batch, and counts of its (key, date) pairs by write outcome."""

    n_responses: int
    n_rejected: int
    days_added: int
    days_changed: int
    days_unchanged: int


Note = Callable[[Feed, IngestStats], None]


@contextmanager
def screened(
    feed: Feed,
    payloads: DataFrame,
    quarantine: Table,
    *,
    strict: bool = False,
    verdicts: Counter | None = None,
) -> Iterator[DataFrame]:
    """Validate, cache and yield responses, quarantining invalid ones while the block runs.

    With ``strict``, any invalid response raises before the block starts. ``verdicts`` is updated
    in place with the response count per verdict.
    """
    is_invalid = ~responses.is_valid_response()
    inspected_df = feed.inspect(payloads).withColumn(
        "body", F.when(is_invalid, F.col("body"))
    )
    verdicts = Counter() if verdicts is None else verdicts
    with cached(inspected_df):
        verdicts.update(dict(inspected_df.groupBy("verdict").count().collect()))
        invalid_counts = {
            name: n
            for name, n in verdicts.items()
            if name not in responses.VALID_VERDICTS
        }
        if invalid_counts and strict:
            raise InvalidResponsesError(
                f"{feed.name}: faulty responses by verdict: {invalid_counts}"
            )

        def quarantine_invalid() -> None:
            if invalid_counts:
                log.warning(
                    "%s: rejected responses by verdict: %s", feed.name, invalid_counts
                )
                quarantine.add_missing(inspected_df.filter(is_invalid), ["payload_id"])

        with meanwhile(payloads.sparkSession, quarantine_invalid):
            yield inspected_df


def overwrite_key_days(df: DataFrame, table: Table, key: str) -> None:
    """Overwrite the existing rows for each (key, date) pair in ``df``."""
    table.upsert(with_keys(df, [key, "dt"]), [key, "dt"])


def write_changes(
    store: Store,
    feed: Feed,
    batch_df: DataFrame,
    table: Table,
    *bar: str,
    announce: Callable[[OutcomeCounts], None] = lambda outcomes: None,
) -> Table:
    """Write new and changed rows from ``batch_df`` and return the table with its stored layout.

    ``batch_df`` should be cheap to read. Upstream services repeat long histories in every response,
    so most of a batch is usually unchanged. Before any data is written, the outcome of each
    (key, date) pair is saved to the landing report and the counts are passed to ``announce``.
    If the table is registered, the batch is visible through the catalog afterwards.
    """
    spark = store.spark
    keys = [feed.key, "dt"]
    report = store.landing_report(feed, *bar)
    table.finish_interrupted(spark)
    if not table.has_folders(spark):
        table = table.sized_for(batch_df, store.sizing_of(feed))
    report.overwrite(table.compare(batch_df, keys))
    diff_df = report.read(spark)
    outcomes = table.tally(diff_df)
    announce(outcomes)
    table.apply(batch_df, keys, diff_df, outcomes)
    # Include unchanged days: an interrupted run may have written them without updating the catalog.
    catalog.show_landed(spark, store.raw_name(feed, *bar), table, chain(*outcomes))
    return table


def ingest(
    store: Store,
    feed: Feed,
    payloads: DataFrame,
    table: Table,
    *bar: str,
    strict: bool = False,
    note: Note | None = None,
) -> Table:
    """Upsert each (key, date) pair from its latest valid response, leaving other days unchanged.

    New days are added without rewriting existing files, and a changed day rewrites only its
    partition. Invalid responses are quarantined, and row counts per key and date are saved to the
    landing report. If the table is registered, the batch becomes visible through the catalog.
    ``note`` is called with the ingest stats before the batch is written.
    """
    keys, verdicts = [feed.key, "dt"], Counter()

    def report_stats(outcomes: OutcomeCounts) -> None:
        n_rejected = verdicts.total() - sum(
            verdicts[name] for name in responses.VALID_VERDICTS
        )
        stats = IngestStats(
            verdicts.total(), n_rejected, *(sum(counts.values()) for counts in outcomes)
        )
        log.info("%s: %s", feed.name, stats)
        if note:
            note(feed, stats)

    quarantine = store.quarantine(feed)
    with screened(
        feed, payloads, quarantine, strict=strict, verdicts=verdicts
    ) as inspected_df:
        latest_df = responses.newest_response(
            with_keys(feed.rows(inspected_df), keys), keys
        )
        with staged(
            schemas.conform_to_schema(latest_df, table.schema), "batch"
        ) as batch_df:
            return write_changes(
                store, feed, batch_df, table, *bar, announce=report_stats
            )


def ingest_candles(
    store: Store,
    payloads: DataFrame,
    bar: str = defaults.DAILY_BAR,
    *,
    strict: bool = False,
    note: Note | None = None,
) -> Table:
    """Ingest the responses for one bar width into the corresponding raw table."""
    bar_payloads = filter_by_bar_width(payloads, bar)
    table = store.raw_candles(bar)
    return ingest(
        store, CANDLE_FEED, bar_payloads, table, bar, strict=strict, note=note
    )


def ingest_observations(
    store: Store, payloads: DataFrame, *, strict: bool = False, note: Note | None = None
) -> Table:
    """Ingest observations that have a value and a date. Withdrawn values are not deleted."""
    table = store.raw_observations()
    return ingest(store, OBSERVATION_FEED, payloads, table, strict=strict, note=note)


def upsert_latest(
    feed: Feed,
    payloads: DataFrame,
    table: Table,
    quarantine: Table,
    keys: Sequence[str],
    select_latest: LatestRecordSelector = responses.newest_row,
) -> None:
    """Upsert responses into a table with lineage columns. Responses may arrive out of order.

    For each key, ``select_latest`` chooses among the existing and incoming rows. Any response
    takes precedence over existing rows with null lineage.
    """

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        incoming_keys = incoming_df.select(*keys).distinct()
        unmatched_df = existing_df.join(incoming_keys, list(keys), "left_anti")
        matched_df = existing_df.join(incoming_keys, list(keys), "left_semi")
        # Deduplicate, because a re-ingested row ties with its existing copy.
        return unmatched_df.unionByName(
            select_latest(matched_df.unionByName(incoming_df), keys).distinct()
        )

    with screened(feed, payloads, quarantine) as inspected_df:
        table.merge(with_keys(feed.rows(inspected_df), keys), merge_latest)


def merge_candles(
    payloads: DataFrame, bar: str, table: Table, quarantine: Table
) -> None:
    """Upsert individual bars, so that a partial-day response preserves the day's other bars."""
    upsert_latest(
        CANDLE_FEED,
        filter_by_bar_width(payloads, bar),
        table,
        quarantine,
        ["inst_id", "ts"],
    )


def with_null_lineage(df: DataFrame) -> DataFrame:
    """Add null lineage columns to rows that did not come from a saved response."""
    return df.withColumns(
        {name: F.lit(None) for name in ("payload_id", "fetched_at", "pos")}
    )


def audit_responses(
    feed: Feed,
    payloads: DataFrame,
    quarantine: Table,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Quarantine invalid responses and return a summary of all responses, parsing each once."""
    with screened(feed, payloads, quarantine) as inspected_df:
        return materialize(summarise(inspected_df), f"{feed.name}-audit")
