"""Tests for batch jobs: ingestion, daily runs, incremental updates, compaction and SQL scripts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import (
    bar,
    make_candle,
    make_candle_response,
    day,
    history,
    midnight_epoch_ms,
    make_observation_response,
)
from wickline import defaults, schemas
from wickline.operators import refetch, trade_flow
from wickline.operators.features import market_macro_features
from wickline.plans import compaction, incremental, ingest, layers, sql_scripts
from wickline.plans.store import feed_table, with_lineage_fields
from wickline.sources import catalog
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.tables import Table

BTC = defaults.BENCHMARK


def candle_payloads(spark, *rows):
    return samples.create_df(spark, rows, schemas.CANDLE_PAYLOADS)


def observation_payloads(spark, *rows):
    return samples.create_df(spark, rows, schemas.OBSERVATION_PAYLOADS)


@pytest.fixture
def payloads(spark):
    """Return payloads with three daily candles, a day-0 macro value and a bad response per feed."""
    return (
        candle_payloads(
            spark,
            make_candle_response(1, BTC, [bar(2, 4), bar(1, 2), bar(0, 1)]),
            make_candle_response(2, BTC, ""),
        ),
        observation_payloads(
            spark,
            make_observation_response(1, "VIXCLS", [(0, "14"), (1, ".")]),
            make_observation_response(2, "VIXCLS", [(1, "n/a"), (2, "15")]),
        ),
    )


def failing(monkeypatch, module, name: str, n_failures: int) -> list:
    """Patch a job to fail on its first ``n_failures`` calls. Return a list recording every call."""
    original, calls = getattr(module, name), []

    def flaky(*args, **kwargs):
        calls.append(args)
        if len(calls) <= n_failures:
            raise OSError("storage is away")
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, flaky)
    return calls


def test_ingest_reports_written_rows_and_quarantines_invalid_responses(
    spark, store, payloads
):
    for outcome in ("added", "unchanged"):
        raw_table = ingest.ingest_candles(store, payloads[0])
        assert raw_table.read(spark).count() == 3
        report_df = store.landing_report(CANDLE_FEED, "1D").read(spark)
        assert to_sorted_rows(report_df) == [
            (BTC, day(n), 1, outcome) for n in range(3)
        ]
        rejected_df = (
            store.quarantine(CANDLE_FEED)
            .read(spark)
            .select("payload_id", "body", "verdict")
        )
        assert to_sorted_rows(rejected_df) == [(2, "", "json")]
    assert store.raw_candles("5m").read(spark).count() == 0


def test_strict_ingest_writes_nothing_on_invalid_response(store, payloads):
    with pytest.raises(ingest.InvalidResponsesError, match="number"):
        ingest.ingest_observations(store, payloads[1], strict=True)
    assert not Path(store.root).exists()


def test_withdrawn_observation_retains_previous_value(spark, store):
    for payload_id, value in ((1, "14"), (2, ".")):
        response = make_observation_response(payload_id, "S", [(0, value)])
        raw_table = ingest.ingest_observations(
            store, observation_payloads(spark, response)
        )
        assert to_sorted_rows(raw_table.read(spark).select("value")) == [(14.0,)]


def test_merge_keeps_latest_version_and_preserves_other_bars_in_day(spark, store):
    table = feed_table(
        CANDLE_FEED,
        store.path("merged"),
        "key_day",
        with_lineage_fields(schemas.CANDLES),
    )
    table.overwrite(
        ingest.with_null_lineage(
            samples.candles(spark, [make_candle("A", 0, 1.0, ms) for ms in (0, 5)])
        )
    )
    newer = make_candle_response(7, "A", [bar(0, 2, ms=5), bar(0, 3, ms=5)], bar="5m")
    older = make_candle_response(4, "A", [bar(0, 8, ms=5), bar(0, 9, ms=9)], bar="5m")
    for response in (newer, older, newer):
        ingest.merge_candles(
            candle_payloads(spark, response), "5m", table, store.quarantine(CANDLE_FEED)
        )
    assert_same_rows(
        table.read(spark).select("close", "payload_id"),
        [(1.0, None), (3.0, 7), (9.0, 4)],
    )


def test_refetch_paginates_long_gaps(spark):
    rows = [
        make_candle("A", 0, None),
        make_candle("A", 1, 1.0),
        make_candle("A", 7, 1.0, confirm=0),
    ]
    requests_df = refetch.candle_requests(
        samples.candles(spark, rows), "1D", page_bars=4
    )
    pages = [(0, 0, 1), (2, 5, 4), (6, 7, 2)]
    assert to_sorted_rows(requests_df) == [
        ("A", midnight_epoch_ms(first), midnight_epoch_ms(last + 1) - 1, n)
        for first, last, n in pages
    ]


def test_refetch_range_covers_bar_with_non_midnight_timestamp(spark):
    invalid_candle = make_candle("A", 1, None, 16 * 3_600_000)
    (request,) = refetch.candle_requests(
        samples.candles(spark, [invalid_candle]), "1D"
    ).collect()
    assert (
        request.from_ts <= invalid_candle["ts"] <= request.to_ts and request.n_bars == 1
    )


def test_ingest_rewrites_only_changed_partitions(spark, store):
    store = replace(store, ids_per_bucket=4)

    def ingest_and_list_files(*responses) -> set[Path]:
        ingest.ingest_observations(store, observation_payloads(spark, *responses))
        return set(Path(store.raw_observations().path).rglob("*.parquet"))

    values = [(0, "1"), (400, "2")]
    files_before = ingest_and_list_files(
        *(make_observation_response(n, f"S{n}", values) for n in range(30))
    )
    assert (
        ingest_and_list_files(make_observation_response(31, "S3", values))
        == files_before
    )
    files_after = ingest_and_list_files(
        make_observation_response(32, "S3", [(0, "1"), (400, "3")])
    )
    assert len(files_before) > 10 and len(files_before - files_after) == 1


@pytest.fixture
def sparse_history() -> list[dict]:
    """Return candles for three instruments: traded daily, traded every 10 days and newly listed."""
    sparse = [
        make_candle("RARE", offset, 2.0 + offset % 7) for offset in range(0, 120, 10)
    ]
    daily = history("DAILY", [1.0 + offset % 5 for offset in range(120)])
    return daily + sparse + history("NEW", [1, 3], 99)


def test_incremental_gold_update_matches_full_rebuild(spark, store, sparse_history):
    gold_table = store.gold()
    macro_df = samples.observations(spark, [(100, 20.0)])
    layers.import_history(store, samples.candles(spark, sparse_history), macro_df)
    changes = [
        make_candle("DAILY", 100, 9.0),
        make_candle("RARE", 95, 9.0),
        make_candle("OTHER", 101, 9.0),
    ]
    responses_df = candle_payloads(
        spark,
        *(
            make_candle_response(n, row["inst_id"], [bar((row["dt"] - day(0)).days, 9)])
            for n, row in enumerate(changes)
        ),
    )
    candles_by_key = {
        (row["inst_id"], row["dt"]): row for row in sparse_history + changes
    }
    expected_df = market_macro_features(
        samples.candles(spark, candles_by_key.values()), macro_df, rows=5
    )
    for _ in range(2):
        written_df = incremental.update_gold(store, responses_df, rows=5)
        assert dict(written_df.groupBy("inst_id").count().collect()) == {
            "DAILY": 6,
            "RARE": 3,
            "OTHER": 1,
        }
        assert_same_rows(gold_table.read(spark), expected_df)


def test_late_arriving_response_is_versioned_in_fetch_order(spark, store):
    values = {1: "5", 2: "6", 3: "5.0", 4: "."}
    for batch in ([1, 3, 4], [2], [2, 3]):
        responses_df = observation_payloads(
            spark, *(make_observation_response(n, "S", [(0, values[n])]) for n in batch)
        )
        history_table = incremental.load_observation_history(
            responses_df, store.path("history"), store.quarantine(OBSERVATION_FEED)
        )
    rows = history_table.read(spark).orderBy("version").collect()
    assert [(row.version, row.value, row.payload_id) for row in rows] == [
        (1, 5.0, 1),
        (2, 6.0, 2),
        (3, 5.0, 3),
        (4, None, 4),
    ]
    assert [row.valid_to for row in rows] == [row.valid_from for row in rows[1:]] + [
        None
    ]


def test_stored_sketches_merge_across_date_range(spark, store):
    trades = [
        samples.make_trade(n, f"I{n % 4 + n // 10}", n // 10 * 86_400_000)
        for n in range(30)
    ]
    for batch_name, batch in (
        ("first", trades[:15]),
        ("late", trades[13:]),
        ("late", trades[13:]),
    ):
        sketches = incremental.add_coverage_sketches(
            samples.create_df(spark, batch, schemas.TRADES),
            store.path("coverage"),
            batch_name,
        )
    coverage_df = trade_flow.coverage_between(sketches.read(spark), day(0), day(1))
    assert to_sorted_rows(coverage_df) == [(22, 20, 5)]
    assert to_sorted_rows(trade_flow.daily_coverage(sketches.read(spark)))[1] == (
        day(1),
        12,
        10,
        4,
        5,
    )


def test_failed_script_leaves_target_table_unchanged(spark, store, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text(
        "INSERT OVERWRITE DIRECTORY '${new:gold/t}' USING PARQUET SELECT int('${value}') AS v"
    )
    sql_scripts.run_scripts(store, [script], {"value": "1"})
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        sql_scripts.run_scripts(store, [script], {"value": "one"})
    assert to_sorted_rows(spark.read.parquet(store.path("gold", "t"))) == [(1,)]


def test_compaction_preserves_rows_and_allows_subsequent_ingestion(spark, store):
    candles_df = samples.candles(
        spark,
        *(history(inst_id, [1, None, 3]) * 2 for inst_id in samples.EDGE_CASE_IDS),
    )
    store.raw_candles("5m").overwrite(candles_df)
    for _ in range(2):
        compaction.compact_candles(store, "5m")
        assert_same_rows(store.raw_candles("5m").read(spark), candles_df)
        assert len(store.raw_candles("5m").read(spark).inputFiles()) == 1
    ingest.ingest_candles(
        store,
        candle_payloads(spark, make_candle_response(1, "007", [bar(0, 5)], bar="5m")),
        "5m",
    )
    assert store.raw_candles("5m").read(spark).count() == candles_df.count() - 1


def test_compaction_aborts_swap_on_data_mismatch(spark, store, monkeypatch):
    source_table = store.raw_candles("5m")
    original_overwrite = Table.overwrite
    source_table.overwrite(samples.candles(spark, history("A", [1, 2]) * 2))
    monkeypatch.setattr(
        Table, "overwrite", lambda table, df: original_overwrite(table, df.distinct())
    )
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact_candles(store, "5m")
    assert store.raw_candles("5m").path == source_table.path


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """
        -- it's; nothing
        SELECT ';', `a;b` /* ; */ FROM t;;
        SELECT /*+ HINT */ '\\';--' -- end"""
    assert sql_scripts.split_statements(script) == [
        "SELECT ';', `a;b`   FROM t",
        "SELECT /*+ HINT */ '\\';--'",
    ]


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("SELECT * FROM nowhere", AnalysisException),
        ("SELECT raise_error('check failed')", PySparkException),
        ("SELECT '${unknown}'", ValueError),
        ("SELECT '${publish:unknown}'", ValueError),
    ],
)
def test_script_stops_at_first_failure(store, tmp_path, statement, error):
    script = tmp_path / "script.sql"
    script.write_text(
        statement
        + "; INSERT OVERWRITE DIRECTORY '${root}/after' USING PARQUET SELECT 1"
    )
    with pytest.raises(error):
        sql_scripts.run_scripts(store, [script])
    assert not Path(store.path("after")).exists()
