"""CLI entry point. Run with ``python -m wickline <command>`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline import defaults, queries, schemas
from wickline.plans import (
    change_log,
    compaction,
    incremental,
    ingest,
    layers,
    ledger,
    sql_scripts,
)
from wickline.plans.refresh import refresh
from wickline.plans.rollback import roll_back
from wickline.plans.store import LIVE_LAYOUTS, Store
from wickline.session import build_session
from wickline.sources import catalog
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.datasets import read_parquet, stream_parquet
from wickline.sources.layouts import LAYOUTS
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.responses import Feed
from wickline.sources.saved_files import read_saved_bodies
from wickline.streaming import feeds, gold, trades

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    spark = spark or build_session(args.master, dict(args.conf))
    result = args.run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(args.show, truncate=False)


def _build_store(spark: SparkSession, args: Arguments) -> Store:
    layouts = args.daily_layout, args.intraday_layout, args.observation_layout
    storage_args = args.buckets, args.live_layout, args.ids_per_bucket
    partition_args = args.series_per_bucket, args.silver_period
    return Store(
        spark, args.root, args.database, *layouts, *storage_args, *partition_args
    )


def _read_responses(
    spark: SparkSession, args: Arguments, feed: Feed, path: str
) -> DataFrame:
    if args.bodies:
        return read_saved_bodies(spark, feed, path)
    return read_parquet(spark, path, feed.payload_schema)


def _import_history(spark: SparkSession, args: Arguments) -> None:
    candles = read_parquet(spark, args.candles, schemas.CANDLES)
    observations = read_parquet(spark, args.observations, schemas.OBSERVATIONS)
    layers.import_history(_build_store(spark, args), candles, observations)


def _ingest_candles(spark: SparkSession, args: Arguments) -> DataFrame:
    store = _build_store(spark, args)
    payloads = _read_responses(spark, args, CANDLE_FEED, args.responses)
    ingest.ingest_candles(store, payloads, args.bar, strict=args.strict)
    return store.landing_report(CANDLE_FEED, args.bar).read(spark)


def _ingest_observations(spark: SparkSession, args: Arguments) -> DataFrame:
    store = _build_store(spark, args)
    payloads = _read_responses(spark, args, OBSERVATION_FEED, args.responses)
    ingest.ingest_observations(store, payloads, strict=args.strict)
    return store.landing_report(OBSERVATION_FEED).read(spark)


def _read_feed_responses(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return (
        _read_responses(spark, args, CANDLE_FEED, args.candle_responses),
        _read_responses(spark, args, OBSERVATION_FEED, args.observation_responses),
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.log_changes and (not args.run_id or args.land_only):
        raise SystemExit("--log-changes needs a --run-id and a whole run")
    store = _build_store(spark, args)
    job = change_log.refresh_with_log if args.log_changes else refresh
    job(
        store,
        *_read_feed_responses(spark, args),
        series=args.series,
        rows=args.rows,
        instruments=[defaults.BENCHMARK] if args.pair else args.instrument,
        names=defaults.PAIR_COLUMNS if args.pair else None,
        strict=args.strict,
        run_id=args.run_id,
        land_only=args.land_only,
        incremental=args.incremental,
        retry_delay_s=args.retry_delay,
    )
    return store.quality_report().read(spark)


def _run_days(spark: SparkSession, args: Arguments) -> DataFrame:
    store = _build_store(spark, args)
    payloads = _read_feed_responses(spark, args)
    options = {
        "series": args.series,
        "rows": args.rows,
        "incremental": args.incremental,
    }
    if args.day:
        ledger.run_day(store, args.day, *payloads, **options)
    else:
        ledger.catch_up(store, *payloads, **options)
    return ledger.ledger_table(store).read(spark).orderBy("run_dt", ascending=False)


def _publish(spark: SparkSession, args: Arguments) -> None:
    layers.publish_layers(_build_store(spark, args), args.series, rows=args.rows)


def _roll_back(spark: SparkSession, args: Arguments) -> DataFrame:
    store = _build_store(spark, args)
    roll_back(store, args.run_id, partly=args.partly)
    return store.quality_report().read(spark)


def _export_changes(spark: SparkSession, args: Arguments) -> DataFrame | None:
    changes = change_log.changes_between(
        _build_store(spark, args), args.since, args.until
    )
    return changes.write.parquet(args.output) if args.output else changes


def _list_generations(spark: SparkSession, args: Arguments) -> None:
    for table in _build_store(spark, args).published_tables():
        if args.unused:
            for folder in table.unused_folders(spark, args.latest):
                print(folder)
            continue
        for generation in table.history(spark, args.latest):
            kind = (
                f"{len(generation.updates)} folders updated"
                if generation.updates
                else "whole"
            )
            print(
                table.name, generation.number, generation.run_id or "-", kind, sep="\t"
            )


def _register_tables(spark: SparkSession, args: Arguments) -> None:
    store = _build_store(spark, args)
    catalog.ensure_database(spark, store.database, store.path("catalog"))
    catalog.register(
        spark, store.raw_name(CANDLE_FEED, args.bar), store.raw_candles(args.bar)
    )
    catalog.register(spark, store.raw_name(OBSERVATION_FEED), store.raw_observations())
    store.point_names()


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    scripts = args.scripts or sql_scripts.REBUILD_SCRIPTS
    return sql_scripts.run_scripts(_build_store(spark, args), scripts, dict(args.set))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    store = _build_store(spark, args)
    incremental.backfill_store(
        store, args.start, args.end, series=args.series, rows=args.rows
    )


def _update_gold(spark: SparkSession, args: Arguments) -> DataFrame:
    store = _build_store(spark, args)
    payloads = _read_responses(spark, args, CANDLE_FEED, args.responses)
    return incremental.update_gold(store, payloads, series=args.series, rows=args.rows)


def _compact(spark: SparkSession, args: Arguments) -> None:
    compaction.compact_candles(_build_store(spark, args), args.bar, args.layout)


# Maps each streaming job name to its function and the schemas of its input directories.
_STREAM_JOBS = {
    "candles": (feeds.land_candles, [schemas.CANDLE_PAYLOADS]),
    "observations": (feeds.land_observations, [schemas.OBSERVATION_PAYLOADS]),
    "feed-health": (
        feeds.watch_feeds,
        [schemas.CANDLE_PAYLOADS, schemas.OBSERVATION_PAYLOADS],
    ),
    "gold": (gold.maintain_gold, [schemas.CANDLES]),
    "minute-bars": (trades.build_minute_bars, [schemas.TRADES]),
    "price-board": (trades.maintain_price_board, [schemas.TRADES]),
    "spells": (trades.track_spells, [schemas.TRADES]),
}


def _start_stream(spark: SparkSession, args: Arguments) -> StreamingQuery:
    job, input_schemas = _STREAM_JOBS[args.job]
    if len(args.folders) != len(input_schemas):
        raise SystemExit(f"{args.job} reads {len(input_schemas)} folder(s)")
    inputs = (
        stream_parquet(spark, folder, schema, args.files_per_batch)
        for folder, schema in zip(args.folders, input_schemas)
    )
    return job(_build_store(spark, args), *inputs, args.every)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    result = queries.available()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_opts = argparse.ArgumentParser(add_help=False)
    session_opts.add_argument("--master", help="leave out under spark-submit")
    session_opts.add_argument(
        "--conf",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    session_opts.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )

    store_opts = argparse.ArgumentParser(add_help=False)
    store_opts.add_argument(
        "--root", required=True, help="storage root: a path or a Hadoop URI"
    )
    store_opts.add_argument("--database", default=Store.database)
    store_opts.add_argument(
        "--daily-layout", choices=LAYOUTS, default=Store.daily_layout
    )
    store_opts.add_argument(
        "--intraday-layout", choices=LAYOUTS, default=Store.intraday_layout
    )
    store_opts.add_argument(
        "--observation-layout", choices=LAYOUTS, default=Store.observation_layout
    )
    store_opts.add_argument(
        "--live-layout", choices=LIVE_LAYOUTS, default=Store.live_layout
    )
    store_opts.add_argument(
        "--buckets", type=int, default=Store.n_buckets, help="of a stream's tables"
    )
    store_opts.add_argument("--ids-per-bucket", type=int, default=Store.ids_per_bucket)
    store_opts.add_argument(
        "--series-per-bucket", type=int, help="by default --ids-per-bucket"
    )
    store_opts.add_argument(
        "--silver-period", choices=("year", "month"), help="of silver candles"
    )

    input_opts = argparse.ArgumentParser(add_help=False)
    input_opts.add_argument(
        "--bodies", action="store_true", help="responses are JSON files, not Parquet"
    )
    strict_opts = argparse.ArgumentParser(add_help=False)
    strict_opts.add_argument(
        "--strict", action="store_true", help="fail on a faulty response"
    )

    feature_opts = argparse.ArgumentParser(add_help=False)
    feature_opts.add_argument("--series", default=defaults.VOLATILITY_INDEX)
    feature_opts.add_argument(
        "--rows", type=int, default=defaults.VOLATILITY_ROWS, help="volatility window"
    )

    parser = argparse.ArgumentParser(
        prog="wickline", description="Market and macro data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[session_opts, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command(
        "import",
        _import_history,
        "Replace the raw tables by exported history.",
        store_opts,
    )
    subparser.add_argument("candles")
    subparser.add_argument("observations")

    subparser = add_command(
        "ingest-candles",
        _ingest_candles,
        "Land candle responses.",
        store_opts,
        input_opts,
        strict_opts,
    )
    subparser.add_argument("responses")
    subparser.add_argument("--bar", default=defaults.DAILY_BAR)

    subparser = add_command(
        "ingest-observations",
        _ingest_observations,
        "Land macro responses.",
        store_opts,
        input_opts,
        strict_opts,
    )
    subparser.add_argument("responses")

    subparser = add_command(
        "refresh",
        _refresh,
        "Land both feeds, rebuild silver and gold, report.",
        store_opts,
        input_opts,
        strict_opts,
        feature_opts,
    )
    subparser.add_argument("candle_responses")
    subparser.add_argument("observation_responses")
    subparser.add_argument(
        "--incremental", action="store_true", help="rewrite only what has changed"
    )
    scope = subparser.add_mutually_exclusive_group()
    scope.add_argument(
        "--instrument", action="append", help="limit gold to these; default all"
    )
    scope.add_argument(
        "--pair", action="store_true", help="only the benchmark, under its public names"
    )
    scope.add_argument(
        "--log-changes", action="store_true", help="log the gold rows that change"
    )
    subparser.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    subparser.add_argument(
        "--land-only", action="store_true", help="pause after landing"
    )
    subparser.add_argument("--retry-delay", type=float, default=0.0, metavar="SECONDS")

    subparser = add_command(
        "run-days",
        _run_days,
        "Refresh day by day, with a ledger.",
        store_opts,
        input_opts,
        feature_opts,
    )
    subparser.add_argument("candle_responses")
    subparser.add_argument("observation_responses")
    subparser.add_argument(
        "--incremental", action="store_true", help="rewrite only what has changed"
    )
    subparser.add_argument(
        "--day", type=date.fromisoformat, help="only this UTC day; default all"
    )

    add_command(
        "publish",
        _publish,
        "Rebuild silver and gold from raw as it is.",
        store_opts,
        feature_opts,
    )

    subparser = add_command(
        "roll-back",
        _roll_back,
        "Show silver and gold as before a run again.",
        store_opts,
    )
    subparser.add_argument("run_id")
    subparser.add_argument(
        "--partly", action="store_true", help="skip tables that were rebuilt since"
    )

    subparser = add_command(
        "changes",
        _export_changes,
        "List the gold rows changed since a generation.",
        store_opts,
    )
    subparser.add_argument("since", type=int)
    subparser.add_argument(
        "--until", type=int, help="a later generation; default the current one"
    )
    subparser.add_argument("--output", help="write Parquet here instead of printing")

    subparser = add_command(
        "generations",
        _list_generations,
        "List the generations of silver and gold.",
        store_opts,
    )
    subparser.add_argument(
        "--latest", type=int, default=10, help="how many of each table"
    )
    subparser.add_argument(
        "--unused", action="store_true", help="list the folders those do not need"
    )

    subparser = add_command(
        "register",
        _register_tables,
        "Name all tables and discover new raw folders.",
        store_opts,
    )
    subparser.add_argument("--bar", default=defaults.DAILY_BAR)

    subparser = add_command(
        "sql",
        _run_sql,
        "Run SQL files; by default those that rebuild silver and gold.",
        store_opts,
    )
    subparser.add_argument("scripts", nargs="*")
    subparser.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    subparser = add_command(
        "backfill",
        _backfill,
        "Recompute gold for some dates.",
        store_opts,
        feature_opts,
    )
    subparser.add_argument("start", type=date.fromisoformat)
    subparser.add_argument("end", type=date.fromisoformat)

    subparser = add_command(
        "update-gold",
        _update_gold,
        "Land candle responses and update the gold rows they affect.",
        store_opts,
        input_opts,
        feature_opts,
    )
    subparser.add_argument("responses")

    subparser = add_command(
        "compact", _compact, "Rewrite raw candles into few large files.", store_opts
    )
    subparser.add_argument("--bar", default=defaults.INTRADAY_BAR)
    subparser.add_argument("--layout", choices=LAYOUTS, default="month")

    subparser = add_command(
        "stream",
        _start_stream,
        "Keep a table current from arriving Parquet files.",
        store_opts,
    )
    subparser.add_argument("job", choices=_STREAM_JOBS)
    subparser.add_argument("folders", nargs="+")
    subparser.add_argument(
        "--every", help='such as "1 minute"; by default catch up and stop'
    )
    subparser.add_argument("--files-per-batch", type=int)

    subparser = add_command(
        "query", _run_query, "Run a ready-made query over a folder of exported tables."
    )
    subparser.add_argument("name", choices=sorted(queries.available()), metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument("--output", help="write Parquet here instead of printing")
    return parser
