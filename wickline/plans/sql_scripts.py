"""Execution of SQL scripts against a storage root. The bundled scripts rebuild silver and gold."""

import re
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wickline import defaults
from wickline.plans.store import Store
from wickline.sources.catalog import escape_sql_string, quote_name
from wickline.sources.generations import PublishedTable
from wickline.sources.layouts import bucket_count
from wickline.sources.tables import Table
from wickline.support import files

REBUILD_SCRIPTS = tuple(
    Path(__file__).parent / "sql" / f"{name}.sql"
    for name in ("silver_candles", "silver_observations", "gold_pair", "quality_report")
)

_TOKEN_PATTERN = re.compile(
    r"""
    (?P<comment> --[^\n]* | /\*(?!\+).*?\*/ )
    | (?P<end> ; )
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | \w+ | .
    """,
    re.VERBOSE | re.DOTALL,
)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")
_TARGET_PATTERN = re.compile(r"\$\{(new|publish|buckets):(\w+(?:/\w+)*)\}")


def split_statements(script: str) -> list[str]:
    """Split a script into statements, ignoring semicolons in comments, strings and quoted names."""
    statements = [""]
    for token in _TOKEN_PATTERN.finditer(script):
        if token["end"]:
            statements.append("")
        else:
            statements[-1] += " " if token["comment"] else token[0]
    return [statement.strip() for statement in statements if statement.strip()]


def run_scripts(
    store: Store,
    scripts: Sequence[str | Path] = REBUILD_SCRIPTS,
    variables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the statements of each file in order and return the result of the last one.

    ``${database}`` expands to the identifier of the database containing the published tables.
    ``${root}``, the live table paths ``${raw_candles}`` and ``${raw_observations}``,
    ``${instrument}``, ``${series}`` and any extra ``variables`` belong inside string literals.

    Two output placeholders, also used inside string literals, expand to new paths that are
    committed once the statement succeeds. ``${publish:<table>}`` becomes the next generation of a
    published table, whose bucket count is ``${buckets:<table>}``, and ``${new:<folder>}`` replaces
    a plain directory under the root.

    Execution stops at the first failure. An unknown placeholder raises before any statement runs.
    """
    spark = store.spark
    raw_tables = {
        "raw_candles": store.raw_candles(),
        "raw_observations": store.raw_observations(),
    }
    string_variables = {
        "root": files.qualify_path(spark, store.root),
        **{
            name: files.qualify_path(spark, table.path)
            for name, table in raw_tables.items()
        },
        "instrument": defaults.BENCHMARK,
        "series": defaults.VOLATILITY_INDEX,
        **(variables or {}),
    }
    substitutions = {
        name: escape_sql_string(value) for name, value in string_variables.items()
    }
    substitutions["database"] = quote_name(store.database)

    def resolve_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] not in substitutions:
            raise ValueError(f"no value for {placeholder[0]}")
        return substitutions[placeholder[1]]

    statements = [
        _PLACEHOLDER_PATTERN.sub(resolve_placeholder, statement)
        for script in scripts
        for statement in split_statements(Path(script).read_text(encoding="utf-8"))
    ]
    if not statements:
        raise ValueError("the scripts hold no statement")
    published_tables = {
        table.name.rpartition(".")[2]: table for table in store.published_tables()
    }
    for target in _TARGET_PATTERN.finditer(" ".join(statements)):
        if target[1] != "new" and target[2] not in published_tables:
            raise ValueError(f"no published table for {target[0]}")

    @cache
    def get_bucket_count(name: str) -> int:
        source = raw_tables[
            "raw_observations" if name == "silver_observations" else "raw_candles"
        ]
        levels = published_tables[name].levels
        sizing = published_tables[name].sizing
        return bucket_count(levels and sizing.fit(levels, source.read(spark)))

    for table in raw_tables.values():
        table.finish_interrupted(spark)
    store.point_names()
    for statement in statements[:-1]:
        # Commands run eagerly, but queries are lazy and must be forced to surface their errors.
        if (
            result := _execute_statement(
                store, statement, published_tables, get_bucket_count
            )
        ).columns:
            result.write.format("noop").mode("overwrite").save()
    return _execute_statement(store, statements[-1], published_tables, get_bucket_count)


def _execute_statement(
    store: Store,
    statement: str,
    published_tables: Mapping[str, PublishedTable],
    get_bucket_count: Callable[[str], int],
) -> DataFrame:
    with ExitStack() as stack:

        def resolve_target(target: re.Match) -> str:
            kind, name = target.groups()
            if kind == "buckets":
                return str(get_bucket_count(name))
            if kind == "publish":
                write_context = published_tables[name].building(
                    store.spark, get_bucket_count(name)
                )
            else:
                write_context = Table(store.path(name), StructType()).replacement(
                    store.spark
                )
            return escape_sql_string(stack.enter_context(write_context))

        return store.spark.sql(_TARGET_PATTERN.sub(resolve_target, statement))
