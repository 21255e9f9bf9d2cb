"""Register stored tables in the catalog so they can be queried with SQL.

A table updated in place is registered as an external table. A table whose contents must be swapped
atomically is a view over *backing tables*: external tables that are immutable once registered.
"""

import hashlib
import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from wickline.sources.scans import (
    HIVE_DEFAULT_PARTITION,
    PartitionValues,
    PartitionedDataset,
    parse_partition_values,
)
from wickline.support import files

_PARTITIONS_AT_ONCE = 1000


def escape_sql_string(text: str) -> str:
    """Escape ``text`` for use in a single-quoted SQL string literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def quote_name(name: str) -> str:
    """Backtick-quote each part of a possibly qualified identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    path = escape_sql_string(files.qualify_path(spark, location))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION '{path}'")


def register_external_table(
    spark: SparkSession, name: str, table: PartitionedDataset
) -> None:
    """Create an external table over existing files, unless a matching definition already exists.

    An external table with the same name but a different location or layout is recreated. No data
    is copied, and dropping the table keeps the files. Call ``discover_partitions`` to make its
    partitions visible.
    """
    if spark.catalog.tableExists(quote_name(name)):
        if _matches_catalog_definition(spark, name, table):
            return
        _drop_external_table(spark, name)
    _create_external_table(spark, name, table)


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Scan the whole table location to add externally written partitions and drop missing ones."""
    spark.sql(f"MSCK REPAIR TABLE {quote_name(name)} SYNC PARTITIONS")


def add_partitions(
    spark: SparkSession, name: str, table: PartitionedDataset, roots: Mapping[str, str]
) -> None:
    """Register each partition directory under its root in ``roots``, without listing files."""
    qualified_roots = {
        root: files.qualify_path(spark, root) for root in set(roots.values())
    }

    def build_partition_clause(partition_dir: str) -> str:
        spec = ", ".join(
            f"{quote_name(column)} = '{escape_sql_string(value or HIVE_DEFAULT_PARTITION)}'"
            for column, value in zip(
                table.level_names, parse_partition_values(partition_dir)
            )
        )
        location = files.join(qualified_roots[roots[partition_dir]], partition_dir)
        return f"PARTITION ({spec}) LOCATION '{escape_sql_string(location)}'"

    clauses = list(map(build_partition_clause, roots))
    for offset in range(0, len(clauses), _PARTITIONS_AT_ONCE):
        batch_sql = " ".join(clauses[offset : offset + _PARTITIONS_AT_ONCE])
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS {batch_sql}")


def register(spark: SparkSession, name: str, table: PartitionedDataset) -> None:
    """Register a stored table in the catalog and sync the entry with its current files."""
    register_external_table(spark, name, table)
    if table.levels:
        discover_partitions(spark, name)
    else:
        spark.catalog.refreshTable(quote_name(name))


def show_landed(
    spark: SparkSession,
    name: str,
    table: PartitionedDataset,
    homes: Iterable[PartitionValues],
) -> None:
    """If the table is registered, add only the partitions (``homes``) of a newly written batch."""
    if not spark.catalog.tableExists(quote_name(name)):
        return
    if not _matches_catalog_definition(spark, name, table):
        register(spark, name, table)
        return
    add_partitions(
        spark, name, table, dict.fromkeys(table.folders_with(spark, homes), table.path)
    )
    spark.catalog.refreshTable(quote_name(name))


def read_catalog_table(
    spark: SparkSession, name: str, table: PartitionedDataset
) -> DataFrame:
    """Read a table by its catalog name."""
    return table.restore(spark.table(quote_name(name)))


def create_temp_view(spark: SparkSession, name: str, table: PartitionedDataset) -> None:
    """Create or replace a temporary view over a stored table."""
    table.read(spark).createOrReplaceTempView(name)


def backing_table_name(view: str, *content: object) -> str:
    """Derive a deterministic backing table name from the view name and a hash of ``content``."""
    return f"{view}__{hashlib.sha256(json.dumps(content).encode()).hexdigest()[:16]}"


def register_backing_table(
    spark: SparkSession,
    name: str,
    table: PartitionedDataset,
    roots: Mapping[str, str] | None = None,
) -> None:
    """Register a backing table over all of ``table`` or the partitions in ``roots``, if absent.

    It is built under a draft name and renamed last, so an existing backing table is always complete.
    """
    if spark.catalog.tableExists(quote_name(name)):
        return
    draft_name = f"{name}_draft"
    register_external_table(spark, draft_name, table)
    if table.levels:
        roots = roots or dict.fromkeys(table.folders(spark), table.path)
        add_partitions(spark, draft_name, table, roots)
    spark.sql(f"ALTER TABLE {quote_name(draft_name)} RENAME TO {quote_name(name)}")


def build_backing_table_query(
    name: str,
    table: PartitionedDataset,
    columns: Sequence[StructField],
    leave_out: Sequence[str] = (),
) -> str:
    """Build a query over a backing table, excluding the partition directories in ``leave_out``.

    The query includes the ID-to-bucket rule as a predicate. It is true for every row, and lets the
    optimizer turn a user's ``WHERE inst_id = ...`` into a partition filter.
    """
    conditions = [
        "true",
        *(level.bucket_rule() for level in table.levels if level.n_buckets),
    ]
    if leave_out:
        partition_columns = ", ".join(map(quote_name, table.level_names))
        excluded_keys = (
            escape_sql_string("/".join(filter(None, parse_partition_values(path))))
            for path in leave_out
        )
        excluded_sql = ", ".join(f"'{key}'" for key in excluded_keys)
        conditions.append(
            f"concat_ws('/', {partition_columns}) NOT IN ({excluded_sql})"
        )
    select_list = ", ".join(quote_name(column.name) for column in columns)
    return (
        f"SELECT {select_list} FROM {quote_name(name)} WHERE {' AND '.join(conditions)}"
    )


def build_empty_query(columns: Sequence[StructField]) -> str:
    """Build a query that returns the given columns and no rows."""
    nulls = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {quote_name(c.name)}"
        for c in columns
    )
    return f"SELECT {', '.join(nulls)} WHERE false"


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view or redefine it atomically. ``CREATE OR REPLACE`` would drop it first."""
    if spark.catalog.tableExists(quote_name(name)):
        if spark.catalog.getTable(quote_name(name)).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {quote_name(name)} AS {query}")
            return
        _drop_external_table(spark, name)
    spark.sql(f"CREATE VIEW {quote_name(name)} AS {query}")


def drop_backing_tables(spark: SparkSession, view: str, keep: Collection[str]) -> None:
    """Drop a view's backing tables except those in ``keep``. Their data files are not deleted."""
    database, dot, view_name = view.rpartition(".")
    database_clause = f"IN {quote_name(database)}" if database else ""
    for table in spark.sql(
        f"SHOW TABLES {database_clause} LIKE '{escape_sql_string(view_name)}__*'"
    ).collect():
        suffix = table.tableName[len(view_name) :]
        if (
            re.fullmatch("__[0-9a-f]{16}(_draft)?", suffix)
            and view + suffix not in keep
        ):
            _drop_external_table(spark, database + dot + table.tableName)


def _create_external_table(
    spark: SparkSession, name: str, table: PartitionedDataset
) -> None:
    columns = ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}"
        for field in table.stored_schema
    )
    partition_columns = ", ".join(map(quote_name, table.level_names))
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({columns}) USING PARQUET "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION '{escape_sql_string(files.qualify_path(spark, table.path))}'"
    )


def _drop_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(quote_name(name)).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; dropping it would lose its data"
        )
    spark.sql(f"DROP TABLE {quote_name(name)}")


def _matches_catalog_definition(
    spark: SparkSession, name: str, table: PartitionedDataset
) -> bool:
    metadata_json = spark.sql(f"DESCRIBE EXTENDED {quote_name(name)} AS JSON").first()[
        0
    ]
    metadata = json.loads(metadata_json)
    return (
        files.qualify_path(spark, metadata.get("location", "/"))
        == files.qualify_path(spark, table.path)
        and metadata.get("partition_columns", []) == table.level_names
        and {column["name"] for column in metadata["columns"]}
        == set(table.stored_schema.names)
    )
