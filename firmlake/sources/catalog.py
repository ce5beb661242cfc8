"""Register and query the gold layer as an external SQL table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.datasets import GOLD_COLUMNS, SNAPSHOT, to_ddl
from firmlake.sources import folders
from firmlake.sources.snapshots import list_finished_snapshots, list_snapshots

PROFILE_TABLE = "cnpjs"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def profile_table_name(database: str) -> str:
    return f"{_quote_identifier(database)}.{PROFILE_TABLE}"


def register_profile_table(spark: SparkSession, database: str, gold_root: str) -> str:
    """Create ``<database>.cnpjs`` if it does not exist and sync its partitions with the finished snapshots.

    The table is located at the gold root with one partition per snapshot, so later calls add new
    months to the same table. Returns the table name.
    """
    table = profile_table_name(database)
    location = folders.qualify_path(spark, gold_root)
    folders.create(spark, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    if spark.catalog.tableExists(table):
        _require_location(spark, table, location)
    else:
        definition = f"({to_ddl(GOLD_COLUMNS)}) USING parquet PARTITIONED BY ({SNAPSHOT}) LOCATION :location"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {definition}", {"location": location}
        )
    finished = list_finished_snapshots(spark, location)
    unfinished = set(list_snapshots(spark, location)).difference(finished)
    if finished:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_partition_spec, finished))}"
        )
    if unfinished:
        # The table is external, so dropping partitions does not delete their files.
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(_partition_spec, unfinished))}"
        )
    spark.catalog.refreshTable(table)
    return table


def _partition_spec(snapshot: date) -> str:
    return f"PARTITION ({SNAPSHOT} = '{snapshot.isoformat()}')"


def _require_location(spark: SparkSession, table: str, location: str) -> None:
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    if metadata["Type"] != "EXTERNAL":
        raise ValueError(f"{table} already exists and is no external table")
    if folders.qualify_path(spark, metadata["Location"]) != location:
        raise ValueError(
            f"{table} already lies on {metadata['Location']}, so it would never show {location}"
        )


def run_sql(
    spark: SparkSession,
    sql: str,
    database: str,
    params: dict | None = None,
    **dfs: DataFrame,
) -> DataFrame:
    """Run SQL against ``database``, then restore the session's previous database.

    In the query, ``:name`` binds a value from ``params`` and ``{name}`` references a DataFrame from ``dfs``.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_quote_identifier(database))
    try:
        return spark.sql(sql, params, **dfs)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
