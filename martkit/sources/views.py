"""Stored tables under their own names in SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martkit.sources.store import TableNotFound, TableStore


def _create_view(spark: SparkSession, name: str, paths: list[str]) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {rows}")


def publish_tables(store: TableStore, names: list[str]) -> None:
    """Point the SQL view of each table at its current version.

    Call it again after a table was replaced. The views last as long as the
    session's catalog: for good with a metastore, else for the session.
    """
    for name in names:
        versions = store.current_versions(name)
        if not versions:
            raise TableNotFound(name)
        _create_view(store.spark, name, [store.version_path(name, v) for v in versions])


def publish_appended(store: TableStore, name: str) -> None:
    """The same for an append-only table; the view also shows later appends."""
    _create_view(store.spark, name, [f"{store.table_path(name)}/*"])
