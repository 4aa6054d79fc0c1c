"""Tables bucketed by their join key, so that joining them on it needs no shuffle.

Spark knows a table's buckets from its catalog only. Their number is therefore
also kept with the key column in the Parquet files, and a later session can
name the same files again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martkit.operators.relational import partitions_for
from martkit.sources.store import Staged, TableStore, new_version

BUCKETS = "martkit.buckets"


def _catalog_name(name: str, version: str) -> str:
    return f"{name}_{version}".replace(".", "_").replace("-", "_").lower()


def stage_bucketed(store: TableStore, tables: Mapping[str, DataFrame], key: str, buckets: int | None = None) -> Staged:
    """Write tables as uncommitted versions in ``buckets`` sorted files by ``key``.

    Tables with the same number of buckets can be joined on ``key`` file by
    file. By default there are as many buckets as the largest table needs.
    """
    buckets = buckets or partitions_for(*tables.values())
    versions = {}
    for name, df in tables.items():
        version, seen = new_version(), Observation()
        dealt = df.withMetadata(key, {BUCKETS: buckets}).repartition(buckets, key).observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = dealt.write.format("parquet").bucketBy(buckets, key).sortBy(key)
        writer.option("path", store.version_path(name, version)).saveAsTable(_catalog_name(name, version))
        versions[name] = version, int(seen.get["rows"])
    return Staged(store, versions)


def read_colocated(store: TableStore, name: str) -> DataFrame:
    """The current table, with its buckets if it was written in buckets."""
    df, versions = store.read(name), store.current_versions(name)
    keys = [(field.name, field.metadata[BUCKETS]) for field in df.schema if BUCKETS in field.metadata]
    if len(versions) != 1 or len(keys) != 1:
        return df
    (key, buckets), table = keys[0], _catalog_name(name, versions[0])
    if not store.spark.catalog.tableExists(table):
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
        store.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
            f"INTO {buckets} BUCKETS LOCATION '{store.version_path(name, versions[0])}'"
        )
    return store.spark.table(table)
