"""Readers for the raw input tables, one Parquet file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """The raw inputs of the warehouse, read lazily from one folder."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @property
    def company(self) -> DataFrame:
        return self._read("company_dim")

    @property
    def skills(self) -> DataFrame:
        return self._read("skills_dim")

    @property
    def postings(self) -> DataFrame:
        return self._read("job_postings_fact")

    @property
    def bridge(self) -> DataFrame:
        return self._read("skills_job_dim")

    @property
    def changes(self) -> DataFrame:
        return self._read("posting_changes")
