"""Star schema: the load from raw tables or CSV folders, its checks and counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators.quality import (
    ValidationError,
    foreign_key_violations,
    key_text,
    primary_key_violations,
)
from martkit.operators.relational import labelled_counts, rename_select, union_all
from martkit.sources.colocated import stage_bucketed, read_colocated
from martkit.sources.store import Staged, TableStore


@dataclass
class StarSchema:
    """The four warehouse tables."""

    company: DataFrame
    skills: DataFrame
    fact: DataFrame
    bridge: DataFrame

    def as_tables(self) -> dict[str, DataFrame]:
        return {
            S.DIM_COMPANY: self.company,
            S.DIM_SKILLS: self.skills,
            S.FACT_POSTINGS: self.fact,
            S.BRIDGE: self.bridge,
        }

    @classmethod
    def from_store(cls, store: TableStore) -> "StarSchema":
        return cls(
            store.read(S.DIM_COMPANY),
            store.read(S.DIM_SKILLS),
            read_colocated(store, S.FACT_POSTINGS),
            read_colocated(store, S.BRIDGE),
        )


def to_star_schema(company: DataFrame, skills: DataFrame, postings: DataFrame, bridge: DataFrame) -> StarSchema:
    """Pick the warehouse columns by name, rename and type them; no cleaning."""
    return StarSchema(
        rename_select(company, S.COMPANY_RENAMES, S.COMPANY_TYPES),
        rename_select(skills, S.SKILL_RENAMES, S.SKILL_TYPES),
        rename_select(postings, S.FACT_RENAMES, S.FACT_TYPES),
        rename_select(bridge, S.BRIDGE_RENAMES, S.BRIDGE_TYPES),
    )


def star_schema_from_csv(
    spark,
    company_dir: str,
    skills_dir: str,
    postings_dir: str,
    bridge_dir: str,
    multiline: bool = True,
) -> StarSchema:
    """The four warehouse tables read from CSV folders by header name.

    Values are cast to the warehouse types; a value that does not cast
    fails the load when the tables are written.
    """
    from martkit.sources.csv import read_csv_folder, select_typed

    def load(path, renames, types):
        return select_typed(read_csv_folder(spark, path, multiline), renames, types)

    return StarSchema(
        load(company_dir, S.COMPANY_RENAMES, S.COMPANY_TYPES),
        load(skills_dir, S.SKILL_RENAMES, S.SKILL_TYPES),
        load(postings_dir, S.FACT_RENAMES, S.FACT_TYPES),
        load(bridge_dir, S.BRIDGE_RENAMES, S.BRIDGE_TYPES),
    )


def primary_key_report(tables: Mapping[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Every primary-key violation: (table_name, key_text, row_count)."""
    parts = [
        primary_key_violations(df, keys).select(
            F.lit(name).alias("table_name"), key_text(keys).alias("key_text"), "row_count"
        )
        for name, (df, keys) in tables.items()
    ]
    return union_all(parts)


def foreign_key_report(refs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Every orphan child value: (reference, key_value, row_count)."""
    parts = [
        foreign_key_violations(child, ckey, parent, pkey).select(
            F.lit(label).alias("reference"), F.col(ckey).cast("bigint").alias("key_value"), "row_count"
        )
        for label, child, ckey, parent, pkey in refs
    ]
    return union_all(parts)


def star_primary_keys(star: StarSchema) -> DataFrame:
    return primary_key_report(
        {
            S.DIM_COMPANY: (star.company, ("company_id",)),
            S.DIM_SKILLS: (star.skills, ("skill_id",)),
            S.FACT_POSTINGS: (star.fact, ("job_id",)),
            S.BRIDGE: (star.bridge, ("job_id", "skill_id")),
        }
    )


def star_foreign_keys(star: StarSchema) -> DataFrame:
    return foreign_key_report(
        [
            (f"{S.FACT_POSTINGS}.company_id", star.fact, "company_id", star.company, "company_id"),
            (f"{S.BRIDGE}.job_id", star.bridge, "job_id", star.fact, "job_id"),
            (f"{S.BRIDGE}.skill_id", star.bridge, "skill_id", star.skills, "skill_id"),
        ]
    )


def validate_star_schema(star: StarSchema) -> None:
    """Raise :class:`ValidationError` on any primary or foreign key violation.

    All seven checks run as one Spark job (a union of the two reports), and
    the job stops as soon as a few violations are found.
    """
    pk = star_primary_keys(star).select(
        F.lit("primary key").alias("check"), F.col("table_name").alias("what"), F.col("key_text").alias("key"), "row_count"
    )
    fk = star_foreign_keys(star).select(
        F.lit("foreign key").alias("check"), F.col("reference").alias("what"),
        F.col("key_value").cast("string").alias("key"), "row_count",
    )
    found = pk.unionByName(fk).limit(5).collect()
    if found:
        raise ValidationError(f"key violations: {[r.asDict() for r in found]}")


def load_star_schema(store: TableStore, star: StarSchema) -> dict[str, int]:
    """Stage the four warehouse tables, check keys, and commit them together.

    The checks read the staged Parquet (key columns only), so a CSV source
    is parsed once. On a violation nothing becomes visible and the earlier
    tables stay current. Postings and their skills are bucketed by job_id, so
    the marts join them without a shuffle.
    """
    dimensions = store.stage({S.DIM_COMPANY: star.company, S.DIM_SKILLS: star.skills})
    by_job = stage_bucketed(store, {S.FACT_POSTINGS: star.fact, S.BRIDGE: star.bridge}, "job_id")
    staged = Staged(store, dimensions.versions | by_job.versions)
    validate_star_schema(StarSchema(*(staged.read(name) for name in star.as_tables())))
    return staged.commit()


# Labels of the warehouse row-count report.
ROW_COUNT_LABELS = {
    "Dim Company": "company",
    "Dim Skills": "skills",
    "Fact Job Postings": "fact",
    "Bridge Job Skills": "bridge",
}


def warehouse_row_counts(star: StarSchema) -> DataFrame:
    """(table_name, row_count) for the four warehouse tables under fixed labels."""
    return labelled_counts({label: getattr(star, attr) for label, attr in ROW_COUNT_LABELS.items()})
