"""One entry for each company, skill and posting that the source lists several times.

Every replaced id is mapped to the smallest id of its group, and the maps are
applied to all four tables. The ids that change are few beside the tables, so
their maps are broadcast where their size allows it. Where it does not, ids and
digests are shuffled instead of whole postings, which are moved only to be written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import bounded_broadcast
from martkit.plans.analytics import company_name_duplicates, content_digest, repeated_contents, skill_name_variants
from martkit.plans.warehouse import StarSchema
from martkit.session import cut_lineage


@dataclass
class Conformed:
    """The merged warehouse, every replaced id, and facts of each surviving posting."""

    tables: StarSchema
    replaced: DataFrame
    merged: DataFrame


def _replaced_names(groups: DataFrame, key: str, surviving: str) -> DataFrame:
    """(id, surviving_id) of the ids whose name another id keeps; blank names stay apart."""
    renamed = groups.where(f"normalized_name != '' AND {key} != {surviving}")
    return cut_lineage(renamed.select(F.col(key).alias("id"), F.col(surviving).alias("surviving_id")))


def _with_survivors(table: DataFrame, key: str, replaced: DataFrame) -> DataFrame:
    """``table`` with the ids in ``key`` replaced."""
    found = table.join(bounded_broadcast(replaced), F.col(key) == F.col("id"), "left")
    return found.withColumn(key, F.coalesce("surviving_id", key)).drop("id", "surviving_id")


def conform(warehouse: StarSchema) -> Conformed:
    """Merge look-alike companies and skills, then postings equal but for id and date.

    Names count as alike apart from case and white space (for skills, only
    around the name); null and blank names match nothing. The smallest id stays.
    Postings are compared after their company ids were replaced. ``merged`` has a
    row for each surviving posting: its company, the skills of all postings
    merged into it, their first and last date, and their number.
    """
    companies = _replaced_names(company_name_duplicates(warehouse.company), "company_id", "canonical_company_id")
    skills = _replaced_names(skill_name_variants(warehouse.skills), "skill_id", "canonical_skill_id")
    narrow = warehouse.fact.select("job_id", "company_id", "job_posted_date", content_digest().alias("content"))
    narrow = _with_survivors(narrow, "company_id", companies)
    repeats = repeated_contents(narrow).where("NOT is_first")
    postings = cut_lineage(repeats.select(F.col("job_id").alias("id"), F.col("group_first_job_id").alias("surviving_id")))

    bridge = cut_lineage(_with_survivors(_with_survivors(warehouse.bridge, "job_id", postings), "skill_id", skills).distinct())
    without = lambda table, key, replaced: table.join(replaced.select(F.col("id").alias(key)), key, "left_anti").select(*table.columns)
    fact = _with_survivors(without(warehouse.fact, "job_id", postings), "company_id", companies).select(*warehouse.fact.columns)
    tables = StarSchema(
        without(warehouse.company, "company_id", companies), without(warehouse.skills, "skill_id", skills), fact, bridge
    )

    dates = _with_survivors(narrow.drop("content"), "job_id", postings)
    facts = dates.groupBy("job_id").agg(
        F.first("company_id").alias("company_id"),
        F.min("job_posted_date").alias("first_posted"),
        F.max("job_posted_date").alias("last_posted"),
        F.count(F.lit(1)).alias("merged_postings"),
    )
    lists = bridge.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_id")).alias("skill_ids"))
    skill_ids = F.coalesce("skill_ids", F.array().cast("array<bigint>")).alias("skill_ids")
    merged = facts.join(lists, "job_id", "left").select("job_id", "company_id", skill_ids, "first_posted", "last_posted", "merged_postings")

    kinds = {"company": companies, "skill": skills, "posting": postings}
    named = [ids.select(F.lit(kind).alias("kind"), "id", "surviving_id") for kind, ids in kinds.items()]
    return Conformed(tables, named[0].unionByName(named[1]).unionByName(named[2]), merged)
