"""The warehouse build as six ordered, logged steps.

Steps: create_tables_dw (checks the raw inputs carry every needed column),
load_schema_dw, flat_mart, skills_mart, opportunity_mart and
update_opportunity_mart. Each step commits its tables through the table
store, so a failed or interrupted step leaves the previous tables current,
and a rerun from any step reproduces an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit import schemas as S
from martkit.operators.quality import ValidationError
from martkit.operators.relational import bounded_broadcast, labelled_counts
from martkit.plans import skills as sk
from martkit.plans.audit import RunResult, Step, run_steps
from martkit.plans.flat import build_flat_mart
from martkit.plans.opportunity import opportunity_snapshot, opportunity_staging, write_snapshot
from martkit.plans.refresh import refresh_opportunity_mart
from martkit.plans.warehouse import StarSchema, load_star_schema, to_star_schema, validate_star_schema
from martkit.session import cut_lineage
from martkit.sources.store import TableStore
from martkit.sources.views import publish_appended, publish_tables

MAX_BROADCAST_COMPANIES = 1_000_000

# Source columns each raw table must carry, by name.
REQUIRED_COLUMNS = {
    "company": tuple(S.COMPANY_RENAMES),
    "skills": tuple(S.SKILL_RENAMES),
    "postings": tuple(S.FACT_RENAMES),
    "bridge": tuple(S.BRIDGE_RENAMES),
}


def check_inputs(company: DataFrame, skills: DataFrame, postings: DataFrame, bridge: DataFrame) -> dict[str, int]:
    """Fail when a raw table lacks a column the load selects by name."""
    frames = {"company": company, "skills": skills, "postings": postings, "bridge": bridge}
    missing = {k: [c for c in cols if c not in frames[k].columns] for k, cols in REQUIRED_COLUMNS.items()}
    missing = {k: v for k, v in missing.items() if v}
    if missing:
        raise ValidationError(f"raw inputs lack columns: {missing}")
    return {}


def build_steps(
    store: TableStore,
    company: DataFrame,
    skills: DataFrame,
    postings: DataFrame,
    bridge: DataFrame,
    as_of: dt.date,
) -> list[Step]:
    """The six build steps over raw DataFrames, writing to ``store``."""

    def load() -> dict[str, int]:
        return load_star_schema(store, to_star_schema(company, skills, postings, bridge))

    def flat() -> dict[str, int]:
        w = StarSchema.from_store(store)
        return store.replace({S.FLAT_MART: build_flat_mart(w.fact, w.company, w.bridge, w.skills)})

    def skills_mart() -> dict[str, int]:
        w = StarSchema.from_store(store)
        rows, _ = sk.write_skills_mart(store, sk.build_skills_mart(w.fact, w.bridge, w.skills))
        return {r["table_name"]: r["row_count"] for r in rows}

    def opportunity() -> dict[str, int]:
        snap = opportunity_snapshot(opportunity_staging(store.read(S.FACT_POSTINGS)), as_of)
        return {S.SNAPSHOT: write_snapshot(store, snap)}

    def update() -> dict[str, int]:
        return refresh_opportunity_mart(store, store.read(S.FACT_POSTINGS), as_of)

    return [
        Step("create_tables_dw", (), lambda: check_inputs(company, skills, postings, bridge)),
        Step("load_schema_dw", (S.FACT_POSTINGS,), load),
        Step("flat_mart", (S.FLAT_MART,), flat),
        Step("skills_mart", (S.MART_DIM_SKILLS, S.MART_DIM_MONTH, S.MART_DEMAND), skills_mart),
        Step("opportunity_mart", (S.SNAPSHOT,), opportunity),
        Step("update_opportunity_mart", (S.STAGING, S.SNAPSHOT), update),
    ]


def set_aside(company: DataFrame, skills: DataFrame, postings: DataFrame, bridge: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings and bridge with ``reason``: why a row would break a key, else null.

    Postings need a date, a known company if they name one, and a title if
    they have skills. Bridge rows need such a posting and a known skill.
    """
    known = bounded_broadcast(company.select(F.col("company_id").alias("_company")).distinct(), MAX_BROADCAST_COMPANIES)
    untitled = postings.where(F.col("job_title_short").isNull()).select("job_id")
    skilled = bridge.join(untitled, "job_id", "left_semi").select(F.col("job_id").alias("_skilled")).distinct()
    reason = (
        F.when(F.col("job_posted_date").isNull(), "no posting date")
        .when(F.col("company_id").isNotNull() & F.col("_company").isNull(), "unknown company")
        .when(F.col("_skilled").isNotNull(), "skills without a title")
    )
    joined = postings.join(known, F.col("company_id") == F.col("_company"), "left").join(skilled, F.col("job_id") == F.col("_skilled"), "left")
    judged = cut_lineage(joined.select(*postings.columns, reason.alias("reason")))

    jobs = judged.where("reason IS NULL").select(F.col("job_id").alias("_job")).distinct()
    skill_ids = skills.select(F.col("skill_id").alias("_skill")).distinct()
    rows = bridge.join(jobs, F.col("job_id") == F.col("_job"), "left").join(skill_ids, F.col("skill_id") == F.col("_skill"), "left")
    lacks = F.when(F.col("_job").isNull(), "no such posting, or set aside").when(F.col("_skill").isNull(), "unknown skill")
    return judged, cut_lineage(rows.select(*bridge.columns, lacks.alias("reason")))


def publish_build(store: TableStore, company: DataFrame, skills: DataFrame, postings: DataFrame, bridge: DataFrame, as_of: dt.date) -> DataFrame:
    """Build everything from imperfect data and publish it in SQL.

    Rows that would break a reference are set aside in tables of their own. The
    other rows' keys are checked before anything is replaced, so data that
    cannot be loaded leaves the earlier warehouse as it was. Then the warehouse
    tables are created anew and each mart's namespace is replaced.
    Returns (table_name, row_count, set_aside_count) of the published tables.
    """
    judged, judged_bridge = set_aside(company, skills, postings, bridge)
    keep = lambda df: df.where("reason IS NULL").drop("reason")

    def create() -> dict[str, int]:
        check_inputs(company, skills, postings, bridge)
        validate_star_schema(to_star_schema(company, skills, keep(judged), keep(judged_bridge)))
        ddl = lambda types: ", ".join(f"{name} {kind}" for name, kind in types.items())
        types = {S.DIM_COMPANY: S.COMPANY_TYPES, S.DIM_SKILLS: S.SKILL_TYPES, S.FACT_POSTINGS: S.FACT_TYPES, S.BRIDGE: S.BRIDGE_TYPES}
        store.reset({name: ddl(t) for name, t in types.items()})
        for mart in (S.FLAT_MART, S.MART_DEMAND, S.SNAPSHOT):
            store.drop_namespace(mart.split(".")[0])
        return store.replace({S.POSTINGS_SET_ASIDE: judged.where("reason IS NOT NULL"), S.BRIDGE_SET_ASIDE: judged_bridge.where("reason IS NOT NULL")})

    builds = build_steps(store, company, skills, keep(judged), keep(judged_bridge), as_of)
    steps = [Step("create_tables_dw", (S.POSTINGS_SET_ASIDE, S.BRIDGE_SET_ASIDE), create)] + builds[1:5]
    result = run_steps(store, steps)
    publish_appended(store, S.RUN_LOG)
    if not result.ok:
        raise RuntimeError(f"build failed: {result.rows[-1][-1]}")
    marts = [S.FLAT_MART, S.MART_DIM_SKILLS, S.MART_DIM_MONTH, S.MART_DEMAND, S.SNAPSHOT]
    names = [S.DIM_COMPANY, S.DIM_SKILLS, S.FACT_POSTINGS, S.BRIDGE] + marts
    publish_tables(store, names + [S.POSTINGS_SET_ASIDE, S.BRIDGE_SET_ASIDE])
    aside = {S.FACT_POSTINGS: store.row_count(S.POSTINGS_SET_ASIDE), S.BRIDGE: store.row_count(S.BRIDGE_SET_ASIDE)}
    counts = labelled_counts({name: store.spark.table(name) for name in names})
    kept_out = F.coalesce(*[F.when(F.col("table_name") == name, F.lit(n)) for name, n in aside.items()], F.lit(0))
    return counts.select("table_name", "row_count", kept_out.cast("bigint").alias("set_aside_count"))


def run_build(store: TableStore, steps: Sequence[Step], from_step: str | None = None, run_id: str | None = None) -> RunResult:
    """Run the steps in order, optionally starting at ``from_step``.

    Resuming reads the tables committed by the earlier steps; anything an
    interrupted run staged but never committed is ignored.
    """
    names = [s.name for s in steps]
    if from_step is not None and from_step not in names:
        raise ValueError(f"unknown step {from_step!r}; known steps: {', '.join(names)}")
    start = names.index(from_step) if from_step else 0
    return run_steps(store, steps[start:], run_id)
