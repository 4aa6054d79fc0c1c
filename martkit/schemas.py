"""Column lists, keys and renames of the warehouse tables."""

from __future__ import annotations

# The 15 posting attributes carried by the raw postings table and by every
# insert or update image in the change feed (everything but job_id).
POSTING_ATTRIBUTES = (
    "company_id",
    "job_title_short",
    "job_title",
    "job_location",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    "search_location",
    "job_posted_date",
    "job_no_degree_mention",
    "job_health_insurance",
    "job_country",
    "salary_rate",
    "salary_year_avg",
    "salary_hour_avg",
)

# Raw postings columns, as delivered.
RAW_POSTING_COLUMNS = ("job_id",) + POSTING_ATTRIBUTES

# Warehouse fact columns: the raw columns with job_title renamed.
FACT_COLUMNS = tuple("job_title_long" if c == "job_title" else c for c in RAW_POSTING_COLUMNS)

# Renames applied by the load, raw name -> warehouse name.
COMPANY_RENAMES = {"company_id": "company_id", "name": "company_name"}
SKILL_RENAMES = {"skill_id": "skill_id", "skills": "skill_name", "type": "skill_type"}
FACT_RENAMES = {c: ("job_title_long" if c == "job_title" else c) for c in RAW_POSTING_COLUMNS}
BRIDGE_RENAMES = {"job_id": "job_id", "skill_id": "skill_id"}

# Warehouse column types (Spark DDL names), used by the CSV load.
FACT_TYPES = {
    "job_id": "bigint",
    "company_id": "bigint",
    "job_title_short": "string",
    "job_title_long": "string",
    "job_location": "string",
    "job_via": "string",
    "job_schedule_type": "string",
    "job_work_from_home": "boolean",
    "search_location": "string",
    "job_posted_date": "timestamp_ntz",
    "job_no_degree_mention": "boolean",
    "job_health_insurance": "boolean",
    "job_country": "string",
    "salary_rate": "string",
    "salary_year_avg": "double",
    "salary_hour_avg": "double",
}
COMPANY_TYPES = {"company_id": "bigint", "company_name": "string"}
SKILL_TYPES = {"skill_id": "bigint", "skill_name": "string", "skill_type": "string"}
BRIDGE_TYPES = {"job_id": "bigint", "skill_id": "bigint"}

# Opportunity snapshot: the staging columns plus the stamp date.
OPPORTUNITY_VALUE_COLUMNS = (
    "company_id",
    "job_title_short",
    "job_location",
    "job_schedule_type",
    "salary_year_avg",
    "salary_hour_avg",
    "is_remote",
    "no_degree_required",
    "has_health_insurance",
    "pays_above_title_median",
    "opportunity_score",
    "opportunity_tier",
)
STAGING_COLUMNS = ("job_id",) + OPPORTUNITY_VALUE_COLUMNS
SNAPSHOT_COLUMNS = STAGING_COLUMNS + ("snapshot_date",)

# Warehouse and mart table names.
DIM_COMPANY = "dim_company"
DIM_SKILLS = "dim_skills"
FACT_POSTINGS = "fact_job_postings"
BRIDGE = "bridge_job_skills"
FLAT_MART = "flat_mart.job_postings"
MART_DIM_SKILLS = "skills_mart.dim_skills"
MART_DIM_MONTH = "skills_mart.dim_date_month"
MART_DEMAND = "skills_mart.fact_skill_demand_monthly"
MART_SKETCHES = "skills_mart.posting_sketches"
SNAPSHOT = "opportunity_mart.snapshot_job_opportunity"
SNAPSHOT_HISTORY = "opportunity_mart.snapshot_history"
SALARY_COUNTS = "opportunity_mart.title_salary_counts"
STAGING = "staging_job_opportunities"
QUARANTINE = "posting_changes_quarantine"
DELIVERY_CHANGES = "posting_delivery_changes"
CONFORMED = "conformed"
REFRESH_REPORT = "opportunity_mart.refresh_report"
POSTINGS_SET_ASIDE = "postings_set_aside"
BRIDGE_SET_ASIDE = "posting_skills_set_aside"
RUN_LOG = "pipeline_run_log"

# Primary keys of the raw tables, in the order they are reported.
RAW_PRIMARY_KEYS = {
    "company_dim": ("company_id",),
    "skills_dim": ("skill_id",),
    "job_postings_fact": ("job_id",),
    "skills_job_dim": ("job_id", "skill_id"),
}

# Foreign keys of the raw tables: (child table, child column, parent table, parent column).
RAW_FOREIGN_KEYS = (
    ("job_postings_fact", "company_id", "company_dim", "company_id"),
    ("skills_job_dim", "job_id", "job_postings_fact", "job_id"),
    ("skills_job_dim", "skill_id", "skills_dim", "skill_id"),
)

# Change feed operations that can be applied, compared exactly.
VALID_CHANGE_OPS = ("insert", "update", "delete")
