"""Change-feed application and MERGE on random small inputs, against brute force.

Every feed here is generated for the test: random ops (including bad ones),
late timestamps, redelivered copies, null ids and skill lists.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from martkit import schemas as S
from martkit.operators.changefeed import apply_to_bridge, apply_to_postings, quarantine
from martkit.operators.merge import merge_changes, merge_classify, merged_snapshot, tier_changed

RAW = ", ".join(
    f"{c} {t}"
    for c, t in [("job_id", "bigint")] + [(c, {"job_title_long": "string"}.get(c, S.FACT_TYPES.get(c, "string")))
                                             for c in S.POSTING_ATTRIBUTES]
)
FEED = "change_id bigint, batch_id bigint, op string, job_id bigint, changed_at timestamp_ntz, " + RAW.split(", ", 1)[1] + ", skill_ids array<bigint>"
T0 = dt.datetime(2025, 5, 1)


def posting(job_id, rng):
    return (job_id, rng.choice([1, 2, None]), rng.choice(["DE", "DA"]), f"t{rng.randint(0, 3)}", "loc", "via",
            "Full-time", rng.choice([True, False, None]), "s", T0 - dt.timedelta(days=rng.randint(1, 99)),
            rng.choice([True, False]), rng.choice([True, None]), "c", "year", float(rng.randint(1, 9) * 1000), None)


def feed(rng, n_jobs, n_changes):
    rows, cid = [], 0
    for _ in range(n_changes):
        cid += 1
        op = rng.choice(["insert", "update", "delete", "delete", "truncate", None, "Update"])
        job = rng.choice(list(range(1, n_jobs + 4)) + [None])
        at = T0 + dt.timedelta(minutes=rng.randint(0, 50))  # many ties and out-of-order times
        image = posting(job or 0, rng)[1:] if op in ("insert", "update") else (None,) * 15
        skills = [rng.randint(0, 5) for _ in range(rng.randint(0, 4))] if rng.random() < 0.6 else None
        row = (cid, rng.randint(1, 4), op, job, at) + image + ((skills if op != "delete" else None),)
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)  # redelivered copy
    return rows


def brute_force(postings, bridge, changes):
    valid = {r[0]: r for r in changes if r[2] in ("insert", "update", "delete") and r[3] is not None}
    by_job = {}
    for r in valid.values():
        by_job.setdefault(r[3], []).append(r)
    out = {p[0]: p for p in postings}
    skills = {}
    for j, p in list(out.items()):
        skills[j] = {s for jj, s in bridge if jj == j}
    for job, rs in by_job.items():
        rs.sort(key=lambda r: (r[4], r[0]))
        last = rs[-1]
        if last[2] == "delete":
            out.pop(job, None)
        else:
            out[job] = (job,) + last[5:20]
        lists = [r for r in rs if r[2] != "delete" and r[20] is not None]
        deletes = [r for r in rs if r[2] == "delete"]
        if lists and (not deletes or (lists[-1][4], lists[-1][0]) > (deletes[-1][4], deletes[-1][0])):
            skills[job] = set(lists[-1][20])
        elif deletes:
            skills[job] = set()
        else:
            skills[job] = {s for jj, s in bridge if jj == job}
    pairs = {(j, s) for j in out for s in skills.get(j, set())}
    return set(out.values()), pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_apply_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    postings = [posting(j, rng) for j in range(1, 9)]
    bridge = sorted({(rng.randint(1, 9), rng.randint(0, 5)) for _ in range(20)})  # job 9 is not a posting
    changes = feed(rng, 8, 40)
    p = spark.createDataFrame(postings, RAW.replace("job_title_long", "job_title"))
    b = spark.createDataFrame(bridge, "job_id bigint, skill_id bigint")
    c = spark.createDataFrame(changes, FEED)
    want_postings, want_pairs = brute_force(postings, bridge, changes)
    assert set(map(tuple, apply_to_postings(p, c).collect())) == want_postings
    assert set(map(tuple, apply_to_bridge(p, b, c).collect())) == want_pairs
    bad = {r[0] for r in changes if r[2] not in ("insert", "update", "delete") or r[3] is None}
    assert sorted(r.change_id for r in quarantine(c).collect()) == sorted(bad)


@pytest.mark.parametrize("seed", [4, 5])
def test_merge_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    cols = ["job_id", "v", "opportunity_tier", "snapshot_date"]
    old, new = dt.date(2025, 5, 1), dt.date(2025, 7, 1)
    target = [(j, rng.randint(0, 3), rng.choice(["High", "Low"]), old) for j in rng.sample(range(20), 12)]
    source = [(j, rng.randint(0, 3), rng.choice(["High", "Low"])) for j in rng.sample(range(20), 12)]
    t = spark.createDataFrame(target, "job_id bigint, v int, opportunity_tier string, snapshot_date date")
    s = spark.createDataFrame(source, "job_id bigint, v int, opportunity_tier string")
    from pyspark.sql import functions as F

    classified = merge_classify(t, s, "job_id", ["v", "opportunity_tier"], "snapshot_date", F.lit(new), tier_changed())
    tgt, src = {r[0]: r for r in target}, {r[0]: r for r in source}
    want, acts = {}, {}
    for j in set(tgt) | set(src):
        if j in tgt and j in src:
            if tgt[j][2] != src[j][2]:
                want[j], acts[j] = src[j] + (new,), "UPDATE"
            else:
                want[j] = tgt[j]
        elif j in src:
            want[j], acts[j] = src[j] + (new,), "INSERT"
        else:
            acts[j] = "DELETE"
    assert {tuple(r[c] for c in cols) for r in merged_snapshot(classified).collect()} == set(want.values())
    assert {r.job_id: r.merge_action for r in merge_changes(classified).collect()} == acts
