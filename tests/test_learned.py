"""Graph, sketch, similarity and model queries against brute force or their quality laws."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from martkit.jobs import learned
from tests.conftest import data_dir


def _pdf(spark, folder, name):
    return spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").toPandas()


def _pair_counts(bridge: pd.DataFrame) -> Counter:
    c = Counter()
    for _, g in bridge.groupby("job_id"):
        for a, b in itertools.combinations(sorted(set(g.skill_id)), 2):
            c[(a, b)] += 1
    return c


def test_components_match_union_find(spark):
    bridge = _pdf(spark, "sf0.001", "skills_job_dim")
    parent = {s: s for s in bridge.skill_id.unique()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in _pair_counts(bridge).items():
        if n >= 20:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {s: find(s) for s in parent}
    got = {r.skill_id: r.component_id for r in learned.skill_graph_components(spark, data_dir("sf0.001")).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    bridge = _pdf(spark, "sf0.001", "skills_job_dim")
    nodes = sorted(bridge.skill_id.unique())
    ix = {s: i for i, s in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in _pair_counts(bridge).items():
        w[ix[a], ix[b]] = w[ix[b], ix[a]] = n
    out = w.sum(axis=1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(10_000):
        sink = r[out == 0].sum()
        flow = (w / np.where(out == 0, 1, out)[:, None]).T @ r
        new = 0.15 / len(nodes) + 0.85 * (flow + sink / len(nodes))
        done = np.abs(new - r).max() <= 1e-12
        r = new
        if done:
            break
    got = {row.skill_id: row.rank for row in learned.skill_pagerank(spark, data_dir("sf0.001")).collect()}
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[s] - r[ix[s]]) for s in nodes) < 1e-7


def test_approx_quantiles_rank_error(spark):
    fact = _pdf(spark, "sf0.01", "job_postings_fact")
    got = learned.approx_salary_quantiles(spark, data_dir("sf0.01")).toPandas()
    for _, row in got.iterrows():
        title = row.job_title_short
        sal = fact[(fact.job_title_short.isna() if title is None else fact.job_title_short == title)].salary_year_avg.dropna()
        assert row.salaried_postings == len(sal)
        for p, col in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = row[col]
            assert v in set(sal)
            assert (sal <= v).mean() >= p - 0.01 and (sal < v).mean() <= p + 0.01


def test_approx_distinct_companies(spark):
    fact = _pdf(spark, "sf0.01", "job_postings_fact")
    bridge = _pdf(spark, "sf0.01", "skills_job_dim")
    exact = bridge.merge(fact[["job_id", "company_id"]].dropna(), on="job_id").groupby("skill_id").company_id.nunique()
    got = learned.approx_distinct_companies_per_skill(spark, data_dir("sf0.01")).toPandas().set_index("skill_id").approx_companies
    assert set(got.index) == set(exact.index)
    err = (got - exact.loc[got.index]).abs() / exact.loc[got.index]
    assert (err <= 0.05).mean() >= 0.99 and (err <= 0.15).all()


def test_top_skills_by_country_law(spark):
    fact = _pdf(spark, "sf0.01", "job_postings_fact")
    bridge = _pdf(spark, "sf0.01", "skills_job_dim")
    rows = bridge.merge(fact[["job_id", "job_country"]], on="job_id")
    rows["job_country"] = rows.job_country.fillna("\0null")
    counts = rows.groupby(["job_country", "skill_id"]).size()
    share = counts / counts.groupby(level=0).transform("sum")
    got = learned.approx_top_skills_by_country(spark, data_dir("sf0.01")).toPandas()
    got["job_country"] = got.job_country.fillna("\0null")
    listed = set(zip(got.job_country, got.skill_id))
    assert {k for k, v in share.items() if v >= 0.05} <= listed
    assert not {k for k, v in share.items() if v < 0.04} & listed


def test_near_duplicate_titles_brute_force(spark):
    fact = _pdf(spark, "sf0.001", "job_postings_fact")
    split = re.compile(r"[^\w]+|_")
    sets = {}
    for t in fact.job_title.dropna().unique():
        ws = frozenset(w for w in split.split(t.lower()) if w)
        if ws:
            sets[t] = ws
    expected = {}
    titles = sorted(sets, key=lambda s: s.encode())
    for a, b in itertools.combinations(titles, 2):
        sa, sb = sets[a], sets[b]
        if sa != sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                expected[(a, b)] = j
    got = {(r.title_a, r.title_b): r.similarity for r in learned.near_duplicate_titles(spark, data_dir("sf0.001")).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_salary_prediction_is_no_worse_than_title_median(spark, folder):
    fact = _pdf(spark, folder, "job_postings_fact")
    lab = fact[fact.salary_year_avg.notna()]
    train, hold = lab[lab.job_id % 5 != 0], lab[lab.job_id % 5 == 0]
    base = hold.job_title_short.map(train.groupby("job_title_short").salary_year_avg.median()).fillna(train.salary_year_avg.median())
    got = learned.salary_prediction(spark, data_dir(folder)).toPandas().set_index("job_id").predicted_salary
    assert set(got.index) == set(hold.job_id)
    pred = hold.job_id.map(got)
    assert (pred - hold.salary_year_avg).abs().mean() <= (base - hold.salary_year_avg).abs().mean() + 1e-9


def test_title_classifier_accuracy(spark):
    fact = _pdf(spark, "sf0.01", "job_postings_fact")
    lab = fact[fact.job_title.notna() & fact.job_title_short.notna()]
    train, hold = lab[lab.job_id % 5 != 0], lab[lab.job_id % 5 == 0]
    got = learned.title_short_classifier(spark, data_dir("sf0.01")).toPandas().set_index("job_id").predicted_title
    assert set(got.index) == set(hold.job_id)
    acc = (hold.job_id.map(got) == hold.job_title_short).mean()
    majority = (hold.job_title_short == train.job_title_short.mode()[0]).mean()
    assert acc >= 0.85 and acc >= majority


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_skill_recommendation_beats_popularity(spark, folder):
    bridge = _pdf(spark, folder, "skills_job_dim").dropna().drop_duplicates()
    sizes = bridge.groupby("job_id").skill_id.agg(["size", "max"])
    hold = sizes[(sizes.index % 5 == 0) & (sizes["size"] >= 2)]
    hidden = set(zip(hold.index, hold["max"]))
    train = bridge[~bridge.apply(lambda r: (r.job_id, r.skill_id) in hidden, axis=1)]
    pop = train.skill_id.value_counts()
    pop = pop.sort_index().sort_values(ascending=False, kind="stable")
    remaining = defaultdict(set)
    for j, s in zip(train.job_id, train.skill_id):
        if j in hold.index:
            remaining[j].add(s)
    got = learned.skill_recommendation(spark, data_dir(folder)).toPandas()
    assert (got.groupby("job_id").skill_id.nunique() == 10).all()
    recs = got.groupby("job_id").skill_id.apply(set)
    assert set(recs.index) == set(hold.index)
    hit = np.mean([h in recs[j] for j, h in hidden])
    base = np.mean([h in [s for s in pop.index if s not in remaining[j]][:10] for j, h in hidden])
    assert hit >= base
