"""Skill co-use graph: co-occurrence counts, connected components, PageRank.

Co-occurrence is the matrix product X^T X of the posting-by-skill incidence
matrix X. Each task multiplies the incidence rows of its postings with numpy
and emits at most one partial count per skill pair, so no per-posting pair
rows are ever materialized and a hot skill costs nothing extra; the partial
counts are then summed by a shuffle of at most K^2/2 rows per task (K is the
number of distinct skills). Beyond ``MAX_DENSE_SKILLS`` the dense per-task
matrix would be too large, and pairs are enumerated per posting instead
(exact, bounded by the posting's own skill count).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import cut_lineage

# Up to this many distinct skills, each task keeps a dense K x K count matrix
# (2048^2 int64 = 32 MiB); beyond it pairs are enumerated per posting.
MAX_DENSE_SKILLS = 2048
_PAIR_SCHEMA = "skill_a long, skill_b long, postings long"


def posting_skill_sets(bridge: DataFrame) -> DataFrame:
    """(job_id, skills): each posting's distinct skill ids, at least two."""
    sets = bridge.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_id")).alias("skills"))
    return sets.where(F.size("skills") >= 2)


def _dense_partial_counts(skill_ids: np.ndarray, batch_rows: int = 2048):
    """mapInPandas body: per-task X^T X over the task's posting skill sets."""
    k = len(skill_ids)

    def run(batches):
        acc = np.zeros((k, k), dtype=np.int64)
        for pdf in batches:
            lists = pdf["skills"]
            for start in range(0, len(lists), batch_rows):
                chunk = lists.iloc[start : start + batch_rows]
                lengths = chunk.map(len).to_numpy()
                flat = np.concatenate(chunk.to_numpy()) if len(chunk) else np.empty(0, dtype=np.int64)
                cols = np.searchsorted(skill_ids, flat)
                rows = np.repeat(np.arange(len(chunk)), lengths)
                x = np.zeros((len(chunk), k), dtype=np.float32)
                x[rows, cols] = 1.0
                acc += np.rint(x.T @ x).astype(np.int64)
        a, b = np.nonzero(np.triu(acc, 1))
        if len(a):
            yield pd.DataFrame({"skill_a": skill_ids[a], "skill_b": skill_ids[b], "postings": acc[a, b]})

    return run


def cooccurrence_pairs(bridge: DataFrame, min_postings: int = 1) -> DataFrame:
    """(skill_a < skill_b, postings): postings listing both skills.

    Every unordered pair of a posting's distinct skills counts once.
    """
    sets = posting_skill_sets(bridge)
    ids = bridge.select("skill_id").distinct()
    k = ids.limit(MAX_DENSE_SKILLS + 1).count()
    if k <= MAX_DENSE_SKILLS:
        # K is bounded by the check above, so the sorted id list is small.
        skill_ids = np.array(sorted(r[0] for r in ids.collect()), dtype=np.int64)
        partial = sets.mapInPandas(_dense_partial_counts(skill_ids), _PAIR_SCHEMA)
    else:
        pairs = F.flatten(
            F.transform("skills", lambda a: F.transform(F.filter("skills", lambda b: b > a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b"))))
        )
        partial = sets.select(F.explode(pairs).alias("p")).select("p.skill_a", "p.skill_b", F.lit(1).cast("long").alias("postings"))
    counts = partial.groupBy("skill_a", "skill_b").agg(F.sum("postings").cast("bigint").alias("postings"))
    return counts.where(F.col("postings") >= min_postings)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Min-label propagation over an undirected edge list (``src``, ``dst``):
    each round every node takes the smallest label among itself and its
    neighbours, until no label changes. Each round is a join and a grouping
    on the edge list; its result is checkpointed, so plans stay one round
    deep and a lost executor recomputes at most one round.
    """
    both = cut_lineage(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    )
    labels = cut_lineage(nodes.select(F.col("node"), F.col("node").alias("label")))
    while True:
        incoming = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label")
        )
        updated = cut_lineage(labels.unionByName(incoming).groupBy("node").agg(F.min("label").alias("label")))
        changed = (
            updated.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 10_000) -> DataFrame:
    """Weighted PageRank over an undirected weighted edge list (``src``, ``dst``, ``weight``).

    Each node passes ``damping`` of its rank to its neighbours in proportion
    to edge weight; nodes without edges spread it over all nodes; every node
    also receives ``(1 - damping) / N``. Iterates until no rank moves by more
    than ``tol``. Every iteration is one join of the transition list with
    the ranks and a grouping by destination, checkpointed; the rank mass of
    edgeless nodes and the largest change come back as two numbers.
    """
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out_w = both.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = cut_lineage(
        both.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    node_ids = cut_lineage(
        nodes.select("node")
        .join(out_w.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.col("_out").isNull().alias("_sink"))
    )
    n = node_ids.count()
    ranks = cut_lineage(node_ids.select("node", "_sink", F.lit(1.0 / n).alias("rank")))
    sink_mass = ranks.agg(F.coalesce(F.sum(F.when(F.col("_sink"), F.col("rank"))), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        flow = trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("_in")
        )
        base = (1 - damping) / n + damping * sink_mass / n
        new = cut_lineage(
            node_ids.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", "_sink", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
            )
        )
        stats = (
            new.join(ranks.select("node", F.col("rank").alias("_old")), "node")
            .agg(
                F.max(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                F.coalesce(F.sum(F.when(F.col("_sink"), F.col("rank"))), F.lit(0.0)).alias("sink"),
            )
            .first()
        )
        ranks, sink_mass = new, stats["sink"]
        if stats["delta"] is not None and stats["delta"] <= tol:
            break
    return ranks.select("node", "rank")
