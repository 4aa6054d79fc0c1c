"""How far the sources of a language differ in their words.

For each language the terms found in enough of its documents are kept. A source
gives each kept term a smoothed probability p, in billionths and rounded down,
and two sources differ by floor((p - q)^2 / (p + q)), summed over the terms.

The sum needs no pass over the vocabulary for each pair. Most terms are rare
and have the same few counts, so the vocabulary is reordered until equal counts
lie side by side. Every source is then a short list of runs, and a pair costs
one difference for each stretch between the run ends of the two.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.texts import scratch_table

#: Runs of letters A to Z, lower-cased, and of all characters beyond ASCII.
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
BILLION = 10**9
TERMS_HELD = 1 << 20
PROFILES_AT_ONCE = 1 << 16


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of a task's documents, summed as far as memory allows."""
    totals: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in totals.items():
            terms = list(counts)
            n, docs = list(counts.values()), [documents[lang, source][t] for t in terms]
            columns = [[lang] * len(terms), [source] * len(terms), terms]
            arrays = [pa.array(c, pa.string()) for c in columns] + [pa.array(c, pa.int64()) for c in (n, docs)]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])
        totals.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            terms = TERM.findall(text.as_py().translate(_LOWER))
            totals[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, totals.values())) > TERMS_HELD:
            yield from summed()
    yield from summed()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term in billionths, rounded down, plus 1; exact for any count."""
    exact = lambda column: column.cast("decimal(19,0)")
    return F.call_function("div", exact(n + 2) * F.lit(BILLION).cast("decimal(10,0)"), exact(total + 2 * terms)) + 1


def _runs(counts: np.ndarray, total: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal counts begin, and the smoothed probability of each."""
    begins = np.flatnonzero(np.diff(counts, prepend=-1))
    different, back = np.unique(counts[begins], return_inverse=True)
    shares = np.array([1 + BILLION * (n + 2) // (total + 2 * terms) for n in different.tolist()], dtype=np.int64)
    return begins, shares[back]


def run_differences(profiles: list[list[tuple[int, int]]], repeats: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """Summed difference of each pair of sources, in the order of ``combinations``.

    A profile lists (source, count) of the sources that have a term; ``repeats``
    says how many terms share it. Profiles should be sorted, so that equal
    counts form runs. ``totals`` has each source's number of words.
    """
    places, sources, counts = [], [], []
    for place, profile in enumerate(profiles):
        for source, n in profile:
            places.append(place)
            sources.append(source)
            counts.append(n)
    order = np.argsort(np.array(sources, dtype=np.int64), kind="stable")
    places, counts = np.array(places, dtype=np.int64)[order], np.array(counts, dtype=np.int64)[order]
    bounds = np.searchsorted(np.array(sources, dtype=np.int64)[order], np.arange(len(totals) + 1))
    encoded = []
    for source, total in enumerate(totals):
        column = np.zeros(len(profiles), np.int64)
        own = slice(bounds[source], bounds[source + 1])
        column[places[own]] = counts[own]
        encoded.append(_runs(column, total, terms))

    before = np.concatenate([[0], np.cumsum(repeats)])
    found = []
    for (begins_a, p), (begins_b, q) in combinations(encoded, 2):
        begins = np.union1d(begins_a, begins_b)
        a, b = p[np.searchsorted(begins_a, begins, "right") - 1], q[np.searchsorted(begins_b, begins, "right") - 1]
        lengths = np.diff(before[np.append(begins, len(profiles))])
        found.append(int(((a - b) ** 2 // (a + b) * lengths).sum()))
    return np.array(found, dtype=np.int64)


def _difference_sums(groups: dict[str, tuple[list[str], list[int], int]]):
    """Partial sums (lang, source, item, value) over the profiles of a task."""

    def run(batches):
        held: dict[str, list[tuple]] = defaultdict(list)

        def summed(lang: str) -> pa.RecordBatch:
            sources, totals, terms = groups[lang]
            profiles, repeats = zip(*held.pop(lang), strict=True)
            sums = run_differences(profiles, np.array(repeats, dtype=np.int64), totals, terms)
            first, second = zip(*combinations(sources, 2), strict=True)
            columns = [[lang] * 2 * len(sums), first + second, second + first]
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns), pa.array(np.tile(sums, 2))], ["lang", "source", "item", "value"])

        for batch in batches:
            profiles = ([(s["source"], s["n"]) for s in p] for p in batch["profile"].to_pylist())
            for lang, profile, repeats in zip(batch["lang"].to_pylist(), profiles, batch["terms"].to_pylist(), strict=True):
                if len(groups[lang][0]) > 1:
                    held[lang].append((profile, repeats))
                    if len(held[lang]) == PROFILES_AT_ONCE:
                        yield summed(lang)
        for lang in list(held):
            yield summed(lang)

    return run


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart.

    Part ``pair`` ranks all other sources of the language by their difference.
    Part ``term`` lists the ``top`` terms that the source uses more than its
    language does, ranked by their part in that difference. Equal values are
    ranked by item.

    Null text, lang and source count as ''. Every row counts as a document,
    repeated ones too. A source without terms still gets its pairs; without any
    kept term in the language their value is 0. Other columns are ignored.

    The names and totals of the sources are held on the driver and in each task.
    Their number is bounded by the result, which has a row for each two sources.
    """
    text = lambda column: F.coalesce(column, F.lit("")).alias(column)
    docs = documents.select(text("lang"), text("source"), text("text"))
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = scratch_table(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    frequent = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_documents)
    kept = scratch_table(counted.drop("docs").join(frequent.drop("docs"), ["lang", "term"]))

    vocabulary = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0)
    groups = scratch_table(groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    by_lang: dict[str, tuple[list[str], list[int], int]] = {}
    for row in groups.orderBy("lang", "number").toLocalIterator():
        sources, words, _ = by_lang.setdefault(row["lang"], ([], [], row["terms"]))
        sources.append(row["source"])
        words.append(row["total"])

    numbered = kept.join(groups.select("lang", "source", F.col("number").alias("at")), ["lang", "source"])
    profiles = numbered.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("source"), "n"))).alias("profile"))
    distinct = profiles.groupBy("lang", "profile").agg(F.count("*").alias("terms")).sortWithinPartitions("lang", "profile")
    sums = distinct.mapInArrow(_difference_sums(by_lang), "lang string, source string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    every = groups.select("lang", "source").join(others, "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = sums.unionByName(every).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    lang_total = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = kept.join(groups.drop("number"), ["lang", "source"]).join(lang_total, "lang").select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    terms = terms.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top))


#: The same report for a table ``documents``, with every pair summed over the whole vocabulary.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT d) >= 10
), langs AS (
    SELECT lang, count(term) AS v, coalesce(sum(n), 0) AS n FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN vocabulary USING (lang) GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN vocabulary USING (lang, term) GROUP BY lang, source, term
), groups AS (
    SELECT lang, source, coalesce(sum(n), 0) AS n FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY lang, source
), shares AS (
    SELECT g.lang, g.source, v.term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (g.n + 2 * l.v)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (v.n + 2) // (l.n + 2 * l.v)::HUGEINT AS q
    FROM groups g JOIN langs l USING (lang) JOIN vocabulary v ON v.lang = g.lang
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = v.term
), results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM results)
WHERE part = 'pair' OR rank <= 10
"""
