"""Line removal on groups of lines made from one text, against brute force over all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from martkit.llm import lines
from tests.llm.test_duplicates import made_up


def within(a, b, edits):
    """Whether two strings are at most ``edits`` insertions, deletions or replacements apart."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        if min(row) > edits:
            return False
    return row[-1] <= edits


def variants(rng, base, letters, number):
    """Made-up edits of one line, many of them just too far from it and from each other."""
    found = [base]
    for _ in range(number):
        line = rng.choice(found) if rng.random() < 0.5 else base
        for _ in range(rng.choice([1, 1, 2, 3])):
            at = rng.randrange(len(line))
            piece = "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 1, 4])))
            line = line[:at] + piece + line[at + rng.choice([0, 1, 1, 5]) :]
        found.append(line)
    return found


@pytest.mark.parametrize(("edits", "letters"), [(2, "abcdefgh "), (2, "ab"), (1, "abc")])
def test_removal_equals_brute_force(spark, edits, letters):
    rng = random.Random(len(letters) + edits)
    base = "".join(rng.choice(letters) for _ in range(70))
    texts = [t for start in (base, "ab" * 30) for t in variants(rng, start, letters, 90)]
    texts = [t.strip() or "x" for t in texts]
    first = list(range(len(texts)))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if texts[i] == texts[j] or (min(len(texts[i]), len(texts[j])) >= 30 and within(texts[i], texts[j], edits))]
    for _ in texts:
        for i, j in pairs:
            first[i] = first[j] = min(first[i], first[j])
    assert 5 < len(set(first)) < len(texts) - 5
    found = lines.drop_repeated_lines(made_up(spark, texts), edits).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {i: int(first[i] != i) for i in range(len(texts))}


def test_common_prefix(spark):
    pairs = spark.createDataFrame([("", "a", 0), ("abc", "abd", 2), ("éa", "éab", 2), ("x" * 1000, "x" * 900 + "y", 900), ("b", "a", 0)], "x string, y string, n int")
    assert pairs.where(lines.common_prefix(F.col("x"), F.col("y")) != F.col("n")).count() == 0


def test_repeated_rows_keep_their_own_lines(spark):
    docs = made_up(spark, ["only here\nshared", "shared\nrest", None]).withColumn("drop", F.lit("clash"))
    other = docs.where("doc_id = 1").withColumn("text", F.lit("shared\nother"))
    found = lines.drop_repeated_lines(docs.unionByName(docs.where("doc_id = 0")))
    assert sorted((r.doc_id, r.text, r.drop) for r in found.where("text IS NOT NULL").collect()) == [(0, "only here\nshared", "clash")] * 2 + [(1, "rest", "clash")]
    unclear = lines.drop_repeated_lines(docs.unionByName(other)).where("doc_id = 1").collect()
    assert {r.text for r in unclear} <= {"shared\nrest", "shared\nother", "rest", "other"}
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0
