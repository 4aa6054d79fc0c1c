"""Set-similarity join, with and without splitting large word groups, against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from martkit.operators.similarity import similar_sets


@pytest.mark.parametrize("block_size", [2048, 3])
def test_similar_sets_exact(spark, block_size):
    rng = random.Random(9)
    vocab = ["data"] * 6 + ["eng", "sr", "lead", "ml", "ops", "bi", "cloud", "x1", "x2", "x3"]
    sets = set()
    while len(sets) < 80:  # made-up word sets sharing one very common word
        sets.add(tuple(sorted(set(rng.sample(vocab, rng.randint(1, 5))))))
    sets = [list(s) for s in sets]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "id long, ws array<string>")
    got = {(r.id_a, r.id_b): r.similarity for r in similar_sets(df, "id", "ws", 0.6, block_size).collect()}
    want = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        jac = len(set(a) & set(b)) / len(set(a) | set(b))
        if jac >= 0.6:
            want[(i, j)] = jac
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
