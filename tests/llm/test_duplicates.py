"""Exact, line and near-duplicate operators against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.llm import jaccard, lines, simhash
from martkit.llm.exact import DigestIndex
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, key string, id long, lang string, source string"


def made_up(spark, texts):
    """Documents with further columns named like columns that the operators use."""
    return spark.createDataFrame([(i, t, "k", 7, None, None) for i, t in enumerate(texts)], SCHEMA)


def varied_texts(rng: random.Random, letters: str = "abcdefgh") -> list[str | None]:
    """Random word sequences with copies, edited copies and odd texts among them."""
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(2, 5)))
    texts: list[str | None] = [None, "", " \n\t", "a", "a", "A  a", "x" * 30_000]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = [word() if rng.random() < 0.01 else w for w in words]
    return texts


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(items, linked):
    """Smallest reachable item of each, over all pairs."""
    label = {i: i for i in items}
    pairs = [(a, b) for a in items for b in items if a < b and linked(a, b)]
    for _ in items:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_equal_brute_force(spark, words, percent):
    texts = varied_texts(random.Random(words))
    sets = {i: shingles(t, words) for i, t in enumerate(texts)}
    linked = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    expected = {i: (len(sets[i]), c) for i, c in classes(list(sets), linked).items()}
    found = jaccard.near_duplicates(made_up(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len(found) == len(texts)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (2, 70)])
def test_edited_copies_around_the_threshold_equal_brute_force(spark, words, percent):
    """Many copies of one made-up text, each with edits that put some just outside the others' reach."""
    rng = random.Random(percent)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(120)]
    texts = []
    for _ in range(150):
        start = rng.choice(texts).split() if texts and rng.random() < 0.4 else base
        most = rng.choice([1, 3, 6, 15])
        changed = {rng.randrange(len(start)) for _ in range(most)}
        texts.append(" ".join(word() if i in changed else w for i, w in enumerate(start) if i not in changed or rng.random() < 0.8))
    sets = {i: shingles(t, words) for i, t in enumerate(texts)}
    expected = classes(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    assert 5 < len(set(expected.values())) < 145
    found = jaccard.near_duplicates(made_up(spark, texts), words, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_texts_that_share_only_a_passage_are_left_out_early(spark, monkeypatch):
    """Made-up texts of 300 words of their own and 30 common ones; two more are nearly equal."""
    passage = " ".join(f"common{i}" for i in range(30))
    texts = [" ".join(f"w{n}x{i}" for i in range(300)) + " " + passage for n in range(40)]
    texts.append(texts[0] + " end")
    seen, classes_of = [], jaccard.linked_classes
    monkeypatch.setattr(jaccard, "linked_classes", lambda shared, *rest: seen.append(shared) or classes_of(shared, *rest))
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(made_up(spark, texts)).collect()}
    compared = {i for r in seen[0].select("id", "leader").distinct().collect() for i in r}
    assert len(compared) == 2
    assert len(set(found.values())) == 40


def test_exact_index_keeps_longest_and_continues(spark, tmp_path):
    texts = ["a b", "a  b", "ab", None, "", " \t", "é", "c"]
    index = DigestIndex(spark, f"{tmp_path}/{uuid.uuid4().hex}", buckets=2)
    found = {r.doc_id: r for r in index.add(made_up(spark, texts)).collect()}
    assert [found[i].keep_id for i in range(8)] == [1, 1, 1, 5, 5, 5, 6, 7]
    assert [found[i].group_size for i in range(8)] == [3, 3, 3, 3, 3, 3, 1, 1]
    assert [i for i in found if found[i].kept] == [i for i in found if found[i].keep_id == i]
    assert found[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    later = made_up(spark, ["new", "a b"]).withColumn("doc_id", F.col("doc_id") + 100)
    again = {r.doc_id: (r.keep_id, r.kept) for r in DigestIndex(spark, index.read().inputFiles()[0].rsplit("/", 1)[0], buckets=2).add(later).collect()}
    assert again == {100: (100, True), 101: (1, False)}


def test_exact_index_accepts_an_empty_table(spark, tmp_path):
    assert DigestIndex(spark, f"{tmp_path}/{uuid.uuid4().hex}").add(made_up(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_line_keys_and_distance_are_exact(spark, edits):
    rng = random.Random(edits)
    rows = []
    for _ in range(600):
        a = [rng.choice("abé") for _ in range(rng.randint(edits + 1, 30))]
        b = list(a)
        for _ in range(rng.randint(0, edits + 1)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
        rows.append(("".join(a), "".join(b)))
    pairs = spark.createDataFrame(rows, "x string, y string").where(f"y != '' AND abs(length(x) - length(y)) <= {edits}")
    x, y = F.col("x"), F.col("y")
    near = F.levenshtein("x", "y") <= edits
    checks = pairs.select(
        near.alias("near"),
        (F.when(near, lines.banded_distance(x, y, edits) == F.levenshtein("x", "y")).otherwise(lines.banded_distance(x, y, edits) > edits)).alias("exact"),
        F.arrays_overlap(lines.segment_keys(x, edits), lines.segment_keys(y, edits)).alias("meet"),
    ).collect()
    assert all(r.exact for r in checks)
    assert all(r.meet for r in checks if r.near)
    assert any(r.near for r in checks)


def test_repeated_lines_go_and_the_rest_stays(spark):
    long = "a line that is long enough to be compared with others"
    texts = [f"first\n{long}", f"{long}!\nsecond\nshort", None, "", f"{long}\n{long} and more than two edits", "short\n\n \nshort\nshorts"]
    found = lines.drop_repeated_lines(made_up(spark, texts))
    assert found.columns == [*made_up(spark, []).columns, "removed_lines"]
    assert [(r.text, r.removed_lines) for r in found.orderBy("doc_id").collect()] == [
        (texts[0], 0), ("second\nshort", 1), (None, 0), ("", 0), (f"{long} and more than two edits", 1), ("\n \nshorts", 2),
    ]


@pytest.mark.parametrize("radius", [3, 10])
def test_fingerprints_find_all_within_the_radius(spark, radius):
    rng = random.Random(3)
    values = [rng.getrandbits(128) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(128), rng.randint(1, radius + 2))) for v in values]
    prints = [f"{v:032x}" for v in values]
    expected = classes(prints, lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count() <= radius)
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint string"), radius)
    labels = {r.id: r.class_id for r in found.collect()}
    assert {p: labels.get(p, p) for p in prints} == expected


def test_texts_with_a_changed_word_are_near(spark):
    """Pairs of made-up texts of 200 words that differ in one."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    texts = []
    for _ in range(60):
        words = [word() for _ in range(200)]
        texts.append(" ".join(words))
        words[rng.randrange(200)] = word()
        texts.append(" ".join(words))
    near = {r.doc_id: r.near_class for r in simhash.fingerprint_report(made_up(spark, texts)).collect()}
    assert sum(near[i] == near[i + 1] == i for i in range(0, 120, 2)) > 50


def test_fingerprint_report_follows_edits(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = sorted(simhash.fingerprint_report(docs).collect(), key=lambda r: r.doc_id)
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    assert len(rows) == len(texts)
    same_text = defaultdict(set)
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        same_text[text].add(row.fingerprint)
    assert all(len(prints) == 1 for prints in same_text.values())
    assert sum(r.near_edited for r in rows) > sum(r.near_next for r in rows) + 0.1 * len(rows)


def test_each_text_is_edited_with_the_next(spark, monkeypatch):
    monkeypatch.setattr(simhash, "STRETCHES", 4)
    texts = {3: "abcdefgh", 5: "", 9: None, 10: "xy", 12: "12345", 20: "ünï", 21: "q", 40: "last one"}
    rows = [*texts.items(), (12, "12345"), (None, "no place")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    found = {r.doc_id: (r.next_id, r.edited) for r in simhash.spliced_texts(docs).collect()}
    ids = sorted(texts)
    for doc, following in zip(ids, ids[1:] + ids[:1]):
        text, after = texts[doc] or "", texts[following] or ""
        half = len(text) // 2
        assert found[doc] == (following, text[: len(text) - half] + after[:half])
    assert len(found) == len(texts)
    assert simhash.fingerprint_report(docs).count() == len(texts)
    assert simhash.spliced_texts(docs.limit(0)).count() == 0
    assert simhash.spliced_texts(docs.where("doc_id = 40")).first().edited == "lastlast"
