"""Fill-in-the-middle, source differences and packing, against plain versions of each."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import divergence, infill, packing, queries
from tests.conftest import data_dir
from tests.llm.test_duplicates import made_up

# Made up for the tests.
ODD_TEXTS = [None, "", " ", "a", "a\nb\r\n", "x<P>y", "<M>", "<<S", "日本語 é é", "\x00b", "tail <", ">>", "word " * 9000, "a", "a"]


def plain_example(doc_id, text):
    """The expected fill-in-the-middle row, written out step by step."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return (doc_id, n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_fill_in_middle_equals_plain_version_and_is_reversible(spark):
    texts = ODD_TEXTS * 20
    docs = made_up(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 8")).unionByName(docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumn("output", F.lit("clash")).withColumn("cut", F.lit(1))
    made = infill.fill_in_middle(docs)
    rows = made.withColumn("restored", infill.restored_text(F.col("output"), F.col("form"))).collect()
    given = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(tuple(r)[:6] for r in rows) == Counter(plain_example(*row) for row in given)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert Counter((r.doc_id, r.restored) for r in rows) == Counter((i, t or "") for i, t in given)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_fall_between_units(spark):
    text = "one two  three "
    for first in range(5):
        for second in range(5):
            units, low, high = infill.cut_offsets(text, first, second, r"\S+\s*")
            assert (units, low, high) == (3, *sorted(([0, 4, 9, 15][first % 4], [0, 4, 9, 15][second % 4])))


def same_report(spark, documents, folder_view):
    found = Counter(map(tuple, divergence.source_divergence(documents).collect()))
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM {folder_view}")
    assert found == Counter(connection.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_divergence_equals_sql(spark, folder):
    path = f"{data_dir(folder)}/documents.parquet"
    assert same_report(spark, spark.read.parquet(path), f"read_parquet('{path}')")


def test_source_divergence_of_odd_groups(spark, tmp_path):
    # Made-up groups: null names, a source without terms, a language without kept terms, repeated rows.
    rows = [(None, None, "Alpha beta ÉÉ")] * 12 + [(None, "b", "alpha ALPHA gamma")] * 11 + [(None, "c", "12 !"), ("x", "a", "rare"), ("x", "b", None), ("y", "a", "one")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"n": F.lit(1), "term": F.lit("clash")})
    docs.write.parquet(str(tmp_path / "docs"))
    found = same_report(spark, docs, f"read_parquet('{tmp_path}/docs/*.parquet')")
    assert ("x", "a", "pair", "b", 0, 1) in found
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_run_differences_equal_sums_over_terms():
    rng = np.random.default_rng(3)
    counts = rng.poisson(0.7, (4, 300))
    totals = counts.sum(axis=1).tolist()
    columns = sorted([(s, int(n)) for s, n in enumerate(column) if n] for column in counts.T)
    found = divergence.run_differences(columns, np.ones(300, np.int64), totals, 300)
    share = [[1 + 10**9 * (int(n) + 2) // (t + 600) for n in row] for row, t in zip(counts, totals, strict=True)]
    expected = [sum((p - q) ** 2 // (p + q) for p, q in zip(share[a], share[b], strict=True)) for a in range(4) for b in range(a + 1, 4)]
    assert found.tolist() == expected


def check_packing(rows, texts, longest):
    """Every token lies in one piece, in order, and sequences have no gap or overlap."""
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert documents.keys() == texts.keys()
    for key, pieces in documents.items():
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1].tolist()]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end == longest or (end < longest and end & (end - 1) == 0)
    return sequences


def test_packing_keeps_every_token(spark):
    texts = dict(enumerate([*ODD_TEXTS, "tab\tand\x1ctext\x85\xa0x Σας don't <|endoftext|>x"] * 3))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3, "doc_id").withColumn("ids", F.lit("clash"))
    docs = docs.checkpoint()
    for at_once in (500, packing.TOKENS_AT_ONCE):
        rows = packing.pack_documents(docs, packing.default_tokenizer(), 2, longest=64, tokens_at_once=at_once).collect()
        check_packing(rows, texts, 64)
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer(), 2).count() == 0


def test_packing_accepts_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c"), (1, "c")], "doc_id int, text string")
    rows = packing.pack_documents(docs, packing.default_tokenizer(), 2).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == 6 and sum(r.length for r in rows if r.doc_id is None) == 3


def test_costs_are_more_even_than_by_first_fit():
    lengths = np.random.default_rng(5).permutation(np.repeat([25, 110, 410, 1520, 2010], [900, 600, 300, 120, 60]))
    cost, cuts = defaultdict(float), Counter()
    for document, _, length, sequence, _ in packing.assign(lengths, 4096):
        cost[sequence] += length * length
        cuts[document] += 1
    full = int(lengths.sum()) // 4096
    assert sum(cuts.values()) - len(lengths) <= 2 * full

    room, first_fit = np.full(2 * full, 4096), np.zeros(2 * full)
    for length in sorted(lengths.tolist(), reverse=True):
        at = int(np.argmax(room >= length))
        room[at] -= length
        first_fit[at] += length * length
    assert np.std([cost[s] for s in range(full)]) < 0.6 * np.std(first_fit[room < 4096])


def test_registered_results(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.infill_examples(spark, folder).collect():
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for r in queries.packed_sequences(spark, folder).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], dtype="<u4").tobytes())
