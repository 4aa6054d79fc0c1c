"""Tokens, language model, classifiers and mixing, on small tables and held-out rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import hmm, language, mixing, pieces, queries, toxicity
from tests.conftest import data_dir
from tests.llm.test_duplicates import made_up

ODD_TEXTS = [None, "", " ", "\n", "  a b ", " a\n b \n", "\x00b\x00", "日本語 é", "▁a ▁", "a" * 5000, "ab" * 3000 + " " * 99]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(pieces.default_vocabulary())


def segmentations(vocabulary, word):
    """Every way to cut a word into pieces."""
    if not word:
        return [[]]
    return [[p, *rest] for at, end, p in vocabulary.edges(word) if at == 0 for rest in segmentations(vocabulary, word[end:])]


@pytest.mark.parametrize("word", ["▁the", "▁unbelieva", "▁thereé", "▁▁a", "日x", "ononing"])
def test_best_path_has_the_highest_score(vocabulary, word):
    value = lambda ids: sum(vocabulary.scores[i] if i >= 0 else vocabulary.unknown_score for i in ids)
    best = max(map(value, segmentations(vocabulary, word)))
    found = [i for run in vocabulary.best_path(word) for i in run if i not in vocabulary.byte_ids]
    unknown = sum(p == -1 for p in max(segmentations(vocabulary, word), key=value))
    assert value(found) + unknown * vocabulary.unknown_score == best


def test_long_text_is_committed_in_parts(vocabulary):
    assert len(list(vocabulary.best_path("thereading" * 200))) > 5


def test_texts_survive_encoding(spark, vocabulary):
    encoded = pieces.encode_documents(made_up(spark, ODD_TEXTS), vocabulary)
    rows = pieces.decode_documents(encoded, vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD_TEXTS]


def test_word_likelihood_sums_all_segmentations(vocabulary):
    rng = np.random.default_rng(1)
    table = rng.random((len(vocabulary.pieces) + 1, 2)) / 1000
    scorer = language.Scorer(language.LanguageModel(["a", "b"], table), vocabulary)
    for word in ("▁there", "▁ünder", "▁xonon"):
        expected = np.log(sum(np.prod(table[s], axis=0) for s in segmentations(vocabulary, word)))
        assert np.allclose(scorer.word_scores([word])[0], expected)
        assert np.allclose(scorer._long_word(word), expected)


@pytest.mark.parametrize("word", ["▁there", "▁ünder", "▁xonon"])
def test_expected_pieces_weigh_all_segmentations(vocabulary, word):
    prior = np.random.default_rng(4).random(len(vocabulary.pieces) + 1) / 1000
    weights = [(cut, np.prod(prior[cut])) for cut in segmentations(vocabulary, word)]
    expected = Counter()
    for cut, weight in weights:
        for piece in cut:
            expected[piece] += weight / sum(w for _, w in weights)
    for found in (language._expected_pieces(vocabulary, word, prior), language._expected_in_long_word(vocabulary, word, prior)):
        assert found.keys() == expected.keys()
        assert all(math.isclose(found[piece], expected[piece]) for piece in expected)


def test_language_without_spaces_is_learned(spark, vocabulary):
    # Made-up sentences; those of zh and xx are one long word each.
    sentences = {"zh": "今天天气很好我们一起去公园散步" * 200, "en": "the weather is good and we walk in the park", "xx": "zuvekolamiratupo" * 300}
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(sentences.items())], "doc_id long, text string, lang string")
    model = language.train(docs, vocabulary)
    assert model.languages == ["en", "xx", "zh"]
    new = ["我们去公园", "we walk and the weather is good", "ratupozuvekola"]
    rows = language.identify(made_up(spark, new), model, vocabulary).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["zh", "en", "xx"]


def test_forward_recursion_sums_all_state_paths():
    rng = np.random.default_rng(2)
    start, moves, emits = (x / x.sum(axis=-1, keepdims=True) for x in (rng.random(3), rng.random((3, 3)), rng.random((3, 4))))
    model = hmm.HiddenMarkovModel(start, moves, emits.T)
    sequences = [[0], [1, 3, 2, 2], [2, 0, 1]]
    for sequence, found in zip(sequences, hmm.log_likelihoods(np.concatenate(sequences), np.cumsum([0, 1, 4, 3]), model), strict=True):
        total = sum(
            start[path[0]] * math.prod(moves[a, b] for a, b in zip(path, path[1:])) * math.prod(emits[s, w] for s, w in zip(path, sequence))
            for path in product(range(3), repeat=len(sequence))
        )
        assert math.isclose(found, math.log(total))
    table = np.array([[1, 2, 0], [3, 0, 0], [2, 1, 0], [2, 0, 0]])
    starts, steps, words = hmm.expected_counts(table, np.array([4, 3, 1]), model)
    assert np.isclose(starts.sum(), 3) and np.isclose(steps.sum(), 5) and np.isclose(words.sum(), 8)


def test_language_model_counts_words_and_beats_frequencies(spark):
    folder = data_dir("sf0.001")
    rows = queries.likelihoods(spark, folder).collect()
    texts = {r.doc_id: (r.text or "").translate({i: i + 32 for i in range(65, 91)}) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = {d: [w for w in t.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w] + ["\n"] for d, t in texts.items()}
    counts = Counter(w for r in rows if not r.held_out for w in tokens[r.doc_id])
    total = sum(counts.values())
    assert len(rows) == len(texts) and any(r.held_out for r in rows)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_language_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, data_dir("sf0.01")).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark, vocabulary):
    model = language.LanguageModel(["a"], np.full((len(vocabulary.pieces) + 1, 1), 1e-5))
    rows = language.identify(made_up(spark, [None, "", "12 ½ ?", "x1"]), model, vocabulary).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "a"]


@pytest.mark.parametrize(("job", "label"), [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_classifiers_on_held_out_labels(spark, job, label):
    folder = data_dir("sf0.01")
    scored = job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.93


def test_grammar_weighs_the_clause():
    lexicon = toxicity.Lexicon({"idiot": ("insult", 2.0), "kill": ("threat", 2.0), "you": ("target", 0.0), "not": ("negation", 0.0), "said": ("speech", 0.0)})
    evidence = lambda text: toxicity.text_evidence(text, lexicon)[0]
    # Made-up clauses, each with one insult or threat.
    assert evidence("you idiot") > evidence("an idiot") > evidence("he said idiot") > evidence("not an idiot") > 0
    assert evidence("kill you") > evidence("kill time. you") == 0
    assert evidence("not here. an idiot") == evidence("an idiot")


def test_mix_meets_its_targets(spark):
    sizes = {"a": 900, "b": 400, None: 30, "c": 5000}
    rows = [(i, "w " * (1 + i % 5), source) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([*rows, (1, None, "empty")], "doc_id long, text string, source string")
    found = mixing.mix_report(docs).groupBy("source").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("stated"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")
    )
    by = {r.source: r for r in found.collect()}
    total = sum(r["size"] for r in by.values())
    assert math.isclose(sum(r.target for r in by.values()), total)
    for r in by.values():
        assert r["size"] == r.stated and r.target <= 3 * r.stated + 1e-6 and r.most <= 3
        assert abs(r.taken - r.target) <= 5
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.mix_report(docs).agg(F.sum("copies")).first()[0]


def test_empty_tables(spark, vocabulary):
    none = made_up(spark, [None]).limit(0)
    assert mixing.mix_report(none).count() == 0
    assert hmm.score_documents(none, 7, 2).count() == 0
    assert language.identify(none, language.train(none, vocabulary), vocabulary).count() == 0
    assert pieces.encode_documents(none, vocabulary).count() == 0
    assert os.environ["TOKENIZER_DIR"]


def test_remembered_pieces_stay_bounded_for_long_words(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_SEGMENTS", 100)
    codec = pieces.Codec(vocabulary)
    for n in range(30):
        codec.encode_all([" ".join(f"{'long' * 20}{n}x{i}" for i in range(20))])
    assert len(codec.ends) <= 130
