"""Toxicity of texts by a weighted grammar over clauses.

Words become symbols: insults, threats, targets, negations and verbs of speech.
Small transducers rewrite an insult by what stands around it in its clause:
denied, quoted, or aimed at somebody; a threat counts once it has a target.
They are composed into one table, a clause runs through it once, and the text's
score joins the evidence of its matched clauses.

How strongly a word counts is learned from labelled clauses, for a short
built-in list and for every word or word stem that toxic clauses hold
significantly often. A logistic curve turns evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import scratch_table

# English starting words of each symbol.
INSULTS = "asshole bastard bitch clown disgusting dumb fool idiot imbecile loser moron pathetic scum stupid trash worthless".split()
THREATS = "hurt kill murder shoot stab strangle".split()
TARGETS = "he her him she them they u you your".split()
NEGATIONS = "aren't don't isn't never no not wasn't without".split()
SPEECH = "called claimed quoted said says told wrote".split()

SYMBOLS = ("other", "insult", "threat", "target", "negation", "speech")
#: How much of a word's evidence counts after the rewriting; "aims" adds to an insult named before.
FACTORS = {"insult": 1.0, "denied": 0.5, "quoted": 0.6, "aimed": 1.5, "aims": 0.5, "threatens": 1.0}
NEGATED_WORDS = 3
PRIOR, PRIOR_CLAUSES = 0.8, 5.0
LEARNED_WORDS = 5000
STEMS = (4, 5, 6, 7)
CACHED_WORDS = 1 << 18
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*|[.!?;:\n]")
_CLAUSE_END = r"[.!?;:\n]+"
CLAUSE_ENDS = frozenset(".!?;:\n")

#: state, symbol -> next state, rewritten symbol
Step = Callable[[int, str], tuple[int, str]]


def negation(state: int, symbol: str) -> tuple[int, str]:
    """An insult up to three words after a negation is denied."""
    if symbol == "negation":
        return NEGATED_WORDS, symbol
    return max(0, state - 1), "denied" if symbol == "insult" and state else symbol


def reported_speech(state: int, symbol: str) -> tuple[int, str]:
    """An insult after a verb of speech is quoted."""
    return int(state or symbol == "speech"), "quoted" if symbol == "insult" and state else symbol


def target(state: int, symbol: str) -> tuple[int, str]:
    """State 1: a target was named; 2: an insult that waits for one."""
    if symbol == "target":
        return 1, "aims" if state == 2 else symbol
    if symbol == "insult":
        return (1, "aimed") if state == 1 else (2, symbol)
    return state, symbol


def threat(state: int, symbol: str) -> tuple[int, str]:
    """A threat counts at the first target after it."""
    if symbol == "threat":
        return 1, symbol
    return (0, "threatens") if state and symbol in ("target", "aims") else (state, symbol)


def compose(steps: Iterable[Step], symbols: Iterable[str] = SYMBOLS) -> dict[tuple[int, str], tuple[int, str]]:
    """One transition table for transducers that each read the output of the one before."""
    steps, symbols = list(steps), list(symbols)
    start = (0,) * len(steps)
    numbers, todo, table = {start: 0}, [start], {}
    while todo:
        states = todo.pop()
        for symbol in symbols:
            after, out = [], symbol
            for step, state in zip(steps, states, strict=True):
                state, out = step(state, out)
                after.append(state)
            key = tuple(after)
            if key not in numbers:
                numbers[key] = len(numbers)
                todo.append(key)
            table[numbers[states], symbol] = numbers[key], out
    return table


GRAMMAR = compose((negation, reported_speech, target, threat))


@dataclass
class ToxicityModel:
    """Symbol and evidence of words and stems (``abcd*``); the curve's coefficients."""

    weights: dict[str, tuple[str, float]]
    curve: np.ndarray


class Lexicon(dict):
    """word -> (symbol, evidence), also for words known by their stem only."""

    def __init__(self, weights: dict[str, tuple[str, float]]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, float]:
        forms = (word, *(f"{word[:n]}*" for n in STEMS if len(word) > n))
        entry = max((self.weights[f] for f in forms if f in self.weights), key=lambda e: e[1], default=("other", 0.0))
        if len(self) < CACHED_WORDS:
            self[word] = entry
        return entry


def learn_weights(labelled: DataFrame) -> dict[str, tuple[str, float]]:
    """word -> (symbol, evidence) from a table (text, label).

    Counts are of different clauses, so many copies of a text add nothing. A
    new word is taken if so many toxic clauses would be expected for less than
    one word of the whole vocabulary by chance. At most 5,000 words are kept.
    """
    clauses = labelled.select("label", F.explode(F.split(F.lower("text"), _CLAUSE_END)).alias("clause"))
    clauses = scratch_table(clauses.groupBy("clause").agg(F.min("label").alias("label")))
    word = F.explode(F.array_distinct(F.split("clause", r"[^\p{L}']+"))).alias("word")
    words = clauses.select("label", word).where("length(word) > 1")
    stems = [F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("*"))) for n in STEMS]
    words = words.select("label", F.explode(F.array(F.col("word"), *stems)).alias("word")).where("word IS NOT NULL")
    counts = scratch_table(words.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")))
    n, toxic, vocabulary = words.agg(F.count("*"), F.sum("label")).first() + (counts.count(),)
    symbols = {w: s for s, ws in (("negation", NEGATIONS), ("speech", SPEECH), ("target", TARGETS)) for w in ws}
    weights = {w: (s, 0.0) for w, s in symbols.items()}
    listed = dict.fromkeys(INSULTS, "insult") | dict.fromkeys(THREATS, "threat")
    found = {w: (0, 0) for w in listed}
    if toxic and toxic < n:
        share, base = F.col("toxic") / F.col("n"), toxic / n
        surprise = F.col("toxic") * F.log(share / base) + F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0)
        significant = (share > max(0.5, base)) & (surprise > math.log(vocabulary))
        learned = counts.where(significant).orderBy(surprise.desc(), "word").limit(LEARNED_WORDS)
        built_in = counts.where(F.col("word").isin(list(listed)))
        found |= {r["word"]: (r["toxic"], r["n"]) for r in learned.unionByName(built_in).collect()}
    for word, (hits, seen) in found.items():
        if word not in symbols:
            precision = (hits + PRIOR * PRIOR_CLAUSES) / (seen + PRIOR_CLAUSES)
            weights[word] = listed.get(word, "insult"), -math.log(1 - precision)
    return weights


def text_evidence(text: str, lexicon: Lexicon) -> tuple[float, int]:
    """Summed evidence of the matched clauses of a text, and its number of tokens."""
    tokens = _TOKEN.findall(text.lower())
    entries = [lexicon[w] for w in tokens]
    if not any(e[1] for e in entries):
        return 0.0, len(tokens)
    total, state, last = 0.0, 0, 0.0
    for token, (symbol, evidence) in zip(tokens, entries, strict=True):
        if token in CLAUSE_ENDS:
            state = 0
            continue
        state, out = GRAMMAR[state, symbol]
        last = evidence or last
        total += FACTORS.get(out, 0.0) * last
    return total, len(tokens)


def _measured(texts: DataFrame, weights: dict[str, tuple[str, float]]) -> DataFrame:
    """``texts`` with ``found``: evidence and number of tokens."""

    @F.arrow_udf("struct<evidence: double, tokens: double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(weights)
        for column in batches:
            pairs = np.array([text_evidence(t.as_py() or "", lexicon) for t in column], dtype=float).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["evidence", "tokens"])

    return texts.withColumn("found", measure("text"))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on a table (text, label) whose size the caller bounds."""
    weights = learn_weights(labelled)
    rows = np.array(_measured(labelled, weights).select("found.evidence", "found.tokens", "label").collect(), dtype=float).reshape(-1, 3)
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 0]), np.log1p(rows[:, 1])])
    curve = np.array([-3.0, 2.0, 0.0])
    prior, strength = curve.copy(), np.array([0.1, 0.1, 1.0])
    for _ in range(25 if len(rows) else 0):  # Newton steps of a logistic regression held near its start
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (rows[:, 2] - p) - strength * (curve - prior)
        curve = curve + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(strength), slope)
    return ToxicityModel(weights, curve)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with toxicity from 0 to 1. A null text counts as empty and gets a low score."""
    a, b, c = map(float, model.curve)
    value = a + b * F.log1p("found.evidence") + c * F.log1p("found.tokens")
    columns = [F.col(x) for x in documents.columns if x not in ("found", "toxicity")]
    return _measured(documents, model.weights).select(*columns, (1 / (1 + F.exp(-value))).alias("toxicity"))
