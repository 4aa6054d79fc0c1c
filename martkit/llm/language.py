"""Language identification by the likelihood of a text's pieces.

Each language has a probability for every piece of a fixed public vocabulary.
A word's likelihood is the sum over all its segmentations into pieces, which a
forward pass over its characters gives exactly; a text's is the product over
its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.pieces import SPACE, Vocabulary
from martkit.llm.texts import held_out

UNDETERMINED = "und"
CACHED_WORDS = 1 << 19
LONG_WORD = 40
_NO_LETTER = re.compile(r"[\W\d_]+")


@dataclass
class LanguageModel:
    """Piece probabilities, one column per language; the last row is for unknown characters."""

    languages: list[str]
    probabilities: np.ndarray


def _word(token: str) -> str:
    """A token's letters in lower case, with the mark of a word's start."""
    return SPACE + _NO_LETTER.sub("", token.lower())


def _expected_pieces(vocabulary: Vocabulary, word: str, prior: np.ndarray) -> Counter:
    """How often each piece is expected in a word, over all its segmentations."""
    n = len(word)
    edges = vocabulary.edges(word)
    ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    for at, end, piece in edges:
        ahead[end] += ahead[at] * prior[piece]
    for at, end, piece in reversed(edges):
        behind[at] += behind[end] * prior[piece]
    found: Counter = Counter()
    if ahead[n] > 0:
        for at, end, piece in edges:
            found[piece] += ahead[at] * prior[piece] * behind[end] / ahead[n]
    return found


def _expected_in_long_word(vocabulary: Vocabulary, word: str, prior: np.ndarray) -> Counter:
    """As above for a word of any length, in a window that is scaled as it moves."""
    edges = vocabulary.edges(word)
    window, done = {0: 1.0}, -1
    logs = [0.0] * (len(word) + 1)  # log of the summed probability up to each character
    for at, end, piece in edges:
        if at > done:
            done, factor = at, window.pop(at)
            logs[at] = logs[max(0, at - 1)] + math.log(factor)
            window = {place: value / factor for place, value in window.items()}
        window[end] = window.get(end, 0.0) + prior[piece]
    logs[-1] = logs[-2] + math.log(window[len(word)])
    found: Counter = Counter()
    cut = [0.0] * len(word) + [1.0]  # how likely a segmentation cuts the word here
    for at, end, piece in reversed(edges):
        expected = cut[end] * prior[piece] * math.exp(logs[at] - logs[end])
        found[piece] += expected
        cut[at] += expected
    return found


def train(documents: DataFrame, vocabulary: Vocabulary, most: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from about ``most`` texts of each language in column lang, chosen by hash.

    Pieces are counted by their expected number under a fixed prior that falls
    with a piece's rank. A word may be a whole text, as in languages written
    without spaces.
    """
    known = documents.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text")
    sizes = known.groupBy("lang").count().select("lang", (F.lit(float(most)) / F.col("count")).alias("share"))
    chosen = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    size = len(vocabulary.pieces)
    prior = 1.0 / (np.arange(size + 1) + 100.0)
    prior = prior / prior.sum()
    prior[-1] = prior.min() / 100

    def count(batches):
        words = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words[lang].update(text.split())
        for lang, tokens in words.items():
            total = np.zeros(size + 1)
            seen: Counter = Counter()
            for token, times in tokens.items():
                seen[_word(token)] += times
            for word, times in seen.items():
                if len(word) == 1:
                    continue
                count_pieces = _expected_pieces if len(word) <= LONG_WORD else _expected_in_long_word
                for piece, expected in count_pieces(vocabulary, word, prior).items():
                    total[piece] += times * expected
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "piece": at, "n": total[at]})

    # At most one row per language and piece reaches the driver.
    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((size + 1, len(languages)), smoothing)
    np.add.at(table, (counts["piece"].to_numpy(int), np.searchsorted(languages, counts["lang"])), counts["n"].to_numpy())
    return LanguageModel(languages, table / table.sum(axis=0, keepdims=True) if languages else table)


class Scorer:
    """Log likelihoods of words in every language, remembered for the tokens seen."""

    def __init__(self, model: LanguageModel, vocabulary: Vocabulary):
        self.model, self.vocabulary = model, vocabulary
        self._forget()

    def _forget(self) -> None:
        self.tokens: dict[str, int] = {}  # a token's row in scores
        self.words: dict[str, int] = {SPACE: 0}  # the same for its letters
        self.scores = np.zeros((1, len(self.model.languages)))

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """One row of log likelihoods per text; what has no letters counts for nothing."""
        if len(self.tokens) > CACHED_WORDS:
            self._forget()
        split = [t.split() for t in texts]
        unseen = {t: _word(t) for t in set(chain.from_iterable(split)) if t not in self.tokens}
        new = list({w for w in unseen.values() if w not in self.words})
        if new:
            self.words.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, self.word_scores(new)])
        self.tokens.update((t, self.words[w]) for t, w in unseen.items())
        rows = np.fromiter(map(self.tokens.__getitem__, chain.from_iterable(split)), np.int64)
        return np.add.reduceat(self.scores[rows], np.cumsum([0, *map(len, split[:-1])]))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word."""
        usual = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        found = np.zeros((len(words), len(self.model.languages)))
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                found[i] = self._long_word(word)
        found_edges = [self.vocabulary.edges(words[i]) for i in usual]
        if usual:
            at, end, piece = np.fromiter(chain.from_iterable(chain.from_iterable(found_edges)), np.int64).reshape(-1, 3).T
            row = np.repeat(np.arange(len(usual)), list(map(len, found_edges)))
            order = np.lexsort((end, at))
            at, end, row, piece = at[order], end[order], row[order], piece[order]
            ahead = np.zeros((LONG_WORD + 1, len(usual), len(self.model.languages)))
            ahead[0] = 1
            turns = np.flatnonzero(np.diff(at * (LONG_WORD + 1) + end, prepend=-1))
            for a, b in zip(turns, np.append(turns[1:], len(at)), strict=True):  # each word at most once in a turn
                ahead[end[a], row[a:b]] += ahead[at[a], row[a:b]] * self.model.probabilities[piece[a:b]]
            lengths = np.array([len(words[i]) for i in usual])
            found[usual] = np.log(np.maximum(ahead[lengths, np.arange(len(usual))], 1e-300))
        return found

    def _long_word(self, word: str) -> np.ndarray:
        """As above for a word of any length, in a window that is scaled as it moves."""
        window = {0: np.ones(len(self.model.languages))}
        scale = np.zeros(len(self.model.languages))
        done = -1
        for at, end, piece in self.vocabulary.edges(word):
            if at > done:
                done, factor = at, np.maximum(window.pop(at), 1e-300)
                scale += np.log(factor)
                window = {place: value / factor for place, value in window.items()}
            window[end] = window.get(end, 0) + self.model.probabilities[piece]
        return scale + np.log(np.maximum(window[len(word)], 1e-300))


def identify(documents: DataFrame, model: LanguageModel, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with lang_pred and score, the probability of lang_pred given the text.

    lang_pred is ``und`` and the score 0 for a null text, one without a letter,
    and when no language was learned. Of equal languages the first by name wins.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model, vocabulary)
        for column in batches:
            best, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            for first in range(0, len(column), 500):
                texts = [(i, t) for i, t in enumerate(column[first : first + 500].to_pylist(), first) if t and any(map(str.isalpha, t))]
                if texts and model.languages:
                    logs = scorer.text_scores([t for _, t in texts])
                    at = [i for i, _ in texts]
                    best[at] = logs.argmax(axis=1)
                    score[at] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return documents.withColumn("__language", predict("text")).select(*[F.col(c) for c in documents.columns if c not in ("lang_pred", "score")], "__language.*")


def train_outside(documents: DataFrame, vocabulary: Vocabulary, parts: int, part: int) -> LanguageModel:
    """Learn from all documents but the held-out part."""
    return train(documents.where(~held_out(F.col("doc_id"), parts, part)), vocabulary)
