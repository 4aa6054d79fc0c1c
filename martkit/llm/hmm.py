"""A hidden Markov language model over whole texts.

A text is its lower-cased words and one end. The most frequent words are
symbols of their own; all others share one symbol and are told apart by their
counts. Latent states are trained by Baum-Welch: every task sums the expected
transitions and emissions of its texts, Spark sums those of the tasks, and the
driver holds the model only, whose size is fixed. The forward recursion, scaled
at every word, gives a text's exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import held_out, scratch_table, word_hashes

SYMBOLS = 1 << 14
#: Words whose counts every task knows; rarer ones are looked up by a join.
LISTED_WORDS = 1 << 18
STATES = 8
ROUNDS = 4
SEGMENT = 256
END_WORD = np.uint64(0x454E44)
_COUNTED_AT_ONCE = 1 << 22
_OTHER = 0


@dataclass
class WordCounts:
    """Counts of the training words, the end included.

    ``words`` ascends and ``counts`` goes with it: the listed words.
    ``symbols``: each one's symbol, 0 for those that share one.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    total: int
    distinct: int

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the listed words, and whether it is there."""
        at = np.minimum(np.searchsorted(self.words, tokens), max(0, len(self.words) - 1))
        return at, self.words[at] == tokens if len(self.words) else np.zeros(len(tokens), bool)


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    moves: np.ndarray  # state, next state
    emits: np.ndarray  # symbol, state


def token_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(tokens, offsets of each text) with an end after each text's words."""
    for _, words, offsets in word_hashes(column):
        yield np.insert(words, offsets[1:], END_WORD), offsets + np.arange(len(offsets))


def count_words(training: DataFrame) -> tuple[DataFrame, WordCounts]:
    """All training words with their counts, and the listed ones for the tasks."""

    def count(batches):
        waiting: list[np.ndarray] = []

        def counted():
            words, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for tokens, _ in token_runs(batch["text"]):
                waiting.append(tokens)
                if sum(map(len, waiting)) >= _COUNTED_AT_ONCE:
                    yield counted()
        if waiting:
            yield counted()

    counts = scratch_table(training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED_WORDS).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    symbols = np.where(np.arange(len(top)) < SYMBOLS - 1, np.arange(len(top)) + 1, _OTHER)
    order = np.argsort(words)
    return counts, WordCounts(words[order], top["n"].to_numpy(np.int64)[order], symbols[order], total, distinct)


def encode(training: DataFrame, counts: WordCounts) -> DataFrame:
    """Each training text as 16-bit symbols."""
    shared = training.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        known = shared.value
        for batch in batches:
            for tokens, offsets in token_runs(batch["text"]):
                at, listed = known.find(tokens)
                symbols = np.where(listed, known.symbols[at], _OTHER).astype(np.uint16)
                texts = [symbols[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["symbols"])

    return scratch_table(training.select("text").mapInArrow(run, "symbols binary"))


def expected_counts(segments: np.ndarray, lengths: np.ndarray, model: HiddenMarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected (starts, moves, emissions) of sequences, one per column, longest first."""
    longest, states = len(segments), len(model.start)
    emits = model.emits[segments]
    ahead = np.zeros(emits.shape, emits.dtype)
    scale = np.ones(segments.shape, emits.dtype)
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # sequences longer than each step
    for t in range(longest):
        n = active[t]
        ahead[t, :n] = (ahead[t - 1, :n] @ model.moves if t else model.start) * emits[t, :n]
        scale[t, :n] = ahead[t, :n].sum(axis=1)
        ahead[t, :n] /= scale[t, :n, None]
    moves = np.zeros((states, states))
    behind = np.ones(emits.shape[1:], emits.dtype)
    for t in range(longest - 1, 0, -1):
        n = active[t]
        later = emits[t, :n] * behind[:n] / scale[t, :n, None]
        moves += ahead[t - 1, :n].T @ later
        ahead[t, :n] *= behind[:n]
        behind[:n] = later @ model.moves.T
    ahead[0] *= behind
    real = np.arange(longest)[:, None] < lengths
    flat, weight = segments[real], ahead[real]
    found = np.column_stack([np.bincount(flat, weight[:, k], minlength=len(model.emits)) for k in range(states)])
    return ahead[0].sum(axis=0), moves * model.moves, found


def _normal(rows: np.ndarray, axis: int) -> np.ndarray:
    return rows / rows.sum(axis=axis, keepdims=True)


def train(encoded: DataFrame, counts: WordCounts, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all texts, in stretches of 256 words.

    The start is the words' overall frequency, disturbed by fixed noise, and
    states that tend to last.
    """
    size = int(counts.symbols.max(initial=0)) + 1
    overall = np.bincount(counts.symbols, counts.counts, minlength=size).astype(float)
    overall[_OTHER] += counts.total - overall.sum() + 1
    overall /= overall.sum()
    noise = np.random.default_rng(5).gamma(1.0, size=(size, states)) + 0.05
    emits = _normal(overall[:, None] * noise, 0)
    model = HiddenMarkovModel(np.full(states, 1 / states), _normal(np.eye(states) * 20 + 1, 1), emits)
    names = [f"s{k}" for k in range(states)]
    for _ in range(rounds if counts.total else 0):
        shared = encoded.sparkSession.sparkContext.broadcast(
            HiddenMarkovModel(*(x.astype(np.float32) for x in (model.start, model.moves, model.emits)))
        )

        def expect(batches, shared=shared):
            current = shared.value
            sums = np.zeros((size + states + 1, states))

            def add(pieces: list[np.ndarray]) -> None:
                pieces.sort(key=len, reverse=True)
                lengths = np.array([len(p) for p in pieces])
                table = np.zeros((lengths[0], len(pieces)), np.int64)
                for i, piece in enumerate(pieces):
                    table[: len(piece), i] = piece
                starts, moves, found = expected_counts(table, lengths, current)
                sums[:size] += found
                sums[size:-1] += moves
                sums[-1] += starts

            pieces: list[np.ndarray] = []
            for batch in batches:
                for text in batch["symbols"]:
                    symbols = np.frombuffer(text.as_py(), np.uint16)
                    pieces += [symbols[i : i + SEGMENT] for i in range(0, len(symbols), SEGMENT)]
                    if len(pieces) >= 1024:
                        add(pieces)
                        pieces = []
            if pieces:
                add(pieces)
            at = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(sums[at, k]) for k in range(states))], ["row", *names])

        partial = encoded.mapInArrow(expect, ", ".join(["row long", *(f"{n} double" for n in names)]))
        summed = partial.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        sums = np.zeros((size + states + 1, states))
        sums[summed["row"].to_numpy(int)] = summed[names].to_numpy()
        model = HiddenMarkovModel(
            _normal(sums[-1] + 1, 0), _normal(sums[size:-1] + 1, 1), _normal(sums[:size] + 20 * overall[:, None], 0)
        )
    return model


def log_likelihoods(symbols: np.ndarray, offsets: np.ndarray, model: HiddenMarkovModel) -> np.ndarray:
    """Natural log of each sequence's probability, by the scaled forward recursion."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    ahead = np.repeat(model.start[None], len(order), axis=0)
    logs = np.zeros(len(order))
    for t, n in enumerate(active):
        now = (ahead[:n] @ model.moves if t else ahead[:n]) * model.emits[symbols[begins[:n] + t]]
        scale = now.sum(axis=1)
        logs[:n] += np.log(scale)
        ahead[:n] = now / scale[:, None]
    found = np.empty(len(order))
    found[order] = logs
    return found


def score_texts(documents: DataFrame, all_counts: DataFrame, counts: WordCounts, model: HiddenMarkovModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    base_score is the log10 probability under add-one word frequencies, score
    the model's. A null text counts as empty: it has the end only. doc_id must
    not be null; rows that repeat one share the mean of their results.
    """
    shared = documents.sparkSession.sparkContext.broadcast((counts, model))
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, others long, log_others double, likelihood double, rare array<long>"

    def run(batches):
        known, hidden = shared.value
        log_count = np.log10(known.counts + 1.0)
        for batch in batches:
            first = 0
            for tokens, offsets in token_runs(batch["text"]):
                at, listed = known.find(tokens)
                symbols = np.where(listed, known.symbols[at], _OTHER) if len(known.words) else np.zeros(len(tokens), int)
                logs = np.where(listed, log_count[at], 0.0) if len(known.words) else np.zeros(len(tokens))
                shares_symbol = symbols == _OTHER
                per_text = lambda values, offsets=offsets: np.add.reduceat(values, offsets[:-1])
                rare = tokens[~listed].view(np.int64)
                rare_from = np.concatenate([[0], np.cumsum(~listed)])[offsets].astype(np.int32)
                columns = [
                    batch["doc_id"][first : first + len(offsets) - 1],
                    pa.array(np.diff(offsets)),
                    pa.array(per_text(listed.astype(np.int64))),
                    pa.array(per_text(logs)),
                    pa.array(per_text(shares_symbol.astype(np.int64))),
                    pa.array(per_text(np.where(shares_symbol, logs, 0.0))),
                    pa.array(log_likelihoods(symbols, offsets, hidden) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(rare_from), pa.array(rare)),
                ]
                first += len(offsets) - 1
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = scratch_table(docs.mapInArrow(run, schema))
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(all_counts, "word", "left")
    looked_up = rare.groupBy("doc_id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"), F.count("n").alias("rare_known"))
    own = scored.groupBy("doc_id").agg(F.count("*").alias("copies"), *[F.avg(c).alias(c) for c in ("n_tokens", "n_known", "log_counts", "others", "log_others", "likelihood")])
    joined = own.join(looked_up, "doc_id", "left").withColumns(
        {c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0)) for c in ("rare_log", "rare_known")}
    )
    # The words behind the shared symbol: add-one frequencies among themselves, with room for one unknown word.
    own_symbol = counts.symbols != _OTHER
    other_total = counts.total - int(counts.counts[own_symbol].sum())
    other_distinct = counts.distinct - int(own_symbol.sum())
    all_words, other_words = (float(np.log10(n + 1)) for n in (counts.total + counts.distinct, other_total + other_distinct))
    return joined.select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_known") + F.col("rare_known")).cast("long").alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_log") - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("likelihood") + F.col("log_others") + F.col("rare_log") - F.col("others") * other_words).alias("score"),
    )


def score_documents(documents: DataFrame, parts: int, part: int) -> DataFrame:
    """Train on all documents outside the held-out part and score every document."""
    training = documents.where(~held_out(F.col("doc_id"), parts, part))
    all_counts, counts = count_words(training)
    model = train(encode(training, counts), counts)
    return score_texts(documents, all_counts, counts, model)
