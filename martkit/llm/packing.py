"""Packing of tokenized documents into training sequences of even cost.

Attention within a document costs time in proportion to the square of its
length, so sequences with equally many tokens may differ in cost. Documents are
dealt longest first, each to the sequence of the lowest cost so far that still
has room. A document that fits nowhere is cut to fill the room that is left.
Each task packs the documents it reads, some millions of tokens at a time: no
row is shuffled, and memory depends on neither the table nor its partitions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Cost of attention per squared token, against 1 per token for all else; this suits a model about 4,096 wide.
ATTENTION_COST = 1 / 24576
#: Tokens packed at once.
TOKENS_AT_ONCE = 1 << 22
CACHED_WORDS = 1 << 20
CHARACTERS_AT_ONCE = 1 << 20
LONGEST_CACHED = 64

_PIECE = {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids as little-endian unsigned 32-bit numbers, for tokenizers that never join words.

    White space must end a token and have none of its own; each different word
    is then encoded once and remembered.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; all texts' words are held at once."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        for space in "\t\n\x0b\x0c\r":
            texts = [text.replace(space, " ") for text in texts]
        words = [text.split(" ") for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(new, found, strict=True))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > LONGEST_CACHED:
                del self.known[word]
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder that a worker process keeps for its later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(definition)


def _runs_of_texts(column: pa.Array) -> Iterator[list[str]]:
    """All texts in runs of about ``CHARACTERS_AT_ONCE``; null counts as empty."""
    held, size = [], 0
    for text in column:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= CHARACTERS_AT_ONCE:
            yield held
            held, size = [], 0
    yield held


def capacities(tokens: int, longest: int) -> np.ndarray:
    """Lengths of the sequences that ``tokens`` fill without padding.

    All have the length ``longest`` but the last few, which are powers of two.
    """
    rest = tokens % longest
    return np.array([longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1], dtype=np.int64)


def assign(lengths: np.ndarray, longest: int, attention: float = ATTENTION_COST) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of the pieces that fill all sequences.

    Longer documents come first; equal ones keep their order. Each goes to the
    cheapest sequence with room for it, or in part to the cheapest with any.
    """
    room = capacities(int(lengths.sum()), longest)
    used, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    whole = [(document, start, longest) for document, n in enumerate(lengths.tolist()) for start in range(0, n - longest + 1, longest)]
    rest = [(document, n - n % longest, n % longest) for document, n in enumerate(lengths.tolist()) if n % longest]
    placed = []
    for document, start, length in whole + sorted(rest, key=lambda piece: -piece[2]):
        while length:
            fits = room >= length
            fits = fits if fits.any() else room > 0
            sequence = int(np.where(fits, cost, np.inf).argmin())
            part = min(length, int(room[sequence]))
            placed.append((document, start, part, sequence, int(used[sequence])))
            used[sequence] += part
            room[sequence] -= part
            cost[sequence] += part + attention * part * part
            start, length = start + part, length - part
    return placed


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, longest: int = 4096, attention: float = ATTENTION_COST, tokens_at_once: int = TOKENS_AT_ONCE
) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of each piece of a document.

    ``tokenizer`` is the path of a tokenizer file that splits at white space and
    drops it. ``end_id`` ends every document; a null or empty text has just this
    token. ``ids`` holds 4 bytes a token, ready to be written to a token file in
    the order of sequence_id and offset. ``start`` is the piece's place in its
    document of ``doc_tokens`` tokens.

    Sequences have ``longest`` tokens and no padding. Only the last few of every
    ``tokens_at_once``, and of every partition, are shorter, with a power of two
    tokens. Repeated rows are packed each for itself, doc_id may be null, and
    other columns are left out. Sequence ids follow from the place of rows in
    partitions, so the input must come from files or a checkpoint, not from a
    shuffle whose order may change when an executor is lost.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder, end = _encoder(definition.value), np.array([end_id], dtype="<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        ids, keys, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first, ids, keys, held
            lengths = np.array([len(i) // 4 for i in ids], dtype=np.int64)
            pieces = assign(lengths, longest, attention)
            document, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
            cut = pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, *_ in pieces], pa.binary())
            columns = [pa.array(keys, key_type).take(pa.array(document)), start, length, cut, lengths[document], sequence + first, offset]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", *_PIECE])
            first += int(sequence.max()) + 1
            ids, keys, held = [], [], 0

        for batch in batches:
            key_type = batch["doc_id"].type
            encoded = chain.from_iterable(map(encoder.encode, _runs_of_texts(batch["text"])))
            for key, found in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                ids.append(found + end)
                keys.append(key)
                held += len(ids[-1]) // 4
                if held >= tokens_at_once:
                    yield from packed()
        if ids:
            yield from packed()

    key = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(f"{name} {kind}" for name, kind in {"doc_id": key, **_PIECE}.items())
    return documents.select("doc_id", "text").mapInArrow(run, schema)
