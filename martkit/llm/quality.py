"""Text quality by the votes of similar labelled texts.

Texts become hashed counts of three neighbouring bytes, projected on the main
directions of the labelled sample (latent semantic analysis), next to the share
of repeated words. The sample's vectors go to every task, which compares them
with its documents in blocks by exact cosine products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import utf8_chunks, word_hashes

FEATURES = 4096
BLOCK = 256
REPETITION_WEIGHT = 2.0


@dataclass
class Neighbours:
    """Directions, and the unit vectors and labels of the labelled texts."""

    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of unit rows of hashed byte triples, damped by the logarithm."""
    for _, raw, offsets in utf8_chunks(column):
        for first in range(0, len(offsets) - 1, BLOCK):
            ends = offsets[first : first + BLOCK + 1]
            own = raw[ends[0] : ends[-1]].astype(np.uint32)
            triple = (own[:-2] << 16) + (own[1:-1] << 8) + own[2:] if len(own) > 2 else np.zeros(0, np.uint32)
            slot = ((triple * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
            row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            inside = row[: len(slot)] == row[2:] if len(own) > 2 else np.zeros(0, bool)
            counts = np.bincount((row[: len(slot)] * FEATURES + slot)[inside], minlength=(len(ends) - 1) * FEATURES)
            yield _unit(np.log1p(counts.reshape(-1, FEATURES)).astype(np.float32))


def repetition(column: pa.Array) -> np.ndarray:
    """Share of each text's words that equal the word before."""
    found = [np.zeros(0)]
    for _, words, offsets in word_hashes(column):
        same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
        inner = same[offsets[1:]] - same[np.minimum(offsets[:-1] + 1, offsets[1:])]
        found.append(inner / np.maximum(np.diff(offsets), 1))
    return np.concatenate(found)


def _vectors(block: np.ndarray, directions: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    return _unit(np.hstack([_unit(block @ directions), REPETITION_WEIGHT * repeated[:, None].astype(np.float32)]))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def main_directions(rows: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """The ``dimensions`` directions along which ``rows`` vary most.

    Found by applying the rows and their transpose to a few more random
    directions over and over, so that no square matrix of the features is made.
    """
    found = np.random.default_rng(7).standard_normal((rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(rounds):
        found, _ = np.linalg.qr(rows.T @ (rows @ found))
    projected = (rows @ found).astype(np.float64)
    sizes, turns = np.linalg.eigh(projected.T @ projected)
    return (found @ turns[:, np.argsort(-sizes)[:dimensions]]).astype(np.float32)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for block in features(batch["text"]) for row in block]
        columns = [pa.array(rows, pa.binary()), pa.array(repetition(batch["text"]), pa.float64()), batch["label"]]
        yield pa.RecordBatch.from_arrays(columns, ["features", "repeated", "label"])


def fit(labelled: DataFrame, dimensions: int = 64) -> Neighbours:
    """Fit on a table (text, label) whose number of rows the caller bounds.

    The driver holds 16 KiB for each row, however long its text.
    """
    table = labelled.mapInArrow(_sample_features, "features binary, repeated double, label int").orderBy("features", "label").toArrow()
    rows = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    directions = main_directions(rows, dimensions)
    vectors = np.concatenate([np.zeros((0, dimensions + 1), np.float32)] + [
        _vectors(rows[i : i + BLOCK], directions, table["repeated"].to_numpy()[i : i + BLOCK]) for i in range(0, len(rows), BLOCK)
    ])
    return Neighbours(directions, vectors, table["label"].to_numpy().astype(np.float32))


def votes(column: pa.Array, model: Neighbours, neighbours: int) -> np.ndarray:
    """Share of label 1 among each text's nearest labelled texts, weighted by similarity.

    Texts as near as the last of the ``neighbours`` all vote.
    """
    found = [np.zeros(0)]
    overall = float(model.labels.mean()) if len(model.labels) else 0.5
    k = min(neighbours, len(model.labels))
    repeated, done = repetition(column), 0
    for block in features(column):
        own = repeated[done : done + len(block)]
        done += len(block)
        if not k:
            found.append(np.full(len(block), overall))
            continue
        alike = _vectors(block, model.directions, own) @ model.vectors.T
        last = np.partition(alike, -k, axis=1)[:, -k, None]
        weight = np.where(alike >= last, np.maximum(alike, 0), 0) ** 8
        total = weight.sum(axis=1)
        share = weight @ model.labels / np.maximum(total, 1e-12)
        found.append(np.where(total > 1e-12, share, overall))
    return np.clip(np.concatenate(found), 0, 1)


def score_quality(documents: DataFrame, model: Neighbours, neighbours: int = 15) -> DataFrame:
    """``documents`` with quality from 0 to 1.

    A text too short for a byte triple, or null, gets the share of label 1 in
    the sample, or 0.5 if that is empty. Every row gets a score of its own,
    equal texts the same one. An existing column ``quality`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(votes(texts, shared.value, neighbours), pa.float64())

    return documents.withColumn("quality", score("text"))
