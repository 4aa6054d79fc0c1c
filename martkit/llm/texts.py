"""Whole-text helpers: scratch tables, word hashes and word-shingle sets.

Words are maximal runs of characters other than space, tab and the line
separators 0x0A to 0x0D; A-Z is lower-cased. Hashes are computed column-wise
over the UTF-8 bytes of an Arrow batch, about a megabyte at a time, so memory
does not grow with the batch or with the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import ensure_checkpoint_dir

SPACES = r"\x20\x09-\x0D"
WORD = rf"[^{SPACES}]+"
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats none of the
    work before them.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part of ``parts`` hash parts."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """1, b, b^2, ... modulo 2^64."""
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = powers(4096)


def utf8_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of whole texts of about a megabyte."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, offsets of each text's words) for runs of texts."""
    for first, raw, offsets in utf8_chunks(column):
        solid = ~_IS_SPACE[raw]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        at_text_start = offsets[:-1][np.diff(offsets) > 0]
        begins[at_text_start] = solid[at_text_start]
        place = np.flatnonzero(solid)
        word_at = np.flatnonzero(begins[place])
        if not len(word_at):
            yield first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
            continue
        length = np.diff(word_at, append=len(place))
        within = np.arange(len(place)) - np.repeat(word_at, length)
        scale = _POWERS if length.max() <= len(_POWERS) else powers(int(length.max()))
        codes = _BYTE_CODE[raw[place]] * scale[within]
        yield first, mix(np.add.reduceat(codes, word_at)), np.searchsorted(place[word_at], offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``words`` consecutive words.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    scale = powers(words + 1)[1:]
    for _, hashes, offsets in word_hashes(column):
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            joined += hashes[i : i + len(joined)] * scale[i]
        joined = mix(joined)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                yield mix(np.sum(hashes[a:b] * scale[: b - a], dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
