"""SentencePiece vocabularies and exact encoding and decoding with them.

The best segmentation of a text maximises the sum of its pieces' scores. The
search walks over the text once and keeps only the part not yet decided: as
soon as all surviving paths run through one boundary, everything before it is
committed. Text without white space, of any length, thus needs memory for a
window of a few pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Pieces never run from a word into the space after it, nor over a line end.
_SEGMENT = re.compile(f" *[^ \n{SPACE}]+| +|\n|{SPACE}")
CACHED_SEGMENTS = 1 << 18
LONGEST_CACHED = 48
TEXTS_AT_ONCE = 250
NO_SPACE = "\x00"


def default_vocabulary(name: str = "piece_bpe_32k.model") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.scores = [model.get_score(i) for i in ids]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError("the vocabulary needs a piece for every byte")
        self.longest = max(map(len, self.pieces))
        self.special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}

    @cached_property
    def prefixes(self) -> dict[str, int]:
        """Every prefix of a piece, with the piece's id or -1."""
        found: dict[str, int] = {}
        for i, piece in enumerate(self.pieces):
            if i not in self.special:
                for end in range(1, len(piece)):
                    found.setdefault(piece[:end], -1)
                found[piece] = i
        return found

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        found = [b"" if i in self.special else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.byte_ids):
            found[i] = bytes([b])
        return found

    @cached_property
    def unknown_score(self) -> float:
        return min(s for i, s in enumerate(self.scores) if i not in self.special) - UNKNOWN_PENALTY

    def edges(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, piece) of every piece in a text, by start.

        A character that is no piece itself has the piece -1.
        """
        find, found, n = self.prefixes.get, [], len(text)
        for at in range(n):
            piece = find(text[at])
            found.append((at, at + 1, -1 if piece is None else piece))
            end = at + 2
            while piece is not None and end <= n:
                piece = find(text[at:end])
                if piece is not None and piece >= 0:
                    found.append((at, end, piece))
                end += 1
        return found

    def best_path(self, text: str) -> Iterator[list[int]]:
        """Runs of piece ids of the best segmentation, in order.

        Of equal scores, the path whose last piece is longest wins. A character
        without a piece becomes its UTF-8 bytes.
        """
        find, scores, unknown, n = self.prefixes.get, self.scores, self.unknown_score, len(text)
        never, room = float("-inf"), 4 * self.longest
        done = at = 0  # what lies before ``done`` is committed; the lists begin there
        best, start, used = [0.0], [0], [-1]
        while done < n:
            more = min(n - done, room + self.longest) + 1 - len(best)
            best += [never] * more
            start += [0] * more
            used += [-1] * more
            for at in range(at, min(n, done + room)):
                so_far = best[at - done]
                piece = find(text[at])
                score = so_far + (unknown if piece is None or piece < 0 else scores[piece])
                place = at + 1 - done
                if score > best[place]:
                    best[place], start[place], used[place] = score, at, -1 if piece is None else piece
                end = at + 2
                while piece is not None and end <= n:
                    piece = find(text[at:end])
                    if piece is not None and piece >= 0:
                        score = so_far + scores[piece]
                        place = end - done
                        if score > best[place]:
                            best[place], start[place], used[place] = score, at, piece
                    end += 1
            at += 1
            # Follow the surviving paths back to the boundary where they meet.
            alive = {done + i for i in range(at - done, len(best)) if best[i] > never}
            while len(alive) > 1:
                last = max(alive)
                alive.remove(last)
                alive.add(start[last - done])
            meet = alive.pop()
            if meet == done:
                room *= 2
                continue
            ids: list[int] = []
            last = meet
            while last > done:
                begin, piece = start[last - done], used[last - done]
                ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[begin:last].encode())]
                last = begin
            yield ids[::-1]
            del best[: meet - done], start[: meet - done], used[: meet - done]
            done = meet


class Codec(dict):
    """Encodes texts to piece ids and back, without loss.

    It is the table of known segments: segment -> place of its ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.ids, self.ends = array("i"), array("q", [0])

    def __missing__(self, segment: str) -> int:
        """Encode a new segment: a word after a space, a line end, or what follows the mark NO_SPACE."""
        if segment == NO_SPACE + SPACE:  # the character itself, not a space
            self.ids.extend(self.vocabulary.byte_ids[b] for b in SPACE.encode())
        else:
            text = segment[1:] if segment[:1] == NO_SPACE else segment if segment == "\n" else " " + segment
            for run in self.vocabulary.best_path(text.replace(" ", SPACE)):
                self.ids.extend(run)
        self.ends.append(len(self.ids))
        place = len(self.ends) - 2
        if len(segment) <= LONGEST_CACHED:
            self[segment] = place
        return place

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids, offsets of each text); a text gets a space in front, an empty one has no ids."""
        if len(self.ends) > CACHED_SEGMENTS:
            self.clear()
            self.ids, self.ends = array("i"), array("q", [0])
        places, counts = array("q"), [0]
        for text in texts:
            if text:
                places.extend(map(self.__getitem__, _segments(text)))
            counts.append(len(places))
        place, ends = np.array(places, np.int64), np.array(self.ends)
        length = ends[place + 1] - ends[place]
        after = np.concatenate([[0], np.cumsum(length)])
        at = np.arange(after[-1]) + np.repeat(ends[place] - after[:-1], length)
        return np.array(self.ids, np.int32)[at], after[counts]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.vocabulary.piece_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _segments(text: str) -> list[str]:
    """The parts of a text that no piece crosses, in the form that Codec reads."""
    if "  " in text or text[0] == " " or SPACE in text or NO_SPACE in text:
        return [NO_SPACE + part for part in _SEGMENT.findall(" " + text)]
    return text.replace("\n", f" \n {NO_SPACE}").split(" ")


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``ids``, the piece ids of the whole text (none for a null text)."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for texts in batches:
            for first in range(0, len(texts), TEXTS_AT_ONCE):  # each part is handed on before the next is made
                ids, offsets = codec.encode_all(texts[first : first + TEXTS_AT_ONCE].to_pylist())
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    return documents.withColumn("ids", encode("text"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` stand for."""

    table = pa.array(vocabulary.piece_bytes, pa.binary())

    def texts(ids: pa.Array) -> pa.Array:
        bounds = ids.offsets.to_numpy()
        pieces = pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), table.take(ids.flatten()))
        return pc.utf8_slice_codeunits(pc.binary_join(pieces, b"").cast(pa.string()), 1)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for first in range(0, len(ids), TEXTS_AT_ONCE):
                part = ids[first : first + TEXTS_AT_ONCE]
                yield texts(part.fill_null([]) if part.null_count else part)

    return encoded.withColumn("decoded", decode("ids"))
