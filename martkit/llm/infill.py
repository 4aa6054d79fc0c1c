"""Fill-in-the-middle examples: a text's middle moved behind its prefix and suffix.

A text is read as a run of units, single characters unless the caller names
another pattern. One match of (unit)* over the whole text keeps where every
repetition ended; this list gives the number of units and the place of any cut.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHARACTER = r"(?s:.)"

_CUTS = "struct<units: long, first: long, second: long>"


@lru_cache(maxsize=16)
def _repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*")


def cut_offsets(text: str, first: int, second: int, unit: str = CHARACTER) -> tuple[int, int, int]:
    """(units, lower cut, upper cut) of a text; cuts are offsets in characters.

    ``first`` and ``second`` are random numbers; modulo the number of places
    between units, they choose the cuts. ``unit`` must not match the empty text.
    """
    match = _repeated(unit).fullmatch(text)
    if match is None:
        raise ValueError("the unit pattern does not cover the text")
    ends = match.ends(1)
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    place = lambda units: ends[units - 1] if units else 0
    return len(ends), place(low), place(high)


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """The number-th unsigned 32-bit random number of a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20, unit: str = CHARACTER) -> DataFrame:
    """(doc_id, units, form, prefix_chars, middle_chars, output) of each document.

    ``percent`` of the texts are cut at two random places. Their output is
    <P>prefix<S>suffix<M>middle (form psm) or, for ``suffix_first_percent`` of
    them, <S>suffix<P>prefix<M>middle (spm). The rest stays as it is (plain), as
    do empty texts and those that contain one of the three markers; they have
    no prefix_chars or middle_chars.

    The choice follows from ``seed`` and doc_id alone, so reruns and repeated
    rows agree. A null text counts as empty; rows without doc_id share one draw.
    Other columns are left out. A text of n units takes memory for n offsets.
    """

    @F.arrow_udf(_CUTS)
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = zip(texts, first.to_pylist(), second.to_pylist(), strict=True)
        found = [cut_offsets(text.as_py(), a, b, unit) for text, a, b in rows]
        units, low, high = (pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ((), (), ())))
        return pa.StructArray.from_arrays([units, low, high], ["units", "first", "second"])

    draw = lambda number: _draw(F.col("doc_id"), seed, number)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = [F.contains("text", F.lit(marker)) for marker in (PREFIX, SUFFIX, MIDDLE)]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = texts.select("doc_id", "text", form.alias("form"), cuts("text", draw(0), draw(1)).alias("cut"))

    low, high = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.left("text", low))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", high + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", low + 1, high - low))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.units").alias("units"),
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.coalesce(output, F.col("text")).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    after = lambda marker: F.locate(marker, output)
    prefix_at, suffix_at, middle_at = after(PREFIX), after(SUFFIX), after(MIDDLE)
    part = lambda start, end: F.substring(output, start + 3, end - start - 3)
    middle = part(middle_at, F.length(output) + 1)
    return (
        F.when(form == "psm", F.concat(part(prefix_at, suffix_at), middle, part(suffix_at, middle_at)))
        .when(form == "spm", F.concat(part(prefix_at, middle_at), middle, part(suffix_at, prefix_at)))
        .otherwise(output)
    )
