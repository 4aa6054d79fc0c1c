"""Removal of repeated lines, also when they differ by a few characters.

Lines match when at most ``edits`` characters are inserted, deleted or replaced
between them. Such lines share one of ``edits + 1`` segments of the shorter
line, found in the longer one at nearly the same place; the join probes just
those substrings, by line length. Candidates are verified with an edit distance
that keeps only a band of the matrix, as bits of one number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.classes import linked_classes, shared_keys
from martkit.llm.texts import scratch_table

SHORTEST = 30


def segment_keys(line: Column, edits: int) -> Column:
    """Keys of a line; lines within ``edits`` of each other share at least one."""
    parts = edits + 1
    length = F.length(line)
    keys = []
    for shorter in range(edits + 1):  # by so many characters the other line is shorter
        other = length - shorter
        size = F.floor(other / parts).cast("int")
        longer_from = parts - other % parts  # the last segments are one longer
        for i in range(parts):
            begin = size * i + F.greatest(i - longer_from, F.lit(0)) + 1
            width = size + F.when(i >= longer_from, 1).otherwise(0)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(other, F.lit(i), F.substring(line, begin + shift, width)))
    return F.array(*keys)


def banded_distance(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two strings whose lengths differ by ``edits`` at most.

    Exact up to ``edits``; a larger result only says that the distance exceeds
    it. Bit i of a column's vectors stands for the row i - edits below the
    diagonal; ``up`` and ``down`` hold where the distance grows or falls from
    one row to the next.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    both = lambda x, y: x.bitwiseAND(y)
    either = lambda x, y: x.bitwiseOR(y)
    inverse = lambda x: x.bitwiseXOR(F.lit(full))

    def after(state: Column, char: Column, place: Column, letters: Column) -> Column:
        equal = sum((F.when(F.get(letters, place + bit) == char, 1 << bit).otherwise(0) for bit in range(width)), F.lit(0).cast("long"))

        def deltas(x: Column) -> Column:
            carried = (both(x, state["up"]) + state["up"]).bitwiseXOR(state["up"])
            return both(either(either(carried, x), state["down"]), F.lit(full))

        def moved(same: Column) -> Column:
            rise = both(either(state["down"], inverse(either(same, state["up"]))), F.lit(full))
            fall = both(same, state["up"])
            below = F.shiftright(same, 1)
            return F.struct(
                either(fall, inverse(either(below, rise))).alias("up"),
                both(below, rise).alias("down"),
                (state["distance"] + 1 - F.shiftright(same, width - 1)).alias("distance"),
            )

        return _let(_let(equal, deltas), moved)

    letters = F.concat(F.array_repeat(F.lit(""), edits), F.split(a, ""))
    zero = F.lit(0).cast("long")
    start = F.struct(F.lit(full - (1 << edits) + 1).cast("long").alias("up"), zero.alias("down"), F.lit(edits).cast("long").alias("distance"))
    chars = F.transform(F.split(b, ""), lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    # The band ends ``edits`` rows below the last character; its last column leads back up.
    rows = F.lit((1 << (2 * edits)) - 1).cast("long")
    surplus = F.length(a) - F.length(b) + edits
    back = lambda s: s["distance"] - _count_from(both(s["up"], rows), surplus, width) + _count_from(both(s["down"], rows), surplus, width)
    walk = lambda ls: F.aggregate(chars, start, lambda s, c: after(s, c["c"], c["i"], ls), back)
    return _let(letters, walk)


def _count_from(bits: Column, first: Column, width: int) -> Column:
    """Number of set bits at place ``first`` or above."""
    return sum((F.when(first <= i, F.shiftright(bits, i).bitwiseAND(1)).otherwise(0) for i in range(width)), F.lit(0).cast("long"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def common_prefix(a: Column, b: Column) -> Column:
    """Number of characters that two strings share at their start."""

    def shared(pair: Column) -> Column:
        steps = F.transform(F.reverse(F.sequence(F.lit(0), F.length(F.bin(pair["most"])))), lambda bit: F.pow(F.lit(2), bit).cast("int"))
        same = lambda at, step: F.substring(pair["a"], at + 1, step) == F.substring(pair["b"], at + 1, step)
        return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when((at + step <= pair["most"]) & same(at, step), step).otherwise(0))

    return _let(F.struct(a.alias("a"), b.alias("b"), F.least(F.length(a), F.length(b)).alias("most")), shared)


def line_distance(a: Column, b: Column, edits: int) -> Column:
    """``banded_distance`` of what two lines do not share at their ends."""

    def stripped(pair: Column) -> Column:
        rest = lambda side, shared: F.reverse(F.substring(pair[side], shared + 1, F.length(pair[side]))).alias(side)
        return _let(common_prefix(pair["a"], pair["b"]), lambda shared: F.struct(rest("a", shared), rest("b", shared)))

    def distance(pair: Column) -> Column:
        sizes = F.length(pair["a"]), F.length(pair["b"])
        return F.when(F.least(*sizes) == 0, F.greatest(*sizes).cast("long")).otherwise(banded_distance(pair["a"], pair["b"], edits))

    return _let(_let(_let(F.struct(a.alias("a"), b.alias("b")), stripped), stripped), distance)


def repeated_lines(documents: DataFrame, edits: int = 2, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, drop): for each document with repeats, whether each line goes.

    Equal rows of one doc_id get one result; one with different texts gets none.

    A line goes if an earlier document, or an earlier line of the same one,
    has a matching line; matches of matches count too. Lines under ``shortest``
    characters match equal lines only; empty lines always stay.
    """
    split = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    trimmed = F.btrim("line", F.lit(" \t\x0b\x0c\r"))
    keyed = split.select("doc_id", "at", trimmed.alias("line")).withColumn("id", F.when(F.length("line") > 0, F.xxhash64("line")))
    places = scratch_table(keyed.select("doc_id", "at", "id"))
    firsts = scratch_table(places.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first")))

    members = keyed.where(F.length("line") >= shortest).select(F.explode(segment_keys(F.col("line"), edits)).alias("key"), "id")
    shared = shared_keys(members)
    wanted = shared.select(F.explode(F.array("id", "leader")).alias("id")).distinct().join(firsts, "id")
    wanted = scratch_table(wanted.select("id", "first.doc_id", "first.at"))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted.groupBy("doc_id").agg(F.collect_set(F.struct("at", "id")).alias("w")), "doc_id")
    parts = found.select(F.split("text", "\n").alias("parts"), "w").select(F.explode(F.transform("w", lambda w: F.struct(w["id"].alias("id"), F.get("parts", w["at"]).alias("line")))).alias("l"))
    texts = scratch_table(parts.select("l.id", F.btrim("l.line", F.lit(" \t\x0b\x0c\r")).alias("line")).dropDuplicates(["id"]))

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a").join(texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
        near = both.where(F.abs(F.length("x") - F.length("y")) <= edits)
        return near.where(line_distance(F.col("x"), F.col("y"), edits) <= edits).select("a", "b")

    classes = linked_classes(shared, verify)
    placed = firsts.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    earliest = placed.groupBy("class_id").agg(F.min("first").alias("first"))
    kept_at = scratch_table(placed.drop("first").join(earliest, "class_id").select("id", "first"))
    judged = places.join(kept_at, "id", "left").select("doc_id", "at", F.coalesce(F.struct("doc_id", "at") != F.col("first"), F.lit(False)).alias("drop"))
    flags = judged.groupBy("doc_id").agg(F.max("drop").alias("any"), F.max("at").alias("last"), F.sort_array(F.collect_set(F.struct("at", "drop"))).alias("lines"))
    return scratch_table(flags.where("any AND size(lines) = last + 1").select("doc_id", F.col("lines.drop").alias("drop")))


def drop_repeated_lines(documents: DataFrame, edits: int = 2, shortest: int = SHORTEST) -> DataFrame:
    """``documents`` with repeated lines taken out of text, and removed_lines.

    Every row is returned; a text may become empty. A null text stays null. The
    smallest doc_id keeps a line, in every equal row of that document. Rows
    without doc_id, and those that share one but differ in text, lose no lines.
    """
    drops = repeated_lines(documents, edits, shortest).withColumnsRenamed({"doc_id": "__id", "drop": "__drop"})
    joined = documents.join(drops, F.col("doc_id") == F.col("__id"), "left")
    found = F.col("__drop").isNotNull()
    parts = F.filter(F.split("text", "\n"), lambda line, i: ~F.coalesce(F.get("__drop", i), F.lit(False)))
    text = F.when(found, F.array_join(parts, "\n")).otherwise(F.col("text"))
    columns = [text.alias("text") if c == "text" else documents[c] for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, F.when(found, F.size(F.filter("__drop", lambda d: d))).otherwise(0).alias("removed_lines"))
