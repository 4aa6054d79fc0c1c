"""SimHash fingerprints of 128 bits and the search for near ones.

A text's terms are its pairs of neighbouring words, weighted by their length.
Each term's hash votes on every bit, for 1 or against it, and the majority
sets the bit; the share of equal bits then follows the angle between two texts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.classes import linked_classes, shared_keys
from martkit.llm.texts import SPACES, scratch_table

BITS = 128
#: Most texts with one changed word stay within so many bits; unrelated ones differ in about 64.
RADIUS = 10
#: Parts that the documents are dealt to in order of their ids.
STRETCHES = 1 << 12
_PAIR_OF_BITS = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and fingerprint (32 hex digits) of each row of (keys, text).

    The keys must tell rows apart. A text without words has fingerprint 0.
    """
    words = F.split(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), f"[{SPACES}]+")
    paired = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    terms = texts.select(*keys, words.alias("words")).select(*keys, F.explode(paired).alias("t"))
    weighed = terms.select(
        *keys,
        (F.length("t.a") + F.coalesce(F.length("t.b"), F.lit(0))).cast("long").alias("w"),
        F.xxhash64("t.a", "t.b").alias("h0"),
        F.xxhash64("t.b", "t.a", F.lit(1)).alias("h1"),
    )
    # One sum counts the votes for two bits, in its upper and its lower half.
    votes = [
        F.sum(F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(_PAIR_OF_BITS) * F.col("w")).alias(f"v{half}_{bit}")
        for half in (0, 1)
        for bit in range(32)
    ]
    counted = weighed.groupBy(*keys).agg(F.sum("w").alias("w"), *votes)

    def word(half: int, upper: bool) -> Column:
        """32 bits of the fingerprint as 8 hex digits."""
        value = F.lit(0).cast("long")
        for bit in range(32):
            packed = F.col(f"v{half}_{bit}")
            yes = F.shiftrightunsigned(packed, 32) if upper else packed.bitwiseAND((1 << 32) - 1)
            value = value + F.when(2 * yes > F.col("w"), F.lit(1 << bit)).otherwise(0)
        return F.lpad(F.lower(F.hex(value)), 8, "0")

    return counted.select(*keys, F.concat(*[word(half, upper) for half in (0, 1) for upper in (True, False)]).alias("fingerprint"))


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    parts = [
        F.bit_count(F.conv(F.substring(a, at, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(b, at, 8), 16, 10).cast("long")))
        for at in range(1, 33, 8)
    ]
    return sum(parts[1:], parts[0])


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(id, class_id) of fingerprints that chains of others within ``radius`` reach.

    class_id is the smallest fingerprint of its class.

    The bits are cut into radius + 2 blocks. ``radius`` differing bits leave at
    least two blocks equal, so there is one table for each pair of blocks, with
    these moved to the front as its key. No pair within the radius is missed.
    """
    blocks = radius + 2
    if not 0 <= radius <= BITS - 2:
        raise ValueError(f"the radius must be from 0 to {BITS - 2}")
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    block = lambda b: F.substring("bits", 1 + cuts[b], cuts[b + 1] - cuts[b])
    tables = [F.xxhash64(F.lit(i), block(a), block(b)) for i, (a, b) in enumerate(combinations(range(blocks), 2))]
    bits = F.concat(*[F.lpad(F.conv(F.substring("fingerprint", at, 8), 16, 2), 32, "0") for at in range(1, 33, 8)])
    # Numbers stand for the fingerprints in the tables, which hold each one many times.
    numbered = scratch_table(prints.select("fingerprint").distinct().withColumn("id", F.monotonically_increasing_id()))
    members = numbered.withColumn("bits", bits).select(F.explode(F.array(*tables)).alias("key"), "id")

    def verify(pairs: DataFrame) -> DataFrame:
        side = lambda end, name: numbered.select(F.col("id").alias(end), F.col("fingerprint").alias(name))
        both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
        return both.where(differing_bits(F.col("x"), F.col("y")) <= radius).select("a", "b")

    classes = linked_classes(shared_keys(members), verify).join(numbered, "id")
    smallest = classes.groupBy("class_id").agg(F.min("fingerprint").alias("smallest"))
    return classes.join(smallest, "class_id").select(F.col("fingerprint").alias("id"), F.col("smallest").alias("class_id"))


def _stretches(ids: DataFrame) -> list[int]:
    """Ascending first ids of up to ``STRETCHES`` stretches with about as many documents each."""
    shares = [i / STRETCHES for i in range(1, STRETCHES)]
    lowest, cuts = ids.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 8 * STRETCHES)).first()
    return [] if lowest is None else sorted({lowest, *cuts})


def _stretch_of(doc_id: Column, starts: list[int]) -> Column:
    """Number of the stretch that an id lies in, by binary search."""
    known = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(starts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(known, at + step) <= doc_id, step).otherwise(0))


def spliced_texts(documents: DataFrame) -> DataFrame:
    """(stretch, doc_id, next_id, n_chars, text, edited) for measuring the fingerprints.

    ``edited`` is the text with its last half replaced by as many characters
    from the start of the next document, or all it has; the first document
    follows the last one. Of rows that share a doc_id, the first text in order counts.

    Texts are shuffled once, by stretches of ids. The first document of each
    stretch is also sent to the one before, whose last document it follows.
    """
    docs = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    starts = _stretches(docs.select("doc_id")) or [0]
    placed = docs.withColumn("stretch", _stretch_of(F.col("doc_id"), starts))
    first = F.col("doc_id") == F.get(F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), F.col("stretch"))
    own = F.struct("stretch", F.lit(False).alias("follows"))
    before = F.struct(F.pmod(F.col("stretch") - 1, F.lit(len(starts))).alias("stretch"), F.lit(True).alias("follows"))
    sent = placed.select("doc_id", "text", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))).alias("to"))
    group = Window.partitionBy("stretch").orderBy("follows", "doc_id", "text")
    ordered = sent.select("to.stretch", "to.follows", "doc_id", "text")
    repeats = (F.lag("doc_id").over(group) == F.col("doc_id")) & (F.lag("follows").over(group) == F.col("follows"))
    single = ordered.withColumn("repeats", F.coalesce(repeats, F.lit(False))).where("NOT repeats")
    after = single.withColumns({"next_id": F.lead("doc_id").over(group), "next_text": F.lead("text").over(group)}).where("NOT follows")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.left("text", size - half), F.left("next_text", half))
    return after.select("stretch", "doc_id", "next_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))


def fingerprint_report(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of all documents and how they follow an edit.

    One row per document: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (share of bits equal to the
    edited text's and the next document's), and near_class, the smallest doc_id
    that steps of at most ``radius`` bits reach. A null text counts as empty;
    rows without doc_id have no place in the order and are left out. Rows that
    share a doc_id give one row.
    """
    spliced = spliced_texts(documents)
    both = F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))))
    facts = ["stretch", "doc_id", "next_id", "n_chars", "edited_sha256"]
    texts = spliced.select("stretch", "doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), both.alias("t"))
    prints = fingerprints(texts.select(*facts, "t.is_edited", "t.text"), [*facts, "is_edited"])
    one = lambda edited: F.max(F.when(F.col("is_edited") == edited, F.col("fingerprint")))
    found = scratch_table(prints.groupBy(*facts).agg(one(False).alias("fingerprint"), one(True).alias("edited_fingerprint")))

    classes = near_fingerprints(found, radius).withColumnRenamed("id", "fingerprint")
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).join(classes, "fingerprint", "left")
    first = first.withColumn("class_id", F.coalesce("class_id", "fingerprint"))
    near = scratch_table(first.join(first.groupBy("class_id").agg(F.min("first_doc").alias("near_class")), "class_id").select("fingerprint", "near_class"))

    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    alike = lambda other: 1 - differing_bits(F.col("fingerprint"), F.col(other)) / BITS
    return (
        found.join(following, "next_id")
        .join(near, "fingerprint")
        .select(
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            alike("edited_fingerprint").alias("near_edited"), alike("next_fingerprint").alias("near_next"), "near_class",
        )
    )
