"""Mixing sources to target weights by hash thresholds.

Every source gets a share of all words by its weight, but at most a given
multiple of its own words; what a source cannot take is shared out again. A
source's documents are taken whole as often as its target allows, and a hashed
part of them once more. The threshold of that part is read from a histogram of
words by hash bucket and refined inside its boundary bucket only, so no
documents are sorted and a later run takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.texts import WORD, scratch_table
from martkit.operators.edits import dense_row_numbers

HASH_BITS = 60
LEVEL_BITS = 12


def text_size(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit("mix")).bitwiseAND((1 << HASH_BITS) - 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) from a table (source, size).

    Sources in code-point order, null last, take ``weights`` in turn. Targets
    add up to all words, and none exceeds ``most`` times its source's words.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.isnull("source"))
    ranked = dense_row_numbers(totals, ["unnamed", "source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = scratch_table(ranked.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("limit")))
    level = 0.0  # words per unit of weight; rises until no further source is full
    while True:
        full = F.col("weight") * level > F.col("limit")
        left, open_weight = ranked.agg(
            F.sum("source_size") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight or left / open_weight <= level:
            return ranked.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))
        level = left / open_weight


def mixing_plan(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """(source, source_size, target, rounds, cut): how to take each source.

    A document is taken ``rounds`` times, and once more if its hash is below
    ``cut``. One row per source.
    """
    sized = scratch_table(documents.select("source", text_size(F.col("text")).alias("size"), _draw(F.col("doc_id")).alias("draw")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sized, weights, most).withColumn("rounds", rounds.cast("int"))
    # before: words of the documents whose hash lies under the boundary bucket
    cuts = scratch_table(
        targets.select("*", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("before"))
    )
    bits = 0
    while True:
        bits += LEVEL_BITS
        inside = sized.join(cuts.select(F.col("source").alias("of"), F.col("bucket").alias("parent")), F.col("source").eqNullSafe(F.col("of")))
        inside = inside.where(F.shiftright("draw", HASH_BITS - bits + LEVEL_BITS) == F.col("parent"))
        histogram = inside.groupBy("source", F.shiftright("draw", HASH_BITS - bits).alias("next_bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("members")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("next_bucket"))
        reached = histogram.withColumn("upto", upto).withColumnRenamed("source", "of")
        # The boundary is the first bucket that passes the rest, or the last one.
        step = cuts.drop("words", "members").join(reached, F.col("source").eqNullSafe(F.col("of"))).withColumn("over", F.col("before") + F.col("upto") > F.col("rest"))
        order = F.struct(~F.col("over"), F.when(F.col("over"), F.col("next_bucket")).otherwise(-F.col("next_bucket")))
        chosen = step.groupBy("source").agg(
            F.min_by(F.struct("source_size", "target", "rounds", "rest", "before", "next_bucket", "upto", "words", "members"), order).alias("b")
        )
        cuts = scratch_table(
            chosen.select(
                "source", "b.source_size", "b.target", "b.rounds", "b.rest", F.col("b.next_bucket").alias("bucket"),
                (F.col("b.before") + F.col("b.upto") - F.col("b.words")).alias("before"), "b.words", "b.members",
            )
        )
        if bits == HASH_BITS or (cuts.agg(F.max("members")).first()[0] or 0) <= 1:
            break
    nearer = F.col("before") + F.col("words") - F.col("rest") < F.col("rest") - F.col("before")
    cut = F.shiftleft(F.col("bucket") + F.when(nearer, 1).otherwise(0), HASH_BITS - bits)
    return scratch_table(cuts.select("source", "source_size", "target", "rounds", cut.alias("cut")))


def copies(documents: DataFrame, plan: DataFrame) -> Column:
    """How often the mix takes a document, for ``documents`` joined with ``plan``."""
    return plan["rounds"] + F.when(_draw(documents["doc_id"]) < plan["cut"], 1).otherwise(0)


def mix_report(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document.

    Null sources form one source. Empty texts have size 0 and count for
    nothing. Repeated rows are drawn together.
    """
    docs = documents.select("doc_id", "source", "text")
    plan = mixing_plan(docs, weights, most)
    return docs.join(plan, docs["source"].eqNullSafe(plan["source"])).select(
        docs["doc_id"], docs["source"], text_size(docs["text"]).alias("size"), "source_size", "target", copies(docs, plan).alias("copies")
    )


def mix_documents(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    plan = mixing_plan(documents, weights, most)
    joined = documents.join(plan, documents["source"].eqNullSafe(plan["source"])).where(copies(documents, plan) > 0)
    repeats = F.explode(F.array_repeat(F.lit(1), copies(documents, plan)))
    return joined.select(*[documents[c] for c in documents.columns], repeats.alias("__copy")).drop("__copy")
