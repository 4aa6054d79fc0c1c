"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import held_out, scratch_table


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, parts: int, part: int, most: int) -> DataFrame:
    """(text, label) of about ``most`` different labelled texts outside the held-out part.

    Texts are chosen by their hash, so a text that many documents share counts
    once; its label is the smallest that they carry. Null labels and empty
    texts teach nothing.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), parts, part))
    usable = scratch_table(usable.select("doc_id", F.col(label).cast("int").alias("label")))
    share = most / max(most, usable.count())
    texts = documents.select("doc_id", "text").where("length(text) > 0")
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return scratch_table(chosen.join(usable, "doc_id").groupBy("text").agg(F.min("label").alias("label")))
