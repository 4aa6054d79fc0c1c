"""Exact duplicates, found with a persistent index of text digests.

The index is a Parquet table with one row per different text, bucketed and
sorted by the text's SHA-256 digest. New documents are reduced to digests,
their groups are sort-merge anti-joined with the index, and what it lacks is
appended, so no earlier text is read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martkit.llm.texts import scratch_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


class DigestIndex:
    """The digests of all texts seen so far, kept in the folder ``path``.

    Opening the same path again, also in another session, continues the index.
    One job at a time may add to it. ``buckets`` is fixed when it is created and
    kept beside the data; opening it with another number is an error. Choose it
    so that a bucket of the final index fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        settings = f"{path.rstrip('/')}_settings"
        try:
            created_with = spark.read.parquet(settings).first()["buckets"]
        except AnalysisException:  # a new index
            created_with = buckets
            spark.createDataFrame([(buckets,)], "buckets int").write.parquet(settings)
        if created_with != buckets:
            raise ValueError(f"the index has {created_with} buckets, not {buckets}")
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, batch: str | None = None) -> DataFrame:
        """Add ``documents``; return what became of each of them.

        Name a ``batch`` that may have to run again: texts that an earlier run of
        the same batch added are still new to it, so a repeated run returns what
        the first one did.

        Texts are equal when they are identical without white space; a null
        text counts as empty. One row per document: doc_id; keep_id, the
        document that stands for the text (an earlier one if the index had it,
        else the one with the most code points, then the smallest doc_id);
        group_size, how many of ``documents`` share the text; kept; and
        text_sha256. Rows that repeat a doc_id share its result.
        """
        text = F.coalesce("text", F.lit(""))
        digests = scratch_table(
            documents.select(
                F.col("doc_id").cast("long").alias("doc_id"),
                F.length(text).alias("n_chars"),
                F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
            )
        )
        best = F.min(F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id"))["doc_id"]
        groups = scratch_table(digests.groupBy("digest").agg(best.alias("first_id"), F.count("*").alias("group_size")))

        known = self.read()
        own = F.coalesce(F.col("batch") == F.lit(batch), F.lit(False))
        old = groups.join(known.hint("merge"), "digest").select("digest", "group_size", "keep_id", own.alias("fresh"), F.lit(True).alias("stored"))
        new = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", "group_size", F.col("first_id").alias("keep_id"))
        placed = scratch_table(old.unionByName(new.withColumn("fresh", F.lit(True)), allowMissingColumns=True))
        fresh = placed.where("stored IS NULL").select("digest", "keep_id", F.lit(batch).cast("string").alias("batch"))
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)

        # Both sides are shuffled plainly here, so that Spark can split a digest that very many rows share.
        return digests.join(placed, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("fresh") & F.col("doc_id").eqNullSafe(F.col("keep_id")), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
