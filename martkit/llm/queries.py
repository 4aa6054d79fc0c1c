"""Corpus jobs over the tables of one folder.

Each job reads ``documents`` (and ``labels`` where it learns from them) from
``<sf_dir>/<table>.parquet`` and returns one row per document. Learned scores
come with held_out: whether the document was kept from the training.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import divergence, hmm, infill, jaccard, language, lines, mixing, packing, pieces, quality, simhash, toxicity
from martkit.llm.exact import DigestIndex
from martkit.llm.labels import labelled_texts
from martkit.llm.texts import held_out
from martkit.session import ensure_checkpoint_dir

#: Labelled texts that a classifier is fitted on, at most.
TOXICITY_SAMPLE = 10_000
QUALITY_SAMPLE = 4_000
THRESHOLD = 0.3
#: Token that ends each packed document.
END_OF_DOCUMENT = 2


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def _judged(scored: DataFrame, column: str, parts: int, part: int) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), parts, part).alias("held_out"),
        F.col(column).alias("score"),
        (F.col(column) >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each text is toxic."""
    docs = _documents(spark, sf_dir)
    model = toxicity.fit(labelled_texts(docs, _labels(spark, sf_dir), "toxic", 4, 2, TOXICITY_SAMPLE))
    return _judged(toxicity.score_toxicity(docs.select("doc_id", "text"), model), "toxicity", 4, 2)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stands for each text, from a new digest index."""
    index = DigestIndex(spark, f"{ensure_checkpoint_dir(spark)}/digests-{uuid.uuid4().hex}")
    return index.add(_documents(spark, sf_dir))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All texts without lines that occur before, and how many lines went."""
    return lines.drop_repeated_lines(_documents(spark, sf_dir).select("doc_id", "text"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of each whole text, and the text they decode to."""
    vocabulary = pieces.Vocabulary(pieces.default_vocabulary())
    encoded = pieces.encode_documents(_documents(spark, sf_dir).select("doc_id", "text"), vocabulary).drop("text")
    return pieces.decode_documents(encoded, vocabulary)


def likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each text under a hidden Markov model and under word frequencies."""
    scored = hmm.score_documents(_documents(spark, sf_dir), 7, 2)
    return scored.select("doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), *scored.columns[1:])


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each text."""
    docs = _documents(spark, sf_dir)
    vocabulary = pieces.Vocabulary(pieces.default_vocabulary())
    found = language.identify(docs.select("doc_id", "text"), language.train_outside(docs, vocabulary, 4, 2), vocabulary)
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def shingle_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return jaccard.near_duplicates(_documents(spark, sf_dir), words=3, percent=90)


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of the texts, and how they follow an edit."""
    return simhash.fingerprint_report(_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mixing.mix_report(_documents(spark, sf_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each text is of good quality."""
    docs = _documents(spark, sf_dir)
    model = quality.fit(labelled_texts(docs, _labels(spark, sf_dir), "quality", 5, 0, QUALITY_SAMPLE))
    return _judged(quality.score_quality(docs.select("doc_id", "text"), model), "quality", 5, 0)


def infill_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each text's fill-in-the-middle form and of the text rebuilt from it."""
    made = infill.fill_in_middle(_documents(spark, sf_dir))
    restored = infill.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which sources of a language differ most, and by which terms."""
    return divergence.source_divergence(_documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences."""
    packed = packing.pack_documents(_documents(spark, sf_dir), packing.default_tokenizer(), END_OF_DOCUMENT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
