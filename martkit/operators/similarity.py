"""Set-similarity join: all pairs of word sets with Jaccard similarity >= t.

Exact prefix filtering: words are ordered by ascending document frequency,
so each set's first ``|s| - ceil(t |s|) + 1`` words (its prefix) are its
rarest. Two sets reaching the threshold must share a prefix word, so
candidates are only the pairs meeting under a shared prefix word, further
cut by the length bound ``|small| >= ceil(t |large|)``. Every candidate is
then verified exactly. Because prefixes hold rare words, the groups that
meet under one word stay small.

A word that is still in many prefixes is split: its sets are spread over
``m = ceil(size / block_size)`` blocks, every set is sent to the ``m`` block
pairs it belongs to, and each (word, block pair) is joined in its own task.
No task then sees more than two blocks, whatever the group size, and every
pair is still met exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.relational import bounded_broadcast

WORD_SPLIT = r"[^\p{L}\p{N}]+"


def word_set(text: str) -> F.Column:
    """Distinct words of the lower-cased text, split on non-letters/digits."""
    words = F.split(F.lower(F.col(text)), WORD_SPLIT)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))


DEFAULT_BLOCK_SIZE = 2048
# Distinct words above which word tables are joined by shuffle, not broadcast.
MAX_VOCABULARY = 2_000_000


def similar_sets(
    sets: DataFrame, id_col: str, words_col: str, threshold: float, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """(id_a < id_b, similarity) for set pairs with Jaccard >= ``threshold``.

    ``sets`` has one row per distinct set (``id_col`` unique).
    """
    t = float(threshold)
    exploded = sets.select(id_col, F.explode(words_col).alias("word"))
    # One row per distinct word: broadcast within a checked bound, so a word
    # found in most sets is not a hot join key.
    freq = bounded_broadcast(exploded.groupBy("word").agg(F.count(F.lit(1)).alias("df")), MAX_VOCABULARY, True)
    ordered = (
        exploded.join(freq, "word")
        .groupBy(id_col)
        .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("_ord"))
        .select(id_col, F.transform("_ord", lambda x: x["word"]).alias("words"))
    )
    n = F.size("words")
    prefix_len = n - F.ceil(F.lit(t) * n) + 1
    prefixes = ordered.select(
        id_col, "words", n.alias("n"), F.explode(F.slice("words", 1, prefix_len)).alias("token")
    )
    group = bounded_broadcast(
        prefixes.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).alias("_m")), MAX_VOCABULARY, True
    )
    blocked = prefixes.join(group, "token").withColumn("_blk", F.pmod(F.xxhash64(F.col(id_col)), F.col("_m")))
    # Each set joins every block pair (its block, j); the pair key is ordered.
    paired = blocked.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_m") - 1))).select(
        "*", F.least("_blk", "_j").alias("_lo"), F.greatest("_blk", "_j").alias("_hi")
    )
    a = paired.select(
        F.col(id_col).alias("id_a"), F.col("words").alias("w_a"), F.col("n").alias("n_a"),
        F.col("_blk").alias("blk_a"), "token", "_lo", "_hi",
    )
    b = paired.select(
        F.col(id_col).alias("id_b"), F.col("words").alias("w_b"), F.col("n").alias("n_b"),
        F.col("_blk").alias("blk_b"), "token", "_lo", "_hi",
    )
    # A pair meets in the task of its own two blocks only.
    own = (F.least("blk_a", "blk_b") == F.col("_lo")) & (F.greatest("blk_a", "blk_b") == F.col("_hi"))
    cand = (
        a.join(b, ["token", "_lo", "_hi"])
        .where(own)
        .where(F.col("id_a") < F.col("id_b"))
        .where(
            (F.least("n_a", "n_b") >= F.ceil(F.lit(t) * F.greatest("n_a", "n_b")))
        )
        .select("id_a", "id_b", "w_a", "w_b")
        .dropDuplicates(["id_a", "id_b"])
    )
    inter = F.size(F.array_intersect("w_a", "w_b"))
    union = F.size(F.array_union("w_a", "w_b"))
    return cand.select("id_a", "id_b", (inter / union).alias("similarity")).where(F.col("similarity") >= t)


def near_duplicate_texts(texts: DataFrame, text_col: str, threshold: float = 0.8) -> DataFrame:
    """(text_a < text_b by bytes, similarity) for distinct texts whose word
    sets differ and have Jaccard similarity >= ``threshold``."""
    distinct_texts = texts.where(F.col(text_col).isNotNull()).select(text_col).distinct()
    with_sets = distinct_texts.select(text_col, word_set(text_col).alias("ws")).where(F.size("ws") > 0)
    keyed = with_sets.withColumn("set_key", F.array_sort("ws"))
    # The sorted word array itself identifies a set, so no hash can collide.
    sets = keyed.select("set_key").distinct().select(F.col("set_key").alias("set_id"), F.col("set_key").alias("ws"))
    pairs = similar_sets(sets, "set_id", "ws", threshold)
    ma = keyed.select(F.col("set_key").alias("id_a"), F.col(text_col).alias("x"))
    mb = keyed.select(F.col("set_key").alias("id_b"), F.col(text_col).alias("y"))
    joined = pairs.join(ma, "id_a").join(mb, "id_b")
    return joined.select(
        F.least("x", "y").alias("text_a"), F.greatest("x", "y").alias("text_b"), "similarity"
    )
