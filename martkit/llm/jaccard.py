"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of
distinct shingles. The join is exact and works on parity sketches:

- Sizes fall into bands so wide that linked sets lie in one band or in two
  neighbouring ones. A band limits the symmetric difference of linked sets to
  some d.
- A set is dealt by hash into blocks; each shingle flips one bit of its block's
  sketch. Differing bits never outnumber differing shingles, so at least
  (blocks - d) blocks of two linked sets are equal.
- Blocks with few shingles are equal by chance. There are enough blocks that at
  least d + c of them are well filled, hence linked sets share c well-filled
  ones. As all but d of a set's well-filled blocks are shared, c are also among
  the first d + c of both sets in any common order, and a set offers only these.
  A set with fewer well-filled blocks offers all its blocks.
- A set with fewer than c equal blocks is linked with nothing: texts that share a
  passage only are left out before their texts are fetched.
- Equal blocks give candidates, which are verified on the texts.
- Edited copies of one text share most blocks, also where they are too far from
  each other to link. They are told apart by their difference from that text:
  linked sets have much of it in common, so the rarest parts of it meet.

Blocks have 2^58 bits, nearly all zero, so a block's sketch is kept as the XOR
of a code for each set bit. Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.classes import linked_classes, shared_keys, within_groups
from martkit.llm.texts import mix, scratch_table, shingle_sets

_MOST_FILLED = 6
_MOST_COMMON = 8
#: Lowest bits of a key: twice the least number of common keys, and the parity of the band.
_BAND_BITS = 31
#: Groups of a key up to this size are compared pair by pair, which is less work than taking differences.
_FEW = 8


@lru_cache(maxsize=256)
def band_edges(percent: int, upto: int) -> tuple[int, ...]:
    """First size of each band; linked sizes lie in one band or in neighbours."""
    edges = [1]
    while edges[-1] <= upto:
        edges.append(100 * edges[-1] // percent + 1)
    return tuple(edges)


@lru_cache(maxsize=4096)
def band_plan(percent: int, low: int) -> tuple[int, int, int, int]:
    """(d, blocks, least shingles of a well-filled block, common) of the band that begins at ``low``.

    d: most shingles in which a set of the band and a linked one of at least its
    size can differ. common: least number of keys that two such sets share.
    """
    small = 100 * low // percent
    large = 100 * small // percent
    differ = (small + large) * (100 - percent) // (100 + percent)
    common = min(_MOST_COMMON, 1 + differ // 4)
    for filled in range(_MOST_FILLED, 1, -1):
        for blocks in range(differ + common, 5 * (differ + common) // 2 + 1, max(1, differ // 20)):
            mean = low / blocks
            sparse = sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(filled))
            if blocks * (1 - sparse) - 2 * math.sqrt(blocks * sparse * (1 - sparse)) >= differ + common:
                return differ, blocks, filled, common
    return differ, 2 * (differ + common), 1, common


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's blocks, for its own size band and as the larger of two in the band below.

    The lowest bits of a key tell the band's parity and how many keys of the
    band linked sets share at least.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    edges = band_edges(percent, max(1024, 1 << n.bit_length()))
    own = int(np.searchsorted(edges, n, "right")) - 1
    bits = mix(shingles)
    keys = []
    for band in range(max(0, own - 1), own + 1):
        differ, blocks, filled, common = band_plan(percent, edges[band])
        if not differ:  # only equal sets can link
            continue
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)  # ascends with the shingles
        begins = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
        sketch = np.zeros(blocks, np.uint64)
        count = np.zeros(blocks, np.int64)
        at = block[begins].astype(np.int64)
        sketch[at] = np.bitwise_xor.reduceat(bits, begins)
        count[at] = np.diff(begins, append=n)
        offered = np.flatnonzero(count >= filled)
        sparse = len(offered) < differ + common
        if sparse:
            offered = np.arange(blocks)
        found = mix(sketch[offered] + mix((offered + (band << 32)).astype(np.uint64)))
        if not sparse:
            found = np.partition(found, differ + common - 1)[: differ + common]
        keys.append(found & ~np.uint64(_BAND_BITS) | np.uint64(2 * common + band % 2))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.sum(mix(shingles), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(words: int):
    def run(batches):
        for batch in batches:
            sets = [(len(s), _set_id(s)) for s in shingle_sets(batch["text"], words)]
            n, ids = (np.array(x, dtype=np.int64) for x in (zip(*sets, strict=True) if sets else ((), ())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), pa.array(ids)], ["doc_id", "n_shingles", "set_id"])

    return run


def _keys(words: int, percent: int):
    def run(batches):
        for batch in batches:
            keys, ids, seen = [], [], set()
            for shingles in shingle_sets(batch["text"], words):
                own = _set_id(shingles)
                if own not in seen:
                    seen.add(own)
                    keys.append(sketch_keys(shingles, percent))
                    ids.append(np.full(len(keys[-1]), own, np.int64))
            if keys:
                columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id"])

    return run


def _similar(words: int, percent: int):
    def run(batches):
        for batch in batches:
            left, right = (shingle_sets(batch[c], words) for c in ("text_a", "text_b"))
            keep = []
            for a, b in zip(left, right, strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _differences(words: int):
    """Sizes of a leader's and a member's set, and the shingles that only one of them has."""

    def run(batches):
        for batch in batches:
            left, right = (shingle_sets(batch[c], words) for c in ("text_a", "text_b"))
            sizes, members, differ = [], [], []
            for a, b in zip(left, right, strict=True):
                sizes.append(len(a))
                members.append(len(b))
                differ.append(np.setxor1d(a, b, assume_unique=True).view(np.int64))
            columns = [batch["a"], batch["b"], pa.array(sizes, pa.int64()), pa.array(members, pa.int64()), pa.array(differ, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["leader", "id", "leader_size", "size", "differ"])

    return run


def _meeting_differences(placed: DataFrame, differences: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different classes whose differences from a common leader may overlap enough.

    With r = (100 - percent) / (100 + percent), sets x and y link when they
    differ in at most r * (|x| + |y|) shingles. Let dx and dy be their
    differences from the leader c. Then dx and dy share at least
    (|dx| - r|x| + |dy| - r|y|) / 2 shingles, and if so many must be shared, the
    first |dx| - shared + 1 and |dy| - shared + 1 in any common order meet; here
    the rarest come first. One of the two, x, is not linked with the leader,
    hence |dx| - r|x| > r|c|: that bounds what y has to offer (``brief``). What
    x has to offer follows from |y| <= 100|x| / percent, or is ``brief`` too if
    y is not linked with the leader either.
    """
    family = placed.select("leader", "id", "c", "lc").distinct()
    each = differences.select("leader", "id", F.explode("differ").alias("shingle"))
    counted = each.join(each.groupBy("leader", "shingle").agg(F.count("*").alias("n")), ["leader", "shingle"])
    ordered = counted.groupBy("leader", "id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"].alias("differ"))
    n, more, less = F.size("differ"), 100 + percent, 100 - percent
    shared = F.ceil((more * n + less * (F.col("leader_size") - F.col("size"))) / (2 * more) - 1e-9)
    shared_by_any = n - F.floor(less * F.col("size") / percent + 1e-9)
    offers = scratch_table(
        ordered.join(family.join(differences.drop("differ"), ["leader", "id"]), ["leader", "id"]).select(
            "leader", "id", "c", "lc", "differ",
            (n - F.greatest(shared, F.lit(1)) + 1).cast("int").alias("brief"),
            (n - F.greatest(shared_by_any, F.lit(1)) + 1).cast("int").alias("full"),
            (more * n <= less * (F.col("leader_size") + F.col("size"))).alias("linked"),
        )
    )
    own = offers.where("c != lc").select(
        "leader", F.col("id").alias("x"), F.col("c").alias("xc"), "brief",
        F.posexplode(F.slice("differ", 1, F.greatest("brief", "full"))).alias("at", "shingle"),
    )
    own = own.select("leader", "shingle", "x", "xc", (F.col("at") < F.col("brief")).alias("early"))
    others = offers.select("leader", "id", "c", "linked", F.explode(F.slice("differ", 1, F.col("brief"))).alias("shingle"))
    met = own.join(others, ["leader", "shingle"]).where("xc != c AND (early OR linked)")
    return met.select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    component_id is the smallest doc_id that links reach, the document's own
    included. Texts without words are linked with nothing. Repeated rows give
    repeated results; a row without doc_id links through an equal set only.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = scratch_table(docs.mapInArrow(_sets(words), "doc_id long, n_shingles long, set_id long"))
    first = scratch_table(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc")))

    kind = F.col("key").bitwiseAND(_BAND_BITS)
    shared = shared_keys(docs.mapInArrow(_keys(words, percent), "key long, id long"), kind, F.shiftright("kind", 1))
    wanted = shared.select(F.explode(F.array("id", "leader")).alias("set_id")).distinct().join(first, "set_id")
    wanted = scratch_table(wanted.select("set_id", F.col("first_doc").alias("doc_id")))
    texts = scratch_table(docs.join(wanted, "doc_id").dropDuplicates(["set_id"]).select("set_id", "text"))

    def with_texts(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(texts.withColumnsRenamed({"set_id": "b", "text": "text_b"}), "b")
            .join(texts.withColumnsRenamed({"set_id": "a", "text": "text_a"}), "a")
            .select("a", "b", "text_a", "text_b")
        )

    def verify(pairs: DataFrame) -> DataFrame:
        return with_texts(pairs).mapInArrow(_similar(words, percent), "a long, b long")

    def candidates(placed: DataFrame) -> DataFrame:
        many = placed.where(F.col("members") > _FEW)
        still_open = many.where("c != lc").select("leader").distinct()
        many = many.join(still_open, "leader")
        pairs = scratch_table(many.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct())
        schema = "leader long, id long, leader_size long, size long, differ array<long>"
        differences = scratch_table(with_texts(pairs).mapInArrow(_differences(words), schema))
        few = within_groups(placed.where(F.col("members") <= _FEW))
        return few.unionByName(_meeting_differences(many, differences, percent))

    classes = linked_classes(shared, verify, candidates)
    placed = first.join(classes.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("class_id", F.coalesce("class_id", "set_id"))
    smallest = placed.groupBy("class_id").agg(F.min("first_doc").alias("component_id"))
    component = scratch_table(placed.join(smallest, "class_id").select("set_id", "component_id"))
    linked = sets.join(component, (sets.set_id == component.set_id) & (sets.n_shingles > 0), "left")
    return linked.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near-duplicates: of each component the smallest doc_id stays."""
    found = near_duplicates(documents, words, percent)
    extra = found.where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(scratch_table(extra), "doc_id", "left_anti").select(*documents.columns)
