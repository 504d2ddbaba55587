"""Near-duplicate documents by SuperMinHash signatures, banding and verified links.

A document's set holds its distinct runs of five words. In SuperMinHash an element visits all
slots of the signature in an order of its own, and the value that it offers at its k-th visit
lies between k and k + 1. Slots thus get values of correlated ranks, which vary less than
independent minima, and visits end as soon as no slot can improve.

Documents with equal sets form a class, named by its smallest id; only classes are compared.
Signatures are cut into bands. Classes that share a band are candidates, compared on their
full sets: first each with the pivot of its bucket, so that large groups of copies join without
pairs among them, then those still apart in a bucket, as far as the shingles that they share with
others allow a link. No bucket is gathered in one task, and neither sets nor links pass through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .components import connected_components
from .words import NOT_SPACE, mix, row_blocks, sequence_hash, word_blocks

SHINGLE = 5
MIN_PERCENT = 75
#: 32 bands of 4 slots: a pair of similarity 0.75 shares no band in 5 of a million cases.
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
#: Bits of the filter that picks the texts to be read again: 8 MB at most, for any input.
FILTER_BITS = 1 << 26
#: A shingle of so many classes at most is rare: it makes six pairs at most.
RARE = 4
#: Bits of an odd sketch, as 64-bit words.
SKETCH_WORDS = 16
_BITMAP_BITS = 8 * 4096


def super_min_hash(elements: np.ndarray) -> np.ndarray:
    """The signature of a set of 64-bit hashes: ``SLOTS`` values, all of them equal for an empty set."""
    best = np.full(SLOTS, 0xFFFFFFFF, np.uint32)
    if not len(elements):
        return best
    slot = (elements >> np.uint64(40)).astype(np.int64) % SLOTS
    stride = (elements >> np.uint64(20)).astype(np.int64) % SLOTS | 1
    for visit in range(SLOTS):
        drawn = mix(elements + np.uint64(visit + 1)) >> np.uint64(40)
        np.minimum.at(best, slot, drawn.astype(np.uint32) | np.uint32(visit << 24))
        if int(best.max()) >> 24 <= visit:
            break
        slot = (slot + stride) % SLOTS
    return best


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = np.ascontiguousarray(signatures).view(np.uint64).reshape(len(signatures), BANDS, -1)
    keys = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for k in range(parts.shape[2]):
        keys = mix(keys ^ mix(parts[:, :, k]))
    return keys


def odd_sketch(elements: np.ndarray) -> np.ndarray:
    """A bit for each of 1,024 bins of hashes: whether the bin holds an odd number of elements.

    Each element by which two sets differ flips one bit, so the sketches of two sets differ in no
    more bits than the sets do in elements.
    """
    bins = np.bincount((mix(elements) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((bins & 1).astype(np.uint8)).view(np.int64)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has one shingle."""
    for _, _, words in word_blocks(column, NOT_SPACE):
        hashes, bounds = words.hashes(), words.first_of_row()
        first, shingles = words.windows(hashes, SHINGLE)
        cuts = np.searchsorted(first, bounds)
        for i in range(words.rows):
            if 0 < bounds[i + 1] - bounds[i] < SHINGLE:
                yield np.array([sequence_hash(hashes[bounds[i]:bounds[i + 1]])])
            else:
                yield np.unique(shingles[cuts[i]:cuts[i + 1]])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, signatures = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            prints.append((mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)))
            signatures.append(super_min_hash(s))
        if not sizes:
            continue
        keys = band_keys(np.array(signatures)).view(np.int64)
        prints = np.array(prints, np.uint64).view(np.int64)
        bands = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, keys.ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), bands],
            names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])


def _filter_bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The full sets of the documents in ``nodes``, read from ``texts`` a second time.

    A bitmap of fixed size picks them where they are stored, so other texts aren't shuffled; the
    few documents more that it lets through find no partner in later joins.
    """
    bit = _filter_bit("node")
    parts = nodes.groupBy(F.floor(bit / _BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(bit % _BITMAP_BITS).alias("bits")).collect()
    wanted = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part, bits in parts:
        wanted[part] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(wanted.ravel())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(2).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(shared.value[bit >> 3] >> (bit & 7) & 1 > 0))
            # Sets take more room than their texts, so they leave in blocks instead of whole batches.
            for i, j, _, _ in row_blocks(batch.column(1)):
                sets = list(shingle_sets(batch.column(1).slice(i, j - i)))
                bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                items = pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), items, pa.array([odd_sketch(s) for s in sets], pa.list_(pa.int64()))],
                    names=["node", "items", "odd"])

    return (texts.where(F.col("doc_id").isNotNull()).withColumn("bit", _filter_bit("doc_id"))
            .mapInArrow(read, "node long, items array<long>, odd array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a")
            .withColumn("common", F.size(F.array_intersect("items_a", "items_b"))))
    union = F.size("items_a") + F.size("items_b") - F.col("common")
    return both.where(100 * F.col("common") >= MIN_PERCENT * union).select("a", "b").distinct()


def _similar_size(one: str, other: str) -> Column:
    return 100 * F.least(one, other) >= MIN_PERCENT * F.greatest(one, other)


def _apart(groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` in buckets that hold more than one component."""
    apart = groups.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return groups.join(apart.select("band"), "band")


def _possible_pairs(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes of different components in ``rest`` that can be similar enough.

    Edited copies of one text resemble each other without being near-duplicates, as each has
    shingles that few others have. Two classes either share such a rare shingle, which few pairs
    do, or they share common ones at most, of which both then need enough. Their odd sketches, too,
    must not differ by more than similar sets do. No link is lost.
    """
    nodes = rest.select("node", "size", "component").distinct().checkpoint()
    sized = sets.withColumn("size", F.size("items").cast("long")).withColumn("print", F.xxhash64("items"))
    # A repeated row counts once; different texts of one id and size count together.
    texts = F.count_distinct("print")
    held = sized.groupBy("node", "size").agg((texts * F.col("size")).alias("held"), F.when(texts == 1, F.first("odd")).alias("odd"))
    items = (sized.join(nodes, ["node", "size"]).dropDuplicates(["node", "size", "print"])
             .select("node", "size", "component", F.explode("items").alias("item")))
    seldom = items.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    rare = items.join(seldom, "item").checkpoint()
    counted = rare.groupBy("node", "size").agg(F.count("*").alias("rare"), F.count_if(F.col("n") == 1).alias("alone"))
    counts = nodes.drop("component").join(held, ["node", "size"]).join(counted, ["node", "size"], "left").select(
        "node", "size", "odd", (F.col("held") - F.coalesce("rare", F.lit(0))).alias("common"),
        (F.col("held") - F.coalesce("alone", F.lit(0))).alias("met")).checkpoint()

    def pairs(rows: DataFrame, key: str, most: str) -> DataFrame:
        """Pairs of one ``key`` whose sets can share enough, as neither shares more than ``most``."""
        rows = rows.join(counts, ["node", "size"]).where(100 * F.col(most) >= MIN_PERCENT * F.col("size"))
        rows = rows.select(key, "node", "size", "component", most, "odd")
        other = rows.select(key, *[F.col(c).alias(f"{c}_b") for c in ("node", "size", "component", most, "odd")])
        both = F.col("size") + F.col("size_b")
        enough = (100 + MIN_PERCENT) * F.least(most, f"{most}_b") >= MIN_PERCENT * both
        differing = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(SKETCH_WORDS))
        close = F.coalesce((100 + MIN_PERCENT) * differing <= (100 - MIN_PERCENT) * both, F.lit(True))
        return (rows.join(other, key).where((F.col("component") < F.col("component_b")) & enough & close)
                .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")))

    return pairs(rest, "band", "common").union(pairs(rare.where("n > 1"), "item", "met")).distinct()


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Components of the classes in ``members`` (band, node, size, and n, the bucket's classes), as (node, component)."""
    # The original of a group of copies shares more bands with them than they do with each other,
    # so the class that meets the most others is the pivot of its buckets.
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    rank = F.col("met") * (1 << 20) + F.pmod(F.xxhash64("node"), F.lit(1 << 20))
    pivots = (members.join(met, "node").groupBy("band")
              .agg(F.max_by("node", rank).alias("pivot"), F.max_by("size", rank).alias("pivot_size")))
    with_pivot = (members.join(pivots, "band").where((F.col("node") != F.col("pivot")) & _similar_size("size", "pivot_size"))
                  .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct().checkpoint())
    components = connected_components(_confirmed(with_pivot, sets))

    # Buckets whose classes aren't all joined yet: each class with those of other components.
    groups = (members.join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")).checkpoint())
    across = _possible_pairs(_apart(groups).checkpoint(), sets).join(with_pivot, ["a", "b"], "left_anti").checkpoint()
    component_of = groups.select("node", "component").distinct()
    bridges = (_confirmed(across, sets)
               .join(component_of.select(F.col("node").alias("a"), F.col("component").alias("to_a")), "a")
               .join(component_of.select(F.col("node").alias("b"), F.col("component").alias("to_b")), "b")
               .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    joined = connected_components(bridges).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return component_of.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets have a similarity of ``MIN_PERCENT`` or more; a component
    is named by its smallest id, and the document of that id is kept. A text without words, or
    null, has an empty set and is linked with nothing. Rows that share an id count as one
    document and get a row each. A row without an id is kept, with a null component. An empty
    table gives an empty result.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(
        _signed, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>").checkpoint()
    same = ["n_shingles", "print_a", "print_b"]
    classes = (signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
               .groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).checkpoint())
    banded = classes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "band").checkpoint()
    sets = _sets_of(texts, members.select("node").distinct()).checkpoint()
    components = _linked(members, sets)
    named = (classes.select(*same, "node").join(components, "node", "left")
             .select(*same, F.coalesce("component", "node").alias("component_id")))
    found = F.coalesce("component_id", "doc_id")
    return (signed.drop("bands").join(named, same, "left")
            .select("doc_id", "n_shingles", found.alias("component_id"),
                    F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept")))
