"""Language-model scores of texts by a probabilistic suffix tree over words.

The tree's root holds smoothed word frequencies. Deeper states are contexts of one or two words
whose next words diverge from what the shorter context predicts; each keeps the counts of its
repeated next words and leaves the rest of its mass to the shorter context, so every state is a
distribution. A word is scored by the longest context that is a state.

A text's score is a sum over its runs of one to three words: each run adds what its last word gains
by being expected, and what the word after it loses by the mass that the run as a state gives away.
So the tree is a table of runs, which grows with the corpus and is joined to the runs of the texts.
Only the most common runs, up to ``IN_MEMORY`` of them, are looked up where the texts are read; that
changes no score, but keeps most words of the texts out of the join. The others are joined in
``PARTS`` parts, one after the other, so that the runs of the texts are never on disk all at once.
Both sides of the join travel packed, in groups by the runs' hashes: within a task, each group of
the table is held while the runs of the texts that belong to it stream past.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saving import saved, scratch
from .words import NOT_SPACE, mix, word_blocks

#: Times that a context and its next word occur together at least to be counted.
MIN_COUNT = 2
#: Evidence, in nats, that a context needs to become a state.
MIN_DIVERGENCE = 10.0
#: Tokens' worth of mass that a state leaves to the shorter context besides its rare next words.
SMOOTHING = 1.0
#: Runs that every task holds, some 30 bytes each.
IN_MEMORY = 2_000_000
#: Stand-ins for a text's end, which is a token, for its start, which is only a context, and for no context.
END, START, NONE = np.uint64(1), np.uint64(2), np.uint64(0)
#: Parts of the table that the texts' runs are joined with in turn. Each one reads the texts again.
PARTS = 2
#: Runs of the texts that are counted together, about. Also those that are packed at once for the join.
GROUPED_RUNS = 1 << 19
#: Bytes of texts that a task works on at once. Counting gains from larger blocks, as it adds up repeats within one.
COUNTED_BYTES, SCORED_BYTES = 4 << 20, 1 << 20
#: Bits of the filters that keep runs without a partner out of shuffles: 8 MB, for any input.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 8 * 4096
_PACKED = "place long, keys binary, of binary"


@dataclass
class SuffixTree:
    """Sizes of the corpus, and its common words and runs.

    ``gain`` is the log10 factor of a run's last word, ``after`` that of any word after the run.
    """

    tokens: int
    types: int
    words: np.ndarray
    counts: np.ndarray
    runs: np.ndarray
    gain: np.ndarray
    after: np.ndarray
    depth: int

    def __post_init__(self) -> None:
        self.word_places, self.run_places = Places(self.words), Places(self.runs)
        # What isn't found has the place -1, and adds nothing.
        self.bases = np.append(np.log10(self.counts + 1.0), 0.0)
        self.gain, self.after = np.append(self.gain, 0.0), np.append(self.after, 0.0)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        return self.word_places.find(tokens)

    def gains(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each token less that of the root, by common runs."""
        gains = np.zeros(len(tokens))
        start = self.run_places.find(np.array([START]))[0]
        at = np.zeros(0)
        for length, run in enumerate(_all_runs(tokens, first, self.depth)):
            if length < 2:
                at = self.run_places.find(run)
            else:
                # A context is at least as common as its runs, so these are held only if it is.
                held = np.flatnonzero(np.roll(at >= 0, 1))
                at = np.full(len(run), -1)
                at[held] = self.run_places.find(run[held])
            after = np.roll(self.after[at], 1)
            after[first] = self.after[start] if length == 0 else 0.0
            gains += self.gain[at]
            gains += after
        return gains


class Places:
    """Finds hashes in a sorted array of them: their first bits tell almost where each one is."""

    def __init__(self, known: np.ndarray) -> None:
        self.known = np.append(known, np.uint64(0xFFFFFFFFFFFFFFFF))
        bits = max(1, len(known).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(known, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        at = self.first[(values >> self.shift).astype(np.int64)]
        behind = np.flatnonzero(self.known[at] < values)
        while len(behind):
            at[behind] += 1
            behind = behind[self.known[at[behind]] < values[behind]]
        return np.where((self.known[at] == values) & (at < len(self.known) - 1), at, -1)


def _run(context: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The hash of a run, from those of the run without its last word and without its first."""
    return mix(mix(context) + tail)


def _runs(tokens: np.ndarray, first: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of 1 to ``depth`` words: the context, tail and hash of the run that ends at each token."""
    tail = tokens
    for length in range(depth):
        context = np.roll(tail, 1)
        context[first] = NONE if length else START
        run = _run(context, tail)
        yield context, tail, run
        tail = run


def _all_runs(tokens: np.ndarray, first: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The hashes of the runs of 1 to ``depth + 1`` words that end at each token."""
    yield tokens
    for _, _, run in _runs(tokens, first, depth):
        yield run


def _tokens(column: pa.Array, size: int = COUNTED_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of rows with their tokens, an end after each text, and each text's first token."""
    for i, j, words in word_blocks(column, NOT_SPACE, size=size):
        bounds = words.first_of_row()
        yield i, j, np.insert(words.hashes(), bounds[1:], END), bounds[:-1] + np.arange(words.rows)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the column ``key``."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part, some in keys.groupBy(F.floor(bit / _BITMAP_BITS).alias("part")).agg(
            F.bitmap_construct_agg(bit % _BITMAP_BITS)).collect():
        bits[part] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0


def _counted_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the column ``text``: (key, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, tokens, _ in _tokens(batch.column(0)):
                found, n = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _sorted_groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal values together, and where in it each of them begins."""
    order = np.argsort(values)
    ordered = values[order]
    begins = np.ones(len(values), bool)
    begins[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(begins)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values, or rows of them, between each two bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values[:1].nbytes).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _packed_groups(found: Iterator[tuple[np.ndarray, np.ndarray]], groups: int, side: int) -> Iterator[pa.RecordBatch]:
    """Keys and what belongs to each, packed by groups of the keys: (place, keys, of).

    Places are in the order of the groups, and within a group in that of the two sides, 0 and 1.
    """
    held, size = [], 0
    for pair in chain(found, [None]):
        if pair:
            held.append(pair)
            size += len(pair[0])
        if size >= GROUPED_RUNS or not pair and size:
            keys, of = (np.concatenate(x) for x in zip(*held))
            held, size = [], 0
            group = ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(groups) >> np.uint64(32)).astype(np.min_scalar_type(groups))
            order = np.argsort(group, kind="stable")
            group = group[order]
            begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            bounds = np.append(begins, len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[begins].astype(np.int64) * 2 + side), _packed(keys[order], bounds), _packed(of[order], bounds)], names=["place", "keys", "of"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The keys of each place in a sorted batch, and the bytes of what belongs to them."""
    if not len(batch):
        return
    place = batch.column(0).to_numpy()
    begins = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    columns = []
    for column in batch.columns[1:]:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        columns.append((np.frombuffer(offsets, np.int64)[column.offset:], np.frombuffer(data, np.uint8)))
    for i, j in zip(begins, np.append(begins[1:], len(place))):
        keys, of = (data[offsets[i]:offsets[j]] for offsets, data in columns)
        yield int(place[i]), keys.view(np.uint64), of


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the table's runs (side 0) add to the rows that have them (side 1), from packed groups in order."""
    group, table, places = -1, [], None
    for batch in batches:
        for place, keys, of in _unpacked(batch):
            if place >> 1 != group:
                group, table, places = place >> 1, [], None
            if not place & 1:
                table.append((keys, of.view(np.float64).reshape(-1, 2)))
            elif table:
                if places is None:
                    known, at = np.unique(np.concatenate([k for k, _ in table]), return_inverse=True)
                    base, gain = (np.bincount(at, x, len(known)) for x in np.concatenate([v for _, v in table]).T)
                    places = Places(known)
                at = places.find(keys)
                found = np.flatnonzero(at >= 0)
                at = at[found]
                yield pa.RecordBatch.from_arrays([pa.array(of.view(np.int64)[found]), pa.array(base[at]), pa.array(gain[at])], names=["row", "base", "gain"])


def _counted_runs(texts: DataFrame, length: int, often: Broadcast, groups: int, min_count: int) -> DataFrame:
    """Runs with a context of ``length`` words that occur ``min_count`` times: (context, tail, n, key).

    Context and tail of such a run occur as often, so others are left out where the texts are read:
    ``often`` is a filter of those that do. Most runs occur once in a task, so they are not added up
    row by row, but travel packed, in ``groups`` by the first bits of their hashes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, tokens, first in _tokens(batch.column(0)):
                *_, (context, tail, run) = _runs(tokens, first, length)
                at = np.flatnonzero((context != NONE) & _passes(often.value, tail))
                at = at[_passes(often.value, context[at])]
                order, begins = _sorted_groups(run[at])
                n, one = np.diff(np.append(begins, len(at))), at[order[begins]]
                # The runs found are in the order of their hashes, so those of a group are neighbours.
                group = (run[one] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                bounds = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(groups)), _packed(context[one], bounds), _packed(tail[one], bounds), _packed(n.astype(np.int32), bounds)],
                    names=["group", "context", "tail", "n"])

    def add_up(packed: pa.Table) -> pa.Table:
        context, tail, n = (np.frombuffer(b"".join(packed[c].to_pylist()), kind) for c, kind in (("context", np.uint64), ("tail", np.uint64), ("n", np.int32)))
        key = _run(context, tail)
        order, begins = _sorted_groups(key)
        total = np.add.reduceat(n[order], begins, dtype=np.int64) if len(key) else np.zeros(0, np.int64)
        repeated = total >= min_count
        one = order[begins[repeated]]
        return pa.table({"context": context[one].view(np.int64), "tail": tail[one].view(np.int64), "n": total[repeated], "key": key[one].view(np.int64)})

    return (texts.select("text").mapInArrow(count, "group long, context binary, tail binary, n binary")
            .groupBy("group").applyInArrow(add_up, "context long, tail long, n long, key long"))


def _states(runs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Contexts whose next words diverge from the shorter context's: (context, total, left).

    ``runs`` have the probability ``p`` of their last word by the shorter context.
    """
    n = F.col("n")
    contexts = runs.groupBy("context").agg(F.sum("n").alias("counted"), F.sum(n * F.log(n / F.col("p"))).alias("evidence"))
    return (contexts.join(shorter.select(F.col("key").alias("context"), n.alias("total")), "context")
            .where(F.col("evidence") - F.col("counted") * F.log("total") >= MIN_DIVERGENCE)
            .select("context", "total", (F.col("total") - F.col("counted")).alias("left")))


def learn(texts: DataFrame, depth: int = 2, min_count: int = MIN_COUNT, in_memory: int = IN_MEMORY) -> tuple[SuffixTree, DataFrame]:
    """The tree of the column ``text``: its common runs, and the saved table of all others.

    The table has a run's hash ``key``, ``known`` (1 for words), ``base``, the log10 of a word's
    smoothed count, and ``gain``. A run has up to two rows, which add up.
    """
    with scratch(texts.sparkSession, "suffix-tree") as save:
        return _learned(texts, depth, min_count, in_memory, save)


def _learned(texts: DataFrame, depth: int, min_count: int, in_memory: int,
             save: Callable[[DataFrame], DataFrame]) -> tuple[SuffixTree, DataFrame]:
    spark = texts.sparkSession
    words = save(_counted_words(texts))
    tokens, types, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("key") == int(END), F.col("n"))), F.lit(0))).first()
    start = spark.range(1).select(F.lit(int(START)).cast("long").alias("key"), F.lit(ends).cast("long").alias("n"))
    shorter = words.union(start).withColumn("p", (F.col("n") + 1) / F.lit(float(tokens + types + 1)))
    zero = F.lit(0.0)
    parts = [words.select("key", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), zero.alias("gain"), zero.alias("after"))]
    for length in range(1, depth + 1):
        with scratch(spark, "runs") as save_runs:
            often = spark.sparkContext.broadcast(_filter(shorter.where(F.col("n") >= min_count)))
            # Saved by itself, so that the packed runs are off the disk before the join.
            counted = save_runs(_counted_runs(texts, length, often, 1 + tokens // GROUPED_RUNS, min_count))
            often.destroy()
            runs = save_runs(counted.join(
                shorter.select(F.col("key").alias("tail"), "p"), "tail").select("context", "key", "n", "p"))
            states = save(_states(runs, shorter))
            # What the state leaves to the shorter context, as a count.
            left, state = F.col("left") + SMOOTHING, F.col("total").isNotNull()
            shorter = save(runs.join(states, "context", "left").select(
                "key", "n", F.when(state, (F.col("n") + left * F.col("p")) / (F.col("total") + SMOOTHING)).otherwise(F.col("p")).alias("p"),
                F.when(state, F.log10(1 + F.col("n") / (left * F.col("p")))).otherwise(0.0).alias("gain")))
        parts += [states.select(F.col("context").alias("key"), F.col("total").alias("n"), F.lit(0), zero, zero, F.log10(left / (F.col("total") + SMOOTHING))),
                  shorter.where("gain != 0").select("key", "n", F.lit(0), zero, "gain", zero)]
    table = reduce(DataFrame.union, parts)
    # Levels of frequency, from the most common one down, as far as their runs may be held in memory.
    level = F.floor(16 * F.log2("n"))
    held, least = 0, 1 << 30
    for at, n in sorted(table.where("n > 0").groupBy(level.alias("level")).count().collect(), reverse=True):
        held += n
        if held > in_memory:
            break
        least = at
    common = (F.col("n") > 0) & (level >= least) | (F.col("key") == int(START))
    found = table.where(common).toArrow()
    key, n, known, gain, after = (found[c].to_numpy() for c in ("key", "n", "known", "gain", "after"))
    key = key.view(np.uint64)
    word = np.flatnonzero(known)
    word = word[np.argsort(key[word])]
    runs, of = np.unique(key, return_inverse=True)
    rest = saved(table.where(~common).select("key", "known", "base", (F.col("gain") + F.col("after")).alias("gain")), "tree")
    tree = SuffixTree(tokens, types, key[word], n[word], runs, np.bincount(of, gain, len(runs)), np.bincount(of, after, len(runs)), depth)
    return tree, rest


def _wanted_runs(texts: DataFrame, tree: Broadcast, bits: Broadcast, part: int, groups: int) -> DataFrame:
    """The texts' runs that one part of the table may have, packed with their texts' ``row``."""
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, j, tokens, first in _tokens(batch.column(1), SCORED_BYTES):
                of = np.repeat(ids[i:j], np.diff(np.append(first, len(tokens))))
                for run in _all_runs(tokens, first, tree.value.depth):
                    at = np.flatnonzero((run >> np.uint64(32)) % np.uint64(PARTS) == part)
                    at = at[_passes(bits.value, run[at])]
                    at = at[tree.value.run_places.find(run[at]) < 0]
                    yield run[at], of[at]

    return texts.select("row", "text").mapInArrow(lambda batches: _packed_groups(wanted(batches), groups, 1), _PACKED)


def _joined_gains(texts: DataFrame, tree: Broadcast, others: DataFrame, part: int) -> DataFrame:
    """What one part of the table ``others`` adds to the texts, saved: (row, more_known, more_base, more_gain)."""
    some = others.where(F.shiftrightunsigned("key", 32) % PARTS == part)
    bits = texts.sparkSession.sparkContext.broadcast(_filter(some))
    groups = 1 + tree.value.tokens // GROUPED_RUNS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            key, base, gain = (c.to_numpy() for c in batch.columns)
            yield key.view(np.uint64), np.column_stack((base, gain))

    table = some.select("key", "base", "gain").mapInArrow(lambda batches: _packed_groups(rows(batches), groups, 0), _PACKED)
    both = table.union(_wanted_runs(texts, tree, bits, part, groups))
    found = both.repartition(F.shiftright("place", 1)).sortWithinPartitions("place").mapInArrow(_looked_up, "row long, base double, gain double")
    # Only words have a base, and all of them do.
    gains = saved(found.groupBy("row").agg(
        F.count_if(F.col("base") > 0).alias("more_known"), *[F.sum(c).alias(f"more_{c}") for c in ("base", "gain")]), "gains")
    bits.destroy()
    return gains


def score(docs: DataFrame, tree: SuffixTree, others: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability by smoothed word frequencies alone, ``score`` that by the
    tree. Null and empty texts consist of their end. Repeated rows are scored each, and with an
    empty training table every token is unknown.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tree)
    # The constant tells a missing id from a missing text.
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, F.lit(0), text).alias("row"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, tokens, first in _tokens(batch.column(1), SCORED_BYTES):
                model, rows = shared.value, j - i
                sizes = np.diff(np.append(first, len(tokens)))
                word = model.find(tokens)
                known, base, gain = (np.add.reduceat(x, first) for x in ((word >= 0).astype(np.int64), model.bases[word], model.gains(tokens, first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, rows), batch.column(2).slice(i, rows), pa.array(sizes), pa.array(known), pa.array(base), pa.array(gain)],
                    names=["doc_id", "row", "n_tokens", "known", "base", "gain"])

    rows = saved(texts.mapInArrow(scored, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, row long, n_tokens long, known long, base double, gain double"), "scores")
    for part in range(PARTS):
        rows = rows.unionByName(_joined_gains(texts, shared, others, part), allowMissingColumns=True)
    # All that needs the tree is saved, so neither Spark's driver nor the executors keep it.
    shared.destroy()
    # Rows with the same id and text share a group, where the joins have added up the gains of all of them.
    copies = F.count("n_tokens")
    summed = rows.groupBy("row").agg(
        copies.alias("copies"), F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        *[(F.max(c) + F.coalesce(F.sum(f"more_{c}"), F.lit(0)) / copies).alias(c) for c in ("known", "base", "gain")])
    mass = float(np.log10(tree.tokens + tree.types + 1))
    base = F.col("base") - F.col("n_tokens") * mass
    return summed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        "doc_id", "n_tokens", F.col("known").cast("long").alias("n_known"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
