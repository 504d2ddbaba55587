"""Removal of benchmark passages from a corpus, by windows of normalised words.

The windows of the benchmark go to the executors as sorted hashes with the items they are from.
Each task walks the word windows of its own texts, looks their hashes up and compares the words
of every hit, so a match is exact. Documents are never shuffled.

A benchmark is broadcast in blocks of at most ``BLOCK_CHARS`` characters, so its size is
bounded too; each further block is one more walk over the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import ALNUM, Words, split_words, word_blocks

WINDOW = 10
BLOCK_CHARS = 64_000_000

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType()))])


class WindowIndex:
    """The windows of a block of benchmark items, by length: hashes, words and items."""

    def __init__(self, items: pa.Table, window: int = WINDOW):
        found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        names = items.column("item").to_pylist()
        text = items.column("text").combine_chunks()
        for i, _, words in word_blocks(text, ALNUM):
            hashes, bounds = words.hashes(), words.first_of_row()
            for row in range(words.rows):
                n = min(window, int(bounds[row + 1] - bounds[row]))
                if n:
                    one = Words(words.data, np.array([0, len(words.data)]), np.zeros(bounds[row + 1] - bounds[row], np.int64),
                                words.start[bounds[row]:bounds[row + 1]], words.end[bounds[row]:bounds[row + 1]])
                    for at, h in zip(*one.windows(hashes[bounds[row]:bounds[row + 1]], n), strict=True):
                        found[n][int(h)][_words_of(one, at, n)].add(names[i + row])
        self.by_length = [(n, np.array(sorted(by_hash), np.uint64), {h: dict(w) for h, w in by_hash.items()})
                          for n, by_hash in found.items()]

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, length, items) of every window that occurs in ``words``."""
        hashes = words.hashes()
        for n, known, content in self.by_length:
            first, windows = words.windows(hashes, n)
            if not len(first):
                continue
            at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            for k in np.flatnonzero(known[at] == windows):
                items = content[int(windows[k])].get(_words_of(words, first[k], n))
                if items is not None:
                    yield int(first[k]), n, items


def _words_of(words: Words, first: int, n: int) -> bytes:
    return b" ".join(words.word(i) for i in range(first, first + n))


def _runs(inside: np.ndarray) -> np.ndarray:
    """(start, end) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0]))))
    return edges.reshape(-1, 2)


def _marked(index: WindowIndex, column: pa.Array) -> Iterator[dict]:
    """For each text the number of words, hit words, their runs as byte spans, and items."""
    for _, _, words in word_blocks(column, ALNUM):
        inside = np.zeros(len(words.start), bool)
        items: dict[int, set[str]] = defaultdict(set)
        for first, n, names in index.hits(words):
            inside[first:first + n] = True
            items[int(words.row[first])] |= names
        bounds = words.first_of_row()
        for row in range(words.rows):
            a, b = bounds[row], bounds[row + 1]
            spans = []
            if row in items:
                spans = [[int(words.start[a + s] - words.offsets[row]), int(words.end[a + e - 1] - words.offsets[row])]
                         for s, e in _runs(inside[a:b])]
            yield {"n_words": int(b - a), "n_hit": int(inside[a:b].sum()), "spans": spans,
                   "items": sorted(x for x in items.get(row, ()) if x is not None)}


def _joined(old: dict, new: dict, text: bytes) -> dict:
    """The hits of two benchmark blocks in one text."""
    covered = np.zeros(len(text), bool)
    for start, end in old["spans"] + new["spans"]:
        covered[start:end] = True
    words = split_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]), ALNUM)
    hit = covered[words.start]
    spans = [[int(words.start[s]), int(words.end[e - 1])] for s, e in _runs(hit)]
    return {"n_words": new["n_words"], "n_hit": int(hit.sum()), "spans": spans, "items": sorted({*old["items"], *new["items"]})}


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the struct ``hits``: benchmark passages found in each text.

    ``hits`` has ``n_words``, ``n_hit`` (words inside a passage), ``spans`` (their runs as byte
    positions [from, to)) and ``items`` (ids as sorted strings). A passage is a run of ``WINDOW``
    words of an item, or all words of a shorter one. Null and empty texts have no words; items
    without an id count as hits but aren't named. With an empty benchmark nothing is hit. An
    existing column ``hits`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    docs = docs.drop("hits")
    schema = T.StructType([*docs.schema.fields, T.StructField("hits", HITS)])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                      ("items", pa.list_(pa.string()))])

    def walk(frame: DataFrame, block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(WindowIndex(part.toArrow()))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column(batch.schema.get_field_index(text))
                found = list(_marked(index.value, column))
                columns = batch.columns
                if block:
                    old = columns.pop().to_pylist()
                    found = [_joined(a, b, (t or "").encode()) for a, b, t in zip(old, found, column.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], names=schema.names)

        return frame.mapInArrow(mark, schema)

    return reduce(walk, range(blocks), docs)


def remove_passages(marked: DataFrame, text: str = "text", max_hit_share: float = 0.5) -> DataFrame:
    """Cut the passages found by ``find_passages`` out of the texts, and drop ``hits``.

    Documents with more than ``max_hit_share`` of their words in passages are removed whole.
    Texts without passages stay as they are, null ones included.
    """
    whole = marked.where(F.col("hits.n_hit") <= max_hit_share * F.col("hits.n_words"))
    # Pieces between passages, from the end of one to the start of the next, as bytes.
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("hits.spans", lambda s: s[1]))
    starts = F.concat(F.transform("hits.spans", lambda s: s[0]), F.array(F.octet_length(text).cast("long")))
    raw = F.col(text).cast("binary")
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    cut = F.when(F.size("hits.spans") > 0, F.array_join(pieces, "")).otherwise(F.col(text))
    return whole.withColumn(text, cut).drop("hits")
