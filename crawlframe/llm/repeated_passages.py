"""Passages that repeat earlier text byte for byte, found with suffix arrays and cut out.

A passage is a run of ``LENGTH`` bytes or more. Each suffix of a text stands for the ``LENGTH``
bytes that it begins with, and a suffix array holds suffixes in the order of a fingerprint of these
bytes: only equality over that length matters, so this order serves as well as the alphabet's.

Texts are dealt out in pieces. A suffix belongs to the ``HEAD`` bytes of lowest hash among those it
begins with, and a piece is a run of suffixes of one head. Equal suffixes have equal heads, so they
meet in one task, and pieces whose head lies at a single place in all texts need not be sent anywhere.

A task reads its pieces in the order of documents, batch by batch, and keeps a family of suffix
arrays. Each batch gets an array of its own, is scanned against all that exist, and adds what is
new; arrays of similar size are merged, so there are few of them, and each suffix is merged a
logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .words import mix, row_blocks

LENGTH = 100
HEAD = 32
#: Suffixes that can share a head, and the most of them in a piece.
SPAN = LENGTH - HEAD + 1
#: Texts are hashed in blocks of this size, which fit a processor's cache.
BLOCK_BYTES = 1 << 18
#: Bits of the filter of repeated heads: 16 for each head, up to 64 MB; beyond, more pieces are sent than needed.
FILTER_BITS = 1 << 29
_BITMAP_BITS = 8 * 4096
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place with enough bytes after it, a hash of ``HEAD`` bytes, and one of ``LENGTH`` bytes."""
    h = mix(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    for size, odd in zip((8, 16), _ODD):
        h = h[:-size] * odd + h[size:]
    longer = h[:-32] * _ODD[2] + h[32:]
    return h, longer[:-36] * _ODD[3] + longer[36:]


def _lowest(hashes: np.ndarray, n: int) -> np.ndarray:
    """The lowest of each ``n`` neighbouring values."""
    size = 1
    while size * 2 <= n:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    return np.minimum(hashes[:len(hashes) - (n - size)], hashes[n - size:]) if n > size else hashes


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces of a block of texts: text, first suffix, number of suffixes, head and a hash of the whole piece."""
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    if not len(long):
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    heads, suffixes = _hashes(data)
    lowest = _lowest(heads, SPAN)
    change = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
    start = np.unique(np.concatenate((change, offsets[long], offsets[long + 1] - LENGTH + 1)))
    size = np.diff(np.append(start, len(lowest)))
    parts = -(-size // SPAN)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, size = np.repeat(start, parts) + within * SPAN, np.minimum(np.repeat(size, parts) - within * SPAN, SPAN)
    text = np.searchsorted(offsets, start, side="right") - 1
    inside = start + LENGTH <= offsets[text + 1]
    text, start, size = text[inside], start[inside], size[inside]
    whole = mix(suffixes[start] * _ODD[3] + suffixes[start + size - 1] * _ODD[4] + size.astype(np.uint64))
    return text, start, size, lowest[start], whole


def _heads(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The heads in a block of texts, once for each place where one lies.

    Equal suffixes have their head at different places, even if they overlap and share a piece.
    """
    size = np.diff(offsets)
    if not (size >= LENGTH).any():
        return np.zeros(0, np.uint64)
    heads, suffixes = _hashes(data)
    inside = (np.repeat(offsets[1:], size) - np.arange(len(data)) >= LENGTH)[:len(suffixes)]
    lowest = np.where(inside, _lowest(heads, SPAN), np.uint64(0))
    # A place holds a head if its hash is the lowest of some suffix around it, which then is the highest of these.
    return heads[heads == ~_lowest(~np.pad(lowest, SPAN - 1), SPAN)]


def _cut_out(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of several stretches of ``data`` in a row, and the offsets of each."""
    offsets = np.concatenate(([0], np.cumsum(length)))
    return data[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])], offsets


def _repeated_heads(texts: DataFrame) -> np.ndarray:
    """A bitmap of the heads that lie at more than one place."""
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_heads(data, offsets) for _, _, data, offsets in row_blocks(batch.column(0), BLOCK_BYTES)]
            head, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0))
            # A head found twice here is settled, and two rows say so.
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(head, np.minimum(n, 2).astype(np.int64)).view(np.int64))], names=["head"])

    again = (texts.select("text").mapInArrow(heads, "head long").groupBy("head").agg(F.count("*").alias("n"))
             .where("n > 1").select("head").checkpoint())
    bits = min(FILTER_BITS, max(_BITMAP_BITS, 1 << (16 * again.count()).bit_length()))
    bit = F.col("head").bitwiseAND(F.lit(bits - 1))
    filled = np.zeros((bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part, some in again.groupBy(F.floor(bit / _BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(bit % _BITMAP_BITS)).toLocalIterator():
        filled[part] = np.frombuffer(some, np.uint8)
    return filled.ravel()


def _passes(bits: np.ndarray, heads: np.ndarray) -> np.ndarray:
    bit = (heads & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0


def _again(keys: list[pa.Array]) -> np.ndarray:
    """True for each row that equals the one before it in all ``keys``."""
    same = np.ones(max(len(keys[0]) - 1, 0), bool)
    for key in keys:
        one, other = key[1:], key[:-1]
        same &= np.asarray(pc.or_(pc.fill_null(pc.equal(one, other), False), pc.and_(one.is_null(), other.is_null())))
    return np.append([False], same)[:len(keys[0])]


class SuffixArrays:
    """Fingerprints of all suffixes seen, in sorted arrays whose sizes at least halve from one to the next."""

    def __init__(self) -> None:
        self.arrays: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Adds a batch of suffixes, in the order of the texts; true for each that was seen before."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        seen = np.zeros(len(ranked), bool)
        seen[1:] = ranked[1:] == ranked[:-1]
        for array in self.arrays:
            seen |= array[np.minimum(np.searchsorted(array, ranked), len(array) - 1)] == ranked
        if not seen.all():
            self.arrays.append(ranked[~seen])
        while len(self.arrays) > 1 and 2 * len(self.arrays[-1]) > len(self.arrays[-2]):
            # A stable sort merges the two sorted runs in one pass.
            self.arrays[-2:] = [np.sort(np.concatenate(self.arrays[-2:]), kind="stable")]
        known = np.empty(len(ranked), bool)
        known[order] = seen
        return known


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pieces in the order of documents, the stretches of bytes that repeat earlier ones."""
    family, before = SuffixArrays(), None
    for batch in batches:
        keys = [batch.column(name) for name in ("doc_id", "print", "begin")]
        copies = _again(keys if before is None else [pa.concat_arrays(pair) for pair in zip(before, keys)])[-len(batch):]
        before = [key[-1:] for key in keys]
        batch = batch.filter(pa.array(~copies))
        begin, end, body = (batch.column(name) for name in ("begin", "end", "body"))
        settled = np.asarray(body.is_null())
        begin, end = begin.to_numpy(), end.to_numpy()
        piece, first, last = np.flatnonzero(settled), begin[settled], end[settled]
        for i, j, data, offsets in row_blocks(body.filter(pa.array(~settled)).cast(pa.large_binary()).view(pa.large_string()), 16 * BLOCK_BYTES):
            rows = np.flatnonzero(~settled)[i:j]
            sizes = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(rows)), sizes)
            place = np.arange(len(row)) + (row * (LENGTH - 1))
            known = family.add(_hashes(data)[1][place])
            # Runs of repeated suffixes within a piece.
            edge = np.ones(len(known), bool)
            edge[1:] = (known[1:] != known[:-1]) | (row[1:] != row[:-1])
            start = np.flatnonzero(edge)
            stop = np.append(start[1:], len(known))
            start, stop = start[known[start]], stop[known[start]]
            origin = begin[rows[row[start]]] - offsets[row[start]]
            piece = np.append(piece, rows[row[start]])
            first = np.append(first, origin + place[start])
            last = np.append(last, origin + place[stop - 1] + LENGTH)
        at = pa.array(piece)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("print").take(at), pa.array(first), pa.array(last)],
                                         names=["doc_id", "print", "begin", "end"])


def _without(text: bytes, spans: list[dict] | None) -> tuple[bytes, list[dict]]:
    """A text without the stretches in ``spans``, and these as separate runs."""
    kept, runs, done = [], [], 0
    for span in sorted(spans or [], key=lambda s: s["begin"]):
        if runs and span["begin"] <= done:
            runs[-1]["end"] = done = max(done, span["end"])
            continue
        kept.append(text[done:span["begin"]])
        runs.append(dict(span))
        done = span["end"]
    return b"".join([*kept, text[done:]]), runs


def cut_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``repeats`` (byte runs removed) and ``kept``, the other bytes.

    A byte is removed if a run of ``LENGTH`` bytes around it also starts earlier: in a document of
    smaller id, or before in the same one. Runs are judged on the texts as given. A null text is
    empty. Rows equal in id and text count as one document and get a row each; different texts of
    one id are taken in the order of a hash, those without an id last. Other columns play no part.
    """
    work_dir(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(text).alias("print"))
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_heads(texts))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, _, data, offsets in row_blocks(batch.column(1), BLOCK_BYTES):
                row, start, size, head, whole = _pieces(data, offsets)
                at = np.flatnonzero(_passes(shared.value, head))
                row, start, length = row[at], start[at], size[at] + LENGTH - 1
                body, bounds = _cut_out(data, start, length)
                begin = start - offsets[row]
                found.append((row + i, begin, begin + length, head[at], whole[at], body, np.diff(bounds)))
            if not found:
                continue
            row, begin, end, head, whole, body, length = map(np.concatenate, zip(*found))
            texts_of = pa.array(row)
            keys = [batch.column(0).take(texts_of), batch.column(2).take(texts_of), pa.array(begin)]
            order = pc.sort_indices(pa.table(keys, names=["id", "print", "begin"]),
                                    [("id", "ascending"), ("print", "ascending"), ("begin", "ascending")]).to_numpy()
            order = order[~_again([key.take(pa.array(order)) for key in keys])]
            # Of equal pieces in a batch only the earliest is sent with its bytes; the others are settled.
            first = np.zeros(len(row), bool)
            first[order[np.unique(whole[order], return_index=True)[1]]] = True
            bounds = np.concatenate(([0], np.cumsum(length)))
            bodies = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(body)])
            bodies = pc.if_else(pa.array(first), bodies, pa.scalar(None, pa.large_binary())).cast(pa.binary())
            deal = np.where(first, head, mix(head + whole + row.astype(np.uint64) + begin.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays([*keys, pa.array(end), pa.array(deal.view(np.int64)), bodies],
                                             names=["doc_id", "print", "begin", "end", "head", "body"]).take(pa.array(order))

    spans = (texts.select("doc_id", "text", "print")
             .mapInArrow(pieces, f"doc_id {kind}, print long, begin long, end long, head long, body binary")
             .repartition("head").sortWithinPartitions(F.asc_nulls_last("doc_id"), "print", "begin")
             .mapInArrow(_repeats, f"doc_id {kind}, print long, begin long, end long")
             .groupBy("doc_id", "print").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(1).cast(pa.binary())
            done = [_without(t.as_py(), s.as_py()) for t, s in zip(whole, batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in whole.to_pylist()], pa.int64()),
                 pa.array([runs for _, runs in done], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                 pa.array([kept for kept, _ in done], pa.binary())], names=["doc_id", "n_bytes", "repeats", "kept"])

    same = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["print"] == spans["print"])
    return texts.join(spans, same, "left").select(texts["doc_id"], "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, repeats array<struct<begin:long,end:long>>, kept binary")
