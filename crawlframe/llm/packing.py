"""Token ids packed into rows of one length, ready for training.

Each task packs its own texts, a bounded number of tokens at a time: best fit, longest first,
where a segment tree over free space finds the fullest row that a piece still fits. Texts are
neither shuffled nor gathered, and a text longer than a row is split without loss.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import row_blocks

ROW_TOKENS = 2048
#: Tokens that a task packs together; more pack a little closer and take more memory.
POOL_TOKENS = 4_000_000
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class FreeSpace:
    """A segment tree over amounts of free space, each with the rows that have it."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, space: int, change: int) -> None:
        node = space + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, its space) with the least space that is enough."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.size
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of pieces, as indexes into ``lengths`` (1 to ``capacity`` each)."""
    space, rows = FreeSpace(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = space.take(length)
        if found is None:
            found = len(rows), capacity
            rows.append([])
        rows[found[0]].append(piece)
        space.put(found[0], found[1] - length)
    return rows


def _packed(texts: list[tuple[int | None, np.ndarray]], capacity: int, end_id: int, first_id: int) -> pa.RecordBatch:
    pieces = [(doc, part, ids[k:k + capacity]) for doc, ids in texts for part, k in enumerate(range(0, len(ids), capacity))]
    rows = best_fit(np.array([len(p[2]) for p in pieces]), capacity)
    matrix = np.full((len(rows), capacity), end_id, np.uint16)
    positions = np.zeros((len(rows), capacity), np.uint16)
    bounds = []
    for r, row in enumerate(rows):
        at = np.concatenate(([0], np.cumsum([len(pieces[p][2]) for p in row])))
        bounds.append(at.astype(np.int32))
        for p, a, b in zip(row, at[:-1], at[1:], strict=True):
            matrix[r, a:b], positions[r, a:b] = pieces[p][2], np.arange(b - a)
    return pa.RecordBatch.from_arrays(
        [pa.array(first_id + np.arange(len(rows))), pa.array([x.tobytes() for x in matrix], pa.binary()),
         pa.array(bounds, pa.list_(pa.int32())), pa.array([x.tobytes() for x in positions], pa.binary()),
         pa.array([[pieces[p][0] for p in row] for row in rows], pa.list_(pa.int64())),
         pa.array([[pieces[p][1] for p in row] for row in rows], pa.list_(pa.int32()))],
        names=["pack_id", "ids", "bounds", "positions", "doc_ids", "parts"])


def load_ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def pack(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", doc_id: str = "doc_id",
         row_tokens: int = ROW_TOKENS, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """All texts as packed rows of ``row_tokens`` token ids.

    ``ids`` holds a row as little-endian 16-bit numbers, filled up with the end id, which is the
    number of ``ranks`` and follows each text. ``bounds`` are the cumulative lengths of the row's
    segments, ``positions`` count from 0 in each segment, and ``doc_ids`` and ``parts`` say which
    text, and which part of a long one, each segment is. Null and empty texts are an end id alone.
    An empty table gives an empty result. ``row_tokens`` can be 65,536 at most.
    """
    spark = docs.sparkSession
    shared, end_id = spark.sparkContext.broadcast(ranks), len(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        next_id = TaskContext.get().partitionId() << 40
        pool, size = [], 0
        for batch in batches:
            for i, j, _, _ in row_blocks(batch.column(1)):
                texts = zip(batch.column(0).slice(i, j - i).to_pylist(), batch.column(1).slice(i, j - i).to_pylist(), strict=True)
                for doc, value in texts:
                    pool.append((doc, np.array([*encoding.encode_ordinary(value or ""), end_id], np.uint16)))
                    size += len(pool[-1][1])
                    if size >= pool_tokens:
                        yield (packed := _packed(pool, row_tokens, end_id, next_id))
                        next_id, pool, size = next_id + len(packed), [], 0
        if pool:
            yield _packed(pool, row_tokens, end_id, next_id)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, "pack_id long, ids binary, bounds array<int>, positions binary, doc_ids array<long>, parts array<int>")
