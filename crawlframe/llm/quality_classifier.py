"""A quality score for every document from statistics of its text, by boosted trees.

The trees are fitted on a bounded sample of labelled documents and broadcast; every document is
then scored where it is stored, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import boosting
from .words import NOT_SPACE, row_blocks, split_words

#: Labelled documents that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
ACCEPTED_SCORE = 0.3

_CLASSES = {"upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digits": range(0x30, 0x3A), "space": b" \t\n\r\x0b\x0c",
            "stops": b".,;:", "marks": b"!?", "symbols": b"#*$%&|<>", "quotes": b"'\"()[]{}", "other": b"+-/=@\\^_`~",
            "controls": [*range(9), *range(0x0E, 0x20), 0x7F], "beyond": range(0x80, 0x100)}
_CLASS_OF = np.zeros(256, np.int64)
for _i, _bytes in enumerate(_CLASSES.values()):
    _CLASS_OF[[*_bytes]] = _i
STATISTICS = [*_CLASSES, "word_length", "longest_word", "distinct_words", "commonest_word", "repeated_pairs", "repeated_lines"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, all of them shares or means, so that length alone
    doesn't count. Texts without words, nulls included, have zeros."""
    parts = [np.zeros((0, len(STATISTICS)))]
    for _, _, data, offsets in row_blocks(column):
        words = split_words(data, offsets, NOT_SPACE)
        rows, n = words.rows, np.maximum(words.per_row(), 1)
        size = np.diff(offsets)
        row_of = np.repeat(np.arange(rows), size)
        shares = np.bincount(row_of * len(_CLASSES) + _CLASS_OF[data], minlength=rows * len(_CLASSES)).reshape(rows, -1)
        length = words.end - words.start
        longest = np.zeros(rows, np.int64)
        np.maximum.at(longest, words.row, length)
        hashes = words.hashes()
        distinct, commonest = _distinct(words.row, hashes, rows)
        first, pairs = words.windows(hashes, 2)
        lines = split_words(data, offsets, np.arange(256) != 0x0A, lower=False)
        own = np.stack([np.bincount(words.row, length, rows) / n, np.log1p(longest), distinct / n, commonest / n,
                        1 - _distinct(words.row[first], pairs, rows)[0] / np.maximum(n - 1, 1),
                        1 - _distinct(lines.row, lines.hashes(), rows)[0] / np.maximum(lines.per_row(), 1)], 1)
        block = np.concatenate((shares / np.maximum(size, 1)[:, None], own), 1)
        block[words.per_row() == 0] = 0
        parts.append(block)
    return np.concatenate(parts)


def _distinct(row: np.ndarray, values: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of distinct values in each row, and how often the commonest occurs."""
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    start = np.flatnonzero(new)
    most = np.zeros(rows, np.int64)
    np.maximum.at(most, row[start], np.diff(np.append(start, len(row))))
    return np.bincount(row[start], minlength=rows), most


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> boosting.Forest:
    """Fit trees to the texts of ``docs`` labelled in ``labels`` (``doc_id`` and ``label``).

    Of more than ``sample_rows`` labels, those with the lowest hashes of their ids are used.
    Null labels are left out; without any label every score is the same.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(sample_rows))
    rows = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x, batch.column(2)], names=["doc_id", "x", "y"])

    sample = rows.mapInArrow(measured, "doc_id long, x array<double>, y double").toPandas().sort_values("doc_id")
    x = np.array(sample["x"].tolist(), np.float64).reshape(-1, len(STATISTICS))
    return boosting.fit(x, sample["y"].to_numpy(np.float64))


def score(docs: DataFrame, forest: boosting.Forest, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, for every text, empty ones included.

    An existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    model = docs.sparkSession.sparkContext.broadcast(forest)
    names = [*docs.columns, "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.value.predict(x))], names=names)

    return docs.mapInArrow(scored, docs.withColumn("score", F.lit(0.0)).schema)
