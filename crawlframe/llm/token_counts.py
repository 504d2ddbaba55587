"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a character; dynamic
programming carries the best score up to there and its number of pieces. No piece reaches over
a space, so texts are counted word by word, and a word that occurs often is counted once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import mul

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import row_blocks

MARK = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words that a worker remembers; beyond that it starts afresh.
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 50_000
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceCounter(dict):
    """Word -> number of tokens, for the words counted so far."""

    def __init__(self, vocabulary: list[tuple[str, float]], byte_pieces: bool = False):
        super().__init__()
        self.byte_pieces = byte_pieces
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, (piece, _) in enumerate(vocabulary):
            self.automaton.add_word(piece, i)
        if vocabulary:
            self.automaton.make_automaton()
        self.length = np.array([len(piece) for piece, _ in vocabulary], np.int64)
        self.score = np.array([score for _, score in vocabulary], np.float64)
        self.unknown = self.score.min(initial=0.0) - UNKNOWN_PENALTY
        self.whole_words = not any(MARK in piece.lstrip(MARK) for piece, _ in vocabulary)

    def _count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, all words advancing by one character at a time.

        Of equally good segmentations the one wins whose last piece is longest, at every character;
        unknown characters in a row are one token, or with byte pieces one for each byte.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(sizes + 1) - sizes - 1
        hits = self.automaton.iter("\0".join(words)) if len(self.automaton) else ()
        end, piece = np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2).T
        length, node = self.length[piece], end + 1
        step = node - start[np.searchsorted(start, end, side="right") - 1]
        order = np.lexsort((-length, step))
        node, length, score, step = node[order], length[order], self.score[piece[order]], step[order]
        groups = np.flatnonzero(np.diff(step * (self.length.max(initial=0) + 1) - length, prepend=-1))
        until = np.append(groups[1:], len(node))

        best, count = np.full(int(sizes.sum()) + len(words), -np.inf), np.zeros(int(sizes.sum()) + len(words), np.int64)
        unknown, single = np.zeros(len(best), bool), np.zeros(len(best), bool)
        if self.byte_pieces:
            code = np.frombuffer("\0".join(words).encode("utf-32-le"), np.uint32)
            width = np.append(0, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        best[start] = 0
        single[node[length == 1]] = True
        by_size = start[np.argsort(-sizes, kind="stable")]
        longer = len(words) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0) + 1))
        g = 0
        for k in range(1, int(sizes.max(initial=0)) + 1):
            while g < len(groups) and step[groups[g]] == k:
                of = slice(groups[g], until[g])
                at, before = node[of], node[of] - length[groups[g]]
                total = best[before] + score[of]
                wins = total > best[at]
                best[at[wins]], count[at[wins]] = total[wins], count[before[wins]] + 1
                g += 1
            at = by_size[:longer[k]] + k
            at = at[~single[at]]
            at = at[best[at - 1] + self.unknown > best[at]]
            best[at], unknown[at] = best[at - 1] + self.unknown, True
            count[at] = count[at - 1] + (width[at] if self.byte_pieces else ~unknown[at - 1])
        return count[start + sizes]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        marked = [MARK + text.replace(" ", MARK) if text else "" for text in texts]
        words = [Counter(_WORD.findall(m)) if self.whole_words else Counter([m] if m else []) for m in marked]
        new = list(set().union(*words).difference(self))
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i:i + WORDS_AT_ONCE]
            self.update(zip(some, self._count(some).tolist(), strict=True))
        return [sum(map(mul, map(self.__getitem__, c), c.values())) for c in words]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text", byte_pieces: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each text under the (piece, log probability) pairs.

    Spaces, and one put before each text, are the mark that pieces have for them. Null and empty
    texts have no token. With ``byte_pieces`` the tokenizer also has a piece for every byte, which
    spell unknown characters. An existing column ``n_tokens`` is replaced.
    """
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value, byte_pieces)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            counts = [n for i, j, _, _ in row_blocks(column)
                      for n in counter.count([t or "" for t in column.slice(i, j - i).to_pylist()])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)
