"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

The tokenizer library normalises by the longest prefix in the model's compiled character map and
records which source characters every normalised one is from; pieces are projected through that
record to byte spans of the source. For a model with an empty map, positions of normalised and
source text differ by the space put first, so the spans of a whole batch are sums of piece sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import row_blocks

_ENCODERS: dict[str, Encoder] = {}

PIECES = T.StructType([T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "starts", "ends")])


class Encoder:
    """A model with what projects its pieces to source bytes."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        #: Bytes of text that each piece stands for, where a space mark is a space.
        self.size_of = np.array([1 if p.is_byte(i) else len(x.replace("▁", " ").encode()) for i, x in enumerate(pieces)])
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        #: Whether normalisation only puts a space first, and no character is unknown.
        self.plain = bool(not spec.precompiled_charsmap and spec.add_dummy_prefix and spec.escape_whitespaces
                          and not spec.remove_extra_whitespaces and any(map(p.is_byte, range(len(pieces)))))

    def _aligned(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and spans of a whole text, by the source position of each normalised character."""
        pieces = self.processor.encode(text, return_type=str)
        ids = np.array([self.processor.piece_to_id(x) for x in pieces], np.int32)
        normal, source = self.processor.normalize(text, with_offsets=True)
        at = np.concatenate(([0], np.cumsum([len(c.encode()) for c in text]))).astype(np.int64)
        widths = [len(c.encode()) for c in normal]
        # For each normalised byte the source byte at which its character begins, then the end.
        place = np.append(np.repeat(at[source[:-1]], widths), at[source[-1]])
        sizes = np.array([1 if self.processor.is_byte(int(i)) else len(x.encode()) for i, x in zip(ids, pieces, strict=True)], np.int64)
        ends = np.cumsum(sizes)
        return ids, place[ends - sizes], place[ends]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, byte starts and byte ends of all pieces of ``texts``, and the pieces in each text."""
        if self.plain:
            found = self.processor.encode(texts, return_type="numpy", num_threads=1)
        else:
            found = [np.zeros(0, np.int32) for _ in texts]
        counts = np.array([len(x) for x in found], np.int64)
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        until = np.concatenate(([0], np.cumsum(self.size_of[ids])))
        first = np.concatenate(([0], np.cumsum(counts)))
        # Sizes add up to positions; those of a text begin at the space put before it.
        before = np.repeat(until[first[:-1]] + 1, counts)
        spans = [np.maximum(until[:-1] - before, 0), until[1:] - before]
        special = [i for i, t in enumerate(texts) if t and (not self.plain or "▁" in t)]
        if special:
            parts = [[x[a:b] for x in (ids, *spans)] for a, b in pairwise(first)]
            for i in special:
                parts[i] = self._aligned(texts[i])
            ids, *spans = (np.concatenate(x) for x in zip(*parts, strict=True))
            counts = np.array([len(x[0]) for x in parts], np.int64)
        return ids, *spans, counts


def _encoder(name: str) -> Encoder:
    if name not in _ENCODERS:
        with open(SparkFiles.get(name), "rb") as file:
            _ENCODERS[name] = Encoder(file.read())
    return _ENCODERS[name]


def _ship(frame: DataFrame, model_file: str) -> str:
    """Send the model to every executor; returns the name it has there."""
    frame.sparkSession.sparkContext.addFile(model_file)
    return model_file.rsplit("/", 1)[-1]


def encode(docs: DataFrame, model_file: str, text: str = "text", end_id: bool = True) -> DataFrame:
    """``docs`` with the struct ``pieces``: ``ids``, and the byte span [starts, ends) of each piece.

    The ids are those of the library's ``encode``. With ``end_id`` the model's end id follows, with
    an empty span at the text's end. Pieces that stand for single bytes have spans of one byte. Null and empty texts have no piece but the end. An existing ``pieces`` is replaced.
    """
    docs = docs.drop("pieces")
    name = _ship(docs, model_file)
    schema = T.StructType([*docs.schema.fields, T.StructField("pieces", PIECES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for i, j, _, offsets in row_blocks(column):
                texts = [t or "" for t in column.slice(i, j - i).to_pylist()]
                ids, starts, ends, counts = encoder.encode(texts)
                if end_id:
                    at, size = np.cumsum(counts), np.diff(offsets)
                    ids = np.insert(ids, at, encoder.processor.eos_id())
                    starts, ends, counts = np.insert(starts, at, size), np.insert(ends, at, size), counts + 1
                bounds = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (ids, starts, ends)]
                pieces = pa.StructArray.from_arrays(lists, names=PIECES.names)
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns, pieces], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(frame: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``frame`` with the array column ``ids`` decoded to ``text``; null ids give an empty text."""
    name = _ship(frame, model_file)
    frame = frame.drop(text)
    schema = T.StructType([*frame.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _encoder(name).processor
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            texts = [decoder.decode(x.values.to_numpy()) if x.is_valid else "" for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return frame.mapInArrow(run, schema)
