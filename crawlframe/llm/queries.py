"""Corpus operators applied to a folder of tables, one function per query."""

from __future__ import annotations

import math
import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from . import decontamination, packing, repeated_passages
from . import near_duplicates as duplicates
from . import piece_encoding as pieces
from . import quality_classifier as classifier
from . import quality_rules as rules
from . import sharding, suffix_tree, token_counts, vector_clusters


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule outcomes and the robust outlier verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return rules.judge(docs)


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards that match the mixture of sources, sizes at most a row apart."""
    whole = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"))
    placed = sharding.interleaved_shards(rows, shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stands for that group."""
    return duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items these are from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    hits = F.col("hits")
    return decontamination.find_passages(docs, _table(spark, folder, "benchmark")).select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (hits["n_hit"] > 0).alias("contaminated"),
        hits["spans"].alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; every fifth hash of ids is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    forest = classifier.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return classifier.score(docs, forest).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= classifier.ACCEPTED_SCORE).cast("int").alias("predicted"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to piece ids with an end id, and decoded again; both, and the pieces'
    places in the text, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    spans = F.xxhash64("pieces.starts", "pieces.ends").alias("spans_hash")
    ids = pieces.encode(docs, _piece_model()).select("doc_id", F.col("pieces.ids").alias("ids"), spans)
    return pieces.decode(ids, _piece_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "spans_hash")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document; every seventh hash of ids is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    tree, counts = suffix_tree.learn(docs.where(~held_out))
    return suffix_tree.score(docs, tree, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the pieces of the tokenizer model as a unigram vocabulary.

    The model ranks its pieces instead of giving probabilities; Zipf's law stands in for these.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=_piece_model())
    known = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    vocabulary = [(piece, -math.log(rank)) for rank, piece in enumerate(known, 2)]
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    byte_pieces = any(map(model.is_byte, range(model.get_piece_size())))
    return token_counts.count_tokens(docs, vocabulary, byte_pieces=byte_pieces).select("doc_id", "n_tokens")


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in packed rows of 2,048."""
    ranks = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(_table(spark, folder, "documents"), ranks)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding of 64 dimensions, after five rounds."""
    assigned, centroids = vector_clusters.cluster_vectors(
        _table(spark, folder, "embeddings"), clusters=40, rounds=5, dimensions=64, seed=2)
    return vector_clusters.with_inertia(assigned, centroids)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes that repeat an earlier passage, counted, and a digest of the others."""
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return repeated_passages.cut_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
