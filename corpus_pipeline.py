"""Prepares the ``documents`` of a table folder for training, stage by stage.

Documents of low quality go first, so that later stages work on less; near-duplicates go before
benchmark passages are cut out, as cutting would make copies differ. ``run`` applies all stages
and saves each one's result in the shared folder, where the next one reads it.

Every stage takes null and empty texts, repeated rows, null ids and empty tables, and keeps columns
that it doesn't know, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import decontamination, near_duplicates, piece_encoding, quality_classifier, quality_rules
from crawlframe.session import new_run_dir, ship_package


def _packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as the struct ``given``, where no name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("given"), "text")


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col("given").getField(c).alias(c) for c in docs.columns])


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose predicted quality reaches the accepted score; trained on ``labels``.

    Null and empty texts get a score like any other.
    """
    ship_package(spark)
    forest = quality_classifier.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_classifier.score(_packed(docs), forest)
    return _unpacked(scored.where(F.col("score") >= quality_classifier.ACCEPTED_SCORE), docs)


def accept_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are no outliers of their language and source.

    Null and empty texts are too short to pass.
    """
    row = F.xxhash64("text", "lang", "source")
    judged = quality_rules.judge(docs.select("doc_id", "text", "lang", "source", row.alias("row")))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("rejected_id"), F.col("row").alias("rejected_row")).distinct()
    packed = _packed(docs).withColumns({"id": F.col("given.doc_id"), "row": F.xxhash64("text", "given.lang", "given.source")})
    # The hash alone could reject a good document among billions, so the id must agree as well.
    same = F.col("id").eqNullSafe(F.col("rejected_id")) & (F.col("row") == F.col("rejected_row"))
    return _unpacked(packed.join(rejected, same, "left_anti"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest id, and one row of each document.

    Texts without words are near-duplicates of nothing.
    """
    ship_package(spark)
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``; those made mostly of such passages go whole.

    Where a text is cut, its number of characters in ``n_chars`` follows, if there is such a column.
    """
    ship_package(spark)
    marked = decontamination.find_passages(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    clean = decontamination.remove_passages(marked.withColumn("cut", F.size("hits.spans") > 0))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("cut"), F.length("text")).otherwise(F.col("given.n_chars"))
        clean = clean.withColumn("given", F.col("given").withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)))
    return _unpacked(clean, docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, with the bytes of the text that each piece stands for.

    Null and empty texts have the end id alone.
    """
    ship_package(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode(docs.select("doc_id", "lang", "source", "text"), model).select("doc_id", "lang", "source", "pieces.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", accept_quality),
    ("quality rules", accept_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``; the encoded documents that remain."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
