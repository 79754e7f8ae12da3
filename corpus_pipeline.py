"""Prepare a corpus of documents for training, in five stages.

Toxic documents go, one document of each group of near duplicates stays, passages
that occur more than once go, documents with benchmark passages go, and what is left
becomes subword pieces. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import leakage, neardup, pieces, repeats, toxicity
from gridlake.llm.frames import unused
from gridlake.llm.queries import MOST_TOXICITY, held_out, piece_model, read_table
from gridlake.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most toxic word is below :data:`MOST_TOXICITY`."""
    model = toxicity.train_tagger(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    found = unused("toxicity", docs)
    return toxicity.tag_toxic(docs, model, into=found).where(F.col(f"{found}.score") < MOST_TOXICITY).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the smallest id, and among equal ids the smallest text hash.

    Rows are told apart by a number that is written down first, so ids may repeat or be null.
    """
    row = unused("row", docs)
    folder = f"{ensure_checkpoint_dir(spark)}/numbered-{uuid.uuid4().hex[:12]}"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = neardup.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.col(row).alias("row"))
    ranks = numbered.select(F.col(row).alias("of"), rank.alias("rank"))
    first = (groups.select(F.col("doc_id").alias("of"), "component_id").join(ranks, "of")
             .groupBy("component_id").agg(F.min("rank").alias("rank")).select(F.col("rank.row").alias("first")))
    return numbered.join(first, numbered[row] == first["first"], "left_semi").drop(row)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    found = unused("removal", docs)
    left = repeats.remove_repeats(docs, into=found)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(f"{found}.n_removed") > 0, F.length("text"))
                               .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.drop(found)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = unused("leaks", docs)
    rows = leakage.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), into=found)
    return rows.where(F.size(f"{found}.hits") == 0).drop(found)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as subword pieces, checked by decoding them."""
    return pieces.round_trip(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_leaks),
    ("subword_pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last.

    Each stage's result is written to a new folder beside the session's checkpoints, so a lost
    executor never repeats earlier stages.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
