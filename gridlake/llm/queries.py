"""Every operator applied to the tables of a folder: ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (alignment, fingerprints, fluency, leakage, licenses, maintext, neardup, negatives, pieces, quality,
                          repeats, toxicity, urlrules)

#: Hosts and paths to take or leave.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]
#: A text below this score is not worth training on.
LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; tasks then find this package where this process has it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """One document in five, by its id, which no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def piece_model(folder: str | None = None) -> pieces.Pieces:
    """The subword vocabulary of a folder of tokenizers, by default the one that ``TOKENIZER_DIR`` names."""
    return pieces.load_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "removal.n_words", "removal.n_removed", F.sha2(left, 256).alias("kept_sha256"), "removal.removed")


def subword_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as subword pieces, and whether they spell its text exactly."""
    return pieces.round_trip(read_table(spark, folder, "documents"), piece_model())


def text_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Counting rules and perplexity bands, and which documents pass both."""
    return fluency.score_fluency(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used, and the rule that says so."""
    return urlrules.judge_urls(read_table(spark, folder, "pages"),
                               spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being good text, learnt from the labelled documents that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose shingles agree to 85 %; the smallest id of each group is kept."""
    groups = neardup.near_duplicates(read_table(spark, folder, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices inside each document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def toxic_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity and its toxic spans, learnt from the labelled documents that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train_tagger(docs, labels.where(~held_out()))
    return toxicity.tag_toxic(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= MOST_TOXICITY).cast("int").alias("predicted"), "toxicity.spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words inside each document."""
    found = leakage.find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                               read_table(spark, folder, "benchmark"))
    hits, items = F.size("leaks.hits").cast("long"), F.col("leaks.items")
    return found.select("doc_id", "leaks.n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return maintext.extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose similarity fingerprints differ in few bits."""
    return fingerprints.similar_fingerprints(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer line up in each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    files = alignment.load_tokenizers(os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    return alignment.align_tokens(read_table(spark, folder, "documents"), files)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred. One label in seven is moved on, as mislabelled rows would be."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(read_table(spark, folder, "embeddings").withColumn("label", moved),
                                    anchor=F.col("vec_id") % 100 == 0)
