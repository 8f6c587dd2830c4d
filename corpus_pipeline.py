"""From raw documents to token ids for training, one stage after another.

Each stage takes the documents that the one before it left, written as Parquet and read again, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.llm import jobs, line_runs, mixing, pieces, repetition, simhash
from cellvet.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return repetition.judge_repetition(docs, into="_quality").where("_quality.kept").drop("_quality")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones hold; those that lose all their text go."""
    cut = line_runs.drop_repeated_lines(docs)
    left = cut.where((F.col("n_lines_cut") == 0) | F.col("text").rlike(line_runs.WORD)).drop("n_lines_cut")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.take_mix(docs, jobs.MIX_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they give its text back."""
    return pieces.encode_texts(docs, jobs.piece_model(), lossless="lossless").drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's result."""
    folder = scratch_path(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
