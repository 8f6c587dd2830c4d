"""The operators of this package over the tables of a data folder, with production settings.

Each job takes ``(spark, data_dir)`` and reads whole tables: ``documents`` (doc_id, text, lang,
source, n_chars), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.llm import backoff, byte_repeats, line_runs, mixing, neighbours, phrases, pieces, repetition, shards, simhash, url_rules
from cellvet.session import scratch_path

#: Sites that the crawl takes and leaves out.
CRAWL_RULES = (
    url_rules.site_rule("allow", "com"),
    url_rules.site_rule("block", "example.com", "/en/"),
    url_rules.site_rule("allow", "www.example.com", "/en/"),
    url_rules.site_rule("block", "net", "/es/"),
    url_rules.site_rule("block", "net", "/fr/"),
)

#: Weights that the sources of the training mix take in turn.
MIX_WEIGHTS = (3, 1, 2)
#: Bytes of text in a shard of the training corpus, at most.
SHARD_BYTES = 64 << 20
#: Phrases listed for each language.
PHRASES = 2_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page: ``page_id, host, path, rule, verdict``."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for each document."""
    judged = repetition.judge_repetition(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a weighted mix takes from each document, repeats counted."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents into shards of the training corpus: ``doc_id, n_bytes, shard, shard_bytes`` as found there."""
    docs = table(spark, data_dir, "documents").withColumn("n_bytes", F.octet_length("text"))
    folder = scratch_path(spark, "shards")
    shards.write_shards(docs, folder, SHARD_BYTES, "n_bytes", by=["doc_id", "text"])
    found = shards.read_shards(spark, folder, docs.schema).select("doc_id", "n_bytes", "shard")
    held = found.groupBy("shard").agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("shard_bytes"))
    return found.join(held, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")


def piece_model() -> bytes:
    """The SentencePiece model of the training run, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of each document, and whether they give the text back: ``doc_id, n_tokens, lossless, token_ids``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_texts(docs, piece_model(), lossless="lossless")
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "lossless", "token_ids")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: ``query_id, rank, vec_id, score``."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, later copies of repeated lines cut: ``doc_id, text, n_lines_cut``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_lines(docs)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice or more."""
    cut = byte_repeats.cut_repeated_bytes(table(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's wording is in the corpus: ``doc_id, n_words, log_score, mean_score``."""
    scored = backoff.score_documents(table(spark, data_dir, "documents"))
    return scored.withColumn("mean_score", F.try_divide("log_score", "n_words"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language of the corpus."""
    return phrases.mine_phrases(table(spark, data_dir, "documents").select("lang", "text"), PHRASES)
