"""The corpus jobs over a folder of tables: each takes a session and the folder, and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (exact_top_k, fingerprints, jaccard_join, mixing, sentence_pieces, substring_dedup, suffix_dedup, token_alignment,
                           token_counts, toxicity, url_filter, warc)
from touchline.llm.staging import keep
from touchline.llm.url_filter import Rule

# What a crawl of the sample hosts may keep.
URL_RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"), Rule("block", "net/es/"),
             Rule("block", "net/fr/"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, with sources weighing 5, 2 and 1 in turn."""
    return mixing.mix(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as WARC archives, read them back, and describe every record's payload."""
    return warc.archived_pages(read_table(spark, root, "pages"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by a model of URL forms."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of byte-level BPE tokens of every document, and whether it exceeds 1,024."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: each document's shingle count and the smallest id of its group."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one, by exact inner product."""
    return exact_top_k.top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the text without them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return substring_dedup.without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to an edited copy's and to the next document's."""
    return fingerprints.edited_fingerprints(read_table(spark, root, "documents"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests, with the bytes the pieces cover."""
    encoded = sentence_pieces.encode_documents(read_table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels is held out to measure the model."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = toxicity.score_toxicity(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its links are in the whole corpus."""
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                           tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = keep(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "link_a", "link_b"), "token-links")
    return token_alignment.weigh_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document belong to 100 bytes that stand earlier in the corpus, and a digest of the others."""
    cut = suffix_dedup.without_repeated_bytes(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
