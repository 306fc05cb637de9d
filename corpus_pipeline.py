"""From raw documents to training tokens: filter, deduplicate, mix and encode, one stored table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import jaccard_join, mixing, sentence_pieces, substring_dedup, toxicity
from touchline.llm.queries import read_table, tokenizer_path
from touchline.llm.staging import keep, with_own_ids


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model, trained on ``labels``, rejects."""
    # The documents may have columns named like the model's own.
    aside = {c: f"own {c}" for c in ("score", "predicted") if c in docs.columns}
    scored = toxicity.score_toxicity(docs.withColumnsRenamed(aside), read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 0").drop("score", "predicted").withColumnsRenamed({new: old for old, new in aside.items()}).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row of the smallest id."""
    rows, own = with_own_ids(docs, "doc_id")
    copies = jaccard_join.similar_documents(rows, own).where("doc_id <> component_id").select(F.col("doc_id").alias(own))
    return rows.join(copies, own, "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand earlier in the corpus."""
    rows, own = with_own_ids(docs, "doc_id")
    return substring_dedup.without_repeats(rows, own).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw 150 % of the words, sources weighing 5, 2 and 1 in turn; a document drawn twice has two rows."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every drawn document."""
    pieces = sentence_pieces.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("mixing to target weights", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; each stage's table is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = keep(stage(spark, docs, sf_dir), f"pipeline-{number}")
    return docs
