"""Turns raw documents into clean token ids, in five stages.

Each stage takes the documents its predecessor kept, as written to Parquet, so that a failed run
loses one stage at most and no stage computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.bpe import with_token_ids
from chainledger.llm.decontaminate import without_benchmark_documents
from chainledger.llm.frames import free_name, written
from chainledger.llm.line_dedup import without_repeated_lines
from chainledger.llm.near_dedup import without_near_duplicates
from chainledger.llm.toxicity import fit_toxicity, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model fitted on the labelled ones."""
    score = free_name(docs, "toxicity")
    scored = with_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), score)
    return scored.where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id also has, and documents that have no text left by that."""
    lost = free_name(docs, "lost")
    cut = without_repeated_lines(docs, dropped=lost)
    cut = cut.where((F.col(lost) == 0) | F.col("text").rlike(r"[^ \t\n\r\f\x0B]")).drop(lost)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a long part of one, also with a few edits."""
    return without_benchmark_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text; `text` is what they decode to, which is what a model will see."""
    return with_token_ids(docs, decoded="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that pass all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
