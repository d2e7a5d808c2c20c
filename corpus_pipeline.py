"""Turn raw documents into token files for training.

Poor and toxic documents go, then all but one of each group of near-duplicates,
then documents that hold passages of the benchmark. The rest is mixed to target
weights per source and written as token ids. Every stage is written as Parquet
before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.decontamination import drop_contaminated, find_contamination
from tillflow.llm.jobs import document_reviews, token_file_summary
from tillflow.llm.mixing import mix_sources, repeat_by_copies
from tillflow.llm.quality import score_documents
from tillflow.llm.simhash import drop_near_duplicates
from tillflow.llm.staging import stage


def keeping_columns(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` takes, with all columns of ``docs`` as they were, also those named like one that it adds."""
    apart = docs.toDF(*[c if c in ("doc_id", "text", "source") else f"own_{i}" for i, c in enumerate(docs.columns)])
    return choose(apart).select(*apart.columns).toDF(*docs.columns)


def keep_fit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    reviews = document_reviews(spark, sf_dir)
    return keeping_columns(docs, lambda rows: score_documents(rows, reviews).where("accepted"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return keeping_columns(docs, lambda rows: drop_contaminated(find_contamination(rows, benchmark)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keeping_columns(docs, lambda rows: repeat_by_copies(mix_sources(rows)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_file_summary(docs)


STAGES = [
    ("quality", keep_fit),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_clean),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; position, length and checksum of each document in the token files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
