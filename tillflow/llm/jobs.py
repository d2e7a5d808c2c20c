"""Each operator applied to the tables of one folder.

Every job takes the Spark session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``pages`` as Parquet, and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import session
from tillflow.llm.decontamination import find_contamination, words_hit
from tillflow.llm.exact_dedup import exact_duplicates
from tillflow.llm.lm_scoring import score_texts
from tillflow.llm.mixing import mix_sources
from tillflow.llm.page_text import main_text
from tillflow.llm.passages import repeated_passages
from tillflow.llm.quality import score_documents
from tillflow.llm.sharding import shard_documents
from tillflow.llm.simhash import fingerprint_column, link_near_duplicates
from tillflow.llm.text import whole
from tillflow.llm.token_counts import token_count
from tillflow.llm.token_files import read_token_files, write_token_files

#: Tokens a training sequence holds.
TOKEN_LIMIT = 4096
#: Ends every document in the token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and from which items."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        words_hit().alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("contamination.starts") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a training sequence."""
    text = whole(F.col("text"))
    counted = _table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count("text", _tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to, and the one that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and check each one as read back."""
    return token_file_summary(_table(spark, folder, "documents"))


def token_file_summary(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files; position, length and checksum of each document in them."""
    written = session.fresh_dir(docs.sparkSession, "token-files")
    write_token_files(docs, _tokenizer("byte_bpe_50k.json"), END_ID, written)
    return read_token_files(docs.sparkSession, written).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    docs = _table(spark, folder, "documents").select("doc_id", fingerprint_column("text").alias("fingerprint"))
    return link_near_duplicates(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is fit for training, and whether it is accepted."""
    docs = _table(spark, folder, "documents")
    return score_documents(docs, document_reviews(spark, folder)).select("doc_id", "quality", "accepted")


def document_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people have labelled; poor and toxic ones are unfit."""
    unfit = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return _table(spark, folder, "labels").select("doc_id", unfit.alias("unfit"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    text = _table(spark, folder, "pages").select("page_id", "url", main_text("html").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable the language model finds each document, beside what word counts alone say."""
    return score_texts(_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that a document shares with an earlier one."""
    return repeated_passages(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there; equal texts share a shard as far as equal numbers allow."""
    text = whole(F.col("text"))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text.cast("binary"), 256).alias("link"),
    )
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
