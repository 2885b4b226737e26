"""From a raw text corpus to packed training sequences, stage by stage.

Each stage takes what the one before it kept.  ``run`` writes every stage's result as
Parquet and reads it again, so a failed run loses one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.decontamination import remove_contaminated
from tradelens.llm.near_duplicates import near_duplicate_groups
from tradelens.llm.packing import pack_documents
from tradelens.llm.personal_data import mask_personal_data
from tradelens.llm.quality import trusted_ids, with_quality
from tradelens.session import scratch_path, table_path


def _renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with names that no operator adds itself, so that none of its columns is replaced."""
    return docs.toDF(*[f"own_{c}" for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    rows, trusted = _renamed(docs), trusted_ids(spark, sf_dir).withColumnRenamed("doc_id", "own_doc_id")
    judged = with_quality(rows, trusted, "own_doc_id", "own_text", "own_lang")
    return judged.where("accepted").select(*rows.columns).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, if any has one."""
    # Ids may repeat or be missing, so each row gets a number, written once so that it stays the same.
    where = scratch_path(spark, "numbered-documents")
    _renamed(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(where)
    rows = spark.read.parquet(where)
    groups = near_duplicate_groups(rows, "row", "own_text").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("own_doc_id").isNull(), "own_doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "own_doc_id"), "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").drop("row").toDF(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of each piece of personal data; ``n_chars``, if there, counts the new text."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    where = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{where}/{number}")
        docs = spark.read.parquet(f"{where}/{number}")
    return docs
