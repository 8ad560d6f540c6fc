"""Preparing a table of documents for language-model training, stage by stage.

Each stage takes what the one before it kept. Documents of low quality go, then near copies (one of
each group stays) and documents that hold benchmark passages. The rest is sampled to
the target mix of sources, languages and topics and written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_overlaps
from strata.llm.quality import accepted_documents, quality_model
from strata.llm.similar_documents import similar_documents
from strata.llm.source_mixing import mixed_sample
from strata.llm.token_files import tokenized
from strata.session import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those with one of ``ids``, which are stored first so that Spark knows their size."""
    gone = materialize(ids.select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted_documents(docs, quality_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows that repeat an id stay or go together."""
    return _without(docs, similar_documents(docs).where("doc_id != class_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return _without(docs, benchmark_overlaps(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def draw_target_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """A sample of the documents whose tokens meet the target shares."""
    return mixed_sample(docs).where("sampled").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids in the files written."""
    return tokenized(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", draw_target_mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
