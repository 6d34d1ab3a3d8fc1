"""From raw documents to packed training sequences: toxic texts, repeated passages, near duplicates and
benchmark passages go, and what is left is packed.

Each stage takes the documents that the one before it kept and writes its own result, so a run can be
looked into, or taken up again, at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.llm.common import shared_path, ship_package, table
from wharfline.llm.decontaminate import drop_contaminated
from wharfline.llm.line_dedup import remove_repeated_passages
from wharfline.llm.packing import pack
from wharfline.llm.simhash import keep_one_per_group
from wharfline.llm.toxicity import drop_toxic, is_held_out, learn


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't resemble toxic examples."""
    labels = table(spark, source_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return drop_toxic(docs, learn(docs, labels))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages that stand in an earlier one."""
    return remove_repeated_passages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    ship_package(spark)
    return keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages to speak of."""
    return drop_contaminated(docs, table(spark, source_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences: pieces of documents with their ids and places."""
    ship_package(spark)
    return pack(docs).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, f"stage-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
