"""From raw documents to packed training sequences: each stage works on what the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.common import read_table, shared_folder
from roadledger.llm.exact_duplicates import exact_duplicates
from roadledger.llm.mixing import repeated
from roadledger.llm.packing import packed_sequences
from roadledger.llm.quality_rules import judged
from roadledger.llm.simhash import near_duplicates

ROW = "corpus_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs`` with a number of its own for each row, as ids may be missing or repeated."""
    path = shared_folder(spark, "numbered-documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_row(numbered: DataFrame) -> DataFrame:
    """The documents with their row number as doc_id, so that decisions name rows."""
    return numbered.withColumn("doc_id", F.col(ROW))


def _chosen(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row number is among ``rows``."""
    return numbered.join(rows, ROW, "left_semi").drop(ROW)


def _one_of_each(numbered: DataFrame, groups: DataFrame, best: Callable[[Column], Column], *order: Column) -> DataFrame:
    """The row number of the ``best`` document by ``order`` in each group of ``groups`` (doc_id, group);
    equal ids are told apart by their row numbers."""
    ranked = numbered.select(ROW, "doc_id").join(groups.withColumnRenamed("doc_id", ROW), ROW)
    return ranked.groupBy("group").agg(best(F.struct(*order, ROW)).alias("best")).select(f"best.{ROW}")


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    numbered = _numbered(spark, docs)
    return _chosen(numbered, judged(_by_row(numbered)).where("kept").select(F.col("doc_id").alias(ROW)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest doc_id."""
    numbered = _numbered(spark, docs)
    groups = exact_duplicates(_by_row(numbered)).select("doc_id", F.col("keep_id").alias("group"))
    return _chosen(numbered, _one_of_each(numbered, groups, F.max, F.col("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id; a missing id comes last."""
    numbered = _numbered(spark, docs)
    groups = near_duplicates(_by_row(numbered)).select("doc_id", F.col("component_id").alias("group"))
    return _chosen(numbered, _one_of_each(numbered, groups, F.min, F.col("doc_id").isNull(), F.col("doc_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeated(docs, F.array("source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written to the
    shared checkpoint folder and read again, so a lost executor never sends
    the work back to an earlier stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
