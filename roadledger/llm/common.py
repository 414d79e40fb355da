"""Helpers shared by the text operators: shared folders, word splitting, plain lower case."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ..session import ensure_checkpoint_dir

# The six ASCII white-space characters that separate words: space, tab to carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def kept(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, so that later
    steps read them back and a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


@F.pandas_udf(BinaryType())
def ascii_lower(texts: pd.Series) -> pd.Series:
    """UTF-8 bytes with A-Z lower-cased and every other character as it is; null is empty."""
    return texts.map(lambda b: b"" if b is None else b.lower())


def utf8(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark removes the shuffle files of each query when it
    ends, so that steps which store their results don't add up on disk."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
