"""Warehouse tables as versioned Parquet folders, and report export.

Parquet files cannot be updated in place, so each write of a table creates a
new version folder ``<table>/version=<n>`` and never touches an existing one,
which means no job ever overwrites a path another job is reading. Spark
writes the ``_SUCCESS`` marker only after every task's files are committed,
so a version counts as published exactly when its marker exists: a failed
or half-finished write leaves the previous version as the latest, and
earlier versions stay readable unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_versions(spark: SparkSession, table_path: str, published_only: bool = True) -> list[int]:
    """Version numbers present under the table folder, ascending."""
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.search(status.getPath().getName())
        if not m or not status.isDirectory():
            continue
        if published_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        out.append(int(m.group(1)))
    return sorted(out)


def partitions(spark: SparkSession, path: str, column: str) -> set[int]:
    """The values of an integer partition column below a written folder."""
    fs, root, _ = _fs(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(root))
    return {int(name.split("=")[1]) for name in names if name.startswith(f"{column}=")}


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/version={version:012d}"


def write_version(df: DataFrame, table_path: str, partition_by: tuple = (), version: int | None = None) -> int:
    """Write ``df`` as the next version of the table and return its number.

    The next number is one above every folder present, published or not, so
    a retried write never reuses the folder of a failed one.
    """
    spark = df.sparkSession
    if version is None:
        existing = list_versions(spark, table_path, published_only=False)
        version = (existing[-1] + 1) if existing else 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(table_path, version))
    return version


def read_version(spark: SparkSession, table_path: str, version: int | None = None, schema=None) -> DataFrame:
    """Read a published version (the latest by default)."""
    if version is None:
        published = list_versions(spark, table_path)
        if not published:
            raise FileNotFoundError(f"no published version under {table_path}")
        version = published[-1]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(table_path, version))


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report as header-bearing CSV files or as Parquet.

    CSV: a header line, NULL as an empty field, empty text as ``""``, and any
    field with a separator, quote or line break quoted (quotes doubled).
    White space is written as it is.
    """
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
        return
    if fmt != "csv":
        raise ValueError(f"unknown export format {fmt!r}")
    (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_report(spark: SparkSession, path: str, schema, fmt: str = "csv") -> DataFrame:
    """Read an exported report back with the source schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    # An unquoted empty field is NULL and a quoted one ("") is empty text: the
    # parser hands back the null marker only for the former, so the marker must
    # differ from the empty string.
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\u0000").option("emptyValue", "")
            .csv(path))


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a database table, split into ``partitions`` range reads on a numeric column."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
               batch_size: int = 10000) -> None:
    """Write rows to a database table in batched inserts, one connection per task."""
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties)
