"""Landed files: listing report folders and picking the newest file in each.

The listing reads only file metadata (path, size, modification time) through
the ``binaryFile`` source; the content column is never requested, so no file
body is read. Folders are compared by their parent path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import ensure_checkpoint_dir


def landed_files(spark: SparkSession, path: str, suffixes=None) -> DataFrame:
    """Every file under ``path`` (recursively) as (carpeta, archivo, ruta, bytes, modificado).

    ``suffixes`` keeps only names ending in one of them, ignoring case.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))
    files = files.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("carpeta"),
                         F.regexp_extract("path", r"([^/]*)$", 1).alias("archivo"),
                         F.col("path").alias("ruta"), F.col("length").alias("bytes"),
                         F.col("modificationTime").alias("modificado"))
    if suffixes:
        name = F.lower(F.col("archivo"))
        keep = F.lit(False)
        for s in suffixes:
            keep = keep | name.endswith(s.lower())
        files = files.filter(keep)
    return files


def latest_file(files: DataFrame) -> DataFrame:
    """The newest file per folder by modification time; a tie goes to the
    greatest path. A grouped aggregation with partial maxima per task."""
    best = F.max_by(F.struct("archivo", "ruta", "bytes", "modificado"), F.struct("modificado", "ruta"))
    return files.groupBy("carpeta").agg(best.alias("__b")).select("carpeta", "__b.*")


_BROKEN = "__broken_page"


def read_json_pages(spark: SparkSession, path: str, schema) -> tuple[DataFrame, DataFrame]:
    """Landed API pages under ``path`` as (records, malformed pages).

    Each file holds one JSON document, an array of records or a single record,
    and every record becomes a row. An explicit ``schema`` avoids a pass to
    infer one and gives absent fields as NULL. A page that is cut off, is no
    JSON or doesn't fit the schema is set aside whole, as (ruta, contenido).
    Files are split across tasks, but a document is parsed whole, so page files
    should be of page size. They are parsed once and kept in the shared
    checkpoint folder, so both results tell of the same reading.
    """
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    ensure_checkpoint_dir(spark)
    pages = (spark.read.schema(StructType([*fields, StructField(_BROKEN, StringType())])).option("multiLine", True)
             .option("columnNameOfCorruptRecord", _BROKEN).option("recursiveFileLookup", "true").json(path)
             .select("*", F.col("_metadata.file_path").alias("__path")).checkpoint())
    broken = pages.where(F.col(_BROKEN).isNotNull()).groupBy(F.col("__path").alias("ruta"))
    return pages.where(F.col(_BROKEN).isNull()).select(*fields.names), broken.agg(F.first(_BROKEN).alias("contenido"))


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """The records of ``read_json_pages`` alone."""
    return read_json_pages(spark, path, schema)[0]
