"""Several stored tables that change together.

The rows of each table lie in parts, Parquet folders that are written once.
Which parts belong to the tables is listed in a small versioned table. A load
writes its new parts first and then publishes one new version of that list,
so readers see all of a load or nothing of it, and a load that fails halfway
leaves no trace in the tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store

PART = "parte"
# Rows are written once and read by many loads, so the smaller files are worth their compression time.
_FILES = {"compression": "zstd"}
_PIECES = f"tabla string, {PART} int, carpeta string"


def part_of(keys: Iterable[str], parts: int) -> Column:
    """The part of a row when a table is split by a hash of its key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


@dataclass(frozen=True)
class Piece:
    table: str
    part: int | None
    folder: str


class TableSet:
    """The published state of the tables below ``path``, as of when it was opened."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.listing = spark, path.rstrip("/"), f"{path.rstrip('/')}/piezas"
        versions = store.list_versions(spark, self.listing)
        self.version = versions[-1] if versions else 0
        rows = store.read_version(spark, self.listing, self.version, _PIECES).collect() if versions else []
        self.pieces = [Piece(*row) for row in rows]

    def read(self, table: str, schema, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its ``parts``; none if nothing was stored yet."""
        wanted = None if parts is None else set(parts)
        folders = [p.folder for p in self.pieces if p.table == table and (wanted is None or p.part in wanted)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def begin(self) -> Load:
        return Load(self.spark, self.path)


class Load(TableSet):
    """Changes to the tables that readers see once they are published. Reading
    from a load shows its own changes."""

    def add(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table."""
        folder = self._new_folder(table)
        rows.write.options(**_FILES).parquet(folder)
        self.pieces.append(Piece(table, None, folder))

    def replace(self, table: str, rows: DataFrame, parts: Iterable[int], dealt: bool = False) -> None:
        """Put ``rows``, which name their part in the column ``parte``, in the place of the given parts.

        Rows that are already ``dealt`` out by part aren't shuffled again."""
        folder, gone = self._new_folder(table), set(parts)
        (rows if dealt else rows.hint("rebalance", PART)).write.options(**_FILES).partitionBy(PART).parquet(folder)
        self.pieces = [p for p in self.pieces if p.table != table or p.part not in gone]
        self.pieces += [Piece(table, part, f"{folder}/{PART}={part}") for part in sorted(gone & store.partitions(self.spark, folder, PART))]

    def replace_all(self, table: str, rows: DataFrame) -> None:
        """Put ``rows`` in the place of everything a table holds."""
        self.pieces = [p for p in self.pieces if p.table != table]
        self.add(table, rows)

    def publish(self) -> int:
        """Make the changes visible. It fails if another load was published in the meantime."""
        listed = self.spark.createDataFrame([(p.table, p.part, p.folder) for p in self.pieces], _PIECES)
        return store.write_version(listed.coalesce(1), self.listing, version=self.version + 1)

    def _new_folder(self, table: str) -> str:
        return f"{self.path}/{table}/{uuid.uuid4().hex}"
