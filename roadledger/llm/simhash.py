"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import kept, read_table, utf8
from .components import connected_components

HASH_SEED = 42
# Hashes whose bits are counted at a time, which bounds memory for very long texts.
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text in UTF-8 as a signed 64-bit number: a bit is set if
    it is set in over half the hashes of the word shingles. No words give 0."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    if len(found) < shingle:
        grams, n = [b" ".join(found)], 1
    else:
        grams, n = map(b" ".join, zip(*(found[i:] for i in range(shingle)))), len(found) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        octets = hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return column


def _flips(bits: int) -> list[int]:
    """Signed 64-bit masks with at most ``bits`` bits set."""
    masks = (sum(1 << b for b in chosen) for k in range(bits + 1) for chosen in combinations(range(64), k))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, other) between the fingerprints of ``prints`` (fingerprint,
    each once) that connect all pairs differing in at most ``max_distance``
    bits, an even number.

    Two fingerprints that close share a variant within half the distance of
    both. A variant is met by no more fingerprints than its ball has points
    (65 for two bits), so no group can grow; its members are linked to the
    lowest one, which connects what all their pairs would.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    flips = F.array(*map(F.lit, _flips(max_distance // 2)))
    variants = (prints.select("fingerprint", F.explode(flips).alias("flip"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")))
    lowest = F.min("fingerprint").over(Window.partitionBy("variant"))
    pairs = variants.select(F.col("fingerprint").alias("node"), lowest.alias("other")).where("node <> other").distinct()
    return pairs.where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``docs``.

    Documents are linked when their SimHash fingerprints over word shingles
    differ in at most ``max_distance`` bits; component_id is the smallest
    doc_id reachable over links. Equal fingerprints are reduced to one before
    the search. Null and blank texts have fingerprint 0. Rows that repeat a
    doc_id are each kept; a null doc_id is never the smallest, and component_id
    is null only where no row of a component has an id. Other columns are
    ignored.
    """
    prints = kept(docs.select("doc_id", _fingerprints(shingle)(utf8(F.col("text"))).alias("fingerprint")))
    distinct = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
