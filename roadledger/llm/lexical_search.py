"""Ranked lexical search over bit-sliced Bloom signatures of the documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, shared_folder

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# A document is entered once more for each of these counts that a term reaches, so that bounds know how often it occurs.
LEVELS = (1, 2, 4, 8)
_SLICES_EACH = 3
_BITS_PER_ENTRY = 8
# Documents whose bits share the slices of one row.
_BLOCK_DOCS = 1024
# Query terms whose gains in a block of documents are held at a time.
_BLOCK_TERMS = 4096
# Queries that are searched at a time.
_BLOCK_QUERIES = 256
SCALE = 1_000_000_000


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int

    def length_factor(self, n):
        return 100 - 75 + (75 * n * self.documents) // max(self.terms, 1)

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))


def frequency_part(tf, m):
    """What ``tf`` uses of a term add to its weight in a document of length factor ``m``."""
    return (SCALE * tf) // (1000 * tf + 8 * m)


def _slices(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices of each hash at a level, one column for each of _SLICES_EACH."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes[:, None] + step[:, None] * np.arange(1 + level * _SLICES_EACH, 1 + (level + 1) * _SLICES_EACH, dtype=np.uint64))
            % np.uint64(width)).astype(np.int64)


def _hashes(found: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(found, dtype=object), categorize=False)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of slices for each block of documents of similar length."""
    for batch in batches:
        counted = []
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            counts = Counter(terms(text.as_py()))
            if counts:
                reached = [[t for t, n in counts.items() if n >= least] for least in LEVELS]
                counted.append((sum(map(len, reached)), key, counts.total(), [_hashes(r) for r in reached if r]))
        counted.sort(key=lambda entry: entry[0])
        # At most twice as many entries as the block's first document, so that a very long text widens few others.
        blocks = [[]]
        for entry in counted:
            if len(blocks[-1]) == _BLOCK_DOCS or (blocks[-1] and entry[0] > 2 * blocks[-1][0][0]):
                blocks.append([])
            blocks[-1].append(entry)
        for block in filter(None, blocks):
            width = block[-1][0] * _BITS_PER_ENTRY
            bits = np.zeros((width, -(-len(block) // 8)), np.uint8)
            for at, (_, _, _, levels) in enumerate(block):
                for level, hashes in enumerate(levels):
                    bits[_slices(hashes, level, width).ravel(), at // 8] |= np.uint8(128 >> at % 8)
            yield pa.record_batch({"keys": pa.array([[key for _, key, _, _ in block]], pa.list_(pa.int64())),
                                   "lengths": pa.array([[n for _, _, n, _ in block]], pa.list_(pa.int64())),
                                   "width": pa.array([width], pa.int64()), "slices": pa.array([bits.tobytes()], pa.binary())})


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key that only repeated rows share."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def signatures(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of ``docs`` (doc_id, text), a row for each block of
    up to 1024 documents: their keys, their lengths in terms, the number of
    slices, and the slices, each with one bit for each document.

    A term sets the bits of three slices, and others when it occurs 2, 4 and 8
    times, so a block overstates which documents have a term, never the other
    way. Documents of similar length share a block, whose slices are as many
    as its longest needs. Documents without terms are left out.
    """
    texts = _keyed(docs).select("key", "text")
    return texts.mapInArrow(_sign, "keys array<long>, lengths array<long>, width long, slices binary")


def _document_frequencies(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How many of ``docs`` hold each of the ``wanted`` terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(wanted.intersection(terms(text.as_py())))
        yield pa.record_batch({"term": pa.array(counts.keys(), pa.binary()), "df": pa.array(counts.values(), pa.int64())})

    found = _keyed(docs).select("text").mapInArrow(run, "term binary, df long").groupBy("term").agg(F.sum("df"))
    return {bytes(term): df for term, df in found.collect()}


@dataclass(frozen=True)
class _Queries:
    """A block of queries with what their terms weigh."""

    terms: dict[int, Counter]
    weights: dict[bytes, int]
    corpus: Corpus

    def bounds(self, width: int, lengths: np.ndarray, slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the most that each document of a block can score.

        Every level of a term whose slices all have a document's bit adds what
        the term can gain until the next level.
        """
        bits = np.frombuffer(slices, np.uint8).reshape(width, -1)
        places = {term: i for i, term in enumerate(self.weights)}
        used = {query: (np.array([places[term] for term in counts], np.int64), np.array(list(counts.values()), np.int64))
                for query, counts in self.terms.items()}
        bound = {query: np.zeros(len(lengths), np.int64) for query in used}
        for start in range(0, len(places), _BLOCK_TERMS):
            gains = self._gains(list(places)[start:start + _BLOCK_TERMS], bits, lengths)
            for query, (at, uses) in used.items():
                here = (at >= start) & (at < start + _BLOCK_TERMS)
                bound[query] += uses[here] @ gains[at[here] - start]
        return iter(bound.items())

    def _gains(self, found: list[bytes], bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most that each term can add to the score of each document."""
        hashes, m = _hashes(found), self.corpus.length_factor(lengths)
        most, below = np.zeros((len(found), len(lengths)), np.int64), np.zeros(len(lengths), np.int64)
        for level in range(len(LEVELS)):
            last = level == len(LEVELS) - 1
            upto = frequency_part(lengths if last else np.minimum(LEVELS[level + 1] - 1, lengths), m)
            present = np.bitwise_and.reduce(bits[_slices(hashes, level, len(bits))], axis=1)
            most += np.unpackbits(present, axis=1, count=len(lengths)) * (upto - below)
            below = upto
        return most * np.array([self.weights[term] for term in found], np.int64)[:, None]

    def score(self, query: int, found: Counter, m: int) -> int:
        return sum(uses * self.weights[term] * frequency_part(found[term], m)
                   for term, uses in self.terms[query].items() if term in found)


def _promising(queries: _Queries, at_least: dict[int, int] | None, top: int):
    """(query, key, bound) of the documents of each block: those that may reach
    the score ``at_least``, or without one the ``top`` by their bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                keys, lengths = np.array(block["keys"]), np.array(block["lengths"])
                for query, bound in queries.bounds(block["width"], lengths, block["slices"]):
                    if at_least is None:
                        chosen = np.argsort(-bound, kind="stable")[:top]
                    else:
                        chosen = np.flatnonzero(bound >= at_least.get(query, 1))
                    chosen = chosen[bound[chosen] > 0]
                    yield pa.record_batch({"query": pa.array(np.full(len(chosen), query), pa.int64()),
                                           "key": pa.array(keys[chosen], pa.int64()), "bound": pa.array(bound[chosen], pa.int64())})

    return run


def _rescored(docs: DataFrame, chosen: DataFrame, queries: _Queries) -> DataFrame:
    """(query, doc_id, score): the exact scores of the ``chosen`` (query, key)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, (text, wanted) in enumerate(zip(batch["text"], batch["queries"].to_pylist())):
                found = Counter(terms(text.as_py()))
                m = queries.corpus.length_factor(found.total())
                rows += [(query, at, queries.score(query, found, m)) for query in wanted]
            query, at, score = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"query": pa.array(query, pa.int64()), "doc_id": batch["doc_id"].take(pa.array(at, pa.int64())),
                                   "score": pa.array(score, pa.int64())})

    listed = chosen.groupBy("key").agg(F.collect_set("query").alias("queries"))
    return (_keyed(docs).join(listed, "key").select("doc_id", "text", "queries")
            .mapInArrow(run, "query long, doc_id long, score long").where("score > 0"))


def _best(scored: DataFrame, top: int, *order) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top)


def search(docs: DataFrame, signed: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each of ``queries`` (item_id, text)
    its ``top`` documents of ``docs`` (doc_id, text) with a score above 0,
    equal scores by doc_id with missing ids last.

    ``signed`` holds the signatures of ``docs``. Their slices give each
    document the most that it can score. The documents with the highest of
    these bounds are scored first; the last of their best ``top`` scores then
    rules out all documents whose bound is lower, and every other one is
    scored. Queries are taken in blocks, so their number is not limited.
    Queries without terms find nothing, repeated queries are answered once
    each, and repeated documents rank one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = signed.select(F.explode("lengths").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    numbered = queries.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found_at = shared_folder(spark, "search-results")
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(found_at)
    arriving = ((i, row["item_id"], Counter(terms(row["text"]))) for i, row in enumerate(numbered.toLocalIterator()))
    while block := list(islice(arriving, _BLOCK_QUERIES)):
        _search_block(docs, signed, block, Corpus(*size), top, schema).write.mode("append").parquet(found_at)
    return spark.read.schema(schema).parquet(found_at)


def _search_block(docs: DataFrame, signed: DataFrame, block: list, corpus: Corpus, top: int, schema: str) -> DataFrame:
    spark = docs.sparkSession
    wanted = {term for _, _, counts in block for term in counts}
    df = _document_frequencies(docs, wanted)
    queries = _Queries({i: Counter({t: n for t, n in counts.items() if t in df}) for i, _, counts in block},
                       {term: corpus.weight(n) for term, n in df.items()}, corpus)
    fields = "query long, key long, bound long"
    first = _best(signed.mapInArrow(_promising(queries, None, 2 * top), fields), 2 * top, F.desc("bound"), "key")
    known = _best(_rescored(docs, first, queries), top, F.desc("score")).groupBy("query").agg(F.min("score"), F.count("*")).collect()
    at_least = {query: score for query, score, n in known if n == top}
    chosen = signed.mapInArrow(_promising(queries, at_least, top), fields)
    ranked = _best(_rescored(docs, chosen, queries), top, F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, item) for i, item, _ in block], "query long, " + schema.split(",")[0])
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, tables_dir, "documents")
    signed_at = shared_folder(spark, "signatures")
    signatures(docs).write.parquet(signed_at)
    return search(docs, spark.read.parquet(signed_at), read_table(spark, tables_dir, "benchmark"))
