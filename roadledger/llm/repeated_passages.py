"""Passages that documents repeat word for word, found through fixed-block anchors and removed after their first use."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, shared_folder, shuffles_removed, utf8

# Words of a window. Any window holds a whole block of half its length, wherever the blocks of its text begin.
WINDOW = 20
# Texts that are hashed together, in bytes.
_GROUP_BYTES = 4 << 20
_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def _joined_hashes(hashes: np.ndarray, n: int, step: int = 1, seed: int = _SEEDS[0]) -> np.ndarray:
    """One hash for each run of ``n`` neighbours that lie ``step`` apart."""
    count = max(0, len(hashes) - (n - 1) * step)
    found = np.full(count, n, np.uint64)
    for i in range(n):
        found = (found ^ hashes[i * step:i * step + count]) * np.uint64(seed)
        found ^= found >> np.uint64(32)
    return found


def _short(blocks: np.ndarray) -> np.ndarray:
    """Half of each hash; a clash only adds a window to look up."""
    return (blocks >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Places and words of successive documents, few enough to be hashed together."""
    places, words, size = [], [], 0
    for batch in batches:
        for place, text in zip(batch["place"].to_pylist(), batch["text"]):
            text = text.as_py()
            places.append(place)
            words.append(text.split())
            size += len(text)
            if size > _GROUP_BYTES:
                yield places, words
                places, words, size = [], [], 0
    if places:
        yield places, words


INDEXED, ALIGNED, ROLLING = range(3)


def _probes(block: int, buckets: int):
    """Rows (bucket, kind, places, hashes): the blocks that are indexed, and
    every rolling block with its document's place, apart for those that lie on
    an indexed block of their own."""
    def row(bucket: int, kind: int, places: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"bucket": pa.array([bucket], pa.int32()), "kind": pa.array([kind], pa.int32()),
                                "places": pa.array([places], pa.list_(pa.int64())), "hashes": pa.array([hashes], pa.list_(pa.int32()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, words in _groups(batches):
            lengths = np.array([len(w) for w in words])
            found = _joined_hashes(_word_hashes(list(chain.from_iterable(words))), block)
            at = np.arange(len(found)) - np.repeat(np.cumsum(lengths) - lengths, lengths)[:len(found)]
            inside = at + block <= np.repeat(lengths, lengths)[:len(found)]
            found, at = found[inside], at[inside]
            place = np.repeat(np.array(places, np.int64), np.maximum(lengths - block + 1, 0))
            bucket, aligned = (found % np.uint64(buckets)).astype(np.int32), at % block == 0
            order = np.lexsort((~aligned, bucket))
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in range(buckets):
                chosen = order[ends[b]:ends[b + 1]]
                own = aligned[chosen]
                for kind, part in ((ALIGNED, chosen[own]), (ROLLING, chosen[~own])):
                    if len(part):
                        yield row(b, kind, place[part], _short(found[part]))
                # Two of a kind show that a block recurs; more of them say no more.
                hashes, n = np.unique(_short(found[chosen[own]]), return_counts=True)
                if len(hashes):
                    yield row(b, INDEXED, place[:0], np.repeat(hashes, np.minimum(n, 2)))

    return run


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, hits): the rolling blocks that equal an indexed block elsewhere.
    Rows come by bucket, those of the index first."""
    bucket, index, every, uses = None, [], None, None
    for batch in batches:
        for at in range(batch.num_rows):
            now, kind = batch["bucket"][at].as_py(), batch["kind"][at].as_py()
            hashes = batch["hashes"][at].values.to_numpy()
            if now != bucket:
                bucket, index, every = now, [], None
            if kind == INDEXED:
                index.append(hashes)
                continue
            if every is None:
                every, uses = np.unique(np.concatenate(index or [hashes[:0]]), return_counts=True)
                index = []
            if not len(every):
                continue
            found = np.minimum(np.searchsorted(every, hashes), len(every) - 1)
            hit = (every[found] == hashes) & (uses[found] > (kind == ALIGNED))
            if hit.any():
                places, hashes = batch["places"][at].values.to_numpy()[hit], hashes[hit]
                starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(hashes)], pa.int32()), pa.array(hashes))
                yield pa.record_batch({"place": pa.array(places[starts]), "hits": lists})


def _windows(words: list[bytes], hits: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and check of each window of a text that holds a block among ``hits``."""
    hashes = _word_hashes(words)
    blocks = _joined_hashes(hashes, window // 2)
    seen = np.r_[0, np.cumsum(np.isin(_short(blocks), hits))]
    count = max(0, len(words) - window + 1)
    reach = len(blocks) - count + 1
    starts = np.flatnonzero(seen[reach:reach + count] > seen[:count])
    whole, check = (_joined_hashes(blocks, 2, window // 2, seed)[starts] for seed in _SEEDS)
    return starts, whole.view(np.int64), _short(check)


def _extended(window: int):
    """Rows (window, check, place) for every different window around the hits of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, checks, places = [], [], []
            for place, text, hits in zip(batch["place"].to_pylist(), batch["text"], batch["hits"]):
                _, whole, check = _windows(text.as_py().split(), hits.values.to_numpy(), window)
                whole, first = np.unique(whole, return_index=True)
                windows.append(whole)
                checks.append(check[first])
                places.append(np.full(len(whole), place, np.int64))
            if windows:
                yield pa.record_batch({"window": pa.array(np.concatenate(windows)), "check": pa.array(np.concatenate(checks)),
                                       "place": pa.array(np.concatenate(places))})

    return run


def _cleaned(window: int):
    """Rows (doc_id, n_words, n_removed, kept_text), without the words of windows that start earlier elsewhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, texts = [], [], []
            for text, hits, firsts in zip(batch["text"], batch["hits"], batch["firsts"]):
                words = text.as_py().split()
                n_words.append(len(words))
                if hits.is_valid:
                    starts, whole, _ = _windows(words, hits.values.to_numpy(), window)
                    first = np.zeros(len(starts), bool)
                    first[np.unique(whole, return_index=True)[1]] = True
                    if firsts.is_valid:
                        first &= np.isin(whole, firsts.values.to_numpy())
                    else:
                        first[:] = False
                    repeated = starts[~first]
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, repeated, 1)
                    np.add.at(edges, repeated + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                                   "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    return run


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept_text) for each row of ``docs`` (doc_id, text).

    A passage of ``window`` words (an even number) or more that also starts
    earlier, in a document with a smaller doc_id or before in the same one, is
    removed; kept_text joins the other words by single spaces. Every text is
    cut into blocks of half a window. Blocks are indexed by their hashes and
    every rolling block of all texts is looked up. Around the hits whole
    windows are compared, which extends them to maximal repeats: a passage's
    windows follow one another, and each is kept only where it comes first.

    Null and empty texts keep no words. Rows that share a doc_id are not
    compared with each other. A row without an id takes a place behind the
    others by its text, so equal texts without ids both stay. Other columns
    are ignored, and no rows give none.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    spark = docs.sparkSession
    # The upper quarter of positive numbers.
    unnamed = F.xxhash64("text").bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(3 << 61)
    texts = docs.select("doc_id", F.coalesce("doc_id", unnamed).alias("place"), utf8(F.col("text")).alias("text"))
    hits_at, firsts_at = shared_folder(spark, "block-hits"), shared_folder(spark, "first-windows")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_removed(spark):
        probes = texts.select("place", "text").mapInArrow(
            _probes(window // 2, buckets), "bucket int, kind int, places array<long>, hashes array<int>")
        (probes.repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind")
         .mapInArrow(_hits, "place long, hits array<int>")
         .groupBy("place").agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits")).write.parquet(hits_at))
        hits = spark.read.parquet(hits_at)
        (texts.join(hits, "place").select("place", "text", "hits").mapInArrow(_extended(window), "window long, check int, place long")
         .groupBy("window", "check").agg(F.min("place").alias("place"))
         .groupBy("place").agg(F.collect_list("window").alias("firsts")).write.parquet(firsts_at))
    found = hits.join(spark.read.parquet(firsts_at), "place", "left")
    return (texts.join(found, "place", "left").select("doc_id", "text", "hits", "firsts")
            .mapInArrow(_cleaned(window), "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each of the documents, and a digest of what stays."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
