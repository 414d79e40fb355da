"""Token ids in binary shards, with a minimal perfect hash index for access by document key."""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, shared_folder
from .tokens import encoder, tokenizer_file

END_ID = 2
# Stands for a null doc_id in the index.
NO_KEY = -(1 << 63)
_FINGERPRINT = 0xF1A9


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Evenly spread 64-bit hashes of integer keys."""
    with np.errstate(over="ignore"):
        h = keys.astype(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return h ^ h >> np.uint64(31)


class KeyIndex:
    """A minimal perfect hash: gives each of n distinct keys its own slot from 0 to n - 1.

    Keys are hashed into a bit array somewhat larger than their number. Those
    alone on their bit are settled there; the others try again in the next,
    smaller array. A key's slot is the number of set bits before its own. Each
    slot stores a fingerprint, which tells nearly all unknown keys apart.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.bits, self.fingerprints = sizes, bits, fingerprints
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        sizes, levels, left = [], [], keys
        while len(left):
            size = (len(left) * 3 // 2 // 64 + 1) * 64
            at = (_mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, "<u8"), *levels]), np.zeros(len(keys), "<u4"))
        index.fingerprints[index._slots(keys)] = _mixed(keys, _FINGERPRINT).astype("<u4")
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, start = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(slots < 0)
            at = (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = word >> bit & np.uint64(1) == 1
            below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            slots[open_[hit]] = (self.before[at >> 6] + below)[hit]
            start += size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of ``keys``, -1 for unknown ones."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == _mixed(keys[known], _FINGERPRINT).astype("<u4")
        return np.where(known, slots, -1)


def _write_shards(folder: str, definition: str):
    """Each partition becomes a payload of raw ids and an index file. Names are
    new for every attempt, and only files named in the manifest count."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, keys, ends, total, sink = encoder(definition), [], [], 0, None
        end = np.array([END_ID], words.dtype).tobytes()
        name = uuid.uuid4().hex
        for batch in batches:
            if sink is None:
                store, path = fs.FileSystem.from_uri(folder)
                sink = store.open_output_stream(f"{path}/{name}.ids")
            for key, text in zip(batch["key"], batch["text"]):
                ids = words.encode(text) + end
                sink.write(ids)
                total += len(ids) // words.dtype.itemsize
                keys.append(key)
                ends.append(total)
        if sink is None:
            return
        sink.close()
        distinct, first, copies = np.unique(np.array(keys, np.int64), return_index=True, return_counts=True)
        index = KeyIndex.build(distinct)
        slots = index.find(distinct)
        place = np.zeros((2, len(distinct)), np.int64)
        place[:, slots] = first, copies
        packed = io.BytesIO()
        np.savez(packed, sizes=index.sizes, bits=index.bits, fingerprints=index.fingerprints, first=place[0], copies=place[1],
                 ends=np.array([0, *ends], np.int64), width=words.dtype.itemsize)
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(packed.getvalue())
        yield pd.DataFrame({"shard": [name], "first_key": [keys[0]], "last_key": [keys[-1]], "documents": [len(keys)], "ids": [total]})

    return run


def _address(folder: str) -> str:
    return folder if ":/" in folder else f"file://{folder}"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode the texts of ``docs`` and write their ids to shards in ``folder``,
    a path or address that all executors reach, in ascending order of doc_id.

    Each document ends with id 2; null and empty texts have that id alone. A
    shard holds a range of keys. Documents without doc_id come first and share
    one key, rows that repeat a doc_id stand side by side under it, and other
    columns are ignored. The manifest is written last and makes the files valid.
    """
    spark = docs.sparkSession
    folder = _address(folder)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("key"), "text")
    shards = keyed.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        _write_shards(folder, tokenizer_file(tokenizer)), "shard string, first_key long, last_key long, documents long, ids long")
    shards.write.parquet(f"{folder}/manifest")


def _crc32(ids: bytes, width: int) -> int:
    """CRC-32 of ids as little-endian 32-bit numbers, whatever their width in the file."""
    return zlib.crc32(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())


def _read_shards(folder: str, shards: list[tuple], with_ids: bool):
    """Looks keys up in the index of their shard and reads only their ids."""
    names, _, last_keys, _, sizes = zip(*shards) if shards else [()] * 5
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        current, source = -1, None
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            of = np.searchsorted(last_keys, keys)
            for shard in np.unique(of[of < len(names)]):
                if shard != current:
                    current = shard
                    with store.open_input_file(f"{path}/{names[shard]}.index") as f:
                        held = dict(np.load(io.BytesIO(f.read())))
                    index = KeyIndex(held["sizes"], held["bits"], held["fingerprints"])
                    source = store.open_input_file(f"{path}/{names[shard]}.ids")
                    width = int(held["width"])
                wanted = keys[of == shard]
                slots = index.find(wanted)
                wanted, slots = wanted[slots >= 0], slots[slots >= 0]
                rows = []
                for key, first, copies in zip(wanted, held["first"][slots], held["copies"][slots]):
                    for document in range(first, first + copies):
                        start, end = held["ends"][document:document + 2]
                        ids = source.read_at(int(end - start) * width, int(start) * width)
                        shown = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes() if with_ids else None
                        rows.append((key, starts[shard] + start, end - start, _crc32(ids, width), shown))
                if rows:
                    yield pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids_crc32", "ids"])

    return run


def read_token_files(keys: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Look documents up by key in the shards of ``folder``: (doc_id, start,
    n_tokens, ids_crc32, ids) for every stored document whose doc_id is in
    ``keys``. ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit numbers, null unless ``with_ids``.

    Keys are sorted first, so that a task opens few shards. The manifest, with
    one row for each shard, goes to every task. Unknown keys have no row.
    """
    spark = keys.sparkSession
    folder = _address(folder)
    shards = sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect()), key=lambda shard: shard[1])
    wanted = keys.select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("key")).distinct()
    found = wanted.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        _read_shards(folder, shards, with_ids), "key long, start long, n_tokens long, ids_crc32 long, ids binary")
    return found.select(F.when(F.col("key") != NO_KEY, F.col("key")).alias("doc_id"), "start", "n_tokens", "ids_crc32", "ids")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as token files and read every document back by its key."""
    docs, folder = read_table(spark, tables_dir, "documents"), shared_folder(spark, "token-files")
    write_token_files(docs, folder)
    return read_token_files(docs, folder, with_ids=False).drop("ids")
