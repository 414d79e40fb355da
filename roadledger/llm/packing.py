"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import read_table, shared_folder
from .tokens import encoder, tokenizer_file


@dataclass(frozen=True)
class PackPlan:
    """Permitted sequence lengths in tokens and what a sequence costs: its
    tokens plus ``attention`` times their square, in units of one token."""

    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192)
    attention: float = 1 / 65536
    # Documents that are packed together; more of them leave less room unused.
    group_rows: int = 50_000

    def cost(self, length: int) -> float:
        return length + self.attention * length * length


def pack(sizes: Sequence[int], plan: PackPlan, room_value: float) -> tuple[list[tuple[int, int]], list[int]]:
    """Best fit of ``sizes``, largest first: the (bin, offset) of each and the
    length of each bin.

    A piece goes to the open bin that it leaves the least room in. If none has
    room, a bin opens whose cost less the value of its free room is least.
    At the end each bin shrinks to the shortest length that holds its contents.
    """
    lengths = sorted(plan.lengths)
    per_token = plan.cost(lengths[-1]) / lengths[-1]
    best = lru_cache(None)(lambda size: min(
        lengths[bisect_left(lengths, size):], key=lambda n: plan.cost(n) - room_value * per_token * (n - size)))
    rooms: list[tuple[int, int]] = []  # free room and bin, sorted
    used: list[int] = []
    places = []
    for size in sizes:
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = best(size), len(used)
            used.append(0)
        places.append((chosen, used[chosen]))
        used[chosen] += size
        if room > size:
            insort(rooms, (room - size, chosen))
    return places, [lengths[bisect_left(lengths, n)] for n in used]


def cheapest_pack(sizes: Sequence[int], plan: PackPlan) -> tuple[list[tuple[int, int]], list[int]]:
    """The cheapest of several packings that value free room from nothing
    (always the shortest bin) to its full cost (mostly the longest)."""
    packings = [pack(sizes, plan, value) for value in (0.0, 0.5, 0.8, 0.95, 1.0)]
    return min(packings, key=lambda found: sum(map(plan.cost, found[1])))


def _pack_groups(plan: PackPlan):
    """Packs the rows of one group after another; groups arrive together and in order."""
    longest = max(plan.lengths)

    def packed(group: int, rows: pd.DataFrame) -> pd.DataFrame:
        # A longer document fills whole sequences; its last piece is packed like a short one.
        pieces = rows.loc[rows.index.repeat((rows["n_tokens"] + longest - 1) // longest)]
        start = pieces.groupby(level=0).cumcount() * longest
        pieces = pieces.assign(piece_start=start, piece_tokens=(pieces["n_tokens"] - start).clip(upper=longest))
        pieces = pieces.sort_values(["piece_tokens", "row", "piece_start"], ascending=[False, True, True])
        places, capacity = cheapest_pack(pieces["piece_tokens"].tolist(), plan)
        bins = [b for b, _ in places]
        return pd.DataFrame({
            "doc_id": pieces["doc_id"], "piece_start": pieces["piece_start"], "n_tokens": pieces["piece_tokens"],
            "group_id": group, "bin_id": bins, "bin_offset": [o for _, o in places], "bin_length": [capacity[b] for b in bins]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for group, rows in batch.groupby("group_id", sort=False):
                if held and held[0]["group_id"].iloc[0] != group:
                    yield packed(held[0]["group_id"].iloc[0], pd.concat(held, ignore_index=True))
                    held = []
                held.append(rows)
        if held:
            yield packed(held[0]["group_id"].iloc[0], pd.concat(held, ignore_index=True))

    return run


def _token_counts(definition: str):
    @F.pandas_udf(LongType())
    def column(texts: pd.Series) -> pd.Series:
        words = encoder(definition)
        return texts.map(lambda text: len(words.encode(text)) // words.dtype.itemsize + 1).astype("int64")

    return column


def packed_sequences(docs: DataFrame, plan: PackPlan = PackPlan(), tokenizer: str | None = None) -> DataFrame:
    """Where each document of ``docs`` lies in the training sequences: (doc_id,
    piece_start, n_tokens, group_id, bin_id, bin_offset, bin_length).

    A sequence is a bin of one group; its pieces lie one after another, and
    bin_length is the shortest permitted length that holds them. Documents are
    measured in tokens with an end token each, so null and empty texts have
    one. None is cut but those longer than the longest sequence, whose pieces
    have a row each. Rows are dealt to groups of bounded size by their place
    in a stored copy of the counts, so repeated rows are packed one by one and
    a null doc_id is packed like any other. Other columns are ignored, and no
    rows give none.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "token-counts")
    counts = _token_counts(tokenizer_file(tokenizer))(F.col("text"))
    # Ids travel as text, since pandas would round large ones beside a null.
    docs.select(F.col("doc_id").cast("string"), counts.alias("n_tokens"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = max(1, -(-rows.count() // plan.group_rows))
    dealt = rows.withColumn("group_id", F.pmod(F.xxhash64("row"), F.lit(groups)))
    schema = ("doc_id string, piece_start long, n_tokens long, group_id long, bin_id long, bin_offset long, bin_length long")
    packed = dealt.repartition("group_id").sortWithinPartitions("group_id", "row").mapInPandas(_pack_groups(plan), schema)
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences for the documents table."""
    return packed_sequences(read_table(spark, tables_dir, "documents"))
