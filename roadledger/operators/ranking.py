"""Keeping the best row per key, ranked spreads and sorted limits.

All of these are window functions partitioned by the key, so each shuffles
once on the key. Filters of the form ``row_number() <= n`` let Spark insert a
partial per-key limit before the shuffle (``WindowGroupLimit``), which acts as
a map-side combine when keys repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _cols(cs) -> list:
    if isinstance(cs, (str, Column)):
        return [cs]
    return list(cs)


def latest_per_key(df: DataFrame, keys, order: Sequence[Column], keep_ties: bool = False) -> DataFrame:
    """Rows ranked first per key under ``order`` (give descending columns for "latest").

    ``keep_ties`` keeps every row tied for first (like joining back on the
    maximum); otherwise exactly one row per key survives, so ``order`` should
    end with a unique tie-breaker to make the choice deterministic.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    rank = F.rank() if keep_ties else F.row_number()
    return df.withColumn(_RN, rank.over(w)).filter(F.col(_RN) == 1).drop(_RN)


def top_n_per_key(df: DataFrame, keys, order: Sequence[Column], n: int, rank_col: str = "rn") -> DataFrame:
    """The first ``n`` rows per key with their 1-based rank."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_n_pivot(df: DataFrame, keys, order: Sequence[Column], n: int, values: dict[str, str]) -> DataFrame:
    """Spread the first ``n`` rows per key into numbered columns.

    ``values`` maps a source column to an output prefix; rank ``i`` of source
    ``c`` lands in ``<prefix>_<i>``. Missing ranks are NULL. The spread is a
    grouped aggregation over at most ``n`` rows per key, so no group grows
    with the data.
    """
    ranked = top_n_per_key(df, keys, order, n, "__rank")
    aggs = []
    for i in range(1, n + 1):
        for src, prefix in values.items():
            aggs.append(F.max(F.when(F.col("__rank") == i, F.col(src))).alias(f"{prefix}_{i}"))
    return ranked.groupBy(*_cols(keys)).agg(*aggs)


def priority_dedup(sources: Sequence[DataFrame], keys, priority_col: str = "prioridad") -> DataFrame:
    """Union ranked sources and keep, per key, the row of the best (lowest) priority.

    Each source must already carry ``priority_col``; columns missing from a
    source are NULL.
    """
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s, allowMissingColumns=True)
    order = [F.col(priority_col).asc()] + [F.col(k).asc_nulls_last() for k in union.columns
                                           if k not in _cols(keys) and k != priority_col]
    return latest_per_key(union, keys, order)


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rango") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based rank column.

    Spark plans the limit as ``TakeOrderedAndProject``: each partition keeps
    its own top ``n`` and only those rows reach the final merge, so the
    single-partition rank window below sees at most ``n`` rows per partition.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
