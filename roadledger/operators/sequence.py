"""Dense, gap-free numbering of rows in a global order without a single-task sort.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned on the order, sorted inside each
partition, and each row's global rank is its position inside the partition
plus the number of rows in all earlier partitions. Only one row per
partition (the count) is combined across partitions, so no task ever holds
more than its own range. The sorted rows are written once to the shared
checkpoint folder with their positions; counts and ranks both come from that
copy, since sorting again could draw other range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 0-based rank of each row under ``order`` (ascending, NULLs first).

    ``order`` should make rows unique; ties get distinct consecutive ranks in
    an unspecified order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
               .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
               .withColumn("__mid", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(df.sparkSession)
    with_parts = ordered.checkpoint().withColumns({
        "__part": F.shiftright(F.col("__mid"), _POS_BITS),
        "__pos": F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    # One row per non-empty partition: its size, then the running offset.
    sizes = with_parts.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0))).select("__part", "__offset")
    return (with_parts.join(offsets, "__part")
            .withColumn(rank_col, F.col("__offset") + F.col("__pos"))
            .drop("__mid", "__part", "__pos", "__offset"))


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str], rank_col: str = "rn") -> DataFrame:
    """1-based row number inside each group under ``order``, safe for hot groups.

    A group's numbers are its rows' global ranks minus the group's first
    rank, so a group holding a third of all rows is still spread over many
    tasks. The per-group minimum is a small aggregate joined back.
    """
    ranked = global_rank(df, list(groups) + list(order), "__g")
    first = ranked.groupBy(*groups).agg(F.min("__g").alias("__g0"))
    first = first.select(*[F.col(g).alias(f"__k_{g}") for g in groups], "__g0")
    cond = None
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(f"__k_{g}"))
        cond = c if cond is None else cond & c
    return (ranked.join(first, cond)
            .select(*df.columns, (F.col("__g") - F.col("__g0") + 1).alias(rank_col)))


def assign_ids(new_keys: DataFrame, existing: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Surrogate ids for keys: existing keys keep theirs; unseen ones get
    ``max + 1 .. max + k`` in key order, with no gaps.

    ``existing`` holds (key, id). The result has one row per distinct key of
    either input (NULL keys are ignored).
    """
    known = existing.filter(F.col(key).isNotNull()).select(key, id_col)
    unseen = (new_keys.select(key).filter(F.col(key).isNotNull()).distinct()
              .join(known.select(key), key, "left_anti"))
    # The current maximum is a scalar subquery: computed once, then used as a constant.
    top = known.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    numbered = global_rank(unseen, [key], "__r")
    fresh = numbered.select(key, (top + F.col("__r") + 1).cast("long").alias(id_col))
    return known.withColumn(id_col, F.col(id_col).cast("long")).unionByName(fresh)


def period_sequence_codes(new_rows: DataFrame, existing_counts: DataFrame, period_col: str, order: Sequence[str],
                          width: int = 4, code_col: str = "code") -> DataFrame:
    """Codes ``<period><counter>`` continuing each period's existing counter.

    ``existing_counts`` holds (period, max counter). New rows are numbered in
    ``order`` within their period, after that maximum, left-padded to
    ``width`` digits. A counter beyond ``10**width - 1`` gives a NULL code
    and ``overflow`` true, since padding would silently truncate it.
    """
    ranked = rank_within_groups(new_rows, [period_col], order, "__rn")
    counts = existing_counts.select(F.col(period_col).alias("__p"), F.col("max_counter").alias("__c0"))
    x = ranked.join(counts, ranked[period_col].eqNullSafe(counts["__p"]), "left")
    counter = F.coalesce(F.col("__c0"), F.lit(0)) + F.col("__rn")
    overflow = counter > (10 ** width - 1)
    return (x.withColumn("overflow", overflow)
            .withColumn(code_col, F.when(~overflow, F.concat(F.col(period_col), F.lpad(counter.cast("string"), width, "0"))))
            .drop("__p", "__c0", "__rn"))
