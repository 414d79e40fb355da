"""Row validation with named reasons, and the error log for rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text


@dataclass(frozen=True)
class Rule:
    """A named check. ``ok`` is a Column that is false when the rule fails;
    a NULL result counts as passing (only explicit failures reject)."""

    name: str
    ok: Column | None
    unique_col: str | None = None


def required(col: str, blank_fails: bool = True) -> Rule:
    c = F.col(col)
    return Rule(f"required:{col}", ~text.is_blank(c) if blank_fails else c.isNotNull())


def one_of(col: str, values: Sequence[str]) -> Rule:
    return Rule(f"enum:{col}", F.col(col).isin(list(values)))


def max_length(col: str, n: int) -> Rule:
    return Rule(f"length:{col}", F.length(col) <= n)


def unique(col: str) -> Rule:
    """Fails when a non-NULL value occurs on more than one row."""
    return Rule(f"unique:{col}", None, col)


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reasons`` (failed rule names, in rule order) and ``valid``.

    Uniqueness counts come from an aggregation joined back on the value,
    which Spark's skew handling can split when one value is very frequent;
    no single task has to hold a whole group.
    """
    out = df
    flags = []
    for r in rules:
        if r.unique_col is None:
            flags.append(F.when(F.coalesce(r.ok, F.lit(True)), F.lit(None).cast("string")).otherwise(F.lit(r.name)))
            continue
        col = r.unique_col
        counts = (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias(f"__v_{col}"))
                  .agg(F.count(F.lit(1)).alias(f"__n_{col}")).filter(F.col(f"__n_{col}") > 1))
        # A row without a value gets a key of its own that matches nothing, so such rows are spread over the tasks.
        own = F.concat(F.lit("\x00"), F.xxhash64(*df.columns).cast("string"))
        out = out.withColumn(f"__k_{col}", F.coalesce(F.col(col).cast("string"), own))
        out = out.join(counts, F.col(f"__k_{col}") == F.col(f"__v_{col}"), "left").drop(f"__v_{col}", f"__k_{col}")
        flags.append(F.when(F.col(f"__n_{col}") > 1, F.lit(r.name)))
    return (out.withColumn("reasons", F.array_compact(F.array(*flags)))
            .withColumn("valid", F.size("reasons") == 0)
            .drop(*[f"__n_{r.unique_col}" for r in rules if r.unique_col]))


def error_records(rejects: DataFrame, operation: str, message: Column, key_cols: Sequence[str],
                  loaded_at: Column | None = None) -> DataFrame:
    """Rows for the load error log: (fecha, operacion, descripcion_error, datos_fallidos).

    ``datos_fallidos`` joins the raw key columns with '|', NULLs as empty text.
    """
    data = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    return rejects.select((loaded_at if loaded_at is not None else F.localtimestamp()).alias("fecha"),
                          F.lit(operation).alias("operacion"), message.alias("descripcion_error"),
                          data.alias("datos_fallidos"))


def append_errors(errors: DataFrame, path: str) -> None:
    """Append error rows to the error log table; the load itself carries on."""
    errors.write.mode("append").partitionBy("operacion").parquet(path)
