"""Field-level audit trail, row events and log retention.

The audit log has one row per changed field: (usuario, evento,
tabla_afectada, registro_id, campo_afectado, valor_anterior, valor_nuevo).
Values are written as text so that one log holds every table's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates
from ..sources.tableset import TableSet

LOG, ARCHIVE = "log", "archivo"

AUDIT_COLUMNS = ("usuario", "evento", "tabla_afectada", "registro_id", "campo_afectado", "valor_anterior",
                 "valor_nuevo")


def as_text(c: Column, dtype: str) -> Column:
    """Audit text of a value: decimals with their scale, dates ISO, integers plain."""
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def record_id(keys: Sequence[str], dtypes: dict) -> Column:
    """Composite keys joined by '|', NULL parts as empty text."""
    parts = [F.coalesce(as_text(F.col(k), dtypes[k]), F.lit("")) for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def actor_name(actor: str) -> str:
    """The login before '@' (session users look like name@host)."""
    return actor.split("@", 1)[0]


def audit_field_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], cols: Sequence[str],
                        table: str, actor: str, compare: str = "null_safe") -> DataFrame:
    """One audit row per (key, column) whose value differs between versions.

    Keys present only in ``after`` are inserts: one row per non-NULL column,
    old value NULL. ``null_safe`` sees NULL transitions; ``strict`` misses
    them. Keys match null-safely. The per-key columns are folded into an
    array of (field, old, new) structs, filtered, and expanded with
    ``inline`` — one join, no per-column passes.
    """
    types = dict(after.dtypes)
    a = after.select(*keys, *[as_text(F.col(c), types[c]).alias(f"__a_{c}") for c in cols],
                     record_id(keys, types).alias("__id"))
    b = before.select(*[F.col(k).alias(f"__bk_{k}") for k in keys],
                      *[as_text(F.col(c), dict(before.dtypes)[c]).alias(f"__b_{c}") for c in cols],
                      F.lit(True).alias("__seen"))
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[f"__bk_{k}"])
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "left")
    is_new = F.col("__seen").isNull()
    entries = []
    for c in cols:
        old, new = F.col(f"__b_{c}"), F.col(f"__a_{c}")
        if compare == "null_safe":
            changed = ~old.eqNullSafe(new)
        elif compare == "strict":
            changed = F.coalesce(old != new, F.lit(False))
        else:
            raise ValueError(f"unknown comparison {compare!r}")
        keep = F.when(is_new, new.isNotNull()).otherwise(changed)
        entries.append(F.when(keep, F.struct(F.lit(c).alias("campo_afectado"),
                                              F.when(~is_new, old).alias("valor_anterior"),
                                              new.alias("valor_nuevo"))))
    return (j.select(F.col("__id").alias("registro_id"), F.when(is_new, F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("evento"),
                     F.array_compact(F.array(*entries)).alias("__e"))
            .select(F.lit(actor_name(actor)).alias("usuario"), "evento", F.lit(table).alias("tabla_afectada"),
                    "registro_id", F.inline("__e"))
            .select(*AUDIT_COLUMNS))


def audit_row_events(rows: DataFrame, keys: Sequence[str], cols: Sequence[str], table: str, actor: str,
                     event: str = "INSERT", style: str = "fields") -> DataFrame:
    """Audit records for inserted or deleted rows.

    ``fields``: one record per non-NULL column (new value for inserts, old
    value for deletes). ``marker``: one record per row with no values.
    ``summary``: one record per row whose value lists ``label: value`` pairs.
    """
    types = dict(rows.dtypes)
    rid = record_id(keys, types)
    base = [F.lit(actor_name(actor)).alias("usuario"), F.lit(event).alias("evento"),
            F.lit(table).alias("tabla_afectada"), rid.alias("registro_id")]
    if style == "marker":
        return rows.select(*base, F.lit(None).cast("string").alias("campo_afectado"),
                           F.lit(None).cast("string").alias("valor_anterior"),
                           F.lit(None).cast("string").alias("valor_nuevo"))
    if style == "summary":
        text = F.concat_ws(", ", *[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}: "), as_text(F.col(c), types[c])))
                                   for c in cols])
        old = text if event == "DELETE" else F.lit(None).cast("string")
        new = F.lit(None).cast("string") if event == "DELETE" else text
        return rows.select(*base, F.lit(None).cast("string").alias("campo_afectado"), old.alias("valor_anterior"),
                           new.alias("valor_nuevo"))
    pairs = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("campo_afectado"),
                                                             as_text(F.col(c), types[c]).alias("v")))
                      for c in cols])
    out = rows.select(*base, F.explode(F.array_compact(pairs)).alias("__p"))
    value = F.col("__p.v")
    return out.select("usuario", "evento", "tabla_afectada", "registro_id", F.col("__p.campo_afectado"),
                      (value if event == "DELETE" else F.lit(None).cast("string")).alias("valor_anterior"),
                      (F.lit(None).cast("string") if event == "DELETE" else value).alias("valor_nuevo"))


def retention_split(log: DataFrame, time_col: str, as_of, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Split a log at ``as_of - days`` (midnight): rows strictly older go to the
    archive with their time reduced to a date; the rest stay. The two filters
    are complementary on non-NULL times, so no row is lost or doubled; rows
    with a NULL time stay in the log."""
    cutoff = F.to_timestamp_ntz(F.date_sub(dates.as_date_lit(as_of), days).cast("string"))
    old = F.col(time_col) < cutoff
    archive = log.filter(old).withColumn(time_col, F.to_date(F.col(time_col)))
    kept = log.filter(~F.coalesce(old, F.lit(False)))
    return archive, kept


def apply_retention(spark: SparkSession, table_path: str, schema, time_col: str, as_of, days: int = 30) -> int:
    """Move rows older than ``days`` before ``as_of`` from the log to the
    archive, two tables below ``table_path``, and return how many were moved.

    The archive's new rows and the log without them are published together,
    so a row is always in exactly one of them, also after a failure or a rerun."""
    load = TableSet(spark, table_path).begin()
    archive, kept = retention_split(load.read(LOG, schema), time_col, as_of, days)
    moved = archive.count()
    if moved:
        load.add(ARCHIVE, archive)
        load.replace_all(LOG, kept)
        load.publish()
    return moved
