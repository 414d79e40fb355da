"""Change data: merge, upsert, patch, insert-if-absent and delete over batches.

Parquet tables cannot be updated in place, so every operator here computes
the next state of a table as a DataFrame (plus an action or status column)
and leaves publishing it to the store. Joins are on the business key, so
each operator shuffles both sides once on that key; Spark's adaptive skew
handling splits a hot key's partition when one key holds many rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .audit import actor_name, as_text, record_id
from .ranking import latest_per_key

ACTION = "action"
# The changed fields of a merged row: (campo_afectado, valor_anterior, valor_nuevo).
CHANGES = "cambios"


def _neutral(dtype: str) -> Column:
    """The value a NULL stands for under the ``sentinel`` comparison."""
    if dtype == "string":
        return F.lit("")
    if dtype == "date":
        return F.lit("1900-01-01").cast("date")
    if dtype.startswith("timestamp"):
        return F.lit("1900-01-01 00:00:00").cast(dtype)
    if dtype == "boolean":
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _same(a: Column, b: Column, compare: str, dtype: str = "string") -> Column:
    """Equality used to decide whether a row changed.

    ``null_safe``: NULL equals only NULL. ``sentinel``: NULL is read as the
    type's neutral value ('' for text, 0 for numbers), as the legacy loader
    did. ``strict``: plain equality, so any NULL makes the pair "equal"
    (NULL transitions are missed, kept for compatibility).
    """
    if compare == "null_safe":
        return a.eqNullSafe(b)
    if compare == "strict":
        return F.coalesce(a == b, F.lit(True))
    if compare == "sentinel":
        return F.coalesce(a, _neutral(dtype)) == F.coalesce(b, _neutral(dtype))
    raise ValueError(f"unknown comparison {compare!r}")


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality on every key column (a NULL key part matches NULL)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_changes(target: DataFrame, batch: DataFrame, keys: Sequence[str], compare_cols: Sequence[str] | None = None,
                  compare: str = "null_safe", audited: Sequence[str] = ()) -> DataFrame:
    """Upsert ``batch`` into ``target`` by key; nothing is deleted.

    Each output row carries ``action``: ``insert`` (key only in the batch),
    ``update`` (key in both, some compared column differs; batch values win),
    ``same`` (key in both, all equal; target values kept) or ``kept`` (key
    only in the target). Keys match null-safely. Both inputs must have one
    row per key. Re-merging the same batch yields no insert or update.

    With ``audited`` columns, inserted and updated rows list their changed
    values among these in ``cambios``. So the next table, the counts by action
    and the audit rows all come from one join, whose result can be stored.
    """
    cols = [c for c in target.columns]
    compare_cols = [c for c in (compare_cols or cols) if c not in keys]
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols], F.lit(True).alias("__t"))
    b = batch.select(*[F.col(c).alias(f"__b_{c}") for c in cols], F.lit(True).alias("__b"))
    cond = None
    for k in keys:
        c = t[f"__t_{k}"].eqNullSafe(b[f"__b_{k}"])
        cond = c if cond is None else cond & c
    j = t.join(b, cond, "full_outer")
    in_t, in_b = F.col("__t").isNotNull(), F.col("__b").isNotNull()
    types = dict(target.dtypes)
    equal = F.lit(True)
    for c in compare_cols:
        equal = equal & _same(F.col(f"__t_{c}"), F.col(f"__b_{c}"), compare, types[c])
    action = (F.when(in_t & in_b & equal, F.lit("same"))
              .when(in_t & in_b, F.lit("update"))
              .when(in_b, F.lit("insert"))
              .otherwise(F.lit("kept")))
    take_batch = F.col(ACTION).isin("insert", "update")
    changed = []
    for c in audited:
        old, new = as_text(F.col(f"__t_{c}"), types[c]), as_text(F.col(f"__b_{c}"), types[c])
        changed.append(F.when(take_batch & ~new.eqNullSafe(old), F.struct(
            F.lit(c).alias("campo_afectado"), old.alias("valor_anterior"), new.alias("valor_nuevo"))))
    return (j.withColumn(ACTION, action)
            .select(*[F.when(take_batch, F.col(f"__b_{c}")).otherwise(F.col(f"__t_{c}")).alias(c) for c in cols],
                    ACTION, *([F.array_compact(F.array(*changed)).alias(CHANGES)] if audited else [])))


def action_counts(merged: DataFrame) -> dict[str, int]:
    """How many rows of a merge were inserted, updated, the same, or only in the target."""
    return {"insert": 0, "update": 0, "same": 0, "kept": 0} | dict(merged.groupBy(ACTION).count().collect())


def merge_audit(merged: DataFrame, keys: Sequence[str], table: str, actor: str) -> DataFrame:
    """One audit row per changed field of a merge with ``audited`` columns."""
    event = F.when(F.col(ACTION) == "insert", "INSERT").otherwise("UPDATE")
    return merged.select(F.lit(actor_name(actor)).alias("usuario"), event.alias("evento"), F.lit(table).alias("tabla_afectada"),
                         record_id(keys, dict(merged.dtypes)).alias("registro_id"), F.inline(CHANGES))


def apply_patches(target: DataFrame, patches: DataFrame, key: str, fields: Sequence[str], order_col: str,
                  mode: str = "coalesce", clear: Mapping[str, str] | None = None, closed_by: str | None = None) -> DataFrame:
    """Apply field patches to a keyed table.

    ``coalesce``: per key and field, the last patch (by ``order_col``) with a
    non-NULL value wins; NULL keeps the old value. ``clear`` names, for some
    fields, a boolean column of the patches; where it is true, the patch empties
    the field, whatever value it also gives. ``replace``: the last patch
    overwrites every listed field, NULLs included. ``once``: as ``coalesce``,
    but a row whose field ``closed_by`` is filled takes no more patches, so the
    first patch that fills it is the last one applied.

    One row per patched key with ``status``: ``not_found`` (key absent from
    the target; fields NULL), ``rejected`` (closed before the first patch),
    ``updated`` (some field changed) or ``unchanged``. The per-key reductions
    are aggregations with a map-side partial step, so a key with many patches
    never becomes one large group.
    """
    if mode not in ("coalesce", "replace", "once"):
        raise ValueError(f"unknown patch mode {mode!r}")
    if (mode == "once") != (closed_by is not None) or (closed_by and closed_by not in fields):
        raise ValueError("mode 'once', and no other, needs closed_by to name one of the fields")
    clear = clear or {}
    if mode == "replace" and clear:
        raise ValueError("mode 'replace' empties fields by NULL and takes no clear flags")
    if closed_by:
        closes = F.col(closed_by).isNotNull() & ~(F.coalesce(F.col(clear[closed_by]), F.lit(False)) if closed_by in clear else F.lit(False))
        closing = patches.where(closes).groupBy(F.col(key).alias("__k")).agg(F.min(order_col).alias("__closing"))
        patches = patches.join(closing, F.col(key) == F.col("__k"), "left").where(
            F.col("__closing").isNull() | (F.col(order_col) <= F.col("__closing")))
    aggs = []
    for f in fields:
        cleared = F.coalesce(F.col(clear[f]), F.lit(False)) if f in clear else F.lit(False)
        given = F.struct(F.when(~cleared, F.col(f)).alias("v"))
        order = F.struct(order_col, *fields) if mode == "replace" else F.when(cleared | F.col(f).isNotNull(), F.struct(order_col, cleared, f))
        aggs.append(F.max_by(given, order).alias(f"__p_{f}"))
    last = patches.groupBy(key).agg(*aggs)
    t = target.select(key, *[F.col(f).alias(f"__o_{f}") for f in fields], F.lit(True).alias("__found"))
    j = last.join(t, key, "left")
    shut = F.col(f"__o_{closed_by}").isNotNull() if closed_by else F.lit(False)
    new = {f: F.when(F.col(f"__p_{f}").isNotNull() & ~shut, F.col(f"__p_{f}.v")).otherwise(F.col(f"__o_{f}")) for f in fields}
    changed = F.lit(False)
    for f in fields:
        changed = changed | ~new[f].eqNullSafe(F.col(f"__o_{f}"))
    status = (F.when(F.col("__found").isNull(), F.lit("not_found")).when(shut, F.lit("rejected"))
              .when(changed, F.lit("updated")).otherwise(F.lit("unchanged")))
    return j.select(key, status.alias("status"),
                    *[F.when(F.col("__found").isNotNull(), new[f]).alias(f) for f in fields])


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Target plus, for each key it lacks, the first row of ``rows`` under ``order``.

    Target rows are never changed. The anti join runs before the per-key
    ranking, so already stored keys cost no sort.
    """
    fresh = rows.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(latest_per_key(fresh, list(keys), list(order)))


def upsert_by_id(target: DataFrame, rows: DataFrame, id_col: str, update_cols: Sequence[str],
                 order_col: str | None = None) -> DataFrame:
    """Upsert edited rows by surrogate id.

    A NULL or 0 id inserts a new row with an id above the current maximum;
    an id not in the target is rejected; an id whose listed columns equal
    the stored ones is a no-op. With ``order_col``, the last edit per id
    wins. Output: the next table plus a ``status`` column
    (``insert``, ``update``, ``noop``, ``kept``, ``rejected``); rejected rows
    are not part of the next table and can be filtered out by status.
    """
    from .sequence import global_rank

    is_new = F.col(id_col).isNull() | (F.col(id_col) == 0)
    edits = rows.filter(~is_new)
    if order_col:
        edits = latest_per_key(edits, [id_col], [F.col(order_col).desc()])
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in target.columns])
    j = edits.join(t, edits[id_col] == t[f"__t_{id_col}"], "full_outer")
    in_t, in_e = F.col(f"__t_{id_col}").isNotNull(), F.col(id_col).isNotNull()
    equal = F.lit(True)
    for c in update_cols:
        equal = equal & F.col(c).eqNullSafe(F.col(f"__t_{c}"))
    status = (F.when(in_e & ~in_t, F.lit("rejected")).when(in_e & equal, F.lit("noop"))
              .when(in_e, F.lit("update")).otherwise(F.lit("kept")))
    merged = j.withColumn("status", status).select(
        *[(F.when(F.col("status") == "update", F.col(c)).otherwise(F.col(f"__t_{c}")) if c in update_cols
           else F.coalesce(F.col(f"__t_{c}"), F.col(c))).alias(c) for c in target.columns], "status")
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    inserts = global_rank(rows.filter(is_new).drop(id_col), [c for c in target.columns if c != id_col], "__r")
    inserts = inserts.withColumn(id_col, (top + F.col("__r") + 1).cast(target.schema[id_col].dataType)) \
        .drop("__r").withColumn("status", F.lit("insert"))
    return merged.unionByName(inserts.select(*target.columns, "status"))


@dataclass(frozen=True)
class Relation:
    """Rows of ``child`` name a row of ``parent`` in ``column``. When that row
    is deleted, ``rule`` says what becomes of them: ``cascade`` deletes them,
    ``set_null`` empties the column, and ``restrict`` keeps the row they name."""

    parent: str
    child: str
    column: str
    rule: str


def delete_rows(tables: dict[str, DataFrame], keys: dict[str, str], relations: Sequence[Relation], table: str,
                deletions: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``table`` and follow the relations over as many levels as there are.

    ``keys`` names each table's key column, and ``deletions`` has that of
    ``table``. A deletion that would reach a row that others ``restrict``, at any
    level, is not carried out at all. Returns the tables afterwards and the
    deletions (by key) that were blocked. Relations may form a circle: the
    search ends when a level reaches no new rows.
    """
    if unknown := {r.rule for r in relations} - {"cascade", "set_null", "restrict"}:
        raise ValueError(f"unknown delete rules {sorted(unknown)}")
    start = deletions.select(F.col(keys[table]).alias("__root"), F.col(keys[table]).alias("__key")).where("__key IS NOT NULL").distinct()
    reached, level = {table: start}, [(table, start)]
    blocked = start.select("__root").limit(0)
    while level:
        found = []
        for parent, gone in level:
            for relation in (r for r in relations if r.parent == parent):
                child = tables[relation.child]
                hit = child.join(gone, child[relation.column] == gone["__key"]).select("__root", child[keys[relation.child]].alias("__key"))
                if relation.rule == "restrict":
                    blocked = blocked.union(hit.select("__root"))
                elif relation.rule == "cascade":
                    new = hit.distinct()
                    if relation.child in reached:
                        new = new.join(reached[relation.child], ["__root", "__key"], "left_anti")
                    new = new.checkpoint()
                    if not new.isEmpty():
                        reached[relation.child] = reached[relation.child].union(new) if relation.child in reached else new
                        found.append((relation.child, new))
        level = found
    blocked = blocked.distinct().checkpoint()
    gone = {name: rows.join(blocked, "__root", "left_anti").select("__key").distinct() for name, rows in reached.items()}
    after = {name: rows.join(gone[name], rows[keys[name]] == gone[name]["__key"], "left_anti") if name in gone else rows
             for name, rows in tables.items()}
    for relation in relations:
        if relation.rule == "set_null" and relation.parent in gone:
            rows, lost = after[relation.child], gone[relation.parent].withColumnRenamed("__key", "__lost")
            emptied = rows.join(lost, F.col(relation.column) == F.col("__lost"), "left").withColumn(
                relation.column, F.when(F.col("__lost").isNull(), F.col(relation.column)))
            after[relation.child] = emptied.select(*rows.columns)
    return after, blocked.withColumnRenamed("__root", keys[table])
