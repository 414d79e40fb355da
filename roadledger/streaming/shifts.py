"""Incremental loads of the shift feed with Structured Streaming.

Landed feed files are read as a stream. The shift table is stored in parts by
a hash of the shift id; a batch reads and rewrites only the parts in which a
shift really changes. A row that is older than the stored one, or equal to
it, changes nothing, so files may land in any order and more than once. Each
batch publishes the changed parts, their audit rows and the new prices
together, so a batch that is repeated after a failure finds its work done.

Prices depend on more than a shift's own row: a monthly fee is spread over
the active days of its sector and billing period. A batch therefore also
prices again the groups that its shifts have joined or left, and a run first
prices the periods that have ended since the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions import dates
from ..operators.audit import AUDIT_COLUMNS, as_text
from ..operators.ranking import latest_per_key
from ..plans import settlement as S
from ..plans.shifts import KEY
from ..sources.tableset import PART, Load, TableSet, part_of

AUDITED_FIELDS = ("placa", "sector", "estacion", "hora_inicio", "hora_final", "km_final", "total_cobro",
                  "cobro_auxiliar", "cobro_sin_auxiliar", "total_turno")
CURRENT, AUDIT, PRICED, PRICED_UNTIL = "turnos", "auditoria", "liquidados", "liquidado_hasta"
# The load that changed or priced a shift; of prices the latest counts.
LOAD = "carga"
# The audited values and the monthly-fee group of a shift before that change.
BEFORE = "antes"
PARTS = 64
# Each part is merged in so many slices, so that no task has to sort a whole part of a large table.
SLICES = 8


def _rank() -> Column:
    """The order in which rows of a shift replace each other, as in latest_shift_versions."""
    end = F.col("hora_final")
    return F.struct("cargado_en", end.isNotNull().alias("cerrado"), F.coalesce(end, F.lit(0)).alias("fin"))


def _stored_schema(schema: StructType) -> StructType:
    """The columns of the stored shifts: the feed's, the load that last changed the shift and what it replaced."""
    before = StructType([f for f in schema if f.name in {*AUDITED_FIELDS, "sector", "fecha"}])
    return StructType([*schema.fields, StructField(LOAD, LongType()), StructField(BEFORE, before)])


def changed_parts(batch: DataFrame, load: Load) -> list[int]:
    """The parts of the shift table in which a row of the batch beats the stored
    one or is new. Only the columns that decide this are compared."""
    part = part_of([KEY], PARTS).alias(PART)
    arrived = [row[0] for row in batch.select(part).distinct().collect()]
    filled = {piece.part for piece in load.pieces if piece.table == CURRENT}
    again = [p for p in arrived if p in filled]
    if again:
        ranks = batch.select(part, KEY, _rank().alias("nuevo"), F.lit(None).alias("previo")).where(F.col(PART).isin(again)).unionByName(
            load.read(CURRENT, batch.schema, again).select(part, KEY, F.lit(None).alias("nuevo"), _rank().alias("previo")))
        best = ranks.groupBy(PART, KEY).agg(F.max("nuevo").alias("nuevo"), F.max("previo").alias("previo"))
        again = [row[0] for row in best.where("nuevo > previo OR (nuevo IS NOT NULL AND previo IS NULL)").select(PART).distinct().collect()]
    return sorted([p for p in arrived if p not in filled] + again)


def merged_shifts(batch: DataFrame, load: Load, parts: list[int]) -> DataFrame:
    """The new content of the given parts: of each shift the stored row, or the
    batch's row that beats it, with the load's number and the replaced values.

    Batch and stored rows are dealt once, by slices of the parts, so that the
    same shuffle serves the comparison and the writing of the parts."""
    schema = _stored_schema(batch.schema)
    rows = (batch.withColumn("__stored", F.lit(False)).unionByName(load.read(CURRENT, batch.schema, parts).withColumn("__stored", F.lit(True)))
            .withColumns({PART: part_of([KEY], PARTS), "__slice": part_of([KEY], PARTS * SLICES)}))
    shift = Window.partitionBy(PART, "__slice", KEY).orderBy(_rank().desc(), F.col("__stored").desc())
    before = F.when(F.col("__stored"), F.struct(*schema[BEFORE].dataType.names))
    ranked = rows.where(F.col(PART).isin(parts)).repartition("__slice").withColumns({
        "__place": F.row_number().over(shift),
        BEFORE: F.first(before, ignorenulls=True).over(shift.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    changed = ~F.col("__stored")
    return ranked.where("__place = 1").select(
        PART, *batch.columns, F.when(changed, F.lit(load.version + 1)).cast("long").alias(LOAD), F.when(changed, F.col(BEFORE)).alias(BEFORE))


def audit_rows(changes: DataFrame, actor: str = "etl", table: str = "operaciones") -> DataFrame:
    """One audit row per changed field of each changed shift, and per non-null field of a new one."""
    types = dict(changes.dtypes)
    entries = []
    for name in AUDITED_FIELDS:
        old, new = (as_text(F.col(c), types[name]) for c in (f"{BEFORE}.{name}", name))
        entries.append(F.when(~new.eqNullSafe(old), F.struct(
            F.lit(name).alias("campo_afectado"), old.alias("valor_anterior"), new.alias("valor_nuevo"))))
    return changes.select(
        F.lit(actor).alias("usuario"), F.when(F.col(BEFORE).isNull(), "INSERT").otherwise("UPDATE").alias("evento"),
        F.lit(table).alias("tabla_afectada"), F.col(KEY).cast("string").alias("registro_id"),
        F.inline(F.array_compact(F.array(*entries))), F.col("cargado_en").alias("fecha"))


def _groups(rows: DataFrame, pay_methods: DataFrame) -> DataFrame:
    """The monthly-fee groups (sector, periodo) of ``rows`` (sector, fecha)."""
    monthly = pay_methods.where(F.col("metodo_pago") == S.DEFAULT.method_monthly).select("sector").distinct()
    return rows.select("sector", dates.period_start("fecha").alias("periodo")).distinct().join(monthly, "sector", "left_semi")


def _price(load: Load, schema: StructType, groups: DataFrame, cards: dict, as_of) -> None:
    """Price all shifts of the given monthly groups and those that this load has changed.

    The groups are few, a row per sector and period, so the shifts aren't shuffled to find theirs."""
    shifts = load.read(CURRENT, _stored_schema(schema)).withColumn("periodo", dates.period_start("fecha"))
    groups = F.broadcast(groups.withColumn("en_grupo", F.lit(True)))
    scope = (shifts.join(groups, ["sector", "periodo"], "left")
             .where(F.col("en_grupo") | (F.col(LOAD) == load.version + 1)).select(*schema.names))
    load.add(PRICED, S.settle(scope, cards, as_of).withColumn(LOAD, F.lit(load.version + 1).cast("long")))


def merge_rows(batch: DataFrame, load: Load) -> DataFrame:
    """Merge a batch into the shift table and the audit log of a load; return the changed shifts with what they replaced."""
    parts = changed_parts(batch, load)
    if parts:
        load.replace(CURRENT, merged_shifts(batch, load, parts), parts, dealt=True)
    changes = load.read(CURRENT, _stored_schema(batch.schema), parts).where(F.col(LOAD) == load.version + 1)
    if parts:
        load.add(AUDIT, audit_rows(changes))
    return changes


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, cards: dict | None = None, as_of=None) -> None:
    """Merge a batch of feed rows into the stored tables; with ``cards``, price what it changes."""
    load = TableSet(spark, table_path).begin()
    changes = merge_rows(batch, load)
    if changes.isEmpty():
        return
    if cards is not None:
        left = changes.where(F.col(BEFORE).isNotNull()).select(f"{BEFORE}.sector", f"{BEFORE}.fecha")
        _price(load, batch.schema, _groups(left.union(changes.select("sector", "fecha")), cards["pay_methods"]), cards, as_of)
    load.publish()


def price_ended_periods(spark: SparkSession, table_path: str, schema: StructType, cards: dict, as_of) -> None:
    """Price the monthly groups whose billing period has ended since the last
    call, whether or not new rows have arrived, and note the date."""
    load = TableSet(spark, table_path).begin()
    until = load.read(PRICED_UNTIL, "fecha date").agg(F.max("fecha")).first()[0]
    as_of = S.as_of_date(as_of)
    if until is not None and until >= as_of:
        return
    if until is not None:
        end = dates.period_end("fecha")
        ended = load.read(CURRENT, schema).where((end >= F.lit(until)) & (end < F.lit(as_of)))
        _price(load, schema, _groups(ended, cards["pay_methods"]), cards, as_of)
    load.replace_all(PRICED_UNTIL, spark.createDataFrame([(as_of,)], "fecha date"))
    load.publish()


def start_shift_stream(spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str, schema: StructType,
                       files_per_batch: int = 1000, cards: dict | None = None, as_of=None):
    """Start the merge stream over the landed feed files and return the query.

    The stream processes what has landed and stops; run it again after more
    files land, or after a failure, with the same folders.
    """
    if cards is not None:
        price_ended_periods(spark, table_path, schema, cards, as_of)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_path)
    return (stream.writeStream.foreachBatch(lambda batch, _: merge_batch(batch.sparkSession, table_path, batch, cards, as_of))
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def current_table(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The merged shift table, one row per shift."""
    return TableSet(spark, table_path).read(CURRENT, schema)


def current_priced(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The settled shift table: each shift as it was priced last."""
    priced = TableSet(spark, table_path).read(PRICED, StructType([*schema.fields, StructField(LOAD, LongType())]))
    return latest_per_key(priced, KEY, [F.col(LOAD).desc()]).drop(LOAD)


def audit_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The changed fields of all loads."""
    return TableSet(spark, table_path).read(AUDIT, ", ".join(f"{c} string" for c in AUDIT_COLUMNS) + ", fecha timestamp_ntz")
