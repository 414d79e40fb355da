"""Jobs over the office's forms: shift and back-office records, third-party helpers and GPS locks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..operators import quality
from ..operators.audit import audit_field_changes
from ..plans import forms as P
from ..session import shared_path
from ..sources.tableset import PART, TableSet, part_of

RECORDS, ORDERS, CASH, ERRORS, AUDIT, LOADED_UP_TO = "registros", "ordenes_trabajo", "caja_menor", "errores", "auditoria", "cargado_hasta"
PARTS = 64
ACTOR = "formularios@empresa.local"


def _forms(spark: SparkSession, tables_dir: str, *origins: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.OFFICE_FORMS).where(F.col("origen").isin(*origins))


def load_dispatch_forms(spark: SparkSession, forms: DataFrame, table_path: str) -> dict[str, int]:
    """Apply the forms that were sent since the last load and publish the
    records, work orders, petty cash, audit rows and rejected forms together.

    Only the parts of the record table that the forms touch are rewritten. Returns
    how many forms were applied and rejected; a second run finds no new ones."""
    load = TableSet(spark, table_path).begin()
    last = load.read(LOADED_UP_TO, f"{P.ORDER} long").agg(F.max(P.ORDER)).first()[0]
    new = forms if last is None else forms.where(F.col(P.ORDER) > last)
    new = new.withColumn(PART, part_of(P.RECORD, PARTS)).checkpoint()
    until = new.agg(F.max(P.ORDER)).first()[0]
    if until is None:
        return {"aplicadas": 0, "rechazadas": 0}
    parts = [row[0] for row in new.select(PART).distinct().collect()]
    stored = load.read(RECORDS, P.RECORD_SCHEMA, parts)
    judged = P.judged_forms(new, stored).checkpoint()
    changed = P.next_records(judged, stored).checkpoint()

    after = stored.join(changed.select(*P.RECORD), P.RECORD, "left_anti").unionByName(changed)
    load.replace(RECORDS, after.withColumn(PART, part_of(P.RECORD, PARTS)), parts)
    load.add(ORDERS, P.work_orders(judged))
    load.add(CASH, P.petty_cash(judged))
    load.add(ERRORS, quality.error_records(judged.where("motivo IS NOT NULL"), "load_dispatch_forms", F.col("motivo"),
                                           [P.ORDER, *P.RECORD, "tipo"]))
    load.add(AUDIT, audit_field_changes(stored.where("creado"), changed.where("creado"), P.RECORD, list(P.FIELDS), "operaciones", ACTOR))
    load.replace_all(LOADED_UP_TO, spark.createDataFrame([(until,)], f"{P.ORDER} long"))
    load.publish()
    counts = judged.agg(F.count_if(F.col("motivo").isNull()).alias("aplicadas"), F.count("motivo").alias("rechazadas"))
    return counts.first().asDict()


def dispatch_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The records that forms have created, with their work orders and petty cash."""
    return TableSet(spark, table_path).read(RECORDS, P.RECORD_SCHEMA).where("creado").drop("creado")


def replay_dispatch_forms(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the dispatchers' forms into the tables at ``table_path``, by default
    new ones in the shared checkpoint folder, and return the records from there."""
    table_path = table_path or shared_path(spark, "dispatch-records")
    load_dispatch_forms(spark, _forms(spark, tables_dir, *P.DISPATCH_ORIGINS), table_path)
    return dispatch_records(spark, table_path)


def helper_status_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.helper_status_dates(_forms(spark, tables_dir, "auxiliar"))


def lock_custody(spark: SparkSession, tables_dir: str, error_log: str | None = None) -> DataFrame:
    """The whereabouts of each GPS lock; rejected events are appended to
    ``error_log``, by default a new one in the shared checkpoint folder."""
    judged = P.judged_lock_events(_forms(spark, tables_dir, "candado")).checkpoint()
    rejected = quality.error_records(judged.where("motivo IS NOT NULL"), "lock_custody", F.col("motivo"), [P.ORDER, "candado_id", "tipo"])
    quality.append_errors(rejected, error_log or shared_path(spark, "lock-errors"))
    return P.lock_custody(judged)
