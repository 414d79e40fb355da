"""Incremental loads of the shift table: validation, ids, patches, inserts and audit.

The jobs split the feed at a load instant: rows loaded before it are the
stored table, later rows are the incoming batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..operators import audit, changes, quality, sequence
from ..plans import shifts as P
from ..session import shared_path
from .shifts import WORK_ORDER_ITEMS_SQL
from .sqlparts import LATEST_SHIFTS_CTE, WS_CLASS, nonblank

LOAD_CUTOFF = _dt.datetime(2024, 7, 1)
ETL_ACTOR = "etl@empresa.local"

ALLOWED_VEHICLES = ("CAMION", "VAN", "MOTO")
ALLOWED_PROVIDERS = ("PYP", "TCR", "FDZ1", "FDZ2")
PATCH_FIELDS = ("hora_final", "km_final", "cantidad_envios", "cantidad_devoluciones")
AUDITED_SHIFT_FIELDS = ("placa", "sector", "estacion", "hora_inicio", "hora_final")


def _shifts(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.SHIFTS)


def _before(cutoff):
    return F.col("cargado_en") < F.lit(cutoff)


def shift_rules() -> list:
    """Validation rules of the shift table, in reporting order."""
    km_ok = ~(F.col("km_final").isNotNull() & (F.col("km_final") != 0) & (F.col("km_final") < F.col("km_inicial")))
    return [
        quality.required("fecha", blank_fails=False),
        quality.required("sector"),
        quality.required("placa"),
        quality.one_of("vehiculo", ALLOWED_VEHICLES),
        quality.one_of("proveedor", ALLOWED_PROVIDERS),
        quality.max_length("placa", 10),
        quality.max_length("sector", 50),
        quality.unique("remesa"),
        quality.Rule("range:km", km_ok),
    ]


def validate_shifts(spark: SparkSession, tables_dir: str, error_log: str | None = None) -> DataFrame:
    """Every current shift with its failed rules; valid plus rejected is the input.

    Rejected shifts are appended to ``error_log``, by default a new one in the
    shared checkpoint folder. The verdicts are stored first and read by both."""
    checked = quality.validate(P.latest_shift_versions(_shifts(spark, tables_dir)), shift_rules())
    error_log = error_log or shared_path(spark, "shift-errors")
    verdicts = checked.select("operacion_id", "valid", "reasons").checkpoint()
    quality.append_errors(quality.error_records(verdicts.filter(~F.col("valid")), "validate_shifts",
                                                F.array_join("reasons", ", "), ["operacion_id"]), error_log)
    return verdicts


def delete_with_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the shifts that fail validation; their work orders go with them.

    Returns the work-order child table after the delete. The deleted keys
    and the children are each joined once (anti joins on the shift id).
    """
    ops = P.latest_shift_versions(_shifts(spark, tables_dir))
    doomed = quality.validate(ops, shift_rules()).filter(~F.col("valid")).select("operacion_id")
    orders = P.work_order_items(ops)
    after, _ = changes.delete_rows({"shifts": ops, "orders": orders}, {"shifts": "operacion_id", "orders": "operacion_id"},
                                   [changes.Relation("shifts", "orders", "operacion_id", "cascade")], "shifts", doomed)
    return after["orders"]


def shift_rejects(checked: DataFrame) -> DataFrame:
    """Error-log rows for rejected shifts (reasons joined by ', ')."""
    rejected = checked.filter(~F.col("valid"))
    return quality.error_records(rejected, "validate_shifts", F.array_join("reasons", ", "), ["operacion_id"])


def apply_shift_patches(spark: SparkSession, tables_dir: str, cutoff=LOAD_CUTOFF) -> DataFrame:
    """Patches loaded at or after ``cutoff`` applied to the state stored before it."""
    rows = _shifts(spark, tables_dir)
    target = P.latest_shift_versions(rows.filter(_before(cutoff)))
    patches = rows.filter(~_before(cutoff))
    return changes.apply_patches(target, patches, "operacion_id", PATCH_FIELDS, "cargado_en")


def assign_shift_ids(spark: SparkSession, tables_dir: str, cutoff=LOAD_CUTOFF) -> DataFrame:
    """Consignment ids: stored consignments keep their smallest shift id, new ones get the next ids."""
    rows = _shifts(spark, tables_dir)
    existing = (rows.filter(_before(cutoff) & F.col("remesa").isNotNull())
                .groupBy("remesa").agg(F.min("operacion_id").alias("id")))
    return sequence.assign_ids(rows.filter(~_before(cutoff)), existing, "remesa", "id")


def period_sequence_ids(spark: SparkSession, tables_dir: str, cutoff=LOAD_CUTOFF, width: int = 4) -> DataFrame:
    """Monthly codes yyyyMM + counter for shifts loaded after ``cutoff``, continuing each month's count."""
    latest = P.latest_shift_versions(_shifts(spark, tables_dir)).withColumn(
        "periodo", F.date_format("fecha", "yyyyMM"))
    stored = latest.filter(_before(cutoff))
    counts = stored.groupBy("periodo").agg(F.count(F.lit(1)).alias("max_counter"))
    new = latest.filter(~_before(cutoff)).select("operacion_id", "periodo")
    coded = sequence.period_sequence_codes(new, counts, "periodo", ["operacion_id"], width)
    return coded.select("operacion_id", "code", "overflow")


def insert_if_absent(spark: SparkSession, tables_dir: str, cutoff=LOAD_CUTOFF) -> DataFrame:
    """Stored shifts plus the first later row of every shift not stored yet."""
    rows = _shifts(spark, tables_dir)
    target = P.latest_shift_versions(rows.filter(_before(cutoff)))
    order = [F.col("cargado_en").asc(), F.col("hora_final").asc_nulls_first()]
    out = changes.insert_if_absent(target, rows.filter(~_before(cutoff)), ["operacion_id"], order)
    return out.select("operacion_id", "hora_final", "cargado_en")


def audit_row_events(spark: SparkSession, tables_dir: str, actor: str = ETL_ACTOR) -> DataFrame:
    """Insert audit records for the current shifts, one per non-NULL audited field."""
    rows = P.latest_shift_versions(_shifts(spark, tables_dir))
    return audit.audit_row_events(rows, ["operacion_id"], AUDITED_SHIFT_FIELDS, "operaciones", actor)


# ----------------------------------------------------------------------------- reference SQL

_CUT = "TIMESTAMP '2024-07-01 00:00:00'"


def _latest_over(where: str) -> str:
    return LATEST_SHIFTS_CTE.replace("FROM shifts)", f"FROM shifts WHERE {where})")


VALIDATION_SQL = f"""WITH {LATEST_SHIFTS_CTE},
dup AS (SELECT remesa FROM latest WHERE remesa IS NOT NULL GROUP BY remesa HAVING COUNT(*) > 1)
SELECT operacion_id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT operacion_id, list_filter([
    CASE WHEN fecha IS NULL THEN 'required:fecha' END,
    CASE WHEN NOT {nonblank('sector')} THEN 'required:sector' END,
    CASE WHEN NOT {nonblank('placa')} THEN 'required:placa' END,
    CASE WHEN vehiculo NOT IN ('CAMION', 'VAN', 'MOTO') THEN 'enum:vehiculo' END,
    CASE WHEN proveedor NOT IN ('PYP', 'TCR', 'FDZ1', 'FDZ2') THEN 'enum:proveedor' END,
    CASE WHEN length(placa) > 10 THEN 'length:placa' END,
    CASE WHEN length(sector) > 50 THEN 'length:sector' END,
    CASE WHEN remesa IN (SELECT remesa FROM dup) THEN 'unique:remesa' END,
    CASE WHEN km_final IS NOT NULL AND km_final <> 0 AND km_final < km_inicial THEN 'range:km' END
  ], lambda x: x IS NOT NULL) AS r
  FROM latest)"""

PATCHES_SQL = f"""WITH {_latest_over(f"cargado_en < {_CUT}")},
p AS (SELECT * FROM shifts WHERE cargado_en >= {_CUT}),
ids AS (SELECT DISTINCT operacion_id FROM p),
n AS (
  SELECT i.operacion_id, t.operacion_id IS NOT NULL AS found,
    COALESCE((SELECT hora_final FROM p WHERE p.operacion_id = i.operacion_id AND hora_final IS NOT NULL
              ORDER BY cargado_en DESC, hora_final DESC LIMIT 1), t.hora_final) AS hora_final,
    COALESCE((SELECT km_final FROM p WHERE p.operacion_id = i.operacion_id AND km_final IS NOT NULL
              ORDER BY cargado_en DESC, km_final DESC LIMIT 1), t.km_final) AS km_final,
    COALESCE((SELECT cantidad_envios FROM p WHERE p.operacion_id = i.operacion_id AND cantidad_envios IS NOT NULL
              ORDER BY cargado_en DESC, cantidad_envios DESC LIMIT 1), t.cantidad_envios) AS cantidad_envios,
    COALESCE((SELECT cantidad_devoluciones FROM p WHERE p.operacion_id = i.operacion_id
              AND cantidad_devoluciones IS NOT NULL ORDER BY cargado_en DESC, cantidad_devoluciones DESC LIMIT 1),
             t.cantidad_devoluciones) AS cantidad_devoluciones,
    t.hora_final AS o1, t.km_final AS o2, t.cantidad_envios AS o3, t.cantidad_devoluciones AS o4
  FROM ids i LEFT JOIN latest t USING (operacion_id))
SELECT operacion_id,
  CASE WHEN NOT found THEN 'not_found'
       WHEN hora_final IS DISTINCT FROM o1 OR km_final IS DISTINCT FROM o2 OR cantidad_envios IS DISTINCT FROM o3
            OR cantidad_devoluciones IS DISTINCT FROM o4 THEN 'updated' ELSE 'unchanged' END AS status,
  CASE WHEN found THEN hora_final END AS hora_final, CASE WHEN found THEN km_final END AS km_final,
  CASE WHEN found THEN cantidad_envios END AS cantidad_envios,
  CASE WHEN found THEN cantidad_devoluciones END AS cantidad_devoluciones
FROM n"""

SHIFT_IDS_SQL = f"""WITH e AS (SELECT remesa, MIN(operacion_id) AS id FROM shifts
                WHERE cargado_en < {_CUT} AND remesa IS NOT NULL GROUP BY remesa),
m AS (SELECT COALESCE(MAX(id), 0) AS mx FROM e),
n AS (SELECT DISTINCT remesa FROM shifts WHERE cargado_en >= {_CUT} AND remesa IS NOT NULL
      AND remesa NOT IN (SELECT remesa FROM e))
SELECT remesa, CAST(id AS BIGINT) AS id FROM e
UNION ALL
SELECT remesa, CAST((SELECT mx FROM m) + row_number() OVER (ORDER BY remesa) AS BIGINT) FROM n"""

PERIOD_CODES_SQL = f"""WITH {LATEST_SHIFTS_CTE},
l AS (SELECT operacion_id, strftime(fecha, '%Y%m') AS periodo, cargado_en < {_CUT} AS stored FROM latest),
c AS (SELECT periodo, COUNT(*) AS mx FROM l WHERE stored GROUP BY periodo),
n AS (SELECT l.operacion_id, l.periodo,
        COALESCE(c.mx, 0) + row_number() OVER (PARTITION BY l.periodo ORDER BY l.operacion_id) AS k
      FROM l LEFT JOIN c ON c.periodo IS NOT DISTINCT FROM l.periodo WHERE NOT l.stored)
SELECT operacion_id, CASE WHEN k <= 9999 THEN periodo || lpad(CAST(k AS VARCHAR), 4, '0') END AS code,
  k > 9999 AS overflow FROM n"""

INSERT_IF_ABSENT_SQL = f"""WITH {_latest_over(f"cargado_en < {_CUT}")},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY operacion_id
        ORDER BY cargado_en ASC, hora_final ASC NULLS FIRST) AS rn
      FROM shifts WHERE cargado_en >= {_CUT}
        AND operacion_id NOT IN (SELECT operacion_id FROM latest)) WHERE rn = 1)
SELECT operacion_id, hora_final, cargado_en FROM latest
UNION ALL
SELECT operacion_id, hora_final, cargado_en FROM f"""

ROW_EVENTS_SQL = f"""WITH {LATEST_SHIFTS_CTE},
v AS (
  SELECT operacion_id, 'placa' AS campo, placa AS val FROM latest UNION ALL
  SELECT operacion_id, 'sector', sector FROM latest UNION ALL
  SELECT operacion_id, 'estacion', CAST(estacion AS VARCHAR) FROM latest UNION ALL
  SELECT operacion_id, 'hora_inicio', CAST(hora_inicio AS VARCHAR) FROM latest UNION ALL
  SELECT operacion_id, 'hora_final', CAST(hora_final AS VARCHAR) FROM latest)
SELECT 'etl' AS usuario, 'INSERT' AS evento, 'operaciones' AS tabla_afectada,
  CAST(operacion_id AS VARCHAR) AS registro_id, campo AS campo_afectado,
  CAST(NULL AS VARCHAR) AS valor_anterior, val AS valor_nuevo
FROM v WHERE val IS NOT NULL"""

CASCADE_SQL = f"""WITH v AS ({VALIDATION_SQL}),
w AS ({WORK_ORDER_ITEMS_SQL})
SELECT w.* FROM w WHERE operacion_id NOT IN (SELECT operacion_id FROM v WHERE NOT valid)"""
