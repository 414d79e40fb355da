"""Jobs over the shift feed: current state, derived columns and small reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..functions import codes, dates, shift, text
from ..operators.ranking import top_k
from ..plans import shifts as P
from ..session import shared_path
from ..sources.tableset import TableSet
from ..streaming import shifts as stream
from .sqlparts import HELPERS, LATEST_SHIFTS_CTE, MINUTES, PERIOD_START, VEHICLE_CODE, VEHICLE_NORM, nonblank, strip

# Loads before this instant form the "existing" table in the incremental-load jobs.
LOAD_CUTOFF = _dt.datetime(2024, 7, 1)


def _shifts(spark, tables_dir) -> DataFrame:
    return T.read_table(spark, tables_dir, T.SHIFTS)


def _latest(spark, tables_dir) -> DataFrame:
    return P.latest_shift_versions(_shifts(spark, tables_dir))


def latest_shift_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(spark, tables_dir).select("operacion_id", "fecha", "sector", "hora_final", "km_final",
                                             "total_cobro", "cargado_en")


def billing_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_billing_period(_latest(spark, tables_dir)).select(
        "operacion_id", "period_start", "period_end", "mes_facturacion")


def shift_hours(spark: SparkSession, tables_dir: str, scale: int = 2) -> DataFrame:
    return P.with_hours(_latest(spark, tables_dir), scale).select("operacion_id", "minutos", "horas_brutas", "horas")


def shift_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_metrics(_latest(spark, tables_dir)).select(
        "operacion_id", "auxiliares", "entregas", "recolecciones", "piezas", "km")


def last_mile_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.last_mile_kpis(_latest(spark, tables_dir))


def date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_date_labels(_latest(spark, tables_dir)).select(
        "operacion_id", "dia", "mes", "anio", "hora_inicio_txt", "hora_final_txt")


def fold_accents(spark: SparkSession, tables_dir: str, enye: bool = True) -> DataFrame:
    return _latest(spark, tables_dir).select("operacion_id", text.fold_accents("nombre_ruta", enye).alias("folded"))


def to_local_time(spark: SparkSession, tables_dir: str, tz: str = dates.LOCAL_TZ) -> DataFrame:
    return _latest(spark, tables_dir).select("operacion_id", dates.to_local_time("cargado_en", tz).alias("cargado_local"))


def lookback_filter(spark: SparkSession, tables_dir: str, as_of: str = "2024-12-31", days: int = 183) -> DataFrame:
    """Shift rows inside the trailing extraction window; the date filter reaches the Parquet scan."""
    return (_shifts(spark, tables_dir).filter(dates.within_lookback("fecha", as_of, days))
            .select("operacion_id", "fecha", "cargado_en"))


def apply_shift_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.apply_shift_defaults(_shifts(spark, tables_dir)).select(
        "operacion_id", "cc_aux_1", "cc_aux_2", "cantidad_envios", "cantidad_no_recogidos", "total_cobro", "total_turno")


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..plans.settlement import active_days as days
    return days(_latest(spark, tables_dir)).select("sector", "period_start", "dias", "turnos")


def top_sectors(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Sectors with the most closed shifts: partial counts per sector, then a top-n.
    Shifts without a sector are a group of their own."""
    counts = (_latest(spark, tables_dir).filter(F.col("hora_final").isNotNull())
              .groupBy("sector").agg(F.count(F.lit(1)).alias("turnos")))
    return top_k(counts, [F.col("turnos").desc(), F.col("sector").asc_nulls_last()], n).select("rango", "sector", "turnos")


def distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _shifts(spark, tables_dir).select("sector", "estacion", "ciudad_poblacion").distinct()


WORK_ORDERS, WORK_ORDER_SCHEMA = "ordenes_trabajo", "operacion_id long, posicion int, numero_ot string"


def load_shifts(spark: SparkSession, batch: DataFrame, table_path: str) -> dict[str, int]:
    """Load feed rows into the shift table and their work orders into a child
    table; both are published together. Work orders that are stored for a
    shift already are skipped. Returns how many rows were added or changed."""
    load = TableSet(spark, table_path).begin()
    changes = stream.merge_rows(batch, load)
    orders = P.work_order_items(changes.select(*batch.columns)).join(
        load.read(WORK_ORDERS, WORK_ORDER_SCHEMA), ["operacion_id", "posicion"], "left_anti").checkpoint()
    counts = {"turnos": changes.count(), "ordenes": orders.count()}
    if counts["turnos"]:
        load.add(WORK_ORDERS, orders)
        load.publish()
    return counts


def load_shift_batch(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the shift feed into the tables at ``table_path``, by default new ones
    in the shared checkpoint folder, and return the stored work orders."""
    table_path = table_path or shared_path(spark, "shift-tables")
    load_shifts(spark, _shifts(spark, tables_dir), table_path)
    return TableSet(spark, table_path).read(WORK_ORDERS, WORK_ORDER_SCHEMA)


def composite_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes derived per shift: the freight rule (depot-city, driver, vehicle
    code, tonnage), the load lot (vehicle code and load time), the
    productivity band key (vehicle prefix and the sector's pay model). The
    sector's pay model is its lowest-id method row."""
    ops = _latest(spark, tables_dir)
    methods = (T.read_table(spark, tables_dir, T.PAY_METHODS).groupBy("sector")
               .agg(F.min_by("modelo", "id_metodo").alias("modelo")))
    x = ops.join(methods, "sector", "left")
    code = text.vehicle_code("vehiculo")
    return x.select("operacion_id",
                    codes.route_rule("estacion", "ciudad_poblacion", "driver", code, "tonelaje").alias("regla"),
                    codes.lot_code(code, "cargado_en").alias("lote"),
                    codes.band_key("vehiculo", "modelo").alias("banda"))


def operations_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed delivery shifts with helpers, 12-hour times and their sorted work orders.

    The work-order list is sorted inside each row (split, trim, drop empties,
    sort, join), so there is no explode, regroup or join back.
    """
    ops = (_latest(spark, tables_dir)
           .filter(F.col("hora_final").isNotNull() & F.col("km_final").isNotNull() & F.col("servicio").between(1, 4)))
    items = F.filter(F.transform(F.slice(F.split(F.col("ordenes_trabajo"), "/"), 1, 10), lambda s: text.strip_ws(s)),
                     lambda s: s != "")
    ot = F.when(F.size(items) > 0, F.array_join(F.array_sort(items), ", "))
    return ops.select("operacion_id", "fecha", "estacion", "servicio", "driver", "vehiculo", "placa", "sector",
                      "tonelaje", dates.clock_label("hora_inicio").alias("hora_inicio_txt"),
                      dates.clock_label("hora_final").alias("hora_final_txt"), "horas_no_operativas",
                      shift.helper_count().alias("auxiliares"), ot.alias("ot_viaje"))


# ----------------------------------------------------------------------------- reference SQL

LATEST_SHIFT_VERSIONS_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT operacion_id, fecha, sector, hora_final, km_final, total_cobro, cargado_en FROM latest"""

BILLING_PERIOD_SQL = f"""WITH {LATEST_SHIFTS_CTE},
x AS (SELECT operacion_id, {PERIOD_START} AS period_start FROM latest)
SELECT operacion_id, period_start, CAST(period_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS period_end,
  ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre',
   'Diciembre'][month(period_start + INTERVAL 1 MONTH - INTERVAL 1 DAY)] AS mes_facturacion
FROM x"""

SHIFT_HOURS_SQL = f"""WITH {LATEST_SHIFTS_CTE},
x AS (SELECT operacion_id, {MINUTES} AS minutos, horas_no_operativas FROM latest)
SELECT operacion_id, minutos,
  CAST(ROUND(CAST(minutos AS DECIMAL(18,0)) / 60, 2) AS DECIMAL(10,2)) AS horas_brutas,
  CAST(ROUND(CAST(CAST(minutos AS DECIMAL(18,0)) / 60 AS DECIMAL(24,12)) - horas_no_operativas, 2)
       AS DECIMAL(10,2)) AS horas
FROM x"""

SHIFT_METRICS_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT operacion_id, CAST({HELPERS} AS INTEGER) AS auxiliares,
  cantidad_envios - cantidad_devoluciones AS entregas,
  cantidad_recolecciones - cantidad_no_recogidos AS recolecciones,
  (cantidad_envios - cantidad_devoluciones) + (cantidad_recolecciones - cantidad_no_recogidos) AS piezas,
  CAST(COALESCE(km_final, 0) - COALESCE(km_inicial, 0) AS DECIMAL(13,4)) AS km
FROM latest"""


LAST_MILE_SQL = f"""WITH {LATEST_SHIFTS_CTE},
x AS (SELECT estacion, {PERIOD_START} AS period_start, cantidad_envios AS e, cantidad_envios - cantidad_devoluciones AS d,
        cantidad_recolecciones AS s, cantidad_recolecciones - cantidad_no_recogidos AS r,
        CAST(ROUND(CAST(CAST({MINUTES} AS DECIMAL(18,0)) / 60 AS DECIMAL(24,12)) - horas_no_operativas, 2)
             AS DECIMAL(10,2)) AS h
      FROM latest WHERE hora_final IS NOT NULL),
g AS (SELECT estacion, period_start, COUNT(*) AS turnos, SUM(e) FILTER (d IS NOT NULL) AS envios, SUM(d) AS entregas,
        SUM(s) FILTER (r IS NOT NULL) AS solicitadas, SUM(r) AS recogidas, AVG(CAST(h AS DOUBLE)) AS horas_media,
        quantile_disc(h, 0.9) AS horas_p90
      FROM x GROUP BY 1, 2)
SELECT estacion, period_start, turnos, envios, entregas, CAST(entregas AS DOUBLE) / NULLIF(envios, 0) AS cumplimiento_entrega,
  solicitadas, recogidas, CAST(recogidas AS DOUBLE) / NULLIF(solicitadas, 0) AS cumplimiento_recogida, horas_media, horas_p90
FROM g"""


def _clock_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN lpad(CAST((CAST(floor({c} / 3600) AS INTEGER) % 24 + 11) % 12 + 1 AS VARCHAR), 2, '0')"
            f" || ':' || lpad(CAST(CAST(floor(({c} % 3600) / 60) AS INTEGER) AS VARCHAR), 2, '0')"
            f" || CASE WHEN CAST(floor({c} / 3600) AS INTEGER) % 24 < 12 THEN ' AM' ELSE ' PM' END END")


DATE_LABELS_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT operacion_id, CAST(day(fecha) AS INTEGER) AS dia,
  ['ENE','FEB','MAR','ABR','MAY','JUN','JUL','AGO','SEP','OCT','NOV','DIC'][month(fecha)] AS mes,
  CAST(year(fecha) AS INTEGER) AS anio,
  {_clock_sql('hora_inicio')} AS hora_inicio_txt, {_clock_sql('hora_final')} AS hora_final_txt
FROM latest"""

FOLD_ACCENTS_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT operacion_id, translate(nombre_ruta, 'áéíóúÁÉÍÓÚñÑ', 'aeiouAEIOUnN') AS folded FROM latest"""

LOCAL_TIME_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT operacion_id,
  CAST(timezone('America/Bogota', timezone('UTC', cargado_en)) AS TIMESTAMP) AS cargado_local FROM latest"""

LOOKBACK_SQL = """SELECT operacion_id, fecha, cargado_en FROM shifts
WHERE fecha BETWEEN DATE '2024-12-31' - INTERVAL 183 DAY AND DATE '2024-12-31'"""

SHIFT_DEFAULTS_SQL = f"""SELECT operacion_id,
  CASE WHEN {nonblank('cc_aux_1')} THEN cc_aux_1 END AS cc_aux_1,
  CASE WHEN {nonblank('cc_aux_2')} THEN cc_aux_2 END AS cc_aux_2,
  COALESCE(cantidad_envios, 0) AS cantidad_envios, COALESCE(cantidad_no_recogidos, 0) AS cantidad_no_recogidos,
  COALESCE(total_cobro, 0) AS total_cobro, COALESCE(total_turno, 0) AS total_turno
FROM shifts"""

ACTIVE_DAYS_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT sector, {PERIOD_START} AS period_start, COUNT(DISTINCT fecha) AS dias, COUNT(*) AS turnos
FROM latest WHERE hora_final IS NOT NULL GROUP BY ALL"""

TOP_SECTORS_SQL = f"""WITH {LATEST_SHIFTS_CTE},
c AS (SELECT sector, COUNT(*) AS turnos FROM latest WHERE hora_final IS NOT NULL GROUP BY sector)
SELECT CAST(row_number() OVER (ORDER BY turnos DESC, sector ASC) AS INTEGER) AS rango, sector, turnos
FROM c ORDER BY turnos DESC, sector ASC LIMIT 10"""

DISTINCT_ROUTES_SQL = "SELECT DISTINCT sector, estacion, ciudad_poblacion FROM shifts"

WORK_ORDER_ITEMS_SQL = f"""WITH {LATEST_SHIFTS_CTE},
parts AS (SELECT operacion_id, unnest(string_split(ordenes_trabajo, '/')[1:10]) AS item,
                 generate_subscripts(string_split(ordenes_trabajo, '/')[1:10], 1) AS posicion
          FROM latest WHERE ordenes_trabajo IS NOT NULL)
SELECT operacion_id, CAST(posicion AS INTEGER) AS posicion, {strip('item')} AS numero_ot
FROM parts WHERE {strip('item')} <> ''"""

RECONCILIATION_SQL = f"""WITH {LATEST_SHIFTS_CTE},
parts AS (SELECT operacion_id, unnest(string_split(ordenes_trabajo, '/')[1:10]) AS item
          FROM latest WHERE ordenes_trabajo IS NOT NULL),
ot AS (SELECT operacion_id, string_agg({strip('item')}, ', ' ORDER BY {strip('item')}) AS ot_viaje
       FROM parts WHERE {strip('item')} <> '' GROUP BY operacion_id)
SELECT l.operacion_id, fecha, estacion, servicio, driver, vehiculo, placa, sector, tonelaje,
  {_clock_sql('hora_inicio')} AS hora_inicio_txt, {_clock_sql('hora_final')} AS hora_final_txt,
  horas_no_operativas, CAST({HELPERS} AS INTEGER) AS auxiliares, ot.ot_viaje
FROM latest l LEFT JOIN ot USING (operacion_id)
WHERE hora_final IS NOT NULL AND km_final IS NOT NULL AND servicio BETWEEN 1 AND 4"""

COMPOSITE_CODES_SQL = f"""WITH {LATEST_SHIFTS_CTE},
m AS (SELECT sector, modelo FROM (SELECT sector, modelo,
         row_number() OVER (PARTITION BY sector ORDER BY id_metodo) AS rn FROM pay_methods) WHERE rn = 1)
SELECT l.operacion_id,
  CAST(l.estacion AS VARCHAR) || '-' || CAST(l.ciudad_poblacion AS VARCHAR) || CAST(l.driver AS VARCHAR)
    || {VEHICLE_CODE} || CAST(l.tonelaje AS VARCHAR) AS regla,
  'L' || {VEHICLE_CODE} || strftime(l.cargado_en, '%y%m%d%H%M%S') AS lote,
  COALESCE(CASE {VEHICLE_NORM} WHEN 'CAMION' THEN 'CM' WHEN 'VAN' THEN 'VAN' WHEN 'MOTO' THEN 'MOTO' END,
           {VEHICLE_NORM}) || ' ' || right(m.modelo, 3) AS banda
FROM latest l LEFT JOIN m ON l.sector = m.sector"""
