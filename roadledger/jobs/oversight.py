"""Jobs that check shifts against each other and the fleet, and the fleet and money dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..operators import quality
from ..plans import oversight as O
from ..plans.shifts import latest_shift_versions
from ..session import shared_path
from .fleet import COLLAPSE_FEED_SQL, VEHICLE_PEOPLE_SQL
from .manifests import freight_invoicing
from .settlement import AS_OF, settle_shifts
from .sqlparts import LATEST_SHIFTS_CTE, PERIOD_START, strip


def _latest(spark, tables_dir) -> DataFrame:
    return latest_shift_versions(T.read_table(spark, tables_dir, T.SHIFTS))


def _docs(spark, tables_dir) -> DataFrame:
    return T.read_table(spark, tables_dir, T.FLEET_DOCS)


def _feed(spark, tables_dir) -> DataFrame:
    return T.read_table(spark, tables_dir, T.VEHICLE_FEED)


def shift_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts that share a vehicle or a person at the same time."""
    return O.shift_conflicts(_latest(spark, tables_dir))


def validate_dispatch(spark: SparkSession, tables_dir: str, error_log: str | None = None) -> DataFrame:
    """Every shift checked against sectors, fleets and drivers.

    Rejected shifts are appended to ``error_log``, by default a new one in the
    shared checkpoint folder."""
    verdicts = O.validate_dispatch(_latest(spark, tables_dir), T.read_table(spark, tables_dir, T.PAY_METHODS),
                                   _docs(spark, tables_dir), _feed(spark, tables_dir)).checkpoint()
    quality.append_errors(quality.error_records(verdicts.filter(~F.col("valid")), "validate_dispatch",
                                                F.array_join("reasons", ", "), ["operacion_id"]),
                          error_log or shared_path(spark, "dispatch-errors"))
    return verdicts


def fleet_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days worked and free per vehicle and billing period."""
    return O.fleet_availability(_latest(spark, tables_dir), _docs(spark, tables_dir), _feed(spark, tables_dir))


def rest_and_overnight_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rest breaks and overnight stops, read from the shifts' idle hours and next-day closes."""
    return O.rest_and_overnight_stops(_latest(spark, tables_dir), _feed(spark, tables_dir))


def disable_vehicle_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers disabled because one of their vehicles was."""
    return O.disable_vehicle_people(_feed(spark, tables_dir))


def cost_revenue_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Costs against revenue of settled shifts and long-haul consignments per billing period."""
    return O.cost_revenue(settle_shifts(spark, tables_dir, as_of), freight_invoicing(spark, tables_dir))


# ----------------------------------------------------------------------------- reference SQL

def _key(c: str) -> str:
    return f"NULLIF(upper({strip(c)}), '')"


SHIFT_CONFLICTS_SQL = f"""WITH {LATEST_SHIFTS_CTE},
t AS (SELECT *, epoch(fecha) + hora_inicio AS a,
        epoch(fecha) + hora_final + CASE WHEN cierre_dia_siguiente THEN 86400 ELSE 0 END AS b FROM latest),
u AS (SELECT 'placa' AS tipo, {_key('placa')} AS recurso, operacion_id, a, b FROM t WHERE a < b
      UNION SELECT 'persona', {_key('cc_conductor')}, operacion_id, a, b FROM t WHERE a < b
      UNION SELECT 'persona', {_key('cc_aux_1')}, operacion_id, a, b FROM t WHERE a < b
      UNION SELECT 'persona', {_key('cc_aux_2')}, operacion_id, a, b FROM t WHERE a < b)
SELECT x.tipo, x.recurso, x.operacion_id AS operacion_a, y.operacion_id AS operacion_b,
  CAST(floor((least(x.b, y.b) - greatest(x.a, y.a)) / 60) AS BIGINT) AS minutos
FROM u x JOIN u y ON x.tipo = y.tipo AND x.recurso = y.recurso AND x.operacion_id < y.operacion_id
  AND x.a < y.b AND y.a < x.b"""

DISPATCH_SQL = f"""WITH {LATEST_SHIFTS_CTE}, feed AS ({COLLAPSE_FEED_SQL}),
own AS (SELECT DISTINCT {_key('code')} AS p FROM fleet_docs WHERE {_key('code')} IS NOT NULL),
d AS (SELECT {_key('cc_conductor')} AS cc, bool_or(COALESCE(lower({strip('estado_vehiculo')}) = 'habilitado', FALSE)) AS ok
      FROM vehicle_feed GROUP BY 1),
x AS (SELECT l.operacion_id, list_filter([
    CASE WHEN {strip('l.sector')} <> '' AND NOT EXISTS (SELECT 1 FROM pay_methods m WHERE m.sector = l.sector)
         THEN 'sector' END,
    CASE WHEN {_key('l.placa')} IS NOT NULL AND own.p IS NULL AND feed.placa IS NULL THEN 'placa' END,
    CASE WHEN l.proveedor IN ('TCR', 'FDZ1', 'FDZ2') AND own.p IS NOT NULL THEN 'flota' END,
    CASE WHEN feed.placa IS NOT NULL AND own.p IS NULL AND lower(feed.estado_vehiculo) <> 'habilitado' THEN 'vehiculo' END,
    CASE WHEN NOT d.ok THEN 'conductor' END], lambda r: r IS NOT NULL) AS reasons
  FROM latest l LEFT JOIN own ON own.p = {_key('l.placa')} LEFT JOIN feed ON feed.placa = {_key('l.placa')}
    LEFT JOIN d ON d.cc = {_key('l.cc_conductor')})
SELECT operacion_id, len(reasons) = 0 AS valid, reasons FROM x"""

AVAILABILITY_SQL = f"""WITH {LATEST_SHIFTS_CTE}, feed AS ({COLLAPSE_FEED_SQL}),
own AS (SELECT DISTINCT {_key('code')} AS placa FROM fleet_docs WHERE {_key('code')} IS NOT NULL),
v AS (SELECT placa, 'Propio' AS flota FROM own
      UNION ALL SELECT placa, 'Tercero' FROM feed WHERE placa NOT IN (SELECT placa FROM own)),
s AS (SELECT {_key('placa')} AS placa, {PERIOD_START} AS period_start, fecha, hora_inicio, operacion_id, ciudad_poblacion
      FROM latest WHERE fecha IS NOT NULL),
g AS (SELECT * FROM v, (SELECT DISTINCT period_start FROM s)),
n AS (SELECT placa, period_start, COUNT(*) AS turnos, COUNT(DISTINCT fecha) AS dias FROM s GROUP BY ALL),
c AS (SELECT g.placa, g.period_start, s.ciudad_poblacion, row_number() OVER (PARTITION BY g.placa, g.period_start
        ORDER BY s.fecha DESC, s.hora_inicio DESC NULLS LAST, s.operacion_id DESC) AS r
      FROM g JOIN s ON s.placa = g.placa AND s.period_start <= g.period_start)
SELECT g.placa, g.period_start, flota, COALESCE(turnos, 0) AS turnos, COALESCE(dias, 0) AS dias_trabajados,
  date_diff('day', g.period_start, CAST(g.period_start + INTERVAL 1 MONTH AS DATE)) - COALESCE(dias, 0) AS dias_libres,
  c.ciudad_poblacion AS ultima_ciudad
FROM g LEFT JOIN n ON n.placa = g.placa AND n.period_start = g.period_start
  LEFT JOIN c ON c.placa = g.placa AND c.period_start = g.period_start AND c.r = 1"""

STOPS_SQL = f"""WITH {LATEST_SHIFTS_CTE}, people AS ({VEHICLE_PEOPLE_SQL}),
staff AS (SELECT identificacion, MAX(nombre) AS nombre FROM people GROUP BY 1),
log AS (SELECT 'PAUSA' AS tipo, horas_no_operativas AS horas, CAST(NULL AS INTEGER) AS lugar, * FROM latest
        WHERE horas_no_operativas > 0
        UNION ALL SELECT 'PERNOCTE', NULL, ciudad_poblacion, * FROM latest
        WHERE proveedor = 'PYP' AND cierre_dia_siguiente)
SELECT tipo, operacion_id AS registro_id, fecha, placa, horas, lugar, COALESCE(nombre, '') AS controlador
FROM log LEFT JOIN staff ON identificacion = {strip('cc_conductor')}"""

DISABLED_PEOPLE_SQL = f"""WITH f AS (SELECT upper({strip('placa')}) AS placa, archivo, fila, {strip('cc_conductor')} AS cc,
    CASE WHEN lower({strip('estado_vehiculo')}) = 'habilitado' THEN 'Habilitado'
         WHEN {strip('estado_vehiculo')} <> '' THEN 'No Habilitado' END AS estado
  FROM vehicle_feed WHERE {strip('placa')} <> '' AND lower({strip('placa')}) <> 'nan'
    AND (nombre_conductor IS NULL OR upper({strip('nombre_conductor')}) <> 'PRUEBA')),
e AS (SELECT placa, estado = 'No Habilitado' AND lag(estado) OVER (
        PARTITION BY placa ORDER BY archivo, fila, estado NULLS FIRST) = 'Habilitado' AS baja FROM f),
n AS (SELECT placa, COUNT(*) FILTER (WHERE baja) AS bajas FROM e GROUP BY placa)
SELECT cc AS cc_conductor, CASE WHEN SUM(bajas) > 0 THEN 'Deshabilitado' ELSE 'Habilitado' END AS estado,
  CAST(SUM(bajas) AS BIGINT) AS bajas
FROM (SELECT DISTINCT cc, placa FROM f WHERE cc <> '') JOIN n USING (placa) GROUP BY cc"""
