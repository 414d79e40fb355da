"""Roster and operations-report jobs over the shift table and the fleet sources.

The rosters come from the own-fleet documents, the third-party feed and the
lists of people and vehicles in the registry. The operations report reads the
closed billing periods and settles only the shifts that are still live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..functions import text
from ..plans import fleet as FL
from ..plans import rosters as R
from ..plans.shifts import latest_shift_versions
from ..session import shared_path
from . import closing
from .settlement import AS_OF
from .sqlparts import HELPERS, LATEST_SHIFTS_CTE, VEHICLE_NORM, strip

def _ops(spark, tables_dir):
    return latest_shift_versions(T.read_table(spark, tables_dir, T.SHIFTS))


def _feed(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.VEHICLE_FEED)


def _docs(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.FLEET_DOCS)


def _registry(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.REGISTRY)


def vehicle_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider type per plate: special vehicles keep their provider, then the
    own fleet (API documents), third-party feed plates and third-party motorcycles."""
    registry = _registry(spark, tables_dir)
    return R.vehicle_roster(registry.filter("fuente = 'especial'"), _docs(spark, tables_dir).select(F.col("code").alias("placa")),
                            FL.feed_plates(_feed(spark, tables_dir)), registry.filter("fuente = 'moto'"))


def vehicle_classes(spark: SparkSession, tables_dir: str, unsynced_class: int = FL.UNSPECIFIED_CLASS) -> DataFrame:
    """Own vehicles classed from their latest API document, plus feed plates not
    owned; the feed sync leaves third-party vehicles unclassified."""
    own = FL.latest_documents(_docs(spark, tables_dir)).select(F.col("code").alias("placa"),
                                                               FL.vehicle_class().alias("id_tipologia"))
    third = FL.feed_plates(_feed(spark, tables_dir)).select("placa", F.lit(unsynced_class).alias("id_tipologia"))
    return R.vehicle_classes(own, third, R.class_names(spark))


def driver_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per driver id: own staff, drivers of third-party vehicles, of the
    transport system and of motorcycles."""
    feed = FL.vehicle_people(_feed(spark, tables_dir)).filter((F.col("estado_persona") == R.ENABLED) & F.col("placa").isNotNull())
    return R.driver_roster(third_party=feed, **R.registered_drivers(_registry(spark, tables_dir)))


def hourly_charge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_charge_report(_ops(spark, tables_dir), T.read_table(spark, tables_dir, T.DIMENSIONS),
                                  T.read_table(spark, tables_dir, T.HOURLY_RATES), driver_roster(spark, tables_dir))


def all_operations(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, table_path: str | None = None) -> DataFrame:
    """The operations report over the closed billing periods and the live shifts.

    Periods that have ended are first added to the history at ``table_path``,
    by default a new one in the shared checkpoint folder; only live shifts are
    settled again. Names come from the dimensions and the staff list."""
    table_path = table_path or shared_path(spark, "closed-periods")
    shifts, cards = T.read_table(spark, tables_dir, T.SHIFTS), T.rate_cards(spark, tables_dir)
    closing.close_periods(spark, shifts, cards, table_path, as_of)
    names = T.read_table(spark, tables_dir, T.DIMENSIONS)
    staff = _registry(spark, tables_dir).filter("fuente = 'empleado'").select(
        text.strip_ws("identificacion").alias("identificacion"), R.staff_name().alias("nombre"))
    return R.all_operations(
        closing.operations(spark, shifts, cards, table_path, as_of), driver_roster(spark, tables_dir), cards[T.MONTHLY_RATES],
        helpers=staff, services=names.filter("lista = 'servicio'"), billing_drivers=names.filter("lista = 'driver'"),
        depots=names.filter("lista = 'base'").withColumnRenamed("nombre", "bases"))


# ----------------------------------------------------------------------------- reference SQL

_USABLE_FEED = (f"{strip('placa')} <> '' AND lower({strip('placa')}) <> 'nan' AND "
                f"(nombre_conductor IS NULL OR upper({strip('nombre_conductor')}) <> 'PRUEBA')")

VEHICLE_ROSTER_SQL = f"""WITH todos AS (
  SELECT upper({strip('placa')}) AS placa, tipo_proveedor, 1 AS prioridad FROM registry WHERE fuente = 'especial'
  UNION ALL SELECT upper({strip('code')}), 'PYP', 2 FROM fleet_docs
  UNION ALL SELECT upper({strip('placa')}), 'TCR', 3 FROM vehicle_feed WHERE {_USABLE_FEED}
  UNION ALL SELECT upper({strip('placa')}), 'TCR', 4 FROM registry WHERE fuente = 'moto')
SELECT placa, tipo_proveedor FROM (
  SELECT *, row_number() OVER (PARTITION BY placa ORDER BY prioridad, tipo_proveedor NULLS LAST) AS rn FROM todos WHERE placa <> '')
WHERE rn = 1"""


def _case(expr: str, mapping: dict, default) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"COALESCE(CASE {expr} {arms} END, {default})"


_TRAILERS = {f"{b.lower()}|{ln.lower()}": FL.HEAVY_TRAILER_CLASS for b, ln in FL.HEAVY_TRAILERS}
_TRAILERS.update({f"{b.lower()}|{ln.lower()}": FL.REGULAR_TRAILER_CLASS for b, ln in FL.REGULAR_TRAILERS})
_KIND = f"upper({strip('typeName')})"
_BRAND_LINE = f"concat_ws('|', lower({strip('brandName')}), lower({strip('lineName')}))"
_CLASS = (f"CASE WHEN {_KIND} = 'PATINETA' THEN {_case(_BRAND_LINE, _TRAILERS, 13)} "
          f"ELSE {_case(_KIND, FL.VEHICLE_CLASS_BY_TYPE, 13)} END")
_NAMES = ", ".join(f"({k}, '{v}')" for k, v in sorted(R.CLASS_NAMES.items()))

VEHICLE_CLASSES_SQL = f"""WITH d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY code
    ORDER BY consultado_en DESC, pagina DESC, createdAt DESC NULLS LAST, typeName DESC NULLS LAST,
             brandName DESC NULLS LAST, lineName DESC NULLS LAST, year DESC NULLS LAST, vin DESC NULLS LAST,
             mainFuelType DESC NULLS LAST, purchaseDate DESC NULLS LAST) AS rn FROM fleet_docs) WHERE rn = 1),
own AS (SELECT upper({strip('code')}) AS placa, {_CLASS} AS id FROM d),
third AS (SELECT DISTINCT upper({strip('placa')}) AS placa, 13 AS id FROM vehicle_feed WHERE {_USABLE_FEED}),
names(id, nombre) AS (VALUES {_NAMES})
SELECT o.placa, n.nombre, 'Propio' AS tipo_vinculacion FROM own o LEFT JOIN names n ON o.id = n.id
UNION ALL
SELECT t.placa, n.nombre, 'Tercero' FROM third t LEFT JOIN names n ON t.id = n.id
WHERE t.placa NOT IN (SELECT placa FROM own)"""

_ROSTER_CTE = f"""
f AS (SELECT *, {strip('cc_conductor')} AS cc, lower({strip('cc_conductor')}) AS cc_l, lower({strip('nombre_conductor')}) AS nombre_l
      FROM vehicle_feed WHERE nombre_conductor IS NULL OR upper({strip('nombre_conductor')}) <> 'PRUEBA'),
fuentes AS (
  SELECT {strip('identificacion')} AS identificacion, 1 AS prioridad, 'Directo' AS tipo_conductor,
    concat_ws(' ', primer_nombre, segundo_nombre, primer_apellido, segundo_apellido) AS nombre
  FROM registry WHERE fuente = 'empleado' AND estado = 'Activo' AND cargo IN (15, 16, 17, 21, 24, 39, 51) AND sede IS NOT NULL
  UNION ALL
  SELECT cc, 2, 'Tercero Vehículo', MAX({strip('nombre_conductor')}) FROM f
  WHERE cc_l NOT IN ('', 'nan', 'none', 'null') AND nombre_l NOT IN ('', 'nan', 'none', 'null') GROUP BY cc
  HAVING bool_or(lower({strip('estado_vehiculo')}) = 'habilitado')
     AND bool_or(lower({strip('placa')}) NOT IN ('', 'nan', 'none', 'null'))
  UNION ALL
  SELECT {strip('identificacion')}, 3, 'Tercero TMS', nombre FROM registry WHERE fuente = 'tms' AND estado = 'Activo'
  UNION ALL
  SELECT {strip('identificacion')}, 4, 'Tercero Moto', nombre FROM registry
  WHERE fuente = 'moto' AND rol = 'Conductor' AND estado = 'Habilitado'),
roster AS (SELECT identificacion, nombre, tipo_conductor FROM (
  SELECT *, row_number() OVER (PARTITION BY identificacion ORDER BY prioridad, nombre DESC NULLS LAST) AS rn
  FROM fuentes WHERE identificacion <> '') WHERE rn = 1)"""

DRIVER_ROSTER_SQL = f"""WITH {_ROSTER_CTE}
SELECT identificacion, nombre, tipo_conductor FROM roster"""

_HOURS_1 = ("CAST(ROUND(CAST(CAST(CAST(trunc((hora_final - hora_inicio) / 60) AS INTEGER) AS DECIMAL(18,0)) / 60"
            " AS DECIMAL(24,12)) - horas_no_operativas, 1) AS DECIMAL(12,1))")

HOURLY_CHARGE_REPORT_SQL = f"""WITH {LATEST_SHIFTS_CTE}, {_ROSTER_CTE},
d AS (SELECT *, row_number() OVER (PARTITION BY lista, CASE lista WHEN 'base' THEN base_id WHEN 'servicio' THEN servicio_id
        ELSE driver_id END ORDER BY dimension_id) AS rn FROM dimensions),
rates AS (SELECT DISTINCT base, tonelaje, auxiliar, valor FROM hourly_rates WHERE valor > 0),
x AS (SELECT l.*, s.nombre AS servicio_excel, b.nombre AS estacion_excel, b.ciudad AS ciudad_base,
        CAST({HELPERS} AS INTEGER) AS aux_, {_HOURS_1} AS horas_
      FROM latest l JOIN d s ON s.rn = 1 AND s.lista = 'servicio' AND s.servicio_id = l.servicio
        JOIN d v ON v.rn = 1 AND v.lista = 'driver' AND v.driver_id = l.driver
        JOIN d b ON b.rn = 1 AND b.lista = 'base' AND b.base_id = l.estacion
      WHERE hora_final IS NOT NULL AND proveedor = 'PYP' AND km_final <> 0
        AND (contains(lower(v.nombre), 'hora') OR lower(v.nombre) = 'pxh')
        AND {strip('cc_conductor')} IN (SELECT identificacion FROM roster))
SELECT operacion_id, fecha, servicio_excel, estacion_excel, placa, cc_conductor, aux_ AS numero_auxiliares,
  CAST(horas_ AS DECIMAL(10,1)) AS horas_totales, rates.valor AS tarifa_por_hora,
  CAST(ROUND(horas_ * rates.valor, 2) AS DECIMAL(18,2)) AS total_cobro
FROM x LEFT JOIN rates ON x.ciudad_base = rates.base AND x.tonelaje = rates.tonelaje AND x.aux_ = rates.auxiliar"""
