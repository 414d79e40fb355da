"""Storage jobs: versioned shift table, report export and the rate-card catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..functions import dates
from ..plans.shifts import latest_shift_versions
from ..session import shared_path
from ..sources import catalog, store
from .sqlparts import LATEST_SHIFTS_CTE


def publish_shift_table(spark: SparkSession, tables_dir: str, table_path: str) -> int:
    """Write the current shift state as a new version partitioned by billing period start."""
    ops = latest_shift_versions(T.read_table(spark, tables_dir, T.SHIFTS))
    return store.write_version(ops.withColumn("period_start", dates.period_start("fecha")), table_path,
                               ("period_start",))


def versioned_table_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the shift table as a new version and read the latest version back."""
    table_path = shared_path(spark, "shift-table")
    publish_shift_table(spark, tables_dir, table_path)
    return store.read_version(spark, table_path).select("operacion_id", "fecha", "total_cobro")


def export_report(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """Export the shift rows as CSV and read the files back with the source schema."""
    rows = T.read_table(spark, tables_dir, T.SHIFTS).select("operacion_id", "fecha", "nombre_ruta", "total_cobro")
    path = shared_path(spark, f"export-{fmt}")
    store.export_report(rows, path, fmt)
    return store.read_report(spark, path, rows.schema, fmt)


def rate_card_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and per-piece cards as one tagged list; columns of one kind are NULL on the other."""
    hourly = T.read_table(spark, tables_dir, T.HOURLY_RATES).withColumn("fuente", F.lit("PXH"))
    piece = T.read_table(spark, tables_dir, T.PIECE_RATES).withColumn("fuente", F.lit("PXQ"))
    cols = ["fuente", "tarifa_id", "base", "vigencia", "tipo", "estructura", "modelo", "tonelaje", "auxiliar", "valor",
            "poblacion", "entrega", "recoleccion"]
    return hourly.unionByName(piece, allowMissingColumns=True).select(*cols)


def register_sql_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the input tables, the current shift table and the rosters as
    views and the text functions as SQL functions, then answer a SQL query
    that uses both: each shift's route name folded to plain letters, with
    its driver's roster name."""
    from . import rosters

    views = T.read_tables(spark, tables_dir, (T.SHIFTS, T.MANIFESTS, T.VEHICLE_FEED, T.FLEET_DOCS) + T.RATE_CARDS)
    views["operaciones_actuales"] = latest_shift_versions(views[T.SHIFTS])
    views["consolidado_vehiculos"] = rosters.vehicle_roster(spark, tables_dir)
    views["consolidado_conductores"] = rosters.driver_roster(spark, tables_dir)
    catalog.register_views(views)
    catalog.register_functions(spark)
    return spark.sql("""
        SELECT o.operacion_id, replace_enye(remove_accents(o.nombre_ruta)) AS ruta_plana, c.nombre AS conductor
        FROM operaciones_actuales o LEFT JOIN consolidado_conductores c ON o.cc_conductor = c.identificacion""")


VERSIONED_TABLE_SQL = f"WITH {LATEST_SHIFTS_CTE} SELECT operacion_id, fecha, total_cobro FROM latest"

EXPORT_REPORT_SQL = "SELECT operacion_id, fecha, nombre_ruta, total_cobro FROM shifts"

RATE_CARD_UNION_SQL = """SELECT 'PXH' AS fuente, tarifa_id, base, vigencia, tipo, estructura, modelo, tonelaje,
  auxiliar, valor, CAST(NULL AS INTEGER) AS poblacion, CAST(NULL AS DECIMAL(12,2)) AS entrega,
  CAST(NULL AS DECIMAL(12,2)) AS recoleccion FROM hourly_rates
UNION ALL
SELECT 'PXQ', tarifa_id, base, vigencia, tipo, estructura, modelo, NULL, NULL, NULL, poblacion, entrega, recoleccion
FROM piece_rates"""


def _sql_surface_sql() -> str:
    from .rosters import _ROSTER_CTE
    return f"""WITH {LATEST_SHIFTS_CTE}, {_ROSTER_CTE}
SELECT l.operacion_id, translate(translate(l.nombre_ruta, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU'), 'ñÑ', 'nN') AS ruta_plana,
  r.nombre AS conductor
FROM latest l LEFT JOIN roster r ON l.cc_conductor = r.identificacion"""


SQL_SURFACE_SQL = _sql_surface_sql()
