"""Jobs over the fleet sources: API documents, the third-party feed and shift plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..operators import quality
from ..plans import fleet as FL
from ..plans import running_costs as RC
from ..plans.shifts import latest_shift_versions
from ..session import shared_path
from ..sources.tableset import TableSet
from .sqlparts import LATEST_SHIFTS_CTE, WS_CLASS, strip

SYNC_DATE = "2025-01-01"
PREVIOUS_SYNC_DATE = "2024-12-25"


def _feed(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.VEHICLE_FEED)


def _docs(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.FLEET_DOCS)


def ingest_fleet_docs(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store one typed row per plate as the fleet table at ``table_path``, by
    default in a new folder, and return it from there."""
    vehicles = FL.ingest_fleet_docs(_docs(spark, tables_dir))
    load = TableSet(spark, table_path or shared_path(spark, "fleet")).begin()
    load.replace_all("vehiculos", vehicles)
    load.publish()
    return load.read("vehiculos", vehicles.schema)


def classify_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class id of every own-fleet vehicle (latest document per plate)."""
    docs = FL.latest_documents(_docs(spark, tables_dir))
    return docs.select("code", F.col("typeName").alias("type_name"), F.col("brandName").alias("brand"),
                       F.col("lineName").alias("line"), FL.vehicle_class().alias("id_tipologia"))


def clean_feed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = FL.clean_cells(_feed(spark, tables_dir), FL.FEED_TEXT_COLUMNS)
    return cleaned.select("archivo", "fila", "placa", "marca", "modelo", "ciudad_conductor_txt", "capacidad",
                          "estado_vehiculo", "nombre_conductor", "cc_conductor")


FEED, LOADS = "terceros", "cargas"


def drop_test_records(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the feed rows that are no test records, together with the number of
    removed ones (table ``cargas``), at ``table_path``, by default in a new
    folder, and return the rows from there. One pass stores and counts."""
    removed = Observation()
    kept = FL.drop_test_records(_feed(spark, tables_dir), "nombre_conductor", FL.TEST_MARKER, removed).select(
        "archivo", "fila", "placa", "nombre_conductor")
    load = TableSet(spark, table_path or shared_path(spark, "vehicle-feed")).begin()
    load.replace_all(FEED, kept)
    load.add(LOADS, spark.createDataFrame([("drop_test_records", removed.get["removed"])], "operacion string, eliminadas long"))
    load.publish()
    return load.read(FEED, kept.schema)


def collapse_vehicle_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.collapse_feed(_feed(spark, tables_dir))


def unlisted_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ops = latest_shift_versions(T.read_table(spark, tables_dir, T.SHIFTS))
    return FL.unlisted_plates(ops, _feed(spark, tables_dir), _docs(spark, tables_dir))


def load_api_pages(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the landed API pages into typed records and return them.

    Malformed pages and items that are no records go to the error table; records and
    errors are published together at ``table_path``, by default in a new folder."""
    parsed = RC.parsed_pages(T.read_table(spark, tables_dir, T.API_PAGES))
    items = RC.page_items(parsed)
    records = RC.latest_records(items)
    load = TableSet(spark, table_path or shared_path(spark, "api-records")).begin()
    bad_pages = quality.error_records(parsed.where("items IS NULL"), "load_api_pages", F.lit("página ilegible"), ["endpoint", "pagina_id"])
    bad_items = quality.error_records(items.where("number IS NULL"), "load_api_pages", F.lit("registro sin número"),
                                      ["endpoint", "pagina_id", "posicion"])
    load.replace_all("registros", records)
    load.replace_all("errores", bad_pages.unionByName(bad_items))
    load.publish()
    return load.read("registros", records.schema)


def fleet_running_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = T.read_table(spark, tables_dir, T.API_PAGES)
    return RC.fleet_running_costs(RC.latest_records(RC.page_items(RC.parsed_pages(pages))))


def vehicle_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.vehicle_people(_feed(spark, tables_dir))


def sync_vehicle_feed(spark: SparkSession, tables_dir: str, as_of: str = SYNC_DATE,
                      previous: str = PREVIOUS_SYNC_DATE) -> DataFrame:
    """Vehicles after syncing the newest feed file over the state built from all
    earlier files. Rows that the newest file changes carry ``as_of``, others ``previous``."""
    feed = _feed(spark, tables_dir)
    newest = feed.agg(F.max("archivo")).scalar()
    empty = FL.empty_fleet_tables(spark)
    first = FL.sync_vehicle_feed(feed.filter(F.col("archivo") < newest), empty["vehicles"], empty["people"],
                                 empty["links"], previous)
    stored = {k: v.drop("action") if "action" in v.columns else v for k, v in first.items()}
    second = FL.sync_vehicle_feed(feed.filter(F.col("archivo") == newest), stored["vehicles"], stored["people"],
                                  stored["links"], as_of)
    return second["vehicles"]


# ----------------------------------------------------------------------------- reference SQL

def _clean(c: str) -> str:
    return (f"CASE WHEN {strip(c)} = '' OR lower({strip(c)}) IN ('nan', 'none', 'null') THEN NULL "
            f"ELSE {strip(c)} END")


CLEAN_FEED_SQL = f"""SELECT archivo, fila, {", ".join(f"{_clean(c)} AS {c}" for c in (
    "placa", "marca", "modelo", "ciudad_conductor_txt", "capacidad", "estado_vehiculo", "nombre_conductor",
    "cc_conductor"))} FROM vehicle_feed"""

DROP_TEST_SQL = f"""SELECT archivo, fila, placa, nombre_conductor FROM vehicle_feed
WHERE nombre_conductor IS NULL OR upper({strip('nombre_conductor')}) <> 'PRUEBA'"""

_NONEMPTY_MAX = "MAX(CASE WHEN {s} <> '' THEN {s} END) AS {c}"
COLLAPSE_FEED_SQL = f"""SELECT upper({strip('placa')}) AS placa,
  {", ".join(_NONEMPTY_MAX.format(s=strip(c), c=c) for c in (
      "marca", "linea", "modelo", "ciudad_conductor_txt", "estado_vehiculo", "cc_conductor"))}
FROM vehicle_feed
WHERE {strip('placa')} <> '' AND lower({strip('placa')}) <> 'nan'
  AND (nombre_conductor IS NULL OR upper({strip('nombre_conductor')}) <> 'PRUEBA')
GROUP BY upper({strip('placa')})"""

UNLISTED_PLATES_SQL = f"""WITH {LATEST_SHIFTS_CTE},
known AS (SELECT upper({strip('placa')}) AS p FROM vehicle_feed UNION SELECT upper({strip('code')}) FROM fleet_docs)
SELECT upper({strip('placa')}) AS placa, COUNT(*) AS turnos, MIN(fecha) AS primera, MAX(fecha) AS ultima
FROM latest WHERE placa IS NOT NULL AND {strip('placa')} <> ''
  AND upper({strip('placa')}) NOT IN (SELECT p FROM known WHERE p IS NOT NULL)
GROUP BY upper({strip('placa')})"""

_TS = strip("createdAt")
_TWELVE = f"regexp_replace(regexp_replace({_TS}, ' a\\. m\\.$', ' AM'), ' p\\. m\\.$', ' PM')"
FLEET_DOCS_SQL = f"""WITH d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY code
    ORDER BY consultado_en DESC, pagina DESC, createdAt DESC NULLS LAST, typeName DESC NULLS LAST,
             brandName DESC NULLS LAST, lineName DESC NULLS LAST, year DESC NULLS LAST, vin DESC NULLS LAST,
             mainFuelType DESC NULLS LAST, purchaseDate DESC NULLS LAST) AS rn FROM fleet_docs) WHERE rn = 1)
SELECT code, upper({strip('typeName')}) AS type_name, brandName AS brand, lineName AS line, year, vin,
  mainFuelType AS fuel, odometer.lastMeter AS last_meter, city.code AS city_code, costCenter.name AS cost_center,
  weightCapacity.value AS capacity, owner.name AS owner, createdBy.name AS created_by,
  COALESCE(TRY_STRPTIME(split_part({_TS}, '.', 1), '%Y-%m-%dT%H:%M:%S'),
           TRY_STRPTIME({_TS}, '%d/%m/%Y %H:%M:%S'),
           CASE WHEN regexp_matches({_TS}, ' [ap]\\. m\\.$') THEN TRY_STRPTIME({_TWELVE}, '%d/%m/%Y %I:%M:%S %p') END)
    AS created_at,
  CAST(TRY_STRPTIME(split_part({strip('purchaseDate')}, 'T', 1), '%Y-%m-%d') AS DATE) AS purchase_date
FROM d"""


_CELLS = ", ".join(f"{_clean(c)} AS {c}" for c in FL.FEED_TEXT_COLUMNS)
VEHICLE_PEOPLE_SQL = f"""WITH f AS (SELECT * REPLACE (upper(placa) AS placa) FROM (SELECT {_CELLS} FROM vehicle_feed)
      WHERE nombre_conductor IS NULL OR upper(nombre_conductor) <> 'PRUEBA'),
n AS (SELECT * FROM f WHERE cc_conductor IS NOT NULL AND nombre_conductor IS NOT NULL),
p AS (SELECT cc_conductor AS id, MAX(nombre_conductor) AS nombre, MAX(celular_conductor) AS telefono,
        MAX(direccion_conductor) AS direccion,
        CASE WHEN bool_or(lower(estado_vehiculo) = 'habilitado') THEN 'Habilitado' ELSE 'Deshabilitado' END AS estado
      FROM n GROUP BY 1),
l AS (SELECT DISTINCT cc_conductor AS id, placa FROM n WHERE placa IS NOT NULL),
v AS (SELECT placa, MAX(estado_vehiculo) AS estado_vehiculo FROM f WHERE placa IS NOT NULL GROUP BY 1)
SELECT p.id AS identificacion, l.placa, nombre, telefono, direccion, p.estado AS estado_persona, v.estado_vehiculo,
  CASE WHEN l.placa IS NOT NULL THEN 'Conductor' END AS rol
FROM p LEFT JOIN l ON p.id = l.id LEFT JOIN v ON l.placa = v.placa"""
