"""Fuel entries and work orders of the fleet API, and what each vehicle costs to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, text

FUEL, WORK_ORDERS = "fuel-entries/", "work-orders/"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parsed_pages(pages: DataFrame) -> DataFrame:
    """The landed pages with ``items``, their records as variants, or null where
    the body as a whole is not one valid JSON array or object.

    The body is parsed as a field that another one follows, so that anything
    behind the first value makes a page invalid."""
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), F.col("cuerpo"), F.lit(',"end":true}')))
    body = F.when(F.try_variant_get(whole, "$.end", "boolean"), F.try_variant_get(whole, "$.body", "variant"))
    kind = F.schema_of_variant(F.col("__body"))
    items = (F.when(kind.startswith("ARRAY"), F.col("__body").cast("array<variant>"))
             .when(kind.startswith("OBJECT"), F.array("__body")))
    return pages.withColumn("__body", body).withColumn("items", items).drop("__body")


def page_items(parsed: DataFrame) -> DataFrame:
    """One row per item with its position, and ``number`` where it is a record: an object with an integer number."""
    rows = parsed.select("endpoint", "consultado_en", "pagina_id", F.posexplode("items").alias("posicion", "item"))
    number = F.try_variant_get("item", "$.number", "variant")
    return rows.withColumn("number", F.when(F.schema_of_variant(number) == "BIGINT", F.try_variant_get("item", "$.number", "bigint")))


def _amount(path: str, kind: str) -> Column:
    """A number, or a text that holds one."""
    value = F.try_variant_get("item", path, "variant")
    written = F.try_variant_get("item", path, "string")
    is_text = F.schema_of_variant(value) == "STRING"
    numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return (F.when(is_text & written.rlike(_NUMBER), text.try_cast(written, kind))
            .when(numeric, F.try_variant_get("item", path, kind)))


def latest_records(items: DataFrame) -> DataFrame:
    """One typed row per endpoint and record number: the record as it was fetched last."""
    named = lambda path: F.try_variant_get("item", path, "string")
    fields = F.struct(
        named("$.vehicleCode").alias("placa"), text.try_cast(F.substring_index(named("$.date"), "T", 1), "date").alias("fecha"),
        _amount("$.totalCost", "decimal(14,2)").alias("costo"), _amount("$.volume", "decimal(10,2)").alias("volumen"),
        _amount("$.odometer", "bigint").alias("odometro"), named("$.vendor.name").alias("proveedor"))
    order = F.struct("consultado_en", "pagina_id", "posicion")
    return (items.where("number IS NOT NULL").select("endpoint", "number", order.alias("order"), fields.alias("record"))
            .groupBy("endpoint", "number").agg(F.max_by("record", "order").alias("record")).select("endpoint", "number", "record.*"))


def fleet_running_costs(records: DataFrame) -> DataFrame:
    """Fuel and maintenance cost, distance and cost per kilometre of each vehicle and billing period.

    The distance is the greatest odometer reading up to the period's end less
    the greatest one before its start, so the distances of a vehicle add up."""
    rows = records.withColumn("placa", F.upper(text.strip_ws("placa"))).where("fecha IS NOT NULL AND placa <> ''")
    cost = lambda endpoint: F.sum(F.when(F.col("endpoint") == endpoint, F.coalesce("costo", F.lit(0))).otherwise(0)).cast("decimal(24,2)")
    periods = rows.groupBy("placa", dates.period_start("fecha").alias("period_start")).agg(
        cost(FUEL).alias("combustible"), cost(WORK_ORDERS).alias("mantenimiento"),
        F.sum(F.coalesce("volumen", F.lit(0))).cast("decimal(20,2)").alias("galones"), F.max("odometro").alias("reading"))
    by_time = Window.partitionBy("placa").orderBy("period_start")
    km = (F.max("reading").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
          - F.max("reading").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
    per_km = (F.col("combustible") + F.col("mantenimiento")).cast("double") / F.col("km")
    return periods.withColumn("km", km).select("placa", "period_start", "combustible", "mantenimiento", "galones", "km",
                                               F.when(F.col("km") != 0, per_km).alias("costo_por_km"))
