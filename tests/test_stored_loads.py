"""Loads that publish several tables: their counts, audit rows and reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadledger import tables as T
from roadledger.jobs import billing, shifts
from roadledger.operators import audit
from roadledger.sources.tableset import TableSet

from .conftest import data_root, rows_of_spark


def table(spark, name):
    return T.read_table(spark, os.path.join(data_root(), "sf0.001"), name)


def test_shift_load_skips_stored_work_orders(spark, tmp_path):
    feed, path = table(spark, T.SHIFTS), str(tmp_path / "shifts")
    counts = shifts.load_shifts(spark, feed, path)
    assert counts["turnos"] == feed.select("operacion_id").distinct().count() and counts["ordenes"] > 0
    assert shifts.load_shifts(spark, feed, path) == {"turnos": 0, "ordenes": 0}
    one = feed.where("ordenes_trabajo LIKE '%/%'").limit(1).withColumns({
        "cargado_en": F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"),
        "ordenes_trabajo": F.concat(F.lpad(F.lit(""), 40, "/"), F.lit("late")).substr(32, 20)})
    assert shifts.load_shifts(spark, one, path)["turnos"] == 1
    orders = TableSet(spark, path).read(shifts.WORK_ORDERS, shifts.WORK_ORDER_SCHEMA)
    assert orders.groupBy("operacion_id", "posicion").count().where("count > 1").isEmpty()


def test_retention_moves_each_row_once(spark, tmp_path):
    log, path = table(spark, T.SHIFTS).select("operacion_id", F.col("cargado_en").alias("hora")), str(tmp_path / "log")
    load = TableSet(spark, path).begin()
    load.add(audit.LOG, log)
    load.publish()
    moved = [audit.apply_retention(spark, path, log.schema, "hora", as_of) for as_of in ("2024-07-01", "2024-07-01", "2024-09-01")]
    tables = TableSet(spark, path)
    kept, archived = tables.read(audit.LOG, log.schema), tables.read(audit.ARCHIVE, "operacion_id long, hora date")
    assert moved[0] > 0 == moved[1] and archived.count() == sum(moved)
    assert rows_of_spark(kept.select("operacion_id").union(archived.select("operacion_id"))) == rows_of_spark(log.select("operacion_id"))
    assert kept.where("hora < '2024-08-02'").isEmpty()


def test_special_services_log_rows_without_an_amount(spark, tmp_path):
    sheet = spark.createDataFrame([(1, "R1", "2.5"), (2, "R2", " "), (3, None, "7"), (4, "nan", ""), (5, "R5", None), (6, "R6", "x")],
                                  "id long, remesa string, amount_text string")
    path = str(tmp_path / "services")
    rows = billing.load_special_services(spark, sheet, "id", path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "R1", 2, "ok"), (2, "R2", None, "error"), (5, "R5", None, "error"), (6, "R6", None, "ok")]
    errors = TableSet(spark, path).read(billing.ERRORS, "operacion string, datos_fallidos string").orderBy("datos_fallidos").collect()
    assert [tuple(r) for r in errors] == [("special_service_charges", "2|R2"), ("special_service_charges", "5|R5")]


def test_preinvoice_header_tells_where_values_vary(spark):
    from roadledger.plans.billing import preinvoice_batch

    rows = [("same", 0, "R1", "A", "B", None), ("same", 1, "R2", "A", "B", None), ("two", 0, "R1", "A", "B", "C"), ("two", 1, "R2", "A", "D", "C"),
            ("gap", 0, "R1", "A", "B", "C"), ("gap", 1, "R2", None, "B", "C")]
    sheet = spark.createDataFrame([(*r, "10") for r in rows], "batch string, row_idx int, remesa string, origen string, destino string, "
                                                              "agencia string, amount_text string")
    assert {(r.batch, r.varia) for r in preinvoice_batch(sheet).collect()} == {("same", False), ("two", True), ("gap", True)}
