"""Checks and dashboards against their reference SQL, and on hand-built rows with expected values."""

import datetime as dt

import pytest

from roadledger.jobs import oversight as J, settlement
from roadledger.plans import oversight as O


def test_conflicts_cross_midnight_and_ignore_touching_shifts(spark):
    day, hour = dt.date(2024, 3, 1), 3600
    rows = [(1, day, 20 * hour, 3 * hour, True, " abc1", "7", "7", None),
            (2, dt.date(2024, 3, 2), 2 * hour, 5 * hour, False, "ABC1", "8", None, "7"),
            (3, dt.date(2024, 3, 2), 5 * hour, 6 * hour, None, "ABC1", "", " ", None),
            (4, day, 9 * hour, 8 * hour, False, "ABC1", "7", None, None)]
    ops = spark.createDataFrame(rows, "operacion_id long, fecha date, hora_inicio int, hora_final int, "
                                      "cierre_dia_siguiente boolean, placa string, cc_conductor string, "
                                      "cc_aux_1 string, cc_aux_2 string")
    assert {tuple(r) for r in O.shift_conflicts(ops).collect()} == {("placa", "ABC1", 1, 2, 60), ("persona", "7", 1, 2, 60)}


def test_disabling_a_vehicle_disables_all_its_drivers_for_good(spark):
    rows = [("f1", 1, "P1", "Habilitado", "1"), ("f1", 2, "p1 ", "Inhabilitado", "2"), ("f1", 3, "P1", "habilitado", "1"),
            ("f1", 4, "P2", "Habilitado", "3"), ("f1", 5, "P2", None, "3"), ("f1", 6, "P2", "Inhabilitado", "3")]
    feed = spark.createDataFrame([r + ("x",) for r in rows], "archivo string, fila int, placa string, "
                                 "estado_vehiculo string, cc_conductor string, nombre_conductor string")
    assert {tuple(r) for r in O.disable_vehicle_people(feed).collect()} == {
        ("1", "Deshabilitado", 1), ("2", "Deshabilitado", 1), ("3", "Habilitado", 0)}


def test_cost_report_counts_every_settled_shift(spark, small_dir):
    amounts = settlement.settled_amounts(spark, small_dir)
    report = J.cost_revenue_report(spark, small_dir).filter("linea = 'turnos'").collect()
    assert sum(r["registros"] for r in report) == amounts.count()
    assert sum(r["ingresos"] for r in report) == amounts.selectExpr("sum(total_cobro)").first()[0]
    assert all(r["margen"] == r["ingresos"] - r["costos"] for r in report)
