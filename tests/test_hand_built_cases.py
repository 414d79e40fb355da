"""Hand-built inputs with expected results for readers, ids, rosters and settlements."""

import datetime as dt
import re

import pytest

from roadledger.operators import quality, sequence
from roadledger.plans import billing, fleet, workforce
from roadledger.sources.html import parse_tables


@pytest.mark.parametrize("page, tables", [
    ("<table><tr><td>a<td>b</tr><tr><td>c<td>d</table>", [[["a", "b"], ["c", "d"]]]),
    ("<table><tr><td>1<table><tr><td>in</table>2<td>3</table>", [[["12", "3"]], [["in"]]]),
    ("<table><tr><th colspan=2>h</th><tr><td>x<td>y", [[["h", "h"], ["x", "y"]]]),
])
def test_tables_with_omitted_end_tags_keep_every_cell(page, tables):
    assert parse_tables(page.encode()) == tables


def test_a_late_charset_tag_counts():
    page = f"<html><!--{'-' * 9000}--><meta charset='utf-8'><table><tr><td>ñandú</table>"
    assert parse_tables(page.encode()) == [[["ñandú"]]]


def test_ranks_have_no_gaps_when_no_exchange_is_reused(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = spark.range(60_000).selectExpr("cast(id * 7919 % 60000 AS string) AS k").repartition(7)
        ids = sequence.assign_ids(keys, spark.createDataFrame([("x", 10)], "k string, id long"), "k")
        found = sorted(r.id for r in ids.collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found == list(range(10, 60_011))


FEED = ("placa string, marca string, linea string, modelo string, ciudad_conductor_txt string, capacidad string, "
        "estado_vehiculo string, nombre_conductor string, cc_conductor string, celular_conductor string, direccion_conductor string")


def test_a_plate_keeps_all_its_drivers(spark):
    rows = [("abc1", None, None, None, None, None, state, name, cc, None, None) for state, name, cc in (
        ("Habilitado", "Ana", "1"), ("No Habilitado", "Luis", "2"), ("Habilitado", "Eva", " 3 "), ("Habilitado", "prueba", "4"))]
    feed = spark.createDataFrame(rows + [(None, *[None] * 6, "Sol", "5", None, None)], FEED)
    assert {(r.placa, r.identificacion) for r in fleet.feed_driver_links(feed).collect()} == {("ABC1", "1"), ("ABC1", "2"), ("ABC1", "3")}
    people = {r.identificacion: r.estado for r in fleet.feed_people_status(feed).collect()}
    assert people == {"1": "Habilitado", "2": "Inhabilitado", "3": "Habilitado", "5": "Inhabilitado"}
    assert {(r.identificacion, r.placa, r.rol) for r in fleet.vehicle_people(feed).collect()} == {
        ("1", "ABC1", "Conductor"), ("2", "ABC1", "Conductor"), ("3", "ABC1", "Conductor"), ("5", None, None)}


def test_own_fleet_manifests_need_a_readable_balance_near_zero(spark):
    rows = spark.createDataFrame([(m, kind, "10", "0") for m, kind in (
        ("M1", "PROPIO"), ("M2", "PROPIO"), ("M3", "PROPIO"), ("M4", "TERCERO"), ("M5", "PROPIO"))],
        "manifiesto string, tipo_vehiculo string, total_turno_text string, poliza_text string")
    balances = spark.createDataFrame([("M1", "$ 5,000"), ("M2", "$ -7"), ("M2", "3"), ("M3", "?"), ("M4", "900")],
                                     "manifiesto string, saldo_text string")
    got = {r.manifiesto: r.liquidable for r in billing.manifest_settlements(rows, balances).collect()}
    assert got == {"M1": False, "M2": True, "M3": False, "M4": True, "M5": False}


def test_the_last_amendment_decides_the_role(spark):
    fields = "salario_base int, termino_meses int, aux_alimentacion int, aux_transporte int, rodamiento int, turno string"
    contracts = spark.createDataFrame([(c, "E1", 1, 1, 1, 1, 1, "DIA", 0) for c in ("K1", "K2")],
                                      f"id_contrato string, id_colaborador string, {fields}, num_ultimo_otro_si int")
    staff = spark.createDataFrame([("E1", 1)], "id_colaborador string, cargo int")
    changes = spark.createDataFrame([("K1", 2, "nueva", 20), ("K2", 1, "nueva", 10)],
                                    "id_contrato string, seq int, accion string, nuevo_cargo int")
    for column in ("nuevo_salario", "nueva_fecha_fin", "nuevo_aux_alimentacion", "nuevo_aux_transporte", "nuevo_rodamiento"):
        changes = changes.selectExpr("*", f"cast(null AS int) AS {column}")
    _, after = workforce.apply_amendments(contracts, staff, changes.selectExpr("*", "cast(null AS string) AS nuevo_turno"))
    assert [r.cargo for r in after.collect()] == [20]


def test_absences_name_their_recorder(spark):
    day = dt.date(2024, 5, 1)
    absences = spark.createDataFrame([(1, 7, day, 1, 1), (2, None, None, 1, 0), (3, 7, day, 9, 1), (4, 7, day, 2, None)],
                                     "id_inactividad int, id_colaborador int, fecha_inicio date, id_registrador int, estado_actual int")
    staff = spark.createDataFrame([(1, "Ana"), (2, None)], "id_colaborador int, nombre string")
    got = {(r.id_inactividad, r.registrado_por, r.estatus) for r in workforce.absence_details(absences, staff).collect()}
    assert got == {(1, "Ana", "Abierta"), (2, "Ana", "Cerrada"), (4, None, "Desconocido")}


def test_uniqueness_ignores_missing_values(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "id int, v string")
    got = {r.id: r.reasons for r in quality.validate(rows, [quality.unique("v")]).collect()}
    assert got == {1: ["unique:v"], 2: ["unique:v"], 3: [], 4: [], 5: []}
