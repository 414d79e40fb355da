"""Hand-built cases for contract amendments, status events and the crew list."""

import datetime as dt
from decimal import Decimal as D

from roadledger.plans import workforce as W

CONTRACTS = ("id_contrato string, id_colaborador string, salario_base decimal(12,2), termino_meses int, "
             "aux_alimentacion decimal(12,2), aux_transporte decimal(12,2), rodamiento decimal(12,2), turno string, "
             "num_ultimo_otro_si int, contrato_vigente boolean")
AMENDMENTS = ("id_contrato string, seq int, accion string, nuevo_salario decimal(12,2), nuevo_cargo int, "
              "nueva_fecha_fin int, nuevo_aux_alimentacion decimal(12,2), nuevo_aux_transporte decimal(12,2), "
              "nuevo_rodamiento decimal(12,2), nuevo_turno string")


def test_last_non_null_value_wins_and_new_amendments_count(spark):
    contracts = spark.createDataFrame([("K1", "E1", D(100), 12, D(0), D(0), None, "DIA", 2, True),
                                       ("K2", "E2", D(200), 6, D(0), D(0), None, "NOCHE", None, True),
                                       ("K3", "E3", D(300), 6, D(0), D(0), None, None, 0, True)], CONTRACTS)
    employees = spark.createDataFrame([("E1", 11), ("E2", 11), ("E3", 15)], "id_colaborador string, cargo int")
    amendments = spark.createDataFrame([
        ("K1", 1, "nueva", D(150), 12, None, None, None, None, "TARDE"),
        ("K1", 2, "nueva", None, None, 24, None, None, None, ""),      # blank shift is ignored
        ("K1", 3, "edicion", D(160), None, None, None, None, None, None),  # an edit re-applies without counting
        ("K2", 1, "nueva", None, None, None, None, None, None, None),
    ], AMENDMENTS)
    new_contracts, new_employees = W.apply_amendments(contracts, employees, amendments)
    got = {r.id_contrato: (int(r.salario_base), r.termino_meses, r.turno, r.num_ultimo_otro_si)
           for r in new_contracts.collect()}
    assert got == {"K1": (160, 24, "TARDE", 4), "K2": (200, 6, "NOCHE", None), "K3": (300, 6, None, 0)}
    assert {r.id_colaborador: r.cargo for r in new_employees.collect()} == {"E1": 12, "E2": 11, "E3": 15}


def test_status_events_in_order(spark):
    d = dt.date
    employees = spark.createDataFrame([("E1", "Activo", d(2024, 1, 1)), ("E2", "Inactivo", d(2024, 1, 1)),
                                       ("E3", "Activo", d(2024, 1, 1))],
                                      "id_colaborador string, estatus_colaborador string, fecha_estado date")
    contracts = spark.createDataFrame([("K1", "E1", True), ("K2", "E2", True), ("K3", "E3", True)],
                                      "id_contrato string, id_colaborador string, contrato_vigente boolean")
    users = spark.createDataFrame([("E1", "u1"), ("E2", "u2"), ("E3", "u3")], "id_colaborador string, usuario string")
    events = spark.createDataFrame([("E1", 1, "licencia", d(2024, 2, 1)), ("E1", 2, "licencia", d(2024, 3, 1)),
                                    ("E2", 1, "retiro", d(2024, 4, 1)), ("E3", 1, "retiro", d(2024, 5, 1))],
                                   "id_colaborador string, seq int, tipo string, fecha date")
    e, c, u = W.apply_status_events(employees, contracts, users, events)
    assert {r.id_colaborador: (r.estatus_colaborador, r.fecha_estado) for r in e.collect()} == {
        "E1": ("Inactivo", d(2024, 2, 1)),   # the second leave changes nothing, so the date stays
        "E2": ("Retirado", d(2024, 4, 1)), "E3": ("Retirado", d(2024, 5, 1))}
    assert {r.id_contrato: r.contrato_vigente for r in c.collect()} == {"K1": True, "K2": False, "K3": False}
    # Only the retirement from 'Activo' removes the user row.
    assert sorted(r.usuario for r in u.collect()) == ["u1", "u2"]


def test_crew_has_one_row_per_depot_of_the_city(spark):
    staff = spark.createDataFrame([("1", "Ana", None, "Diaz", None, 110, 11, "Activo"),
                                   ("2", "Eva", None, "Paz", None, 110, 11, "Retirado"),
                                   ("3", "Luis", None, "Gil", None, 554, 21, "Activo")],
                                  "id_cc string, primer_nombre string, segundo_nombre string, primer_apellido string, "
                                  "segundo_apellido string, sede int, cargo int, estatus_colaborador string")
    cities = spark.createDataFrame([(110, "Capital"), (554, "Segunda")], "id_ciudad int, nombre string")
    depots = spark.createDataFrame([("Norte", 110), ("Sur", 110), ("Centro", 554)], "bases string, ciudad int")
    crew = W.active_crew(staff, cities, depots)
    assert sorted((r.identificacion, r.nombre, r.base) for r in crew.collect()) == [
        ("1", "Ana Diaz", "Norte"), ("1", "Ana Diaz", "Sur")]
    bosses = W.active_crew(staff, cities, depots, W.SUPERVISOR_ROLES)
    assert [r.identificacion for r in bosses.collect()] == ["3"]


def test_security_log_names_both_controllers_and_keeps_unmatched_events(spark):
    from roadledger.plans import security as S
    people = spark.createDataFrame([("1", "Ana", None, "Diaz", None), ("2", "Luis", "M", "Gil", "Paz")],
                                   "id_colaborador string, primer_nombre string, segundo_nombre string, "
                                   "primer_apellido string, segundo_apellido string")
    entries = spark.createDataFrame([(10, dt.date(2024, 1, 1), "06:00-18:00", "1", "9", "ok"),
                                     (11, dt.date(2024, 1, 1), "18:00-06:00", "2", "1", None)],
                                    "entrada_id int, fecha date, turno string, controlador_entrega string, "
                                    "controlador_recibe string, observaciones string")
    traffic = spark.createDataFrame([(10, "Cliente A", 3)], "entrada_id int, cliente string, cant_vehiculos int")
    unlisted = spark.createDataFrame([(10, "XYZ1", "ruta"), (12, "XYZ2", "sin entrada")],
                                     "entrada_id int, placa string, detalle string")
    log = S.security_shift_log(entries, traffic, unlisted, people)
    got = sorted((r.entrada_id, r.tipo_registro, r.controlador_entrega, r.controlador_recibe, r.placa)
                 for r in log.collect())
    assert got == [(10, "NO PLANILLADO", "Ana Diaz", None, "XYZ1"), (10, "TRAFICO GPS", "Ana Diaz", None, None)]
    events = spark.createDataFrame([(1, "2"), (2, "77")], "id_prueba int, controlador string")
    named = {r.id_prueba: r.controlador for r in S.safety_events(events, people).collect()}
    assert named == {1: "Luis M Gil Paz", 2: ""}


def test_employee_report_keeps_tied_latest_contracts_and_counts_dependants(spark):
    d = dt.date
    employees = spark.createDataFrame([("E1", "CC", "1", "Ana", None, "Diaz", "Paz", d(1990, 5, 2), "Activo", 110, 11),
                                       ("E2", "CC", "2", "Luis", "M", "Gil", None, None, "Retirado", 554, 15)],
                                      "id_colaborador string, tipo_id string, id_cc string, primer_nombre string, "
                                      "segundo_nombre string, primer_apellido string, segundo_apellido string, "
                                      "fecha_nacimiento date, estatus_colaborador string, sede int, cargo int")
    contracts = spark.createDataFrame([("K1", "E1", d(2020, 1, 1), "Fijo", 12, 1), ("K2", "E1", d(2023, 3, 1), "Fijo", 6, 2),
                                       ("K3", "E1", d(2023, 3, 1), "Obra", 3, 3), ("K4", "E2", d(2021, 7, 9), "Fijo", 12, 1)],
                                      "id_contrato string, id_colaborador string, fecha_ingreso date, "
                                      "tipo_contrato string, termino_meses int, id_centro_costo int")
    cities = spark.createDataFrame([(110, "Capital")], "id_ciudad int, nombre string")
    roles = spark.createDataFrame([(11, "Auxiliar", "AUX"), (15, "Conductor", "CON")], "id_rol int, cargo string, rol string")
    exits = spark.createDataFrame([("E2", d(2022, 1, 1), "a"), ("E2", d(2024, 1, 1), "b")],
                                  "id_colaborador string, fecha_retiro date, motivo string")
    centres = spark.createDataFrame([(1, "Norte"), (2, "Sur"), (3, "Centro")], "id_centro_costo int, centro_costo string")
    dependants = spark.createDataFrame([("E1",), ("E1",)], "id_colaborador string")
    rep = W.employee_report(employees, contracts, cities, roles, exits=exits, cost_centres=centres,
                            dependants=dependants)
    got = sorted((r.id_colaborador, r.tipo_contrato, r.mes_ingreso, r.centro_costo, r.ciudad, r.motivo,
                  r.personas_a_cargo, r.numero, r.nombre_completo) for r in rep.collect())
    assert got == [("E1", "Fijo", "MAR", "Centro", "Capital", None, "SI", 2, "Ana  Diaz Paz"),
                   ("E1", "Obra", "MAR", "Centro", "Capital", None, "SI", 2, "Ana  Diaz Paz"),
                   ("E2", "Fijo", "JUL", "Norte", None, "b", "NO", 0, None)]


def test_workforce_roster_latest_records_pay_and_youngest_dependants(spark):
    d = dt.date
    employees = spark.createDataFrame(
        [("E1", "1", "Ana", None, "Diaz", "Paz", d(1990, 1, 1), "Activo", 110, 15, "E2", d(2024, 1, 1), d(2024, 2, 1)),
         ("E2", "2", "Luis", None, "Gil", "Rey", d(1980, 6, 1), "Activo", 110, 11, None, None, None)],
        "id_colaborador string, id_cc string, primer_nombre string, segundo_nombre string, primer_apellido string, "
        "segundo_apellido string, fecha_nacimiento date, estatus_colaborador string, sede int, cargo int, "
        "id_jefe string, fecha_emo date, fecha_proximo_emo date")
    contracts = spark.createDataFrame(
        [("K1", "E1", d(2024, 12, 1), "Fijo", 12, D(1000), None, D(50), None, 1, "DIA", None),
         ("K2", "E2", d(2020, 1, 1), "Fijo", 12, D(900), D(100), None, None, 0, None, 30)],
        "id_contrato string, id_colaborador string, fecha_ingreso date, tipo_contrato string, termino_meses int, "
        "salario_base decimal(12,2), aux_transporte decimal(12,2), aux_alimentacion decimal(12,2), "
        "rodamiento decimal(12,2), num_ultimo_otro_si int, turno string, dias_pp int")
    cities = spark.createDataFrame([(110, "Capital")], "id_ciudad int, nombre string")
    roles = spark.createDataFrame([(11, "Auxiliar", "AUX"), (15, "Conductor", "CON")], "id_rol int, cargo string, rol string")
    contacts = spark.createDataFrame([(1, "E1", "movil_personal", "300"), (5, "E1", "movil_personal", "311")],
                                     "id_contacto int, id_colaborador string, tipo string, valor string")
    licences = spark.createDataFrame([("E1", "C2", d(2026, 1, 1)), ("E2", "B1", d(2027, 1, 1))],
                                     "id_colaborador string, tipo_licencia string, fecha_vencimiento_lic date")
    # Made-up dependants: five for E1, so only the four youngest are spread.
    dependants = spark.createDataFrame([("E1", f"H{i}", "F", d(2010 + i, 1, 1)) for i in range(5)],
                                       "id_colaborador string, nombre string, genero string, fecha_nacimiento date")
    roster = W.workforce_roster(employees, contracts, cities, roles, "2025-01-01", contacts=contacts,
                                licences=licences, dependants=dependants)
    rows = {r.id_colaborador: r for r in roster.collect()}
    e1, e2 = rows["E1"], rows["E2"]
    assert (int(e1.salario_mes), int(e2.salario_mes)) == (1050, 1000)
    assert e1.movil_personal == "311" and e1.jefe_inmediato == "Luis Gil" and e2.jefe_inmediato == " "
    assert (e1.tipo_licencia, e2.tipo_licencia, e2.fecha_vencimiento_lic) == ("C2", "N/A", None)
    assert (e1.estado_emo, e1.dias_disponibles) == ("APLICA", 31)
    assert (e1.dias_pp, e1.pp_vence, e1.dias_disponibles_pp, e1.estado_pp) == (60, d(2025, 1, 30), 29, "Vigente")
    assert e1.numero == 5 and [e1.nombre_beneficiario_1, e1.nombre_beneficiario_4] == ["H4", "H1"]
    assert e1.edad_benef_1 == 11 and e2.numero == 0 and e2.nombre_beneficiario_1 is None
