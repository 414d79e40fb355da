"""Office forms against a plain replay, form by form."""

import os

import pytest
from pyspark.sql import functions as F

from roadledger import tables as T
from roadledger.jobs import forms as J
from roadledger.operators.history import with_last_before
from roadledger.plans import forms as P
from roadledger.sources.tableset import TableSet

from .conftest import data_root, rows_of_spark


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def replayed_records(forms):
    """Applies every form to a dictionary of records."""
    records, counts = {}, {}
    for form in forms:
        key, kind = (form["origen"], form["registro_id"]), form["tipo"]
        if key[1] is None:
            continue
        record, applied = records.get(key), False
        if kind == "ABRIR" and record is None:
            records[key] = {f: form[f] for f in P.FIELDS} | {
                "ots": sum(o is not None for o in form["ordenes"] or []),
                "caja_menor": form["cm_valor"] if form["cm_consecutivo"] is not None else None}
            applied = True
        elif kind == "CERRAR" and record and not (key[0] == "backoffice" and record["hora_final"] is not None):
            record.update({f: form[f] for f in ("hora_final", "km_final", "horas_no_operativas")})
            applied = True
        elif kind == "CORREGIR" and record:
            for f in ("hora_inicio", "hora_final", "horas_no_operativas", "tonelaje", "cc_aux_1", "cc_aux_2"):
                record[f] = record[f] if form[f] is None else form[f]
            for f in ("cc_aux_1", "cc_aux_2"):
                record[f] = None if form[f"borrar_{f}"] else record[f]
            applied = True
        done, refused = counts.get(key, (0, 0))
        counts[key] = (done + applied, refused + (not applied))
    return {key: (*record.values(), *counts[key]) for key, record in records.items()}


def test_dispatch_forms_equal_a_replay_whether_loaded_at_once_or_in_turn(spark, tmp_path, folder):
    forms = T.read_table(spark, folder, T.OFFICE_FORMS).where("origen IN ('operacion', 'backoffice')")
    rows = forms.orderBy("solicitud_id").collect()
    expected = replayed_records(rows)
    middle = rows[len(rows) // 2]["solicitud_id"]
    for name, loads in (("once", [forms]), ("twice", [forms.where(F.col("solicitud_id") <= middle), forms])):
        path = str(tmp_path / name)
        counts = [J.load_dispatch_forms(spark, load, path) for load in loads]
        assert {tuple(r)[:2]: tuple(r)[2:] for r in J.dispatch_records(spark, path).collect()} == expected
        assert sum(c["aplicadas"] + c["rechazadas"] for c in counts) == len(rows)

        tables = TableSet(spark, path)
        assert tables.read(J.ORDERS, "numero_ot string").count() == sum(r[len(P.FIELDS)] for r in expected.values())
        assert tables.read(J.ERRORS, "descripcion_error string").count() == sum(c["rechazadas"] for c in counts)
        assert J.load_dispatch_forms(spark, forms, path) == {"aplicadas": 0, "rechazadas": 0}
        assert TableSet(spark, path).pieces == tables.pieces


def test_helper_status_dates_equal_a_replay(spark, folder):
    helpers = {}
    for e in T.read_table(spark, folder, T.OFFICE_FORMS).where("origen = 'auxiliar'").orderBy("solicitud_id").collect():
        key, old = e["auxiliar_id"], helpers.get(e["auxiliar_id"])
        if key is None:
            continue
        if old is None:
            helpers[key] = (e["documento"], e["nombre"], e["ciudad"], "Inactivo", None, 0)
            continue
        real = old[3] is not None and e["estatus"] is not None and old[3] != e["estatus"]
        helpers[key] = (e["documento"], e["nombre"], e["ciudad"], e["estatus"], e["fecha_nuevo_estatus"] if real else old[4], old[5] + real)
    assert {r[0]: tuple(r)[1:] for r in J.helper_status_dates(spark, folder).collect()} == helpers


def test_lock_custody_equals_a_replay(spark, tmp_path, folder):
    locks, rejected = {}, 0
    for e in T.read_table(spark, folder, T.OFFICE_FORMS).where("origen = 'candado'").orderBy("solicitud_id").collect():
        if e["candado_id"] is None:
            rejected += 1
            continue
        lock = locks.setdefault(e["candado_id"], {"known": False, "state": None, "place": (None,) * 4, "yes": 0, "no": 0})
        if e["tipo"] == "ALTA":
            lock["known"] = True
        elif e["tipo"] == "ESTATUS" and lock["known"]:
            lock["state"] = e["estatus"]
        elif e["tipo"] == "MOVIMIENTO" and lock["known"] and lock["state"] in (None, "EN OPERACION"):
            lock["place"], lock["yes"] = (e["fecha"], e["ubicacion"], e["placa_asignada"], e["estatus_operativo"]), lock["yes"] + 1
        elif e["tipo"] == "MOVIMIENTO":
            lock["no"], rejected = lock["no"] + 1, rejected + 1
    log = str(tmp_path / "errors")
    found = {r[0]: tuple(r)[1:] for r in J.lock_custody(spark, folder, log).collect()}
    assert found == {key: (v["state"], *v["place"], v["yes"], v["no"]) for key, v in locks.items() if v["known"]}
    assert spark.read.parquet(log).count() == rejected


def test_last_state_is_carried_over_blocks(spark):
    events = spark.createDataFrame([(k, i, (i if i % 7 == k else None)) for k in range(3) for i in range(60)], "k long, i long, s long")
    whole = with_last_before(events, ["k"], "i", F.col("s"), "before")
    assert rows_of_spark(whole) == rows_of_spark(with_last_before(events, ["k"], "i", F.col("s"), "before", span=4))
    assert whole.where("k = 1 AND i = 8").first()["before"] == 1
