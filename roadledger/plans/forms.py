"""Forms of the office's applications, applied in the order in which they were sent.

What a form does depends on those before it, for instance whether its record
exists or is closed already. These conditions are found for all forms at once
by aggregates and joins; no task replays the forms of a record one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.history import with_last_before

ORDER = "solicitud_id"
RECORD = ["origen", "registro_id"]
OPEN, CLOSE, CORRECT = "ABRIR", "CERRAR", "CORREGIR"
BACK_OFFICE = "backoffice"
DISPATCH_ORIGINS = ("operacion", BACK_OFFICE)
# The fields of a record, and those that closing and correcting forms write.
FIELDS = {"placa": "string", "hora_inicio": "int", "hora_final": "int", "km_final": "decimal(12,4)",
          "horas_no_operativas": "decimal(12,4)", "tonelaje": "int", "cc_aux_1": "string", "cc_aux_2": "string"}
CLOSED_FIELDS = ("hora_final", "km_final", "horas_no_operativas")
CORRECTED_FIELDS = ("hora_inicio", "hora_final", "horas_no_operativas", "tonelaje", "cc_aux_1", "cc_aux_2")
CLEARED_FIELDS = ("cc_aux_1", "cc_aux_2")
# A record as it is stored; records that are only named by rejected forms are kept with their counts, not yet created.
RECORD_SCHEMA = ("origen string, registro_id long, creado boolean, " + ", ".join(f"{f} {t}" for f, t in FIELDS.items())
                 + ", ots long, caja_menor decimal(12,2), aplicadas long, rechazadas long")


def judged_forms(forms: DataFrame, records: DataFrame) -> DataFrame:
    """The dispatchers' ``forms`` with ``motivo``, the reason for which each is
    rejected, or null for one that applies. ``records`` is the stored state before them."""
    known = records.where("creado").select(*RECORD, F.lit(True).alias("__stored"), F.col("hora_final").isNotNull().alias("__ended"))
    opened = forms.where(F.col("tipo") == OPEN).groupBy(*RECORD).agg(F.min(ORDER).alias("__opened"))
    x = forms.join(known, RECORD, "left").join(opened, RECORD, "left")
    # The record exists from this form on; a stored one always did.
    x = x.withColumn("__opened", F.when(F.col("__stored"), F.lit(-1)).otherwise(F.col("__opened")))
    exists, opens = F.col(ORDER) > F.col("__opened"), F.col(ORDER) == F.col("__opened")
    # Once a back-office record has an end it keeps one, so the first form that gives one decides.
    gives_end = F.col("hora_final").isNotNull() & (opens | (exists & F.col("tipo").isin(CLOSE, CORRECT)))
    ended = x.where(gives_end & (F.col("origen") == BACK_OFFICE)).groupBy(*RECORD).agg(F.min(ORDER).alias("__first_end"))
    x = x.join(ended, RECORD, "left")
    closed = F.coalesce(F.col("__ended"), F.lit(False)) | F.coalesce(F.col("__first_end") < F.col(ORDER), F.lit(False))
    reason = (F.when(F.col("registro_id").isNull(), "sin registro")
              .when(~F.col("tipo").isin(OPEN, CLOSE, CORRECT), "tipo desconocido")
              .when((F.col("tipo") == OPEN) & ~opens, "el registro ya existe")
              .when((F.col("tipo") != OPEN) & ~F.coalesce(exists, F.lit(False)), "el registro no existe")
              .when((F.col("tipo") == CLOSE) & (F.col("origen") == BACK_OFFICE) & closed, "el registro ya está cerrado"))
    return x.select(*forms.columns, reason.alias("motivo"))


def _written(field: str) -> Column:
    """Whether an applied form writes a field."""
    corrects = F.col(field).isNotNull() if field in CORRECTED_FIELDS else F.lit(False)
    if field in CLEARED_FIELDS:
        corrects = corrects | F.coalesce(F.col(f"borrar_{field}"), F.lit(False))
    return ((F.col("tipo") == OPEN) | ((F.col("tipo") == CLOSE) & F.lit(field in CLOSED_FIELDS))
            | ((F.col("tipo") == CORRECT) & corrects))


def _value(field: str) -> Column:
    if field not in CLEARED_FIELDS:
        return F.col(field)
    cleared = (F.col("tipo") == CORRECT) & F.coalesce(F.col(f"borrar_{field}"), F.lit(False))
    return F.when(~cleared, F.col(field))


def work_orders(judged: DataFrame) -> DataFrame:
    """(origen, registro_id, posicion, numero_ot) of the records that forms open, repeats included."""
    opening = judged.where(F.col("motivo").isNull() & (F.col("tipo") == OPEN))
    return (opening.select(*RECORD, F.posexplode("ordenes").alias("posicion", "numero_ot"))
            .where("numero_ot IS NOT NULL").withColumn("posicion", F.col("posicion") + 1))


def petty_cash(judged: DataFrame) -> DataFrame:
    """(origen, registro_id, consecutivo, valor) of the records that forms open with both given."""
    opening = judged.where(F.col("motivo").isNull() & (F.col("tipo") == OPEN))
    return (opening.select(*RECORD, F.col("cm_consecutivo").alias("consecutivo"), F.col("cm_valor").cast("decimal(12,2)").alias("valor"))
            .where("consecutivo IS NOT NULL AND valor IS NOT NULL"))


def next_records(judged: DataFrame, records: DataFrame) -> DataFrame:
    """The state of every record that ``judged`` forms name: each field as the last applied form that writes it left it."""
    applied, opens = F.col("motivo").isNull(), F.col("motivo").isNull() & (F.col("tipo") == OPEN)
    last = [F.max_by(F.struct(_value(f).cast(t).alias("v")), F.when(applied & _written(f), F.col(ORDER))).alias(f"__{f}")
            for f, t in FIELDS.items()]
    orders = F.size(F.filter(F.coalesce("ordenes", F.array().cast("array<string>")), lambda o: o.isNotNull()))
    cash = F.when(F.col("cm_consecutivo").isNotNull(), F.col("cm_valor"))
    new = judged.where("registro_id IS NOT NULL").groupBy(*RECORD).agg(
        *last, F.max(opens).alias("__creado"), F.max(F.when(opens, orders)).alias("__ots"), F.max(F.when(opens, cash)).alias("__caja"),
        F.count_if(applied).alias("__aplicadas"), F.count_if(~applied).alias("__rechazadas"))
    x = new.join(records, RECORD, "left")
    plus = lambda c: (F.coalesce(F.col(c), F.lit(0)) + F.col(f"__{c}")).alias(c)
    return x.select(
        *RECORD, (F.coalesce("creado", F.lit(False)) | F.col("__creado")).alias("creado"),
        *(F.when(F.col(f"__{f}").isNotNull(), F.col(f"__{f}.v")).otherwise(F.col(f)).alias(f) for f in FIELDS),
        F.coalesce("__ots", "ots").cast("long").alias("ots"), F.coalesce("__caja", "caja_menor").cast("decimal(12,2)").alias("caja_menor"),
        plus("aplicadas"), plus("rechazadas"))


def helper_status_dates(edits: DataFrame) -> DataFrame:
    """Third-party helpers after all their ``edits``; the status date moves only with a real change of status.

    The first edit registers a helper as inactive and without a date. A later
    edit changes the status if it and the stored one are both given and differ."""
    edits = edits.where("auxiliar_id IS NOT NULL")
    first = edits.groupBy("auxiliar_id").agg(F.min(ORDER).alias("__first"))
    x = edits.join(first, "auxiliar_id").withColumn(
        "estatus", F.when(F.col(ORDER) == F.col("__first"), "Inactivo").otherwise(F.col("estatus")))
    x = with_last_before(x, ["auxiliar_id"], ORDER, F.struct("estatus"), "__before")
    changed = F.coalesce(F.col("__before.estatus") != F.col("estatus"), F.lit(False))
    last = F.max_by(F.struct("documento", "nombre", "ciudad", "estatus"), ORDER).alias("last")
    moved = F.max_by(F.struct("fecha_nuevo_estatus"), F.when(changed, F.col(ORDER))).alias("moved")
    return (x.groupBy("auxiliar_id").agg(last, moved, F.count_if(changed).alias("cambios"))
            .select("auxiliar_id", "last.documento", "last.nombre", "last.ciudad", "last.estatus", "moved.fecha_nuevo_estatus", "cambios"))


IN_SERVICE = "EN OPERACION"


def judged_lock_events(events: DataFrame) -> DataFrame:
    """GPS lock ``events`` with ``motivo``, the reason for which a movement (or
    an event that names no lock) is rejected, and ``alta``, when the lock was registered."""
    named = events.where("candado_id IS NOT NULL")
    registered = named.where("tipo = 'ALTA'").groupBy("candado_id").agg(F.min(ORDER).alias("alta"))
    x = named.join(registered, "candado_id", "left")
    exists = F.coalesce(F.col(ORDER) > F.col("alta"), F.lit(False))
    x = with_last_before(x, ["candado_id"], ORDER, F.when((F.col("tipo") == "ESTATUS") & exists, F.struct("estatus")), "__state")
    moves = F.col("tipo") == "MOVIMIENTO"
    reason = (F.when(moves & ~exists, "candado sin registrar")
              .when(moves & (F.col("__state.estatus") != IN_SERVICE), "candado fuera de servicio"))
    unnamed = events.where("candado_id IS NULL").withColumns({"alta": F.lit(None).cast("long"), "motivo": F.lit("sin candado")})
    return x.withColumn("motivo", reason).drop("__state").unionByName(unnamed)


def lock_custody(judged: DataFrame) -> DataFrame:
    """Where each registered lock is, by its last accepted movement, with its state and counts of movements."""
    moves = F.col("tipo") == "MOVIMIENTO"
    accepted = moves & F.col("motivo").isNull()
    place = ("fecha", "ubicacion", "placa_asignada", "estatus_operativo")
    state = (F.col("tipo") == "ESTATUS") & (F.col(ORDER) > F.col("alta"))
    return (judged.where("alta IS NOT NULL").groupBy("candado_id").agg(
        F.max_by(F.struct("estatus"), F.when(state, F.col(ORDER))).alias("state"),
        F.max_by(F.struct(*place), F.when(accepted, F.col(ORDER))).alias("place"),
        F.count_if(accepted).alias("aceptados"), F.count_if(moves & ~accepted).alias("rechazados"))
        .select("candado_id", "state.estatus", *(f"place.{c}" for c in place), "aceptados", "rechazados"))
