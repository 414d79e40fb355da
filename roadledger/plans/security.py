"""Security reports: the traffic controllers' shift log and the safety events.

Controllers are employees; their names are joined once per role after the
log's blocks are unioned, and the people side is first reduced to one name
per id so no join can multiply log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME_PARTS = ("primer_nombre", "segundo_nombre", "primer_apellido", "segundo_apellido")
TRAFFIC = "TRAFICO GPS"
UNLISTED = "NO PLANILLADO"


def person_names(people: DataFrame, id_col: str = "id_colaborador") -> DataFrame:
    """One full name per person id (NULL parts left out)."""
    return people.groupBy(F.col(id_col).alias("__pid")).agg(F.max(F.concat_ws(" ", *NAME_PARTS)).alias("__pname"))


def _named(df: DataFrame, names: DataFrame, id_col: str, out_col: str) -> DataFrame:
    n = names.select(F.col("__pid").alias(f"__{out_col}_id"), F.col("__pname").alias(out_col))
    return df.join(n, df[id_col] == n[f"__{out_col}_id"], "left").drop(f"__{out_col}_id")


def security_shift_log(entries: DataFrame, traffic: DataFrame, unlisted: DataFrame, people: DataFrame) -> DataFrame:
    """Each log entry with its traffic counts per client and its unlisted vehicles.

    ``entries`` (entrada_id, fecha, turno, controlador_entrega,
    controlador_recibe, observaciones); ``traffic`` (entrada_id, cliente,
    cant_vehiculos); ``unlisted`` (entrada_id, placa, detalle). An entry
    without either kind of detail does not appear; controllers without a
    record are NULL.
    """
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    blocks = (traffic.select("entrada_id", F.lit(TRAFFIC).alias("tipo_registro"), "cliente",
                             F.col("cant_vehiculos").cast("int").alias("cant_vehiculos"), null_s.alias("placa"),
                             null_s.alias("detalle_noplanillado"))
              .unionByName(unlisted.select("entrada_id", F.lit(UNLISTED).alias("tipo_registro"),
                                           null_s.alias("cliente"), null_i.alias("cant_vehiculos"), "placa",
                                           F.col("detalle").alias("detalle_noplanillado"))))
    x = entries.join(blocks, "entrada_id")
    names = person_names(people)
    x = _named(x, names, "controlador_entrega", "nombre_entrega")
    x = _named(x, names, "controlador_recibe", "nombre_recibe")
    return x.select("entrada_id", "fecha", "turno", F.col("nombre_entrega").alias("controlador_entrega"),
                    F.col("nombre_recibe").alias("controlador_recibe"), "observaciones", "tipo_registro", "cliente",
                    "cant_vehiculos", "placa", "detalle_noplanillado")


def safety_events(events: DataFrame, people: DataFrame, controller_col: str = "controlador") -> DataFrame:
    """Safety events (rest breaks, overnight stops or panic-button tests) with
    the controller's name in place of the id; empty text when no employee
    matches, so the event is never dropped."""
    x = _named(events, person_names(people), controller_col, "__name")
    return x.withColumn(controller_col, F.coalesce(F.col("__name"), F.lit(""))).drop("__name")
