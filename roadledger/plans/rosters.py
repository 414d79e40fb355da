"""Fleet and crew rosters and the operations reports built on them.

Rosters collapse several people or vehicle sources into one row per id by a
fixed source priority (a window ranked on the id, one shuffle). Reports join
the shift table to those rosters and to small dimensions; every small side is
first reduced to one row per join key, so a join never multiplies shift rows
and no grouping over the whole shift table is needed to undo a fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, shift, text
from ..operators.ranking import priority_dedup
from . import fleet as FL

OWN_FLEET = "PYP"
THIRD_PARTY = "TCR"
ENABLED = "Habilitado"
DRIVER_ROLE = "Conductor"

# Vehicle class names by class id: the fleet API type names, the two trailer
# classes of the trailer rule, and the unspecified class.
CLASS_NAMES = {**{v: k for k, v in FL.VEHICLE_CLASS_BY_TYPE.items()},
               FL.REGULAR_TRAILER_CLASS: "PATINETA", FL.HEAVY_TRAILER_CLASS: "PATINETA PODEROSA"}

# Driver sources in priority order with the label each one carries.
DRIVER_SOURCES = (("own", "Directo"), ("third_party", "Tercero Vehículo"),
                  ("tms", "Tercero TMS"), ("riders", "Tercero Moto"))
# Role ids of staff who drive.
DRIVER_ROLES = (15, 16, 17, 21, 24, 39, 51)

# Columns of the operations report, in order.
REPORT_COLUMNS = (
    "servicio_excel", "servicio", "driver_excel", "driver", "vehiculo", "estacion_excel", "estacion", "fecha",
    "mes_facturacion", "regional", "autorizacion", "proveedor_cliente", "tonelaje", "numero_auxiliares", "sector",
    "placa", "hora_inicio", "hora_final", "horas_no_operativas", "horas_totales", "nombre_ruta",
    "clasificacion_uso_pxh", "proveedor", "vehiculo_concepto_corto", "cc_conductor", "nombre_conductor", "cc_aux1",
    "nombre_aux1", "cc_aux2", "nombre_aux2", "envios", "envios_efectivos", "dev", "num_recolecciones",
    "recolecciones_efectivas", "recolecciones_no_efectivas", "km_inicial", "km_final", "tipo_pago", "remesa",
    "manifiesto", "horas_reales", "km_dia", "total_cobro", "total_turno", "total_env_y_rec", "cobro_auxiliar",
    "cobro_sin_auxiliar")


def _plates(df: DataFrame, col: str = "placa") -> DataFrame:
    key = FL.plate_key(col)
    return df.select(key.alias("placa")).filter(F.col("placa").isNotNull() & (F.col("placa") != "")).distinct()


# ----------------------------------------------------------------------------- vehicles

def vehicle_roster(special: DataFrame | None, own: DataFrame, third_party: DataFrame,
                   motorcycles: DataFrame) -> DataFrame:
    """One provider type per plate: special vehicles keep their own type, then
    own fleet (PYP), third-party vehicles and third-party motorcycles (TCR).

    ``special`` has (placa, tipo_proveedor); the others only need ``placa``.
    """
    sources = []
    if special is not None:
        sources.append(special.select(FL.plate_key("placa").alias("placa"), "tipo_proveedor",
                                      F.lit(1).alias("prioridad")))
    for rank, df, kind in ((2, own, OWN_FLEET), (3, third_party, THIRD_PARTY), (4, motorcycles, THIRD_PARTY)):
        sources.append(_plates(df).select("placa", F.lit(kind).alias("tipo_proveedor"), F.lit(rank).alias("prioridad")))
    named = [s.filter(F.col("placa") != "") for s in sources]
    return priority_dedup(named, "placa").select("placa", "tipo_proveedor")


def class_names(spark, names: dict = CLASS_NAMES) -> DataFrame:
    """The vehicle class dimension (id, name) as a small DataFrame."""
    return spark.createDataFrame(sorted(names.items()), "id_tipologia int, nombre string")


def vehicle_classes(own: DataFrame, third_party: DataFrame, classes: DataFrame) -> DataFrame:
    """Own vehicles plus third-party plates that are not owned, with class name.

    ``own`` and ``third_party`` carry (placa, id_tipologia). A plate owned
    under any spelling of case or edge white space is not listed as third
    party (an anti join on the normalised plate).
    """
    names = classes.select("id_tipologia", "nombre")
    own_rows = own.select(FL.plate_key("placa").alias("placa"), "id_tipologia")
    third = third_party.select(FL.plate_key("placa").alias("placa"), "id_tipologia")
    third = third.join(own_rows.select("placa").distinct(), "placa", "left_anti")
    return (own_rows.withColumn("tipo_vinculacion", F.lit("Propio"))
            .unionByName(third.withColumn("tipo_vinculacion", F.lit("Tercero")))
            .join(names, "id_tipologia", "left")
            .select("placa", "nombre", "tipo_vinculacion"))


# ----------------------------------------------------------------------------- drivers

def staff_name() -> Column:
    return F.concat_ws(" ", "primer_nombre", "segundo_nombre", "primer_apellido", "segundo_apellido")


def registered_drivers(registry: DataFrame) -> dict[str, DataFrame]:
    """The driver sources of the registry lists: staff in driver roles with a
    depot, active drivers of the transport system, and enabled motorcycle riders."""
    staff = registry.filter((F.col("fuente") == "empleado") & (F.col("estado") == "Activo") & F.col("cargo").isin(*DRIVER_ROLES)
                            & F.col("sede").isNotNull())
    return {"own": staff.withColumn("nombre", staff_name()),
            "tms": registry.filter("fuente = 'tms' AND estado = 'Activo'"),
            "riders": registry.filter((F.col("fuente") == "moto") & (F.col("rol") == DRIVER_ROLE) & (F.col("estado") == ENABLED))}


def driver_roster(**sources: DataFrame | None) -> DataFrame:
    """One row per driver id from up to four sources, by priority: own staff in
    driver roles, enabled third-party vehicle drivers, active drivers of the
    transport system and enabled motorcycle riders.

    Each source has (identificacion, nombre); a source may be left out.
    Within a source the greatest name wins, so the result is deterministic.
    """
    parts = []
    for rank, (name, label) in enumerate(DRIVER_SOURCES, start=1):
        df = sources.get(name)
        if df is not None:
            people = df.groupBy(text.strip_ws("identificacion").alias("identificacion")).agg(F.max("nombre").alias("nombre"))
            parts.append(people.filter(F.col("identificacion") != "").withColumns(
                {"tipo_conductor": F.lit(label), "prioridad": F.lit(rank)}))
    unknown = set(sources) - {n for n, _ in DRIVER_SOURCES}
    if unknown or not parts:
        raise ValueError(f"driver sources must be among {[n for n, _ in DRIVER_SOURCES]}, got {sorted(sources)}")
    return priority_dedup(parts, "identificacion").select("identificacion", "nombre", "tipo_conductor")


# ----------------------------------------------------------------------------- shift reports

def report_minutes(overnight: bool) -> Column:
    """Worked minutes as the reports count them: the next-day flag is ignored
    unless ``overnight`` (so a shift past midnight shows negative hours)."""
    return shift.worked_minutes(next_day="cierre_dia_siguiente" if overnight else F.lit(False))


def short_vehicle_code(c: str = "vehiculo") -> Column:
    """CM, VN or MT when the vehicle text contains CAMION, VAN or MOTO (ignoring
    case and accents), else the text unchanged."""
    k = text.normalize_key_text(c)
    return (F.when(k.contains("CAMION"), F.lit("CM")).when(k.contains("VAN"), F.lit("VN"))
            .when(k.contains("MOTO"), F.lit("MT")).otherwise(F.col(c)))


def dimension(dimensions: DataFrame, name: str, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` of a dimension list; of repeated keys the entry with the least id counts."""
    rows = dimensions.filter((F.col("lista") == name) & F.col(key).isNotNull())
    return rows.groupBy(key).agg(F.min_by(F.struct(*columns), "dimension_id").alias("entry")).select(key, "entry.*")


def hourly_charge_report(ops: DataFrame, dimensions: DataFrame, hourly: DataFrame, drivers: DataFrame) -> DataFrame:
    """Closed own-fleet shifts that are billed by the hour, with the hourly
    charge ``round(round(hours - idle, 1) * rate, 2)``.

    The billing line's name tells that it is billed by the hour. One row per
    distinct positive card rate on (the depot's city, tonnage, helpers), or one
    row with a NULL rate when no card matches. Shifts of unknown services,
    lines or depots, and of drivers who are not on the roster, are left out.
    """
    x = ops.filter(F.col("hora_final").isNotNull() & (F.col("proveedor") == OWN_FLEET) & (F.col("km_final") != 0))
    services = dimension(dimensions, "servicio", "servicio_id", F.col("nombre").alias("servicio_excel"))
    lines = dimension(dimensions, "driver", "driver_id", "nombre").filter(
        F.lower("nombre").contains("hora") | (F.lower("nombre") == "pxh")).drop("nombre")
    depots = dimension(dimensions, "base", "base_id", F.col("nombre").alias("estacion_excel"), F.col("ciudad").alias("__city"))
    x = (x.join(services, F.col("servicio") == F.col("servicio_id")).join(lines, F.col("driver") == F.col("driver_id"), "left_semi")
         .join(depots, F.col("estacion") == F.col("base_id")))
    x = x.join(drivers.select("identificacion"), text.strip_ws("cc_conductor") == F.col("identificacion"), "left_semi")
    rates = (hourly.filter(F.col("valor") > 0)
             .select(F.col("base").alias("__b"), F.col("tonelaje").alias("__t"), F.col("auxiliar").alias("__a"),
                     F.col("valor").alias("tarifa_por_hora")).distinct())
    x = x.withColumn("numero_auxiliares", shift.helper_count())
    x = x.join(rates, (x["__city"] == rates["__b"]) & (x["tonelaje"] == rates["__t"]) & (x["numero_auxiliares"] == rates["__a"]), "left")
    hours = F.round(shift.minutes_as_hours(report_minutes(False)) - F.col("horas_no_operativas"), 1)
    return x.select(
        "operacion_id", "fecha", "servicio_excel", "estacion_excel", "placa", "cc_conductor", "numero_auxiliares",
        hours.cast("decimal(10,1)").alias("horas_totales"), "tarifa_por_hora",
        F.round(hours * F.col("tarifa_por_hora"), 2).cast("decimal(18,2)").alias("total_cobro"))


def _one_per_id(df: DataFrame, id_col: str, name_col: str, alias_id: str, alias_name: str) -> DataFrame:
    return (df.groupBy(F.col(id_col).alias(alias_id)).agg(F.max(name_col).alias(alias_name)))


def all_operations(ops: DataFrame, drivers: DataFrame, monthly: DataFrame, helpers: DataFrame | None = None,
                   services: DataFrame | None = None, billing_drivers: DataFrame | None = None,
                   depots: DataFrame | None = None, history: DataFrame | None = None,
                   keep_unmatched: bool = False, overnight: bool = False) -> DataFrame:
    """The operations report: settled shifts (and optional finished report rows) with
    billing month, hours, metrics and crew names, in ``REPORT_COLUMNS`` order.

    Live shifts need a rostered driver (unless ``keep_unmatched``); shifts of
    sectors with a monthly fee are shown only once priced. Helpers are
    optional and named from ``helpers`` (identificacion, nombre) when given.
    The dimensions ``services`` (servicio_id, nombre), ``billing_drivers``
    (driver_id, nombre) and ``depots`` (base_id, bases, regional,
    coordinador_base) are inner-joined when given; without one, its name
    columns are NULL and no shift is dropped.
    """
    x = ops
    fee_sectors = monthly.select(F.col("sector").alias("__fs")).filter(F.col("__fs").isNotNull()).distinct()
    x = x.join(fee_sectors, x["sector"] == fee_sectors["__fs"], "left")
    x = x.filter(F.col("__fs").isNull() | F.col("total_cobro").isNotNull())
    roster = _one_per_id(drivers, "identificacion", "nombre", "__cc", "nombre_conductor")
    x = x.join(roster, x["cc_conductor"] == roster["__cc"], "left" if keep_unmatched else "inner")
    null_text = F.lit(None).cast("string")
    if helpers is not None:
        for i in (1, 2):
            h = _one_per_id(helpers, "identificacion", "nombre", f"__h{i}", f"nombre_aux{i}")
            x = x.join(h, x[f"cc_aux_{i}"] == h[f"__h{i}"], "left")
    else:
        x = x.withColumns({"nombre_aux1": null_text, "nombre_aux2": null_text})
    if services is not None:
        s = _one_per_id(services, "servicio_id", "nombre", "__sv", "servicio_excel")
        x = x.join(s, x["servicio"] == s["__sv"])
    else:
        x = x.withColumn("servicio_excel", null_text)
    if billing_drivers is not None:
        d = _one_per_id(billing_drivers, "driver_id", "nombre", "__dv", "__dname")
        x = x.join(d, x["driver"] == d["__dv"])
        x = x.withColumn("driver_excel", F.when(F.lower(F.col("__dname")).contains("hora"), F.lit("PxH"))
                         .otherwise(F.col("__dname")))
    else:
        x = x.withColumn("driver_excel", null_text)
    if depots is not None:
        b = depots.groupBy(F.col("base_id").alias("__bid")).agg(
            F.max("bases").alias("estacion_excel"), F.max("regional").alias("regional"),
            F.max("coordinador_base").alias("autorizacion"))
        x = x.join(b, x["estacion"] == b["__bid"])
    else:
        x = x.withColumns({"estacion_excel": null_text, "regional": null_text, "autorizacion": null_text})
    minutes = report_minutes(overnight)
    live = x.select(
        "servicio_excel", "servicio", "driver_excel", "driver", "vehiculo", "estacion_excel", "estacion", "fecha",
        dates.billing_month("fecha").alias("mes_facturacion"), "regional", "autorizacion",
        F.lit("propio").alias("proveedor_cliente"), "tonelaje", shift.helper_count().alias("numero_auxiliares"),
        "sector", "placa", "hora_inicio", "hora_final", "horas_no_operativas",
        F.round(shift.minutes_as_hours(minutes) - F.col("horas_no_operativas"), 1).cast("decimal(12,1)")
        .alias("horas_totales"),
        "nombre_ruta", "clasificacion_uso_pxh", "proveedor", short_vehicle_code().alias("vehiculo_concepto_corto"),
        "cc_conductor", "nombre_conductor", F.col("cc_aux_1").alias("cc_aux1"), "nombre_aux1",
        F.col("cc_aux_2").alias("cc_aux2"), "nombre_aux2", F.col("cantidad_envios").alias("envios"),
        shift.deliveries().alias("envios_efectivos"), F.col("cantidad_devoluciones").alias("dev"),
        F.col("cantidad_recolecciones").alias("num_recolecciones"), shift.pickups().alias("recolecciones_efectivas"),
        F.col("cantidad_no_recogidos").alias("recolecciones_no_efectivas"), "km_inicial", "km_final", "tipo_pago",
        "remesa", "manifiesto", F.round(shift.minutes_as_hours(minutes), 1).cast("decimal(12,1)").alias("horas_reales"),
        shift.kilometres().alias("km_dia"), "total_cobro", "total_turno", shift.pieces().alias("total_env_y_rec"),
        "cobro_auxiliar", "cobro_sin_auxiliar")
    if history is None:
        return live
    return live.unionByName(history.select(*REPORT_COLUMNS), allowMissingColumns=False)
