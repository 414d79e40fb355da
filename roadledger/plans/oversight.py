"""Checks and dashboards across shifts, vehicles and people.

They find shifts that cannot all be true, shifts that do not fit the fleet and
sector tables, and what vehicles, drivers and money did per billing period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, text
from .fleet import collapse_feed, feed_plates, plate_key, test_row, usable_plate, vehicle_people

DAY_SECONDS = 86400
THIRD_PARTY_PROVIDERS = ("TCR", "FDZ1", "FDZ2")
ENABLED = "habilitado"


def _filled(c: Column) -> Column:
    return F.when(c != "", c)


def _enabled(col: str = "estado_vehiculo") -> Column:
    return F.coalesce(F.lower(text.strip_ws(col)) == ENABLED, F.lit(False))


def shift_conflicts(ops: DataFrame) -> DataFrame:
    """Pairs of shifts that use one vehicle or one person at the same time.

    A shift is listed under every day it touches, and a pair is compared only
    on the day on which its shared time begins. So the join has an equality on
    (resource, day), never on the resource alone, and finds each pair once.
    """
    midnight = F.datediff("fecha", F.lit("1970-01-01").cast("date")).cast("long") * DAY_SECONDS
    next_day = F.when(F.col("cierre_dia_siguiente"), DAY_SECONDS).otherwise(0)
    people = F.array_distinct(F.array_compact(F.array(*[
        _filled(plate_key(c)) for c in ("cc_conductor", "cc_aux_1", "cc_aux_2")])))
    resources = F.concat(
        F.transform(F.array_compact(F.array(_filled(plate_key("placa")))),
                    lambda v: F.struct(F.lit("placa").alias("tipo"), v.alias("recurso"))),
        F.transform(people, lambda v: F.struct(F.lit("persona").alias("tipo"), v.alias("recurso"))))
    uses = (ops.select("operacion_id", (midnight + F.col("hora_inicio")).alias("inicio"),
                       (midnight + F.col("hora_final") + next_day).alias("fin"), resources.alias("recursos"))
            .filter(F.col("inicio") < F.col("fin"))
            .select("operacion_id", "inicio", "fin", F.inline("recursos"))
            .withColumn("dia", F.explode(F.sequence(F.floor(F.col("inicio") / DAY_SECONDS),
                                                    F.floor((F.col("fin") - 1) / DAY_SECONDS)))))
    a, b = uses.alias("a"), uses.alias("b")
    start, end = F.greatest("a.inicio", "b.inicio"), F.least("a.fin", "b.fin")
    same = ((F.col("a.tipo") == F.col("b.tipo")) & (F.col("a.recurso") == F.col("b.recurso"))
            & (F.col("a.dia") == F.col("b.dia")) & (F.col("a.operacion_id") < F.col("b.operacion_id")))
    return (a.join(b, same & (start < end) & (F.floor(start / DAY_SECONDS) == F.col("a.dia")))
            .select("a.tipo", "a.recurso", F.col("a.operacion_id").alias("operacion_a"),
                    F.col("b.operacion_id").alias("operacion_b"), F.floor((end - start) / 60).alias("minutos")))


def own_plates(docs: DataFrame) -> DataFrame:
    return docs.select(_filled(plate_key("code")).alias("placa")).filter(F.col("placa").isNotNull()).distinct()


def validate_dispatch(ops: DataFrame, methods: DataFrame, docs: DataFrame, feed: DataFrame) -> DataFrame:
    """Every shift with the reasons why it does not fit the other tables.

    Each table is first reduced to one row per key, so no shift is repeated.
    An absent value breaks no rule.
    """
    sectors = methods.select(F.col("sector").alias("__sector")).filter(F.col("__sector").isNotNull()).distinct()
    own = own_plates(docs).select(F.col("placa").alias("__own"))
    third = collapse_feed(feed, ("estado_vehiculo",)).select(F.col("placa").alias("__third"), "estado_vehiculo")
    drivers = (feed.groupBy(_filled(plate_key("cc_conductor")).alias("__driver"))
               .agg(F.max(_enabled()).alias("__driver_ok")).filter(F.col("__driver").isNotNull()))
    x = ops.select("operacion_id", "sector", "proveedor", _filled(plate_key("placa")).alias("__plate"),
                   _filled(plate_key("cc_conductor")).alias("__cc"))
    x = (x.join(sectors, x["sector"] == F.col("__sector"), "left").join(own, F.col("__plate") == F.col("__own"), "left")
         .join(third, F.col("__plate") == F.col("__third"), "left")
         .join(drivers, F.col("__cc") == F.col("__driver"), "left"))
    is_own, is_third = F.col("__own").isNotNull(), F.col("__third").isNotNull()
    broken = {
        "sector": (text.strip_ws("sector") != "") & F.col("__sector").isNull(),
        "placa": F.col("__plate").isNotNull() & ~is_own & ~is_third,
        "flota": F.col("proveedor").isin(*THIRD_PARTY_PROVIDERS) & is_own,
        "vehiculo": is_third & ~is_own & (F.lower("estado_vehiculo") != ENABLED),
        "conductor": ~F.col("__driver_ok"),
    }
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
    return x.select("operacion_id", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def fleet_availability(ops: DataFrame, docs: DataFrame, feed: DataFrame) -> DataFrame:
    """Days worked and free per vehicle and billing period, idle vehicles included.

    The billing periods are a short list, twelve a year, that every vehicle is
    given. Shifts are reduced per vehicle and day, then per period, before they
    meet the vehicles.
    """
    dated = ops.filter(F.col("fecha").isNotNull()).withColumn("period_start", dates.period_start("fecha"))
    periods = dated.agg(F.collect_set("period_start")).scalar()
    own = own_plates(docs)
    third = feed_plates(feed)
    vehicles = (own.withColumn("flota", F.lit("Propio"))
                .unionByName(third.join(own, "placa", "left_anti").withColumn("flota", F.lit("Tercero"))))
    last = F.max(F.struct("fecha", "hora_inicio", "operacion_id", "ciudad_poblacion"))
    worked = (dated.withColumn("placa", plate_key("placa")).groupBy("placa", "period_start", "fecha")
              .agg(F.count(F.lit(1)).alias("n"), last.alias("ultimo"))
              .groupBy("placa", "period_start")
              .agg(F.sum("n").alias("turnos"), F.count(F.lit(1)).alias("dias"), F.max("ultimo").alias("ultimo")))
    grid = vehicles.withColumn("period_start", F.explode(periods))
    so_far = Window.partitionBy("placa").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    length = F.datediff(F.add_months("period_start", 1), "period_start")
    days = F.coalesce("dias", F.lit(0))
    return (grid.join(worked, ["placa", "period_start"], "left")
            .withColumn("ultimo", F.max("ultimo").over(so_far))
            .select("placa", "period_start", "flota", F.coalesce("turnos", F.lit(0)).alias("turnos"),
                    days.cast("bigint").alias("dias_trabajados"), (length - days).cast("bigint").alias("dias_libres"),
                    F.col("ultimo.ciudad_poblacion").alias("ultima_ciudad")))


def rest_and_overnight_stops(ops: DataFrame, feed: DataFrame) -> DataFrame:
    """Rest breaks, and overnight stops of the own fleet, with the controller's name.

    Staff are reduced to one row per person, so an entry is never repeated;
    an unknown controller has an empty name."""
    rest = F.when(F.col("horas_no_operativas") > 0, F.struct(
        F.lit("PAUSA").alias("tipo"), F.col("horas_no_operativas").alias("horas"), F.lit(None).cast("int").alias("lugar")))
    night = F.when((F.col("proveedor") == "PYP") & F.col("cierre_dia_siguiente"), F.struct(
        F.lit("PERNOCTE").alias("tipo"), F.lit(None).cast("decimal(12,4)").alias("horas"),
        F.col("ciudad_poblacion").alias("lugar")))
    log = ops.select(F.col("operacion_id").alias("registro_id"), "fecha", "placa",
                     text.strip_ws("cc_conductor").alias("controlador_id"),
                     F.inline(F.array_compact(F.array(rest, night))))
    staff = vehicle_people(feed).groupBy("identificacion").agg(F.max("nombre").alias("nombre"))
    return (log.join(staff, log["controlador_id"] == staff["identificacion"], "left")
            .select("tipo", "registro_id", "fecha", "placa", "horas", "lugar",
                    F.coalesce("nombre", F.lit("")).alias("controlador")))


def disable_vehicle_people(feed: DataFrame) -> DataFrame:
    """State of every driver after the feed's vehicle states are applied in order.

    Whenever an enabled vehicle is disabled, so are all its drivers, and no
    later state enables them again. ``bajas`` counts those events."""
    state = F.when(_enabled(), "Habilitado").when(text.strip_ws("estado_vehiculo") != "", "No Habilitado")
    rows = feed.filter(usable_plate("placa") & ~test_row("nombre_conductor")).select(
        plate_key("placa").alias("placa"), "archivo", "fila", state.alias("estado"),
        _filled(text.strip_ws("cc_conductor")).alias("cc_conductor"))
    before = F.lag("estado").over(Window.partitionBy("placa").orderBy("archivo", "fila", "estado"))
    disabled = (rows.select("placa", "estado", before.alias("antes"))
                .groupBy("placa").agg(F.count_if((F.col("antes") == "Habilitado") & (F.col("estado") == "No Habilitado"))
                                      .alias("bajas")))
    links = rows.filter(F.col("cc_conductor").isNotNull()).select("cc_conductor", "placa").distinct()
    return (links.join(disabled, "placa").groupBy("cc_conductor").agg(F.sum("bajas").alias("bajas"))
            .select("cc_conductor", F.when(F.col("bajas") > 0, "Deshabilitado").otherwise("Habilitado").alias("estado"),
                    "bajas"))


def cost_revenue(settled: DataFrame, freight: DataFrame) -> DataFrame:
    """Revenue, cost and margin per line of business and billing period."""
    def line(rows: DataFrame, name: str, date: str, revenue: str, cost: str) -> DataFrame:
        return (rows.select(dates.period_start(date).alias("period_start"), F.col(revenue).alias("r"), F.col(cost).alias("c"))
                .groupBy("period_start")
                .agg(F.count(F.lit(1)).alias("registros"),
                     F.coalesce(F.sum("r"), F.lit(0)).cast("decimal(28,2)").alias("ingresos"),
                     F.coalesce(F.sum("c"), F.lit(0)).cast("decimal(28,2)").alias("costos"),
                     F.count_if(F.coalesce("r", F.lit(0)) == 0).alias("sin_ingreso"),
                     F.count_if(F.coalesce("c", F.lit(0)) == 0).alias("sin_costo"))
                .withColumn("linea", F.lit(name)))
    both = line(settled, "turnos", "fecha", "total_cobro", "total_turno").unionByName(
        line(freight, "nacional", "fecha_manifiesto", "tarifa", "flete"))
    return both.select("linea", "period_start", dates.billing_month("period_start").alias("mes_facturacion"), "registros",
                       "ingresos", "costos", (F.col("ingresos") - F.col("costos")).cast("decimal(28,2)").alias("margen"),
                       "sin_ingreso", "sin_costo")
