"""The shift table: current state from the feed and per-shift derived columns.

The operations feed delivers a shift when it opens and again when it closes
(and sometimes resends it), so the current state of a shift is its most
recently loaded row. Everything else in this module is a projection of that
state and runs inside the same stage as the scan that follows the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates, shift, text
from ..operators.ranking import latest_per_key

KEY = "operacion_id"

def latest_shift_versions(shifts: DataFrame) -> DataFrame:
    """One row per ``operacion_id``: the row with the greatest ``cargado_en``.

    Among rows loaded at the same instant a closed row (non-NULL
    ``hora_final``) wins; remaining ties are exact repeats of one load, so
    any of them will do. The ordering uses only these columns, so a query
    that needs three columns of the shift state still reads only those
    (plus the three ordering columns) from the Parquet scan. One shuffle on
    the shift id; a per-key partial limit runs before it.
    """
    return latest_per_key(shifts, KEY, latest_order())


def latest_order():
    """The latest-version order of feed rows (greatest first)."""
    return [F.col("cargado_en").desc(), F.col("hora_final").isNull().asc(), F.col("hora_final").desc()]


def with_billing_period(ops: DataFrame, date_col: str = "fecha", cutoff: int = 25) -> DataFrame:
    return ops.withColumns({
        "period_start": dates.period_start(date_col, cutoff),
        "period_end": dates.period_end(date_col, cutoff),
        "mes_facturacion": dates.billing_month(date_col, cutoff),
    })


def with_hours(ops: DataFrame, scale: int = 2) -> DataFrame:
    m = shift.worked_minutes()
    return ops.withColumns({
        "minutos": m,
        "horas_brutas": shift.gross_hours(m, scale).cast("decimal(10,2)" if scale == 2 else f"decimal(12,{scale})"),
        "horas": shift.net_hours(m, "horas_no_operativas", scale).cast(
            "decimal(10,2)" if scale == 2 else f"decimal(12,{scale})"),
    })


def with_metrics(ops: DataFrame) -> DataFrame:
    return ops.withColumns({
        "auxiliares": shift.helper_count(),
        "entregas": shift.deliveries(),
        "recolecciones": shift.pickups(),
        "piezas": shift.pieces(),
        "km": shift.kilometres(),
    })


def with_date_labels(ops: DataFrame) -> DataFrame:
    return ops.withColumns({
        "dia": F.dayofmonth("fecha"),
        "mes": dates.month_abbr_es("fecha"),
        "anio": F.year("fecha"),
        "hora_inicio_txt": dates.clock_label("hora_inicio"),
        "hora_final_txt": dates.clock_label("hora_final"),
    })


def apply_shift_defaults(shifts: DataFrame) -> DataFrame:
    """Defaults applied before loading shifts: blank helper ids become NULL,
    NULL counts become 0 and NULL amounts 0.00."""
    counts = ["cantidad_envios", "cantidad_devoluciones", "cantidad_recolecciones", "cantidad_no_recogidos"]
    money = ["total_cobro", "cobro_auxiliar", "cobro_sin_auxiliar", "total_turno"]
    changes = {c: F.when(~text.is_blank(c), F.col(c)) for c in ("cc_aux_1", "cc_aux_2")}
    changes.update({c: F.coalesce(F.col(c), F.lit(0)) for c in counts})
    changes.update({c: F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)")) for c in money})
    return shifts.withColumns(changes)


def last_mile_kpis(ops: DataFrame) -> DataFrame:
    """Delivery and pickup compliance and service times of closed shifts per depot and billing period.

    Parcels count only on shifts where both the total and the outcome are
    known. ``horas_p90`` is the smallest service time that 90 % don't exceed."""
    closed = with_hours(with_metrics(ops.filter(F.col("hora_final").isNotNull())), 2)
    known = lambda total, done: F.sum(F.when(F.col(done).isNotNull(), F.col(total))).cast("long")
    sums = closed.groupBy("estacion", dates.period_start("fecha").alias("period_start")).agg(
        F.count("*").alias("turnos"), known("cantidad_envios", "entregas").alias("envios"),
        F.sum("entregas").cast("long").alias("entregas"), known("cantidad_recolecciones", "recolecciones").alias("solicitadas"),
        F.sum("recolecciones").cast("long").alias("recogidas"), F.avg(F.col("horas").cast("double")).alias("horas_media"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY horas)").cast("decimal(10,2)").alias("horas_p90"))
    ratio = lambda done, total: F.when(F.col(total) != 0, F.col(done).cast("double") / F.col(total))
    return sums.select("estacion", "period_start", "turnos", "envios", "entregas",
                       ratio("entregas", "envios").alias("cumplimiento_entrega"), "solicitadas", "recogidas",
                       ratio("recogidas", "solicitadas").alias("cumplimiento_recogida"), "horas_media", "horas_p90")


def work_order_items(ops: DataFrame, col: str = "ordenes_trabajo", sep: str = "/", limit: int = 10) -> DataFrame:
    """Work orders of each shift as child rows (operacion_id, posicion, numero_ot).

    The list is split on ``sep``; only the first ``limit`` positions count,
    each item is stripped and empty items are dropped; repeats stay.
    """
    parts = F.slice(F.split(F.col(col), re.escape(sep)), 1, limit)
    return (ops.select(KEY, F.posexplode(parts).alias("pos", "item"))
            .select(KEY, (F.col("pos") + 1).cast("int").alias("posicion"),
                    text.strip_ws("item").alias("numero_ot"))
            .filter(F.col("numero_ot") != ""))
