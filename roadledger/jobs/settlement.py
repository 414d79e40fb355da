"""Settlement jobs over the shift feed and the rate cards.

Each pricing step can run alone over the current shift state (to inspect
what it would write) and ``settle_shifts`` runs all nine in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..plans import settlement as S
from ..plans.shifts import latest_shift_versions
from ..session import shared_path
from ..sources import store
from .sqlparts import HELPERS, LATEST_SHIFTS_CTE, MINUTES, PERIOD_END, PERIOD_START, VEHICLE_CODE, VEHICLE_NORM

# Reference date for jobs whose rules depend on "today".
AS_OF = "2025-01-01"


def _ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_shift_versions(T.read_table(spark, tables_dir, T.SHIFTS))


def _card(spark, tables_dir, name):
    return T.read_table(spark, tables_dir, name)


def charge_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = S.charge_hourly(_ops(spark, tables_dir), _card(spark, tables_dir, T.HOURLY_RATES),
                          _card(spark, tables_dir, T.MONTHLY_RATES))
    return out.select("operacion_id", "total_cobro")


def charge_per_piece(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = S.charge_per_piece(_ops(spark, tables_dir), _card(spark, tables_dir, T.PIECE_RATES))
    return out.select("operacion_id", "total_cobro")


def charge_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = S.charge_per_delivery(_ops(spark, tables_dir), _card(spark, tables_dir, T.PAY_METHODS),
                                _card(spark, tables_dir, T.DELIVERY_RATES))
    return out.select("operacion_id", "total_cobro")


def charge_monthly(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    out = S.charge_monthly(_ops(spark, tables_dir), _card(spark, tables_dir, T.PAY_METHODS),
                           _card(spark, tables_dir, T.MONTHLY_RATES), as_of)
    return out.select("operacion_id", "total_cobro")


def charge_helpers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = S.charge_helpers(_ops(spark, tables_dir), _card(spark, tables_dir, T.COMPANY_PARAMS))
    return out.select("operacion_id", "cobro_auxiliar")


def charge_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.charge_net(_ops(spark, tables_dir)).select("operacion_id", "cobro_sin_auxiliar")


def pay_own_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pay_own_fleet(_ops(spark, tables_dir)).select("operacion_id", "total_turno")


def pay_third_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = S.pay_third_party(_ops(spark, tables_dir), _card(spark, tables_dir, T.PAY_METHODS),
                            _card(spark, tables_dir, T.FREIGHT_RATES), _card(spark, tables_dir, T.PRODUCTIVITY_BANDS))
    return out.select("operacion_id", "total_turno")


def pay_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = S.pay_per_delivery(_ops(spark, tables_dir), _card(spark, tables_dir, T.PAY_METHODS),
                             _card(spark, tables_dir, T.DELIVERY_RATES))
    return out.select("operacion_id", "total_turno")


def settle_shifts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The daily settlement: the current shift table with all nine steps applied."""
    return S.settle(_ops(spark, tables_dir), T.rate_cards(spark, tables_dir), as_of)


def settled_amounts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, table_path: str | None = None) -> DataFrame:
    """Publish the priced shift table as a new version and return its amounts from there.

    The table lies at ``table_path``, by default a new one in the shared
    checkpoint folder."""
    table_path = table_path or shared_path(spark, "priced-shifts")
    store.write_version(settle_shifts(spark, tables_dir, as_of), table_path)
    return store.read_version(spark, table_path).select(
        "operacion_id", "fecha", "estacion", "sector", "proveedor", "total_cobro", "cobro_auxiliar",
        "cobro_sin_auxiliar", "total_turno")


def settle_published(spark: SparkSession, tables_dir: str, table_path: str, as_of: str = AS_OF) -> DataFrame:
    """The daily settlement over the published current shift table (written
    by ``jobs.io.publish_shift_table``) instead of the feed.

    The stored table already holds one row per shift, so neither the priced
    rows nor the active-days count has to shuffle the shift table: the only
    exchanges left are the small card reductions and the tiny active-days
    aggregate. This is the form to schedule on a cluster, right after the
    day's load is published.
    """
    columns = T.read_table(spark, tables_dir, T.SHIFTS).columns
    ops = store.read_version(spark, table_path).select(*columns)
    return S.settle(ops, T.rate_cards(spark, tables_dir), as_of)


def charge_by_depot_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly charges per depot and billing period (partial then final aggregation)."""
    priced = S.charge_hourly(_ops(spark, tables_dir), _card(spark, tables_dir, T.HOURLY_RATES),
                             _card(spark, tables_dir, T.MONTHLY_RATES))
    from ..functions import dates
    return (priced.withColumn("period_start", dates.period_start("fecha"))
            .groupBy("estacion", "period_start")
            .agg(F.count(F.lit(1)).alias("turnos"),
                 F.count_if(F.col("total_cobro").isNotNull() & (F.col("total_cobro") != 0)).alias("turnos_cobrados"),
                 F.sum("total_cobro").cast("decimal(22,2)").alias("total_cobro"))
            .withColumn("mes_facturacion", dates.month_name_es(F.date_sub(F.add_months("period_start", 1), 1)))
            .select("estacion", "period_start", "mes_facturacion", "turnos", "turnos_cobrados", "total_cobro"))


def productivity_band_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.productivity_band_hours(_ops(spark, tables_dir), _card(spark, tables_dir, T.PRODUCTIVITY_BANDS))


# ----------------------------------------------------------------------------- reference SQL

_HOURLY_NEW = f"""
x AS (SELECT l.*, {MINUTES} AS m_, {HELPERS} AS aux_ FROM latest l),
r AS (
  SELECT x.operacion_id, MAX(h.valor) AS rate
  FROM x JOIN hourly_rates h
    ON h.tonelaje = x.tonelaje AND h.auxiliar = x.aux_
   AND ((h.base = x.ciudad_poblacion AND h.estructura <> 'MENSUALIDAD')
        OR (x.estacion = 3 AND x.ciudad_poblacion <> 110
            AND h.estructura = 'PXH Camion Poblacion Sabana' AND h.modelo = 'PXH POB'))
  GROUP BY x.operacion_id),
y AS (
  SELECT x.*, ROUND(CAST(ROUND(x.m_ / 60 - x.horas_no_operativas, 4) AS DECIMAL(18,4)) * r.rate, 0) AS new_
  FROM x LEFT JOIN r USING (operacion_id)),
priced AS (
  SELECT y.* REPLACE (
    CAST(CASE WHEN hora_final IS NOT NULL AND servicio <> 5
              AND NOT EXISTS (SELECT 1 FROM monthly_rates mr WHERE mr.sector = y.sector)
              AND (total_cobro IS NULL OR total_cobro = 0) AND new_ IS NOT NULL
         THEN new_ ELSE total_cobro END AS DECIMAL(12,2)) AS total_cobro)
  FROM y)"""

HOURLY_CHARGES_SQL = f"""WITH {LATEST_SHIFTS_CTE}, {_HOURLY_NEW}
SELECT operacion_id, total_cobro FROM priced"""

HOURLY_CHARGES_BY_DEPOT_PERIOD_SQL = f"""WITH {LATEST_SHIFTS_CTE}, {_HOURLY_NEW},
p AS (SELECT *, {PERIOD_START} AS period_start FROM priced)
SELECT estacion, period_start,
  CASE month(period_start + INTERVAL 1 MONTH - INTERVAL 1 DAY)
    WHEN 1 THEN 'Enero' WHEN 2 THEN 'Febrero' WHEN 3 THEN 'Marzo' WHEN 4 THEN 'Abril'
    WHEN 5 THEN 'Mayo' WHEN 6 THEN 'Junio' WHEN 7 THEN 'Julio' WHEN 8 THEN 'Agosto'
    WHEN 9 THEN 'Septiembre' WHEN 10 THEN 'Octubre' WHEN 11 THEN 'Noviembre' ELSE 'Diciembre' END
    AS mes_facturacion,
  COUNT(*) AS turnos,
  COUNT(*) FILTER (WHERE total_cobro IS NOT NULL AND total_cobro <> 0) AS turnos_cobrados,
  CAST(SUM(total_cobro) AS DECIMAL(22,2)) AS total_cobro
FROM p GROUP BY estacion, period_start"""

PIECE_CHARGES_SQL = f"""WITH {LATEST_SHIFTS_CTE},
x AS (SELECT l.*, {VEHICLE_CODE} AS code_ FROM latest l),
c AS (SELECT tipo, poblacion, COALESCE(MAX(entrega), 0) AS e, COALESCE(MAX(recoleccion), 0) AS r
      FROM piece_rates GROUP BY tipo, poblacion)
SELECT x.operacion_id,
  CAST(CASE WHEN x.servicio = 5 AND (x.total_cobro IS NULL OR x.total_cobro = 0) AND c.tipo IS NOT NULL
       THEN ROUND((x.cantidad_envios - x.cantidad_devoluciones) * c.e
                  + (x.cantidad_recolecciones - x.cantidad_no_recogidos) * c.r, 2)
       ELSE x.total_cobro END AS DECIMAL(12,2)) AS total_cobro
FROM x LEFT JOIN c ON c.tipo = x.code_ AND c.poblacion = x.ciudad_poblacion"""

_DELIVERY_JOIN = f"""
x AS (SELECT l.*, {VEHICLE_CODE} AS code_ FROM latest l),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY id_metodo) AS rn
                     FROM pay_methods WHERE metodo_pago = 'ENTREGA') WHERE rn = 1),
d AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY vehiculo_tipo, modelo, estacion, ciudad_poblacion ORDER BY id) AS rn
      FROM delivery_rates) WHERE rn = 1),
j AS (SELECT x.*, m.id_metodo AS mid_, d.id AS did_, d.cobro_entrega, d.cobro_recoleccion,
             d.pago_entrega, d.pago_recoleccion
      FROM x LEFT JOIN m ON m.sector = x.sector
      LEFT JOIN d ON d.vehiculo_tipo = x.code_ AND d.modelo = m.modelo
                 AND d.estacion = x.estacion AND d.ciudad_poblacion = x.ciudad_poblacion)"""

DELIVERY_CHARGES_SQL = f"""WITH {LATEST_SHIFTS_CTE}, {_DELIVERY_JOIN}
SELECT operacion_id,
  CAST(CASE WHEN mid_ IS NOT NULL AND did_ IS NOT NULL AND (total_cobro IS NULL OR total_cobro = 0)
       THEN (cantidad_envios - cantidad_devoluciones) * cobro_entrega
            + (cantidad_recolecciones - cantidad_no_recogidos) * cobro_recoleccion
       ELSE total_cobro END AS DECIMAL(12,2)) AS total_cobro
FROM j"""

DELIVERY_PAY_SQL = f"""WITH {LATEST_SHIFTS_CTE}, {_DELIVERY_JOIN}
SELECT operacion_id,
  CAST(CASE WHEN mid_ IS NOT NULL AND did_ IS NOT NULL AND (total_turno IS NULL OR total_turno = 0)
       THEN (cantidad_envios - cantidad_devoluciones) * pago_entrega
            + (cantidad_recolecciones - cantidad_no_recogidos) * pago_recoleccion
       ELSE total_turno END AS DECIMAL(12,2)) AS total_turno
FROM j"""

MONTHLY_CHARGES_SQL = f"""WITH {LATEST_SHIFTS_CTE},
x AS (SELECT l.*, {PERIOD_START} AS ps_, {PERIOD_END} AS pe_ FROM latest l)
SELECT x.operacion_id,
  CAST(CASE WHEN x.hora_final IS NOT NULL
        AND EXISTS (SELECT 1 FROM pay_methods pm WHERE pm.sector = x.sector AND pm.metodo_pago = 'MENSUALIDAD')
        AND x.pe_ < DATE '{AS_OF}'
        AND (x.total_cobro IS NULL OR x.total_cobro = 0)
        AND ROUND((SELECT mr.valor_cobro FROM monthly_rates mr WHERE mr.sector = x.sector ORDER BY mr.id LIMIT 1)
                  / (SELECT COUNT(DISTINCT z.fecha) FROM x z
                     WHERE z.sector = x.sector AND z.ps_ = x.ps_ AND z.hora_final IS NOT NULL), 2) <> 0
       THEN ROUND(CAST((SELECT mr.valor_cobro FROM monthly_rates mr WHERE mr.sector = x.sector ORDER BY mr.id LIMIT 1)
                   AS DECIMAL(18,2))
                  / (SELECT COUNT(DISTINCT z.fecha) FROM x z
                     WHERE z.sector = x.sector AND z.ps_ = x.ps_ AND z.hora_final IS NOT NULL), 2)
       ELSE x.total_cobro END AS DECIMAL(12,2)) AS total_cobro
FROM x"""

HELPER_CHARGES_SQL = f"""WITH {LATEST_SHIFTS_CTE},
x AS (SELECT l.*, {MINUTES} AS m_, {HELPERS} AS aux_ FROM latest l),
p AS (SELECT valor_parametro AS rate FROM company_params WHERE nombre_parametro = 'valor_hora_auxiliar')
SELECT x.operacion_id,
  CAST(CASE WHEN x.hora_final IS NOT NULL AND (x.cobro_auxiliar IS NULL OR x.cobro_auxiliar = 0)
            AND (SELECT COUNT(*) FROM p) > 0
       THEN ROUND(CAST(CASE WHEN m_ <= 480 THEN m_ WHEN m_ <= 540 THEN 480 ELSE m_ - 60 END AS DECIMAL(18,0))
                  * aux_ * (SELECT rate FROM p) / 60, 2)
       ELSE x.cobro_auxiliar END AS DECIMAL(12,2)) AS cobro_auxiliar
FROM x"""

NET_CHARGES_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT operacion_id,
  CAST(CASE WHEN cobro_sin_auxiliar IS NULL OR cobro_sin_auxiliar = 0
       THEN COALESCE(total_cobro, 0) - COALESCE(cobro_auxiliar, 0) ELSE cobro_sin_auxiliar END
       AS DECIMAL(12,2)) AS cobro_sin_auxiliar
FROM latest"""

OWN_FLEET_PAY_SQL = f"""WITH {LATEST_SHIFTS_CTE}
SELECT operacion_id,
  CAST(CASE WHEN proveedor = 'PYP' AND (total_turno IS NULL OR total_turno = 0)
       THEN ROUND(cobro_sin_auxiliar * 0.90, 2) ELSE total_turno END AS DECIMAL(12,2)) AS total_turno
FROM latest"""

THIRD_PARTY_PAY_SQL = f"""WITH {LATEST_SHIFTS_CTE},
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY id_metodo) AS rn
                     FROM pay_methods) WHERE rn = 1),
x AS (SELECT l.*, {MINUTES} AS m_,
             (cantidad_envios - cantidad_devoluciones) + (cantidad_recolecciones - cantidad_no_recogidos) AS pz_,
             m.metodo_pago AS met_, m.modelo AS mod_
      FROM latest l JOIN m ON m.sector = l.sector
      WHERE l.proveedor IN ('TCR', 'FDZ1', 'FDZ2') AND (l.total_turno IS NULL OR l.total_turno = 0)),
y AS (
  SELECT x.*,
    (SELECT valor FROM freight_rates f WHERE f.proveedor = x.proveedor AND f.tonelaje = x.tonelaje
       AND f.ciudad_poblacion = x.ciudad_poblacion AND f.metodo_pago = x.met_ ORDER BY id_flete LIMIT 1) AS valor_,
    (SELECT hora_extra FROM freight_rates f WHERE f.proveedor = x.proveedor AND f.tonelaje = x.tonelaje
       AND f.ciudad_poblacion = x.ciudad_poblacion AND f.metodo_pago = x.met_ ORDER BY id_flete LIMIT 1) AS extra_,
    (SELECT turno FROM freight_rates f WHERE f.proveedor = x.proveedor AND f.tonelaje = x.tonelaje
       AND f.ciudad_poblacion = x.ciudad_poblacion AND f.metodo_pago = x.met_ ORDER BY id_flete LIMIT 1) AS turno_,
    (SELECT valor FROM freight_rates f WHERE f.proveedor = x.proveedor AND f.tonelaje = x.tonelaje
       AND f.metodo_pago = x.met_ AND f.base_corta = 'BOGPOB' ORDER BY id_flete LIMIT 1) AS short_,
    (SELECT valor FROM freight_rates f WHERE f.proveedor = x.proveedor AND f.tonelaje = x.tonelaje
       AND f.ciudad_poblacion = x.ciudad_poblacion AND f.metodo_pago = 'PRODUCTIVIDAD'
       AND f.sub_tipo = CASE WHEN x.pz_ <= 70 THEN 'TURNO1' WHEN x.pz_ <= 80 THEN 'TURNO2'
                             WHEN x.pz_ <= 90 THEN 'TURNO3' WHEN x.pz_ <= 105 THEN 'TURNO4'
                             WHEN x.pz_ <= 120 THEN 'TURNO5' ELSE 'TURNO6' END
       ORDER BY id_flete LIMIT 1) AS tier_,
    (SELECT horas_a_pagar FROM productivity_bands b
      WHERE b.vehiculo_tipo = (CASE {VEHICLE_NORM} WHEN 'CAMION' THEN 'CM' ELSE {VEHICLE_NORM} END)
                              || ' ' || right(x.mod_, 3)
        AND b.tonelaje = x.tonelaje AND x.pz_ BETWEEN b.piezas_ini AND b.piezas_fin
      ORDER BY b.id LIMIT 1) AS band_
  FROM x),
z AS (
  SELECT operacion_id,
    CASE met_
      WHEN 'HORA' THEN CASE WHEN m_ IS NOT NULL THEN ROUND(LEAST(ROUND(CAST(m_ AS DECIMAL(18,0)) / 60, 2), 8) * valor_, 2)
                     + ROUND(GREATEST(ROUND(CAST(m_ AS DECIMAL(18,0)) / 60, 2) - 9, 0) * extra_, 2) END
      WHEN 'TURNO' THEN turno_
      WHEN 'PRODUCTIVIDAD' THEN CASE WHEN ciudad_poblacion = 554 THEN tier_
             ELSE ROUND(band_ * CASE WHEN estacion = 3 AND ciudad_poblacion <> 110 THEN short_ ELSE valor_ END, 2) END
    END AS new_,
    met_ IN ('HORA', 'TURNO', 'PRODUCTIVIDAD') AS priced_
  FROM y)
SELECT l.operacion_id,
  CAST(CASE WHEN z.priced_ THEN z.new_ ELSE l.total_turno END AS DECIMAL(12,2)) AS total_turno
FROM latest l LEFT JOIN z USING (operacion_id)"""

BAND_HOURS_SQL = f"""WITH {LATEST_SHIFTS_CTE},
x AS (SELECT operacion_id, tonelaje,
        (CASE {VEHICLE_NORM} WHEN 'VAN' THEN 'VAN' WHEN 'CAMION' THEN 'CM' WHEN 'MOTO' THEN 'MOTO' END) || ' URB' AS t_,
        (cantidad_envios - cantidad_devoluciones) + (cantidad_recolecciones - cantidad_no_recogidos) AS pz_
      FROM latest)
SELECT x.operacion_id, b.id, b.horas_a_pagar
FROM x LEFT JOIN productivity_bands b
  ON b.vehiculo_tipo = x.t_ AND b.tonelaje = x.tonelaje AND x.pz_ BETWEEN b.piezas_ini AND b.piezas_fin"""
