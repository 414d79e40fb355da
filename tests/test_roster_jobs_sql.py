"""Roster and report jobs, composite codes, cascade delete and the SQL surface
against their reference SQL on the sample and odd tables."""

import pytest

from roadledger import tables as T
from roadledger.jobs import closing, io, loads, rosters as J, shifts
from roadledger.jobs.sqlparts import HELPERS, PERIOD_END, VEHICLE_NORM, strip

from .conftest import assert_same, duck

CASES = [
    (J.vehicle_roster, J.VEHICLE_ROSTER_SQL),
    (J.vehicle_classes, J.VEHICLE_CLASSES_SQL),
    (J.driver_roster, J.DRIVER_ROSTER_SQL),
    (J.hourly_charge_report, J.HOURLY_CHARGE_REPORT_SQL),
    (shifts.composite_codes, shifts.COMPOSITE_CODES_SQL),
    (loads.delete_with_cascade, loads.CASCADE_SQL),
    (io.register_sql_surface, io.SQL_SURFACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)


_MINUTES = "CAST(trunc((hora_final - hora_inicio) / 60) AS INTEGER)"
_HOURS = f"CAST(CAST({_MINUTES} AS DECIMAL(18,0)) / 60 AS DECIMAL(24,12))"
_MONTH = (f"CASE month({PERIOD_END}) WHEN 1 THEN 'Enero' WHEN 2 THEN 'Febrero' WHEN 3 THEN 'Marzo' "
          "WHEN 4 THEN 'Abril' WHEN 5 THEN 'Mayo' WHEN 6 THEN 'Junio' WHEN 7 THEN 'Julio' WHEN 8 THEN 'Agosto' "
          "WHEN 9 THEN 'Septiembre' WHEN 10 THEN 'Octubre' WHEN 11 THEN 'Noviembre' ELSE 'Diciembre' END")

# The operations report over a stored table of closed and live shifts ("settled").
OPERATIONS_SQL = f"""WITH {J._ROSTER_CTE},
staff AS (SELECT {strip('identificacion')} AS id,
            MAX(concat_ws(' ', primer_nombre, segundo_nombre, primer_apellido, segundo_apellido)) AS nombre
          FROM registry WHERE fuente = 'empleado' GROUP BY 1),
sv AS (SELECT servicio_id, MAX(nombre) AS nombre FROM dimensions WHERE lista = 'servicio' GROUP BY 1),
dv AS (SELECT driver_id, MAX(nombre) AS nombre FROM dimensions WHERE lista = 'driver' GROUP BY 1),
ba AS (SELECT base_id, MAX(nombre) AS nombre, MAX(regional) AS regional, MAX(coordinador_base) AS autorizacion
       FROM dimensions WHERE lista = 'base' GROUP BY 1),
fee AS (SELECT DISTINCT sector FROM monthly_rates WHERE sector IS NOT NULL)
SELECT sv.nombre AS servicio_excel, servicio,
  CASE WHEN contains(lower(dv.nombre), 'hora') THEN 'PxH' ELSE dv.nombre END AS driver_excel, driver, vehiculo,
  ba.nombre AS estacion_excel, estacion, fecha, {_MONTH} AS mes_facturacion,
  ba.regional, ba.autorizacion, 'propio' AS proveedor_cliente, tonelaje,
  {HELPERS} AS numero_auxiliares, s.sector, placa, hora_inicio, hora_final, horas_no_operativas,
  CAST(ROUND({_HOURS} - horas_no_operativas, 1) AS DECIMAL(12,1)) AS horas_totales, nombre_ruta,
  clasificacion_uso_pxh, proveedor,
  CASE WHEN contains({VEHICLE_NORM}, 'CAMION') THEN 'CM' WHEN contains({VEHICLE_NORM}, 'VAN') THEN 'VN'
       WHEN contains({VEHICLE_NORM}, 'MOTO') THEN 'MT' ELSE vehiculo END AS vehiculo_concepto_corto,
  cc_conductor, r.nombre AS nombre_conductor, cc_aux_1 AS cc_aux1, h1.nombre AS nombre_aux1,
  cc_aux_2 AS cc_aux2, h2.nombre AS nombre_aux2, cantidad_envios AS envios,
  cantidad_envios - cantidad_devoluciones AS envios_efectivos, cantidad_devoluciones AS dev,
  cantidad_recolecciones AS num_recolecciones, cantidad_recolecciones - cantidad_no_recogidos AS recolecciones_efectivas,
  cantidad_no_recogidos AS recolecciones_no_efectivas, km_inicial, km_final, tipo_pago, remesa, manifiesto,
  CAST(ROUND({_HOURS}, 1) AS DECIMAL(12,1)) AS horas_reales,
  COALESCE(km_final, 0) - COALESCE(km_inicial, 0) AS km_dia, total_cobro, total_turno,
  (cantidad_envios - cantidad_devoluciones) + (cantidad_recolecciones - cantidad_no_recogidos) AS total_env_y_rec,
  cobro_auxiliar, cobro_sin_auxiliar
FROM settled s JOIN roster r ON s.cc_conductor = r.identificacion
  JOIN sv ON sv.servicio_id = s.servicio JOIN dv ON dv.driver_id = s.driver JOIN ba ON ba.base_id = s.estacion
  LEFT JOIN staff h1 ON h1.id = s.cc_aux_1 LEFT JOIN staff h2 ON h2.id = s.cc_aux_2 LEFT JOIN fee ON fee.sector = s.sector
WHERE fee.sector IS NULL OR s.total_cobro IS NOT NULL"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_operations_report_matches_sql_over_history_and_live_shifts(spark, small_dir, odd_dir, tmp_path, which):
    folder, history = small_dir if which == "small" else odd_dir, str(tmp_path / "history")
    stored, shifts, cards = str(tmp_path / "settled"), T.read_table(spark, folder, T.SHIFTS), T.rate_cards(spark, folder)
    closing.close_periods(spark, shifts, cards, history, "2024-10-01")
    both = closing.operations(spark, shifts, cards, history, "2024-10-01")
    both.write.parquet(stored)
    assert both.select("origen").distinct().count() == 2
    con = duck(folder)
    con.execute(f"CREATE VIEW settled AS SELECT * FROM read_parquet('{stored}/*.parquet')")
    report = J.all_operations(spark, folder, "2024-10-01", history)
    assert len(report.columns) == 48
    assert_same(report, con, OPERATIONS_SQL)


def test_operations_report_keeps_unmatched_drivers_when_asked(spark, small_dir):
    from roadledger.plans import rosters as R
    from roadledger.plans.shifts import latest_shift_versions
    ops = latest_shift_versions(spark.read.parquet(f"{small_dir}/shifts.parquet"))
    monthly = spark.read.parquet(f"{small_dir}/monthly_rates.parquet").limit(0)
    nobody = spark.createDataFrame([], "identificacion string, nombre string")
    assert R.all_operations(ops, nobody, monthly).count() == 0
    assert R.all_operations(ops, nobody, monthly, keep_unmatched=True).count() == ops.count()
