"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

# Current state of each shift: latest load wins, a closed row wins a tie.
LATEST_SHIFTS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY operacion_id
      ORDER BY cargado_en DESC, (hora_final IS NULL) ASC, hora_final DESC NULLS LAST) AS rn_
    FROM shifts) WHERE rn_ = 1)"""

# Strip Unicode white space at both ends (RE2 syntax).
WS_CLASS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def nonblank(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {strip(expr)} <> '')"


HELPERS = f"(CASE WHEN {nonblank('cc_aux_1')} THEN 1 ELSE 0 END + CASE WHEN {nonblank('cc_aux_2')} THEN 1 ELSE 0 END)"

MINUTES = ("CAST(trunc((hora_final - hora_inicio + CASE WHEN cierre_dia_siguiente THEN 86400 ELSE 0 END) / 60)"
           " AS INTEGER)")

VEHICLE_NORM = (f"upper(translate({strip('vehiculo')}, 'áéíóúÁÉÍÓÚñÑ', 'aeiouAEIOUnN'))")

VEHICLE_CODE = (f"CASE {VEHICLE_NORM} WHEN 'CAMION' THEN 'CM' WHEN 'VAN' THEN 'VN' WHEN 'MOTO' THEN 'MT' END")

PERIOD_START = ("CAST(CASE WHEN day(fecha) >= 25 THEN make_date(year(fecha), month(fecha), 25)"
                " ELSE make_date(year(fecha - INTERVAL 1 MONTH), month(fecha - INTERVAL 1 MONTH), 25) END AS DATE)")

PERIOD_END = f"CAST({PERIOD_START} + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)"
