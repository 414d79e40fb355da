"""Per-shift arithmetic: worked minutes and hours, crew and piece counts.

Hours are kept as decimals. Minutes are whole and truncated toward zero, as
the operations system counts them; every division by 60 is done on decimals
so that rounding happens once, where the business rule says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, is_blank

SECONDS_PER_DAY = 86400


def worked_minutes(start="hora_inicio", end="hora_final", next_day="cierre_dia_siguiente") -> Column:
    """Whole minutes from start to end (+24 h when the shift closes next day)."""
    span = _col(end) - _col(start) + F.when(_col(next_day), F.lit(SECONDS_PER_DAY)).otherwise(F.lit(0))
    # Integral seconds: the cast truncates toward zero exactly.
    return (span / F.lit(60)).cast("int")


def minutes_as_hours(minutes) -> Column:
    """Minutes / 60 as an exact-enough decimal (11 fractional digits)."""
    return _col(minutes).cast("decimal(10,0)") / F.lit(60).cast("decimal(2,0)")


def gross_hours(minutes, scale: int = 2) -> Column:
    return F.round(minutes_as_hours(minutes), scale)


def net_hours(minutes, idle="horas_no_operativas", scale: int = 2) -> Column:
    """round(minutes / 60 - idle, scale); NULL idle gives NULL."""
    return F.round(minutes_as_hours(minutes) - _col(idle), scale)


def lunch_adjusted_minutes(minutes) -> Column:
    """Gross minutes with the lunch rule: up to 8 h as is, 8 h between 8 and 9 h,
    one hour less above 9 h."""
    m = _col(minutes)
    return F.when(m <= 480, m).when(m <= 540, F.lit(480)).when(m > 540, m - 60)


def helper_count(aux1="cc_aux_1", aux2="cc_aux_2") -> Column:
    """Number of helper ids that are present and not blank (0 to 2).

    Spark evaluates a projection that filters an array apart from the joins
    around it. With them, the reports and the settlement would become methods
    too long for the JVM to compile."""
    return F.size(F.filter(F.array(_col(aux1), _col(aux2)), lambda helper: ~is_blank(helper)))


def deliveries(sent="cantidad_envios", returned="cantidad_devoluciones") -> Column:
    return _col(sent) - _col(returned)


def pickups(requested="cantidad_recolecciones", missed="cantidad_no_recogidos") -> Column:
    return _col(requested) - _col(missed)


def pieces() -> Column:
    return deliveries() + pickups()


def kilometres(start="km_inicial", end="km_final") -> Column:
    """End minus start odometer, each NULL counted as 0; may be negative."""
    zero = F.lit(0).cast("decimal(12,4)")
    return (F.coalesce(_col(end), zero) - F.coalesce(_col(start), zero)).cast("decimal(13,4)")


def unset(c) -> Column:
    """A money target that a pricing step may still write: NULL or 0."""
    c = _col(c)
    return c.isNull() | (c == 0)
