"""Calendar functions: billing periods, labels, ages, deadlines and time zones."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Spanish month names, January to December, used to label billing periods.
MONTH_NAMES_ES = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
                  "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre")
# Three-letter Spanish month abbreviations, January to December.
MONTH_ABBR_ES = ("ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC")

# The company's local time zone for log times.
LOCAL_TZ = "America/Bogota"


def as_date_lit(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def period_start(d, cutoff: int = 25) -> Column:
    """Start of the billing period holding ``d``: the ``cutoff``-th of its month
    when the day is at least ``cutoff``, else that day of the previous month."""
    return F.date_add(F.trunc(F.date_sub(_col(d), cutoff - 1), "MM"), cutoff - 1)


def period_end(d, cutoff: int = 25) -> Column:
    """Last day of the billing period holding ``d`` (the day before the next cutoff)."""
    return F.date_sub(F.add_months(period_start(d, cutoff), 1), 1)


def month_name_es(d) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_ES]), F.month(_col(d)))


def month_abbr_es(d) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR_ES]), F.month(_col(d)))


def billing_month(d, cutoff: int = 25) -> Column:
    """Spanish name of the month in which the billing period of ``d`` closes."""
    return month_name_es(period_end(d, cutoff))


def clock_label(secs) -> Column:
    """Seconds since midnight as 'hh:mm AM' / 'hh:mm PM'; seconds are dropped."""
    s = _col(secs)
    hour24 = F.pmod(F.floor(s / 3600), 24).cast("int")
    minute = F.floor(F.pmod(s, 3600) / 60).cast("int")
    hour12 = F.pmod(hour24 + 11, 12) + 1
    half = F.when(hour24 < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(s.isNotNull(), F.format_string("%02d:%02d %s", hour12, minute, half))


def to_local_time(ts, tz: str = LOCAL_TZ) -> Column:
    """A UTC wall time (timestamp without zone) as the wall time of ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def age_years(birth, as_of) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    The year difference, minus one when as_of's (month, day) falls before
    birth's; a 29 February birthday is reached on 1 March in common years.
    """
    b, a = _col(birth), as_date_lit(as_of)
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def deadline_end(start, days) -> Column:
    return F.date_add(_col(start), _col(days))


def days_left(end, as_of) -> Column:
    """Days from ``as_of`` to ``end``, floored at zero; NULL when ``end`` is NULL."""
    e = _col(end)
    return F.when(e.isNotNull(), F.greatest(F.datediff(e, as_date_lit(as_of)), F.lit(0))).cast("int")


def deadline_status(left) -> Column:
    """'Vigente' while days remain, else 'Vencido' (also for NULL)."""
    return F.when(_col(left) > 0, F.lit("Vigente")).otherwise(F.lit("Vencido"))


def within_lookback(d, as_of, days: int) -> Column:
    """``as_of - days <= d <= as_of``; NULL dates fail."""
    a = as_date_lit(as_of)
    return _col(d).between(F.date_sub(a, days), a)
