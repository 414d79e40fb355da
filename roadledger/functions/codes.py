"""Composite business codes built from other columns, as native Column expressions.

Every builder concatenates with NULL propagation: a code with a missing
part is NULL rather than a shortened code that could collide with another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import BAND_VEHICLE_PREFIX, _col, map_codes, normalize_key_text

# Uniform item types and the two letters their stock lots carry; any other
# type is 'X'.
UNIFORM_TYPE_CODES = {"Camisa": "CA", "Pantalón": "PA", "Botas": "BO", "Buso": "BU", "Camiseta": "CM"}
UNKNOWN_TYPE_CODE = "X"
LOT_TIME_FORMAT = "yyMMddHHmmss"


def _text(c) -> Column:
    return _col(c).cast("string")


def route_rule(origin_code, destination_code, driver, concept, tonnage) -> Column:
    """Freight rule name: ``ORIG-DEST`` followed by driver, concept and tonnage, unseparated."""
    return F.concat(_text(origin_code), F.lit("-"), _text(destination_code), _text(driver), _text(concept),
                    _text(tonnage))


def uniform_type_code(item_type) -> Column:
    return map_codes(_col(item_type), UNIFORM_TYPE_CODES, UNKNOWN_TYPE_CODE)


def lot_code(type_code, ts) -> Column:
    """Stock lot: 'L', the type code and the time as yyMMddHHmmss."""
    return F.concat(F.lit("L"), _text(type_code), F.date_format(_col(ts), LOT_TIME_FORMAT))


def band_key(vehicle, model) -> Column:
    """Productivity band key: vehicle prefix (CM for trucks, VAN, MOTO; other
    text as it is) plus the last three letters of the pay model."""
    v = normalize_key_text(vehicle)
    prefix = F.coalesce(map_codes(v, BAND_VEHICLE_PREFIX), v)
    return F.concat(prefix, F.lit(" "), F.right(_col(model), F.lit(3)))


def prefix_code(c, n: int = 7) -> Column:
    """The first ``n`` characters, as contract types are read from contract codes."""
    return F.left(_col(c), F.lit(n))
