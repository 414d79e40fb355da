"""Child rows from lists held in one column: JSON arrays in form payloads.

A payload column holds a JSON array of scalars (work order numbers) or of
objects (contacts, dependants, people with a role). ``from_json`` with an
explicit schema parses it inside the scan stage and ``posexplode`` emits one
row per element with its position, so a payload never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, _parse_datatype_string

from ..functions import text


def explode_json_children(df: DataFrame, key, col: str, element: str | StructType = "string",
                          skip_blank: bool = True, date_fields=(), date_format: str = "yyyy-MM-dd") -> DataFrame:
    """One row per element of the JSON array in ``col``: (key..., posicion, value or fields).

    ``element`` is the element type (``"string"`` or a struct DDL such as
    ``"cc string, rol string, fecha string"``). Positions count from 1 over
    the whole array. For scalars ``skip_blank`` drops blank entries; each
    value is stripped. For objects, ``date_fields`` are read as dates with
    empty text (or unreadable text) giving NULL. Unparseable payloads give
    no rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    etype = element if isinstance(element, StructType) else _parse_datatype_string(element)
    parsed = F.from_json(F.col(col), ArrayType(etype))
    rows = df.select(*keys, F.posexplode(parsed).alias("__pos", "__item"))
    pos = (F.col("__pos") + 1).cast("int").alias("posicion")
    if isinstance(etype, StringType):
        out = rows.select(*keys, pos, text.strip_ws("__item").alias("valor"))
        return out.filter(F.col("valor") != "") if skip_blank else out
    fields = []
    for f in etype.fields:
        c = F.col(f"__item.{f.name}")
        if f.name in date_fields:
            c = F.try_to_timestamp(F.nullif(text.strip_ws(c), F.lit("")), F.lit(date_format)).cast("date")
        fields.append(c.alias(f.name))
    return rows.select(*keys, pos, *fields)
