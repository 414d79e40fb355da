"""Month-end closing: the settled shifts of an ended billing period are stored once and never computed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from .. import tables as T
from ..functions import dates
from ..operators.ranking import latest_per_key
from ..plans import settlement as S
from ..plans.shifts import KEY, latest_order, latest_shift_versions
from ..session import shared_path
from ..sources.tableset import TableSet
from .settlement import AS_OF

HISTORY, CLOSED_UNTIL = "historico", "cerrado_hasta"
CLOSING_DAY = "dia_cierre"
# Time of day at which a period is closed.
CLOSING_TIME = "11:30:00"


def rows_at_closing(shifts: DataFrame) -> DataFrame:
    """The feed rows that were current when their own billing period closed,
    with the closing day: the day after the period's end.

    A row is current from its loading until the shift's next row is loaded. So
    all periods are found in one pass, each with what was known at its closing.
    Of rows loaded at the same time only the preferred one is followed by a later
    loading; the others are followed at once and never current."""
    closes = F.to_timestamp_ntz(F.concat_ws(" ", F.col(CLOSING_DAY).cast("string"), F.lit(CLOSING_TIME)))
    following = F.lag("cargado_en").over(Window.partitionBy(KEY).orderBy(*latest_order()))
    return (shifts.withColumns({CLOSING_DAY: F.date_add(dates.period_end("fecha"), 1), "__next": following})
            .where((F.col("cargado_en") < closes) & (F.col("__next").isNull() | (F.col("__next") >= closes))).drop("__next"))


def close_periods(spark: SparkSession, shifts: DataFrame, cards: dict[str, DataFrame], table_path: str, as_of) -> int:
    """Store the settled shifts of every period that has closed before
    ``as_of`` and isn't stored yet; return how many shifts were added.

    Each period is settled from what was known at its closing. A shift that an
    earlier period holds is not stored again, and stored rows never change."""
    as_of = S.as_of_date(as_of)
    load = TableSet(spark, table_path).begin()
    until = load.read(CLOSED_UNTIL, "fecha date").agg(F.max("fecha")).first()[0]
    if until is not None and until >= as_of:
        return 0
    due = rows_at_closing(shifts).where(F.col(CLOSING_DAY) < F.lit(as_of))
    if until is not None:
        due = due.where(F.col(CLOSING_DAY) >= F.lit(until))
    schema = history_schema(shifts.schema)
    stored = load.read(HISTORY, schema)
    first = latest_per_key(due.join(stored.select(KEY), KEY, "left_anti"), KEY, [F.col(CLOSING_DAY)])
    settled = S.settle(first, cards, F.col(CLOSING_DAY), days=S.active_days(due))
    load.add(HISTORY, settled.select(*schema.names))
    load.replace_all(CLOSED_UNTIL, spark.createDataFrame([(as_of,)], "fecha date"))
    load.publish()
    return load.read(HISTORY, schema).count() - stored.count()


def history_schema(shifts: StructType) -> StructType:
    return StructType([*shifts.fields, StructField(CLOSING_DAY, DateType())])


def operations(spark: SparkSession, shifts: DataFrame, cards: dict[str, DataFrame], table_path: str, as_of) -> DataFrame:
    """Every shift once, with ``origen``: as its closed period stored it
    ('historico'), or settled now ('vivo'). Only live shifts are priced."""
    stored = TableSet(spark, table_path).read(HISTORY, history_schema(shifts.schema)).drop(CLOSING_DAY)
    current = latest_shift_versions(shifts)
    live = S.settle(current.join(stored.select(KEY), KEY, "left_anti"), cards, as_of, days=S.active_days(current))
    return stored.withColumn("origen", F.lit("historico")).unionByName(live.withColumn("origen", F.lit("vivo")))


def close_billing_periods(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, table_path: str | None = None) -> DataFrame:
    """Close the periods that have ended and return history and live shifts together.

    The history lies at ``table_path``, by default a new one in the shared checkpoint folder."""
    table_path = table_path or shared_path(spark, "closed-periods")
    shifts, cards = T.read_table(spark, tables_dir, T.SHIFTS), T.rate_cards(spark, tables_dir)
    close_periods(spark, shifts, cards, table_path, as_of)
    return operations(spark, shifts, cards, table_path, as_of).select(
        KEY, "origen", "fecha", dates.period_start("fecha").alias("period_start"), "estacion", "sector", "total_cobro",
        "cobro_auxiliar", "cobro_sin_auxiliar", "total_turno")
