"""Billing jobs that store their results with the rows they could not price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..plans import billing
from ..session import shared_path
from ..sources.tableset import TableSet

CHARGES, ERRORS = "servicios_especiales", "errores"


def load_special_services(spark: SparkSession, sheet: DataFrame, key: str, table_path: str | None = None) -> DataFrame:
    """Price the consignments of a special-services sheet and return the stored charges.

    The charges replace those at ``table_path``, by default a new folder, and
    rows without an amount are added to the error log beside them. Both are
    published together, and the sheet is read once."""
    charges, _ = billing.special_service_charges(sheet, key)
    load = TableSet(spark, table_path or shared_path(spark, "special-services")).begin()
    load.replace_all(CHARGES, charges)
    stored = load.read(CHARGES, charges.schema)
    load.add(ERRORS, quality.error_records(stored.where("estado = 'error'"), "special_service_charges", F.lit("valor vacío"),
                                           [key, "remesa"]))
    load.publish()
    return stored
