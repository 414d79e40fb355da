"""Reading the warehouse's input tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHIFTS = "shifts"
HOURLY_RATES = "hourly_rates"
PIECE_RATES = "piece_rates"
PAY_METHODS = "pay_methods"
FREIGHT_RATES = "freight_rates"
PRODUCTIVITY_BANDS = "productivity_bands"
DELIVERY_RATES = "delivery_rates"
MONTHLY_RATES = "monthly_rates"
COMPANY_PARAMS = "company_params"
MANIFESTS = "manifests"
VEHICLE_FEED = "vehicle_feed"
FLEET_DOCS = "fleet_docs"
REGISTRY = "registry"
DIMENSIONS = "dimensions"
OFFICE_FORMS = "office_forms"
API_PAGES = "api_pages"

RATE_CARDS = (HOURLY_RATES, PIECE_RATES, PAY_METHODS, FREIGHT_RATES,
              PRODUCTIVITY_BANDS, DELIVERY_RATES, MONTHLY_RATES, COMPANY_PARAMS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def rate_cards(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All pricing cards and parameters, keyed by table name."""
    return read_tables(spark, folder, RATE_CARDS)
