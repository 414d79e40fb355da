"""The SQL surface: tables and reports as temporary views, text functions as SQL functions.

Analysts query the warehouse with SQL; registering a DataFrame as a view
costs nothing (it stays a lazy plan), and the SQL functions are SQL-bodied,
so Catalyst inlines them and they run inside generated code like any
built-in expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import ACUTE_VOWELS, ENYE, PLAIN_ENYE, PLAIN_VOWELS

# SQL functions: remove_accents folds the acute vowels, replace_enye the enye,
# login_name builds a login from a first name and a surname.
FUNCTIONS = {
    "remove_accents": (
        "CREATE OR REPLACE TEMPORARY FUNCTION remove_accents(texto STRING) RETURNS STRING "
        f"RETURN translate(texto, '{ACUTE_VOWELS}', '{PLAIN_VOWELS}')"),
    "replace_enye": (
        "CREATE OR REPLACE TEMPORARY FUNCTION replace_enye(texto STRING) RETURNS STRING "
        f"RETURN translate(texto, '{ENYE}', '{PLAIN_ENYE}')"),
    "login_name": (
        "CREATE OR REPLACE TEMPORARY FUNCTION login_name(nombre STRING, apellido STRING) RETURNS STRING "
        f"RETURN lower(translate(concat(apellido, left(nombre, 1)), '{ACUTE_VOWELS}{ENYE}', "
        f"'{PLAIN_VOWELS}{PLAIN_ENYE}'))"),
}


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose each DataFrame under its name as a temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def register_functions(spark: SparkSession) -> list[str]:
    """Make the text functions callable from SQL in this session."""
    for ddl in FUNCTIONS.values():
        spark.sql(ddl)
    return sorted(FUNCTIONS)
