"""Versioned tables and report export round trips."""

import datetime as dt
import decimal
import os
import tempfile

import pytest

from roadledger.sources import store


def _rows(spark):
    # Made-up route names with quotes, separators, line breaks and edge spaces.
    data = [(1, dt.date(2024, 1, 5), 'Ruta "Norte", tramo 1', decimal.Decimal("10.50")),
            (2, dt.date(2024, 1, 6), "línea\ncon salto", None),
            (3, None, "", decimal.Decimal("0.00")),
            (4, dt.date(2024, 2, 1), None, decimal.Decimal("-3.25")),
            (5, dt.date(2024, 2, 1), "  espacios  ", decimal.Decimal("99999.99")),
            (5, dt.date(2024, 2, 1), "  espacios  ", decimal.Decimal("99999.99"))]
    return spark.createDataFrame(data, "operacion_id long, fecha date, nombre_ruta string, total_cobro decimal(12,2)")


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_export_reads_back_the_same_rows(spark, fmt):
    df = _rows(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    store.export_report(df, path, fmt)
    back = store.read_report(spark, path, df.schema, fmt)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_versions_publish_only_complete_writes(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="table-"), "shifts")
    df = _rows(spark)
    v1 = store.write_version(df, table, ("fecha",))
    # A folder without Spark's commit marker stands for a write that failed half way.
    os.makedirs(os.path.join(store.version_path(table, v1 + 1), "fecha=2024-01-05"))
    assert store.list_versions(spark, table) == [v1]
    v3 = store.write_version(df.filter("operacion_id < 3"), table, ("fecha",))
    assert v3 == v1 + 2
    assert store.read_version(spark, table).count() == 2
    assert store.read_version(spark, table, v1).count() == df.count()
    with pytest.raises(Exception):
        store.write_version(df, table, ("fecha",), version=v1)


def test_settling_the_published_table_equals_settling_the_feed_without_a_shift_shuffle(spark, small_dir):
    from roadledger.jobs import io, settlement

    from .conftest import rows_of_spark

    table = os.path.join(tempfile.mkdtemp(prefix="published-"), "shifts")
    io.publish_shift_table(spark, small_dir, table)
    published = settlement.settle_published(spark, small_dir, table)
    fed = settlement.settle_shifts(spark, small_dir)
    assert published.columns == fed.columns
    assert rows_of_spark(published) == rows_of_spark(fed)
    plan = published._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(operacion_id" not in plan
