"""Fleet jobs against their reference SQL on the sample and odd tables."""

import pytest

from roadledger.jobs import fleet as J
from roadledger.sources.tableset import TableSet

from .conftest import assert_same, duck

CASES = [
    (J.clean_feed_cells, J.CLEAN_FEED_SQL),
    (J.drop_test_records, J.DROP_TEST_SQL),
    (J.collapse_vehicle_feed, J.COLLAPSE_FEED_SQL),
    (J.unlisted_plates, J.UNLISTED_PLATES_SQL),
    (J.ingest_fleet_docs, J.FLEET_DOCS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)


def test_drop_test_records_reports_removed_rows(spark, small_dir, tmp_path):
    kept = J.drop_test_records(spark, small_dir, str(tmp_path / "feed")).count()
    total = duck(small_dir).execute("SELECT COUNT(*) FROM vehicle_feed").fetchone()[0]
    removed = TableSet(spark, str(tmp_path / "feed")).read(J.LOADS, "operacion string, eliminadas long").collect()
    assert [tuple(r) for r in removed] == [("drop_test_records", total - kept)] and total > kept


def test_a_feed_without_the_marker_column_keeps_all_rows(spark):
    from pyspark.sql import Observation

    from roadledger.plans import fleet as FL
    removed = Observation()
    assert FL.drop_test_records(spark.range(3).toDF("fila"), observation=removed).count() == 3 and removed.get == {"removed": 0}


def test_a_second_load_replaces_the_fleet_table(spark, small_dir, tmp_path):
    path = str(tmp_path / "fleet")
    first = J.ingest_fleet_docs(spark, small_dir, path)
    assert J.ingest_fleet_docs(spark, small_dir, path).exceptAll(first).isEmpty()
    assert TableSet(spark, path).read("vehiculos", first.schema).count() == first.count() > 0


def test_cleaning_twice_equals_cleaning_once(spark, odd_dir):
    from roadledger.plans import fleet as FL
    feed = spark.read.parquet(f"{odd_dir}/vehicle_feed.parquet")
    once = FL.clean_cells(feed, FL.FEED_TEXT_COLUMNS)
    twice = FL.clean_cells(once, FL.FEED_TEXT_COLUMNS)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_vehicle_classes_follow_trailer_rule(spark):
    from roadledger.plans import fleet as FL
    rows = [("PATINETA", "hino", "500 sg1af7b"), ("patineta", "Renault", "MIDLUM 280"), ("PATINETA", "x", "y"),
            ("tractocamion", "a", "b"), ("GRUA", "a", "b"), (None, None, None)]
    df = spark.createDataFrame(rows, "typeName string, brandName string, lineName string")
    got = [r[0] for r in df.select(FL.vehicle_class()).collect()]
    assert got == [10, 9, 13, 11, 13, 13]


def test_sync_is_idempotent(spark, small_dir):
    from roadledger.plans import fleet as FL
    feed = spark.read.parquet(f"{small_dir}/vehicle_feed.parquet")
    empty = FL.empty_fleet_tables(spark)
    first = FL.sync_vehicle_feed(feed, empty["vehicles"], empty["people"], empty["links"], "2025-01-01")
    stored = {k: (v.drop("action") if "action" in v.columns else v) for k, v in first.items()}
    again = FL.sync_vehicle_feed(feed, stored["vehicles"], stored["people"], stored["links"], "2025-01-01")
    actions = {r["action"] for r in again["vehicles"].select("action").distinct().collect()}
    assert actions <= {"same"}
