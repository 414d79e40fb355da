"""The shift stream against the batch settlement: late rows, moved shifts, ended periods and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadledger import tables as T
from roadledger.plans import settlement as S
from roadledger.plans.shifts import latest_shift_versions
from roadledger.sources import store
from roadledger.sources.tableset import TableSet
from roadledger.streaming import shifts as stream

from .conftest import data_root, rows_of_spark


@pytest.fixture
def feed(spark):
    """The sample feed with cards, and a sector with a monthly fee for the shifts of one depot."""
    folder = os.path.join(data_root(), "sf0.001")
    cards = T.rate_cards(spark, folder)
    monthly = cards["pay_methods"].where("metodo_pago = 'MENSUALIDAD'").join(cards["monthly_rates"].where("valor_cobro > 0"), "sector")
    sector = monthly.agg(F.min("sector")).first()[0]
    rows = T.read_table(spark, folder, T.SHIFTS).withColumn("total_cobro", F.lit(None).cast("decimal(12,2)"))
    return rows.withColumn("sector", F.when(F.col("estacion") == 3, sector).otherwise(F.col("sector"))), cards, sector


def equal_to_batch(spark, path, rows, cards, as_of):
    batch = S.settle(latest_shift_versions(rows), cards, as_of)
    return rows_of_spark(stream.current_priced(spark, path, rows.schema)) == rows_of_spark(batch.select(*rows.columns))


def test_stream_prices_the_groups_that_shifts_leave_and_periods_that_end(spark, tmp_path, feed):
    rows, cards, sector = feed
    # Rows that tie on load time differ in nothing that is compared.
    rows, path = latest_shift_versions(rows).checkpoint(), str(tmp_path / "tables")
    stream.price_ended_periods(spark, path, rows.schema, cards, "2024-03-01")
    stream.merge_batch(spark, path, rows, cards, "2024-03-01")
    assert equal_to_batch(spark, path, rows, cards, "2024-03-01")

    # No new rows, but ten more periods have ended.
    stream.price_ended_periods(spark, path, rows.schema, cards, "2025-01-01")
    assert equal_to_batch(spark, path, rows, cards, "2025-01-01")

    # One day's shifts of the monthly sector move away, which raises the share of those that stay.
    day = rows.where((F.col("sector") == sector) & F.col("hora_final").isNotNull()).agg(F.min("fecha")).first()[0]
    moved = (rows.where((F.col("sector") == sector) & (F.col("fecha") == day))
             .withColumns({"sector": F.lit("S-OTHER"), "cargado_en": F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz")}))
    before = stream.current_priced(spark, path, rows.schema).where(F.col("sector") == sector).agg(F.max("total_cobro")).first()
    stream.merge_batch(spark, path, moved, cards, "2025-01-01")
    assert equal_to_batch(spark, path, rows.unionByName(moved), cards, "2025-01-01")
    assert before[0] is not None


def test_a_replay_changes_nothing_and_a_batch_rewrites_only_its_parts(spark, tmp_path, feed):
    rows, path = latest_shift_versions(feed[0]).checkpoint(), str(tmp_path / "tables")
    stream.merge_batch(spark, path, rows)
    first = TableSet(spark, path)
    stream.merge_batch(spark, path, rows)
    assert TableSet(spark, path).version == first.version == 1

    one = rows.limit(1).withColumns({"placa": F.lit("NEW001"), "cargado_en": F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz")})
    stream.merge_batch(spark, path, one)
    second = TableSet(spark, path)
    changed = {p for p in second.pieces if p.table == stream.CURRENT} - set(first.pieces)
    assert len(changed) == 1
    assert second.read(stream.CURRENT, rows.schema).count() == rows.count()
    log = stream.audit_log(spark, path).where("evento = 'UPDATE'").collect()
    assert [(r["campo_afectado"], r["valor_nuevo"]) for r in log] == [("placa", "NEW001")]

    # A load that fails before it is published leaves the tables as they were.
    load = second.begin()
    load.add(stream.AUDIT, stream.audit_log(spark, path))
    assert TableSet(spark, path).pieces == second.pieces
    assert store.list_versions(spark, second.listing) == [1, 2]


def test_a_merge_moves_the_rows_once(spark, tmp_path, feed):
    rows, path = feed[0], str(tmp_path / "tables")
    stream.merge_batch(spark, path, rows)
    load = TableSet(spark, path).begin()
    later = rows.withColumn("cargado_en", F.col("cargado_en") + F.expr("INTERVAL 1 YEAR"))
    parts = stream.changed_parts(later, load)
    assert parts == sorted({piece.part for piece in load.pieces if piece.table == stream.CURRENT})
    plan = stream.merged_shifts(later, load, parts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_pricing_does_not_shuffle_the_shifts(spark, tmp_path, feed):
    rows, cards, _ = feed
    path = str(tmp_path / "tables")
    stream.merge_batch(spark, path, rows)
    priced = S.settle(stream.current_table(spark, path, rows.schema), cards, "2025-01-01")
    assert "SortMergeJoin" not in priced._jdf.queryExecution().executedPlan().toString()
