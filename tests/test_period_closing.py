"""Closing billing periods against closing them one after another."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from roadledger import tables as T
from roadledger.functions import dates
from roadledger.jobs import closing as C
from roadledger.plans import settlement as S
from roadledger.plans.shifts import latest_shift_versions
from roadledger.sources.tableset import TableSet

from .conftest import data_root, rows_of_spark

AMOUNTS = ["operacion_id", "fecha", "sector", "total_cobro", "cobro_auxiliar", "cobro_sin_auxiliar", "total_turno"]


@pytest.fixture(scope="module")
def feed(spark):
    """Some months of the sample feed, with shifts that later rows move to another date."""
    folder = os.path.join(data_root(), "sf0.001")
    rows = T.read_table(spark, folder, T.SHIFTS).where("fecha < '2023-05-10'").dropDuplicates(["operacion_id", "cargado_en"])
    moved = (latest_shift_versions(rows).where("operacion_id % 5 = 0")
             .withColumns({"fecha": F.date_add("fecha", 20), "cargado_en": F.col("cargado_en") + F.expr("INTERVAL 12 DAYS")}))
    return rows.unionByName(moved).checkpoint(), T.rate_cards(spark, folder)


def closed_in_turn(shifts, cards, as_of):
    """Settles everything anew at each closing and keeps the shifts of that period."""
    stored = {}
    days = sorted(r[0] for r in shifts.select(F.date_add(dates.period_end("fecha"), 1)).distinct().collect())
    for day in (d for d in days if d < as_of):
        known = latest_shift_versions(shifts.where(F.col("cargado_en") < F.lit(dt.datetime.combine(day, dt.time(11, 30))).cast("timestamp_ntz")))
        period = S.settle(known, cards, day).where(dates.period_end("fecha") == F.lit(day - dt.timedelta(1)))
        for row in period.select(*AMOUNTS).collect():
            stored.setdefault(row["operacion_id"], tuple(row))
    return stored


def test_history_equals_closing_each_period_in_turn(spark, tmp_path, feed):
    (shifts, cards), path, as_of = feed, str(tmp_path / "history"), dt.date(2023, 5, 1)
    C.close_periods(spark, shifts, cards, path, dt.date(2023, 3, 1))
    C.close_periods(spark, shifts, cards, path, as_of)
    found = C.operations(spark, shifts, cards, path, as_of)
    history = {r["operacion_id"]: tuple(r) for r in found.where("origen = 'historico'").select(*AMOUNTS).collect()}
    assert history == closed_in_turn(shifts, cards, as_of)
    live = S.settle(latest_shift_versions(shifts), cards, as_of).where(~F.col("operacion_id").isin(list(history)))
    assert rows_of_spark(found.where("origen = 'vivo'").select(*AMOUNTS)) == rows_of_spark(live.select(*AMOUNTS))
    assert live.count() and found.count() == shifts.select("operacion_id").distinct().count()


def test_stored_periods_never_change(spark, tmp_path, feed):
    (shifts, cards), path, as_of = feed, str(tmp_path / "history"), dt.date(2023, 4, 1)
    assert C.close_periods(spark, shifts, cards, path, as_of) > 0
    before = TableSet(spark, path)
    late = latest_shift_versions(shifts).withColumns(
        {"total_cobro": F.lit(1).cast("decimal(12,2)"), "cargado_en": F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")})
    assert C.close_periods(spark, shifts.unionByName(late), cards, path, as_of) == 0
    assert TableSet(spark, path).pieces == before.pieces
    assert C.close_periods(spark, shifts.unionByName(late), cards, path, dt.date(2023, 5, 1)) > 0
    assert {p for p in before.pieces if p.table == C.HISTORY} < set(TableSet(spark, path).pieces)


def test_rows_at_closing_take_one_shuffle(spark):
    day, at = dt.date(2024, 3, 1), lambda *when: dt.datetime(2024, *when)
    rows = [(1, day, None, at(3, 1)), (1, day, 500, at(3, 2)), (1, day, None, at(3, 2)), (1, day, 400, at(3, 2)),
            (1, day, 600, at(3, 25, 12)), (2, day, None, at(3, 1)), (3, day, 700, at(4, 1))]
    found = C.rows_at_closing(spark.createDataFrame(
        rows, "operacion_id bigint, fecha date, hora_final int, cargado_en timestamp_ntz"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    closing = dt.date(2024, 3, 25)
    assert sorted(map(tuple, found.collect())) == [(1, day, 500, at(3, 2), closing), (2, day, None, at(3, 1), closing)]


def test_the_jvm_can_compile_the_settlement(spark, feed, capsys):
    """Methods of more than 8,000 bytes are interpreted for every shift."""
    shifts, cards = feed
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        S.settle(C.rows_at_closing(shifts), cards, F.col(C.CLOSING_DAY)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
