"""API pages against Python's JSON parser, and running costs against sums by hand."""

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from roadledger import tables as T
from roadledger.jobs import fleet
from roadledger.plans import running_costs as R
from roadledger.sources.tableset import TableSet

from .conftest import data_root

PAGES = "pagina_id long, endpoint string, consultado_en timestamp_ntz, cuerpo string"


def number(value, digits):
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value) or type(value) in (int, float):
        return round(Decimal(str(value)), digits)


def records(pages):
    """The last version of each record, with the numbers of bad pages and items."""
    found, bad = {}, 0
    for page in pages:
        try:
            body = json.loads(page["cuerpo"] or "")
        except ValueError:
            body = None
        if not isinstance(body, (list, dict)):
            bad += 1
            continue
        for at, item in enumerate(body if isinstance(body, list) else [body]):
            if not isinstance(item, dict) or type(item.get("number")) is not int:
                bad += 1
                continue
            day = re.match(r"\d{4}-\d\d-\d\d", item.get("date") or "")
            odometer = number(item.get("odometer"), 0)
            row = (item.get("vehicleCode"), day and dt.date.fromisoformat(day[0]), number(item.get("totalCost"), 2),
                   number(item.get("volume"), 2), None if odometer is None else int(odometer), (item.get("vendor") or {}).get("name"))
            key, order = (page["endpoint"], item["number"]), (page["consultado_en"], page["pagina_id"], at)
            if key not in found or found[key][0] < order:
                found[key] = (order, row)
    return {key: row for key, (_, row) in found.items()}, bad


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_records_and_costs_match_plain_parsing(spark, tmp_path, which):
    folder = os.path.join(data_root(), which)
    expected, bad = records(T.read_table(spark, folder, T.API_PAGES).collect())
    loaded = fleet.load_api_pages(spark, folder, str(tmp_path / "api"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in loaded.collect()} == expected
    assert TableSet(spark, str(tmp_path / "api")).read("errores", "operacion string").count() == bad

    rows = defaultdict(list)
    for (endpoint, _), (plate, day, cost, volume, odometer, _) in expected.items():
        if plate and plate.strip() and day:
            start = (day.replace(day=1) if day.day >= 25 else (day.replace(day=1) - dt.timedelta(1))).replace(day=25)
            rows[plate.strip().upper(), start].append((endpoint, cost or 0, volume or 0, odometer))
    found = {(r["placa"], r["period_start"]): r for r in fleet.fleet_running_costs(spark, folder).collect()}
    assert found.keys() == rows.keys()
    for (plate, start), entries in rows.items():
        row = found[plate, start]
        assert row["combustible"] == sum(e[1] for e in entries if e[0] == R.FUEL)
        assert row["mantenimiento"] == sum(e[1] for e in entries if e[0] == R.WORK_ORDERS)
        assert row["galones"] == sum(e[2] for e in entries)
        readings = [(s, e[3]) for (p, s), es in rows.items() if p == plate for e in es if e[3] is not None]
        upto, before = ([o for s, o in readings if s <= start], [o for s, o in readings if s < start])
        assert row["km"] == (max(upto) - max(before) if before else None)


def test_pages_with_anything_behind_the_first_value_are_malformed(spark):
    good = ['[{"number": 1}, 5, {"number": "2"}]', ' {"number": 3, "totalCost": "1e5", "date": "never"} \n', "[]"]
    bad = [None, "", "null", '"text"', '{"number": 1} more', '{"number": 1}{"number": 2}', '[{"number": 1}],[2]', '[{"number": 1}',
           '{"number": 1}}', "<html></html>"]
    pages = spark.createDataFrame([(i, "work-orders/", dt.datetime(2024, 1, 1), body) for i, body in enumerate(good + bad)], PAGES)
    parsed = R.parsed_pages(pages)
    assert {r[0] for r in parsed.where("items IS NOT NULL").select("pagina_id").collect()} == {0, 1, 2}
    assert {tuple(r)[1:5] for r in R.latest_records(R.page_items(parsed)).collect()} == {(1, None, None, None), (3, None, None, None)}
