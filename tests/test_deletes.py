"""Deletes that follow relations over several levels."""

import pytest

from roadledger.operators.changes import Relation, delete_rows

KEYS = {"depot": "depot", "vehicle": "plate", "shift": "shift", "invoice": "invoice", "note": "note"}
RELATIONS = [Relation("depot", "vehicle", "depot", "cascade"), Relation("vehicle", "shift", "plate", "cascade"),
             Relation("shift", "shift", "follows", "cascade"), Relation("shift", "invoice", "shift", "restrict"),
             Relation("shift", "note", "shift", "set_null")]


@pytest.fixture
def tables(spark):
    return {"depot": spark.createDataFrame([(1,), (2,), (3,)], "depot int"),
            "vehicle": spark.createDataFrame([("A", 1), ("B", 1), ("C", 2), ("D", None)], "plate string, depot int"),
            # Shifts 13 and 14 follow each other in a circle.
            "shift": spark.createDataFrame([(10, "A", None), (11, "C", None), (12, "D", 10), (13, "D", 14), (14, "B", 13), (15, None, None)],
                                           "shift int, plate string, follows int"),
            "invoice": spark.createDataFrame([(100, 11), (101, None)], "invoice int, shift int"),
            "note": spark.createDataFrame([(7, 12), (8, 11), (9, None)], "note int, shift int")}


def test_three_levels_with_every_rule(spark, tables):
    after, blocked = delete_rows(tables, KEYS, RELATIONS, "depot", spark.createDataFrame([(1,), (2,), (9,), (None,)], "depot int"))
    # Depot 2 stays with all it has, since one of its shifts is invoiced.
    assert [r["depot"] for r in blocked.collect()] == [2]
    assert sorted(r["depot"] for r in after["depot"].collect()) == [2, 3]
    assert sorted(r["plate"] for r in after["vehicle"].collect()) == ["C", "D"]
    assert sorted(r["shift"] for r in after["shift"].collect()) == [11, 15]
    assert after["invoice"].count() == 2
    assert {tuple(r) for r in after["note"].collect()} == {(7, None), (8, 11), (9, None)}


def test_unknown_rules_are_refused(tables):
    with pytest.raises(ValueError):
        delete_rows(tables, KEYS, [Relation("depot", "vehicle", "depot", "ignore")], "depot", tables["depot"])
