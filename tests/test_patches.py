"""Field patches against a plain replay of the requests in order."""

import random

import pytest

from roadledger.operators.changes import apply_patches

FIELDS = ["placa", "ayudante", "fin"]


def replay(rows, patches, mode):
    """Each patched key after its patches, applied one by one."""
    after = {}
    for key in {p["id"] for p in patches}:
        if key not in rows:
            after[key] = ("not_found", None, None, None)
            continue
        state, shut = dict(rows[key]), mode == "once" and rows[key]["fin"] is not None
        for p in sorted((p for p in patches if p["id"] == key), key=lambda p: p["seq"]):
            if mode == "once" and state["fin"] is not None:
                continue
            for f in FIELDS:
                if mode == "replace" or p[f] is not None:
                    state[f] = p[f]
            if mode != "replace" and p["borrar"]:
                state["ayudante"] = None
        status = "rejected" if shut else "unchanged" if state == rows[key] else "updated"
        after[key] = (status, *(state[f] for f in FIELDS))
    return after


@pytest.mark.parametrize("mode", ["coalesce", "replace", "once"])
def test_patches_equal_a_replay(spark, mode):
    rng = random.Random(4)
    value = lambda *options: rng.choice([None, None, *options])
    rows = {i: {"placa": value("A", "B"), "ayudante": value("x", "y"), "fin": value(5)} for i in range(60)}
    patches = [{"id": rng.randrange(75), "seq": seq, "placa": value("A", "B", "C"), "ayudante": value("x", "z"), "fin": value(5, 6),
                "borrar": rng.choice([None, False, False, True])} for seq in range(260)]
    target = spark.createDataFrame([(i, *r.values()) for i, r in rows.items()], "id int, placa string, ayudante string, fin int")
    sent = spark.createDataFrame([tuple(p.values()) for p in patches], "id int, seq int, placa string, ayudante string, fin int, borrar boolean")
    options = {"replace": {}, "coalesce": {"clear": {"ayudante": "borrar"}}, "once": {"clear": {"ayudante": "borrar"}, "closed_by": "fin"}}
    got = apply_patches(target, sent, "id", FIELDS, "seq", mode, **options[mode]).collect()
    found = {r.id: tuple(r)[1:] for r in got}
    assert found == replay(rows, patches, mode) and len(got) == len(found)
    assert {s for s, *_ in found.values()} >= ({"rejected", "updated"} if mode == "once" else {"not_found", "updated"})


def test_options_that_do_not_fit_the_mode(spark):
    rows = spark.createDataFrame([(1, None, None, None)], "id int, placa string, ayudante string, fin int")
    for mode, options in (("once", {}), ("coalesce", {"closed_by": "fin"}), ("replace", {"clear": {"fin": "x"}}), ("other", {})):
        with pytest.raises(ValueError):
            apply_patches(rows, rows, "id", FIELDS, "id", mode, **options)
