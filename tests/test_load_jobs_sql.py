"""Incremental-load jobs against their reference SQL on the sample and odd tables."""

import pytest

from roadledger.jobs import loads as J

from .conftest import assert_same, duck

CASES = [
    (J.validate_shifts, J.VALIDATION_SQL),
    (J.apply_shift_patches, J.PATCHES_SQL),
    (J.assign_shift_ids, J.SHIFT_IDS_SQL),
    (J.period_sequence_ids, J.PERIOD_CODES_SQL),
    (J.insert_if_absent, J.INSERT_IF_ABSENT_SQL),
    (J.audit_row_events, J.ROW_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)
