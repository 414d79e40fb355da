"""Shift-table jobs against their reference SQL on the sample and odd tables."""

import pytest

from roadledger.jobs import shifts as J

from .conftest import assert_same, duck

CASES = [
    (J.latest_shift_versions, J.LATEST_SHIFT_VERSIONS_SQL),
    (J.billing_period, J.BILLING_PERIOD_SQL),
    (J.shift_hours, J.SHIFT_HOURS_SQL),
    (J.shift_metrics, J.SHIFT_METRICS_SQL),
    (J.date_labels, J.DATE_LABELS_SQL),
    (J.fold_accents, J.FOLD_ACCENTS_SQL),
    (J.to_local_time, J.LOCAL_TIME_SQL),
    (J.lookback_filter, J.LOOKBACK_SQL),
    (J.apply_shift_defaults, J.SHIFT_DEFAULTS_SQL),
    (J.active_days, J.ACTIVE_DAYS_SQL),
    (J.top_sectors, J.TOP_SECTORS_SQL),
    (J.distinct_routes, J.DISTINCT_ROUTES_SQL),
    (J.load_shift_batch, J.WORK_ORDER_ITEMS_SQL),
    (J.operations_reconciliation, J.RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)
