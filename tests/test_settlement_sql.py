"""Settlement jobs against their reference SQL on the sample tables."""

import pytest

from roadledger.jobs import settlement as J

from .conftest import assert_same, duck

CASES = [
    (J.charge_hourly, J.HOURLY_CHARGES_SQL),
    (J.charge_by_depot_period, J.HOURLY_CHARGES_BY_DEPOT_PERIOD_SQL),
    (J.charge_per_piece, J.PIECE_CHARGES_SQL),
    (J.charge_per_delivery, J.DELIVERY_CHARGES_SQL),
    (J.charge_monthly, J.MONTHLY_CHARGES_SQL),
    (J.charge_helpers, J.HELPER_CHARGES_SQL),
    (J.charge_net, J.NET_CHARGES_SQL),
    (J.pay_own_fleet, J.OWN_FLEET_PAY_SQL),
    (J.pay_third_party, J.THIRD_PARTY_PAY_SQL),
    (J.pay_per_delivery, J.DELIVERY_PAY_SQL),
    (J.productivity_band_hours, J.BAND_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(job(spark, folder), duck(folder), sql)
