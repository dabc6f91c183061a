"""Gear alerts and resumed downloads against their reference SQL."""

from __future__ import annotations

import pytest

from stridelake.plans import gear, resumed
from tests.conftest import data_dir, duck, rows_equal


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_gear_wear_alerts(spark, scale):
    got = gear.gear_wear_alerts(spark, data_dir(scale)).collect()
    same, a, b = rows_equal(got, duck(data_dir(scale)).execute(gear.GEAR_WEAR_ALERTS_SQL).fetchall())
    assert same, (a[:3], b[:3])


def test_resumed_run_counts(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    got = resumed.resumed_run_counts(spark, root).collect()
    same, a, b = rows_equal(got, con.execute(resumed.RESUMED_RUN_COUNTS_SQL).fetchall())
    assert same, ([x for x in a if x not in b][:4], [x for x in b if x not in a][:4])
    assert any(r.n_original for r in got)
