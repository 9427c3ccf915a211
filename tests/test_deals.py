"""Deal histories: the change log and the worklist of fields to fill in."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from trackwise.plans import deals as DJ
from trackwise.plans import deals_sql as SQL


@pytest.mark.parametrize("name", ["tracker_change_log", "suggest_missing_fields",
                                  "tracker_market_report"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    found = getattr(DJ, name)(spark, data)
    assert folder == "odd_dir" or found.count() > 0
    assert_same(found, duck(data), getattr(SQL, name.upper() + "_SQL"))


def test_higher_threshold_only_removes_rows(spark, sf001):
    low, high = (set(DJ.suggest_missing_fields(spark, sf001, t).collect()) for t in (0.5, 0.7))
    assert high < low and all(r.confidence > 0.7 for r in high)


def test_suggested_values_are_often_right(spark, sf01):
    found = DJ.suggest_field_values(spark, sf01).collect()
    assert len({(r.deal_id, r.label) for r in found}) == len(found)
    for label, floor in (("Country", 0.5), ("Industry", 0.2)):
        known = [r for r in found if r.label == label and r.known_value]
        assert len(known) >= 60
        assert sum(r.known_value == r.suggested_value for r in known) >= floor * len(known)
    assert any(r.known_value is None for r in found)
    assert all(0 <= r.confidence <= 1 and r.suggested_value for r in found)
