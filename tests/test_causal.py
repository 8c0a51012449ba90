"""Step effects of new titles on cancelling, on made-up periods with a known effect."""

import pytest

from viewpulse.models import causal

SCHEMA = ("sub_id string, cycle_start int, sku string, provider string, tenure double, sub_number double, "
          "titles_viewed double, new_titles bigint, label double")


def test_levels_hold_enough_periods():
    assert causal.title_levels([(0, 50), (1, 40), (2, 10), (3, 25), (4, 5)], 30) == [0, 1, 2]
    assert causal.title_levels([(0, 5)], 30) == [0]
    assert causal.title_levels([], 30) == []


def test_steps_recover_a_planted_effect_despite_a_confounder(spark):
    # Product b cancels more and views more new titles; each new title lowers the cancel rate by a tenth.
    rows = []
    for titles in range(3):
        for sku, base, n in (("a", 4, 300 - 100 * titles), ("b", 7, 100 + 100 * titles)):
            rows += [(f"{sku}{titles}-{i}", 0, sku, None, float(i // 10 % 5), None, 0.0, titles, float(i % 10 < base - titles))
                     for i in range(n)]
    steps = causal.churn_steps(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r.from_titles, r.to_titles, r.periods) for r in steps] == [(0, 1, 800), (1, 2, 800)]
    for r in steps:
        assert r.effect == pytest.approx(-0.1, abs=1e-6) and 0 < r.std_error < 0.1
    assert steps[-1].churn == pytest.approx((300 * 0.4 + 100 * 0.7) / 400 - 0.2, abs=1e-6)


def test_no_periods_give_no_steps(spark):
    assert causal.churn_steps(spark.createDataFrame([], SCHEMA)).count() == 0
