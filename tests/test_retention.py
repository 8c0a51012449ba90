"""The retention effect of shows against a regression over all periods, and on a show nobody viewed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewpulse.operators import churn, retention
from viewpulse.operators.churn import PERIOD_KEY
from viewpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    t = Tables(spark, small_dir)
    periods = churn.churn_list(t.subscription_cycles)
    engagement = churn.engagement_fact(periods, t.heartbeats, t.title_catalog).cache()
    rows = retention.period_rows(churn.period_features(periods, engagement), periods, churn.period_sku(t.subscription_cycles))
    return rows.cache(), retention.period_shows(engagement, t.title_catalog).cache()


def test_same_as_a_regression_over_all_periods(inputs):
    rows, viewed = inputs
    found = {r.show_key: r for r in retention.show_effects(rows, viewed).collect()}
    table, views = rows.toPandas(), viewed.toPandas()
    assert set(found) == set(views["show_key"])
    show = max(found, key=lambda s: found[s].treated)
    own = table[PERIOD_KEY].merge(views[views["show_key"] == show], "left", PERIOD_KEY)
    seen = own["show_key"].notna().to_numpy()
    fixed = np.stack(table["fixed"].to_numpy())
    x = np.column_stack([fixed[:, :-1], np.log1p(table["titles_viewed"] - own["show_titles"].fillna(0)),
                         np.log1p((table["hours_total"] - own["show_hours"].fillna(0)).clip(lower=0)), seen])
    weights = np.linalg.lstsq(x, fixed[:, -1], rcond=None)[0]
    assert found[show].treated == seen.sum() and found[show].others == (~seen).sum()
    assert found[show].churn_treated == pytest.approx(fixed[seen, -1].mean())
    assert found[show].treated <= retention.MIN_PERIODS or found[show].effect == pytest.approx(weights[-1], abs=1e-6)


def test_a_made_up_show_has_no_effect(inputs):
    rows, _ = inputs
    half = rows.filter(F.pmod(F.xxhash64(*PERIOD_KEY), F.lit(2)) == 0).select(
        *PERIOD_KEY, F.lit("made up").alias("show_key"), F.lit(0).alias("show_titles"), F.lit(0.0).alias("show_hours"))
    row = retention.show_effects(rows, half).first()
    assert row.std_error > 0 and abs(row.effect) < 4 * row.std_error
