"""Pre-launch curves draw only on what was observed before a show's launch."""

import datetime

from viewpulse.operators.forecast import kpi_curves


def test_pre_launch_values_use_earlier_observations_only(spark):
    day = datetime.date(2023, 1, 1)
    launches = {"first": 0, "second": 1, "third": 10}
    pct = spark.createDataFrame([(s, day + datetime.timedelta(after), d, 10.0 * (i + 1) + d)
                                 for i, (s, after) in enumerate(launches.items()) for d in range(3)],
                                "show_key string, launch_date date, day int, pct_actives double")
    labels = spark.createDataFrame([(s, "original", "series") for s in launches],
                                   "show_key string, originals_type string, content_category string")
    forecast = spark.createDataFrame([], "show_key string, to_day int, prediction double")
    rows = kpi_curves(pct, forecast, labels).collect()
    pre = {(r.show_key, r.day): r.value for r in rows if r.phase == "pre_launch"}
    assert pre == {("second", 0): 10.0, ("third", 0): 15.0, ("third", 1): 16.0, ("third", 2): 17.0}
    assert all(r.is_latest == (r.phase == "actual") for r in rows)
