"""The stored active base grows with the reports and always equals a full computation."""

from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from viewpulse.operators import loads, reach
from viewpulse.sources.tables import Tables


def test_later_loads_add_only_missing_cells(spark, odd_dir, tmp_path):
    reports = Tables(spark, odd_dir).heartbeats
    first, last = reach.date_bounds(reports)
    middle = first + (last - first) / 2
    store = str(tmp_path / "base")
    early = loads.extend_active_base(reports.filter(F.col("local_date") <= middle), store).count()
    total = loads.extend_active_base(reports, store)
    added = total.count() - early
    assert 0 < added < early + added
    assert_same(total, duck(odd_dir), reach.ACTIVE_BASE_CUMULATIVE_SQL)
    assert reach.missing_active_cells(reports, spark.read.parquet(store)).count() == 0
    assert loads.extend_active_base(reports, store).count() == early + added
