"""Loading of a compressed filmography file with made-up people, one line of it cut off."""

import gzip

from viewpulse.operators.filmography import load_filmography


def test_load(spark, tmp_path):
    ann = '{"nameId": "ann", "filmography": [{"titleId": "t1", "category": "actor", "billing": 4}, ' \
          '{"titleId": "t1", "category": "actor", "billing": 2}, {"titleId": "t1"}]}'
    lines = [ann, '{"nameId": "bob"}', '{"nameId": "cy", "filmogr', ann]
    with gzip.open(tmp_path / "people.gz", "wt") as f:
        f.write("\n".join(lines))
    rows = load_filmography(spark, str(tmp_path / "people.gz"), str(tmp_path / "out")).collect()
    assert {tuple(r) for r in rows} == {("ann", "t1", "actor", 2), ("ann", "t1", None, None)} and len(rows) == 2
    assert [r.value for r in spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).collect()] == [lines[2]]
