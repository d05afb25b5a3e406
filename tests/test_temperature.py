"""Fixed-width temperature parsing: every data line lands in exactly one of the typed and quarantine parts."""

from __future__ import annotations

from daypanel.plans import temperature


def test_every_data_line_is_typed_or_quarantined(spark, odd_dir, tmp_path):
    out = str(tmp_path / "temperature")
    typed = temperature.parse_temperature_lines(spark, odd_dir, out=out)
    bad = temperature.quarantined_lines(spark, out)
    lines = spark.read.parquet(f"{odd_dir}/temperature_lines.parquet")
    _, expected_bad = temperature.parse_lines(lines)
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, expected_bad.collect()))
    assert bad.where("reason = '' OR reason IS NULL OR line IS NULL").count() == 0
    assert typed.where("obs_date IS NULL OR tmax IS NULL OR tmin IS NULL").count() == 0
    data_lines = lines.where("line_no >= 3").join(typed.select("file_name").distinct(), "file_name", "left_semi")
    assert typed.count() + bad.join(typed.select("file_name").distinct(), "file_name", "left_semi").count() == data_lines.count()
