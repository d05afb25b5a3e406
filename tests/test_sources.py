"""Readers and writers: round trips through delimited text, JSON records, manifests and fixed-width lines."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from daypanel.sources import delimited, fixed_width, records, sinks


def test_tsv_round_trip_keeps_codes_blanks_and_spaces(spark, tmp_path):
    rows = [("01001", "Brenwick County", " padded ", ""), ("02013", "Río Alto", "x", None)]
    df = spark.createDataFrame(rows, "fips string, name string, note string, extra string")
    out = sinks.write_tsv(df, str(tmp_path / "out"), sort_by=["fips"])
    back = delimited.read_delimited(spark, out, sep="\t")
    got = [tuple(r) for r in back.orderBy("fips").collect()]
    # Empty strings and NULLs both come back as NULL; leading zeros and spaces stay.
    assert got == [("01001", "Brenwick County", " padded ", None), ("02013", "Río Alto", "x", None)]


def test_latin1_csv_with_doubled_quotes_and_file_names(spark, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "na.csv").write_bytes('code,name\n"NA","Río ""Alto"""\n'.encode("latin-1"))
    (folder / "notes.txt").write_text("not a data file")
    df = delimited.read_delimited(spark, str(folder), encoding="latin-1", glob="*.csv", with_file_name=True)
    row = df.collect()[0]
    assert (row.code, row.name, row.source_file) == ("NA", 'Río "Alto"', "na.csv")


def test_json_records_with_missing_keys(spark, tmp_path):
    path = tmp_path / "survey.json"
    path.write_text(json.dumps([
        {"vaccine": "Polio", "dose": "≥3 Doses", "coverage_estimate": "93.5"},
        {"vaccine": "Polio", "coverage_estimate": "NR †", "population_sample_size": 120},
    ]))
    df = records.read_json_records(spark, str(path))
    got = {r.coverage_estimate: (r.dose, r.population_sample_size) for r in df.collect()}
    assert got == {"93.5": ("≥3 Doses", None), "NR †": (None, "120")}


def test_manifest_round_trip(spark, tmp_path):
    names = spark.createDataFrame([("USW00000001.csv",), ("USW00000002.csv",)], "file_name string")
    out = sinks.write_lines(names, str(tmp_path / "manifest"))
    assert sorted(r.name for r in delimited.read_manifest(spark, out).collect()) == ["USW00000001.csv", "USW00000002.csv"]


def test_fixed_width_edges_follow_each_ruler(spark):
    # Two made-up station files with different column widths.
    lines = []
    for f, width in (("a.txt", 8), ("b.txt", 5)):
        header = "NAME".ljust(12) + " " + "DATE".ljust(8) + " " + "TMAX".rjust(width)
        ruler = "-" * 12 + " " + "-" * 8 + " " + "-" * width
        data = "HIGH SCHOOL".ljust(12) + " " + "20100102" + " " + "91".rjust(width)
        lines += [(f, 1, header), (f, 2, ruler), (f, 3, data), (f, 4, "SHORT LINE")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    edges = fixed_width.column_edges(df)
    data = fixed_width.with_edges(df, edges, ["NAME", "DATE", "TMAX"])
    got = sorted(
        tuple(r) for r in data.select("file_name", "line_no", fixed_width.field("NAME"), fixed_width.field("DATE"), fixed_width.field("TMAX")).collect()
    )
    assert got[0] == ("a.txt", 3, "HIGH SCHOOL", "20100102", "91")
    assert got[2] == ("b.txt", 3, "HIGH SCHOOL", "20100102", "91")
    assert got[1][2:] == ("SHORT LINE", "", "")
    assert edges.where(F.col("file_name") == "b.txt").where(F.col("name") == "TMAX").collect()[0].width == 5
