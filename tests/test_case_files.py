"""Case files with headers of their own, by hand and against Python's csv reader."""

from __future__ import annotations

import csv
import datetime as dt
from collections import defaultdict

from daypanel.plans import case_files
from daypanel.sources.delimited import bind_records, split_record

LINES = "file_name string, line_no int, line string"


def test_fields_split_like_csv(spark):
    lines = ["a,b", ",", "a,,", '"x, y",1', '"say ""hi""",""', '"",a', '"only"', " a , b ", '"' + "long " * 5000 + '",z', 'in"side,1']
    got = spark.createDataFrame([(t,) for t in lines], "line string").select(split_record("line")).collect()
    assert [r[0] for r in got] == [next(csv.reader([t])) for t in lines]
    # A line that is cut short within quotes keeps its last field.
    assert spark.createDataFrame([('1,"cut, sho',)], "line string").select(split_record("line")).first()[0] == ["1", "cut, sho"]


def test_fields_go_by_the_header_of_their_file(spark):
    # Made-up deliveries: reordered columns, a short line, a field too many, an empty line, and a file without a header.
    rows = [
        ("x.csv", 1, "when,n,note"), ("x.csv", 2, "2021-02-03,7,hello"), ("x.csv", 3, "soon"), ("x.csv", 4, "2021-02-04,1,a,b"), ("x.csv", 5, ""),
        ("y.csv", 1, "n,other"), ("y.csv", 2, "x7,2021-01-01"), ("z.csv", 2, "1,2"),
    ]
    schema = {"day": ("when", "date"), "n": ("n", "bigint"), "note": ("note", "string")}
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in bind_records(spark.createDataFrame(rows, LINES), schema).collect()}
    assert got == {
        ("x.csv", 2): (dt.date(2021, 2, 3), 7, "hello", None, None),
        ("x.csv", 3): (None, None, None, None, None),
        ("x.csv", 4): (None, None, None, "fields", "2021-02-04,1,a,b"),
        ("y.csv", 2): (None, None, None, None, None),
        ("z.csv", 2): (None, None, None, "header", "1,2"),
    }


def plain_summary(lines: list) -> dict:
    files = defaultdict(dict)
    for file_name, line_no, line in lines:
        files[file_name][line_no] = line
    out = defaultdict(lambda: [0, 0, 0, None, 0, 0, 0, 0, 0])
    for file_name, own in files.items():
        row = out[file_name.split(".")[0].upper()]
        row[0] += 1
        header = next(csv.reader([own[1]])) if 1 in own else None
        for n, line in own.items():
            if n == 1 or not line:
                continue
            fields = next(csv.reader([line]))
            if header is None or len(fields) > len(header):
                row[2] += 1
                continue
            row[1] += 1
            value = defaultdict(str, zip(header, fields, strict=False))
            try:
                day = dt.datetime.strptime(value["events.confirmed.date"], "%Y-%m-%d").date()
                row[3] = max(row[3] or day, day)
            except ValueError:
                pass
            row[4] += value["events.hospitalAdmission.value"].lower() == "yes"
            row[5] += value["events.icuAdmission.value"].lower() == "yes"
            for i, outcome in enumerate(("hospitaladmission", "icuadmission", "death")):
                row[6 + i] += value["events.outcome.value"].lower() == outcome
    return {k: tuple(v) for k, v in out.items()}


def test_summary_of_whole_tables(spark, mid_dir, odd_dir, tmp_path):
    for name, folder in (("mid", mid_dir), ("odd", odd_dir)):
        path = str(tmp_path / name)
        got = {r["country"]: tuple(r)[1:] for r in case_files.case_files_summary(spark, folder, path).collect()}
        lines = spark.read.parquet(f"{folder}/case_file_lines.parquet").select("file_name", "line_no", "line").collect()
        assert got == plain_summary(lines)
        stored = spark.read.parquet(path)
        assert case_files.rejected_lines(stored).count() == sum(row[2] for row in got.values())


def test_country_without_records_has_a_row(spark, tmp_path):
    lines = spark.createDataFrame([("na.1.csv", 1, "id"), ("na.2.csv", 1, "id"), ("na.2.csv", 2, ""), ("b.csv", 2, "5")], LINES)
    got = case_files.summary(lines, case_files.load_case_files(lines, str(tmp_path / "stored"))).collect()
    assert sorted(map(tuple, got)) == [("B", 1, 0, 1, None, 0, 0, 0, 0, 0), ("NA", 2, 0, 0, None, 0, 0, 0, 0, 0)]
