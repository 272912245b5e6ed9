"""CSV files written by Python's csv module read back exactly, however they are split."""

import csv
import random

import pytest

from starloom.sources.fact_files import scan_fact_csv

PIECES = ['"', '""', "\n", "\r\n", "\r", ",", " ", "a", "é", "long text ", '",\n"', "\\", '\\"', "\t"]


def write(path, header, rows, **options):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, **options).writerows([header, *rows])


def read(spark, *paths):
    return sorted((tuple(r) for r in scan_fact_csv(spark, [str(p) for p in paths]).collect()), key=repr)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_fields_read_back_exactly_from_many_blocks(spark, tmp_path, end):
    """Made-up fields of quotes, breaks and commas; some records are longer than a block."""
    draw = random.Random(3)
    rows = [[str(i), "".join(draw.choices(PIECES, k=draw.choice([0, 3, 8]))), draw.choice(["", "x", " y "])] for i in range(400)]
    rows[50][1] = "several\nblocks, " * 600
    rows[60] = ["cicid", "note", "last"]  # equal to the header
    write(tmp_path / "a.csv", ["cicid", "note", "last"], rows, lineterminator=end)
    write(tmp_path / "b.csv", ["cicid", "note", "last"], rows[:9], lineterminator=end)
    expected = [(*(v or None for v in r), "a.csv") for r in rows] + [(*(v or None for v in r), "b.csv") for r in rows[:9]]
    limits = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        assert read(spark, tmp_path / "a.csv", tmp_path / "b.csv") == sorted(expected, key=repr)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_files_without_breaks_use_the_plain_reader(spark, tmp_path):
    write(tmp_path / "a.csv", ["cicid", "note"], [["1", 'say "hi", twice'], ["2", ""], ["3", " blanks "]], lineterminator="\r\n")
    write(tmp_path / "b.csv", ["note", "cicid"], [["n", "4"]], lineterminator="\n", quoting=csv.QUOTE_ALL)
    df = scan_fact_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert "Window" not in df._jdf.queryExecution().toString()
    assert {tuple(r) for r in df.collect()} == {
        ("1", 'say "hi", twice', "a.csv"), ("2", None, "a.csv"), ("3", " blanks ", "a.csv"), ("4", "n", "b.csv"),
    }
