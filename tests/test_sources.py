"""Lookup CSV scans and JSON sinks."""

from starloom.sources.dimension_files import scan_dimensions
from starloom.sources.sinks import append_new_dates, calendar_rows, read_calendar, write_dimensions


def test_scan_dimensions_reports_rows_and_header(spark, tmp_path):
    states = tmp_path / "states.csv"
    states.write_text("addr_id,state\nNY,New York\nNY,New York\n,Nowhere\n")
    modes = tmp_path / "arrival_modes.csv"
    modes.write_text("arr_mode,arr_mode_id\nAir,1\n")
    got = {r.table_name: (r.rows, r.columns) for r in scan_dimensions(spark, {"states": str(states), "arrival_modes": str(modes)}).collect()}
    assert got == {"states": (3, ["addr_id", "state"]), "arrival_modes": (1, ["arr_mode", "arr_mode_id"])}


def test_dimension_folders_are_replaced(spark, tmp_path):
    df = spark.createDataFrame([("1", "Air"), ("2", "Sea")], "arr_mode_id string, arr_mode string")
    for _ in range(2):
        write_dimensions({"arrival_modes": df}, str(tmp_path))
    assert spark.read.json(str(tmp_path / "arrival_modes")).count() == 2


def test_calendar_appends_only_new_dates(spark, tmp_path):
    import datetime as dt

    path = str(tmp_path / "dates")
    first = spark.createDataFrame([(dt.date(2016, 4, 1),), (dt.date(2016, 4, 2),)], "arr_date date")
    both = spark.createDataFrame([(dt.date(2016, 4, 2),), (dt.date(2016, 5, 1),), (None,)], "arr_date date")
    append_new_dates(spark, calendar_rows(first), path)
    append_new_dates(spark, calendar_rows(both), path)
    got = sorted((r.arr_date, r.year, r.month, r.day) for r in read_calendar(spark, path).collect())
    assert got == [
        (dt.date(2016, 4, 1), 2016, 4, 1),
        (dt.date(2016, 4, 2), 2016, 4, 2),
        (dt.date(2016, 5, 1), 2016, 5, 1),
    ]


def test_decode_files_one_task_per_file(spark, tmp_path):
    import pandas as pd

    from starloom.sources.fact_files import parquet_chunks, scan_fact_sas
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    schema = StructType(
        [StructField("cicid", DoubleType()), StructField("i94port", StringType()), StructField("source_file", StringType())]
    )
    paths = []
    for name, frame in (
        ("i94_jan16_sub.sas7bdat", pd.DataFrame({"cicid": [1.0, float("nan")], "i94port": [b"NYC", None]})),
        ("i94_feb16_sub.sas7bdat", pd.DataFrame({"cicid": [3.0], "i94port": ["LAX"], "extra": [7.0]})),
    ):
        path = str(tmp_path / name)
        frame.to_parquet(path)
        paths.append(path)
    df = scan_fact_sas(spark, paths, schema, decoder=parquet_chunks)
    assert df.rdd.getNumPartitions() == len(paths)
    got = sorted(((r.source_file, r.cicid, r.i94port) for r in df.collect()), key=lambda t: (t[0], t[1] is None, t[1] or 0))
    assert got == [
        ("i94_feb16_sub.sas7bdat", 3.0, "LAX"),
        ("i94_jan16_sub.sas7bdat", 1.0, "NYC"),
        ("i94_jan16_sub.sas7bdat", None, None),
    ]
