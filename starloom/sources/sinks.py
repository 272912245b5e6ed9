"""JSON Lines sinks of the star schema and their typed read-back.

* Dimensions are overwritten, one folder per rule.
* The fact is appended, partitioned by reporting year and month.
* The calendar is appended with the dates not stored yet (a left anti join
  against the stored keys), so loads and reruns never store a date twice.

JSON drops NULL fields and an inferred read would turn dates into strings,
so every read-back supplies the schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import exists

FACT_FOLDER = "i94records"
CALENDAR_FOLDER = "dates"
CALENDAR_SCHEMA = "arr_date date, year int, month int, day int"


def write_dimensions(dims: Mapping[str, DataFrame], out_dir: str) -> None:
    """Each prepared dimension to ``out_dir/<rule>`` as JSON, replacing earlier output.

    The folders are independent, so their write jobs are submitted together.
    """
    from starloom.concurrency import run_together

    def write(rule: str, df: DataFrame):
        return lambda: df.coalesce(1).write.mode("overwrite").json(f"{out_dir}/{rule}")

    run_together(*[write(rule, df) for rule, df in dims.items()])


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_fact(conformed: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append the fact as JSON Lines, partitioned.

    The ``rebalance`` hint lets adaptive execution split a hot partition
    value over several tasks and merge tiny ones, so file sizes stay even
    whatever the month skew.
    """
    write_json(conformed.hint("rebalance", *partition_by), path, partition_by)


def write_json(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows as partitioned JSON Lines, compressed: column names make up most of the text."""
    rows.write.partitionBy(*partition_by).mode("append").option("compression", "gzip").json(path)


def read_fact(spark: SparkSession, path: str, schema_ddl: str, columns: Sequence[str]) -> DataFrame:
    """The stored fact with its schema; partition values come from folder names."""
    return read_json(spark, path, schema_ddl).select(*columns)


def calendar_rows(conformed: DataFrame, date_column: str = "arr_date") -> DataFrame:
    """Distinct non-NULL dates with year, month and day of month."""
    d = F.col(date_column)
    return (
        conformed.select(d.alias("arr_date"))
        .where(F.col("arr_date").isNotNull())
        .distinct()
        .select("arr_date", F.year("arr_date").alias("year"), F.month("arr_date").alias("month"), F.dayofmonth("arr_date").alias("day"))
    )


def append_new_dates(spark: SparkSession, calendar: DataFrame, path: str) -> None:
    """Store the calendar rows whose date is not stored yet, by year and month."""
    new = calendar
    if exists(spark, path):
        stored = read_json(spark, path, CALENDAR_SCHEMA).select("arr_date")
        new = calendar.join(stored, "arr_date", "left_anti")
    new.write.partitionBy("year", "month").mode("append").json(path)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, CALENDAR_SCHEMA).select("arr_date", "year", "month", "day")
