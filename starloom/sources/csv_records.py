"""Headed CSV files whose quoted fields may hold line breaks, split over several tasks each.

A line break ends a record only outside quotes.  Whether a line starts outside depends on
all quotes before it, so a task that begins in the middle of a file can't tell.  Here every
block of a file counts its quotes; the parities of the blocks before it then say whether a
block begins inside a field, and each block finds its record ends.  Records that cross from
one block into the next are put together from their lines.

Most files have no such fields.  One pass over the lines shows that, and Spark's own reader,
which splits files at any line break, takes them.

Quotes within a field are doubled.  A field with a quote has to be quoted itself; one that
isn't makes the read fail, as its record then has other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import new_run_dir

CSV_FORMAT = {"quote": '"', "escape": '"', "mode": "FAILFAST"}


def read_csv(spark: SparkSession, paths: Sequence[str], header: Sequence[str], file_column: str) -> DataFrame:
    """Every column as text, an empty field as NULL, and the name of each row's file.  All files have this header."""
    lines = _lines(spark, paths)
    # A carriage return before the end of a line is within a field as well.
    inside = (F.col("odd") == 1) | (F.instr(F.rtrim("line", F.lit("\r")), "\r") > 0)
    if lines.where(inside).isEmpty():
        read = spark.read.options(**CSV_FORMAT, header=True, enforceSchema=False).csv(list(paths))
        rows = read.select("*", F.col("_metadata.file_name").alias(file_column))
    else:
        names = ", ".join(f"`{name.replace('`', '``')}` string" for name in header)
        parsed = F.from_csv("record", names, CSV_FORMAT)
        rows = quoted_records(lines).select(parsed.alias("row"), F.col("name").alias(file_column)).select("row.*", file_column)
    return rows.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header), file_column)


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of the files, and whether each has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        (quotes % 2).alias("odd"),
    )


def quoted_records(lines: DataFrame) -> DataFrame:
    """(name, record) of every record but the header of each file."""
    # Written once, so that blocks and the order within them stay what they were in every later pass.
    path = new_run_dir(lines.sparkSession, "csv-lines")
    lines.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    staged = lines.sparkSession.read.parquet(path)

    in_block = Window.partitionBy("file", "block").orderBy("at")
    before = (F.sum("odd").over(in_block) - F.col("odd")) % 2
    placed = staged.withColumn("before", before)
    blocks = placed.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"), F.count_if(F.col("before") == 0).alias("even_starts"), F.count("*").alias("lines")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = blocks.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("inside") == 0, F.col("even_starts")).otherwise(F.col("lines") - F.col("even_starts"))
    numbered = inside.withColumn("starts", starts).select(
        "file", "block", "inside", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records_before")
    )

    starting = (F.col("before") == F.col("inside")).cast("int")
    known = placed.join(numbered, ["file", "block"]).withColumn("starting", starting)
    known = known.withColumn("number", F.col("records_before") + F.sum("starting").over(in_block)).where("number > 1")
    whole = (F.col("starting") == 1) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    joined = known.where(~whole).groupBy("file", "name", "number").agg(F.array_join(parts["line"], "\n").alias("line"))
    records = known.where(whole).select("name", "line").unionByName(joined.select("name", "line"))
    return records.select("name", F.regexp_replace("line", "\r$", "").alias("record")).where("record != ''")
