"""Headed CSV lookup files read as text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """One headed CSV lookup, every column a string, empty fields NULL."""
    return spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).option("escape", '"').option("mode", "FAILFAST").csv(path)


def read_lookups(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Lookup tables by name from their CSV paths."""
    return {name: read_lookup_csv(spark, p) for name, p in paths.items()}


def scan_dimensions(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Per lookup file: table name, data lines read and header columns in file order.

    All row counts come from one job (a union of per-file counts); headers
    come from each scan's schema.
    """
    tables = read_lookups(spark, paths)
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
