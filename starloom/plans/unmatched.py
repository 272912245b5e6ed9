"""The key values that no dimension had, over all loads of a store.

Each file's values are summed up once, in a frequent-items sketch per rule, and the sketches
are kept beside the store.  A ranking merges those of the files that still belong to it, so it
reads no fact rows, and rows that were corrected or withdrawn no longer count.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.model import UNMATCHED, StarSchema
from starloom.plans.maintenance import last_record
from starloom.sources.files import create_once
from starloom.sources.store import new_load, read_rows, read_version

UNMATCHED_FOLDER = "unmatched_values"
#: Distinct values that a sketch counts exactly.  Beyond, it holds the most frequent ones.
TRACKED_VALUES = 10_000
#: A sketch of n tracked values is off by at most this part of all its values, divided by n.
ERROR_FACTOR = 3.5 * 0.75
_SKETCH = "struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"


def refresh_unmatched(spark: SparkSession, out_dir: str, schema: StarSchema) -> int:
    """Sum up the files that came since the last refresh; returns how many those are."""
    folder = f"{out_dir}/{UNMATCHED_FOLDER}"
    while True:
        number, last = last_record(spark, folder, {"version": -1, "parts": []})
        version = read_version(spark, out_dir)
        known = read_version(spark, out_dir, last["version"]).names() if last["version"] >= 0 else set()
        new, parts = sorted(version.names() - known), last["parts"]
        if new:
            load = new_load()
            _sketches(read_rows(spark, out_dir, schema, new), schema).write.parquet(f"{folder}/{load}")
            parts = [*parts, load]
        record = json.dumps({"version": version.number, "parts": parts})
        if create_once(spark, f"{folder}/_log/{number + 1:012d}.json", record):
            return len(new)


def _sketches(rows: DataFrame, schema: StarSchema) -> DataFrame:
    """Per file, batch, period and rule the number of unmatched values, and a sketch of them."""
    entries = F.array(
        *(F.struct(F.lit(fk.rule).alias("rule"), F.col(f"{UNMATCHED}.{fk.output}").alias("value")) for fk in schema.keys)
    )
    held = ["file", schema.batch_column, *schema.period]
    values = rows.where(F.col(UNMATCHED).isNotNull()).select(*held, F.inline(entries)).where("value IS NOT NULL")
    return values.groupBy(*held, "rule").agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES})").alias("sketch")
    )


def worst_values(
    spark: SparkSession, out_dir: str, schema: StarSchema, per_rule: int = 10, by: Collection[str] = ()
) -> DataFrame:
    """The most frequent unmatched values of each rule as of the last refresh: (rule, rank, value, rows, off_by).

    ``by`` names the batch or period columns to rank within.  ``rows`` differs from the true number by at
    most ``off_by``, which is 0 as long as a rule has no more than TRACKED_VALUES unmatched rows.
    """
    folder, types = f"{out_dir}/{UNMATCHED_FOLDER}", schema.output_types()
    _, last = last_record(spark, folder, {"version": -1, "parts": []})
    period = ", ".join(f"{c} {types[c]}" for c in schema.period)
    ddl = f"file string, {schema.batch_column} string, {period}, rule string, rows bigint, sketch {_SKETCH}"
    if last["parts"]:
        names = sorted(read_version(spark, out_dir, last["version"]).names())
        current = spark.createDataFrame([(name,) for name in names], "file string")
        kept = spark.read.schema(ddl).parquet(*(f"{folder}/{load}" for load in last["parts"]))
        kept = kept.join(current, "file", "left_semi")
    else:
        kept = spark.createDataFrame([], ddl)
    group = [*by, "rule"]
    merged = kept.groupBy(*group).agg(
        F.sum("rows").alias("all_rows"), F.expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES})").alias("sketch")
    )
    error = F.ceil(F.col("all_rows") * ERROR_FACTOR / TRACKED_VALUES)
    found = merged.select(
        *group,
        F.when(F.col("all_rows") <= TRACKED_VALUES, 0).otherwise(error).cast("long").alias("off_by"),
        F.expr(f"inline(approx_top_k_estimate(sketch, {TRACKED_VALUES}))").alias("value", "rows"),
    )
    order = Window.partitionBy(*group).orderBy(F.desc("rows"), "value")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_rule)
    return ranked.select(*group, "rank", "value", "rows", "off_by")
