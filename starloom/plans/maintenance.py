"""Keeping a store in order after its loads: corrections, compaction, changes and summaries.

Every operation reads one version of the store and adds one record to its log, so readers and
loads go on meanwhile.  Each rewrites only the files that hold affected rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.casts import lenient_int
from starloom.model import UNMATCHED, StarSchema
from starloom.operators.conform import (
    DEFAULT_MAX_BROADCAST_KEYS,
    KeySets,
    key_sets,
    repaired_key,
    unmatched_keys,
    with_key_status,
)
from starloom.operators.dimensions import rule_dimensions
from starloom.plans.load import REPORTS_FOLDER, save_dimensions, without_batches
from starloom.sources.files import create_once, list_names, read_text
from starloom.sources.sinks import write_json
from starloom.sources.store import (
    Change,
    Version,
    arrival_column,
    commit,
    contents,
    files_by_period,
    new_load,
    read_rows,
    read_store,
    read_version,
    rewrite_files,
    save_rows,
)

SUMMARIES_FOLDER = "summaries"
HISTORY_FOLDER = "dimension_history"
HISTORY_SCHEMA = "dimension string, key string, label string, region string, valid_from date, valid_to date"


def withdraw_batches(spark: SparkSession, out_dir: str, schema: StarSchema, batches: Collection[str]) -> Version:
    """Take batches back out of the store, with the calendar dates that only they brought."""

    def change(version: Version) -> Change | None:
        others, removes = without_batches(spark, out_dir, schema, version, batches)
        return Change("withdraw", others, removes) if removes else None

    return commit(spark, out_dir, schema, change)


# --- compaction ------------------------------------------------------------------------

def compact(spark: SparkSession, out_dir: str, schema: StarSchema, rows_per_file: int) -> Version:
    """Rewrite each period into as few files as ``rows_per_file`` allows, all of about the same size.

    Rows are dealt to the files in turn, so sizes differ by one row at most for each task that
    reads the period.  Periods that are in order already aren't read.
    """

    def change(version: Version) -> Change | None:
        files = contents(spark, out_dir, schema, version).groupBy("file", *schema.period).agg(F.sum("rows").alias("rows"))
        periods = files.groupBy(*schema.period).agg(
            F.sum("rows"), F.count("*"), F.min("rows"), F.max("rows"), F.collect_list("file")
        )
        plan, removes, start = [], [], 0
        for year, month, rows, n, least, most, names in periods.collect():
            wanted = math.ceil(rows / rows_per_file)
            if n != wanted or most > 2 * least:
                plan.append((year, month, start, wanted))
                removes += names
                start += wanted
        if not plan:
            return None
        year, month = schema.period
        deal = spark.createDataFrame(plan, "y int, m int, start int, wanted int")
        same = F.col(year).eqNullSafe(F.col("y")) & F.col(month).eqNullSafe(F.col("m"))
        turn = F.spark_partition_id() + F.monotonically_increasing_id() % (1 << 33)
        rows = read_rows(spark, out_dir, schema, removes).withColumn("turn", turn).join(F.broadcast(deal), same)
        even = rows.repartitionById(start, (F.col("start") + F.col("turn") % F.col("wanted")).cast("int"))
        return Change("compact", save_rows(even.select(*schema.stored_columns), out_dir, schema, write_json), removes)

    return commit(spark, out_dir, schema, change)


# --- new dimension members ---------------------------------------------------------------

def adopt_dimensions(
    spark: SparkSession,
    lookups: Mapping[str, DataFrame],
    out_dir: str,
    schema: StarSchema,
    max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Make the lookups the store's dimensions and match all stored keys again.

    Rows keep the values that no dimension had, so those that a new dimension has are set to
    their member, and keys whose member is gone to the default.  Returns what changed:
    (rule, old_key, new_key, rows, first_date, last_date).
    """
    load, dims = save_dimensions(spark, rule_dimensions(lookups, schema), out_dir)
    keys = key_sets(dims, schema, max_broadcast_keys)
    report = f"{out_dir}/{REPORTS_FOLDER}/key_changes/{load}"

    def change(version: Version) -> Change:
        _key_changes(match_again(read_store(spark, out_dir, schema, version), keys, schema), schema).write.mode(
            "overwrite"
        ).parquet(report)
        files = sorted(r.file for r in spark.read.parquet(report).select("file").distinct().collect())
        if not files:
            return Change("dimensions", dimensions=load)
        mended = rewrite_files(spark, out_dir, schema, files, lambda rows: match_again(rows, keys, schema))
        return Change("dimensions", mended, files, load)

    commit(spark, out_dir, schema, change)
    return spark.read.parquet(report).groupBy("rule", "old_key", "new_key").agg(
        F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )


def match_again(stored: DataFrame, keys: KeySets, schema: StarSchema) -> DataFrame:
    """Stored rows with their keys matched against other dimensions; the earlier keys are in ``old``."""
    sources = []
    for fk in schema.keys:
        matched = F.when(F.col(fk.output) != F.lit(fk.default), F.col(fk.output))
        value = F.coalesce(F.col(f"{UNMATCHED}.{fk.output}"), matched)
        sources.append((lenient_int(value) if fk.integer else value).alias(fk.source))
    old = F.struct(*(fk.output for fk in schema.keys)).alias("old")
    checked = with_key_status(stored.select("*", *sources, old), keys, schema)
    repaired = {fk.output: repaired_key(fk, schema) for fk in schema.keys} | {UNMATCHED: unmatched_keys(schema)}
    return checked.select(*(repaired[c].alias(c) if c in repaired else c for c in stored.columns), "old")


def _key_changes(matched: DataFrame, schema: StarSchema) -> DataFrame:
    """How many rows of each file changed from one key to another."""
    changed = reduce(or_, (F.col(fk.output) != F.col(f"old.{fk.output}") for fk in schema.keys))
    moves = F.array(
        *(
            F.struct(F.lit(fk.rule).alias("rule"), F.col(f"old.{fk.output}").alias("old_key"), F.col(fk.output).alias("new_key"))
            for fk in schema.keys
        )
    )
    date = arrival_column(schema)
    return (
        matched.where(changed)
        .select("file", date, F.inline(moves))
        .where("old_key != new_key")
        .groupBy("file", "rule", "old_key", "new_key")
        .agg(F.count("*").alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    )


# --- changes and summaries -----------------------------------------------------------------

def changes_between(spark: SparkSession, out_dir: str, schema: StarSchema, before: Version, after: Version) -> DataFrame:
    """Fact rows that one version holds more often than another: ``change`` and the number of ``copies``.

    Only files that the versions don't share are read.
    """
    old, new = before.names(), after.names()
    count = F.sum("n")
    added = read_rows(spark, out_dir, schema, sorted(new - old)).withColumn("n", F.lit(1))
    removed = read_rows(spark, out_dir, schema, sorted(old - new)).withColumn("n", F.lit(-1))
    return (
        added.unionByName(removed)
        .groupBy(*schema.output_columns)
        .agg(F.when(count > 0, "added").otherwise("removed").alias("change"), F.abs(count).alias("copies"))
        .where("copies > 0")
    )


def refresh_summaries(spark: SparkSession, out_dir: str, schema: StarSchema, attributes: Mapping[str, Column]) -> list[str]:
    """Bring the stored counts per period and attribute value up to date; returns the periods counted again.

    Those are the periods whose files have changed since the last refresh.
    """
    folder = f"{out_dir}/{SUMMARIES_FOLDER}"
    while True:
        number, last = _last_summary(spark, out_dir)
        version = read_version(spark, out_dir)
        known = files_by_period(read_version(spark, out_dir, last["version"]).names()) if last["version"] >= 0 else {}
        current = files_by_period(version.names())
        changed = sorted(period for period in current if current[period] != known.get(period))
        parts = {period: load for period, load in last["parts"].items() if period in current}
        if changed:
            load = new_load()
            rows = read_rows(spark, out_dir, schema, [name for period in changed for name in current[period]])
            values = F.array(
                *(F.struct(F.lit(name).alias("attribute"), value.cast("string").alias("value")) for name, value in attributes.items())
            )
            counts = rows.select(*schema.period, F.inline(values)).groupBy(*schema.period, "attribute", "value").count()
            counts.withColumnRenamed("count", "arrivals").write.partitionBy(*schema.period).parquet(f"{folder}/{load}")
            parts |= dict.fromkeys(changed, load)
        record = json.dumps({"version": version.number, "parts": parts})
        if create_once(spark, f"{folder}/_log/{number + 1:012d}.json", record):
            return changed


def read_summaries(spark: SparkSession, out_dir: str, schema: StarSchema) -> DataFrame:
    """Arrivals per period, attribute and value, as of the last refresh."""
    folder, types = f"{out_dir}/{SUMMARIES_FOLDER}", schema.output_types()
    ddl = ", ".join([*(f"{c} {types[c]}" for c in schema.period), "attribute string, value string, arrivals bigint"])
    paths = [f"{folder}/{load}/{period}" for period, load in _last_summary(spark, out_dir)[1]["parts"].items()]
    if not paths:
        return spark.createDataFrame([], ddl)
    columns = [*schema.period, "attribute", "value", "arrivals"]
    return spark.read.schema(ddl).option("basePath", folder).parquet(*paths).select(*columns)


def _last_summary(spark: SparkSession, out_dir: str) -> tuple[int, dict]:
    return last_record(spark, f"{out_dir}/{SUMMARIES_FOLDER}", {"version": -1, "parts": {}})


def last_record(spark: SparkSession, folder: str, first: dict) -> tuple[int, dict]:
    """Number and content of the last record in a folder's log; ``first`` if there is none."""
    log = f"{folder}/_log"
    number = max((int(name[:-5]) for name in list_names(spark, log) if name.endswith(".json")), default=-1)
    return number, json.loads(read_text(spark, f"{log}/{number:012d}.json")) if number >= 0 else first


# --- history of the dimensions ---------------------------------------------------------------

def record_delivery(spark: SparkSession, members: DataFrame, delivered: dt.date, out_dir: str) -> None:
    """Add a delivery of lookups to the history of dimension members (see ``prepared_rows``).

    Deliveries come in the order of their dates.  A member that is still there keeps its row, one that
    is gone ends on this date, and a new or returning one begins.
    """
    folder = f"{out_dir}/{HISTORY_FOLDER}"
    while True:
        number, last = last_record(spark, folder, {"delivered": "", "load": None})
        if last["delivered"] >= delivered.isoformat():
            raise ValueError(f"a delivery of {last['delivered']} is recorded already; {delivered} is not later")
        history, is_open = read_history(spark, out_dir), F.col("valid_to").isNull()
        member = ["dimension", "key", "label", "region"]
        before = history.where(is_open).select(*member, "valid_from", F.lit(False).alias("now"))
        now = members.select(*member, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("now"))
        known = before.unionByName(now).groupBy(*member).agg(F.max("valid_from").alias("since"), F.max("now").alias("now"))
        date = F.lit(delivered)
        current = known.select(
            *member, F.coalesce("since", date).alias("valid_from"), F.when(~F.col("now"), date).alias("valid_to")
        )
        load = new_load()
        history.where(~is_open).unionByName(current).coalesce(1).write.parquet(f"{folder}/{load}")
        record = json.dumps({"delivered": delivered.isoformat(), "load": load})
        if create_once(spark, f"{folder}/_log/{number + 1:012d}.json", record):
            return


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every member and unbroken run of deliveries that held it; ``valid_to`` is NULL for the present ones."""
    folder = f"{out_dir}/{HISTORY_FOLDER}"
    load = last_record(spark, folder, {"load": None})[1]["load"]
    if load is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/{load}")
