"""Versions of a star-schema store: which files make it up, and how loads change it.

Every load writes its fact rows as JSON Lines, partitioned by reporting period, into a
folder of its own.  They count from the moment a record in the log names them; so do
the files that the load replaces.  A reader takes the files of one version, whatever
other loads do meanwhile, and a load that dies leaves nothing that a reader sees.

Records are numbered, and a number can be taken once.  Of several loads that finish at
the same time one gets the next number; the others look at what it changed and take
the number after that.  This holds on local disks and HDFS.  An object store whose
renames aren't atomic needs a single writer at a time.

Beside the log, each load keeps its contents: rows and dates per file, batch and period,
read back from the files it wrote.  Counts, the calendar and the search for the files of
a batch use that small table instead of the fact.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_together
from starloom.model import StarSchema
from starloom.sources.files import create_once, list_names, read_text, remove_tree
from starloom.sources.sinks import (
    CALENDAR_FOLDER,
    CALENDAR_SCHEMA,
    FACT_FOLDER,
    calendar_rows,
    write_fact,
    write_json,
)

LOG_FOLDER = "_log"
CONTENTS_FOLDER = "_contents"
#: Every so many records, one repeats the whole state, so that readers needn't go back further.
FULL_EVERY = 50


@dataclass(frozen=True)
class Version:
    """The state of a store after a number of records."""

    number: int = -1
    #: Fact files by the load that wrote them, and the loads that have lost some of theirs.
    files: Mapping[str, list[str]] = field(default_factory=dict)
    partial: list[str] = field(default_factory=list)
    #: Folders that make up the calendar, and the one with the dimensions.
    calendar: list[str] = field(default_factory=list)
    dimensions: str | None = None
    #: The last micro-batch stored from each stream.
    streams: Mapping[str, int] = field(default_factory=dict)

    def names(self) -> set[str]:
        return {name for files in self.files.values() for name in files}


@dataclass(frozen=True)
class Change:
    """What a record says: fact files added by each new load and those removed, new dimensions, progress of a stream."""

    operation: str
    adds: Mapping[str, list[str]] = field(default_factory=dict)
    removes: list[str] = field(default_factory=list)
    dimensions: str | None = None
    stream: tuple[str, int] | None = None


def new_load() -> str:
    """Name of a load and of its folders."""
    return f"load={uuid.uuid4().hex}"


# --- the log -------------------------------------------------------------------------

def read_version(spark: SparkSession, out_dir: str, number: int | None = None) -> Version:
    """The latest version of the store, or an earlier one."""
    numbers = [int(name[:-5]) for name in list_names(spark, f"{out_dir}/{LOG_FOLDER}") if name.endswith(".json")]
    last = max(numbers, default=-1) if number is None else number
    records = []
    for n in range(last, -1, -1):
        records.append(json.loads(read_text(spark, f"{out_dir}/{LOG_FOLDER}/{n:012d}.json")))
        if "state" in records[-1]:
            break
    version = Version()
    for record in reversed(records):
        version = Version(**record["state"]) if "state" in record else _after(version, record["change"], record["calendar"])
    return version


def _after(version: Version, change: Mapping, calendar: list[str]) -> Version:
    removed = set(change["removes"])
    touched = {name.split("/")[0] for name in removed}
    files = {load: [f for f in names if f not in removed] if load in touched else names for load, names in version.files.items()}
    files = {load: names for load, names in (files | change["adds"]).items() if names}
    stream = change["stream"]
    return Version(
        version.number + 1,
        files,
        [load for load in dict.fromkeys([*version.partial, *touched]) if load in files],
        calendar,
        change["dimensions"] or version.dimensions,
        {**version.streams, stream[0]: stream[1]} if stream else version.streams,
    )


def commit(
    spark: SparkSession, out_dir: str, schema: StarSchema, prepare: Callable[[Version], Change | None]
) -> Version:
    """Add the change that ``prepare`` makes of the latest version; None leaves the store as it is.

    When another load was faster, only the calendar is made again, unless that load removed
    a file that this change removes too: then ``prepare`` starts over.
    """
    while True:
        version = read_version(spark, out_dir)
        change = prepare(version)
        if change is None:
            return version
        while set(change.removes) <= version.names():
            after = _after(version, asdict(change), [])
            dates = _calendar_after(spark, out_dir, schema, version, after, change)
            after = replace(after, calendar=dates)
            record = {"change": asdict(change), "calendar": dates}
            if after.number % FULL_EVERY == 0:
                record["state"] = asdict(after)
            if create_once(spark, f"{out_dir}/{LOG_FOLDER}/{after.number:012d}.json", json.dumps(record)):
                return after
            for folder in set(dates) - set(version.calendar):
                remove_tree(spark, f"{out_dir}/{CALENDAR_FOLDER}/{folder}")
            version = read_version(spark, out_dir)


# --- the fact and its contents ---------------------------------------------------------

def save_rows(rows: DataFrame, out_dir: str, schema: StarSchema, write: Callable = write_fact) -> dict[str, list[str]]:
    """Write fact rows as a new load and count them; its files by load.  Nobody sees them before they are committed.

    ``write`` takes the rows, a folder and the partition columns.
    """
    load = new_load()
    write(rows, f"{out_dir}/{FACT_FOLDER}/{load}", schema.period)
    return _counted_files(rows.sparkSession, out_dir, schema, load)


def rewrite_files(
    spark: SparkSession, out_dir: str, schema: StarSchema, names: Iterable[str], mend: Callable[[DataFrame], DataFrame]
) -> dict[str, list[str]]:
    """Write the rows of some files, as ``mend`` changes them, as a new load; its files by load.

    Each file holds one period and has its size already.  So every period is written from its own
    files, and no row is shuffled or sorted.  ``mend`` must leave the period as it is.
    """
    load = new_load()

    def write(period: str, files: list[str]) -> None:
        rows = mend(read_rows(spark, out_dir, schema, files)).select(*schema.stored_columns).drop(*schema.period)
        write_json(rows, f"{out_dir}/{FACT_FOLDER}/{load}/{period}", [])

    run_together(*(partial(write, period, files) for period, files in files_by_period(names).items()))
    return _counted_files(spark, out_dir, schema, load)


def files_by_period(names: Iterable[str]) -> dict[str, list[str]]:
    """Fact files by their period's folders, such as ``i94yr=2016/i94mon=8``."""
    found = defaultdict(list)
    for name in sorted(names):
        found[name.split("/", 1)[1].rsplit("/", 1)[0]].append(name)
    return dict(found)


def _counted_files(spark: SparkSession, out_dir: str, schema: StarSchema, load: str) -> dict[str, list[str]]:
    """Keep the contents of a load that has been written; its files by load."""
    path = f"{out_dir}/{CONTENTS_FOLDER}/{load}"
    written = read_rows(spark, out_dir, schema, [load]).select("file", schema.batch_column, *schema.period, arrival_column(schema))
    written.groupBy("file", schema.batch_column, *schema.period).agg(
        F.count("*").alias("rows"), F.collect_set(arrival_column(schema)).alias("dates")
    ).write.parquet(path)
    files = spark.read.schema(contents_schema(schema)).parquet(path).select("file").distinct().collect()
    return {load: sorted(r.file for r in files)}


def arrival_column(schema: StarSchema) -> str:
    return next(d.output for d in schema.dates if d.month_fallback)


def contents_schema(schema: StarSchema) -> str:
    types = schema.output_types()
    period = ", ".join(f"{c} {types[c]}" for c in schema.period)
    return f"file string, {schema.batch_column} string, {period}, rows bigint, dates array<date>"


def contents(spark: SparkSession, out_dir: str, schema: StarSchema, version: Version) -> DataFrame:
    """Rows and arrival dates per file, batch and period of a version."""
    if not version.files:
        return spark.createDataFrame([], contents_schema(schema))
    paths = [f"{out_dir}/{CONTENTS_FOLDER}/{load}" for load in version.files]
    rows = spark.read.schema(contents_schema(schema)).parquet(*paths)
    if not version.partial:
        return rows
    left = [(name,) for load in version.partial for name in version.files[load]]
    of_partial = F.substring_index("file", "/", 1).isin(version.partial)
    return rows.where(~of_partial).unionByName(
        rows.where(of_partial).join(spark.createDataFrame(left, "file string"), "file", "left_semi")
    )


def read_rows(spark: SparkSession, out_dir: str, schema: StarSchema, names: Iterable[str]) -> DataFrame:
    """Rows of loads or single files, all columns as stored, with the name of their ``file``."""
    folder = f"{out_dir}/{FACT_FOLDER}"
    paths = [f"{folder}/{name}" for name in names]
    if not paths:
        return spark.createDataFrame([], f"{schema.stored_schema_ddl()}, file string")
    rows = spark.read.schema(schema.stored_schema_ddl()).option("basePath", folder).json(paths)
    file = F.regexp_extract("_metadata.file_path", "load=[0-9a-f]+/.*$", 0)
    return rows.select(*schema.stored_columns, file.alias("file"))


def read_store(spark: SparkSession, out_dir: str, schema: StarSchema, version: Version | None = None) -> DataFrame:
    """All rows of a version, by default the latest; loads that are complete are read by folder."""
    version = version or read_version(spark, out_dir)
    whole = [load for load in version.files if load not in version.partial]
    return read_rows(spark, out_dir, schema, [*whole, *(f for load in version.partial for f in version.files[load])])


# --- the calendar ------------------------------------------------------------------------

def read_stored_calendar(spark: SparkSession, out_dir: str, version: Version | None = None) -> DataFrame:
    """Every arrival date of the store once, with its year, month and day."""
    folders = (version or read_version(spark, out_dir)).calendar
    if not folders:
        return spark.createDataFrame([], CALENDAR_SCHEMA)
    base = f"{out_dir}/{CALENDAR_FOLDER}"
    stored = spark.read.schema(CALENDAR_SCHEMA).option("basePath", base).json([f"{base}/{f}" for f in folders])
    return stored.select("arr_date", "year", "month", "day")


def _calendar_after(
    spark: SparkSession, out_dir: str, schema: StarSchema, before: Version, after: Version, change: Change
) -> list[str]:
    """Folders of the calendar once the change is made: new dates are added; if rows went, it is written anew."""
    if not change.adds and not change.removes:
        return list(before.calendar)
    kept = [] if change.removes else list(before.calendar)
    held = contents(spark, out_dir, schema, after if change.removes else Version(files=change.adds))
    dates = calendar_rows(held.select(F.explode("dates").alias("arr_date")))
    if kept:
        dates = dates.join(read_stored_calendar(spark, out_dir, before).select("arr_date"), "arr_date", "left_anti")
    folder = new_load()
    dates.coalesce(1).write.partitionBy("year", "month").json(f"{out_dir}/{CALENDAR_FOLDER}/{folder}")
    return [*kept, folder]
