"""The end-to-end star-schema load.

One run prepares the dimensions, then conforms every batch file given to it in
one plan (not a loop over files): type, de-duplicate per batch, drop NULL keys,
validate against the prepared dimensions, repair and convert dates.  It writes
the fact, the calendar, a ledger of loaded batches and the audit reports.

The fact is shuffled once, to write partitions of even files.  To de-duplicate
each batch, only hashes and the rows that seem repeated are shuffled.  The distinct
rows with their copy counts are staged once as a Parquet table in the run's shared
output folder, which cuts the lineage; every later action (fact write, reports) reads
it, and the dimension lookups are broadcast hash joins inside the same stages.

Readers see a load's dimensions, rows and dates together, from its record in the
store's log on (``starloom.sources.store``).  Loads may run at the same time, and
beside streams into the same store.  Write modes:

* ``append``  - add this load's rows to the store (the default).
* ``replace`` - replace the stored partitions this load writes, whichever
  batches their rows came from.
* ``correct`` - replace all stored rows of the given batches and no others.
* ``resume``  - as ``correct``, but only for those of the given batches that are
  not completely stored.

The ledger records how many rows each run kept per batch and partition.  A batch
is completely stored if the store still holds as many as its last run kept.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.concurrency import run_together
from starloom.model import StarSchema
from starloom.operators.cleaning import clean_from_counted, counted_fact, rejected_rows, repeated_slots
from starloom.operators.conform import DEFAULT_MAX_BROADCAST_KEYS, conform_for_store, key_sets, validate_fact
from starloom.operators.dimensions import RuleDimension, dimension_key_report, rule_dimensions
from starloom.operators.quality import integrity_report, load_reconciliation
from starloom.sources.dimension_files import read_lookup_csv
from starloom.sources.fact_files import list_batch_files, pandas_sas_chunks, scan_fact_batches
from starloom.sources.files import exists, remove_tree
from starloom.sources.sinks import read_json, write_dimensions, write_fact
from starloom.sources.store import (
    Change,
    Version,
    commit,
    contents,
    new_load,
    read_rows,
    read_store,
    read_stored_calendar,
    read_version,
    save_rows,
)

LEDGER_FOLDER = "_ledger"
STAGING_FOLDER = "_staging"
QUARANTINE_FOLDER = "quarantine"
REPORTS_FOLDER = "reports"
LEDGER_SCHEMA = (
    "run_id string, loaded_at timestamp, mode string, source_file string, i94yr int, i94mon int, rows bigint"
)
MODES = ("append", "replace", "correct", "resume")


@dataclass(frozen=True)
class LoadResult:
    """Where a load wrote its outputs, and its reports."""

    run_id: str
    out_dir: str
    schema: StarSchema
    integrity: DataFrame
    reconciliation: DataFrame
    dimension_report: DataFrame
    loaded_files: tuple[str, ...]

    def fact(self, spark: SparkSession) -> DataFrame:
        return stored_fact(spark, self.out_dir, self.schema)

    def rows_by_batch(self, spark: SparkSession) -> DataFrame:
        return fact_rows_by_batch(spark, self.out_dir, self.schema)

    def calendar(self, spark: SparkSession) -> DataFrame:
        return read_stored_calendar(spark, self.out_dir)


def stored_fact(
    spark: SparkSession, out_dir: str, schema: StarSchema, with_batch: bool = False, version: Version | None = None
) -> DataFrame:
    """The stored fact in the written layout; optionally with the batch names, or as of an earlier version."""
    columns = [*schema.output_columns, *([schema.batch_column] if with_batch else [])]
    return read_store(spark, out_dir, schema, version).select(*columns)


def fact_rows_by_batch(spark: SparkSession, out_dir: str, schema: StarSchema) -> DataFrame:
    """Stored fact rows per batch file, from the counts kept beside the log."""
    held = contents(spark, out_dir, schema, read_version(spark, out_dir))
    return held.groupBy(schema.batch_column).agg(F.sum("rows").alias("fact_rows"))


def prepare_and_store_dimensions(
    spark: SparkSession, lookups: Mapping[str, DataFrame], out_dir: str, schema: StarSchema
) -> tuple[dict[str, RuleDimension], DataFrame]:
    """Prepare every rule dimension, make them those of the store, and read them back; also their key report."""
    dims = rule_dimensions(lookups, schema)
    load, stored = save_dimensions(spark, dims, out_dir)
    commit(spark, out_dir, schema, lambda version: Change("dimensions", dimensions=load))
    return stored, dimension_key_report(dims)


def save_dimensions(
    spark: SparkSession, dims: Mapping[str, RuleDimension], out_dir: str
) -> tuple[str, dict[str, RuleDimension]]:
    """Write the dimensions of a load, each to a JSON folder named after its rule, and read them back.

    The fact is conformed against the stored copy, so the lookups a load
    used are exactly the ones it wrote, and their lineage ends at the store.
    """
    load = new_load()
    write_dimensions({f"{rule}/{load}": d.prepared for rule, d in dims.items()}, out_dir)
    return load, {rule: _stored_dimension(spark, d, out_dir, load) for rule, d in dims.items()}


def _stored_dimension(spark: SparkSession, dim: RuleDimension, out_dir: str, load: str) -> RuleDimension:
    columns = ", ".join(f"`{c}` string" for c in dim.raw.columns)
    rows = read_json(spark, f"{out_dir}/{dim.rule}/{load}", columns)
    return RuleDimension(dim.rule, dim.source, dim.default, rows, stored=True)


# --- which batches are stored ----------------------------------------------------------

def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/{LEDGER_FOLDER}"
    return read_json(spark, path, LEDGER_SCHEMA).drop("load") if exists(spark, path) else None


def complete_batches(spark: SparkSession, out_dir: str, schema: StarSchema) -> set[str]:
    """Batches of which the store holds all rows that their last run kept, in every partition."""
    ledger = read_ledger(spark, out_dir)
    if ledger is None:
        return set()
    b = schema.batch_column
    last = Window.partitionBy(b).orderBy(F.desc("loaded_at"))
    kept = ledger.withColumn("run", F.rank().over(last)).where("run = 1")
    held = (
        contents(spark, out_dir, schema, read_version(spark, out_dir))
        .groupBy(b, *schema.period)
        .agg(F.sum("rows").alias("held"))
    )
    same = reduce(and_, (kept[c].eqNullSafe(held[c]) for c in (b, *schema.period)))
    checked = kept.join(held, same, "left").select(kept[b], (F.coalesce("held", F.lit(0)) >= F.col("rows")).alias("whole"))
    return {r[0] for r in checked.groupBy(b).agg(F.min("whole").alias("whole")).where("whole").collect()}


# --- replacing stored rows ---------------------------------------------------------------

def files_of_periods(spark: SparkSession, out_dir: str, schema: StarSchema, version: Version, periods: DataFrame) -> list[str]:
    """Fact files of a version that hold rows of the given periods; each file holds one period."""
    held = contents(spark, out_dir, schema, version)
    same = reduce(and_, (held[c].eqNullSafe(periods[c]) for c in schema.period))
    return sorted(r.file for r in held.join(periods, same, "left_semi").select("file").distinct().collect())


def without_batches(
    spark: SparkSession, out_dir: str, schema: StarSchema, version: Version, batches: Collection[str]
) -> tuple[dict[str, list[str]], list[str]]:
    """Take batches out of a version: files written with the other batches' rows, and the files they replace.

    Only files that hold rows of these batches are read.
    """
    own = F.coalesce(F.col(schema.batch_column).isin(list(batches)), F.lit(False))
    held = contents(spark, out_dir, schema, version)
    shared = held.groupBy("file").agg(F.max(own).alias("own"), F.min(own).alias("only")).where("own").collect()
    mixed = [r.file for r in shared if not r.only]
    others = save_rows(read_rows(spark, out_dir, schema, mixed).where(~own).drop("file"), out_dir, schema) if mixed else {}
    return others, sorted(r.file for r in shared)


def run_load(
    spark: SparkSession,
    typed: DataFrame,
    lookups: Mapping[str, DataFrame],
    out_dir: str,
    schema: StarSchema,
    mode: str = "append",
    max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS,
) -> LoadResult:
    """Load typed batches (see ``typed_union``) and lookups into ``out_dir``.

    ``typed`` is read several times, so store it first if that is costly (as ``load_folders`` does).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    run_id = uuid.uuid4().hex
    b = schema.batch_column

    source_dims = rule_dimensions(lookups, schema)
    dims_load, dims = save_dimensions(spark, source_dims, out_dir)
    dim_report = dimension_key_report(source_dims)
    keys = key_sets(dims, schema, max_broadcast_keys)

    if mode == "resume":
        done = complete_batches(spark, out_dir, schema)
        typed = typed.where(~F.col(b).isin(list(done))) if done else typed

    # The distinct rows with their copy counts are staged as a Parquet table
    # in the shared output folder: later steps read only the columns they
    # need, and a lost executor costs a re-read, not a re-run of the shuffle.
    staging = f"{out_dir}/{STAGING_FOLDER}/{run_id}"
    try:
        counted = stage_counted(spark, typed, out_dir, run_id, schema)
        cleaning, kept = _cleaning_counts(counted, schema)
        loaded = tuple(sorted(cleaning))
        validated = validate_fact(clean_from_counted(counted, schema), keys, schema)
        adds = save_rows(conform_for_store(validated, schema), out_dir, schema, write_fact) if loaded else {}
        written = contents(spark, out_dir, schema, Version(files={load: names for load, names in adds.items() if names}))

        def change(version: Version) -> Change:
            others, removes = {}, []
            if mode == "replace":
                removes = files_of_periods(spark, out_dir, schema, version, written.select(*schema.period).distinct())
            elif mode != "append" and loaded:
                others, removes = without_batches(spark, out_dir, schema, version, loaded)
            return Change(mode, {**adds, **others}, removes, dims_load)

        commit(spark, out_dir, schema, change)

        # The ledger comes last: a batch without an entry is loaded again by a
        # resumed run, which replaces its rows.  A batch whose rows were all
        # removed is recorded as well, with no rows.
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entries = [(run_id, now, mode, *entry) for entry in kept]
        entries += [(run_id, now, mode, f, None, None, 0) for f in set(loaded) - {entry[0] for entry in kept}]
        ledger = spark.createDataFrame(entries, LEDGER_SCHEMA)
        saved = written.groupBy(b).agg(F.sum("rows").alias("rows_saved"))
        cleaning_df = spark.createDataFrame(
            [(name, *counts) for name, counts in cleaning.items()],
            f"`{b}` string, rows_read bigint, duplicates bigint, null_keys bigint",
        )
        _, _, reconciliation, integrity, dim_report = run_together(
            lambda: ledger.coalesce(1).write.json(f"{out_dir}/{LEDGER_FOLDER}/load={run_id}"),
            lambda: quarantine(rejected_rows(counted, schema), out_dir, run_id),
            lambda: _write_report(load_reconciliation(cleaning_df, saved, b), out_dir, "reconciliation", run_id),
            lambda: _write_report(integrity_report(validated, schema), out_dir, "integrity", run_id),
            lambda: _write_report(dim_report, out_dir, "dimension_keys", run_id),
        )
    finally:
        remove_tree(spark, staging)
    return LoadResult(run_id, out_dir, schema, integrity, reconciliation, dim_report, loaded)


def _cleaning_counts(counted: DataFrame, schema: StarSchema) -> tuple[dict[str, tuple[int, int, int]], list[tuple]]:
    """Per batch the rows read, repeated and without a key; and (batch, year, month, rows kept) where any are.

    One pass over the distinct rows gives a table of batches and periods, from which both are summed up.
    """
    pk = F.col(schema.primary_key)
    per_period = counted.groupBy(schema.batch_column, *schema.period).agg(
        F.sum("copies").alias("rows_read"),
        F.count("*").alias("distinct_rows"),
        F.count_if(pk.isNull()).alias("null_keys"),
        F.count(pk).alias("kept"),
    )
    totals: dict[str, tuple[int, int, int]] = {}
    kept = []
    for batch, year, month, read, distinct, null_keys, rows in per_period.collect():
        before = totals.get(batch, (0, 0, 0))
        totals[batch] = (before[0] + read, before[1] + read - distinct, before[2] + null_keys)
        if rows:
            kept.append((batch, year, month, rows))
    return totals, kept


def load_folders(
    spark: SparkSession,
    batch_folder: str,
    lookup_folder: str,
    out_dir: str,
    schema: StarSchema,
    mode: str = "append",
    sas_decoder=pandas_sas_chunks,
) -> LoadResult:
    """Load a folder of batch files and a folder of headed CSV lookups, named after their tables, into ``out_dir``.

    The typed rows are stored first, so that each batch file is decoded once.
    """
    names = {path: path.rsplit("/", 1)[-1] for path in list_batch_files(spark, lookup_folder)}
    lookups = {name[:-4]: read_lookup_csv(spark, path) for path, name in names.items() if name.endswith(".csv")}
    staging = f"{out_dir}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    try:
        typed = stored(scan_fact_batches(spark, batch_folder, schema, sas_decoder), f"{staging}/typed")
        return run_load(spark, typed, lookups, out_dir, schema, mode)
    finally:
        remove_tree(spark, staging)


def quarantine(rejected: DataFrame, out_dir: str, run_id: str) -> str:
    """Store rows removed by cleaning, with reason and copies removed, for this run."""
    path = f"{out_dir}/{QUARANTINE_FOLDER}/run_id={run_id}"
    rejected.write.mode("overwrite").json(path)
    return path


def stage_counted(spark: SparkSession, typed: DataFrame, out_dir: str, run_id: str, schema: StarSchema) -> DataFrame:
    """Write the distinct typed rows with their copy counts once; return them read back.

    ``typed`` is read three times: to find repeated rows by hash, to keep the others, and to count copies.
    """
    folder = f"{out_dir}/{STAGING_FOLDER}/{run_id}"
    slots = stored(repeated_slots(typed, schema.typed_names), f"{folder}/repeated")
    return stored(counted_fact(typed, schema, slots), f"{folder}/distinct")


def stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows written as Parquet and read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_report(df: DataFrame, out_dir: str, name: str, run_id: str) -> DataFrame:
    """Store a report of this run and return it read back from the store."""
    path = f"{out_dir}/{REPORTS_FOLDER}/{name}/run_id={run_id}"
    df.coalesce(1).write.mode("overwrite").json(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return read_json(df.sparkSession, path, ddl).select(*df.columns)
