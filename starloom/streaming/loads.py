"""Streaming variants of the load, for batch files that keep arriving.

Raw batch files land in a folder; a file stream source picks them up in
micro-batches (``max_files_per_trigger`` bounds each).  Records are typed,
de-duplicated per batch with streaming state (the batch column is part of
the de-duplication key, so a record split over several files or
micro-batches is still kept once), stripped of NULL keys and validated
against dimensions prepared once up front (stream-static broadcast joins).

Outputs and their guarantees:

* fact and calendar: each micro-batch is committed to the store's log with its
  number, so a restart neither loses nor repeats one, and readers see only
  committed files;
* running counts and the integrity report: streaming aggregations whose
  state is checkpointed; each micro-batch rewrites the complete (small)
  result table, which makes a replayed batch harmless.

For large streams the RocksDB state store keeps de-duplication state on
local disk instead of the JVM heap.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.model import StarSchema
from starloom.operators.conform import (
    DEFAULT_MAX_BROADCAST_KEYS,
    conform_for_store,
    conform_validated,
    key_sets,
    validate_fact,
)
from starloom.operators.dimensions import RuleDimension
from starloom.operators.projection import project_typed
from starloom.operators.quality import rule_counts, unpivot_rule_counts
from starloom.sources.files import read_text
from starloom.sources.sinks import read_json
from starloom.sources.store import Change, Version, commit, read_version, save_rows

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: How long the parts of one batch may keep arriving; repeats are found that long.
REMEMBER = "31 days"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (must be set before a query first starts)."""
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def read_batch_stream(
    spark: SparkSession,
    folder: str,
    raw_schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int = 1,
    batch_column: str = "source_file",
) -> DataFrame:
    """Raw records from files arriving in ``folder``.

    Files that carry no batch column are tagged with their own file name.
    """
    reader = spark.readStream.schema(raw_schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.format(fmt).load(folder)
    if batch_column not in raw_schema.fieldNames():
        df = df.withColumn(batch_column, F.col("_metadata.file_name"))
    return df


def clean_stream(raw: DataFrame, schema: StarSchema, remember: str = REMEMBER) -> DataFrame:
    """Typed records, one copy per batch (stateful), NULL keys removed.

    A record is remembered for ``remember`` after it arrived and then leaves the state.  Its time
    is that of the micro-batch, so no record is ever too late and none is dropped for its age.
    """
    arrived = project_typed(raw, schema).withColumn("arrived", F.current_timestamp())
    once = arrived.withWatermark("arrived", remember).dropDuplicatesWithinWatermark(schema.typed_names)
    return once.where(F.col(schema.primary_key).isNotNull()).select(*schema.typed_names)


def validated_stream(
    raw: DataFrame,
    dims: Mapping[str, RuleDimension],
    schema: StarSchema,
    max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS,
    remember: str = REMEMBER,
) -> DataFrame:
    """The cleaned stream with a status per rule (stream-static lookups)."""
    keys = key_sets(dims, schema, max_broadcast_keys)
    return validate_fact(clean_stream(raw, schema, remember), keys, schema)


@dataclass(frozen=True)
class StreamLoad:
    """Running queries of a streaming load and where they write."""

    out_dir: str
    checkpoint_dir: str
    queries: tuple[StreamingQuery, ...]

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Number of state partitions for queries started inside the block.

    A stateful query fixes its state partitioning when it first starts (the
    query clones the session conf then) and keeps it in its checkpoint, so
    the setting applies only while the query is being started.  ``None``
    keeps the session's ``spark.sql.shuffle.partitions``.
    """
    key = "spark.sql.shuffle.partitions"
    if partitions is None:
        yield
        return
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_fact_stream(
    raw: DataFrame,
    dims: Mapping[str, RuleDimension],
    out_dir: str,
    checkpoint_dir: str,
    schema: StarSchema,
    available_now: bool = True,
    interval: str = "1 minute",
    partitions: int | None = None,
    remember: str = REMEMBER,
) -> StreamLoad:
    """Stream conformed fact rows and new calendar dates into the store.

    Each micro-batch is a load of its own, so batch loads and other streams can write to the
    same store.  Its record names the stream and the micro-batch: one that is repeated after
    a restart is recognised and left out.
    """
    spark = raw.sparkSession
    progress = f"{checkpoint_dir}/fact"
    fact = conform_for_store(validated_stream(raw, dims, schema, remember=remember), schema)

    def store(batch: DataFrame, number: int) -> None:
        stream = json.loads(read_text(spark, f"{progress}/metadata"))["id"]
        if read_version(spark, out_dir).streams.get(stream, -1) >= number:
            return
        adds = save_rows(batch, out_dir, schema)

        def change(version: Version) -> Change | None:
            done = version.streams.get(stream, -1) >= number
            return None if done else Change("stream", adds, stream=(stream, number))

        commit(spark, out_dir, schema, change)

    writer = fact.writeStream.option("checkpointLocation", progress).foreachBatch(store)
    with state_partitions(spark, partitions):
        return StreamLoad(out_dir, checkpoint_dir, (_trigger(writer, available_now, interval).start(),))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").json(path)

    return write


def start_monthly_counts(
    raw: DataFrame,
    dims: Mapping[str, RuleDimension],
    result_path: str,
    checkpoint_dir: str,
    schema: StarSchema,
    key: str = "port_id",
    available_now: bool = True,
    interval: str = "1 minute",
    partitions: int | None = None,
) -> StreamingQuery:
    """Running arrivals per (key, reporting period), state checkpointed."""
    fact = conform_validated(validated_stream(raw, dims, schema), schema, with_batch=False)
    counts = fact.groupBy(key, *schema.period).agg(F.count(F.lit(1)).alias("arrivals"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint_dir}/monthly_counts")
        .foreachBatch(_overwrite_each_batch(result_path))
    )
    with state_partitions(raw.sparkSession, partitions):
        return _trigger(writer, available_now, interval).start()


def start_integrity_stream(
    raw: DataFrame,
    dims: Mapping[str, RuleDimension],
    result_path: str,
    checkpoint_dir: str,
    schema: StarSchema,
    available_now: bool = True,
    interval: str = "1 minute",
    partitions: int | None = None,
) -> StreamingQuery:
    """Running integrity counts per batch and rule, state checkpointed.

    The per-batch conditional counts are the streaming state; each
    micro-batch unpivots the complete table into (batch, rule) rows.
    """
    validated = validated_stream(raw, dims, schema)

    def write(batch: DataFrame, _batch_id: int) -> None:
        unpivot_rule_counts(batch, schema).coalesce(1).write.mode("overwrite").json(result_path)

    wide = rule_counts(validated, schema, unpivot=False)
    writer = (
        wide.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint_dir}/integrity")
        .foreachBatch(write)
    )
    with state_partitions(raw.sparkSession, partitions):
        return _trigger(writer, available_now, interval).start()


INTEGRITY_SCHEMA = "source_file string, rule string, null_before bigint, incorrect bigint, null_after bigint"
MONTHLY_COUNTS_SCHEMA = "port_id string, i94yr int, i94mon int, arrivals bigint"


def read_result(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return read_json(spark, path, ddl)
