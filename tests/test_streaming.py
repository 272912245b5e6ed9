"""Streaming loads equal the batch load, across a stop and restart."""

import tempfile
import time

from pyspark.sql import functions as F

from starloom.operators import cleaning, conform, dimensions, quality
from starloom.operators.projection import project_typed
from starloom.plans.arrivals import ARRIVALS as S
from starloom.plans.load import prepare_and_store_dimensions, stored_fact
from starloom.sources.store import read_stored_calendar
from starloom.streaming import loads as streaming
from tests.builders import lookups, raw_rows
from tests.support import spark_rows


def _raw(spark):
    rows = []
    for month, name in ((4, "i94_apr16_sub.sas7bdat"), (5, "i94_may16_sub.sas7bdat")):
        for i in range(1, 9):
            rows.append({"cicid": str(month * 100 + i), "i94mon": str(month), "source_file": name, "i94port": "NYC" if i % 2 else "LAX"})
        rows.append({"cicid": str(month * 100 + 1), "i94mon": str(month), "source_file": name, "i94port": "NYC"})
        rows.append({"cicid": None, "i94mon": str(month), "source_file": name, "i94addr": None})
    return raw_rows(spark, *rows)


def _run(spark, start):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    src, out = f"{root}/in", f"{root}/out"
    raw = _raw(spark)
    # Each batch arrives as two files, so a repeated record can span micro-batches.
    halves = [raw.where(F.col("cicid").isNull() | (F.col("cicid").cast("double") % 2 == p)) for p in (0, 1)]
    dims, _ = prepare_and_store_dimensions(spark, lookups(spark), out, S)
    halves[0].write.mode("append").parquet(src)
    for i in range(2):
        stream = streaming.read_batch_stream(spark, src, raw.schema, max_files_per_trigger=1)
        start(stream, dims, out, f"{root}/ckpt")
        if i == 0:
            halves[1].write.mode("append").parquet(src)
    return raw, out


def _batch_validated(spark, raw):
    keys = conform.key_sets(dimensions.rule_dimensions(lookups(spark), S), S)
    return conform.validate_fact(cleaning.clean_fact(project_typed(raw, S), S), keys, S)


def test_stream_fact_load_matches_batch(spark):
    def start(stream, dims, out, ckpt):
        streaming.start_fact_stream(stream, dims, out, ckpt, S).await_all()

    raw, out = _run(spark, start)
    expected = conform.conform_validated(_batch_validated(spark, raw), S, with_batch=False)
    assert spark_rows(stored_fact(spark, out, S)) == spark_rows(expected)
    dates = read_stored_calendar(spark, out)
    assert dates.count() == dates.select("arr_date").distinct().count() == expected.select("arr_date").distinct().count()


def test_stream_integrity_matches_batch(spark):
    def start(stream, dims, out, ckpt):
        streaming.start_integrity_stream(stream, dims, f"{out}/integrity", ckpt, S).awaitTermination()

    raw, out = _run(spark, start)
    got = streaming.read_result(spark, f"{out}/integrity", streaming.INTEGRITY_SCHEMA)
    assert spark_rows(got) == spark_rows(quality.integrity_report(_batch_validated(spark, raw), S))


def test_stream_monthly_counts_match_batch(spark):
    def start(stream, dims, out, ckpt):
        streaming.start_monthly_counts(stream, dims, f"{out}/counts", ckpt, S).awaitTermination()

    raw, out = _run(spark, start)
    got = streaming.read_result(spark, f"{out}/counts", streaming.MONTHLY_COUNTS_SCHEMA)
    fact = conform.conform_validated(_batch_validated(spark, raw), S)
    expected = fact.groupBy("port_id", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    assert spark_rows(got) == spark_rows(expected)


def _clean(spark, folder, cicids, remember):
    """Let one more file arrive and run the stream again; records in its state and rows written so far."""
    records = [{"cicid": str(i), "source_file": "a.csv"} for i in cicids]
    raw_rows(spark, *records).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = streaming.read_batch_stream(spark, f"{folder}/in", raw_rows(spark, {}).schema)
    writer = streaming.clean_stream(stream, S, remember).writeStream.option("checkpointLocation", f"{folder}/progress")
    with streaming.state_partitions(spark, 2):
        query = writer.option("path", f"{folder}/out").trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["numRowsTotal"], spark.read.parquet(f"{folder}/out").count()


def test_repeats_go_across_a_restart(spark, tmp_path):
    assert _clean(spark, tmp_path, range(20), "1 hour") == (20, 20)
    assert _clean(spark, tmp_path, [*range(15), 99], "1 hour") == (21, 21)


def test_records_leave_the_state_when_their_time_is_over(spark, tmp_path):
    _clean(spark, tmp_path, range(20), "1 second")
    time.sleep(2)
    _clean(spark, tmp_path, [30], "1 second")
    in_state, rows = _clean(spark, tmp_path, [31], "1 second")
    assert in_state <= 2 and rows == 22
