"""Repeated records are counted by all columns, whichever way their copies are found."""

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators import cleaning
from starloom.operators.projection import project_typed
from starloom.plans.arrivals import ARRIVALS as S
from starloom.plans.load import stage_counted
from starloom.sources.sinks import write_fact
from tests.builders import raw_rows
from tests.support import spark_rows


def test_copies_are_the_same_with_and_without_slots(spark):
    values = [(0.0, "a"), (-0.0, "a"), (float("nan"), None), (float("nan"), None), (None, "a"), (None, "a"), (None, "b"), (1.0, None)]
    rows = spark.createDataFrame(values, "number double, count string")
    by_slots = cleaning.distinct_rows(rows, cleaning.repeated_slots(rows))
    assert spark_rows(by_slots) == spark_rows(cleaning.distinct_rows(rows))
    assert sorted(r.copies for r in by_slots.collect()) == [1, 1, 2, 2, 2]


def test_negative_zero_reads_as_zero_in_every_row(spark):
    rows = spark.createDataFrame([(-0.0, "once"), (-0.0, "twice"), (-0.0, "twice")], "number double, text string")
    by_slots = cleaning.distinct_rows(rows, cleaning.repeated_slots(rows))
    assert {str(r.number) for r in by_slots.collect()} == {"0.0"}


def test_distinct_rows_shuffles_only_repeated_records(spark, small_dir):
    plan = jobs.distinct_rows(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Aggregate") == 1


def test_rows_that_only_share_a_slot_stay_apart(spark):
    rows = spark.range(100).withColumn("text", F.lit("t"))
    everywhere = spark.range(cleaning.HASH_SLOTS >> 6).select(F.col("id").alias("_word"), F.lit(-1).cast("bigint").alias("_bits"))
    assert spark_rows(cleaning.count_copies(rows, slots=everywhere)) == spark_rows(cleaning.count_copies(rows))


def test_staging_marks_only_repeated_rows_for_the_shuffle(spark, tmp_path):
    raw = raw_rows(spark, *({"cicid": str(i // 2 if i < 20 else i)} for i in range(500)))
    typed = project_typed(raw, S)
    slots = cleaning.repeated_slots(typed, S.typed_names)
    assert slots.agg(F.sum(F.bit_count("_bits"))).first()[0] == 10
    staged = stage_counted(spark, typed, str(tmp_path), "run", S)
    assert spark_rows(staged) == spark_rows(cleaning.counted_fact(typed, S))
    assert staged.agg(F.sum("copies")).first()[0] == 500


def test_fact_files_are_compressed(spark, tmp_path):
    rows = spark.range(5000).select("id", F.lit(2016).alias("year"))
    write_fact(rows, str(tmp_path / "fact"), ["year"])
    files = list((tmp_path / "fact" / "year=2016").glob("part-*"))
    assert sum(f.stat().st_size for f in files) < 5000 * len('{"id":1000}')
    assert spark.read.schema("id bigint, year int").json(str(tmp_path / "fact")).distinct().count() == 5000
