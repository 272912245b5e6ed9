"""Properties of the conformed fact over the small tables."""

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions.casts import int_text, lenient_int
from starloom.operators import cleaning, conform
from starloom.plans.arrivals import ARRIVALS as S
from tests.support import spark_rows


@pytest.fixture(scope="module")
def fact(spark, small_dir):
    return jobs.conform_fact(spark, small_dir).cache()


def test_conforming_keeps_every_cleaned_row(spark, small_dir, fact):
    assert fact.count() == jobs.clean_fact(spark, small_dir).count()


def test_every_output_key_is_a_member(spark, small_dir, fact):
    dims = jobs.rule_dims(spark, small_dir)
    for fk in S.keys:
        d = dims[fk.rule]
        key = F.col(d.source.key)
        members = d.prepared.select((int_text(lenient_int(key)) if fk.integer else key).alias(fk.output))
        orphans = fact.select(fk.output).distinct().join(members, fk.output, "left_anti")
        assert orphans.count() == 0, fk.rule


def test_only_departures_stay_missing(fact):
    row = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in (k.output for k in S.keys)]).first()
    assert all(v == 0 for v in row)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_result_does_not_depend_on_partitioning(spark, small_dir, fact, partitions):
    typed = jobs.typed(spark, small_dir).repartition(partitions)
    keys = conform.key_sets(jobs.rule_dims(spark, small_dir), S)
    again = conform.conform_fact(cleaning.clean_fact(typed, S), keys, S)
    assert spark_rows(again) == spark_rows(fact)


def test_reconciliation_balances(spark, small_dir):
    counted = cleaning.counted_fact(jobs.typed(spark, small_dir), S)
    counts = cleaning.batch_cleaning_counts(counted, S)
    clean = cleaning.clean_from_counted(counted, S).groupBy("source_file").agg(F.count(F.lit(1)).alias("kept"))
    bad = counts.join(clean, "source_file", "left").where(
        F.col("rows_read") != F.col("duplicates") + F.col("null_keys") + F.coalesce(F.col("kept"), F.lit(0))
    )
    assert bad.count() == 0
