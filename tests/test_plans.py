"""Plan shape: native expressions only, broadcast lookups, pruned scans."""

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators import conform, dimensions
from starloom.operators.projection import project_typed
from starloom.plans.arrivals import ARRIVALS as S
from tests.builders import lookups, raw_rows
from tests.support import spark_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_conform_plan_is_native_and_broadcast(spark, small_dir):
    plan = _plan(jobs.conform_fact(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == len(S.keys)
    # The only shuffled join is the full outer merge of the two port sources.
    assert "LeftOuter" not in "".join(line for line in plan.splitlines() if "SortMergeJoin" in line)


def test_fact_scan_reads_only_load_columns(spark, small_dir):
    plan = _plan(jobs.cleaned(spark, small_dir))
    assert "airline" not in plan and "fltno" not in plan and "i94cit" not in plan


def test_integrity_report_is_one_fact_aggregation(spark, small_dir):
    plan = _plan(jobs.integrity_report(spark, small_dir))
    # One exchange for the per-batch de-duplication, one for the report.
    scans = plan.count("arrival_records.parquet")
    assert scans == 1


def test_summaries_aggregate_before_labels(spark, small_dir):
    df = jobs.arrivals_by_port(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join LeftOuter")
    assert join_at != -1
    assert "Aggregate [port_id" in optimized[join_at:]


def test_many_integer_keys_are_packed_and_broadcast(spark):
    """2,000 countries are too many for the limit of 200 rows, but fit into 33 rows of 64 bits."""
    members = spark.range(100, 2100).select((F.col("id") + F.when(F.col("id") > 1500, 7).otherwise(0)).cast("string").alias("country_id"))
    countries = members.select("country_id", F.lit("c").alias("country"), F.lit("r").alias("region"))
    dims = dimensions.rule_dimensions(lookups(spark, countries=countries), S)
    rows = [{"cicid": str(i), "i94res": str(v) if v is not None else None} for i, v in enumerate([99, 100, 163, 164, 1500, 1501, 1507, 1508, 2106, 2107, -1, None])]
    fact = project_typed(raw_rows(spark, *rows), S)
    few, many = (conform.key_sets(dims, S, limit) for limit in (200, 1_000_000))
    assert set(few.packed) == {"resid"} and not many.packed
    checked = conform.validate_fact(fact, few, S)
    assert spark_rows(checked) == spark_rows(conform.validate_fact(fact, many, S))
    assert "SortMergeJoin" not in checked._jdf.queryExecution().executedPlan().toString()
