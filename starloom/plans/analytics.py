"""Arrival counts by the model's attributes.

Every summary aggregates the conformed fact first (partial aggregation runs
map-side, so a hot port or month never gathers its rows in one task) and
only then joins the few aggregated rows to a one-row-per-key label table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.casts import int_text, lenient_int
from starloom.model import StarSchema
from starloom.operators.dimensions import RuleDimension

ARRIVALS = "arrivals"

# Age bands on the integer age: (label, lowest age, highest age or None).
AGE_BANDS = (
    ("0-17", 0, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
)
UNKNOWN_AGE = "unknown"

# Length-of-stay bands in days: (label, lowest, highest or None).
STAY_BANDS = (
    ("0-3", 0, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181+", 181, None),
)
NO_DEPARTURE = "no departure"
NEGATIVE_STAY = "negative"


def count_by(conformed: DataFrame, *columns: str | Column) -> DataFrame:
    """Rows per group as ``arrivals``."""
    return conformed.groupBy(*columns).agg(F.count(F.lit(1)).alias(ARRIVALS))


def label_table(dim: RuleDimension, integer: bool, labels: Sequence[str]) -> DataFrame:
    """One row per output key with the greatest label (tuple) in code-point order.

    Integer rules key the table by the dimension key read as a lenient
    integer in plain decimal, matching the conformed output key.
    """
    src = dim.source
    key = F.col(src.key)
    k = int_text(lenient_int(key)) if integer else key
    rows = dim.prepared.select(k.alias("_key"), *labels).where(F.col("_key").isNotNull())
    if len(labels) == 1:
        return rows.groupBy("_key").agg(F.max(labels[0]).alias(labels[0]))
    best = F.max(F.struct(*labels)).alias("_best")
    return rows.groupBy("_key").agg(best).select("_key", *[F.col(f"_best.{c}").alias(c) for c in labels])


def arrivals_by_rule(
    conformed: DataFrame,
    dims: Mapping[str, RuleDimension],
    schema: StarSchema,
    rule: str,
    labels: Sequence[str] | None = None,
    period: Sequence[str] = (),
) -> DataFrame:
    """Arrivals per conformed key of ``rule`` (and period), with its labels."""
    fk = schema.key(rule)
    dim = dims[rule]
    src = dim.source
    labels = list(labels) if labels is not None else [c for c in (src.label, src.extra) if c]
    counts = count_by(conformed, fk.output, *period)
    if not labels:
        return counts
    table = label_table(dim, fk.integer, labels).withColumnRenamed("_key", fk.output)
    return counts.join(table, fk.output, "left").select(fk.output, *period, *labels, ARRIVALS)


def band(value: Column, bands: Sequence[tuple[str, int, int | None]]) -> Column:
    """Label of the inclusive integer range holding ``value`` (NULL if none)."""
    expr = None
    for label, lo, hi in bands:
        cond = value >= lo if hi is None else value.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band(age: str = "i94bir") -> Column:
    """Age band label; NULL or negative ages are 'unknown'."""
    a = F.col(age)
    return F.when(a.isNull() | (a < 0), F.lit(UNKNOWN_AGE)).otherwise(band(a, AGE_BANDS))


def arrivals_by_age(conformed: DataFrame, age: str = "i94bir", *others: str) -> DataFrame:
    """Arrivals per age band (and any further grouping columns)."""
    return count_by(conformed, age_band(age).alias("age_band"), *others)


def stay_days(arrival: str = "arr_date", departure: str = "dep_date") -> Column:
    return F.datediff(F.col(departure), F.col(arrival))


def arrivals_by_stay(conformed: DataFrame, arrival: str = "arr_date", departure: str = "dep_date") -> DataFrame:
    """Arrivals per length-of-stay band (departure minus arrival, in days)."""
    days = stay_days(arrival, departure)
    b = (
        F.when(F.col(departure).isNull(), F.lit(NO_DEPARTURE))
        .when(days < 0, F.lit(NEGATIVE_STAY))
        .otherwise(band(days, STAY_BANDS))
    )
    return count_by(conformed, b.alias("stay_band"))


def arrivals_by_region(conformed: DataFrame, dims: Mapping[str, RuleDimension], schema: StarSchema) -> DataFrame:
    """Arrivals per world region of residence (NULL region is one group)."""
    by_country = arrivals_by_rule(conformed, dims, schema, "resid", ["country", "region"])
    return by_country.groupBy("region").agg(F.sum(ARRIVALS).cast("bigint").alias(ARRIVALS))


def arrivals_rollup(conformed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts over the grouping sets (c1..cn), (c1, c2), (c1) and ().

    ``level`` is how many of the columns are rolled up.  Rows are counted by all
    columns first, so only counts are copied for each grouping set.
    """
    cols = list(columns)
    sets = [[F.col(c) for c in s] for s in (cols, cols[:2], cols[:1], [])]
    level = F.bit_count(F.grouping_id(*cols)).cast("int").alias("level")
    return (
        count_by(conformed, *cols)
        .groupingSets(sets, *cols)
        .agg(level, F.sum(ARRIVALS).alias(ARRIVALS))
        .select(*cols, "level", ARRIVALS)
    )


def top_by_period(conformed: DataFrame, period: Sequence[str], key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most arrivals per period, ties by key ascending.

    Ranks run over the per-(period, key) counts, a table bounded by the
    number of keys per period, not over fact rows.
    """
    counts = count_by(conformed, *period, key)
    w = Window.partitionBy(*period).orderBy(F.col(ARRIVALS).desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*period, F.col("rank").cast("int"), key, ARRIVALS)
    )


def approx_distinct_by(conformed: DataFrame, key: str, value: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``key`` with a HyperLogLog sketch.

    Spark's DataSketches HLL keeps exact coupon lists while a group is small
    and switches to a 2^``lg_config_k``-register sketch as it grows (relative
    standard error about 1.04 / 2^(lg_config_k / 2), 0.8 % at 14).  Sketches
    merge map-side, so a group with a third of all rows is never gathered.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_config_k)
    return conformed.groupBy(key).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("est_admissions")
    )


def approx_quartiles_by(conformed: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """p25, p50 and p75 of non-NULL, non-negative ``value`` per ``key``.

    ``percentile_approx`` keeps a mergeable sketch per group, so a group
    with a third of all rows is summarised in pieces before the shuffle.
    """
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        conformed.where(v.isNotNull() & (v >= 0))
        .groupBy(key)
        .agg(q.alias("_q"))
        .select(key, *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
    )


def departures_by_month(conformed: DataFrame, departure: str = "dep_date") -> DataFrame:
    """Departures per calendar year and month of the departure date."""
    d = F.col(departure)
    return count_by(conformed.where(d.isNotNull()), F.year(d).alias("year"), F.month(d).alias("month")).withColumnRenamed(
        ARRIVALS, "departures"
    )


def stay_by(conformed: DataFrame, key: str, arrival: str = "arr_date", departure: str = "dep_date") -> DataFrame:
    """Per key: rows that departed on or after arrival, and their mean and longest stay in days."""
    days = stay_days(arrival, departure)
    return (
        conformed.where(F.col(departure) >= F.col(arrival))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.avg(days).alias("avg_stay_days"),
            F.max(days).alias("max_stay_days"),
        )
    )


def wide_fact(conformed: DataFrame, dims: Mapping[str, RuleDimension], schema: StarSchema) -> DataFrame:
    """The fact with the labels of all its keys and the length of stay, one row per fact row."""
    wide, labels = conformed.select(*schema.output_columns), []
    for fk in schema.keys:
        source = dims[fk.rule].source
        own = [c for c in (source.label, source.extra) if c]
        table = label_table(dims[fk.rule], fk.integer, own).withColumnRenamed("_key", fk.output)
        wide = wide.join(table, fk.output, "left")
        labels.append((fk.rule, own))
    named = [c for _, own in labels for c in own]
    return wide.select(*schema.output_columns, *named, stay_days().alias("stay_days"))


def present_by_day(conformed: DataFrame, key: str, arrival: str = "arr_date", departure: str = "dep_date") -> DataFrame:
    """Visitors present, arriving and departing per calendar day of arrivals and ``key``.

    Stays are summed to changes per day first, so a long stay costs no more than
    a short one; the days between two changes then share one running total.
    """
    arr, dep = F.col(arrival), F.col(departure)

    def move(day: Column, arrivals: int, departures: int, change: int) -> Column:
        return F.struct(day.alias("day"), *(F.lit(v).alias(n) for n, v in (("a", arrivals), ("d", departures), ("c", change))))

    moves = F.explode(F.array(move(arr, 1, 0, 1), move(dep, 0, 1, 0), move(F.date_add(dep, 1), 0, 0, -1)))
    changes = (
        conformed.where(dep >= arr)
        .select(key, moves.alias("m"))
        .groupBy(key, F.col("m.day").alias("start"))
        .agg(F.sum("m.a").alias("a"), F.sum("m.d").alias("d"), F.sum("m.c").alias("c"))
    )
    by_day = Window.partitionBy(key).orderBy("start")
    spans = changes.select(key, "start", "a", "d", F.sum("c").over(by_day).alias("present"), F.lead("start").over(by_day).alias("next"))
    days = spans.where("present > 0").select("*", F.explode(F.sequence("start", F.date_sub("next", 1))).alias("day"))
    first = F.col("day") == F.col("start")
    return days.join(conformed.select(arr.alias("day")).distinct(), "day", "left_semi").select(
        "day",
        key,
        "present",
        F.when(first, F.col("a")).otherwise(0).alias("arrivals"),
        F.when(first, F.col("d")).otherwise(0).alias("departures"),
    )


def overstays_by(conformed: DataFrame, key: str, as_of: Column, admitted: str = "dtaddto", departure: str = "dep_date") -> DataFrame:
    """Per ``key``: visitors with an admitted-until date, and those who left later or had not left by ``as_of``."""
    until, dep = F.col(admitted), F.col(departure)
    limit = F.when(until.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(until, F.lit("MMddyyyy")).cast("date"))
    counts = conformed.select(key, until, dep, limit.alias("limit")).groupBy(key).agg(
        F.count("*").alias(ARRIVALS),
        F.count("limit").alias("limited"),
        F.count_if(until == "D/S").alias("duration_of_status"),
        F.count_if(dep > F.col("limit")).alias("left_late"),
        F.count_if(dep.isNull() & (F.col("limit") < as_of)).alias("not_left"),
    )
    return counts.withColumn("overstay_share", F.try_divide(F.col("left_late") + F.col("not_left"), "limited"))
