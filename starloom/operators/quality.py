"""Data-quality audits of the load, each computed in one grouped pass.

The reports that count per batch and rule aggregate the validated fact once
with a column of conditional counts per (rule, measure) and then unpivot the
single wide row per batch.  However many rules there are, the fact is read
once, and Spark combines counts map-side before the shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import INVALID, MISSING, VALID, month_start, sas_to_date
from starloom.model import StarSchema
from starloom.operators.conform import output_columns, source_text


def _rule_columns(schema: StarSchema) -> list[tuple[str, str, str, str]]:
    """(rule, status column, source column, output column) for all rules."""
    out = [(k.rule, k.status, k.source, k.output) for k in schema.keys]
    out += [(d.rule, d.status, d.source, d.output) for d in schema.dates]
    return out


def rule_counts(validated: DataFrame, schema: StarSchema, unpivot: bool = True) -> DataFrame:
    """Per batch and rule: null_before, incorrect and null_after.

    ``validated`` is the output of ``validate_fact``; outputs are derived in
    the same projection so the whole report is a single aggregation.  With
    ``unpivot=False`` the one wide row per batch is returned as aggregated.
    """
    outs = output_columns(schema)
    aggs: list[Column] = []
    for rule, status, _src, out in _rule_columns(schema):
        aggs += [
            F.count_if(F.col(status) == F.lit(MISSING)).alias(f"{rule}|null_before"),
            F.count_if(F.col(status) == F.lit(INVALID)).alias(f"{rule}|incorrect"),
            F.count_if(outs[out].isNull()).alias(f"{rule}|null_after"),
        ]
    wide = validated.groupBy(schema.batch_column).agg(*aggs)
    return unpivot_rule_counts(wide, schema) if unpivot else wide


def unpivot_rule_counts(wide: DataFrame, schema: StarSchema) -> DataFrame:
    """(batch, rule, null_before, incorrect, null_after) rows from the wide counts."""
    rows = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(f"`{rule}|null_before`").cast("bigint").alias("null_before"),
                F.col(f"`{rule}|incorrect`").cast("bigint").alias("incorrect"),
                F.col(f"`{rule}|null_after`").cast("bigint").alias("null_after"),
            )
            for rule, *_ in _rule_columns(schema)
        ]
    )
    return wide.select(schema.batch_column, F.inline(rows))


def integrity_report(validated: DataFrame, schema: StarSchema) -> DataFrame:
    """(source_file, rule, null_before, incorrect, null_after) for every rule."""
    return rule_counts(validated, schema)


def _key_rules_only(report: DataFrame, schema: StarSchema) -> DataFrame:
    defaults = F.create_map(*[x for k in schema.keys for x in (F.lit(k.rule), F.lit(k.default))])
    return report.where(F.col("rule").isin(*[k.rule for k in schema.keys])).withColumn(
        "default_value", F.element_at(defaults, F.col("rule"))
    )


def fill_missing_keys(report: DataFrame, schema: StarSchema) -> DataFrame:
    """Per batch and key rule: NULL keys replaced by the default."""
    b = schema.batch_column
    return _key_rules_only(report, schema).select(b, "rule", "default_value", F.col("null_before").alias("filled"))


def repair_invalid_keys(report: DataFrame, schema: StarSchema) -> DataFrame:
    """Per batch and key rule: unmatched non-NULL keys set to the default."""
    b = schema.batch_column
    return _key_rules_only(report, schema).select(b, "rule", "default_value", F.col("incorrect").alias("repaired"))


def fk_null_profile(report: DataFrame, schema: StarSchema) -> DataFrame:
    """Per batch and rule: NULLs before and after conforming."""
    return report.select(schema.batch_column, "rule", "null_before", "null_after")


def fk_invalid_counts(report: DataFrame, schema: StarSchema) -> DataFrame:
    """Per batch and rule: values absent from their dimension or out of bounds."""
    return report.select(schema.batch_column, "rule", "incorrect")


def rule_values(validated: DataFrame, schema: StarSchema, rules: list[str] | None = None) -> DataFrame:
    """(rule, value, status, rows): per rule, each distinct source value as text.

    One row of the fact becomes one entry per rule inside the map stage;
    partial aggregation collapses them before the shuffle.
    """
    wanted = [r for r in _rule_columns(schema) if rules is None or r[0] in rules]
    entries = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), source_text(src, schema).alias("value"), F.col(status).alias("status"))
            for rule, status, src, _out in wanted
        ]
    )
    return (
        validated.select(F.inline(entries))
        .groupBy("rule", "value", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def fk_lookup(validated: DataFrame, schema: StarSchema) -> DataFrame:
    """Per key rule and distinct non-NULL source value: the matched key and rows."""
    vals = rule_values(validated, schema, [k.rule for k in schema.keys])
    return vals.where(F.col("value").isNotNull()).select(
        "rule",
        F.col("value").alias("source_value"),
        F.when(F.col("status") == F.lit(VALID), F.col("value")).alias("matched_key"),
        "rows",
    )


def fk_orphans(validated: DataFrame, schema: StarSchema) -> DataFrame:
    """Non-NULL key values matching no dimension key, with their frequency."""
    vals = rule_values(validated, schema, [k.rule for k in schema.keys])
    return vals.where(F.col("status") == F.lit(INVALID)).select("rule", F.col("value").alias("source_value"), "rows")


def suggest_corrections(orphans: DataFrame, members: DataFrame) -> DataFrame:
    """Dimension keys that differ from an unmatched value only in outer blanks and the case of A to Z.

    ``orphans`` comes from ``fk_orphans``, ``members`` from ``prepared_rows``.  ``candidates`` says how
    many keys are suggested for a value.
    """

    def folded(value: str) -> Column:
        return F.translate(F.trim(value), ascii_uppercase, ascii_lowercase)

    keys = members.groupBy(F.col("dimension").alias("rule"), F.col("key").alias("suggested_key")).agg(F.max("label").alias("label"))
    alike = orphans.withColumn("folded", folded("source_value")).where("folded != ''").join(
        keys.withColumn("folded", folded("suggested_key")), ["rule", "folded"]
    )
    per_value = Window.partitionBy("rule", "source_value")
    return alike.select(
        "rule", "source_value", "suggested_key", "label", "rows", F.count("*").over(per_value).alias("candidates")
    )


def invalid_value_sample(validated: DataFrame, schema: StarSchema, per_rule: int = 10) -> DataFrame:
    """Up to ``per_rule`` distinct invalid values per rule, most frequent first.

    The ranking runs over the per-value counts, never over fact rows.
    """
    vals = rule_values(validated, schema).where(F.col("status") == F.lit(INVALID))
    w = Window.partitionBy("rule").orderBy(F.col("rows").desc(), F.col("value").asc())
    return (
        vals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= per_rule)
        .select("rule", F.col("rank").cast("int"), "value", "rows")
    )


def row_counts(raw: DataFrame, batch_column: str = "source_file") -> DataFrame:
    """Rows read per batch, before any cleaning."""
    return raw.groupBy(batch_column).agg(F.count(F.lit(1)).alias("rows_read"))


def load_reconciliation(cleaning: DataFrame, saved: DataFrame, batch_column: str = "source_file") -> DataFrame:
    """Rows read against duplicates, NULL keys and rows saved, per batch.

    ``cleaning`` comes from ``batch_cleaning_counts``; ``saved`` holds
    (batch, rows_saved) counted while the fact was written.
    """
    return (
        cleaning.join(saved, batch_column, "left")
        .select(
            batch_column,
            "rows_read",
            "duplicates",
            "null_keys",
            F.coalesce(F.col("rows_saved"), F.lit(0)).cast("bigint").alias("rows_saved"),
        )
        .withColumn(
            "balanced",
            F.col("rows_read") == F.col("duplicates") + F.col("null_keys") + F.col("rows_saved"),
        )
    )


def cicid_conflicts(clean: DataFrame, key: str = "cicid", batch_column: str = "source_file") -> DataFrame:
    """Keys held by more than one cleaned row: versions and distinct batches."""
    return (
        clean.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct(batch_column).alias("files"))
        .where(F.col("versions") > 1)
    )


def cross_file_duplicates(clean: DataFrame, key: str = "admnum", batch_column: str = "source_file") -> DataFrame:
    """Non-NULL keys found in at least two batches, with first and last batch."""
    return (
        clean.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(batch_column).alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.min(batch_column).alias("first_file"),
            F.max(batch_column).alias("last_file"),
        )
        .where(F.col("files") >= 2)
    )


def sas_date_check(clean: DataFrame, schema: StarSchema) -> DataFrame:
    """(rule, day_number, flag, rows) per date rule and distinct day value."""
    entries = F.array(
        *[F.struct(F.lit(d.rule).alias("rule"), F.col(d.source).alias("day_number")) for d in schema.dates]
    )
    upper = F.create_map(*[x for d in schema.dates for x in (F.lit(d.rule), F.lit(d.upper))])
    counted = clean.select(F.inline(entries)).groupBy("rule", "day_number").agg(F.count(F.lit(1)).alias("rows"))
    n = F.col("day_number")
    up = F.element_at(upper, F.col("rule"))
    flag = F.when(n.isNull(), F.lit(-1)).when((n >= 0) & (n <= up), F.lit(1)).otherwise(F.lit(None).cast("int"))
    return counted.select("rule", "day_number", flag.alias("flag"), "rows")


def late_arrival_rows(clean: DataFrame, schema: StarSchema) -> DataFrame:
    """Per batch: valid arrivals before or after the batch's reporting month."""
    arr = next(d for d in schema.dates if d.month_fallback)
    y, m = schema.period
    n = F.col(arr.source)
    valid = clean.where((n >= 0) & (n <= arr.upper))
    day = sas_to_date(n)
    start = month_start(y, m)
    return (
        valid.groupBy(schema.batch_column)
        .agg(
            F.count(F.lit(1)).alias("valid_arrivals"),
            F.count_if(day < start).cast("bigint").alias("before_month"),
            F.count_if(day > F.last_day(start)).cast("bigint").alias("after_month"),
        )
    )


def departure_before_arrival(clean: DataFrame, schema: StarSchema) -> DataFrame:
    """Per batch: rows whose valid departure precedes their valid arrival."""
    arr = next(d for d in schema.dates if d.month_fallback)
    dep = next(d for d in schema.dates if not d.month_fallback)
    a, d = F.col(arr.source), F.col(dep.source)
    cond = (a >= 0) & (a <= arr.upper) & (d >= 0) & (d <= dep.upper) & (d < a)
    return clean.groupBy(schema.batch_column).agg(F.count_if(cond).cast("bigint").alias("rows"))


__all__ = [
    "rule_counts",
    "unpivot_rule_counts",
    "integrity_report",
    "fill_missing_keys",
    "repair_invalid_keys",
    "fk_null_profile",
    "fk_invalid_counts",
    "rule_values",
    "fk_lookup",
    "fk_orphans",
    "suggest_corrections",
    "invalid_value_sample",
    "row_counts",
    "load_reconciliation",
    "cicid_conflicts",
    "cross_file_duplicates",
    "sas_date_check",
    "late_arrival_rows",
    "departure_before_arrival",
]
