"""Named jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the arrivals tables it needs
from ``tables_dir`` (``<name>.parquet``) and returns a DataFrame.  Jobs that
write (the loads and sinks) write beneath a fresh folder under the session's
shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_to_sas_day as _to_sas_day
from starloom.functions.dates import sas_to_date_or_month_start, sas_to_date_or_null
from starloom.operators import cleaning, conform, dimensions, quality
from starloom.operators.projection import project_typed as _project_typed
from starloom.operators.projection import typed_union
from starloom.operators.projection import validate_fact_schema as _validate_fact_schema
from starloom.plans import analytics
from starloom.plans.arrivals import ARRIVALS, FACT_TABLES, LOOKUP_TABLES
from starloom.plans.load import prepare_and_store_dimensions, quarantine, run_load, stage_counted, stored
from starloom.plans.unmatched import refresh_unmatched, worst_values
from starloom.session import new_run_dir
from starloom.sources.sinks import (
    CALENDAR_FOLDER,
    FACT_FOLDER,
    append_new_dates,
    calendar_rows,
    read_calendar,
    read_fact,
    read_json,
    write_fact,
)
from starloom.sources.tables import read_table, read_tables

S = ARRIVALS
log = logging.getLogger(__name__)


# --- shared inputs -------------------------------------------------------------

def lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, LOOKUP_TABLES)


def rule_dims(spark: SparkSession, tables_dir: str) -> dict[str, dimensions.RuleDimension]:
    return dimensions.rule_dimensions(lookups(spark, tables_dir), S)


def raw_batches(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in FACT_TABLES]


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_union(raw_batches(spark, tables_dir), S)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_fact(typed(spark, tables_dir), S)


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = conform.key_sets(rule_dims(spark, tables_dir), S)
    return conform.validate_fact(cleaned(spark, tables_dir), keys, S)


def conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_validated(validated(spark, tables_dir), S)


def _conformed_and_dims(spark: SparkSession, tables_dir: str):
    dims = rule_dims(spark, tables_dir)
    keys = conform.key_sets(dims, S)
    fact = conform.conform_fact(cleaned(spark, tables_dir), keys, S)
    return fact, dims


# --- typing, scanning and cleaning -------------------------------------------

def project_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 load columns of the CSV-shaped records, numbers parsed leniently."""
    return _project_typed(read_table(spark, tables_dir, "arrival_records_text"), S)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every batch, binary-decoded and CSV-shaped, stacked by name."""
    return typed(spark, tables_dir)


def validate_fact_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each fact source carries the 18 load columns, with their source types."""
    frames = [_validate_fact_schema(read_table(spark, tables_dir, t), t, S) for t in FACT_TABLES]
    return frames[0].unionByName(frames[1])


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per batch file, before cleaning."""
    raws = [r.select(S.batch_column) for r in raw_batches(spark, tables_dir)]
    return quality.row_counts(raws[0].unionByName(raws[1]), S.batch_column)


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated raw records collapsed, with their number of copies."""
    records = read_table(spark, tables_dir, "arrival_records")
    slots = stored(cleaning.repeated_slots(records), f"{new_run_dir(spark, 'distinct')}/repeated")
    return cleaning.distinct_rows(records, slots)


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records without a primary key removed."""
    return cleaning.drop_null_keys(read_table(spark, tables_dir, "arrival_records"), S.primary_key)


def _staged_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str, str]:
    out = new_run_dir(spark, "clean")
    run_id = uuid.uuid4().hex
    return stage_counted(spark, typed(spark, tables_dir), out, run_id, S), out, run_id


def clean_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each repeated record per batch, records without a key removed.

    The distinct rows are staged once; duplicates and NULL-key rows removed
    per batch are counted from them and logged before the cleaned rows are
    returned.
    """
    counted, _, _ = _staged_counts(spark, tables_dir)
    for r in cleaning.batch_cleaning_counts(counted, S).collect():
        log.info(
            "batch %s: %d rows read, %d repeated rows removed, %d rows without a key removed",
            r[S.batch_column], r.rows_read, r.duplicates, r.null_keys,
        )
    return cleaning.clean_from_counted(counted, S)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the cleaning removes, with the reason and the copies removed, quarantined."""
    counted, out, run_id = _staged_counts(spark, tables_dir)
    path = quarantine(cleaning.rejected_rows(counted, S), out, run_id)
    ddl = ", ".join(f"`{n}` {t}" for n, t in S.fact_columns) + ", reason string, removed bigint"
    return read_json(spark, path, ddl)


def cicid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids held by more than one cleaned record."""
    return quality.cicid_conflicts(cleaned(spark, tables_dir), S.primary_key, S.batch_column)


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission numbers reported in more than one batch file."""
    return quality.cross_file_duplicates(cleaned(spark, tables_dir), "admnum", S.batch_column)


# --- dimensions ----------------------------------------------------------------

def _airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airport_codes")


def filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web landing sites whose type names an airport."""
    return dimensions.filter_contains(_airports(spark, tables_dir))


def filter_sentinel_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web landing sites with a usable code."""
    return dimensions.filter_sentinel_codes(_airports(spark, tables_dir))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five merge columns of the web list, code renamed port_id, distinct."""
    return dimensions.project_rename(_airports(spark, tables_dir))


def compose_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web landing site with its 'name, municipality, region' label."""
    a = _airports(spark, tables_dir)
    return dimensions.with_web_label(a.select("ident", "name", "municipality", "iso_region"))


def best_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest web label per port code."""
    return dimensions.web_port_labels(_airports(spark, tables_dir))


def merge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated ports full-outer-joined with the best web label per code."""
    return dimensions.merge_sources(
        dimensions.curated_ports(read_table(spark, tables_dir, "port_codes")),
        dimensions.web_port_labels(_airports(spark, tables_dir)),
    )


def resolve_precedence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated and web labels per code, the chosen one, and the rule that chose it."""
    return dimensions.resolve_ports(merge_sources(spark, tables_dir))


def ports_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port-of-entry dimension (port_id, location); its row and NULL-key counts are logged."""
    ports = dimensions.ports_dimension(read_table(spark, tables_dir, "port_codes"), _airports(spark, tables_dir))
    stats = dimensions.dimension_stats(ports).first()
    log.info("ports dimension: %d merged rows, %d with a NULL port_id", stats.rows, stats.null_keys)
    return ports


def dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL keys of the merged ports dimension."""
    return dimensions.dimension_stats(ports_dimension(spark, tables_dir))


def pk_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL primary keys per rule dimension after repeated rows are removed."""
    return dimensions.pk_null_count(rule_dims(spark, tables_dir))


def pk_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total against distinct primary keys per rule dimension."""
    return dimensions.pk_uniqueness(rule_dims(spark, tables_dir))


def add_default_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each rule dimension holds its default member, and rows before and after."""
    return dimensions.default_members(rule_dims(spark, tables_dir))


def dimension_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule dimension: rows in, repeats, NULL keys, repeated keys, default, rows out."""
    return dimensions.dimension_key_report(rule_dims(spark, tables_dir))


def prepare_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare, check and store every rule dimension; return them as (dimension, key, label, region).

    The dimensions are written as JSON folders (overwrite); the key checks
    (NULL keys, repeated keys, default members) are logged per dimension.
    """
    out = new_run_dir(spark, "dimensions")
    stored, report = prepare_and_store_dimensions(spark, lookups(spark, tables_dir), out, S)
    for r in report.collect():
        log.info(
            "dimension %s: %d rows in, %d repeated rows, %d NULL keys, repeated keys %s, default added %s, %d rows out",
            r.dimension, r.rows_in, r.duplicate_rows, r.null_keys, r.has_duplicates, r.default_added, r.rows_out,
        )
    # The stored folders already hold one copy of each row and the default
    # member, so preparing them again changes nothing.
    return dimensions.prepared_rows(stored)


# --- validation, repair and audits -------------------------------------------

def validate_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned fact with a valid / missing / invalid status per rule."""
    return validated(spark, tables_dir)


def conform_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned fact with keys repaired and day numbers turned into dates."""
    return conformed(spark, tables_dir)


def drop_working_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name and type of each column of the written fact layout."""
    fact = conform.conform_validated(validated(spark, tables_dir), S, with_batch=False)
    return conform.layout(fact)


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and rule: missing before, incorrect, and missing after repair."""
    return quality.integrity_report(validated(spark, tables_dir), S)


def fill_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and key rule: NULL keys filled with the default."""
    return quality.fill_missing_keys(integrity_report(spark, tables_dir), S)


def repair_invalid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and key rule: unmatched keys set to the default."""
    return quality.repair_invalid_keys(integrity_report(spark, tables_dir), S)


def fk_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and rule: NULLs before and after conforming."""
    return quality.fk_null_profile(integrity_report(spark, tables_dir), S)


def fk_invalid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and rule: keys absent from their dimension and out-of-range days."""
    return quality.fk_invalid_counts(integrity_report(spark, tables_dir), S)


def fk_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct key value of the cleaned fact with its matched member."""
    return quality.fk_lookup(validated(spark, tables_dir), S)


def fk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values no dimension member matches, with their frequency."""
    return quality.fk_orphans(validated(spark, tables_dir), S)


def suggest_code_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For mistyped states, visa types and ports, the members that they were probably meant to be."""
    orphans = fk_orphans(spark, tables_dir).where(F.col("rule").isin("addr", "visa_types", "ports"))
    return quality.suggest_corrections(orphans, dimensions.prepared_rows(rule_dims(spark, tables_dir)))


def invalid_value_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten most frequent invalid values per rule."""
    return quality.invalid_value_sample(validated(spark, tables_dir), S)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows read against duplicates, NULL keys and rows saved by a full load."""
    return load_star_schema_result(spark, tables_dir).reconciliation


# --- dates ---------------------------------------------------------------------

def _arrival_rule():
    return next(d for d in S.dates if d.month_fallback)


def _departure_rule():
    return next(d for d in S.dates if not d.month_fallback)


def sas_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date rule and distinct day number: validity flag and rows."""
    return quality.sas_date_check(cleaned(spark, tables_dir), S)


def sas_date_or_month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival day numbers as dates, falling back to the reporting month's first day."""
    a = _arrival_rule()
    y, m = S.period
    return (
        cleaned(spark, tables_dir)
        .select(a.source, y, m)
        .distinct()
        .select(a.source, y, m, sas_to_date_or_month_start(a.source, y, m, a.upper).alias(a.output))
    )


def sas_date_or_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure day numbers as dates, NULL when missing or out of range."""
    d = _departure_rule()
    return cleaned(spark, tables_dir).select(d.source).distinct().select(d.source, sas_to_date_or_null(d.source, d.upper).alias(d.output))


def date_to_sas_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct arrival dates of the conformed fact back as day numbers."""
    return (
        conformed(spark, tables_dir)
        .select("arr_date")
        .where(F.col("arr_date").isNotNull())
        .distinct()
        .select("arr_date", _to_sas_day("arr_date").alias("sas_day"))
    )


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct departure dates split into year, month and day."""
    return (
        conformed(spark, tables_dir)
        .select("dep_date")
        .where(F.col("dep_date").isNotNull())
        .distinct()
        .select("dep_date", F.year("dep_date").alias("year"), F.month("dep_date").alias("month"), F.dayofmonth("dep_date").alias("day"))
    )


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct arrival dates of the conformed fact."""
    return conformed(spark, tables_dir).select("arr_date").where(F.col("arr_date").isNotNull()).distinct()


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of arrival dates, stored as JSON by year and month and read back."""
    path = f"{new_run_dir(spark, 'calendar')}/{CALENDAR_FOLDER}"
    append_new_dates(spark, calendar_rows(conformed(spark, tables_dir)), path)
    return read_calendar(spark, path)


def late_arrival_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: valid arrivals outside the batch's reporting month."""
    return quality.late_arrival_rows(cleaned(spark, tables_dir), S)


def departure_before_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: records departing before they arrived."""
    return quality.departure_before_arrival(cleaned(spark, tables_dir), S)


# --- analytics -----------------------------------------------------------------

def arrivals_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per port of entry with its location."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_rule(fact, dims, S, "ports")


def arrivals_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per mode of transport."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_rule(fact, dims, S, "arrival_modes")


def arrivals_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per first intended state."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_rule(fact, dims, S, "addr")


def arrivals_by_visa_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per visa type with its description."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_rule(fact, dims, S, "visa_types")


def arrivals_by_visa_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per visa category."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_rule(fact, dims, S, "visa_categories")


def arrivals_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per country of residence with name and region."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_rule(fact, dims, S, "resid")


def arrivals_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per world region of residence."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_region(fact, dims, S)


def arrivals_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per age band."""
    return analytics.arrivals_by_age(conformed(spark, tables_dir))


def arrivals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per reporting year and month."""
    return analytics.count_by(conformed(spark, tables_dir), *S.period)


def arrivals_by_port_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per port and reporting month."""
    return analytics.count_by(conformed(spark, tables_dir), "port_id", *S.period)


def arrivals_by_mode_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per mode of transport and reporting year."""
    fact, dims = _conformed_and_dims(spark, tables_dir)
    return analytics.arrivals_by_rule(fact, dims, S, "arrival_modes", period=[S.period[0]]).select(
        "arr_mode_id", S.period[0], "arr_mode", "arrivals"
    )


def arrivals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals rolled up from port, mode and month to port and mode, port, and total."""
    return analytics.arrivals_rollup(conformed(spark, tables_dir), ["port_id", "arr_mode_id", *S.period])


def top_ports_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest ports per reporting month."""
    return analytics.top_by_period(conformed(spark, tables_dir), S.period, "port_id", 10)


def stay_length_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per length-of-stay band."""
    return analytics.arrivals_by_stay(conformed(spark, tables_dir))


def gender_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per country of residence and recorded gender."""
    return analytics.count_by(conformed(spark, tables_dir), "country_id", "gender")


def origin_destination_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per (country of residence, first intended state)."""
    return analytics.count_by(conformed(spark, tables_dir), "country_id", "addr_id")


def approx_distinct_admissions_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per port."""
    return analytics.approx_distinct_by(conformed(spark, tables_dir), "port_id", "admnum")


def approx_age_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per country of residence."""
    return analytics.approx_quartiles_by(conformed(spark, tables_dir), "country_id", "i94bir")


def arrivals_by_port_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per (port of entry, first intended state)."""
    return analytics.count_by(conformed(spark, tables_dir), "port_id", "addr_id")


def arrivals_by_age_and_visa_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per age band and visa category: the age profile of each kind of visit."""
    return analytics.arrivals_by_age(conformed(spark, tables_dir), "i94bir", "visacategory_id")


def departures_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per calendar month of the departure date."""
    return analytics.departures_by_month(conformed(spark, tables_dir))


def stay_length_by_visa_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays with a departure date per visa category: count, mean and longest days."""
    return analytics.stay_by(conformed(spark, tables_dir), "visacategory_id")


def dimension_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys carrying more than one label."""
    return dimensions.label_conflicts(rule_dims(spark, tables_dir))


# --- loads and sinks -----------------------------------------------------------

def load_star_schema_result(spark: SparkSession, tables_dir: str, mode: str = "append"):
    out = new_run_dir(spark, "load")
    return run_load(spark, typed(spark, tables_dir), lookups(spark, tables_dir), out, S, mode=mode)


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load of both fact tables; return the stored fact."""
    return load_star_schema_result(spark, tables_dir).fact(spark)


def worst_values_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent key values of each rule that no dimension had, over all batches of a store."""
    store = load_star_schema_result(spark, tables_dir).out_dir
    refresh_unmatched(spark, store, S)
    return worst_values(spark, store, S)


def load_extra_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full load that keeps the airline and flight number of every record."""
    wide = S.with_columns(airline="string", fltno="string")
    records = typed_union(raw_batches(spark, tables_dir), wide)
    return run_load(spark, records, lookups(spark, tables_dir), new_run_dir(spark, "load"), wide).fact(spark)


def load_monthly_file(spark: SparkSession, tables_dir: str, source_file: str = "i94_aug16_sub.sas7bdat") -> DataFrame:
    """Load one monthly batch end to end; return its stored fact rows."""
    batch = read_table(spark, tables_dir, "arrival_records").where(F.col(S.batch_column) == F.lit(source_file))
    out = new_run_dir(spark, "load")
    result = run_load(spark, _project_typed(batch, S), lookups(spark, tables_dir), out, S)
    return result.fact(spark)


def smoke_load_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV-shaped sample batches alone; return the stored fact."""
    sample = _project_typed(read_table(spark, tables_dir, "arrival_records_text"), S)
    out = new_run_dir(spark, "sample")
    return run_load(spark, sample, lookups(spark, tables_dir), out, S).fact(spark)


def sink_fact_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conformed fact as JSON by year and month; rows per stored partition."""
    out = new_run_dir(spark, "fact")
    path = f"{out}/{FACT_FOLDER}"
    fact = conform.conform_validated(validated(spark, tables_dir), S, with_batch=False)
    write_fact(fact, path, S.period)
    written = read_fact(spark, path, S.output_schema_ddl(), S.output_columns)
    return analytics.count_by(written, *S.period).withColumnRenamed("arrivals", "rows")




# --- wide and derived facts ------------------------------------------------------

def wide_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed fact joined to the labels of all its dimensions."""
    return analytics.wide_fact(*_conformed_and_dims(spark, tables_dir), S)


def visitors_present_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors present on each day per first intended state."""
    return analytics.present_by_day(conformed(spark, tables_dir), "addr_id")


def overstays_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per country of residence who stayed longer than they were admitted for."""
    return analytics.overstays_by(conformed(spark, tables_dir), "country_id", F.lit("2017-01-01").cast("date"))


def merge_resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records sent again in later batches merged into the one that first reported them."""
    merged = cleaning.merge_resent(cleaned(spark, tables_dir), S)
    checked = conform.validate_fact(merged, conform.key_sets(rule_dims(spark, tables_dir), S), S)
    return conform.with_outputs(checked, S).select(*S.output_columns, S.batch_column, "times_sent")
