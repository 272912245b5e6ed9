"""Key repair, statuses and dimension preparation on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators import cleaning, conform, dimensions
from starloom.operators.projection import project_typed
from starloom.plans.arrivals import arrivals_schema
from tests.builders import lookups, raw_rows

S = arrivals_schema(as_of=dt.date(2017, 1, 1))


def _conform(spark, raw, tables=None):
    dims = dimensions.rule_dimensions(tables or lookups(spark), S)
    keys = conform.key_sets(dims, S)
    clean = cleaning.clean_fact(project_typed(raw, S), S)
    validated = conform.validate_fact(clean, keys, S)
    return validated, conform.conform_validated(validated, S)


def test_missing_and_unknown_keys_get_defaults(spark):
    raw = raw_rows(
        spark,
        {"cicid": "1", "i94res": None, "i94mode": "7.0", "i94addr": "s1"},
        {"cicid": "2", "i94addr": " NY", "i94port": "ZZZ", "i94visa": "9"},
        {"cicid": "3", "i94res": "102", "visatype": None},
    )
    validated, fact = _conform(spark, raw)
    v = {r.cicid: r for r in validated.collect()}
    f = {r.cicid: r for r in fact.collect()}
    assert (v[1].resid_status, f[1].country_id) == ("missing", "999")
    assert (v[1].arrival_modes_status, f[1].arr_mode_id) == ("invalid", "9")
    assert (v[1].addr_status, f[1].addr_id) == ("invalid", "99")
    assert (v[2].addr_status, f[2].addr_id) == ("invalid", "99")
    assert (v[2].ports_status, f[2].port_id) == ("invalid", "888")
    assert (v[2].visa_categories_status, f[2].visacategory_id) == ("valid", "9")
    # '0102' in the dimension is the integer 102, emitted in plain decimal.
    assert (v[3].resid_status, f[3].country_id) == ("valid", "102")
    assert (v[3].visa_types_status, f[3].visatype_id) == ("missing", "888")


def test_repeated_and_junk_dimension_keys_never_multiply_rows(spark):
    countries = spark.createDataFrame(
        [("101", "A", "R"), ("0101", "A2", "R"), ("101 ", "A3", None), ("x", "X", None), ("101", "A", "R")],
        "country_id string, country string, region string",
    )
    raw = raw_rows(spark, {"cicid": "1"}, {"cicid": "2", "i94res": "999"})
    _, fact = _conform(spark, raw, lookups(spark, countries=countries))
    got = sorted((r.cicid, r.country_id) for r in fact.collect())
    # 999 is the default member added to the dimension, so it is a valid key.
    assert got == [(1, "101"), (2, "999")]


def test_empty_dimension_defaults_every_key(spark):
    empty = spark.createDataFrame([], "addr_id string, state string")
    raw = raw_rows(spark, {"cicid": "1"}, {"cicid": "2", "i94addr": None})
    validated, fact = _conform(spark, raw, lookups(spark, states=empty))
    assert sorted(r.addr_id for r in fact.collect()) == ["99", "99"]
    assert sorted(r.addr_status for r in validated.collect()) == ["invalid", "missing"]
    report = {r.dimension: r for r in dimensions.dimension_key_report(dimensions.rule_dimensions(lookups(spark, states=empty), S)).collect()}
    assert report["addr"].is_empty and report["addr"].default_added and report["addr"].rows_out == 1


def test_dates_and_departure_before_arrival(spark):
    raw = raw_rows(
        spark,
        {"cicid": "1", "arrdate": "20821", "depdate": "36526"},
        {"cicid": "2", "arrdate": None, "depdate": "20500"},
        {"cicid": "3", "arrdate": "-5", "i94mon": "13"},
    )
    validated, fact = _conform(spark, raw)
    f = {r.cicid: r for r in fact.collect()}
    v = {r.cicid: r for r in validated.collect()}
    assert (f[1].arr_date, f[1].dep_date) == (dt.date(2016, 4, 1), None)
    assert (v[1].arrival_date_status, v[1].depart_date_status) == ("invalid", "invalid")
    assert (f[2].arr_date, v[2].arrival_date_status) == (dt.date(2016, 4, 1), "missing")
    assert f[2].dep_date == dt.date(2016, 2, 16)
    assert (f[3].arr_date, v[3].arrival_date_status) == (None, "invalid")


def test_cleaning_is_per_batch_and_keeps_key_conflicts(spark):
    raw = raw_rows(
        spark,
        {"cicid": "1"},
        {"cicid": "1"},
        {"cicid": "1", "source_file": "may.csv"},
        {"cicid": "1", "gender": "M"},
        {"cicid": None},
        {"cicid": None},
        {"cicid": None},
    )
    counted = cleaning.counted_fact(project_typed(raw, S), S)
    clean = cleaning.clean_from_counted(counted, S)
    assert clean.count() == 3
    counts = {r.source_file: r for r in cleaning.batch_cleaning_counts(counted, S).collect()}
    assert (counts["april.csv"].rows_read, counts["april.csv"].duplicates, counts["april.csv"].null_keys) == (6, 3, 1)
    rejected = sorted((r.reason, r.removed) for r in cleaning.rejected_rows(counted, S).collect())
    assert rejected == [("duplicate", 1), ("duplicate", 2), ("null_key", 1)]


def test_ports_merge_rules(spark):
    web = spark.createDataFrame(
        [
            ("large_airport", "A Field", None, "US-CA", "LAX"),
            ("small_airport", "B Field", "Town", "US-CA", "LAX"),
            ("heliport", "Z Pad", "Town", "US-CA", "SFO"),
            ("small_airport", "Dash", "Town", "US-CA", "-"),
            ("small_airport", "Only web", None, "US-WA", "SEA"),
        ],
        "type string, name string, municipality string, iso_region string, iata_code string",
    )
    curated = spark.createDataFrame(
        [("LAX", "Collapsed (LAX) 2010"), ("SFO", "No Port Code (SFO)"), ("BOS", "BOSTON, MA"), (None, "nowhere"), ("JFK", None)],
        "port_id string, location_ir94 string",
    )
    ports = {r.port_id: r.location for r in dimensions.ports_dimension(curated, web).collect()}
    assert ports == {
        "LAX": "B Field, Town, US-CA",
        "SFO": "No Port Code (SFO)",
        "BOS": "BOSTON, MA",
        "SEA": "Only web, US-WA",
    }


def test_default_member_added_once(spark):
    dims = dimensions.rule_dimensions(lookups(spark), S)
    report = {r.dimension: r for r in dimensions.default_members(dims).collect()}
    assert report["addr"].was_present and report["addr"].rows_after == report["addr"].rows_before
    assert not report["visa_categories"].was_present
    prepared = dims["visa_categories"].prepared
    assert prepared.where(F.col("visacategory_id") == "9").count() == 1
