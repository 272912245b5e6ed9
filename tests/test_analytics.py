"""Summaries and audits of a few hand-made rows against answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators import cleaning, conform, dimensions, quality
from starloom.operators.projection import project_typed
from starloom.plans import analytics
from starloom.plans.arrivals import ARRIVALS as S
from tests.builders import lookups, raw_rows


def validated(spark, *rows):
    clean = cleaning.clean_fact(project_typed(raw_rows(spark, *({"cicid": str(i), **r} for i, r in enumerate(rows))), S), S)
    return conform.validate_fact(clean, conform.key_sets(dimensions.rule_dimensions(lookups(spark), S), S), S)


def conformed(spark, *rows):
    return conform.conform_validated(validated(spark, *rows), S)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_age_and_stay_bands_at_their_edges(spark):
    ages = [None, "-1", "0", "17", "18", "64", "65", "99"]
    found = rows_of(analytics.arrivals_by_age(conformed(spark, *({"i94bir": a} for a in ages))))
    assert found == [("0-17", 2), ("18-24", 1), ("55-64", 1), ("65+", 2), ("unknown", 2)]
    stays = [None, -1, 0, 3, 4, 180, 181]
    rows = [{"arrdate": "20000", "depdate": None if s is None else str(20000 + s)} for s in stays]
    found = rows_of(analytics.arrivals_by_stay(conformed(spark, *rows)))
    assert found == [("0-3", 2), ("181+", 1), ("4-7", 1), ("91-180", 1), ("negative", 1), ("no departure", 1)]
    assert rows_of(analytics.stay_by(conformed(spark, *rows), "i94yr")) == [(2016, 5, 73.6, 181)]


def test_rollup_and_ties_in_the_top(spark):
    fact = conformed(spark, *({"i94port": p, "i94mode": m} for p, m in (("NYC", "1"), ("NYC", "2"), ("SFO", "1"), ("SFO", "1"))))
    levels = analytics.arrivals_rollup(fact, ["port_id", "arr_mode_id", "i94mon"])
    assert rows_of(levels.where("level >= 2")) == [("NYC", None, None, 2, 2), ("SFO", None, None, 2, 2), (None, None, None, 3, 4)]
    top = analytics.top_by_period(fact, S.period, "port_id", 1)
    assert rows_of(top) == [(2016, 4, 1, "NYC", 2)]


def test_orphans_and_samples_of_invalid_values(spark):
    checked = validated(spark, *({"i94port": p} for p in ("XXX", "XXX", "YYY", "NYC", None)))
    assert rows_of(quality.fk_orphans(checked, S)) == [("ports", "XXX", 2), ("ports", "YYY", 1)]
    assert rows_of(quality.invalid_value_sample(checked, S)) == [("ports", 1, "XXX", 2), ("ports", 2, "YYY", 1)]
    assert rows_of(quality.invalid_value_sample(validated(spark, {"i94port": "b"}, {"i94port": "a"}), S, 1)) == [("ports", 1, "a", 1)]


def test_arrivals_outside_their_month(spark):
    days = ["20545", "20544", "20574", "20575", "-1", None]  # 1 April, the day before, 30 April, the day after
    clean = cleaning.clean_fact(project_typed(raw_rows(spark, *({"cicid": str(i), "arrdate": d} for i, d in enumerate(days))), S), S)
    assert rows_of(quality.late_arrival_rows(clean, S)) == [("april.csv", 4, 1, 1)]


def test_conflicting_and_resent_records(spark):
    rows = [
        {"cicid": "1"},
        {"cicid": "1", "i94mon": "5", "source_file": "may.csv"},  # sent again
        {"cicid": "1", "gender": "M", "source_file": "may.csv"},  # another record with the same id
        {"cicid": "2", "admnum": "7"},
    ]
    clean = cleaning.clean_fact(project_typed(raw_rows(spark, *rows), S), S)
    merged = cleaning.merge_resent(clean, S)
    assert merged.columns == [*S.typed_names, "times_sent"]
    found = {(r.cicid, r.gender, r.i94mon, r.source_file, r.times_sent) for r in merged.collect()}
    assert found == {(1, "F", 4, "april.csv", 2), (1, "M", 4, "may.csv", 1), (2, "F", 4, "april.csv", 1)}
    assert {r.admnum for r in quality.cross_file_duplicates(clean, "admnum", "source_file").collect()} == {55000000001}


def test_visitors_present_each_day(spark):
    stays = [("20000", "20002"), ("20001", "20001"), ("20004", "30000"), ("20005", "20004"), ("20002", None)]
    fact = conformed(spark, *({"arrdate": a, "depdate": d} for a, d in stays))
    day = lambda n: dt.date(1960, 1, 1) + dt.timedelta(n)
    assert rows_of(analytics.present_by_day(fact, "addr_id")) == [
        (day(20000), "NY", 1, 1, 0),
        (day(20001), "NY", 2, 1, 1),
        (day(20002), "NY", 1, 0, 1),
        (day(20004), "NY", 1, 1, 0),
        (day(20005), "NY", 1, 0, 0),
    ]


def test_overstays(spark):
    rows = [("05012016", "20576"), ("05012016", "20575"), ("01012016", None), ("01012017", None), ("D/S", None), ("02302016", None), (None, None)]
    fact = conformed(spark, *({"dtaddto": t, "depdate": d} for t, d in rows))
    found = analytics.overstays_by(fact, "country_id", F.lit("2017-01-01").cast("date"))
    assert rows_of(found) == [("101", 7, 4, 1, 1, 1, 0.5)]


def test_wide_rows_carry_labels(spark):
    fact = conformed(spark, {}, {"i94port": "XXX", "depdate": None})
    wide = analytics.wide_fact(fact, dimensions.rule_dimensions(lookups(spark), S), S)
    labels = ["state", "country", "region", "arr_mode", "visacategory", "description", "location", "stay_days"]
    assert wide.columns == [*S.output_columns, *labels]
    same = ("New York", "ALBANIA", "EUROPE", "Air", "Pleasure", "Pleasure visitor")
    assert rows_of(wide.select(labels)) == [(*same, "NEW YORK, NY", 4), (*same, None, None)]
