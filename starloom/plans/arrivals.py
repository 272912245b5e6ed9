"""The visitor-arrivals preset: admission records conformed to six lookups.

Fact records come from monthly batch files (binary SAS or headed CSV).  The
values below are the model's fixed parameters: the typed columns, the rule
for each foreign key with its default member, and the date bounds.
"""

from __future__ import annotations

import datetime as _dt

from starloom.functions.dates import sas_day_of
from starloom.model import DateRule, ForeignKey, LookupSource, StarSchema

# Upper bound for departure days: 2060-01-01, inclusive (day 36525).
DEPARTURE_LIMIT = _dt.date(2060, 1, 1)

# The 18 load columns with their typed Spark types, plus the batch column.
FACT_COLUMNS = (
    ("cicid", "int"),
    ("i94yr", "int"),
    ("i94mon", "int"),
    ("arrdate", "int"),
    ("depdate", "int"),
    ("i94res", "int"),
    ("i94port", "string"),
    ("i94mode", "int"),
    ("i94addr", "string"),
    ("i94visa", "int"),
    ("visatype", "string"),
    ("i94bir", "int"),
    ("biryear", "int"),
    ("gender", "string"),
    ("matflag", "string"),
    ("dtaddto", "string"),
    ("insnum", "int"),
    ("admnum", "bigint"),
    ("source_file", "string"),
)

# Foreign-key rules: rule name, fact column, output key, default member.
KEYS = (
    ForeignKey("addr", "i94addr", "addr_id", "99"),
    ForeignKey("resid", "i94res", "country_id", "999", integer=True),
    ForeignKey("arrival_modes", "i94mode", "arr_mode_id", "9", integer=True),
    ForeignKey("visa_categories", "i94visa", "visacategory_id", "9", integer=True),
    ForeignKey("visa_types", "visatype", "visatype_id", "888"),
    ForeignKey("ports", "i94port", "port_id", "888"),
)

# Lookup tables behind the rules; 'ports' is merged from two sources.
LOOKUPS = {
    "addr": LookupSource("states", "addr_id", "state"),
    "resid": LookupSource("countries", "country_id", "country", "region"),
    "arrival_modes": LookupSource("arrival_modes", "arr_mode_id", "arr_mode"),
    "visa_categories": LookupSource("visa_categories", "visacategory_id", "visacategory"),
    "visa_types": LookupSource("visa_types", "visatype_id", "description"),
    "ports": LookupSource("ports", "port_id", "location"),
}

# Layout of the written fact.
OUTPUT_COLUMNS = (
    "cicid",
    "i94yr",
    "i94mon",
    "i94bir",
    "biryear",
    "gender",
    "matflag",
    "dtaddto",
    "insnum",
    "admnum",
    "addr_id",
    "country_id",
    "arr_mode_id",
    "visacategory_id",
    "visatype_id",
    "port_id",
    "arr_date",
    "dep_date",
)

# Lookup tables read by the load, in the order they are reported.
LOOKUP_TABLES = (
    "states",
    "countries",
    "arrival_modes",
    "visa_categories",
    "visa_types",
    "port_codes",
    "airport_codes",
)

FACT_TABLES = ("arrival_records", "arrival_records_text")


def arrivals_schema(as_of: _dt.date | None = None, departure_limit: _dt.date = DEPARTURE_LIMIT) -> StarSchema:
    """The arrivals star schema; arrival days after ``as_of`` (default: today) are invalid."""
    as_of = as_of or _dt.date.today()
    dates = (
        DateRule("arrival_date", "arrdate", "arr_date", sas_day_of(as_of), month_fallback=True),
        DateRule("depart_date", "depdate", "dep_date", sas_day_of(departure_limit), month_fallback=False),
    )
    return StarSchema(
        fact_columns=FACT_COLUMNS,
        primary_key="cicid",
        batch_column="source_file",
        keys=KEYS,
        dates=dates,
        period=("i94yr", "i94mon"),
        output_columns=OUTPUT_COLUMNS,
        lookups=LOOKUPS,
    )


# For the files of 2016, whose last arrivals are from before the new year.
ARRIVALS = arrivals_schema(as_of=_dt.date(2017, 1, 1))
