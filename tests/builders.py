"""Small hand-built inputs for unit tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TEXT_COLUMNS = [
    "cicid", "i94yr", "i94mon", "arrdate", "depdate", "i94res", "i94port", "i94mode", "i94addr",
    "i94visa", "visatype", "i94bir", "biryear", "gender", "matflag", "dtaddto", "insnum", "admnum",
    "source_file",
]

BASE = {
    "cicid": "1.0", "i94yr": "2016.0", "i94mon": "4.0", "arrdate": "20566.0", "depdate": "20570.0",
    "i94res": "101.0", "i94port": "NYC", "i94mode": "1.0", "i94addr": "NY", "i94visa": "2.0",
    "visatype": "B2", "i94bir": "30.0", "biryear": "1986.0", "gender": "F", "matflag": "M",
    "dtaddto": "10292016", "insnum": None, "admnum": "55000000001.0", "source_file": "april.csv",
}


def raw_rows(spark: SparkSession, *overrides: dict) -> DataFrame:
    """CSV-shaped raw records: every column a string, BASE with per-row overrides."""
    rows = [tuple({**BASE, **o}.get(c) for c in RAW_TEXT_COLUMNS) for o in overrides]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_TEXT_COLUMNS))


def lookups(spark: SparkSession, **replace: DataFrame) -> dict[str, DataFrame]:
    """Minimal lookup tables; pass a table by name to replace it."""
    t = {
        "states": spark.createDataFrame([("NY", "New York"), ("CA", "California"), ("99", "All other")], "addr_id string, state string"),
        "countries": spark.createDataFrame(
            [("101", "ALBANIA", "EUROPE"), ("0102", "ANDORRA", "EUROPE"), ("x", "JUNK", None)],
            "country_id string, country string, region string",
        ),
        "arrival_modes": spark.createDataFrame(
            [("1", "Air"), ("2", "Sea"), ("3", "Land"), ("9", "Not reported")], "arr_mode_id string, arr_mode string"
        ),
        "visa_categories": spark.createDataFrame(
            [("1", "Business"), ("2", "Pleasure"), ("3", "Student")], "visacategory_id string, visacategory string"
        ),
        "visa_types": spark.createDataFrame([("B2", "Pleasure visitor"), ("F1", "Student")], "visatype_id string, description string"),
        "port_codes": spark.createDataFrame(
            [("NYC", "NEW YORK, NY"), ("LAX", "Collapsed (LAX) 2010"), ("SFO", "SAN FRANCISCO, CA")],
            "port_id string, location_ir94 string",
        ),
        "airport_codes": spark.createDataFrame(
            [("K1", "large_airport", "Los Angeles Intl", "Los Angeles", "US-CA", "LAX")],
            "ident string, type string, name string, municipality string, iso_region string, iata_code string",
        ),
    }
    t.update(replace)
    return t
