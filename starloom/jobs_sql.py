"""SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a query over the raw tables registered as views under
their own names.  The tests run it in DuckDB and compare the result with the
Spark job of the same name; the SQL is a specification, never executed by
the library.  Shared steps are common table expressions built once below.
"""

from __future__ import annotations

# Integer-part pattern of lenient numeric text (see starloom.functions.casts).
_INT_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def _text_int(col: str, target: str = "INTEGER") -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_INT_TEXT}') "
        f"THEN TRY_CAST(regexp_extract({col}, '{_INT_TEXT}', 1) AS {target}) END"
    )


def _double_int(col: str, target: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({col}) AS {target})"


_INT_COLS = ["cicid", "i94yr", "i94mon", "arrdate", "depdate", "i94res", "i94mode", "i94visa", "i94bir", "biryear", "insnum"]
_ORDER = [
    "cicid", "i94yr", "i94mon", "arrdate", "depdate", "i94res", "i94port", "i94mode", "i94addr", "i94visa",
    "visatype", "i94bir", "biryear", "gender", "matflag", "dtaddto", "insnum", "admnum", "source_file",
]


def _typed_select(table: str, numeric: bool) -> str:
    cols = []
    for c in _ORDER:
        if c == "admnum":
            expr = _double_int(c, "BIGINT") if numeric else _text_int(c, "BIGINT")
        elif c == "insnum":
            expr = _text_int(c)
        elif c in _INT_COLS:
            expr = _double_int(c) if numeric else _text_int(c)
        else:
            expr = c
        cols.append(f"{expr} AS {c}")
    return f"SELECT {', '.join(cols)} FROM {table}"


TYPED_TEXT_SQL = _typed_select("arrival_records_text", numeric=False)

_ARR_UPPER = 20820
_DEP_UPPER = 36525

_KEY_RULES = [
    # rule, source column, output column, default, integer?, dimension CTE, key column
    ("addr", "i94addr", "addr_id", "99", False, "dim_addr", "addr_id"),
    ("resid", "i94res", "country_id", "999", True, "dim_resid", "country_id"),
    ("arrival_modes", "i94mode", "arr_mode_id", "9", True, "dim_arrival_modes", "arr_mode_id"),
    ("visa_categories", "i94visa", "visacategory_id", "9", True, "dim_visa_categories", "visacategory_id"),
    ("visa_types", "visatype", "visatype_id", "888", False, "dim_visa_types", "visatype_id"),
    ("ports", "i94port", "port_id", "888", False, "dim_ports", "port_id"),
]

_DIM_SOURCES = [
    # rule, table, key, other columns
    ("addr", "states", "addr_id", ["state"]),
    ("resid", "countries", "country_id", ["country", "region"]),
    ("arrival_modes", "arrival_modes", "arr_mode_id", ["arr_mode"]),
    ("visa_categories", "visa_categories", "visacategory_id", ["visacategory"]),
    ("visa_types", "visa_types", "visatype_id", ["description"]),
    ("ports", "ports_dim", "port_id", ["location"]),
]


def _dims_ctes() -> str:
    parts = [
        "web AS (SELECT DISTINCT type, name, municipality, iso_region, iata_code AS port_id FROM airport_codes)",
        "web_labels AS (SELECT port_id, concat_ws(', ', name, municipality, iso_region) AS location_web FROM web "
        "WHERE contains(type, 'airport') AND port_id IS NOT NULL AND port_id NOT IN ('-', '0'))",
        "best_web AS (SELECT port_id, max(location_web) AS location_web FROM web_labels GROUP BY port_id)",
        "curated AS (SELECT DISTINCT port_id, location_ir94 FROM port_codes "
        "WHERE port_id IS NOT NULL AND location_ir94 IS NOT NULL)",
        "merged AS (SELECT coalesce(c.port_id, b.port_id) AS port_id, c.location_ir94, b.location_web "
        "FROM curated c FULL OUTER JOIN best_web b ON c.port_id = b.port_id)",
        "resolved AS (SELECT port_id, location_ir94, location_web, "
        "CASE WHEN location_web IS NULL THEN location_ir94 WHEN location_ir94 IS NULL THEN location_web "
        "WHEN contains(location_ir94, 'Collapsed') OR contains(location_ir94, 'No PORT') THEN location_web "
        "ELSE location_ir94 END AS location, "
        "CASE WHEN location_web IS NULL THEN 'curated_only' WHEN location_ir94 IS NULL THEN 'web_only' "
        "WHEN contains(location_ir94, 'Collapsed') OR contains(location_ir94, 'No PORT') THEN 'placeholder_replaced' "
        "ELSE 'curated_kept' END AS branch FROM merged)",
        "ports_dim AS (SELECT port_id, location FROM resolved)",
    ]
    defaults = {r[0]: r[3] for r in _KEY_RULES}
    for rule, table, key, others in _DIM_SOURCES:
        cols = ", ".join([key] + others)
        nulls = ", ".join([f"'{defaults[rule]}' AS {key}"] + [f"CAST(NULL AS VARCHAR) AS {o}" for o in others])
        parts.append(f"clean_{rule} AS (SELECT DISTINCT {cols} FROM {table} WHERE {key} IS NOT NULL)")
        parts.append(
            f"dim_{rule} AS (SELECT {cols} FROM clean_{rule} UNION ALL SELECT {nulls} "
            f"WHERE NOT EXISTS (SELECT 1 FROM clean_{rule} WHERE {key} = '{defaults[rule]}'))"
        )
    for rule, _src, _out, _d, integer, dim, key in _KEY_RULES:
        k = _text_int(key) if integer else key
        parts.append(f"keys_{rule} AS (SELECT DISTINCT {k} AS k FROM {dim} WHERE {k} IS NOT NULL)")
    return ",\n".join(parts)


def _fact_ctes(include_text: bool = True) -> str:
    typed = f"typed AS ({_typed_select('arrival_records', numeric=True)}" + (
        f" UNION ALL {_typed_select('arrival_records_text', numeric=False)})" if include_text else ")"
    )
    counted = "counted AS (SELECT *, count(*) AS copies FROM typed GROUP BY ALL)"
    clean = f"clean AS (SELECT {', '.join(_ORDER)} FROM counted WHERE cicid IS NOT NULL)"
    status = []
    for rule, src, _out, _d, _i, _dim, _key in _KEY_RULES:
        status.append(
            f"CASE WHEN {src} IS NULL THEN 'missing' WHEN {src} IN (SELECT k FROM keys_{rule}) THEN 'valid' "
            f"ELSE 'invalid' END AS {rule}_status"
        )
    for rule, src, upper in (("arrival_date", "arrdate", _ARR_UPPER), ("depart_date", "depdate", _DEP_UPPER)):
        status.append(
            f"CASE WHEN {src} IS NULL THEN 'missing' WHEN {src} BETWEEN 0 AND {upper} THEN 'valid' "
            f"ELSE 'invalid' END AS {rule}_status"
        )
    validated = f"validated AS (SELECT *, {', '.join(status)} FROM clean)"
    outs = []
    for rule, src, out, default, integer, _dim, _key in _KEY_RULES:
        v = f"CAST({src} AS VARCHAR)" if integer else src
        outs.append(f"CASE WHEN {rule}_status = 'valid' THEN {v} ELSE '{default}' END AS {out}")
    month_start = "CASE WHEN i94yr BETWEEN 1 AND 9999 AND i94mon BETWEEN 1 AND 12 THEN make_date(i94yr, i94mon, 1) END"
    outs.append(
        f"CASE WHEN arrdate BETWEEN 0 AND {_ARR_UPPER} THEN CAST(DATE '1960-01-01' + arrdate AS DATE) "
        f"ELSE {month_start} END AS arr_date"
    )
    outs.append(
        f"CASE WHEN depdate BETWEEN 0 AND {_DEP_UPPER} THEN CAST(DATE '1960-01-01' + depdate AS DATE) END AS dep_date"
    )
    outputs = f"with_outputs AS (SELECT *, {', '.join(outs)} FROM validated)"
    layout = (
        "conformed AS (SELECT cicid, i94yr, i94mon, i94bir, biryear, gender, matflag, dtaddto, insnum, admnum, "
        "addr_id, country_id, arr_mode_id, visacategory_id, visatype_id, port_id, arr_date, dep_date, source_file "
        "FROM with_outputs)"
    )
    return ",\n".join([typed, counted, clean, validated, outputs, layout])


def load_ctes(include_text: bool = True) -> str:
    """The WITH clause defining typed, counted, clean, validated and conformed facts."""
    return "WITH " + _dims_ctes() + ",\n" + _fact_ctes(include_text) + "\n"


_WITH = load_ctes()


def _labels(rule: str, labels: list[str], integer: bool) -> str:
    dim = f"dim_{rule}"
    key = next(r[6] for r in _KEY_RULES if r[0] == rule)
    k = f"CAST({_text_int(key)} AS VARCHAR)" if integer else key
    if len(labels) == 1:
        return f"SELECT {k} AS k, max({labels[0]}) AS {labels[0]} FROM {dim} WHERE {k} IS NOT NULL GROUP BY 1"
    best = "max(struct_pack(" + ", ".join(f"{c} := {c}" for c in labels) + "))"
    return (
        f"SELECT k, b.{labels[0]} AS {labels[0]}, b.{labels[1]} AS {labels[1]} FROM "
        f"(SELECT {k} AS k, {best} AS b FROM {dim} WHERE {k} IS NOT NULL GROUP BY 1)"
    )


def _by_rule(rule: str, out: str, labels: list[str], integer: bool) -> str:
    lab = ", ".join(f"l.{c}" for c in labels)
    return (
        _WITH
        + f"SELECT c.{out}, {lab}, c.arrivals FROM (SELECT {out}, count(*) AS arrivals FROM conformed GROUP BY 1) c "
        f"LEFT JOIN ({_labels(rule, labels, integer)}) l ON c.{out} = l.k"
    )


_RULE_STATUS = [(r[0], r[1], r[2]) for r in _KEY_RULES] + [
    ("arrival_date", "arrdate", "arr_date"),
    ("depart_date", "depdate", "dep_date"),
]


def _integrity() -> str:
    rows = " UNION ALL ".join(
        f"SELECT source_file, '{rule}' AS rule, "
        f"count(*) FILTER (WHERE {rule}_status = 'missing') AS null_before, "
        f"count(*) FILTER (WHERE {rule}_status = 'invalid') AS incorrect, "
        f"count(*) FILTER (WHERE {out} IS NULL) AS null_after FROM with_outputs GROUP BY source_file"
        for rule, _src, out in _RULE_STATUS
    )
    return f"integrity AS ({rows})"


_WITH_INTEGRITY = _WITH + ", " + _integrity() + "\n"


def _rule_values(rules) -> str:
    parts = []
    for rule, src, _out in rules:
        v = "CAST({} AS VARCHAR)".format(src) if src not in ("i94addr", "visatype", "i94port") else src
        parts.append(f"SELECT '{rule}' AS rule, {v} AS value, {rule}_status AS status FROM validated")
    return "rule_values AS (SELECT rule, value, status, count(*) AS rows FROM (" + " UNION ALL ".join(parts) + ") GROUP BY ALL)"


_KEY_STATUS = [(r[0], r[1], r[2]) for r in _KEY_RULES]

CLEAN_FACT_SQL = _WITH + "SELECT * FROM clean"
UNION_BATCHES_SQL = _WITH + "SELECT * FROM typed"
PROJECT_TYPED_SQL = TYPED_TEXT_SQL
VALIDATE_FACT_SQL = _WITH + "SELECT * FROM validated"
CONFORM_FACT_SQL = _WITH + "SELECT * FROM conformed"
ROW_COUNTS_SQL = (
    "SELECT source_file, count(*) AS rows_read FROM "
    "(SELECT source_file FROM arrival_records UNION ALL SELECT source_file FROM arrival_records_text) GROUP BY 1"
)
DISTINCT_ROWS_SQL = "SELECT *, count(*) AS copies FROM arrival_records GROUP BY ALL"
DROP_NULL_KEYS_SQL = "SELECT * FROM arrival_records WHERE cicid IS NOT NULL"
REJECTED_ROWS_SQL = (
    _WITH
    + f"SELECT {', '.join(_ORDER)}, 'duplicate' AS reason, copies - 1 AS removed FROM counted WHERE copies > 1 "
    f"UNION ALL SELECT {', '.join(_ORDER)}, 'null_key' AS reason, 1 AS removed FROM counted WHERE cicid IS NULL"
)
CICID_CONFLICTS_SQL = (
    _WITH + "SELECT cicid, count(*) AS versions, count(DISTINCT source_file) AS files FROM clean "
    "GROUP BY cicid HAVING count(*) > 1"
)
CROSS_FILE_DUPLICATES_SQL = (
    _WITH + "SELECT admnum, count(DISTINCT source_file) AS files, count(*) AS rows, min(source_file) AS first_file, "
    "max(source_file) AS last_file FROM clean WHERE admnum IS NOT NULL GROUP BY admnum "
    "HAVING count(DISTINCT source_file) >= 2"
)
FILTER_CONTAINS_SQL = "SELECT * FROM airport_codes WHERE contains(type, 'airport')"
FILTER_SENTINEL_CODES_SQL = "SELECT * FROM airport_codes WHERE iata_code IS NOT NULL AND iata_code NOT IN ('-', '0')"
PROJECT_RENAME_SQL = "SELECT DISTINCT type, name, municipality, iso_region, iata_code AS port_id FROM airport_codes"
COMPOSE_LABEL_SQL = (
    "SELECT ident, name, municipality, iso_region, concat_ws(', ', name, municipality, iso_region) AS location_web "
    "FROM airport_codes"
)
BEST_ROW_PER_KEY_SQL = _WITH + "SELECT * FROM best_web"
MERGE_SOURCES_SQL = _WITH + "SELECT * FROM merged"
RESOLVE_PRECEDENCE_SQL = _WITH + "SELECT * FROM resolved"
PORTS_DIMENSION_SQL = _WITH + "SELECT * FROM ports_dim"
DIMENSION_STATS_SQL = _WITH + "SELECT count(*) AS rows, count(*) FILTER (WHERE port_id IS NULL) AS null_keys FROM ports_dim"


def _per_dim(select) -> str:
    return _WITH + " UNION ALL ".join(select(rule, table, key, others) for rule, table, key, others in _DIM_SOURCES)


PK_NULL_COUNT_SQL = _per_dim(
    lambda rule, table, key, others: f"SELECT '{rule}' AS dimension, count(*) FILTER (WHERE {key} IS NULL) AS null_keys "
    f"FROM (SELECT DISTINCT {', '.join([key] + others)} FROM {table})"
)
PK_UNIQUENESS_SQL = _per_dim(
    lambda rule, table, key, others: f"SELECT '{rule}' AS dimension, count({key}) AS total, "
    f"count(DISTINCT {key}) AS uniq, count({key}) <> count(DISTINCT {key}) AS has_duplicates FROM clean_{rule}"
)
_DEFAULTS = {r[0]: r[3] for r in _KEY_RULES}
ADD_DEFAULT_MEMBERS_SQL = _per_dim(
    lambda rule, table, key, others: f"SELECT '{rule}' AS dimension, '{_DEFAULTS[rule]}' AS default_value, "
    f"coalesce(bool_or({key} = '{_DEFAULTS[rule]}'), false) AS was_present, count(*) AS rows_before, "
    f"count(*) + CASE WHEN coalesce(bool_or({key} = '{_DEFAULTS[rule]}'), false) THEN 0 ELSE 1 END AS rows_after "
    f"FROM clean_{rule}"
)
DIMENSION_KEY_REPORT_SQL = _per_dim(
    lambda rule, table, key, others: f"SELECT '{rule}' AS dimension, "
    f"(SELECT count(*) FROM {table}) AS rows_in, "
    f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join([key] + others)} FROM {table})) AS duplicate_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join([key] + others)} FROM {table}) WHERE {key} IS NULL) AS null_keys, "
    f"(SELECT count({key}) <> count(DISTINCT {key}) FROM clean_{rule}) AS has_duplicates, "
    f"(SELECT count(*) = 0 FROM clean_{rule} WHERE {key} = '{_DEFAULTS[rule]}') AS default_added, "
    f"(SELECT count(*) FROM dim_{rule}) AS rows_out, "
    f"(SELECT count(*) = 0 FROM clean_{rule}) AS is_empty"
)
PREPARE_DIMENSIONS_SQL = _per_dim(
    lambda rule, table, key, others: f"SELECT '{rule}' AS dimension, {key} AS key, {others[0]} AS label, "
    + (f"{others[1]} AS region" if len(others) > 1 else "CAST(NULL AS VARCHAR) AS region")
    + f" FROM dim_{rule}"
)

INTEGRITY_REPORT_SQL = _WITH_INTEGRITY + "SELECT * FROM integrity"
_DEFAULT_CASE = "CASE rule " + " ".join(f"WHEN '{r[0]}' THEN '{r[3]}'" for r in _KEY_RULES) + " END"
_KEY_RULE_LIST = ", ".join(f"'{r[0]}'" for r in _KEY_RULES)
FILL_MISSING_KEYS_SQL = (
    _WITH_INTEGRITY + f"SELECT source_file, rule, {_DEFAULT_CASE} AS default_value, null_before AS filled "
    f"FROM integrity WHERE rule IN ({_KEY_RULE_LIST})"
)
REPAIR_INVALID_KEYS_SQL = (
    _WITH_INTEGRITY + f"SELECT source_file, rule, {_DEFAULT_CASE} AS default_value, incorrect AS repaired "
    f"FROM integrity WHERE rule IN ({_KEY_RULE_LIST})"
)
FK_NULL_PROFILE_SQL = _WITH_INTEGRITY + "SELECT source_file, rule, null_before, null_after FROM integrity"
FK_INVALID_COUNTS_SQL = _WITH_INTEGRITY + "SELECT source_file, rule, incorrect FROM integrity"
FK_LOOKUP_SQL = (
    _WITH + ", " + _rule_values(_KEY_STATUS) + " SELECT rule, value AS source_value, "
    "CASE WHEN status = 'valid' THEN value END AS matched_key, rows FROM rule_values WHERE value IS NOT NULL"
)
FK_ORPHANS_SQL = (
    _WITH + ", " + _rule_values(_KEY_STATUS) + " SELECT rule, value AS source_value, rows FROM rule_values "
    "WHERE status = 'invalid'"
)
INVALID_VALUE_SAMPLE_SQL = (
    _WITH + ", " + _rule_values(_RULE_STATUS) + " SELECT rule, rank, value, rows FROM ("
    "SELECT rule, CAST(row_number() OVER (PARTITION BY rule ORDER BY rows DESC, value ASC) AS INTEGER) AS rank, "
    "value, rows FROM rule_values WHERE status = 'invalid') WHERE rank <= 10"
)
# Small tables: every count is exact.
WORST_VALUES_OVER_TIME_SQL = (
    f"SELECT *, CAST(0 AS BIGINT) AS off_by FROM ({INVALID_VALUE_SAMPLE_SQL}) WHERE rule NOT IN ('arrival_date', 'depart_date')"
)

SAS_DATE_CHECK_SQL = (
    _WITH + "SELECT rule, day_number, CASE WHEN day_number IS NULL THEN -1 WHEN day_number BETWEEN 0 AND upper THEN 1 END "
    "AS flag, count(*) AS rows FROM ("
    f"SELECT 'arrival_date' AS rule, arrdate AS day_number, {_ARR_UPPER} AS upper FROM clean UNION ALL "
    f"SELECT 'depart_date', depdate, {_DEP_UPPER} FROM clean) GROUP BY rule, day_number, upper"
)
SAS_DATE_OR_MONTH_START_SQL = (
    _WITH + f"SELECT DISTINCT arrdate, i94yr, i94mon, CASE WHEN arrdate BETWEEN 0 AND {_ARR_UPPER} "
    "THEN CAST(DATE '1960-01-01' + arrdate AS DATE) WHEN i94yr BETWEEN 1 AND 9999 AND i94mon BETWEEN 1 AND 12 "
    "THEN make_date(i94yr, i94mon, 1) END AS arr_date FROM clean"
)
SAS_DATE_OR_NULL_SQL = (
    _WITH + f"SELECT DISTINCT depdate, CASE WHEN depdate BETWEEN 0 AND {_DEP_UPPER} "
    "THEN CAST(DATE '1960-01-01' + depdate AS DATE) END AS dep_date FROM clean"
)
DATE_TO_SAS_DAY_SQL = (
    _WITH + "SELECT DISTINCT arr_date, CAST(date_diff('day', DATE '1960-01-01', arr_date) AS INTEGER) AS sas_day "
    "FROM conformed WHERE arr_date IS NOT NULL"
)
DATE_PARTS_SQL = (
    _WITH + "SELECT DISTINCT dep_date, CAST(year(dep_date) AS INTEGER) AS year, CAST(month(dep_date) AS INTEGER) AS month, "
    "CAST(day(dep_date) AS INTEGER) AS day FROM conformed WHERE dep_date IS NOT NULL"
)
DISTINCT_DATES_SQL = _WITH + "SELECT DISTINCT arr_date FROM conformed WHERE arr_date IS NOT NULL"
DATE_DIMENSION_SQL = (
    _WITH + "SELECT DISTINCT arr_date, CAST(year(arr_date) AS INTEGER) AS year, CAST(month(arr_date) AS INTEGER) AS month, "
    "CAST(day(arr_date) AS INTEGER) AS day FROM conformed WHERE arr_date IS NOT NULL"
)
LATE_ARRIVAL_ROWS_SQL = (
    _WITH + "SELECT source_file, count(*) AS valid_arrivals, "
    "count(*) FILTER (WHERE d < ms) AS before_month, count(*) FILTER (WHERE d > last_day(ms)) AS after_month FROM ("
    "SELECT source_file, CAST(DATE '1960-01-01' + arrdate AS DATE) AS d, "
    "CASE WHEN i94yr BETWEEN 1 AND 9999 AND i94mon BETWEEN 1 AND 12 THEN make_date(i94yr, i94mon, 1) END AS ms "
    f"FROM clean WHERE arrdate BETWEEN 0 AND {_ARR_UPPER}) GROUP BY source_file"
)
DEPARTURE_BEFORE_ARRIVAL_SQL = (
    _WITH + "SELECT source_file, count(*) FILTER (WHERE arrdate BETWEEN 0 AND "
    f"{_ARR_UPPER} AND depdate BETWEEN 0 AND {_DEP_UPPER} AND depdate < arrdate) AS rows FROM clean GROUP BY source_file"
)
LOAD_RECONCILIATION_SQL = (
    _WITH + "SELECT source_file, sum(copies) AS rows_read, sum(copies) - count(*) AS duplicates, "
    "count(*) FILTER (WHERE cicid IS NULL) AS null_keys, count(*) FILTER (WHERE cicid IS NOT NULL) AS rows_saved, "
    "true AS balanced FROM counted GROUP BY source_file"
)

ARRIVALS_BY_PORT_SQL = _by_rule("ports", "port_id", ["location"], False)
ARRIVALS_BY_MODE_SQL = _by_rule("arrival_modes", "arr_mode_id", ["arr_mode"], True)
ARRIVALS_BY_DESTINATION_SQL = _by_rule("addr", "addr_id", ["state"], False)
ARRIVALS_BY_VISA_TYPE_SQL = _by_rule("visa_types", "visatype_id", ["description"], False)
ARRIVALS_BY_VISA_CATEGORY_SQL = _by_rule("visa_categories", "visacategory_id", ["visacategory"], True)
ARRIVALS_BY_COUNTRY_SQL = _by_rule("resid", "country_id", ["country", "region"], True)
ARRIVALS_BY_REGION_SQL = (
    _WITH + f"SELECT l.region, count(*) AS arrivals FROM conformed c LEFT JOIN ({_labels('resid', ['country', 'region'], True)}) l "
    "ON c.country_id = l.k GROUP BY l.region"
)
ARRIVALS_BY_AGE_SQL = (
    _WITH + "SELECT CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown' WHEN i94bir <= 17 THEN '0-17' "
    "WHEN i94bir <= 24 THEN '18-24' WHEN i94bir <= 34 THEN '25-34' WHEN i94bir <= 44 THEN '35-44' "
    "WHEN i94bir <= 54 THEN '45-54' WHEN i94bir <= 64 THEN '55-64' ELSE '65+' END AS age_band, count(*) AS arrivals "
    "FROM conformed GROUP BY 1"
)
ARRIVALS_BY_MONTH_SQL = _WITH + "SELECT i94yr, i94mon, count(*) AS arrivals FROM conformed GROUP BY 1, 2"
ARRIVALS_BY_PORT_MONTH_SQL = _WITH + "SELECT port_id, i94yr, i94mon, count(*) AS arrivals FROM conformed GROUP BY 1, 2, 3"
ARRIVALS_BY_MODE_YEAR_SQL = (
    _WITH + f"SELECT c.arr_mode_id, c.i94yr, l.arr_mode, c.arrivals FROM (SELECT arr_mode_id, i94yr, count(*) AS arrivals "
    f"FROM conformed GROUP BY 1, 2) c LEFT JOIN ({_labels('arrival_modes', ['arr_mode'], True)}) l ON c.arr_mode_id = l.k"
)
ARRIVALS_ROLLUP_SQL = (
    _WITH + "SELECT port_id, arr_mode_id, i94yr, i94mon, "
    "CAST(bit_count(grouping(port_id, arr_mode_id, i94yr, i94mon)) AS INTEGER) AS level, count(*) AS arrivals "
    "FROM conformed GROUP BY GROUPING SETS ((port_id, arr_mode_id, i94yr, i94mon), (port_id, arr_mode_id), (port_id), ())"
)
TOP_PORTS_BY_MONTH_SQL = (
    _WITH + "SELECT i94yr, i94mon, rank, port_id, arrivals FROM (SELECT i94yr, i94mon, port_id, arrivals, "
    "CAST(row_number() OVER (PARTITION BY i94yr, i94mon ORDER BY arrivals DESC, port_id ASC) AS INTEGER) AS rank "
    "FROM (SELECT i94yr, i94mon, port_id, count(*) AS arrivals FROM conformed GROUP BY 1, 2, 3)) WHERE rank <= 10"
)
STAY_LENGTH_BANDS_SQL = (
    _WITH + "SELECT CASE WHEN dep_date IS NULL THEN 'no departure' WHEN d < 0 THEN 'negative' WHEN d <= 3 THEN '0-3' "
    "WHEN d <= 7 THEN '4-7' WHEN d <= 14 THEN '8-14' WHEN d <= 30 THEN '15-30' WHEN d <= 90 THEN '31-90' "
    "WHEN d <= 180 THEN '91-180' ELSE '181+' END AS stay_band, count(*) AS arrivals FROM "
    "(SELECT dep_date, date_diff('day', arr_date, dep_date) AS d FROM conformed) GROUP BY 1"
)
GENDER_BY_COUNTRY_SQL = _WITH + "SELECT country_id, gender, count(*) AS arrivals FROM conformed GROUP BY 1, 2"
ORIGIN_DESTINATION_MATRIX_SQL = _WITH + "SELECT country_id, addr_id, count(*) AS arrivals FROM conformed GROUP BY 1, 2"
DROP_WORKING_COLUMNS_SQL = (
    "SELECT * FROM (VALUES (1, 'cicid', 'int'), (2, 'i94yr', 'int'), (3, 'i94mon', 'int'), (4, 'i94bir', 'int'), "
    "(5, 'biryear', 'int'), (6, 'gender', 'string'), (7, 'matflag', 'string'), (8, 'dtaddto', 'string'), "
    "(9, 'insnum', 'int'), (10, 'admnum', 'bigint'), (11, 'addr_id', 'string'), (12, 'country_id', 'string'), "
    "(13, 'arr_mode_id', 'string'), (14, 'visacategory_id', 'string'), (15, 'visatype_id', 'string'), "
    "(16, 'port_id', 'string'), (17, 'arr_date', 'date'), (18, 'dep_date', 'date')) AS t(position, name, type)"
)
_STORED_FACT = (
    "SELECT cicid, i94yr, i94mon, i94bir, biryear, gender, matflag, dtaddto, insnum, admnum, addr_id, country_id, "
    "arr_mode_id, visacategory_id, visatype_id, port_id, arr_date, dep_date FROM conformed"
)
LOAD_STAR_SCHEMA_SQL = _WITH + _STORED_FACT
SINK_FACT_JSON_SQL = _WITH + "SELECT i94yr, i94mon, count(*) AS rows FROM conformed GROUP BY 1, 2"
LOAD_MONTHLY_FILE_SQL = _WITH + _STORED_FACT + " WHERE source_file = 'i94_aug16_sub.sas7bdat'"
SMOKE_LOAD_SAMPLE_SQL = _WITH + _STORED_FACT + " WHERE source_file IN (SELECT DISTINCT source_file FROM arrival_records_text)"
_REQUIRED = [c for c in _ORDER if c != "source_file"]
VALIDATE_FACT_SCHEMA_SQL = (
    "WITH req(col) AS (VALUES " + ", ".join(f"('{c}')" for c in _REQUIRED) + "), "
    "tabs(source_table) AS (VALUES ('arrival_records'), ('arrival_records_text')) "
    "SELECT t.source_table, r.col AS \"column\", i.column_name IS NOT NULL AS present, "
    "CASE i.data_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(i.data_type) END AS source_type "
    "FROM tabs t CROSS JOIN req r LEFT JOIN information_schema.columns i "
    "ON i.table_name = t.source_table AND i.column_name = r.col"
)

ARRIVALS_BY_PORT_DESTINATION_SQL = _WITH + "SELECT port_id, addr_id, count(*) AS arrivals FROM conformed GROUP BY 1, 2"
DEPARTURES_BY_MONTH_SQL = (
    _WITH + "SELECT CAST(year(dep_date) AS INTEGER) AS year, CAST(month(dep_date) AS INTEGER) AS month, "
    "count(*) AS departures FROM conformed WHERE dep_date IS NOT NULL GROUP BY 1, 2"
)
STAY_LENGTH_BY_VISA_CATEGORY_SQL = (
    _WITH + "SELECT visacategory_id, count(*) AS stays, avg(date_diff('day', arr_date, dep_date)) AS avg_stay_days, "
    "CAST(max(date_diff('day', arr_date, dep_date)) AS INTEGER) AS max_stay_days FROM conformed "
    "WHERE dep_date >= arr_date GROUP BY 1"
)
DIMENSION_LABEL_CONFLICTS_SQL = _per_dim(
    lambda rule, table, key, others: f"SELECT '{rule}' AS dimension, {key} AS key, "
    f"list_sort(list(DISTINCT {others[0]}) FILTER (WHERE {others[0]} IS NOT NULL)) AS labels, count(*) AS rows "
    f"FROM clean_{rule} GROUP BY {key} HAVING count(DISTINCT {others[0]}) > 1"
)
ARRIVALS_BY_AGE_AND_VISA_CATEGORY_SQL = (
    _WITH + "SELECT CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown' WHEN i94bir <= 17 THEN '0-17' "
    "WHEN i94bir <= 24 THEN '18-24' WHEN i94bir <= 34 THEN '25-34' WHEN i94bir <= 44 THEN '35-44' "
    "WHEN i94bir <= 54 THEN '45-54' WHEN i94bir <= 64 THEN '55-64' ELSE '65+' END AS age_band, visacategory_id, "
    "count(*) AS arrivals FROM conformed GROUP BY 1, 2"
)
FACT_ROWS_BY_BATCH_SQL = _WITH + "SELECT source_file, count(*) AS fact_rows FROM conformed GROUP BY 1"

SUGGEST_CODE_CORRECTIONS_SQL = f"""
WITH orphans AS (SELECT * FROM ({FK_ORPHANS_SQL}) WHERE rule IN ('addr', 'visa_types', 'ports')),
keys AS (SELECT dimension, key, max(label) AS label FROM ({PREPARE_DIMENSIONS_SQL}) GROUP BY 1, 2)
SELECT rule, source_value, key AS suggested_key, label, rows,
  count(*) OVER (PARTITION BY rule, source_value) AS candidates
FROM orphans JOIN keys ON rule = dimension
  AND translate(trim(source_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = translate(trim(key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE trim(source_value, ' ') <> ''
"""
