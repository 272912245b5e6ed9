"""Lookup dimensions: the ports merge, cleaning, checks and default members.

Lookup tables are small and fixed in size, but nothing here assumes it: every
step is a DataFrame operation and the checks come back as report DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.labels import PLACEHOLDER_MARKERS, compose_label, precedence_branch, resolve_precedence
from starloom.model import LookupSource, StarSchema

# Web landing-site columns the ports merge uses, the code renamed port_id.
WEB_COLUMNS = ("type", "name", "municipality", "iso_region")
# Web codes that stand for "no code".
SENTINEL_CODES = ("-", "0")


# --- web landing sites -----------------------------------------------------

def project_rename(sites: DataFrame, code: str = "iata_code", key: str = "port_id") -> DataFrame:
    """The five merge columns, the code renamed ``key``, one copy of repeated rows."""
    return sites.select(*WEB_COLUMNS, F.col(code).alias(key)).dropDuplicates()


def filter_contains(df: DataFrame, column: str = "type", text: str = "airport") -> DataFrame:
    """Rows whose ``column`` contains ``text`` (case-sensitive)."""
    return df.where(F.col(column).contains(text))


def filter_sentinel_codes(df: DataFrame, column: str = "iata_code", sentinels: Sequence[str] = SENTINEL_CODES) -> DataFrame:
    """Rows whose code is not NULL and not a placeholder (exact comparison)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*sentinels))


def with_web_label(df: DataFrame, out: str = "location_web") -> DataFrame:
    """Add ``name, municipality, iso_region`` joined by ', ', NULLs skipped."""
    return df.withColumn(out, compose_label("name", "municipality", "iso_region"))


def best_row_per_key(df: DataFrame, key: str = "port_id", label: str = "location_web") -> DataFrame:
    """One row per key holding its greatest label in code-point order.

    Top-1 per key over a single value column is a max; Spark aggregates it
    partially on the map side, so a key with many rows never gathers them.
    """
    return df.groupBy(key).agg(F.max(label).alias(label))


def web_port_labels(sites: DataFrame) -> DataFrame:
    """(port_id, location_web): the best airport label per usable code."""
    narrowed = filter_sentinel_codes(filter_contains(project_rename(sites)), "port_id")
    labelled = with_web_label(narrowed).select("port_id", "location_web")
    return best_row_per_key(labelled)


def curated_ports(ports: DataFrame, key: str = "port_id", label: str = "location_ir94") -> DataFrame:
    """Curated list with NULL keys and NULL labels dropped, one copy of repeats."""
    return ports.select(key, label).dropna(subset=[key, label]).dropDuplicates()


def merge_sources(curated: DataFrame, web: DataFrame, key: str = "port_id") -> DataFrame:
    """Full outer equi-join of curated and web labels on the code."""
    return curated.join(web, on=key, how="full").select(key, "location_ir94", "location_web")


def resolve_ports(merged: DataFrame, markers: Sequence[str] = PLACEHOLDER_MARKERS) -> DataFrame:
    """Merged rows with the chosen location and the rule that chose it."""
    return merged.select(
        "port_id",
        "location_ir94",
        "location_web",
        resolve_precedence("location_ir94", "location_web", markers).alias("location"),
        precedence_branch("location_ir94", "location_web", markers).alias("branch"),
    )


def ports_dimension(port_codes: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """(port_id, location) merged from the curated list and web landing sites."""
    merged = merge_sources(curated_ports(port_codes), web_port_labels(airport_codes))
    return resolve_ports(merged).select("port_id", "location")


def port_keys(port_codes: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """The codes that ``ports_dimension`` holds: those of either source."""
    web = filter_sentinel_codes(filter_contains(project_rename(airport_codes)), "port_id")
    return curated_ports(port_codes).select("port_id").union(web.select("port_id"))


def dimension_stats(dim: DataFrame, key: str = "port_id") -> DataFrame:
    """Row count and NULL-key count of a dimension, in one aggregate."""
    return dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("null_keys"),
    )


# --- rule dimensions ---------------------------------------------------------

@dataclass(frozen=True)
class RuleDimension:
    """One rule's dimension: its source rows and how to read it."""

    rule: str
    source: LookupSource
    default: str
    raw: DataFrame
    # Tables the dimension is built from; their row counts bound its size.
    inputs: tuple[DataFrame, ...] = ()
    # The keys of ``raw``, where they take less than building its rows.
    keys: DataFrame | None = None
    # Whether ``raw`` was prepared before it was stored.
    stored: bool = False

    @property
    def deduplicated(self) -> DataFrame:
        return self.raw.dropDuplicates()

    @property
    def cleaned(self) -> DataFrame:
        """Repeated rows removed, then rows with a NULL key."""
        return self.deduplicated.where(F.col(self.source.key).isNotNull())

    @property
    def prepared(self) -> DataFrame:
        """Cleaned rows plus the default member when no key equals it."""
        return self.raw if self.stored else add_default_member(self.cleaned, self.source.key, self.default)


def add_default_member(dim: DataFrame, key: str, default: str) -> DataFrame:
    """Add a row (default, NULL, ...) unless some key equals ``default`` exactly.

    The presence test is a one-row aggregate that yields the member row or
    nothing, so the decision is made inside the plan, not on the driver.
    """
    others = [c for c in dim.columns if c != key]
    present = F.coalesce(F.max(F.col(key) == F.lit(default)), F.lit(False))
    member = (
        dim.agg(F.when(~present, F.lit(default)).alias(key))
        .where(F.col(key).isNotNull())
        .select(F.col(key), *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in others])
    )
    return dim.unionByName(member.select(*dim.columns))


def rule_dimensions(
    tables: Mapping[str, DataFrame], schema: StarSchema
) -> dict[str, RuleDimension]:
    """Rule dimensions from lookup tables by name; 'ports' is merged when absent."""
    out: dict[str, RuleDimension] = {}
    for fk in schema.keys:
        src = schema.lookups[fk.rule]
        if src.table in tables:
            raw, keys = tables[src.table], None
            inputs = (raw,)
        elif fk.rule == "ports":
            raw = ports_dimension(tables["port_codes"], tables["airport_codes"])
            inputs = (tables["port_codes"], tables["airport_codes"])
            keys = port_keys(*inputs)
        else:
            raise KeyError(f"no lookup table {src.table!r} for rule {fk.rule!r}")
        out[fk.rule] = RuleDimension(fk.rule, src, fk.default, raw, inputs, keys)
    return out


def prepared_rows(dims: Mapping[str, RuleDimension]) -> DataFrame:
    """All prepared dimensions as (dimension, key, label, region) rows."""
    frames = []
    for rule, d in dims.items():
        s = d.source
        frames.append(
            d.prepared.select(
                F.lit(rule).alias("dimension"),
                F.col(s.key).alias("key"),
                (F.col(s.label) if s.label else F.lit(None).cast("string")).alias("label"),
                (F.col(s.extra) if s.extra else F.lit(None).cast("string")).alias("region"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def _per_dimension(dims: Mapping[str, RuleDimension], build) -> DataFrame:
    return reduce(DataFrame.unionByName, [build(rule, d) for rule, d in dims.items()])


def pk_null_count(dims: Mapping[str, RuleDimension]) -> DataFrame:
    """Per dimension: rows with a NULL key after repeated rows are removed."""
    return _per_dimension(
        dims,
        lambda rule, d: d.deduplicated.agg(F.count_if(F.col(d.source.key).isNull()).cast("bigint").alias("null_keys"))
        .select(F.lit(rule).alias("dimension"), "null_keys"),
    )


def pk_uniqueness(dims: Mapping[str, RuleDimension]) -> DataFrame:
    """Per dimension: total and distinct keys of the cleaned rows (before defaults)."""
    return _per_dimension(
        dims,
        lambda rule, d: d.cleaned.agg(
            F.count(d.source.key).alias("total"), F.count_distinct(d.source.key).alias("uniq")
        ).select(
            F.lit(rule).alias("dimension"),
            "total",
            "uniq",
            (F.col("total") != F.col("uniq")).alias("has_duplicates"),
        ),
    )


def default_members(dims: Mapping[str, RuleDimension]) -> DataFrame:
    """Per dimension: its default, whether a cleaned key equals it, rows before and after."""

    def build(rule: str, d: RuleDimension) -> DataFrame:
        key = F.col(d.source.key)
        return d.cleaned.agg(
            F.coalesce(F.max(key == F.lit(d.default)), F.lit(False)).alias("was_present"),
            F.count(F.lit(1)).alias("rows_before"),
        ).select(
            F.lit(rule).alias("dimension"),
            F.lit(d.default).alias("default_value"),
            "was_present",
            "rows_before",
            (F.col("rows_before") + F.when(F.col("was_present"), 0).otherwise(1)).cast("bigint").alias("rows_after"),
        )

    return _per_dimension(dims, build)


def dimension_key_report(dims: Mapping[str, RuleDimension]) -> DataFrame:
    """Per dimension: rows in, repeated rows, NULL keys, repeated keys, default added, rows out.

    Each dimension is grouped once by all its columns; every figure is then
    read off that one aggregate.
    """

    def build(rule: str, d: RuleDimension) -> DataFrame:
        key = F.col(d.source.key)
        counted = d.raw.groupBy(*d.raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return counted.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(key.isNull()).cast("bigint").alias("null_keys"),
            F.count(key).alias("total"),
            F.count_distinct(key).alias("uniq"),
            F.coalesce(F.max(key == F.lit(d.default)), F.lit(False)).alias("was_present"),
        ).select(
            F.lit(rule).alias("dimension"),
            "rows_in",
            (F.col("rows_in") - F.col("distinct_rows")).alias("duplicate_rows"),
            "null_keys",
            (F.col("total") != F.col("uniq")).alias("has_duplicates"),
            (~F.col("was_present")).alias("default_added"),
            (F.col("total") + F.when(F.col("was_present"), 0).otherwise(1)).cast("bigint").alias("rows_out"),
            (F.col("total") == 0).alias("is_empty"),
        )

    return _per_dimension(dims, build)


def label_conflicts(dims: Mapping[str, RuleDimension]) -> DataFrame:
    """Keys of each cleaned dimension that carry more than one distinct label.

    Such keys are kept (matching never multiplies fact rows), but a label
    lookup has to pick one of them; this report lists them for repair.
    """

    def build(rule: str, d: RuleDimension) -> DataFrame:
        label = F.col(d.source.label) if d.source.label else F.lit(None).cast("string")
        return (
            d.cleaned.groupBy(d.source.key)
            .agg(F.sort_array(F.collect_set(label)).alias("labels"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("labels") > 1)
            .select(F.lit(rule).alias("dimension"), F.col(d.source.key).alias("key"), "labels", "rows")
        )

    return _per_dimension(dims, build)
