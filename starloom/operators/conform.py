"""Foreign-key validation and repair, and day-number conversion.

Every rule dimension contributes one set of distinct match keys.  The sets
are counted in a single small job; a set within ``max_broadcast_keys`` rows
is broadcast, so the fact streams through all lookups in one stage with no
shuffle.  A larger set of integers is packed, 64 neighbouring keys to a row of
bits, and broadcast if that brings it within the limit: 100 million customer
numbers given out one after another are 1.6 million rows.  Any other falls back
to a shuffled join, where adaptive query execution splits skewed fact keys.  Keys are distinct, so a lookup never
multiplies fact rows even when a dimension repeats a key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import int_text, lenient_int
from starloom.functions.dates import (
    INVALID,
    MISSING,
    VALID,
    sas_day_status,
    sas_to_date_or_month_start,
    sas_to_date_or_null,
)
from starloom.model import UNMATCHED, ForeignKey, StarSchema
from starloom.operators.dimensions import RuleDimension

# Largest key set broadcast to every task; beyond it the lookup shuffles.
DEFAULT_MAX_BROADCAST_KEYS = 1_000_000


def _match_col(fk: ForeignKey) -> str:
    return f"_match_{fk.rule}"


def dimension_match_keys(dim: RuleDimension, fk: ForeignKey) -> DataFrame:
    """Distinct keys a fact value can match, in the fact column's type.

    These are the keys of the prepared dimension: every non-NULL source key
    plus the default member.  String keys match exactly as stored.  Integer
    rules read the key as a lenient integer, so '0101', '101' and '101 ' are
    one key and a non-numeric key matches nothing.
    """
    spark = dim.raw.sparkSession
    keys = (dim.raw if dim.keys is None else dim.keys).select(F.col(dim.source.key).alias("_k")).unionByName(
        spark.range(1).select(F.lit(dim.default).alias("_k"))
    )
    k = lenient_int("_k") if fk.integer else F.col("_k")
    m = _match_col(fk)
    return keys.select(k.alias(m)).where(F.col(m).isNotNull()).distinct()


@dataclass(frozen=True)
class KeySets:
    """Match-key sets per rule with the broadcast decision for each.

    ``bounds`` are upper bounds on each set's size: the row counts of the
    tables the dimension is built from, plus its default member.
    """

    tables: Mapping[str, DataFrame]
    bounds: Mapping[str, int]
    max_broadcast_keys: int
    # Sets of integers that are small enough only when packed.
    packed: Mapping[str, DataFrame] = field(default_factory=dict)

    def broadcastable(self, rule: str) -> bool:
        return self.bounds[rule] <= self.max_broadcast_keys

    def look_up(self, fact: DataFrame, fk: ForeignKey) -> DataFrame:
        """``fact`` with the key that each row's source value matches, NULL if none."""
        source, match = F.col(fk.source), _match_col(fk)
        if fk.rule in self.packed:
            bits = self.packed[fk.rule]
            found = fact.join(F.broadcast(bits), F.shiftright(source, 6) == F.col("_word"), "left")
            is_set = F.getbit("_bits", source.bitwiseAND(63)) == 1
            return found.withColumn(match, F.when(is_set, source)).drop("_word", "_bits")
        keys = self.tables[fk.rule]
        return fact.join(F.broadcast(keys) if self.broadcastable(fk.rule) else keys, source == F.col(match), "left")


def pack_keys(keys: DataFrame, column: str) -> DataFrame:
    """Integer keys as (_word, _bits): bit i of word w stands for the key 64 * w + i."""
    key = F.col(column)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(63).cast("int"))
    return keys.groupBy(F.shiftright(key, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def input_row_counts(dims: Mapping[str, RuleDimension]) -> dict[str, int]:
    """Size bound per rule from its input tables, counted together in one job."""
    frames = []
    for rule, d in dims.items():
        for i, t in enumerate(d.inputs or (d.raw,)):
            frames.append(t.agg(F.count(F.lit(1)).alias("n")).select(F.lit(f"{rule}|{i}").alias("part"), "n"))
    bounds = dict.fromkeys(dims, 1)
    for r in reduce(DataFrame.unionByName, frames).collect():
        bounds[r["part"].split("|", 1)[0]] += int(r["n"])
    return bounds


def key_sets(
    dims: Mapping[str, RuleDimension], schema: StarSchema, max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS
) -> KeySets:
    """Every rule's match keys, with size bounds counted in one small job."""
    tables = {fk.rule: dimension_match_keys(dims[fk.rule], fk) for fk in schema.keys}
    bounds = input_row_counts(dims)
    large = [fk for fk in schema.keys if fk.integer and bounds[fk.rule] > max_broadcast_keys]
    packed = {fk.rule: pack_keys(tables[fk.rule], _match_col(fk)) for fk in large}
    packed = {rule: bits for rule, bits in packed.items() if bits.count() <= max_broadcast_keys}
    return KeySets(tables, bounds, max_broadcast_keys, packed)


def key_status(fk: ForeignKey) -> Column:
    src = F.col(fk.source)
    return (
        F.when(src.isNull(), F.lit(MISSING))
        .when(F.col(_match_col(fk)).isNotNull(), F.lit(VALID))
        .otherwise(F.lit(INVALID))
    )


def validate_fact(clean: DataFrame, keys: KeySets, schema: StarSchema) -> DataFrame:
    """Cleaned fact plus one status column per rule: 'valid', 'missing' or 'invalid'.

    Columns that the schema doesn't know are kept after the typed ones.
    """
    others = [c for c in clean.columns if c not in schema.typed_types]
    days = [sas_day_status(d.source, d.upper).alias(d.status) for d in schema.dates]
    checked = with_key_status(clean, keys, schema)
    return checked.select(*schema.typed_names, *others, *(fk.status for fk in schema.keys), *days)


def with_key_status(fact: DataFrame, keys: KeySets, schema: StarSchema) -> DataFrame:
    """``fact`` plus a status column per key rule, from its source columns."""
    out = fact
    for fk in schema.keys:
        out = keys.look_up(out, fk)
    return out.select(*fact.columns, *(key_status(fk).alias(fk.status) for fk in schema.keys))


def source_text(fk_or_col: ForeignKey | str, schema: StarSchema) -> Column:
    """The rule's source value as text (integers in plain decimal)."""
    name = fk_or_col.source if isinstance(fk_or_col, ForeignKey) else fk_or_col
    c = F.col(name)
    return c if schema.typed_types[name] == "string" else int_text(c)


def repaired_key(fk: ForeignKey, schema: StarSchema) -> Column:
    """The matched key when valid, else the rule's default."""
    return F.when(F.col(fk.status) == F.lit(VALID), source_text(fk, schema)).otherwise(F.lit(fk.default))


def unmatched_keys(schema: StarSchema) -> Column:
    """The source values of keys that were set to the default, NULL if all keys matched or were missing."""
    found = {fk: F.when(F.col(fk.status) == F.lit(INVALID), source_text(fk, schema)) for fk in schema.keys}
    some = F.coalesce(*found.values()).isNotNull()
    return F.when(some, F.struct(*(value.alias(fk.output) for fk, value in found.items())))


def output_columns(schema: StarSchema) -> dict[str, Column]:
    """Expressions for the conformed outputs of every rule, from a validated fact."""
    y, m = schema.period
    cols = {fk.output: repaired_key(fk, schema) for fk in schema.keys}
    for d in schema.dates:
        if d.month_fallback:
            cols[d.output] = sas_to_date_or_month_start(d.source, y, m, d.upper)
        else:
            cols[d.output] = sas_to_date_or_null(d.source, d.upper)
    return cols


def with_outputs(validated: DataFrame, schema: StarSchema) -> DataFrame:
    """Validated fact plus the conformed output columns (for audits)."""
    outs = output_columns(schema)
    return validated.select("*", *[c.alias(n) for n, c in outs.items()])


def conform_for_store(validated: DataFrame, schema: StarSchema) -> DataFrame:
    """The fact as it is stored: the written layout, the batch and the unmatched keys."""
    outputs = with_outputs(validated, schema).withColumn(UNMATCHED, unmatched_keys(schema))
    return outputs.select(*schema.stored_columns)


def conform_validated(validated: DataFrame, schema: StarSchema, with_batch: bool = True) -> DataFrame:
    """The written fact layout (plus the batch column) from a validated fact."""
    outs = output_columns(schema)
    cols = [outs[c].alias(c) if c in outs else F.col(c) for c in schema.output_columns]
    if with_batch:
        cols.append(F.col(schema.batch_column))
    return validated.select(*cols)


def conform_fact(clean: DataFrame, keys: KeySets, schema: StarSchema, with_batch: bool = True) -> DataFrame:
    """Repair every key to a member or its default and convert day numbers to dates."""
    return conform_validated(validate_fact(clean, keys, schema), schema, with_batch)


def layout(conformed: DataFrame) -> DataFrame:
    """(position, name, type) of the written fact layout."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(conformed.schema.fields)]
    return conformed.sparkSession.createDataFrame(rows, "position int, name string, type string")
