"""Typing raw batch records and stacking batches into one fact."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.casts import lenient_int, lenient_long
from starloom.model import StarSchema


def project_typed(raw: DataFrame, schema: StarSchema) -> DataFrame:
    """Keep the schema's typed columns of a raw batch and cast them leniently.

    String columns are copied unchanged.  Integer columns accept doubles
    (truncated toward zero) or numeric text (integer part); anything that is
    not an in-range integer becomes NULL.  No row is dropped or added.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name, target in schema.fact_columns:
        src = types.get(name)
        if src is None:
            raise ValueError(f"batch lacks required column {name!r}")
        if target == "string":
            c = F.col(name) if isinstance(src, StringType) else F.col(name).cast("string")
        elif target == "int":
            c = lenient_int(name, src)
        elif target == "bigint":
            c = lenient_long(name, src)
        else:
            c = F.col(name).try_cast(target)
        cols.append(c.alias(name))
    return raw.select(*cols)


def union_batches(typed: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of typed batches, aligned by column name, repeats kept."""
    frames = list(typed)
    if not frames:
        raise ValueError("no batches to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_union(raws: Iterable[DataFrame], schema: StarSchema) -> DataFrame:
    """Type every raw batch source and stack them into one fact."""
    return union_batches(project_typed(r, schema) for r in raws)


def validate_fact_schema(raw: DataFrame, source_table: str, schema: StarSchema) -> DataFrame:
    """One row per required column: present (exact, case-sensitive name) and source type."""
    spark = raw.sparkSession
    types = {f.name: f.dataType.simpleString().lower() for f in raw.schema.fields}
    required = [n for n, _ in schema.fact_columns if n != schema.batch_column]
    rows = [(source_table, n, n in types, types.get(n)) for n in required]
    return spark.createDataFrame(rows, "source_table string, column string, present boolean, source_type string")
