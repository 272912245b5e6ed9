"""Primary-key cleaning of the fact: per-batch de-duplication and NULL keys.

All counts come from one aggregation that groups the typed fact by every
column (batch column included) and counts copies.  Spark combines copies
map-side before the shuffle, so a row repeated millions of times costs one
record per map task, and every later report reads the same aggregate.

Most records occur once.  Where the rows can be read more than once, their hashes
are counted first, and only rows whose hash occurs again are grouped by all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import StarSchema
from starloom.operators.conform import pack_keys

COPIES = "copies"
#: Hashes of repeated rows are kept as bits of this many, 64 to a row, so that they can always be broadcast.
HASH_SLOTS = 1 << 26
DUPLICATE = "duplicate"
NULL_KEY = "null_key"


def count_copies(df: DataFrame, columns: list[str] | None = None, slots: DataFrame | None = None) -> DataFrame:
    """One row per distinct row over ``columns`` (default: all) with ``copies``.

    NULLs compare equal and NaN equals NaN, as in ``GROUP BY``.  With the ``slots`` of
    :func:`repeated_slots` over the same columns, rows outside of them aren't shuffled.
    """
    cols = columns or df.columns
    if slots is None:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    slot = F.xxhash64(*cols).bitwiseAND(HASH_SLOTS - 1)
    marked = df.select(*cols).join(F.broadcast(slots), F.shiftright(slot, 6) == F.col("_word"), "left")
    again = F.coalesce(F.getbit("_bits", slot.bitwiseAND(63).cast("int")) == 1, F.lit(False))
    # Grouping turns -0.0 into 0.0, so rows that aren't grouped get it too.
    fractions = {c for c, kind in marked.dtypes if kind in ("double", "float")}
    kept = [F.when(F.col(c) == 0, F.abs(c)).otherwise(F.col(c)).alias(c) if c in fractions else F.col(c) for c in cols]
    once = marked.where(~again).select(*kept, F.lit(1).cast("bigint").alias(COPIES))
    return once.unionByName(count_copies(marked.where(again), cols))


def repeated_slots(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Where the hashes of repeated rows lie, packed: every repeated row is in one of these slots, and few others are."""
    hashes = df.select(F.xxhash64(*(columns or df.columns)).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    return pack_keys(hashes.where("n > 1").select(F.col("hash").bitwiseAND(HASH_SLOTS - 1).alias("slot")), "slot")


def distinct_rows(df: DataFrame, slots: DataFrame | None = None) -> DataFrame:
    """Exact repeated rows collapsed, with how many copies each had."""
    return count_copies(df, slots=slots)


def drop_null_keys(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Rows whose key columns are all non-NULL, unchanged."""
    return df.dropna(subset=[keys] if isinstance(keys, str) else list(keys))


def counted_fact(typed: DataFrame, schema: StarSchema, slots: DataFrame | None = None) -> DataFrame:
    """Distinct typed rows per batch with their number of copies."""
    return count_copies(typed, schema.typed_names, slots)


def clean_from_counted(counted: DataFrame, schema: StarSchema) -> DataFrame:
    """Cleaned fact from :func:`counted_fact`: one copy per row, key not NULL."""
    return counted.where(F.col(schema.primary_key).isNotNull()).select(*schema.typed_names)


def clean_fact(typed: DataFrame, schema: StarSchema) -> DataFrame:
    """Remove repeated rows within each batch, then rows without a primary key.

    Rows that differ only in the batch column are different records and are
    both kept; rows sharing a key but differing elsewhere are both kept.
    """
    return clean_from_counted(counted_fact(typed, schema), schema)


def rejected_rows(counted: DataFrame, schema: StarSchema) -> DataFrame:
    """Rows removed by cleaning, with the reason and how many copies went.

    A distinct row with k copies loses k - 1 as 'duplicate'; a remaining row
    with a NULL key is then removed as 'null_key'.
    """
    cols = schema.typed_names
    reasons = F.filter(
        F.array(
            F.struct(F.lit(DUPLICATE).alias("reason"), (F.col(COPIES) - 1).alias("removed")),
            F.struct(
                F.lit(NULL_KEY).alias("reason"),
                F.when(F.col(schema.primary_key).isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("removed"),
            ),
        ),
        lambda r: r["removed"] > 0,
    )
    return counted.select(*cols, F.inline(reasons))


def batch_cleaning_counts(counted: DataFrame, schema: StarSchema) -> DataFrame:
    """Per batch: rows read, duplicates removed and NULL-key rows removed."""
    return counted.groupBy(schema.batch_column).agg(
        F.sum(COPIES).cast("bigint").alias("rows_read"),
        (F.sum(COPIES) - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
        F.count_if(F.col(schema.primary_key).isNull()).cast("bigint").alias("null_keys"),
    )


def merge_resent(clean: DataFrame, schema: StarSchema) -> DataFrame:
    """One row per record sent in several batches, as first reported, with ``times_sent``.

    Records are equal when all columns but the reporting period and the batch are.
    """
    sent = [*schema.period, schema.batch_column]
    same = [c for c in schema.typed_names if c not in sent]
    # Periods without a year or month come last.
    order = [o for c in schema.period for o in (F.col(c).isNull(), F.col(c))]
    first = F.min(F.struct(*(o.alias(f"o{i}") for i, o in enumerate(order)), F.struct(*reversed(sent)).alias("row")))
    merged = clean.groupBy(*same).agg(first.alias("first"), F.count("*").alias("times_sent"))
    return merged.select(*(F.col(f"first.row.{c}").alias(c) if c in sent else c for c in schema.typed_names), "times_sent")
