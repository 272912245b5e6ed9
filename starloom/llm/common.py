"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import new_run_dir

#: A word is a run of characters other than space, tab, line feed, vertical
#: tab, form feed and carriage return.  ``bytes.split()`` splits UTF-8 text in
#: exactly this way.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    Cuts the lineage: later steps, and tasks repeated after a lost executor,
    read files instead of computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text column, a NULL text as an empty one."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text, F.lit("")).cast("binary")


def fold_remainder(column: str | Column, folds: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``folds``: a stable random fold."""
    key = F.col(column) if isinstance(column, str) else column
    return F.crc32(key.cast("string").cast("binary")) % folds


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once.

    An expression used inside the lambda of ``transform`` or ``filter`` would
    otherwise be computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(column: str | Column = "text") -> Column:
    """Number of words of a text; a NULL text has none."""
    return F.size(words_of(column)).cast("long")


def words_of(column: str | Column = "text") -> Column:
    """The words of a text in their order; a NULL text has none."""
    text = F.col(column) if isinstance(column, str) else column
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), lambda word: word != "")
