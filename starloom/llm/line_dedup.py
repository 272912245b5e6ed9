"""Removal of runs of lines that occur earlier in the corpus.

Lines are compared by the hash of their trimmed text; blank lines take no part.
A run counts once it holds ``min_chars`` characters, be it one long line or
several short ones, and so does each single line of ``min_words`` words, as short
boilerplate often stands between lines that differ.  From each line the shortest
run that is long enough makes a window, and another one ends at it; a line that
counts by its words is a window too.  The smallest line hash of a window is its
fingerprint (winnowing): copies of a run hold the same windows, so they are
guaranteed to share fingerprints, while a window whose fingerprint occurs at one
place only cannot be repeated and is set aside.  The others are compared whole, by
the hash of their lines, and every window that occurred earlier is deleted.
Overlapping windows add up to the longest repeated run, and the first occurrence in
order of doc_id always stays.

Matches are not extended line by line from pairs of places: a common line has too many
pairs, and a single earlier place misses the runs that only another one shares.

Only line hashes are shuffled and compared.  Common lines are counted and their
first place found by partial aggregation; no pairs of places are built.

NULL texts stay NULL and empty ones empty.  A document all of whose lines occur
earlier keeps its row, with an empty text.  Rows that repeat both doc_id and text
are one document and stay alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import WORD_BREAKS, bind, stored


def drop_repeated_lines(docs: DataFrame, min_chars: int = 60, min_words: int = 3) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without lines of later repeated runs."""
    whole = docs.select(_document_key().alias("key"), F.struct("*").alias("doc"))
    cleaned = whole.join(repeated_lines(docs, min_chars, min_words), "key", "left")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(_without("doc.text", "lines"))
    return cleaned.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def repeated_lines(docs: DataFrame, min_chars: int = 60, min_words: int = 3) -> DataFrame:
    """(key, lines): per document with repeated runs, the ascending numbers of the lines to delete."""
    enough_words = rf"(?:[^\x20\x09-\x0D]++{WORD_BREAKS}){{{min_words - 1}}}[^\x20\x09-\x0D]"
    lines = F.filter(
        F.transform(
            F.split("text", "\n"),
            lambda line, i: F.struct(
                i.alias("at"),
                F.length(F.trim(line)).alias("chars"),
                F.xxhash64(F.trim(line)).alias("hash"),
                ((F.length(F.trim(line)) < min_chars) & line.rlike(enough_words)).alias("alone"),
            ),
        ),
        lambda line: line["chars"] > 0,
    )
    by_document = docs.select("doc_id", _document_key().alias("key"), lines.alias("lines"))
    windows = stored(
        by_document.select("doc_id", "key", F.explode(_windows("lines", min_chars)).alias("w")).select(
            "doc_id", "key", "w.*"
        ),
        "line-windows",
    )
    # Written out, so that the joins below can split a common line's rows over several tasks.
    place = F.xxhash64("doc_id", "key", "anchor")
    repeated = stored(
        windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high"),
        "repeated-fingerprints",
    )
    candidates = windows.join(repeated.select("fingerprint"), "fingerprint", "left_semi")
    start = F.struct("doc_id", "key", "first")
    earliest = stored(
        candidates.groupBy("content").agg(F.min(start).alias("low"), F.max(start).alias("high")).where("low != high"),
        "repeated-windows",
    )
    later = windows.join(earliest, "content").where(start != F.col("low"))
    return (
        later.select("key", F.explode("at").alias("at"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("at")).alias("lines"))
    )


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _windows(lines: str, min_chars: int) -> Column:
    """Per line, the shortest long enough run that starts there, the one that ends there, and the line if it counts alone."""
    count = F.size(lines)

    def taken(run: Column) -> Column:
        """How many lines of ``run`` it takes to reach min_chars; NULL if it is too short."""
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("chars"))
        total = F.aggregate(
            run,
            start,
            lambda sum_, line: F.when(sum_["chars"] >= min_chars, sum_).otherwise(
                F.struct((sum_["lines"] + 1).alias("lines"), (sum_["chars"] + line["chars"]).alias("chars"))
            ),
        )
        return F.when(total["chars"] >= min_chars, total["lines"])

    def window(first: Column, size: Column) -> Column:
        run = _part(F.col(lines), first, size)
        hashes = F.transform(run, lambda line: line["hash"])
        fingerprint = F.array_min(hashes)
        return F.struct(
            first.alias("first"),
            (first + F.array_position(hashes, fingerprint).cast("int")).alias("anchor"),
            fingerprint.alias("fingerprint"),
            F.xxhash64(hashes).alias("content"),
            F.transform(run, lambda line: line["at"]).alias("at"),
        )

    def around(line: Column, i: Column) -> Column:
        after = _part(F.col(lines), i, F.least(count - i, F.lit(min_chars)))
        reach = F.least(i + 1, F.lit(min_chars))
        before = F.reverse(_part(F.col(lines), i + 1 - reach, reach))
        return F.when(line["chars"] >= min_chars, F.array(window(i, F.lit(1)))).otherwise(
            F.concat(
                F.array(window(i, taken(after)), window(i + 1 - taken(before), taken(before))),
                F.when(line["alone"], F.array(window(i, F.lit(1)))).otherwise(F.array()),
            )
        )

    windows = F.flatten(F.transform(lines, around))
    return F.filter(windows, lambda w: w["content"].isNotNull() & (F.size(w["at"]) > 0))


def _part(lines: Column, first: Column, size: Column) -> Column:
    """``size`` lines from number ``first`` on; slice() would copy the whole array each time."""
    return F.transform(F.sequence(first, first + size - 1), lambda k: F.get(lines, k))


def _without(text: str, deleted: str) -> Column:
    """The text's lines between the deleted ones, joined again."""

    def between(bounds: Column, lines: Column) -> Column:
        def kept(low: Column, k: Column) -> Column:
            high = F.get(bounds, k + 1)
            return F.when(high - low > 1, _part(lines, low + 1, high - low - 1)).otherwise(F.array().cast("array<string>"))

        return F.flatten(F.transform(F.slice(bounds, 1, F.size(bounds) - 1), kept))

    def rest(lines: Column) -> Column:
        bounds = F.concat(F.array(F.lit(-1)), F.col(deleted), F.array(F.size(lines)))
        return bind(bounds, lambda known: between(known, lines))

    return F.array_join(bind(F.split(text, "\n"), rest), "\n")
