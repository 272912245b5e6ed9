"""Rule-based quality filter whose thresholds follow the data.

Each text is measured, and texts that are too short or repeat themselves too much
fail at once.  For the others, ratios such as the share of symbols or capitals
are summarised per language and source in mergeable quantile sketches.  A
document is kept when each of its ratios lies near its own group's median: within
``SPREADS`` interquartile ranges, or within a small allowance where a group is so
uniform that its range says nothing.  What is normal for one source does not
condemn another.

A group's quartiles are drawn towards those of its language, whose sketches are merged
from its groups: as if ``PRIOR_DOCUMENTS`` typical documents of the language were added.
So every group has thresholds of its own, and the smaller it is, the less they can
follow a few odd documents.  NULL languages and sources are groups like any
other.  NULL and empty texts have no words and fail; repeated rows are measured
and returned as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import WORD_BREAKS, bind, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

SPREADS = 4.0
PRIOR_DOCUMENTS = 50
#: Each ratio with the distance from the median that is always allowed.
ALLOWANCE = {
    "word_length": 1.0,
    "symbol_share": 0.03,
    "capital_share": 0.1,
    "repeated_lines": 0.3,
}


def text_measures(text: str | Column = "text") -> Column:
    """n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines and n_repeat_words of a text."""
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(whole, f"[^{characters}]+", ""))

    def measures(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(whole) - count(SPACES)).cast("long").alias("word_chars"),
            count(SYMBOLS).cast("long").alias("n_symbols"),
            count("A-Z").cast("long").alias("n_capitals"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    trimmed = F.btrim(whole, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAKS))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return bind(words, lambda w: bind(lines, lambda ls: measures(w, ls)))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(placed, _covered))

    # get() takes one word; slice() would copy the whole array for each window.
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))),
    )
    return F.when(F.size(words) < WINDOW, 0).otherwise(bind(windows, covered))


def _covered(placed: Column) -> Column:
    """Words covered by those windows, sorted by content, that have an equal neighbour."""

    def repeated(entry: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(placed, k - 1)["window"])
        return before.eqNullSafe(entry["window"]) | F.get(placed, k + 1)["window"].eqNullSafe(entry["window"])

    starts = F.array_sort(F.transform(F.filter(placed, repeated), lambda entry: entry["at"]))

    def total(at: Column) -> Column:
        # A window covers its five words, less those that the next one covers too.
        parts = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(parts, F.lit(0), lambda a, b: a + b)

    return bind(starts, total)


def judged_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, lang, source) with its measures, ``base_failed`` and ``kept``."""
    measured = stored(_with_ratios(docs), "quality-measures")
    limits = group_limits(measured.where(~F.col("base_failed")))
    same_group = measured["lang"].eqNullSafe(limits["lang"]) & measured["source"].eqNullSafe(limits["source"])
    near = F.lit(True)
    for ratio in ALLOWANCE:
        near &= F.abs(measured[ratio] - limits[f"{ratio}_median"]) <= limits[f"{ratio}_distance"]
    return measured.join(limits, same_group, "left").select(
        *(measured[c] for c in measured.columns if c not in ALLOWANCE),
        (~measured["base_failed"] & F.coalesce(near, F.lit(False))).alias("kept"),
    )


def _with_ratios(docs: DataFrame) -> DataFrame:
    measured = docs.select("doc_id", "lang", "source", text_measures().alias("m")).select("doc_id", "lang", "source", "m.*")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    characters = F.greatest("word_chars", F.lit(1))
    return measured.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
        (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_length"),
        (F.col("n_symbols") / characters).alias("symbol_share"),
        (F.col("n_capitals") / characters).alias("capital_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
    )


def group_limits(measured: DataFrame) -> DataFrame:
    """Median and allowed distance of each ratio, per language and source."""
    sketches = stored(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(ratio).alias(ratio) for ratio in ALLOWANCE)
        ),
        "quality-sketches",
    )
    languages = sketches.groupBy(F.col("lang").alias("language")).agg(
        *(F.kll_merge_agg_double(ratio).alias(f"{ratio}_merged") for ratio in ALLOWANCE)
    )
    both = sketches.join(languages, F.col("lang").eqNullSafe(F.col("language")))
    limits = []
    for ratio, allowance in ALLOWANCE.items():
        own, merged = (
            [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75)] for sketch in (ratio, f"{ratio}_merged")
        )
        weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
        low, median, high = (weight * a + (1 - weight) * b for a, b in zip(own, merged, strict=True))
        limits.append(median.alias(f"{ratio}_median"))
        limits.append(F.greatest(SPREADS * (high - low), F.lit(allowance)).alias(f"{ratio}_distance"))
    return both.select("lang", "source", *limits)
