"""Finds documents that hold benchmark questions, re-parameterised ones included.

Texts are reduced to templates: numbers (in digits or words), units and names become
placeholders, one each even if they have several words; all other words are lower-cased
and lose their punctuation.  Windows of template words are hashed, and windows of
documents joined with those of the benchmark.
Because a template says nothing about what stood in its slots, the slots must
also be consistent: where the question repeats a number or name, the document
must repeat its own, and where they differ they must differ.

A word with a capital counts as a name, and so do several in a row.  Where it opens a sentence it may be any
word, and a passage can be quoted in other case, so each window is compared in
three forms: with all such words as names, without those that open a sentence, and
with its names left as words.

An item shorter than a window is compared whole.  Under ``SHORTEST`` words, or
when placeholders make up more than half, a template says too little: such windows
are found only by the same words.
NULL and empty texts hold no window and match nothing; repeated rows are matched
as one document.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_bytes

SHORTEST = 5
#: Size of the filter that tells which windows can occur in the benchmark.
FILTER_BITS = 24
#: Words whose template a Python worker remembers; beyond, it starts afresh.
REMEMBERED_WORDS = 1 << 19

_ONES = "one two three four five six seven eight nine".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_OTHER_NUMBERS = (
    "zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen dozen "
    "hundred thousand million billion hundreds thousands millions billions"
).split()
NUMBER_WORDS = frozenset([*_ONES, *_TENS, *_OTHER_NUMBERS, *(f"{ten}-{one}" for ten in _TENS for one in _ONES)])

# Units with any prefix, in full and as symbols, and those without prefixes.
_PREFIXES = ["", *"kilo hecto deca deci centi milli micro nano mega giga".split()]
_METRIC = "meter metre liter litre gram gramme watt volt joule byte second".split()
_SYMBOLS = [prefix + unit for prefix in ["", *"k h da d c m µ u n".split()] for unit in "mgl"]
_PLAIN = (
    "inch yard mile acre hectare ounce pound ton tonne stone gallon pint quart cup calorie minute hour day week month year "
    "decade cent dollar euro rupee franc degree lb"
).split()
_IRREGULAR = "inches foot feet oz ft mph kw kv kj kb mb gb penny pennies pence yen percent".split()
UNITS = frozenset([prefix + unit for prefix in _PREFIXES for unit in _METRIC] + _PLAIN)
UNITS |= {f"{unit}s" for unit in UNITS} | {*_SYMBOLS, *_IRREGULAR}
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(%|[a-z]{1,3})?")
OUTER_PUNCTUATION = re.compile(r"^\W+|\W+$")
WORD, NUMBER_SLOT, UNIT_SLOT, PUNCTUATION = range(4)

WINDOW_SCHEMA = "id long, at int, words int, window long, slots long, wording long, filled array<long>, exact boolean"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """(doc_id, item_id, n_windows, n_verbatim) for each document that holds text of an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``n_windows``
    counts the places of the item whose windows were found, ``n_verbatim`` those
    found with the same words in their slots.  One verbatim window is enough.  With
    other words in the slots, most of the item must be there, and throughout it each
    number, unit or name must stand for the same one.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("long").alias("id"), text_bytes().alias("text"))
        .mapInArrow(lambda batches: _windows(batches, window_words), WINDOW_SCHEMA)
        .distinct(),
        "benchmark-windows",
    )
    # Both are small whatever the benchmark's size: as many lengths as a window has words, and a fixed number of slots.
    lengths = {r[0]: r[1] for r in items.groupBy("words").agg(F.bool_or("exact")).collect()}
    slots = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("slot")).distinct().toArrow()
    possible = np.zeros(1 << FILTER_BITS, bool)
    possible[slots["slot"].to_numpy()] = True
    packed = np.packbits(possible, bitorder="little")

    found = docs.select(F.col("doc_id").cast("long").alias("id"), text_bytes().alias("text")).mapInArrow(
        lambda batches: _windows(batches, window_words, lengths, packed), WINDOW_SCHEMA
    )
    matches = (
        found.drop("exact")
        .distinct()
        .withColumnsRenamed({"id": "doc_id", "at": "doc_at", "wording": "doc_wording", "filled": "doc_filled"})
        .join(items.withColumnRenamed("id", "item_id"), ["window", "slots", "words"])
    )
    # Windows of one copy of the item are all shifted by the same number of words.
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("filled", "doc_filled"))))
    copies = matches.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("shift")).agg(
        F.count_distinct("at").alias("n_windows"),
        F.count_distinct(F.when(F.col("wording") == F.col("doc_wording"), F.col("at"))).alias("n_verbatim"),
        pairs.alias("pairs"),
    )
    one_to_one = [F.size(F.array_distinct(F.col(f"pairs.{side}"))) == F.size("pairs") for side in ("filled", "doc_filled")]
    places = items.groupBy(F.col("id").alias("item_id")).agg(
        F.count_distinct(F.when(~F.col("exact"), F.col("at"))).alias("places")
    )
    return (
        copies.join(places, "item_id")
        .where((F.col("n_verbatim") > 0) | (F.expr("2 * n_windows > places") & one_to_one[0] & one_to_one[1]))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_windows").alias("n_windows"), F.max("n_verbatim").alias("n_verbatim"))
    )


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without those that hold text of a benchmark item."""
    key = F.xxhash64("doc_id", "text")  # tells apart rows without an id, or with the same one
    leaks = benchmark_matches(docs.select(key.alias("doc_id"), "text"), benchmark, window_words)
    keyed = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select("doc.*")


def _windows(
    batches: Iterator[pa.RecordBatch],
    window_words: int,
    lengths: dict[int, bool] | None = None,
    possible: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Template windows of each text: all of an item's, or those a document may share with an item.

    ``lengths`` tells for each window length of the items whether some are found only by the same words.
    """
    for batch in batches:
        rows: list[tuple] = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = text.as_py().split()
            templates = Templates(words)
            for form in [*templates.forms, templates.exact]:
                by_words = form is templates.exact
                for size, exact in ({min(window_words, len(form.hashes)): True} if lengths is None else lengths).items():
                    if not 0 < size <= len(form.hashes) or not (exact if by_words else size >= SHORTEST):
                        continue
                    windows = _rolling(form.hashes, size)
                    at = np.arange(len(windows))
                    if possible is not None:
                        slot = windows >> np.uint64(64 - FILTER_BITS)
                        at = np.flatnonzero(possible[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    for start in at.tolist():
                        if by_words and possible is None and size >= SHORTEST and templates.forms[0].slots(start, size):
                            continue  # the item's template already finds the same words
                        slots = form.slots(start, size)
                        if slots is not None:
                            rows.append((id_, start, size, int(windows[start].view(np.int64)), *slots, by_words))
        columns = list(zip(*rows, strict=True)) or [()] * 8
        types = [pa.int64(), pa.int32(), pa.int32(), *[pa.int64()] * 3, pa.list_(pa.int64()), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            ["id", "at", "words", "window", "slots", "wording", "filled", "exact"],
        )


class Templates:
    """A text's words as template hashes: with all names typed, without those that open a sentence, with none."""

    def __init__(self, words: list[bytes]):
        if len(_known) + len(words) > REMEMBERED_WORDS:
            _known.clear()
        codes = np.frombuffer(b"".join([_known.get(w) or _known.setdefault(w, _template(w)) for w in words]), _CODE)
        opens = np.ones(len(codes), bool)
        opens[1:] = codes["closes"][:-1]
        kept = codes["kind"] != PUNCTUATION
        codes, opens = _join_numbers(codes[kept], opens[kept])
        wording = codes["hash"]
        plain = np.where(codes["kind"] == WORD, wording, codes["kind"].astype(np.uint64))
        names = (codes["kind"] == WORD) & (codes["capital"] == 1)
        self.exact = Form(wording, wording)
        self.forms = [Form(plain, wording)]
        if (names & ~opens).any():
            self.forms.append(_with_names(plain, wording, names & ~opens, opens))
        if (names & opens).any():
            self.forms.append(_with_names(plain, wording, names, opens))


class Form(NamedTuple):
    """A text with some words replaced by placeholders: its hashes, and those of the words themselves."""

    hashes: np.ndarray
    wording: np.ndarray

    def slots(self, start: int, size: int) -> tuple[int, int, list[int]] | None:
        """Which slots of a window are equal and what all its words are, as hashes; and the words in the slots.

        None if the window is mostly slots.
        """
        words = self.wording[start : start + size]
        in_slots = words[self.hashes[start : start + size] != words].view(np.int64).tolist()
        if 2 * len(in_slots) > size:
            return None
        order = {word: i for i, word in enumerate(dict.fromkeys(in_slots))}
        pattern = np.array([order[word] for word in in_slots], np.int64)
        hashed = (int.from_bytes(xxhash.xxh64_digest(a.tobytes()), "big", signed=True) for a in (pattern, words))
        return *hashed, in_slots


_CODE = np.dtype([("hash", "<u8"), ("kind", "u1"), ("capital", "u1"), ("closes", "u1")])
ENTRY = struct.Struct("<QBBB")  # the same fields
_NAME = np.uint64(PUNCTUATION)
_known: dict[bytes, bytes] = {}


def _template(word: bytes) -> bytes:
    """A word's entry: its hash without case and punctuation, its kind, a capital, the end of a sentence."""
    text = word.decode()
    core = text if text.isalpha() else OUTER_PUNCTUATION.sub("", text)
    lower = core.lower()
    if not core:
        kind = PUNCTUATION
    elif lower in NUMBER_WORDS or not lower.isalpha() and NUMBER.fullmatch(lower):
        kind = NUMBER_SLOT
    else:
        kind = UNIT_SLOT if lower in UNITS else WORD
    closes = core is not text and text.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":")
    return ENTRY.pack(xxhash.xxh64_intdigest(lower.encode()), kind, core[:1].isupper(), closes)


def _join_numbers(codes: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring number words of a sentence as one, so that "two hundred" can stand for 12."""
    starts, hashes = _joined(codes["hash"], codes["kind"] == NUMBER_SLOT, opens)
    codes = codes[starts]
    codes["hash"] = hashes
    return codes, opens[starts]


def _with_names(plain: np.ndarray, wording: np.ndarray, names: np.ndarray, opens: np.ndarray) -> Form:
    """The text with its names as placeholders, one for a name of several words."""
    starts, words = _joined(wording, names, opens)
    return Form(np.where(names, _NAME, plain)[starts], words)


def _joined(hashes: np.ndarray, alike: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
    """Where words start once neighbours that are ``alike``, in one sentence, are joined; and the hashes of all words."""
    follows = np.zeros(len(hashes), bool)
    follows[1:] = alike[1:] & alike[:-1] & ~opens[1:]
    if not follows.any():
        return slice(None), hashes
    starts = np.flatnonzero(~follows)
    place = np.arange(len(hashes)) - np.repeat(starts, np.diff(starts, append=len(hashes)))
    return starts, np.add.reduceat(hashes * (2 * place + 1).astype(np.uint64), starts)


_BASE = 0x9E3779B97F4A7C15


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` values."""
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i : i + len(total)]
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)
